"""Detect spells (continuous periods) of hazardous weather in the watermarked weather stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_trunc,
    expr,
    lag,
    lit,
    unix_micros,
    when,
)

from aerolag.functions.times import HOUR
from aerolag.functions.weather import nullify_wind_outliers
from aerolag.plans.weather.series import (
    HIGH_WIND_KMPH,
    LOW_VISIBILITY_KM,
    READING_KEY,
    deduplicate_readings,
)
from aerolag.session import run_in_parallel
from aerolag.sources.messages import ARRIVAL_ORDER, WEATHER_TOPIC
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output
from aerolag.streaming.event_time import (
    BATCH_MINUTES,
    WEATHER_WATERMARK_DELAY,
    Watermark,
    weather_events,
)
from aerolag.streaming.runner import CATCH_UP, StreamOptions, consume_topics

# Maximum gap between consecutive readings in the same spell.
SPELL_GAP = HOUR

_SERIES_KEY = ["iata_code", "hazard"]
_HAZARDS_SCHEMA = "iata_code string, observed_at timestamp, hazard string, value double"
_SPELLS_SCHEMA = """
    iata_code string, hazard string, spell_start timestamp, spell_end timestamp,
    reading_count bigint, worst_value double"""


def detect_hazards(readings: DataFrame) -> DataFrame:
    """Return one row per reading and detected ``hazard``, with the ``value`` that crossed the threshold."""
    wind = nullify_wind_outliers(col("wind_speed"))
    hazard_cols = {
        "low_visibility": when(
            col("visibility") < LOW_VISIBILITY_KM, col("visibility")
        ),
        "high_wind": when(wind > HIGH_WIND_KMPH, wind),
    }
    return (
        readings.withColumns(hazard_cols)
        .unpivot(list(READING_KEY), list(hazard_cols), "hazard", "value")
        .dropna()
    )


def find_spells(hazards: DataFrame) -> DataFrame:
    """Sessionize the output of ``detect_hazards`` into spells per airport and hazard.

    Readings in the same hour always share a spell, so they are pre-aggregated and the window sees one row per hour.
    """
    partial_spells = hazards.selectExpr(
        *_SERIES_KEY,
        "observed_at AS spell_start",
        "observed_at AS spell_end",
        "1 AS reading_count",
        "value AS worst_value",
    )
    hourly_spells = _merge_spells(
        partial_spells.groupBy(*_SERIES_KEY, date_trunc("hour", "spell_start"))
    )
    window = Window.partitionBy(*_SERIES_KEY).orderBy("spell_start")
    is_new_spell = (
        unix_micros("spell_start") - unix_micros(lag("spell_end").over(window))
        > SPELL_GAP
    )
    numbered = hourly_spells.withColumn("begins", is_new_spell).withColumn(
        "spell_no", count_if("begins").over(window)
    )
    return _merge_spells(numbered.groupBy(*_SERIES_KEY, "spell_no")).drop("spell_no")


def watermarked_weather_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
    batch_minutes: int = BATCH_MINUTES,
) -> DataFrame:
    """Return each airport's spells of low visibility or high wind, flagging those closed by the watermark.

    A spell is appended to ``weather_spells`` once no future record can change it, and its readings are then
    evicted from state. The ``weather_watermarks`` table stores each batch's watermark and dropped record count.
    """
    output = Output(spark, out_dir)
    closed_spells = output.table("weather_spells", _SPELLS_SCHEMA)
    open_readings = output.table("state/open_spell_readings", _HAZARDS_SCHEMA)
    watermark = Watermark(
        output,
        "weather_watermarks",
        "observed_at",
        WEATHER_WATERMARK_DELAY,
        batch_minutes,
    )

    def process_batch(events: DataFrame, tag: str) -> None:
        on_time_events = watermark.judge(events.dropna(subset=READING_KEY), tag).filter(
            "NOT is_late"
        )
        readings = deduplicate_readings(on_time_events, ARRIVAL_ORDER)
        unchanged = open_readings.read(before=tag).join(
            readings, list(READING_KEY), "left_anti"
        )
        hazards = materialize(unchanged.unionByName(detect_hazards(readings)))
        spells = materialize(
            find_spells(hazards).withColumn(
                "is_closed", _is_closed_by(watermark.binding())
            )
        )
        open_since = (
            spells.filter("NOT is_closed")
            .groupBy(*_SERIES_KEY)
            .agg(F.min("spell_start").alias("since"))
        )
        retained_readings = (
            hazards.join(open_since, _SERIES_KEY)
            .filter("observed_at >= since")
            .drop("since")
        )
        run_in_parallel(
            spark,
            lambda: closed_spells.add(
                spells.filter("is_closed").drop("is_closed"), tag
            ),
            lambda: open_readings.replace(retained_readings, tag),
        )

    consume_topics(
        "weather_spells",
        data_dir,
        [WEATHER_TOPIC],
        process_batch,
        output,
        pace,
        [closed_spells],
        weather_events,
    )
    spells = closed_spells.read().unionByName(find_spells(open_readings.read()))
    return spells.withColumn("is_closed", _is_closed_by(watermark.reached()))


def _is_closed_by(watermark: Column) -> Column:
    return coalesce(
        unix_micros(watermark) - unix_micros("spell_end") > SPELL_GAP, lit(False)
    )


def _merge_spells(grouped_spells: GroupedData) -> DataFrame:
    return grouped_spells.agg(
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("reading_count").alias("reading_count"),
        expr(
            "if(hazard = 'high_wind', max(worst_value), min(worst_value)) AS worst_value"
        ),
    )
