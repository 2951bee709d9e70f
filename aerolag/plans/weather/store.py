"""Day-partitioned tables of readings and features, updated incrementally for late or revised readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    row_number,
    size,
    to_date,
    when,
)

from aerolag.operators.joins import measured
from aerolag.plans.weather.matching import (
    ENDPOINT_TIME_COLUMNS,
    MATCH_TOLERANCE,
    attach_weather,
    build_nearest_weather_spans,
)
from aerolag.plans.weather.series import (
    LOOKBACK_READINGS,
    MEASURES,
    READING_KEY,
    derive_features,
    deduplicate_readings,
)
from aerolag.session import run_in_parallel
from aerolag.sources.inputs import DAY_PARTITION_EXPRS
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import (
    Output,
    Table,
    collect_days_within,
    collect_distinct_days,
)

_READINGS_SCHEMA = """
    iata_code string, observed_at timestamp, visibility double, precipitation double,
    precipitation_probability double, wind_speed double, wind_direction int, temperature double,
    humidity double, pressure double, cloud_cover double, arrival array<bigint>"""

_FEATURES_SCHEMA = """
    iata_code string, observed_at timestamp, visibility_km double, precip_mm double, precip_prob_pct double,
    wind_speed_kmph double, wind_dir_deg int, temp_c double, humidity_pct double, pressure_mb double,
    cloud_cover_pct double, wind_speed_prev1h double, wind_speed_3h_mean double, precip_3h_sum double,
    visibility_3h_mean double, low_visibility_flag int, high_wind_flag int, high_humidity_flag int,
    rain_intensity string, wind_u double, wind_v double"""


def recompute_features(
    features: DataFrame, readings: DataFrame, changed_readings: DataFrame
) -> DataFrame:
    """Recompute each airport's features from its earliest changed reading onward.

    Earlier hours are not recomputed: the last stored ``features`` rows before that time provide all the
    history needed for the forward fill and the rolling aggregates.
    """
    start_times = measured(
        changed_readings.groupBy("iata_code").agg(F.min("observed_at").alias("since"))
    )
    affected = readings.join(start_times, "iata_code")
    # Spark applies this window group limit within each task, before the shuffle.
    recency_rank = row_number().over(
        Window.partitionBy("iata_code").orderBy(desc("observed_at"))
    )
    lookback_rows = (
        features.join(start_times, "iata_code")
        .filter("observed_at < since")
        .withColumn("recency", recency_rank)
        .filter(col("recency") <= LOOKBACK_READINGS)
        .withColumn("precip_mm", when(isnotnull("precip_3h_sum"), col("precip_mm")))
        .select(*READING_KEY, *MEASURES.values())
    )
    series = (
        affected.filter("observed_at >= since")
        .select(*READING_KEY, *MEASURES)
        .union(lookback_rows)
    )
    return (
        derive_features(series)
        .join(start_times, "iata_code")
        .filter("observed_at >= since")
        .drop("since")
    )


def get_readings_table(output: Output, name: str) -> Table:
    """Return the state table that ``upsert_readings`` writes to."""
    return output.table(
        f"state/{name}_readings",
        _READINGS_SCHEMA,
        READING_KEY,
        DAY_PARTITION_EXPRS["weather_hours"],
    )


def upsert_readings(
    weather: DataFrame, arrival_order: Sequence[str], table: Table, tag: str
) -> DataFrame:
    """Upsert the latest reading by ``arrival_order`` per airport and timestamp, and return the upserted rows.

    A reading is skipped if the stored one for its key arrived later.
    """
    incoming = materialize(
        deduplicate_readings(weather, arrival_order)
        .withColumn("arrival", array(*arrival_order))
        .drop(*arrival_order)
    )
    existing = table.matching(incoming, tag).select(
        *READING_KEY, col("arrival").alias("stored")
    )
    updates = incoming.join(existing, list(READING_KEY), "left").filter(
        "(stored > arrival) IS NOT TRUE"
    )
    return table.add(updates.drop("stored"), tag)


class FeatureStore:
    """Incrementally maintained weather features that support out-of-order readings.

    A calendar table tracks the days on which each airport has readings. An update therefore reads only the day
    partitions from a change onward, plus the airport's last populated ones before it, however old they are.
    """

    def __init__(self, output: Output, name: str) -> None:
        self.features = output.table(
            name, _FEATURES_SCHEMA, READING_KEY, DAY_PARTITION_EXPRS["weather_hours"]
        )
        self._readings = get_readings_table(output, name)
        self._calendar = output.table(
            f"state/{name}_days", "iata_code string, days array<date>", ["iata_code"]
        )
        self.tables = [self.features, self._readings, self._calendar]

    def update(
        self, weather: DataFrame, arrival_order: Sequence[str], tag: str
    ) -> DataFrame:
        """Upsert the ``weather`` readings and return the recomputed features."""
        changed_readings = upsert_readings(weather, arrival_order, self._readings, tag)
        calendar = materialize(
            changed_readings.groupBy("iata_code")
            .agg(collect_set(to_date("observed_at")).alias("changed"))
            .join(self._calendar.read(before=tag), "iata_code", "left")
            .withColumn(
                "days",
                expr("sort_array(array_union(changed, coalesce(days, changed)))"),
            )
        )
        start_index = greatest(
            expr("array_position(days, array_min(changed))") - LOOKBACK_READINGS, lit(1)
        )
        days = collect_distinct_days(
            calendar, explode(F.slice("days", start_index.cast("int"), size("days")))
        )
        recomputed = recompute_features(
            self.features.read(tag, days),
            self._readings.read(days=days),
            changed_readings,
        )
        saved_features, _ = run_in_parallel(
            self.features.spark,
            lambda: self.features.add(recomputed, tag),
            lambda: self._calendar.add(calendar.drop("changed"), tag),
        )
        return saved_features

    def attach_to(self, flights: DataFrame, features: Sequence[str]) -> DataFrame:
        """Apply ``attach_weather``, reading only the day partitions around the departure and arrival times.

        ``flights`` is evaluated more than once, so it should be cheap to read.
        """
        endpoint_times = flights.select(
            explode(array(*ENDPOINT_TIME_COLUMNS.values())).alias("time")
        )
        candidates = self.features.read(
            days=collect_days_within(endpoint_times, "time", MATCH_TOLERANCE)
        )
        return attach_weather(
            flights,
            build_nearest_weather_spans(
                candidates.select(*READING_KEY, *features)
            ).measured(),
        )
