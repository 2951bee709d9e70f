"""Tables derived from the weather stream, updated incrementally for late or revised readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, lit, try_divide

from aerolag.functions.weather import nullify_wind_outliers
from aerolag.operators.running import total
from aerolag.operators.spans import filter_to_nearby_buckets, window_spans
from aerolag.plans.scoring.live import parse_valid_weather
from aerolag.plans.weather.matching import MATCH_TOLERANCE, build_nearest_weather_spans
from aerolag.plans.weather.series import READING_KEY
from aerolag.plans.weather.store import (
    FeatureStore,
    get_readings_table,
    upsert_readings,
)
from aerolag.session import run_in_parallel
from aerolag.sources.inputs import DAY_PARTITION_EXPRS, FLIGHT_KEY
from aerolag.sources.messages import (
    ARRIVAL_ORDER,
    FLIGHT_RECORD,
    LIVE_FLIGHTS_TOPIC,
    WEATHER_RECORD,
    WEATHER_TOPIC,
    decode,
)
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output, collect_days_within
from aerolag.streaming.runner import CATCH_UP, StreamOptions, consume_topics

_MATCHES_SCHEMA = """
    flight_number string, sched_dep timestamp, origin string, dest string, candidate_count bigint,
    observed_at timestamp, wind_speed double, visibility double, precipitation double"""

_ROLLUP_SCHEMA = """
    iata_code string, hour_start timestamp, record_count bigint, wind_min double, wind_max double,
    wind_sum double, wind_count bigint, visibility_min double, precipitation_max double,
    last_published_at timestamp"""

_MATCHED_MEASURES = ("wind_speed", "visibility", "precipitation")


def stream_weather_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Update the weather features from the topic, recomputing any later hours affected by a change."""
    output = Output(spark, out_dir)
    store = FeatureStore(output, "weather_features")

    def process_batch(messages: DataFrame, tag: str) -> None:
        store.update(parse_valid_weather(messages), ARRIVAL_ORDER, tag)

    consume_topics(
        "weather_features",
        data_dir,
        [WEATHER_TOPIC],
        process_batch,
        output,
        pace,
        store.tables,
    )
    return store.features.read()


def match_readings(flights: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the count of readings within ``MATCH_TOLERANCE`` of each departure and the nearest reading's values."""
    aggregations = {"candidate_count": total("1")}
    count_spans = window_spans(
        readings,
        ["iata_code"],
        "observed_at",
        MATCH_TOLERANCE,
        MATCH_TOLERANCE,
        aggregations,
    )
    nearest_spans = build_nearest_weather_spans(
        readings.select(*READING_KEY, *_MATCHED_MEASURES)
    )
    for spans in run_in_parallel(
        flights.sparkSession, count_spans.measured, nearest_spans.measured
    ):
        flights = spans.join_to(flights, "sched_dep", key=["origin"])
    return flights.fillna({"candidate_count": 0})


def stream_flight_weather_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Join each live flight to the nearest reading at its origin, regardless of which arrives first.

    Each batch matches its own flights and rematches stored flights that depart near one of its readings.
    """
    output = Output(spark, out_dir)
    readings = get_readings_table(output, "match")
    matches = output.table(
        "flight_weather_matches",
        _MATCHES_SCHEMA,
        FLIGHT_KEY,
        DAY_PARTITION_EXPRS["flights"],
    )
    flight_record = FLIGHT_RECORD.on(LIVE_FLIGHTS_TOPIC).only(FLIGHT_KEY)

    def process_batch(messages: DataFrame, tag: str) -> None:
        changed_readings = upsert_readings(
            decode(messages, WEATHER_RECORD), ARRIVAL_ORDER, readings, tag
        )
        changed_readings = changed_readings.withColumnRenamed("iata_code", "origin")
        stored_matches = matches.read(
            tag, collect_days_within(changed_readings, "observed_at", MATCH_TOLERANCE)
        )
        stale_matches = filter_to_nearby_buckets(
            stored_matches,
            "sched_dep",
            changed_readings,
            "observed_at",
            ["origin"],
            MATCH_TOLERANCE,
        )
        batch_flights = decode(messages, flight_record).select(*FLIGHT_KEY).dropna()
        flights = materialize(
            batch_flights.union(stale_matches.select(*FLIGHT_KEY)).distinct()
        )
        candidate_readings = readings.read(
            days=collect_days_within(flights, "sched_dep", MATCH_TOLERANCE)
        )
        departures = flights.withColumnRenamed("origin", "iata_code")
        nearby_readings = filter_to_nearby_buckets(
            candidate_readings,
            "observed_at",
            departures,
            "sched_dep",
            ["iata_code"],
            MATCH_TOLERANCE,
        )
        matches.add(match_readings(flights, nearby_readings), tag)

    topics = [LIVE_FLIGHTS_TOPIC, WEATHER_TOPIC]
    consume_topics(
        "flight_weather_join",
        data_dir,
        topics,
        process_batch,
        output,
        pace,
        [readings, matches],
    )
    return matches.read()


def stream_hourly_weather_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Aggregate the weather topic by airport and hour, with record counts and value ranges across revisions."""
    output = Output(spark, out_dir)
    rollup_key = ["iata_code", "hour_start"]
    rollup = output.table(
        "hourly_weather_rollup", _ROLLUP_SCHEMA, rollup_key, "to_date(hour_start)"
    )
    wind = nullify_wind_outliers(col("wind_speed"))
    # Maps each output column to its per-record expression and aggregate function.
    measures = {
        "record_count": (lit(1), F.sum),
        "wind_min": (wind, F.min),
        "wind_max": (wind, F.max),
        "wind_sum": (wind, F.sum),
        "wind_count": (wind.isNotNull().cast("int"), F.sum),
        "visibility_min": (col("visibility"), F.min),
        "precipitation_max": (col("precipitation"), F.max),
        "last_published_at": (col("published_at"), F.max),
    }

    def process_batch(messages: DataFrame, tag: str) -> None:
        batch_rollup = materialize(
            decode(messages, WEATHER_RECORD.only([*READING_KEY, *_MATCHED_MEASURES]))
            .dropna(subset=READING_KEY)
            .groupBy("iata_code", date_trunc("hour", "observed_at").alias("hour_start"))
            .agg(
                *[agg_fn(expr).alias(name) for name, (expr, agg_fn) in measures.items()]
            )
        )
        grouped = batch_rollup.unionByName(rollup.matching(batch_rollup, tag)).groupBy(
            *rollup_key
        )
        rollup.add(
            grouped.agg(
                *[agg_fn(name).alias(name) for name, (_, agg_fn) in measures.items()]
            ),
            tag,
        )

    consume_topics(
        "weather_rollup",
        data_dir,
        [WEATHER_TOPIC],
        process_batch,
        output,
        pace,
        [rollup],
    )
    with_mean = rollup.read().withColumn(
        "wind_sum", try_divide("wind_sum", "wind_count")
    )
    return with_mean.withColumnRenamed("wind_sum", "wind_mean").drop("wind_count")
