"""Compute each loader's high-water mark and plan the date ranges to fetch from its provider next."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    to_date,
)

from aerolag.functions.times import as_utc
from aerolag.plans.ingest.tracked import read_tracked_flights
from aerolag.sources.inputs import read_input
from aerolag.sources.tables import Output

# Fixed default for the current time, so that runs are reproducible.
DEFAULT_NOW = datetime(2026, 1, 1, 6, tzinfo=UTC)

# Days per request when the look-back is given in days. A look-back in years uses one-year chunks.
CHUNK_DAYS = 14

# The flight providers have no history for the most recent days.
PROVIDER_LAG = timedelta(days=4)

# How far before the last saved row each loader resumes, to pick up revisions.
WEATHER_OVERLAP_HOURS = 24
HISTORY_OVERLAP_HOURS = 120


def with_last_flight(airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Add ``last_flight_at``, the latest stored departure from each airport."""
    return _with_latest_timestamp(
        airports, "iata_code", flights, "origin", "sched_dep", "last_flight_at"
    )


def with_last_weather(airports: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``last_weather_at``, the latest stored reading at each airport."""
    return _with_latest_timestamp(
        airports, "icao_code", weather, "icao_code", "observed_at", "last_weather_at"
    )


def with_last_tracked(airports: DataFrame, tracked: DataFrame) -> DataFrame:
    """Add ``last_tracked_at``, the latest ``first_seen`` timestamp of the tracked flights from each airport."""
    return _with_latest_timestamp(
        airports, "iata_code", tracked, "origin", "first_seen", "last_tracked_at"
    )


def generate_chunk_starts(today: date, look_back: str) -> Column:
    """Return an array of chunk start dates for a look-back such as "360 days" or "2 years"."""
    match = re.fullmatch(r"([1-9][0-9]*) (day|year)s?", look_back)
    if not match:
        raise ValueError(
            f"expected a positive look-back in days or years, not {look_back!r}"
        )
    amount, end = int(match[1]), lit(today)
    if match[2] == "day":
        return sequence(
            date_sub(end, amount), date_sub(end, 1), expr(f"INTERVAL {CHUNK_DAYS} DAYS")
        )
    return sequence(
        add_months(end, -12 * amount), date_sub(end, 1), expr("INTERVAL 1 YEAR")
    )


def plan_fetch_ranges(
    airports: DataFrame,
    last_saved_col: str,
    now: datetime,
    look_back: str,
    overlap_hours: int = 0,
    lag: timedelta = timedelta(0),
) -> DataFrame:
    """Return one row per airport and look-back chunk, excluding chunks already saved or too recent to fetch.

    Adds ``chunk_start``, ``resume_at`` and the ``fetch_from`` and ``fetch_to`` timestamps.
    """
    chunk_starts = generate_chunk_starts(as_utc(now).date(), look_back)
    cutoff_date = lit((as_utc(now) - lag).date())
    chunk_start = col("chunk_start")
    return (
        airports.select("*", posexplode(chunk_starts).alias("chunk_no", "chunk_start"))
        .withColumn(
            "resume_at", col(last_saved_col) - expr(f"INTERVAL {overlap_hours} HOURS")
        )
        .withColumn("fetch_from", greatest(chunk_start.cast("timestamp"), "resume_at"))
        .withColumn(
            "fetch_to",
            least(get(chunk_starts, col("chunk_no") + 1), cutoff_date).cast(
                "timestamp"
            ),
        )
        .filter(
            (chunk_start <= cutoff_date)
            & (isnull("resume_at") | (col("fetch_to") > col("resume_at")))
        )
    )


def last_saved_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fresh each airport's stored flights, weather and tracked flights are."""
    airports = with_last_flight(
        read_input(spark, data_dir, "airports"), read_input(spark, data_dir, "flights")
    )
    airports = with_last_weather(airports, read_input(spark, data_dir, "weather_hours"))
    airports = with_last_tracked(airports, read_tracked_flights(spark, data_dir))
    return airports.select(
        "iata_code", "icao_code", "last_flight_at", "last_weather_at", "last_tracked_at"
    )


def weather_fetch_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    look_back: str = "1 year",
) -> DataFrame:
    """Plan the weather date ranges to fetch per airport, resuming a day before its last saved hour."""
    airports = with_last_weather(
        read_input(spark, data_dir, "airports"),
        read_input(spark, data_dir, "weather_hours"),
    )
    ranges = plan_fetch_ranges(
        airports, "last_weather_at", now, look_back, WEATHER_OVERLAP_HOURS
    )
    return Output(spark, out_dir).save(
        "weather_fetch_plan", _to_date_ranges(ranges, "airport_id", "icao_code")
    )


def historical_flight_fetch_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    look_back: str = "360 days",
) -> DataFrame:
    """Plan the flight history date ranges to fetch per airport, resuming five days before its last flight."""
    airports = with_last_flight(
        read_input(spark, data_dir, "airports"), read_input(spark, data_dir, "flights")
    )
    ranges = plan_fetch_ranges(
        airports, "last_flight_at", now, look_back, HISTORY_OVERLAP_HOURS, PROVIDER_LAG
    )
    return Output(spark, out_dir).save(
        "historical_flight_fetch_plan", _to_date_ranges(ranges, "iata_code")
    )


def tracked_flight_fetch_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    look_back: str = "71 days",
) -> DataFrame:
    """Plan the tracked flight time ranges to fetch per airport, resuming exactly at its latest ``first_seen``."""
    airports = with_last_tracked(
        read_input(spark, data_dir, "airports"), read_tracked_flights(spark, data_dir)
    )
    ranges = plan_fetch_ranges(
        airports, "last_tracked_at", now, look_back, lag=PROVIDER_LAG
    )
    plan = ranges.select(
        "iata_code", "chunk_start", "resume_at", "fetch_from", "fetch_to"
    )
    return Output(spark, out_dir).save("tracked_flight_fetch_plan", plan)


def _with_latest_timestamp(
    airports: DataFrame,
    join_key: str,
    df: DataFrame,
    group_col: str,
    time_col: str,
    alias: str,
) -> DataFrame:
    return airports.join(
        df.groupBy(col(group_col).alias(join_key)).agg(F.max(time_col).alias(alias)),
        join_key,
        "left",
    )


def _to_date_ranges(ranges: DataFrame, *airport_cols: str) -> DataFrame:
    date_cols = [to_date(name).alias(name) for name in ("fetch_from", "fetch_to")]
    return ranges.select(*airport_cols, "chunk_start", "resume_at", *date_cols)
