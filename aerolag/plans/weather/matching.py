"""Join weather readings and features to flights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, try_divide, when, zeroifnull

from aerolag.functions.times import HOUR, SECOND, whole_units_between
from aerolag.functions.weather import rain_intensity, weather_index
from aerolag.operators.running import running_max, total
from aerolag.operators.spans import Spans, nearest_spans, window_spans
from aerolag.plans.flights.cleaning import clean_flights, is_domestic
from aerolag.plans.weather.series import (
    MEASURES,
    READING_KEY,
    WEATHER_FEATURES,
    derive_features,
    forward_fill_readings,
    read_readings,
)
from aerolag.sources.inputs import read_input, read_input_repartitioned

# Maximum time between a departure or arrival and its matched reading; beyond this, a reading is not representative.
MATCH_TOLERANCE = 2 * HOUR

# Maps each flight endpoint's airport column to the timestamp column used to match its weather.
ENDPOINT_TIME_COLUMNS = {"origin": "sched_dep", "dest": "sched_arr"}

# Maps each origin-minus-destination difference to its source feature.
DIFF_FEATURES = {
    "temp_diff": "temp_c",
    "visibility_diff": "visibility_km",
    "wind_speed_diff": "wind_speed_kmph",
    "precip_prob_diff": "precip_prob_pct",
}

STRESS_FEATURES = (
    *DIFF_FEATURES,
    *[f"{endpoint}_weather_index" for endpoint in ENDPOINT_TIME_COLUMNS],
)


def endpoint_weather_columns(endpoint: str) -> dict[str, str]:
    """Map an endpoint's weather column names to the struct fields added by ``attach_weather``."""
    return {
        f"{endpoint}_{name}": f"{endpoint}_weather.{name}" for name in WEATHER_FEATURES
    }


FLIGHT_WEATHER_COLUMNS = endpoint_weather_columns("origin") | endpoint_weather_columns(
    "dest"
)


def matched_weather_exprs() -> list[str]:
    """Return SQL expressions that select each endpoint's reading time and flatten its weather struct."""
    exprs = []
    for endpoint in ENDPOINT_TIME_COLUMNS:
        exprs += [
            f"{endpoint}_observed_at",
            *[
                f"{source} AS {name}"
                for name, source in endpoint_weather_columns(endpoint).items()
            ],
        ]
    return exprs


def build_nearest_weather_spans(series: DataFrame) -> Spans:
    """Build the time span in which each reading is its airport's nearest, within ``MATCH_TOLERANCE``."""
    return nearest_spans(series, ["iata_code"], "observed_at", MATCH_TOLERANCE)


def domestic_weather(
    readings: DataFrame, features: Sequence[str] = WEATHER_FEATURES
) -> Spans:
    """Build nearest-reading spans with the given ``features`` for domestic airports.

    Hourly series for so few airports are small enough to broadcast, so after ``measured()`` they join to
    flights without a shuffle.
    """
    series = derive_features(readings.filter(is_domestic("iata_code")))
    return build_nearest_weather_spans(series.selectExpr(*READING_KEY, *features))


def attach_weather(flights: DataFrame, weather_spans: Spans) -> DataFrame:
    """Add the nearest reading's time and features per endpoint, e.g. ``origin_observed_at`` and ``origin_weather``.

    Both are null if there is no match. The features are packed into a struct so later joins copy a single value.
    """
    packed_spans = weather_spans.packed("weather", WEATHER_FEATURES)
    for endpoint, time_column in ENDPOINT_TIME_COLUMNS.items():
        flights = packed_spans.join_to(
            flights, time_column, key=[endpoint], prefix=f"{endpoint}_"
        )
    return flights


def read_flights_with_weather(
    spark: SparkSession, data_dir: str, features: Sequence[str] = WEATHER_FEATURES
) -> DataFrame:
    """Read and clean the stored flights, then join the stored weather with ``attach_weather``."""
    weather_spans = domestic_weather(
        read_readings(spark, data_dir), features
    ).measured()
    return attach_weather(
        clean_flights(read_input_repartitioned(spark, data_dir, "flights")),
        weather_spans,
    )


def stress_features() -> dict[str, Column]:
    """Return the ``STRESS_FEATURES`` expressions for flights with weather. Each is null if any of its inputs is."""
    diffs = {
        name: expr(f"origin_weather.{field} - dest_weather.{field}")
        for name, field in DIFF_FEATURES.items()
    }
    return diffs | {
        f"{endpoint}_weather_index": weather_index(f"{endpoint}_weather")
        for endpoint in ENDPOINT_TIME_COLUMNS
    }


def flight_weather_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored domestic flights to the weather features nearest to their departure and arrival times."""
    return read_flights_with_weather(spark, data_dir).selectExpr(
        "flight_id",
        "unique_key",
        "airline_name",
        "route",
        "sched_dep",
        "sched_arr",
        *matched_weather_exprs(),
    )


def flight_weather_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather severity at both endpoints of each domestic flight, and origin-destination differences."""
    flights = read_flights_with_weather(
        spark, data_dir, [*DIFF_FEATURES.values(), "cloud_cover_pct"]
    )
    return flights.withColumns(stress_features()).select(
        "flight_id", "route", *STRESS_FEATURES
    )


def nearest_origin_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every stored flight to the raw reading at its origin nearest to its departure time."""
    weather_spans = build_nearest_weather_spans(
        read_readings(spark, data_dir)
    ).measured()
    matched = weather_spans.join_to(
        read_input(spark, data_dir, "flights"), "sched_dep", key=["origin"]
    )
    offset = whole_units_between("sched_dep", "observed_at", SECOND).alias(
        "offset_seconds"
    )
    return matched.select(
        "flight_id",
        "origin",
        "sched_dep",
        "weather_id",
        "observed_at",
        offset,
        *MEASURES,
    )


def weather_lookback_5h(
    spark: SparkSession, data_dir: str, *, hours: int = 5
) -> DataFrame:
    """Aggregate origin wind and rain over the ``hours`` up to each flight's departure, excluding later readings."""
    series = forward_fill_readings(read_readings(spark, data_dir)).select(
        *READING_KEY, "wind_speed_kmph", "precip_mm"
    )
    aggregates = {
        "readings": total("1"),
        "latest_observed_at": running_max("observed_at"),
        "wind_sum": total("wind_speed_kmph"),
        "winds": total("nvl2(wind_speed_kmph, 1, 0)"),
        "wind_max": running_max("wind_speed_kmph"),
        "precip_total": total("precip_mm"),
        "precip_max": running_max("precip_mm"),
    }
    lookback_spans = window_spans(
        series, ["iata_code"], "observed_at", hours * HOUR, 0, aggregates
    ).measured()
    return lookback_spans.join_to(
        read_input(spark, data_dir, "flights"), "sched_dep", key=["origin"]
    ).select(
        "flight_id",
        zeroifnull("readings").alias("reading_count"),
        "latest_observed_at",
        try_divide("wind_sum", "winds").alias("wind_mean"),
        "wind_max",
        when(isnotnull("precip_max"), col("precip_total")).alias("precip_sum"),
        "precip_max",
        rain_intensity("precip_max").alias("rain_intensity"),
    )
