"""Delay and traffic reports per airport."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from aerolag.functions.times import month_start
from aerolag.plans.flights.cleaning import read_clean_flights
from aerolag.plans.flights.labels import label_flights
from aerolag.plans.ingest.tracked import read_tracked_flights
from aerolag.plans.weather.matching import domestic_weather
from aerolag.plans.weather.series import read_readings
from aerolag.sources.inputs import read_input

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# HyperLogLog sketches use 2**13 registers, for a standard error of about 1%.
HLL_LG_CONFIG_K = 13

# Weather columns to group delays by, with defaults for flights that have no matching reading.
_CONDITION_DEFAULTS = {
    "rain_intensity": "unknown",
    "high_wind_flag": 0,
    "low_visibility_flag": 0,
}


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail departure delays per airport, using mergeable sketches to avoid a sort."""
    percentiles = percentile_approx(
        "delay_min", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_input(spark, data_dir, "flights")
        .filter(isnotnull("delay_min"))
        .groupBy("origin")
        .agg(
            count("*").alias("flight_count"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_distinct_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft and flight number counts per origin airport and month."""
    return (
        read_tracked_flights(spark, data_dir)
        .filter(isnotnull("first_seen"))
        .groupBy("origin", month_start("first_seen").alias("month_start"))
        .agg(
            count("*").alias("flight_count"),
            _estimate_distinct_count("tail_number").alias("aircraft_estimate"),
            _estimate_distinct_count("flight_number").alias("flight_number_estimate"),
        )
    )


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each domestic airport's delays by rain, wind and visibility at departure."""
    weather = domestic_weather(
        read_readings(spark, data_dir), list(_CONDITION_DEFAULTS)
    ).measured()
    return (
        weather.join_to(
            label_flights(read_clean_flights(spark, data_dir)),
            "sched_dep",
            key=["origin"],
        )
        .fillna(_CONDITION_DEFAULTS)
        .groupBy("origin", *_CONDITION_DEFAULTS)
        .agg(
            count("*").alias("flight_count"),
            avg("delay_min").alias("mean_delay"),
            avg("is_delayed").alias("delayed_share"),
            avg("is_severe").alias("severe_share"),
        )
    )


def _estimate_distinct_count(column: str) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings.
    return hll_sketch_estimate(
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_LG_CONFIG_K)
    )
