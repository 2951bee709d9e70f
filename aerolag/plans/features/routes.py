"""Route frequency features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from aerolag.operators.lookups import Lookups
from aerolag.plans.flights.cleaning import read_clean_flights
from aerolag.plans.flights.labels import SPLIT_AT, is_training_flight
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output

ROUTE_FEATURES = ("route_freq", "is_busy_route")
MEDIAN_COLUMN = "median_freq"


def median_frequency(counts: DataFrame) -> DataFrame:
    """Return one row with the exact median of positive ``route_freq`` values. There are at most 650 domestic routes."""
    return counts.filter("route_freq > 0").agg(
        F.median("route_freq").alias(MEDIAN_COLUMN)
    )


def route_lookup_entries(counts: DataFrame) -> DataFrame:
    """Return each route's ``route_freq`` and the overall median as ``Lookups`` entries."""
    median = median_frequency(counts).select(
        lit(MEDIAN_COLUMN), lit("all"), MEDIAN_COLUMN
    )
    return counts.select(lit("route_freq"), "route", "route_freq").union(median)


def apply_route_frequency(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the ``ROUTE_FEATURES``, defaulting to 0 for unseen routes."""
    with_frequency = lookups.attach(
        flights, "route_freq", "route_freq", col("route"), lit(0)
    )
    return _flag_busy_routes(with_frequency, lookups.only_value(MEDIAN_COLUMN)).drop(
        MEDIAN_COLUMN
    )


def route_frequency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Save the training flight count per domestic route, flagging routes above the median as busy."""
    flights = read_clean_flights(spark, data_dir)
    counts = materialize(
        flights.groupBy("route").agg(
            count_if(is_training_flight(split_at)).alias("route_freq")
        )
    )
    return Output(spark, out_dir).save(
        "route_frequency", _flag_busy_routes(counts, median_frequency(counts).scalar())
    )


def _flag_busy_routes(df: DataFrame, median: Column) -> DataFrame:
    return df.withColumn(MEDIAN_COLUMN, median).withColumn(
        "is_busy_route", expr(f"if(route_freq > {MEDIAN_COLUMN}, 1, 0)")
    )
