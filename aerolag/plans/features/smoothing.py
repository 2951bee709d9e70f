"""Mean delays per airline and route, shrunk toward the global mean to reduce noise in small groups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from aerolag.plans.flights.cleaning import read_clean_flights
from aerolag.plans.flights.labels import SPLIT_AT, held_out_flights, training_flights
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output

AIRLINE_ROUTE = ["airline_name", "route"]

# Weight of the global mean, as a pseudo-count of flights.
SMOOTHING_STRENGTH = 19

CANDIDATE_STRENGTHS = (0, 1, 2, 5, 10, SMOOTHING_STRENGTH, 50, 100, 200)


def delay_totals(flights: DataFrame, *extra_keys: str) -> DataFrame:
    """Count and sum non-null delays by airline, route and ``extra_keys``. These totals are sufficient for fitting."""
    return flights.groupBy(*AIRLINE_ROUTE, *extra_keys).agg(
        count("delay_min").alias("flight_count"), F.sum("delay_min").alias("delay_sum")
    )


def merge_delay_totals(totals: DataFrame) -> DataFrame:
    """Roll up the output of ``delay_totals`` to one row per airline and route."""
    return totals.groupBy(*AIRLINE_ROUTE).agg(
        *[F.sum(name).alias(name) for name in ("flight_count", "delay_sum")]
    )


def global_mean_delay(totals: DataFrame) -> Column:
    """Return the mean delay of all flights aggregated in ``totals``, as a scalar subquery."""
    return totals.agg(try_divide(F.sum("delay_sum"), F.sum("flight_count"))).scalar()


def smoothed_mean(strength: int) -> Column:
    """Return a group's mean delay, smoothed toward ``global_mean`` with a pseudo-count of ``strength``."""
    return expr(f"(delay_sum + {strength} * global_mean) / (flight_count + {strength})")


def fit_smoothing(totals: DataFrame, strength: int = SMOOTHING_STRENGTH) -> DataFrame:
    """Compute the raw, global and smoothed mean delays from totals with one row per airline and route."""
    return totals.withColumn("global_mean", global_mean_delay(totals)).select(
        *AIRLINE_ROUTE,
        "flight_count",
        (col("delay_sum") / col("flight_count")).alias("mean_delay"),
        "global_mean",
        smoothed_mean(strength).alias("adjusted_delay_min"),
    )


def delay_smoothing_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    split_at: datetime = SPLIT_AT,
    strength: int = SMOOTHING_STRENGTH,
) -> DataFrame:
    """Fit and save the smoothed delay per airline and route, using the training flights."""
    totals = materialize(
        delay_totals(training_flights(read_clean_flights(spark, data_dir), split_at))
    )
    return Output(spark, out_dir).save(
        "delay_smoothing", fit_smoothing(totals, strength)
    )


def smoothing_strength_search(
    spark: SparkSession,
    data_dir: str,
    *,
    split_at: datetime = SPLIT_AT,
    strengths: Sequence[int] = CANDIDATE_STRENGTHS,
) -> DataFrame:
    """Compute RMSE and MAE on the held-out flights for every smoothing strength in a single pass."""
    flights = read_clean_flights(spark, data_dir)
    totals = materialize(delay_totals(training_flights(flights, split_at)))
    test_delay_counts = (
        held_out_flights(flights, split_at).groupBy(*AIRLINE_ROUTE, "delay_min").count()
    )
    weight = col("count")
    test_rows = zeroifnull(F.sum(weight)).alias("test_rows")
    unseen_rows = zeroifnull(F.sum(when(isnull("flight_count"), weight))).alias(
        "unseen_rows"
    )

    def compute_metrics(strength: int) -> Column:
        error = col("delay_min") - coalesce(smoothed_mean(strength), "global_mean")
        return struct(
            lit(strength).alias("strength"),
            test_rows,
            unseen_rows,
            sqrt(F.sum(weight * error * error) / F.sum(weight)).alias("rmse"),
            (F.sum(weight * F.abs(error)) / F.sum(weight)).alias("mae"),
        )

    return (
        test_delay_counts.join(totals, AIRLINE_ROUTE, "left")
        .withColumn("global_mean", global_mean_delay(totals))
        .agg(array(*map(compute_metrics, strengths)).alias("results"))
        .select(inline("results"))
    )
