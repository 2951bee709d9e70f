"""Target encoding of route, airline and calendar features by mean smoothed delay."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, isnotnull, lit, struct

from aerolag.operators.lookups import Lookups
from aerolag.plans.features.smoothing import (
    AIRLINE_ROUTE,
    merge_delay_totals,
    delay_totals,
    fit_smoothing,
)
from aerolag.plans.flights.cleaning import read_clean_flights
from aerolag.plans.flights.labels import SPLIT_AT, training_flights
from aerolag.session import run_in_parallel
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output

# Maps each encoded dimension to its feature column, in the order the models expect.
TARGET_FEATURES = {
    "route": "route_adj_delay_mean",
    "airline": "airline_adj_delay_mean",
    "route_airline": "route_airline_adj_delay_mean",
    "month": "sched_dep_month_enc",
    "dow": "sched_dep_dow_enc",
    "time_block": "sched_dep_time_block_enc",
}

# Dimensions with bounded cardinality: the calendar dimensions and the global fallback.
CLOSED_DIMENSIONS = ("month", "dow", "time_block", "global")


def category_columns() -> dict[str, Column]:
    """Return each dimension's category expression for cleaned flights; "global" is the fallback for unseen values."""
    return {
        "route": col("route"),
        "airline": col("airline_name"),
        "route_airline": concat("airline_name", lit("|"), "route"),
        "month": col("dep_month"),
        "dow": col("dep_dow"),
        "time_block": col("time_block"),
        "global": lit("all"),
    }


def aggregate_delays_by_calendar(train: DataFrame) -> DataFrame:
    """Materialize delay totals by airline, route and calendar dimensions, so fitting scans the flights only once."""
    return materialize(delay_totals(train, "dep_month", "dep_dow", "time_block"))


def fit_target_encodings(totals: DataFrame) -> DataFrame:
    """Compute the flight-weighted mean smoothed delay per dimension and category from ``aggregate_delays_by_calendar``."""
    smoothed = fit_smoothing(merge_delay_totals(totals)).select(
        *AIRLINE_ROUTE, "adjusted_delay_min"
    )
    category_structs = [
        struct(lit(name).alias("dimension"), value.alias("category"))
        for name, value in category_columns().items()
    ]
    # Decimal sums are order-independent, so refitting produces identical features.
    weighted_delay = (col("adjusted_delay_min") * col("flight_count")).cast(
        "decimal(38,15)"
    )
    return (
        totals.join(smoothed, AIRLINE_ROUTE)
        .withColumn("weighted", weighted_delay)
        .select("flight_count", "weighted", inline(array(*category_structs)))
        .filter(isnotnull("category"))
        .groupBy("dimension", "category")
        .agg(
            F.sum("flight_count").alias("flight_count"),
            (F.sum("weighted").cast("double") / F.sum("flight_count")).alias(
                "encoded_value"
            ),
        )
    )


def target_lookup_entries(encodings: DataFrame) -> DataFrame:
    """Return fitted target encodings as ``Lookups`` entries."""
    return encodings.select("dimension", "category", "encoded_value")


def apply_target_encodings(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the ``TARGET_FEATURES``; unseen or null categories fall back to the global encoding."""
    fallback = lookups.only_value("global")
    categories = category_columns()
    for dimension, feature in TARGET_FEATURES.items():
        flights = lookups.attach(
            flights, feature, dimension, categories[dimension], fallback
        )
    return flights


def target_encoding_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Fit and save target encodings for every dimension and category in the training flights."""
    totals = aggregate_delays_by_calendar(
        training_flights(read_clean_flights(spark, data_dir), split_at)
    )
    return Output(spark, out_dir).save("target_encodings", fit_target_encodings(totals))


def target_encoding_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode every domestic flight with the tables saved in ``out_dir``, first fitting any that are missing."""
    output = Output(spark, out_dir)
    flights = read_clean_flights(spark, data_dir)
    fits = {
        "delay_smoothing": lambda totals: fit_smoothing(merge_delay_totals(totals)),
        "target_encodings": fit_target_encodings,
    }
    tables = {name: output.table(name) for name in fits}
    if missing := [name for name in fits if not tables[name].exists()]:
        totals = aggregate_delays_by_calendar(training_flights(flights))
        run_in_parallel(
            spark,
            *[partial(tables[name].replace, fits[name](totals)) for name in missing],
        )

    smoothing = tables["delay_smoothing"].read()
    route_airline_key = category_columns()["route_airline"]
    smoothed_entries = smoothing.select(
        lit("smoothed"), route_airline_key, "adjusted_delay_min"
    )
    lookups = Lookups(
        target_lookup_entries(tables["target_encodings"].read()).union(
            smoothed_entries
        ),
        CLOSED_DIMENSIONS,
    )
    global_mean = smoothing.agg(F.max("global_mean")).scalar()
    flights = lookups.attach(
        flights, "adjusted_delay_min", "smoothed", route_airline_key, global_mean
    )
    return apply_target_encodings(flights, lookups).select(
        "flight_id", "adjusted_delay_min", *TARGET_FEATURES.values()
    )
