"""Delay labels and the time-based train/test split."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from aerolag.functions.times import timestamp_literal
from aerolag.plans.flights.cleaning import read_clean_flights

# Thresholds in minutes above which a departure is labelled delayed or severely delayed.
DELAY_MINUTES = 15
SEVERE_MINUTES = 30

# Flights before this cutoff form the training set; the rest form the test set.
SPLIT_AT = datetime(2025, 11, 1, tzinfo=UTC)


def label_flights(flights: DataFrame) -> DataFrame:
    """Add ``is_delayed`` and ``is_severe``. A null delay means unknown, not on time, so those flights are dropped."""
    delay = col("delay_min")
    return flights.filter(delay.isNotNull()).withColumns(
        {
            "is_delayed": (delay > DELAY_MINUTES).cast("int"),
            "is_severe": (delay > SEVERE_MINUTES).cast("int"),
        }
    )


def is_training_flight(split_at: datetime = SPLIT_AT) -> Column:
    """Return whether a flight has a non-null delay and departs before ``split_at``."""
    return isnotnull("delay_min") & (col("sched_dep") < timestamp_literal(split_at))


def training_flights(flights: DataFrame, split_at: datetime = SPLIT_AT) -> DataFrame:
    """Return the labelled flights that depart before ``split_at``."""
    return label_flights(flights).filter(is_training_flight(split_at))


def held_out_flights(flights: DataFrame, split_at: datetime = SPLIT_AT) -> DataFrame:
    """Return the labelled flights that depart at or after ``split_at``."""
    return label_flights(flights).filter(
        col("sched_dep") >= timestamp_literal(split_at)
    )


def labelled_flight_split(
    spark: SparkSession, data_dir: str, *, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """Return domestic flights with both labels, split into train and test by time to prevent temporal leakage."""
    return label_flights(read_clean_flights(spark, data_dir)).select(
        "flight_id",
        "airline_name",
        "route",
        "sched_dep",
        "delay_min",
        "is_delayed",
        "is_severe",
        when(is_training_flight(split_at), "train")
        .otherwise("test")
        .alias("split_name"),
    )
