"""Training-serving skew detection for the model features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    posexplode,
    to_date,
    when,
    zip_with,
)

from aerolag.plans.features.matrix import (
    MODEL_FEATURES,
    feature_values,
    load_flights_and_fit_encoders,
)
from aerolag.plans.flights.labels import SPLIT_AT
from aerolag.plans.scoring.live import LiveBatch
from aerolag.session import run_in_parallel
from aerolag.sources.inputs import FLIGHT_KEY, read_input_repartitioned
from aerolag.sources.scratch import new_scratch_path
from aerolag.sources.tables import Output

# Differences within this tolerance come from rounding the rolling means.
ROUNDING_TOLERANCE = 0.0025


def compute_feature_skew(live: DataFrame, stored: DataFrame) -> DataFrame:
    """Join live and stored ``features`` by flight key, and aggregate absolute differences by departure date and feature."""
    joined = live.select(*FLIGHT_KEY, feature_values().alias("live")).join(
        stored.select(*FLIGHT_KEY, feature_values().alias("stored")), list(FLIGHT_KEY)
    )
    differences = zip_with(
        "live",
        "stored",
        lambda live_value, stored_value: F.abs(live_value - stored_value),
    )
    gap = when(col("difference") > ROUNDING_TOLERANCE, col("difference")).otherwise(0.0)
    return (
        joined.select(
            to_date("sched_dep").alias("dep_date"),
            posexplode(differences).alias("place", "difference"),
        )
        .groupBy(
            "dep_date", get(lit(list(MODEL_FEATURES)), "place").alias("feature_name")
        )
        .agg(
            count("*").alias("pair_count"),
            count_if(gap > 0).alias("differing_count"),
            avg(gap).alias("mean_gap"),
            F.max(gap).alias("max_gap"),
        )
    )


def training_serving_skew(
    spark: SparkSession, data_dir: str, *, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """Compare all model features between the topics and the stored tables, for flights present in both."""
    output = Output(spark, new_scratch_path(spark, "encoders"))
    (stored, encoders), live = run_in_parallel(
        spark,
        lambda: load_flights_and_fit_encoders(data_dir, output, split_at),
        lambda: LiveBatch(
            read_input_repartitioned(spark, data_dir, "topic_messages")
        ).flights_with_weather(),
    )
    return compute_feature_skew(
        encoders.add_features(live.filter(isnotnull("unique_key"))),
        encoders.add_features(stored),
    )
