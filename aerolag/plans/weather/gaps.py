"""Gap detection for the stored weather time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, unix_micros, zeroifnull

from aerolag.functions.times import DAY, HOUR, MINUTE, period_start, whole_units_between
from aerolag.operators.spans import Spans
from aerolag.plans.weather.matching import MATCH_TOLERANCE
from aerolag.sources.inputs import read_input
from aerolag.sources.scratch import materialize


def find_gaps(weather: DataFrame) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each airport's consecutive readings more than an hour apart."""
    # A gap cannot fall within a single clock hour, so pre-aggregate to one row per hour before the window.
    hourly_bounds = weather.groupBy("iata_code", period_start("observed_at", HOUR)).agg(
        F.min("observed_at").alias("earliest"), F.max("observed_at").alias("latest")
    )
    prev_observed_at = lag("latest").over(
        Window.partitionBy("iata_code").orderBy("earliest")
    )
    intervals = hourly_bounds.select(
        "iata_code",
        prev_observed_at.alias("gap_start"),
        col("earliest").alias("gap_end"),
    )
    return intervals.filter(unix_micros("gap_end") - unix_micros("gap_start") > HOUR)


def weather_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each gap in an airport's hourly weather, counting its departures with no reading within tolerance."""
    gaps = materialize(find_gaps(read_input(spark, data_dir, "weather_hours")))
    uncovered_spans = Spans.of(
        gaps,
        ["iata_code"],
        first=unix_micros("gap_start") + (MATCH_TOLERANCE + 1),
        last=unix_micros("gap_end") - (MATCH_TOLERANCE + 1),
        bucket=DAY,
    )
    unmatched_counts = (
        uncovered_spans.measured()
        .join_to(
            read_input(spark, data_dir, "flights"),
            "sched_dep",
            key=["origin"],
            how="inner",
        )
        .groupBy(col("origin").alias("iata_code"), "gap_start")
        .count()
    )
    return gaps.join(unmatched_counts, ["iata_code", "gap_start"], "left").select(
        "iata_code",
        "gap_start",
        "gap_end",
        whole_units_between("gap_start", "gap_end", MINUTE).alias("gap_minutes"),
        zeroifnull("count").alias("unmatched_departures"),
    )
