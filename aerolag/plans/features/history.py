"""Historical delay and airport congestion features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_divide, unix_micros

from aerolag.functions.times import DAY, HOUR, period_start
from aerolag.operators.joins import lookup
from aerolag.operators.running import aggregate_preceding, total
from aerolag.operators.spans import sum_within
from aerolag.plans.features.smoothing import AIRLINE_ROUTE, delay_totals
from aerolag.plans.flights.cleaning import read_clean_flights
from aerolag.sources.inputs import read_input
from aerolag.sources.scratch import materialize

# Grouping keys for each set of historical delay features.
HISTORY_SCOPES = {
    "airline": ["airline_name"],
    "route": ["route"],
    "pair": AIRLINE_ROUTE,
}

# Departures within this interval of each other compete for airport capacity.
CONGESTION_HALF_WINDOW = HOUR


def time_aware_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domestic flight's count and mean of prior delays by airline, route and airline-route pair.

    Only strictly earlier departures are included, to prevent target leakage.
    """
    flights = read_clean_flights(spark, data_dir)
    join_keys = [*AIRLINE_ROUTE, "sched_dep"]
    totals = materialize(delay_totals(flights, "sched_dep"))
    aggregations = {"past_count": total("flight_count"), "past_sum": total("delay_sum")}
    histories = [
        aggregate_preceding(
            totals,
            keys,
            unix_micros("sched_dep"),
            [period_start("sched_dep", DAY)],
            aggregations,
        ).select(
            *join_keys,
            col("past_count").alias(f"{scope}_past_count"),
            try_divide("past_sum", "past_count").alias(f"{scope}_past_mean"),
        )
        for scope, keys in HISTORY_SCOPES.items()
    ]
    history = reduce(lambda left, right: left.join(right, join_keys), histories)
    return lookup(flights.select("flight_id", *join_keys), history, join_keys).drop(
        *join_keys
    )


def network_stress_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's count of other same-origin departures within an hour, and its ratio to the airport mean."""
    flights = read_input(spark, data_dir, "flights").select(
        "flight_id", "origin", "sched_dep"
    )
    keys = ["origin", "sched_dep"]
    windowed = sum_within(
        flights.groupBy(*keys).count(),
        ["origin"],
        "sched_dep",
        "count",
        CONGESTION_HALF_WINDOW,
        "nearby",
    )
    congestion = materialize(
        windowed.withColumn("concurrent_departures", col("nearby") - 1)
    )
    baseline = congestion.groupBy("origin").agg(
        expr("sum(double(count) * concurrent_departures) / sum(count) AS usual")
    )
    stress = try_divide("concurrent_departures", "usual").alias("origin_stress")
    return lookup(flights, lookup(congestion, baseline, ["origin"]), keys).select(
        "flight_id", *keys, "concurrent_departures", stress
    )
