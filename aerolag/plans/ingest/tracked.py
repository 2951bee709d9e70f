"""Ingest tracked flight summaries from the second provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lower, struct, upper

from aerolag.functions.text import empty_to_null, first_matching_label
from aerolag.functions.times import HOUR, SECOND, parse_instant, whole_units_between
from aerolag.operators.joins import flag_membership
from aerolag.operators.keyed import first_per_key
from aerolag.operators.spans import nearest_spans, filter_to_nearby_buckets
from aerolag.session import run_in_parallel
from aerolag.sources.inputs import read_input
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output

# Deduplication key for tracked flights, compared with null-safe equality.
TRACKED_KEY = ("flight_number", "actual_dep", "actual_arr", "origin", "dest")

# Maximum gap between a take-off and a scheduled departure for them to match as the same flight.
TAKEOFF_TOLERANCE = 2 * HOUR


def validate_summaries(summaries: DataFrame, airports: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid summaries."""
    rejection_rules = {
        "missing_destination": empty_to_null("dest_iata").isNull(),
        "unknown_destination": ~col("_dest_known"),
        "missing_origin": isnull("orig_iata"),
    }
    flagged = flag_membership(
        summaries, upper("dest_iata"), airports.select("iata_code"), "_dest_known"
    )
    return flagged.withColumn("reason", first_matching_label(rejection_rules)).drop(
        "_dest_known"
    )


def deduplicate_tracked_flights(validated: DataFrame) -> DataFrame:
    """Parse the valid summaries into typed rows and keep the first record for each flight."""
    parsed = validated.filter(isnull("reason")).select(
        "record_id",
        "flight_number",
        col("reg").alias("tail_number"),
        "operating_as",
        "painted_as",
        parse_instant(col("datetime_takeoff")).alias("actual_dep"),
        parse_instant(col("datetime_landed")).alias("actual_arr"),
        col("orig_iata").alias("origin"),
        "orig_icao",
        col("dest_iata").alias("dest"),
        "dest_icao",
        parse_instant(col("first_seen")).alias("first_seen"),
        parse_instant(col("last_seen")).alias("last_seen"),
        "flight_ended",
    )
    return first_per_key(parsed, TRACKED_KEY, ["record_id"])


def read_tracked_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validated, deduplicated tracked flights, equivalent to an initial load into an empty table."""
    return deduplicate_tracked_flights(_read_validated_summaries(spark, data_dir))


def tracked_flight_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new tracked flights and return the full table. Existing rows are never updated."""
    output = Output(spark, out_dir)
    validated = _read_validated_summaries(spark, data_dir)
    flights = deduplicate_tracked_flights(validated)
    table = output.table("tracked_flights", flights.schema)
    existing_keys = table.read().select(struct(*TRACKED_KEY).alias("stored_key"))
    run_in_parallel(
        spark,
        lambda: table.add(
            flights.join(
                existing_keys, struct(*TRACKED_KEY) == col("stored_key"), "left_anti"
            )
        ),
        lambda: output.save(
            "skipped_tracked_flights", validated.filter(isnotnull("reason")).distinct()
        ),
    )
    return table.read()


def tracked_departure_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each observed take-off to the nearest scheduled flight to cross-check the stored delays."""
    join_keys = ["flight_number", "origin", "dest"]
    lowercase_keys = [lower(name).alias(name) for name in join_keys]
    takeoffs = materialize(
        read_tracked_flights(spark, data_dir).select(
            "record_id", *lowercase_keys, "actual_dep"
        )
    )
    flights = read_input(spark, data_dir, "flights").select(
        *lowercase_keys, "sched_dep", "flight_id", "delay_min"
    )
    candidates = filter_to_nearby_buckets(
        flights, "sched_dep", takeoffs, "actual_dep", join_keys, TAKEOFF_TOLERANCE
    )
    schedule = first_per_key(candidates, [*join_keys, "sched_dep"], ["flight_id"])
    return (
        nearest_spans(schedule, join_keys, "sched_dep", TAKEOFF_TOLERANCE)
        .measured()
        .join_to(takeoffs, "actual_dep")
        .select(
            "record_id",
            "flight_id",
            "sched_dep",
            col("delay_min").alias("stored_delay_min"),
            whole_units_between("sched_dep", "actual_dep", SECOND).alias(
                "takeoff_lag_seconds"
            ),
        )
    )


def _read_validated_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_summaries(
        read_input(spark, data_dir, "tracked_flights"),
        read_input(spark, data_dir, "airports"),
    )
