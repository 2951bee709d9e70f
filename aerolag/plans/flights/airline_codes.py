"""Airline code validation and repair, based on the IATA-ICAO pairs observed in the flight data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from aerolag.operators.components import connected_components
from aerolag.operators.joins import lookup, measured
from aerolag.sources.inputs import read_input
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output


def count_code_pairs(flights: DataFrame) -> DataFrame:
    """Return the ``flight_count`` for each observed pair of non-empty IATA and ICAO codes."""
    return (
        flights.filter("airline_iata <> '' AND airline_icao <> ''")
        .groupBy("airline_iata", "airline_icao")
        .agg(count("*").alias("flight_count"))
    )


def map_icao_to_iata(pairs: DataFrame) -> DataFrame:
    """Map each ICAO code to the smallest IATA code paired with it, as ``chosen_iata``."""
    return pairs.groupBy("airline_icao").agg(F.min("airline_iata").alias("chosen_iata"))


def airline_icao_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill one canonical ICAO code per airline, and return the flights whose code changed.

    Each ICAO code maps to its smallest IATA code, and each IATA code is assigned the smallest ICAO code
    mapped to it, so the result is independent of row order.
    """
    table = Output(spark, out_dir).working_copy(data_dir, "flights")
    flights = table.read()
    canonical_codes = (
        map_icao_to_iata(count_code_pairs(flights))
        .groupBy(col("chosen_iata").alias("airline_iata"))
        .agg(F.min("airline_icao").alias("airline_icao"))
    )
    changed = (
        flights.withColumnRenamed("airline_icao", "old_airline_icao")
        .join(measured(canonical_codes), "airline_iata")
        .filter("airline_icao <> old_airline_icao")
    )
    table.add(changed.select(*flights.columns))
    return changed.select(
        "flight_id", "airline_iata", "old_airline_icao", "airline_icao"
    )


def airline_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code pair with its connected component; a consistent airline has one IATA and one ICAO code."""
    pairs = materialize(count_code_pairs(read_input(spark, data_dir, "flights")))
    # IATA codes that share an ICAO code are connected, so the graph only needs IATA codes as vertices.
    pairs = lookup(pairs, map_icao_to_iata(pairs), ["airline_icao"])
    components = connected_components(pairs.select("airline_iata", "chosen_iata")).toDF(
        "airline_iata", "root"
    )
    grouped = pairs.join(components, "airline_iata", "left").withColumn(
        "group_iata", coalesce("root", "airline_iata")
    )
    group_sizes = grouped.groupBy("group_iata").agg(
        count_distinct("airline_iata").alias("iata_count"),
        count_distinct("airline_icao").alias("icao_count"),
    )
    return lookup(grouped, group_sizes, ["group_iata"]).select(
        "airline_iata",
        "airline_icao",
        "flight_count",
        "group_iata",
        "iata_count",
        "icao_count",
    )
