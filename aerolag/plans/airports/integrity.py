"""Referential integrity check for airport codes used in other tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from aerolag.sources.inputs import TABLES_WITH_DUPLICATES, read_input

# Table name -> {foreign key column: referenced column in the airport table}.
AIRPORT_FOREIGN_KEYS = {
    "flights": {"origin": "iata_code", "dest": "iata_code"},
    "weather_hours": {"iata_code": "iata_code", "icao_code": "icao_code"},
    "tracked_flights": {"orig_iata": "iata_code", "dest_iata": "iata_code"},
}


def airport_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned airport codes per source column, each with its row count and lowest row ID."""
    valid_codes = read_input(spark, data_dir, "airports").unpivot(
        [], ["iata_code", "icao_code"], "target", "airport_code"
    )

    def find_orphaned_codes(table: str) -> DataFrame:
        df = read_input(spark, data_dir, table)
        stack_rows = [
            f"'{table}.{column}', '{target}', {column}"
            for column, target in AIRPORT_FOREIGN_KEYS[table].items()
        ]
        codes = df.selectExpr(
            f"{df.columns[0]} AS id",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (source_column, target, airport_code)",
        )
        orphaned = codes.filter(isnotnull("airport_code")).join(
            valid_codes, ["target", "airport_code"], "left_anti"
        )
        return orphaned.distinct() if table in TABLES_WITH_DUPLICATES else orphaned

    return (
        reduce(DataFrame.union, map(find_orphaned_codes, AIRPORT_FOREIGN_KEYS))
        .groupBy("source_column", "airport_code")
        .agg(count("*").alias("row_count"), F.min("id").alias("first_id"))
    )
