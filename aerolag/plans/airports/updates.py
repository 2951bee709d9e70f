"""Backfill the cities and countries of existing airports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lower, upper, when

from aerolag.functions.text import empty_to_null
from aerolag.operators.keyed import first_per_key, last_per_key
from aerolag.plans.airports.validation import read_uploads
from aerolag.session import run_in_parallel
from aerolag.sources.inputs import read_input, read_input_repartitioned
from aerolag.sources.tables import Output

log = logging.getLogger(__name__)


def airport_city_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update cities from the uploaded city files by ICAO code, and return every airport's old and new city.

    The latest record for each code is used. Cities from JSON files are lowercased; those from CSV keep their case.
    """
    output = Output(spark, out_dir)
    table = output.working_copy(data_dir, "airports")
    airports = table.read()
    records = read_uploads(
        read_input_repartitioned(spark, data_dir, "airport_uploads"),
        "cities",
        ["icao", "city_served"],
        output,
    )
    city = when(col("file_format") == "json", lower("city_served")).otherwise(
        col("city_served")
    )
    city_updates = records.select(
        "upload_id",
        "record_pos",
        col("icao").alias("icao_code"),
        city.alias("new_city"),
    )
    latest_updates = last_per_key(
        city_updates.dropna(), ["icao_code"], ["upload_id", "record_pos"]
    )
    updated = airports.join(latest_updates, "icao_code", "left").withColumns(
        {"old_city": col("city"), "city": coalesce("new_city", "city")}
    )
    written = table.add(
        updated.filter(isnotnull("upload_id")).select(*airports.columns)
    )
    log.info("Updated the city of %d airports", written.count())
    return updated.select("airport_id", "icao_code", "old_city", "city", "upload_id")


def airport_country_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh country codes from the first directory entry matching each airport's IATA code.

    Returns every airport's outcome. Unresolved IATA codes are saved for follow-up.
    """
    output = Output(spark, out_dir)
    table = output.working_copy(data_dir, "airports")
    airports = table.read()
    entries = read_input(spark, data_dir, "airport_directory").select(
        "entry_id",
        lower("code_iata_airport").alias("entry_code"),
        upper(empty_to_null("code_iso2_country")).alias("found"),
    )
    first_entries = first_per_key(entries, ["entry_code"], ["entry_id"])
    new_code = col("found")
    old_code = col("country_code")
    resolved = airports.join(
        first_entries, lower("iata_code") == col("entry_code"), "left"
    ).withColumns(
        {
            "outcome": when(new_code.isNull(), "not_found")
            .when(new_code == old_code, "unchanged")
            .otherwise("updated"),
            "old_country_code": old_code,
            "country_code": coalesce(new_code, old_code),
        }
    )
    run_in_parallel(
        spark,
        lambda: table.add(
            resolved.filter("outcome = 'updated'").select(*airports.columns)
        ),
        lambda: output.save(
            "unresolved_airports",
            resolved.filter("outcome = 'not_found'").select("iata_code"),
        ),
    )
    return resolved.select(
        "airport_id", "iata_code", "old_country_code", "country_code", "outcome"
    )
