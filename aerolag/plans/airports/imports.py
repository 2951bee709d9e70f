"""Import airports from uploaded files and from the provider's directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    isnull,
    least,
    lit,
    size,
    upper,
    when,
)

from aerolag.functions.text import empty_to_null, first_matching_label
from aerolag.operators.claims import resolve_unique_conflicts
from aerolag.operators.joins import flag_membership, lookup
from aerolag.operators.running import generate_ids_after
from aerolag.plans.airports.validation import (
    COORDINATES,
    MAX_LENGTHS,
    REQUIRED_TEXT,
    exceeds_max_length,
    validate_uploads,
    validation_errors,
)
from aerolag.session import run_in_parallel
from aerolag.sources.inputs import read_input, read_input_repartitioned
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output, Table

UNIQUE_CODES = ("icao_code", "iata_code")

_UPLOAD_ORDER = ["upload_id", "record_pos"]


def classify_directory_entries(directory: DataFrame, airports: DataFrame) -> DataFrame:
    """Map each directory entry to the airport schema and add its import ``outcome``."""
    entries = directory.select(
        "entry_id",
        col("name_airport").alias("airport_name"),
        upper("code_icao_airport").alias("icao_code"),
        upper("code_iata_airport").alias("iata_code"),
        upper("code_iso2_country").alias("country_code"),
        col("latitude_airport").alias("latitude_deg"),
        col("longitude_airport").alias("longitude_deg"),
    )
    required_values = [*map(empty_to_null, MAX_LENGTHS), *map(col, COORDINATES)]
    rejection_rules = {
        "existing": col("code_stored"),
        "incomplete": reduce(or_, [value.isNull() for value in required_values]),
        "invalid": (size(validation_errors()) > 0) | exceeds_max_length(*MAX_LENGTHS),
    }
    classified = _flag_existing_codes(entries, airports).withColumn(
        "refusal", first_matching_label(rejection_rules)
    )
    eligible = classified.filter(isnull("refusal"))
    for code in UNIQUE_CODES:
        classified = lookup(
            classified,
            eligible.groupBy(code).agg(F.min("entry_id").alias(f"first_{code}")),
            [code],
        )
    is_duplicate = col("entry_id") > least(*[f"first_{code}" for code in UNIQUE_CODES])
    outcome = coalesce("refusal", when(is_duplicate, "duplicate").otherwise("inserted"))
    return classified.select(*entries.columns, outcome.alias("outcome"))


def airport_directory_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert valid directory entries whose ICAO and IATA codes are both new, and return every entry's outcome."""
    output = Output(spark, out_dir)
    table = output.working_copy(data_dir, "airports")
    directory = read_input(spark, data_dir, "airport_directory")
    classified = output.save(
        "directory_outcomes", classify_directory_entries(directory, table.read())
    )
    _insert_airports(table, classified.filter("outcome = 'inserted'"), ["entry_id"])
    return classified


def import_uploads(uploads: DataFrame, table: Table, output: Output) -> DataFrame:
    """Insert uploaded airports with sequential insert semantics, and return the inserted records.

    A skipped record does not reserve its codes, so a later record can still use its non-conflicting code.
    Skipped records are saved to ``skipped_airports`` with their rejection reasons.
    """
    rejection_rules = {
        "A value is too long": exceeds_max_length(*REQUIRED_TEXT),
        "A code is already stored": col("code_stored"),
    }
    records = _flag_existing_codes(
        validate_uploads(uploads, output), table.read()
    ).withColumn(
        "reasons",
        array_compact(array_append("errors", first_matching_label(rejection_rules))),
    )
    columns = [*_UPLOAD_ORDER, *REQUIRED_TEXT, *COORDINATES]
    candidates = records.filter(size("reasons") == 0).select(*columns)
    inserted = materialize(
        resolve_unique_conflicts(candidates, *UNIQUE_CODES, _UPLOAD_ORDER)
    )

    conflict_reason = array(lit("A code was taken by an earlier record"))
    skipped = records.join(inserted, _UPLOAD_ORDER, "left_anti").select(
        *columns,
        when(size("reasons") > 0, col("reasons"))
        .otherwise(conflict_reason)
        .alias("reasons"),
    )
    run_in_parallel(
        output.spark,
        lambda: output.save("skipped_airports", skipped),
        lambda: _insert_airports(
            table, inserted.withColumn("country_code", lit("")), _UPLOAD_ORDER
        ),
    )
    return inserted


def airport_file_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert and return the valid uploaded airports with unused codes, leaving country and city unset."""
    output = Output(spark, out_dir)
    uploads = read_input_repartitioned(spark, data_dir, "airport_uploads")
    return import_uploads(uploads, output.working_copy(data_dir, "airports"), output)


def _flag_existing_codes(records: DataFrame, airports: DataFrame) -> DataFrame:
    flag_cols = [f"_stored_{code}" for code in UNIQUE_CODES]
    for code, flag_col in zip(UNIQUE_CODES, flag_cols, strict=True):
        records = flag_membership(records, col(code), airports.select(code), flag_col)
    return records.withColumn("code_stored", reduce(or_, map(col, flag_cols))).drop(
        *flag_cols
    )


def _insert_airports(table: Table, records: DataFrame, order: Sequence[str]) -> None:
    airports = table.read()
    new_airports = records.orderBy(*order).withColumns(
        {
            "airport_id": generate_ids_after(airports, "airport_id"),
            "city": lit(None).cast("string"),
        }
    )
    table.add(new_airports.select(*airports.columns))
