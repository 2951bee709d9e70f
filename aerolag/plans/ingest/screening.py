"""Validate records before they are stored. Validation adds a rejection ``reason``, which is null for valid records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from aerolag.functions.text import first_matching_label
from aerolag.operators.joins import flag_membership
from aerolag.operators.keyed import last_per_key
from aerolag.sources.messages import (
    FLIGHT_RECORD,
    PREDICTION_RECORD,
    WEATHER_RECORD,
    RecordFormat,
)
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Table


def validate_flights(records: DataFrame, airports: DataFrame) -> DataFrame:
    """Check that each flight has its required fields and a known origin and destination."""
    airport_codes = airports.select("iata_code")
    return _validate_records(
        records, FLIGHT_RECORD, {"origin": airport_codes, "dest": airport_codes}
    )


def validate_weather(records: DataFrame, airports: DataFrame) -> DataFrame:
    """Check that each weather reading has its required fields and known ICAO and IATA codes."""
    return _validate_records(
        records,
        WEATHER_RECORD,
        {column: airports.select(column) for column in ("icao_code", "iata_code")},
    )


def screen_predictions(records: DataFrame) -> DataFrame:
    """Check that each prediction has no missing fields."""
    return _validate_records(records, PREDICTION_RECORD, {})


def as_changes(
    records: DataFrame, table: Table, tag: str, previous: Sequence[str] = ()
) -> DataFrame:
    """Build upsert rows for a working copy from the latest decoded record per key.

    Keys already written by a later message are skipped, and updated rows keep their ids. For each column in
    ``previous``, adds ``previous_<column>`` with the stored value being replaced, or null for an insert.
    """
    id_col, *columns = table.schema.names
    incoming = records.withColumnRenamed("message_id", "last_message_id").select(
        *columns, "record_pos"
    )
    latest = materialize(
        last_per_key(incoming, table.key, ["last_message_id", "record_pos"])
    )
    previous_cols = {f"previous_{column}": col(column) for column in previous}
    matched = table.matching(latest, tag).withColumns(previous_cols)
    existing = matched.select(
        *table.key,
        id_col,
        col("last_message_id").alias("stored_message"),
        *previous_cols,
    )
    upserts = latest.join(existing, table.key, "left").filter(
        "(stored_message > last_message_id) IS NOT TRUE"
    )
    return upserts.select(id_col, *columns, *previous_cols)


def _validate_records(
    records: DataFrame,
    record_format: RecordFormat,
    known_values: Mapping[str, DataFrame],
) -> DataFrame:
    rejection_rules = {
        f"missing_{field.column}": isnull(field.column)
        for field in record_format.fields
        if field.required
    }
    flagged = records
    for column, reference in known_values.items():
        flagged = flag_membership(flagged, col(column), reference, f"_known_{column}")
        rejection_rules[f"unknown_{column}"] = ~col(f"_known_{column}")
    return flagged.select(
        *records.columns, first_matching_label(rejection_rules).alias("reason")
    )
