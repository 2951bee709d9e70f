"""Validation rules for airport records."""

from __future__ import annotations

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, length

from aerolag.functions.text import all_matching_labels, parse_decimal
from aerolag.sources.inputs import read_input_repartitioned
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output
from aerolag.sources.uploads import get_rejected_files, parse_upload_records

log = logging.getLogger(__name__)

# Maximum column lengths in the airport table, in characters.
MAX_LENGTHS = {"airport_name": 255, "icao_code": 4, "iata_code": 3, "country_code": 2}

# Field labels used in validation errors. Each coordinate also has its maximum absolute value.
REQUIRED_TEXT = {
    "airport_name": "Name",
    "icao_code": "ICAO code",
    "iata_code": "IATA code",
}
COORDINATES = {"latitude_deg": ("Latitude", 90), "longitude_deg": ("Longitude", 180)}


def exceeds_max_length(*columns: str) -> Column:
    """Return whether any of ``columns`` exceeds its maximum length in the airport table."""
    return reduce(or_, [length(name) > MAX_LENGTHS[name] for name in columns])


def validation_errors() -> Column:
    """Return an array of user-facing error messages for a record's missing or out-of-range fields."""
    rules = {
        f"{label} is required": isnull(column)
        for column, label in REQUIRED_TEXT.items()
    }
    for column, (label, limit) in COORDINATES.items():
        rules[f"{label} is required"] = isnull(column)
        rules[f"{label} must be between -{limit} and {limit}"] = F.abs(column) > limit
    return all_matching_labels(rules)


def read_uploads(
    uploads: DataFrame, kind: str, fields: list[str], output: Output
) -> DataFrame:
    """Parse uploads of the given ``kind`` into records. Files with no records are listed in ``refused_<kind>_files``."""
    parsed = materialize(parse_upload_records(uploads, kind, fields))
    rejected_files = output.save(f"refused_{kind}_files", get_rejected_files(parsed))
    log.info(
        "%d uploaded %s files are unsupported, unreadable or empty",
        rejected_files.count(),
        kind,
    )
    return parsed.filter(isnotnull("record_pos"))


def validate_uploads(uploads: DataFrame, output: Output) -> DataFrame:
    """Parse the uploaded airport files into typed records and add their validation ``errors``."""
    records = read_uploads(
        uploads, "airports", ["name", "icao_code", "iata_code", *COORDINATES], output
    )
    return records.select(
        "upload_id",
        "record_pos",
        col("name").alias("airport_name"),
        "icao_code",
        "iata_code",
        *[parse_decimal(name).alias(name) for name in COORDINATES],
    ).withColumn("errors", validation_errors())


def airport_upload_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every record in the uploaded CSV and JSON airport files with its validation errors."""
    return validate_uploads(
        read_input_repartitioned(spark, data_dir, "airport_uploads"),
        Output(spark, out_dir),
    )
