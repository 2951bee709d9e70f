"""Read uploaded CSV and JSON files, one per row, and parse their records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    isnull,
    lit,
    lower,
    ltrim,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from aerolag.functions.documents import (
    csv_cells,
    parse_csv_header,
    split_csv_lines,
    parse_json_records,
)
from aerolag.functions.text import empty_to_null, first_matching_label, strip
from aerolag.session import configure
from aerolag.sources.scratch import materialize

FILE_FORMATS = ("csv", "json")


def read_upload_folder(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the files in ``folder`` as ``airport_uploads`` rows, assigning ids in modification time order."""
    files = (
        configure(spark)
        .read.format("binaryFile")
        .load(str(folder))
        .orderBy("modificationTime", "path")
    )
    return materialize(
        files.select(
            monotonically_increasing_id().alias("upload_id"),
            col("modificationTime").alias("uploaded_at"),
            lit(kind).alias("upload_kind"),
            substring_index("path", "/", -1).alias("file_name"),
            make_valid_utf8(col("content").cast("string")).alias("file_text"),
        )
    )


def parse_upload_records(
    uploads: DataFrame, kind: str, fields: Sequence[str]
) -> DataFrame:
    """Parse uploads of the given kind into records, with ``fields`` as trimmed strings (null if missing or empty).

    The last file extension determines the format. A file without records yields one row
    whose ``record_pos`` is null and whose ``problem`` is "unsupported", "unreadable" or "empty".
    """
    file_format = col("file_format")
    text = ltrim("file_text", lit("\N{BYTE ORDER MARK}"))

    def build_csv_record(cells: Column) -> Column:
        positions = {
            name: array_position("header", name).cast("int") - 1 for name in fields
        }
        return struct(
            *[get(cells, position).alias(name) for name, position in positions.items()]
        )

    csv_rows = transform(F.slice("lines", 2, size("lines")), csv_cells)
    rejection_rules = {
        "unsupported": ~file_format.isin(*FILE_FORMATS),
        "unreadable": isnull("records"),
        "empty": size("records") == 0,
    }
    file_columns = ["upload_id", "file_name", "file_format", "problem"]
    return (
        uploads.filter(col("upload_kind") == kind)
        .withColumn(
            "file_format", lower(regexp_extract("file_name", r"\.([^.]*)\z", 1))
        )
        .withColumn("lines", when(file_format == "csv", split_csv_lines(text)))
        .withColumn("header", parse_csv_header(get("lines", 0)))
        .withColumn(
            "records",
            when(file_format == "json", parse_json_records(text, fields)).otherwise(
                transform(csv_rows, build_csv_record)
            ),
        )
        .withColumn("problem", first_matching_label(rejection_rules))
        .select(
            *file_columns, posexplode_outer("records").alias("record_pos", "record")
        )
        .select(
            *file_columns,
            "record_pos",
            *[empty_to_null(strip(f"record.{name}")).alias(name) for name in fields],
        )
    )


def get_rejected_files(records: DataFrame) -> DataFrame:
    """Return the files for which ``parse_upload_records`` produced no records, with the rejection reason."""
    return records.filter(isnull("record_pos")).select(
        "upload_id", "file_name", col("problem").alias("reason")
    )
