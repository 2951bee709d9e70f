"""Corpus tables and helpers shared by all document operators.

A data directory stores each table as ``<name>.parquet``:

- ``documents``: ``doc_id``, ``text``, ``source`` and any other columns
- ``labels``: ``doc_id``, ``quality`` and ``toxic`` (0 or 1), for a subset of the documents
- ``pages``: ``page_id``, ``url``, ``html``
- ``embeddings``: ``vec_id``, ``embedding``

Operators select the columns they need before adding their own, so extra columns cannot cause name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from aerolag.session import configure
from aerolag.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return configure(spark).read.parquet(input_path(data_dir, table_name))


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)


def row_key(id_column: str, *value_columns: Column | str) -> Column:
    """Build a compact join key that distinguishes rows even if their ids are duplicated or null."""
    return struct(
        col(id_column).alias("id"), xxhash64(*value_columns).alias("hash")
    ).alias("key")


def repeat_rows(df: DataFrame, key: Column, repeat_counts: DataFrame) -> DataFrame:
    """For each ``key`` in ``repeat_counts``, replicate one matching row of ``df`` by the count in ``times``."""
    deduplicated_df = df.select(key, struct("*").alias("row")).dropDuplicates(["key"])
    matched_df = deduplicated_df.join(repeat_counts.select("key", "times"), "key")
    return matched_df.select(inline(array_repeat("row", col("times").cast("int"))))
