"""Helpers for joining a large, possibly skewed table to a smaller one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from aerolag.sources.scratch import materialize

# Broadcast threshold, compared with a table's estimated uncompressed size in bytes.
BROADCAST_LIMIT_SETTING = "spark.aerolag.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return an upper bound on each row's in-memory size in bytes. The schema must be flat."""
    fields = rows.schema.fields
    if nested_cols := [
        field.name for field in fields if not isinstance(field.dataType, AtomicType)
    ]:
        raise TypeError(f"cannot measure the nested columns {nested_cols}")
    varlen_cols = [
        field.name
        for field in fields
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    fixed_bytes = 8 * (len(fields) + len(varlen_cols) + len(fields) // 64 + 1)
    return expr(
        " + ".join(
            [
                f"{fixed_bytes}L",
                *[f"coalesce(octet_length(`{name}`), 0)" for name in varlen_cols],
            ]
        )
    )


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the threshold; otherwise the join shuffles ``rows``."""
    threshold = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    return broadcast(rows) if size_bytes <= threshold else rows


def measure_and_broadcast(rows: DataFrame) -> DataFrame:
    """Estimate the size of a table that is cheap to scan, and broadcast it if it is within the threshold."""
    return broadcast_if_small(
        rows, rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0
    )


def measured(rows: DataFrame) -> DataFrame:
    """Materialize the small side of a join and broadcast it if it is within the threshold.

    Adaptive query execution would also choose a broadcast join, but only after starting to shuffle the large side.
    """
    return measure_and_broadcast(materialize(rows))


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a ``table`` aggregated by that key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, and
    a table grouped by the join key is not reshuffled. Adding the key's hash to the join keys forces that shuffle.
    """
    key_hash = xxhash64(*key)
    joined = rows.withColumn("_digest", key_hash).join(
        table.withColumn("_digest", key_hash), [*key, "_digest"], how
    )
    return joined.drop("_digest")


def flag_membership(
    rows: DataFrame, value: Column, reference_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether ``value`` is in ``reference_df``, a single column of distinct values."""
    joined = rows.join(reference_df.toDF("_known"), value == col("_known"), "left")
    return joined.withColumn(flag_col, isnotnull("_known")).drop("_known")


def within_range_of(
    column: str, other: DataFrame, other_column: str | None = None, margin: int = 0
) -> Column:
    """Build a predicate for timestamps within the min/max range of ``other``, padded by ``margin`` microseconds.

    The bounds are collected eagerly. As literals they can be pushed down to every scan below the filter,
    which then skips row groups outside the range.
    """
    epoch_micros = unix_micros(other_column or column)
    bounds = other.agg(
        F.min(epoch_micros) - margin, F.max(epoch_micros) + margin
    ).first()
    return col(column).between(
        *[timestamp_micros(lit(bound).cast("long")) for bound in bounds]
    )
