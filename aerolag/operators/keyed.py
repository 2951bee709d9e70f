"""Deduplicate rows by key.

These functions use aggregations rather than windows. Partial aggregation reduces each key to one row per
task before the shuffle, so heavily duplicated keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order``, preserving nulls, with ``extra_aggs`` over all the key's rows."""
    return _one_per_key(df, key, order, "max_by", extra_aggs)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order``, preserving nulls, with ``extra_aggs`` over all the key's rows."""
    return _one_per_key(df, key, order, "min_by", extra_aggs)


def _one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: str,
    extra_aggs: dict[str, Column],
) -> DataFrame:
    value_cols_sql = ", ".join(name for name in df.columns if name not in key)
    selected_row = expr(
        f"{agg_func}(struct({value_cols_sql}), struct({', '.join(order)})) AS _chosen"
    )
    aggregated = df.groupBy(*key).agg(
        selected_row, *[agg.alias(name) for name, agg in extra_aggs.items()]
    )
    return aggregated.selectExpr(
        *[name if name in key else f"_chosen.{name}" for name in df.columns],
        *extra_aggs,
    )
