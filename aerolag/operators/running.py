"""Running totals and row numbers over groups too large for one task.

The caller defines blocks: contiguous ranges of the sort order, such as the date of a timestamp. Windows
are partitioned by block, and the window over the whole group processes only one summary row per block.
Group and block values must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from aerolag.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(expression: str) -> RunningAggregate:
    """Build a running sum of a SQL expression, which is 0 when there are no values."""
    return RunningAggregate(
        expr(expression),
        F.sum,
        lambda left, right: zeroifnull(left) + zeroifnull(right),
    )


def running_max(expression: str) -> RunningAggregate:
    """Build a running maximum of a SQL expression, which is null when there are no values."""
    return RunningAggregate(expr(expression), F.max, greatest)


def aggregate_preceding(
    rows: DataFrame,
    group_cols: Sequence[str],
    position: Column,
    blocks: Sequence[Column],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add ``aggregates`` over the rows in the same group with a strictly lower integer ``position``.

    ``blocks`` are ordered from fine to coarse; each additional level partitions the previous level's summaries.
    """

    def apply_frame(window: WindowSpec) -> WindowSpec:
        return window.orderBy(position).rangeBetween(Window.unboundedPreceding, -1)

    return _accumulate(rows, group_cols, apply_frame, blocks, aggregates)


def aggregate_preceding_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    blocks: Sequence[Column],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Like ``aggregate_preceding``, but for any ``order`` without ties."""
    return _accumulate(
        rows, group_cols, _preceding_rows_frame(order), blocks, aggregates
    )


def number_rows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    blocks: Sequence[Column],
    name: str,
) -> DataFrame:
    """Add column ``name`` with the zero-based row number within each group, sorted by ``order``."""
    return aggregate_preceding_rows(rows, group_cols, order, blocks, {name: total("1")})


def aggregate_preceding_by_ranges(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Like ``aggregate_preceding_rows``, but with Spark's range partitions as blocks.

    Use this when no column gives balanced blocks, e.g. when most rows may share one timestamp. Spark
    balances the ranges by sampling, so they are materialized to keep a new sample from moving the boundaries.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_cols, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    return aggregate_preceding_rows(
        partitioned, group_cols, order, [col("_range")], aggregates
    ).drop("_range")


def number_by_ranges(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Like ``number_rows``, but with range partitions as blocks (see ``aggregate_preceding_by_ranges``)."""
    return aggregate_preceding_by_ranges(rows, group_cols, order, {name: total("1")})


def id_blocks(column: str) -> list[Column]:
    """Return blocks for unique 64-bit IDs that cap each window partition at 2**16 rows for any ID distribution."""
    return [shiftright(column, bits) for bits in (16, 32, 48)]


def generate_ids_after(existing_df: DataFrame, column: str) -> Column:
    """Generate IDs above the maximum in ``existing_df``. They increase in a DataFrame's sort order, with gaps."""
    return (
        zeroifnull(existing_df.agg(F.max(column)).scalar())
        + 1
        + monotonically_increasing_id()
    )


def with_blocks(rows: DataFrame, blocks: Mapping[str, Column]) -> DataFrame:
    """Add block columns to rows that will be both aggregated and joined back to their summaries.

    The null filter is explicit because Spark would infer it for only one branch, preventing shuffle reuse.
    """
    return rows.withColumns(dict(blocks)).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in blocks)
    )


def join_summaries(
    rows: DataFrame, summaries: DataFrame, block: Sequence[str]
) -> DataFrame:
    """Sort-merge join one summary per block to rows that a window has already partitioned and sorted by ``block``."""
    return rows.join(summaries.hint("merge"), list(block))


def _preceding_rows_frame(
    order: Sequence[Column | str],
) -> Callable[[WindowSpec], WindowSpec]:
    return lambda window: window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _accumulate(
    rows: DataFrame,
    group_cols: Sequence[str],
    apply_frame: Callable[[WindowSpec], WindowSpec],
    blocks: Sequence[Column],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    def build_window_aggs(partition_cols: Sequence[str]) -> dict[str, Column]:
        window = apply_frame(Window.partitionBy(*partition_cols))
        return {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }

    if not blocks:
        return rows.withColumns(build_window_aggs(group_cols))

    block_cols = [f"_block{level}" for level in range(len(blocks), 0, -1)]
    block, *coarser_blocks = block_cols
    rows_with_blocks = with_blocks(rows, dict(zip(block_cols, blocks, strict=True)))
    partial_cols = {name: f"_carried_{name}" for name in aggregates}
    summaries = rows_with_blocks.groupBy(*group_cols, *block_cols).agg(
        *[
            agg.aggregate(agg.value).alias(partial_cols[name])
            for name, agg in aggregates.items()
        ]
    )
    prefix_aggs = _accumulate(
        summaries,
        group_cols,
        _preceding_rows_frame([block]),
        [col(name) for name in coarser_blocks],
        {
            partial_cols[name]: replace(agg, value=col(partial_cols[name]))
            for name, agg in aggregates.items()
        },
    )
    combined = {
        name: agg.combine(col(partial_cols[name]), col(name))
        for name, agg in aggregates.items()
    }
    joined = join_summaries(
        rows_with_blocks.withColumns(build_window_aggs([*group_cols, block])),
        prefix_aggs.drop(*coarser_blocks),
        [*group_cols, block],
    )
    return joined.withColumns(combined).selectExpr(
        *dict.fromkeys([*rows.columns, *aggregates])
    )
