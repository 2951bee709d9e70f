"""Time-based joins: nearest reading, sliding window and next event.

Each join takes a timeline with one row per key and timestamp and computes the spans (time intervals)
over which the result is constant. The large table is then joined to the spans on key and time bucket. It
is never sorted, grouped or exploded, and a hot key is spread across its buckets. A row is compared
only with the spans in its bucket, and ``Spans.measured`` subdivides the buckets of a dense timeline.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    to_date,
    unix_micros,
    when,
    zeroifnull,
)

from aerolag.functions.times import DAY, HOUR, floor_to, period_start
from aerolag.operators.joins import lookup, measured, measure_and_broadcast
from aerolag.operators.running import RunningAggregate
from aerolag.session import run_in_parallel
from aerolag.sources.scratch import materialize

DEFAULT_BUCKET_WIDTH = 4 * HOUR

# Buckets with more than CROWDED_BUCKET spans are split into equal-width cells of about SPANS_PER_CELL spans.
CROWDED_BUCKET = 64
SPANS_PER_CELL = 8


@dataclass(frozen=True)
class Spans:
    """Per-key values with validity intervals, stored as one row for each bucket that a span overlaps."""

    pieces: DataFrame
    key: tuple[str, ...]
    bucket: int
    cell_widths: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        first: Column,
        last: Column,
        bucket: int = DEFAULT_BUCKET_WIDTH,
    ) -> Spans:
        """Build spans where each row is valid from ``first`` to ``last``, both inclusive and in epoch microseconds."""
        pieces = (
            rows.withColumns({"_first": first, "_last": last})
            .filter("_first <= _last")
            .withColumn(
                "_bucket", explode(_period_starts(col("_first"), col("_last"), bucket))
            )
            .drop("_block")
        )
        return cls(pieces, tuple(key), bucket)

    def measured(self) -> Spans:
        """Materialize the spans, subdivide dense buckets, and broadcast the result if it is small enough.

        Spans with the same key must not overlap.
        """
        pieces = materialize(self.pieces)
        bucket_key = [*self.key, "_bucket"]
        dense_buckets = (
            pieces.groupBy(*bucket_key).count().filter(col("count") > CROWDED_BUCKET)
        )
        unsplit, no_dense_buckets = run_in_parallel(
            pieces.sparkSession,
            lambda: measure_and_broadcast(pieces),
            dense_buckets.isEmpty,
        )
        if no_dense_buckets:
            return replace(self, pieces=unsplit)

        width = ceil(self.bucket * SPANS_PER_CELL / col("count")).alias("_width")
        cell_widths = measured(dense_buckets.select(*bucket_key, width))
        bucket_start = col("_bucket")
        first_cell = self._cell(greatest("_first", bucket_start), bucket_start)
        cells = sequence(
            first_cell,
            least("_last", bucket_start + (self.bucket - 1)),
            self._cell_width(),
        )
        subdivided = (
            pieces.join(cell_widths, bucket_key, "left")
            .withColumn("_bucket", explode(cells))
            .drop("_width")
        )
        return replace(self, pieces=measured(subdivided), cell_widths=cell_widths)

    def packed(self, name: str, columns: Sequence[str]) -> Spans:
        """Return the spans with ``columns`` packed into the struct column ``name``, ignoring any that are missing."""
        existing_cols = [column for column in self.pieces.columns if column in columns]
        pieces = self.pieces.selectExpr(
            "*", f"struct({', '.join(existing_cols)}) AS {name}"
        )
        return replace(self, pieces=pieces.drop(*existing_cols))

    def join_to(
        self,
        rows: DataFrame,
        time: str,
        key: Sequence[str] | None = None,
        prefix: str = "",
        how: str = "left",
    ) -> DataFrame:
        """Join ``rows`` to the values valid at their ``time``, prepending ``prefix`` to the new column names.

        ``key`` names the join key columns in ``rows`` if they differ from those of the spans.
        """
        aliases = {
            name: f"_span_{name}" for name in (*self.key, "_bucket", "_first", "_last")
        }
        key_pairs = zip(key or self.key, self.key, strict=True)
        key_conditions = [
            col(row_key) == col(aliases[span_key]) for row_key, span_key in key_pairs
        ]
        ts = unix_micros(time)
        bucket = period_start(time, self.bucket)
        if self.cell_widths is not None:
            widths = self.cell_widths.withColumnsRenamed(aliases)
            rows = rows.join(
                widths, [*key_conditions, bucket == col(aliases["_bucket"])], "left"
            ).drop(*aliases.values())
            bucket = self._cell(ts, bucket)
        pieces = self.pieces.toDF(
            *[aliases.get(name, prefix + name) for name in self.pieces.columns]
        )
        time_conditions = [
            bucket == col(aliases["_bucket"]),
            ts.between(col(aliases["_first"]), col(aliases["_last"])),
        ]
        return rows.join(pieces, [*key_conditions, *time_conditions], how).drop(
            "_width", *aliases.values()
        )

    def _cell_width(self) -> Column:
        return coalesce("_width", lit(self.bucket))

    def _cell(self, ts: Column, bucket_start: Column) -> Column:
        return ts - pmod(ts - bucket_start, self._cell_width())


def nearest_spans(
    timeline: DataFrame, key: Sequence[str], time: str, tolerance: int
) -> Spans:
    """Build spans for an as-of join to the nearest row per key within ``tolerance``. Ties go to the earlier row."""
    ts = unix_micros(time)
    window = Window.partitionBy(*key, "_block").orderBy(time)
    lower_bound = shiftright(lag(ts).over(window) + ts, 1) + 1
    upper_bound = shiftright(ts + lead(ts).over(window), 1)
    return Spans.of(
        _explode_by_day(timeline, ts - tolerance, ts + tolerance),
        key,
        first=greatest(ts - tolerance, lower_bound, col("_block")),
        last=least(ts + tolerance, upper_bound, col("_block") + (DAY - 1)),
    )


def window_spans(
    timeline: DataFrame,
    key: Sequence[str],
    time: str,
    before: int,
    after: int,
    aggregates: Mapping[str, RunningAggregate],
) -> Spans:
    """Build spans of ``aggregates`` over the inclusive sliding window ``[t - before, t + after]`` for every time ``t``.

    The result only changes when a row enters or exits the window. With buckets as wide as the window, it
    combines the rows that have already entered in this bucket with those that exit later in it. This needs
    two running aggregates regardless of the window's row count. Times with an empty window may have no span.
    """
    width = before + after + 1
    entry_ts = unix_micros(time) - after
    # The third change point ensures that a span begins at the start of the bucket in which the row exits.
    change_points = posexplode(
        array(entry_ts, entry_ts + width, floor_to(entry_ts + width, width))
    ).alias("_kind", "_first")
    bucket_window = Window.partitionBy(*key, "_bucket")
    ordered_window = bucket_window.orderBy("_first")
    cumulative_window = ordered_window.rangeBetween(Window.unboundedPreceding, 0)
    following_window = bucket_window.orderBy(desc("_first")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_entry = col("_kind") == 0
    is_exit = col("_kind") == 1

    def build_sliding_agg(agg: RunningAggregate) -> Column:
        entered_agg = agg.aggregate(when(is_entry, agg.value)).over(cumulative_window)
        return agg.combine(
            agg.aggregate(when(is_exit, agg.value)).over(following_window), entered_agg
        )

    pieces = (
        timeline.select("*", change_points)
        .withColumn("_bucket", floor_to(col("_first"), width))
        .select(
            *key,
            "_bucket",
            "_first",
            (
                coalesce(lead("_first").over(ordered_window), col("_bucket") + width)
                - 1
            ).alias("_last"),
            *[build_sliding_agg(agg).alias(name) for name, agg in aggregates.items()],
        )
    )
    return Spans(pieces.filter("_first <= _last"), tuple(key), width)


def upcoming_spans(
    timeline: DataFrame, key: Sequence[str], time: str, group_cols: Sequence[str] = ()
) -> Spans:
    """Build spans for a forward as-of join to the next strictly later row per key on the same UTC day.

    With ``group_cols``, the next row is found separately for each combination of those columns, so a
    timestamp matches one row per group.
    """
    ts = unix_micros(time)
    prev_ts = lag(ts).over(
        Window.partitionBy(*key, to_date(time), *group_cols).orderBy(time)
    )
    return Spans.of(
        timeline, key, first=coalesce(prev_ts, floor_to(ts, DAY)), last=ts - 1
    )


def sum_within(
    timeline: DataFrame,
    key: Sequence[str],
    time: str,
    value: str,
    radius: int,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the per-key rolling sum of ``value`` within ``radius`` of each row's time."""
    ts = unix_micros(time)
    window = Window.partitionBy(*key, "_block").orderBy(ts)

    def sum_up_to(offset: int) -> Column:
        return zeroifnull(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset))
        )

    # Subtracting two running totals takes one pass; a sliding frame would be recomputed for every row.
    summed = _explode_by_day(timeline, ts - radius, ts + radius).withColumn(
        name, sum_up_to(radius) - sum_up_to(-radius - 1)
    )
    return summed.filter(floor_to(ts, DAY) == col("_block")).drop("_block")


def filter_to_nearby_buckets(
    rows: DataFrame,
    time: str,
    other_df: DataFrame,
    other_time: str,
    key: Sequence[str],
    radius: int,
) -> DataFrame:
    """Filter ``rows`` to the time buckets within ``radius`` of a row in ``other_df`` with the same key."""
    ts = unix_micros(other_time)
    buckets = explode(_period_starts(ts - radius, ts + radius, DEFAULT_BUCKET_WIDTH))
    nearby_buckets = other_df.select(*key, buckets.alias("_bucket")).distinct()
    bucketed = rows.withColumn("_bucket", period_start(time, DEFAULT_BUCKET_WIDTH))
    return lookup(bucketed, nearby_buckets, [*key, "_bucket"], "left_semi").select(
        *rows.columns
    )


def _period_starts(first: Column, last: Column, width: int) -> Column:
    return sequence(floor_to(first, width), floor_to(last, width), lit(width))


def _explode_by_day(rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """Replicate each row for every day (``_block``) its range overlaps, so days can be processed independently."""
    return rows.withColumn("_block", explode(_period_starts(first, last, DAY)))
