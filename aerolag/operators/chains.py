"""Resolve chains of sequentially dependent decisions in parallel using pointer doubling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, shiftright

from aerolag.operators.joins import lookup
from aerolag.operators.running import (
    running_max,
    aggregate_preceding,
    aggregate_preceding_rows,
    total,
)
from aerolag.sources.scratch import materialize, materialize_and_count


def follow_pointers(
    starts: DataFrame, pointers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return every ``_at`` reachable via ``pointers`` from ``starts``, which has one row per key.

    Each pointer must link an ``_at`` to a greater ``_next``. The jump distance doubles on every iteration,
    so a chain of n steps takes O(log n) iterations.
    """
    visited = starts.select(*keys, "_at")
    pointers, pointer_count = materialize_and_count(
        pointers.select(*keys, "_at", "_next")
    )
    while pointer_count:
        visited = materialize(
            visited.union(visited.join(pointers, [*keys, "_at"]).select(*keys, "_next"))
        )
        next_hops = pointers.toDF(*keys, "_via", "_next")
        doubled = lookup(
            pointers.toDF(*keys, "_at", "_via"), next_hops, [*keys, "_via"], "inner"
        )
        pointers, pointer_count = materialize_and_count(
            doubled.select(*keys, "_at", "_next")
        )
    return visited


def split_greedily(
    df: DataFrame, keys: Sequence[str], max_rows: int, weight_limit: int
) -> DataFrame:
    """Greedily group consecutive rows into pieces and return the ``piece_no`` of each ``position``.

    Within a key, rows need a contiguous zero-based ``position``, a positive ``weight`` and its exclusive
    prefix sum ``weight_before``. Each piece has at most ``max_rows`` rows with a total weight below
    ``weight_limit``, but always contains at least one row.
    """
    ends = df.selectExpr(
        *keys, "weight_before + weight AS _load", "position + 1 AS _rows"
    )
    limits = df.selectExpr(
        *keys, f"weight_before + {weight_limit} AS _load", "position AS _at"
    )
    load = col("_load")
    events = ends.unionByName(limits, allowMissingColumns=True)
    max_ends = aggregate_preceding(
        events, keys, load, [floor(load / weight_limit)], {"_fit": running_max("_rows")}
    )
    next_start = expr(f"least(greatest(_fit, _at + 1), _at + {max_rows})")
    pointers = max_ends.filter("_at IS NOT NULL").withColumn("_next", next_start)
    piece_starts = follow_pointers(limits.filter("_at = 0"), pointers, keys)

    piece_ends = piece_starts.selectExpr(
        *keys, "_at - 1 AS position", "1 AS _ends_piece"
    )
    flagged = df.select(*keys, "position").join(piece_ends, [*keys, "position"], "left")
    blocks = [shiftright("position", 16)]
    return aggregate_preceding_rows(
        flagged, keys, ["position"], blocks, {"piece_no": total("_ends_piece")}
    ).drop("_ends_piece")
