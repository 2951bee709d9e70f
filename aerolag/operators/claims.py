"""Resolve conflicts on two unique constraints in insertion order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from aerolag.operators.components import connected_components
from aerolag.operators.joins import lookup
from aerolag.operators.keyed import first_per_key
from aerolag.operators.running import number_by_ranges
from aerolag.sources.scratch import materialize, materialize_and_count

# Maximum number of candidate rows that a single task processes sequentially.
MAX_SERIAL_CLAIMS = 500_000


def resolve_unique_conflicts(
    claims: DataFrame,
    first: str,
    second: str,
    order: Sequence[str],
    serial_claims: int = MAX_SERIAL_CLAIMS,
) -> DataFrame:
    """Return the rows that sequential inserts in ``order`` would accept if ``first`` and ``second`` are each unique.

    A rejected row does not reserve its values, so an outcome can depend on a long chain of earlier rows,
    but only within its conflict group (the rows connected by shared values). Groups are processed in
    parallel, up to ``serial_claims`` rows each per pass. Rows that conflict with an accepted row are
    dropped, and the rest carry over to the next pass.
    """
    accepted_dfs = []
    pending, pending_count = materialize_and_count(
        first_per_key(claims, [first, second], order)
    )
    while pending_count > serial_claims:
        ranked = number_by_ranges(
            _with_conflict_groups(pending, first, second), ["_group"], order, "_place"
        )
        batch = ranked.filter(col("_place") < serial_claims).drop("_place")
        accepted_dfs.append(
            accepted := materialize(_grant_serially(batch, first, second, order))
        )
        unresolved = pending.join(accepted, first, "left_anti").join(
            accepted, second, "left_anti"
        )
        pending, pending_count = materialize_and_count(unresolved)
    accepted_dfs.append(
        _grant_serially(
            _with_conflict_groups(pending, first, second), first, second, order
        )
    )
    return reduce(DataFrame.unionByName, accepted_dfs).select(*claims.columns)


def _with_conflict_groups(claims: DataFrame, first: str, second: str) -> DataFrame:
    """Add each row's conflict group ID as ``_group``.

    A shared ``second`` value connects its ``first`` values, so the graph only needs ``first`` values as nodes.
    """
    edges = lookup(
        claims, claims.groupBy(second).agg(F.min(first).alias("_least")), [second]
    )
    components = connected_components(edges.select(first, "_least")).toDF(
        first, "_group"
    )
    return claims.join(components, first, "left").withColumn(
        "_group", coalesce("_group", first)
    )


def _grant_serially(
    claims: DataFrame, first: str, second: str, order: Sequence[str]
) -> DataFrame:
    def resolve_group(group: pa.Table) -> pa.Table:
        ordered = group.sort_by([(name, "ascending") for name in order])
        used_first = set()
        used_second = set()
        accepted_mask = []
        for first_value, second_value in zip(
            ordered[first].to_pylist(), ordered[second].to_pylist(), strict=True
        ):
            accepted_mask.append(
                first_value not in used_first and second_value not in used_second
            )
            if accepted_mask[-1]:
                used_first.add(first_value)
                used_second.add(second_value)
        return ordered.filter(accepted_mask)

    # Most rows have no conflicts and can bypass the UDF.
    conflict_groups = (
        claims.groupBy("_group").count().filter("count > 1").select("_group")
    )
    singletons = claims.join(conflict_groups, "_group", "left_anti")
    conflicts = claims.join(conflict_groups, "_group", "left_semi")
    return singletons.union(
        conflicts.groupBy("_group").applyInArrow(resolve_group, conflicts.schema)
    ).drop("_group")
