"""Throttle events to at most one per key in any interval of a given length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    sort_array,
    struct,
    unix_micros,
    when,
)

from aerolag.functions.times import HOUR, floor_to
from aerolag.operators.chains import follow_pointers
from aerolag.operators.keyed import first_per_key
from aerolag.operators.running import running_max, aggregate_preceding
from aerolag.sources.scratch import materialize

# Keys with more events than this are treated as hot keys and never collected into a single array.
MAX_GATHERED_EVENTS = 1000


def throttle(
    events: DataFrame,
    key: str,
    time: str,
    tiebreak: str,
    min_gap: int,
    hot_key_threshold: int = MAX_GATHERED_EVENTS,
) -> DataFrame:
    """Keep each key's first event and every later event at least ``min_gap`` after the last one retained.

    Each decision depends on the previous one. Regular keys are scanned sequentially; hot keys get the
    same result from join-based pointer jumping.
    """
    hot_keys = (
        events.groupBy(key).count().filter(col("count") > hot_key_threshold).select(key)
    )
    if hot_keys.isEmpty():
        return _throttle_sequentially(events, key, time, tiebreak, min_gap)
    hot_keys = materialize(hot_keys)
    regular_df = _throttle_sequentially(
        events.join(hot_keys, key, "left_anti"), key, time, tiebreak, min_gap
    )
    hot_df = _throttle_by_pointer_jumping(
        events.join(hot_keys, key, "left_semi"), key, time, tiebreak, min_gap
    )
    return regular_df.unionByName(hot_df).select(*events.columns)


def _throttle_sequentially(
    events: DataFrame, key: str, time: str, tiebreak: str, min_gap: int
) -> DataFrame:
    def append_if_eligible(acc: Column, event: Column) -> Column:
        is_eligible = (
            unix_micros(event[time]) - unix_micros(element_at(acc, -1)[time]) >= min_gap
        )
        return when(is_eligible, concat(acc, array(event))).otherwise(acc)

    value_cols = [name for name in events.columns if name not in (key, time, tiebreak)]
    grouped = events.groupBy(key).agg(
        sort_array(collect_list(struct(time, tiebreak, *value_cols))).alias("_all")
    )
    retained = aggregate("_all", F.slice("_all", 1, 1), append_if_eligible)
    return grouped.select(key, inline(retained)).select(*events.columns)


def _throttle_by_pointer_jumping(
    events: DataFrame, key: str, time: str, tiebreak: str, min_gap: int
) -> DataFrame:
    """Link each timestamp to the next eligible one, then traverse the links by pointer jumping."""
    deduplicated = materialize(
        first_per_key(events, [key, time], [tiebreak]).withColumn(
            "_at", unix_micros(time)
        )
    )
    start_times = deduplicated.groupBy(key).agg(F.min("_at").alias("_at"))
    retained = follow_pointers(
        start_times, _find_next_eligible(deduplicated, key, min_gap), [key]
    )
    return deduplicated.join(retained, [key, "_at"], "left_semi").drop("_at")


def _find_next_eligible(events: DataFrame, key: str, min_gap: int) -> DataFrame:
    """Map each timestamp ``_at`` to ``_next``, the key's earliest timestamp at least ``min_gap`` later."""
    # Negating the timestamps turns the search for the earliest later one into a running max over preceding rows.
    ts = col("_at")
    candidates = events.select(key, (-ts).alias("_position"), (-ts).alias("_answer"))
    probes = events.select(key, (1 - min_gap - ts).alias("_position"), "_at")
    position = col("_position")
    matches = aggregate_preceding(
        candidates.unionByName(probes, allowMissingColumns=True),
        [key],
        position,
        [floor_to(position, HOUR)],
        {"_found": running_max("_answer")},
    )
    return matches.dropna(subset=["_at", "_found"]).select(
        key, "_at", (-col("_found")).alias("_next")
    )
