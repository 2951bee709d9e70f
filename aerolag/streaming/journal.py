"""Time-partitioned result tables that support corrections from late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
)

from aerolag.functions.times import HOUR
from aerolag.session import run_in_parallel
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output

# Retention period of the live state, measured back from its latest row.
LIVE_RETENTION = HOUR


class Journal:
    """A keyed table whose key determines its ``time`` column. Retracted rows have ``current`` set to false.

    All rows are stored in a table partitioned by day. Recent rows are also cached in a small live state
    table, from which older rows are evicted. A batch reads the live state if it covers the requested time
    range and otherwise falls back to the daily partitions it needs; both paths return the same rows.
    """

    def __init__(
        self, output: Output, name: str, schema: str, key: Sequence[str], time: str
    ) -> None:
        self.table = output.table(
            name, f"{schema}, current boolean", key, f"to_date({time})"
        )
        self._live = output.table(
            f"state/{name.removeprefix('state/')}_live", self.table.schema
        )
        self._key, self._time = list(key), time

    def read(self) -> DataFrame:
        """Return the current rows, excluding retracted ones."""
        return self.table.read().filter("current").drop("current")

    def since(self, start_times: DataFrame, tag: str, lookback: int = 0) -> DataFrame:
        """Return rows at or after their start time minus ``lookback``, from the state before ``tag``.

        The first column of ``start_times`` is the join key: it must be unique there and also exist in the
        journal. Its ``since`` column holds the start time and is included in the result.
        """
        join_key = start_times.columns[0]
        if not self.table.exists(before=tag):
            return self.table.read(before=tag).join(start_times, join_key)
        live = self._live.read(before=tag)
        lower_bound = unix_micros("since") - lookback
        (earliest, first_day), (latest,) = run_in_parallel(
            self.table.spark,
            start_times.agg(
                F.min(lower_bound),
                to_date(timestamp_micros(F.min(lower_bound))).cast("string"),
            ).first,
            live.agg(F.max(unix_micros(self._time))).first,
        )
        is_covered = (
            earliest is None or latest is None or earliest >= latest - LIVE_RETENTION
        )
        rows = (
            live
            if is_covered
            else self.table.read(
                tag, {day for day in self.table.days(tag) if day >= first_day}
            )
        )
        return rows.join(start_times, join_key).filter(
            unix_micros(self._time) >= lower_bound
        )

    def differences(self, existing: DataFrame, updated: DataFrame) -> DataFrame:
        """Compute the upserts and retractions that replace the ``existing`` rows with the ``updated`` rows.

        If several updated rows share a key, one with ``current`` set to true takes precedence.
        """
        value_cols = [
            name for name in updated.columns if name not in (*self._key, "current")
        ]
        row = struct("current", *value_cols)
        versions = existing.select(*self._key, row.alias("old")).unionByName(
            updated.select(*self._key, row.alias("new")), allowMissingColumns=True
        )
        paired = versions.groupBy(*self._key).agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        )
        with_retractions = paired.withColumn(
            "new", coalesce("new", col("old").withField("current", lit(False)))
        )
        return materialize(
            with_retractions.filter("new IS DISTINCT FROM old").select(
                *self._key, "new.*"
            )
        )

    def record(self, changes: DataFrame, tag: str) -> None:
        """Upsert the changes computed by ``differences`` and evict expired rows from the live state."""
        live = self._live.read(before=tag)
        latest = (
            live.select(self._time)
            .union(changes.select(self._time))
            .agg(F.max(self._time))
            .scalar()
        )
        merged = live.join(changes, self._key, "left_anti").unionByName(changes)
        recent = merged.filter(
            unix_micros(self._time) >= unix_micros(latest) - LIVE_RETENTION
        )
        run_in_parallel(
            self.table.spark,
            lambda: self.table.add(changes, tag),
            lambda: self._live.replace(recent, tag),
        )
