"""Versioned Parquet tables with atomic commits.

A commit is written to a hidden staging directory and renamed when complete, so readers never see a partial
write and an interrupted job leaves the previous state intact. Nothing is overwritten or deleted. An upsert
writes only the changed rows, which keeps its cost independent of the table size. Each commit records the
directories in its snapshot, so old commits are never listed. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    timestamp_micros,
    to_date,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import StructType

from aerolag.operators.joins import measure_and_broadcast
from aerolag.operators.keyed import last_per_key
from aerolag.session import run_in_parallel, rebind_to_session
from aerolag.sources.files import SharedPath, join
from aerolag.sources.inputs import DAY_PARTITION_EXPRS, TABLE_KEYS, read_input
from aerolag.sources.scratch import get_shared_root

log = logging.getLogger(__name__)

_COMMIT_FILE = "_commit.json"
_DAY_PARTITION_COLUMN = "day_of_row"

# Compaction starts once a read would merge more commits than this.
MAX_LIVE_COMMITS = 16
# Base partitions are only rewritten when their deltas reach this fraction of their size in bytes.
REWRITE_SHARE = 0.25


@dataclass(frozen=True)
class Commit:
    """A table snapshot: base directories (``settled``) and their deltas (``changes``), oldest first."""

    version: int = -1
    tag: str = ""
    schema: dict | None = None
    key: Sequence[str] = ()
    written: Sequence[str] = ()
    settled: Sequence[str] = ()
    changes: Sequence[Sequence[str]] = ()
    last_id: int = 0


class Table:
    """A versioned, merge-on-read Parquet table.

    With a ``key``, rows are upserted; otherwise they are appended. ``seed`` is the table's initial data,
    which the first write copies. A write may carry a ``tag`` as an idempotency key: repeating the write is
    a no-op, and ``read(before=tag)`` returns the snapshot preceding it, so a step can be replayed safely.

    ``day`` is a SQL date expression determined by a row's key. The table is partitioned by it, so reads
    and rewrites touch only the partitions they need. Nulls in the ``row_id`` column are filled with new
    ids that exceed all earlier ones and increase monotonically in row order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
        day: str | None = None,
        seed: DataFrame | None = None,
        row_id: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema if seed is None else seed.schema
        self.key = list(key)
        self.day = day
        self.row_id = row_id
        self._seed = seed
        self._latest_known = Commit()

    def exists(self, before: str | None = None) -> bool:
        """Return whether the table has a commit, or had one before the write tagged ``before``."""
        return self._state(before).version >= 0

    def has(self, tag: str) -> bool:
        """Return whether the write with this tag has been committed."""
        return self._tagged(tag) is not None

    def written(self, tag: str) -> DataFrame:
        """Return the rows written by the commit with this tag."""
        commit = self._tagged(tag)
        return self._scan(commit, commit.written)

    def days(self, before: str | None = None) -> set[str]:
        """Return the dates of the non-empty partitions, e.g. "2025-11-03"."""
        snapshot = self._state(before)
        return set(
            map(_parse_partition_day, chain(snapshot.settled, *snapshot.changes))
        )

    def read(
        self, before: str | None = None, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding the tag ``before``, optionally pruned to ``days``."""
        snapshot = self._state(before)
        if snapshot.version >= 0:
            return self._merge(
                snapshot if days is None else _prune_partitions(snapshot, days)
            )
        if self._seed is not None:
            return (
                self._seed
                if days is None
                else self._seed.filter(self._day_text().isin(*days))
            )
        if self.schema is None:
            raise FileNotFoundError(f"no table has been saved in {self.folder}")
        return self._scan(snapshot, [])

    def matching(self, rows: DataFrame, before: str | None = None) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``, scanning only the relevant partitions.

        ``rows`` must be cheap to evaluate.
        """
        if self._seed is None and not self.exists(before):
            return self.read(before)
        days, keys_df = run_in_parallel(
            self.spark,
            lambda: (
                collect_distinct_days(rows, self._day_text())
                if self.day and self.exists(before)
                else None
            ),
            lambda: measure_and_broadcast(rows.select(*self.key)),
        )
        stored_df = self.read(before, days)
        return stored_df.join(keys_df, self.key, "left_semi").select(*stored_df.columns)

    def stream(self) -> DataFrame:
        """Stream the rows of every existing and future write. Only for unpartitioned tables."""
        return self.spark.readStream.schema(self.schema).parquet(
            join(self.folder, "commit-*", "rows")
        )

    def add(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Append ``rows``, or upsert them (one per key) if the table has a key. Return the written rows."""
        return self._write(rows, tag, afresh=False)

    def replace(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Replace the table's contents with ``rows`` and return the written rows."""
        return self._write(rows, tag, afresh=True)

    def copy_seed(self, session: SparkSession | None = None) -> None:
        """Commit the seed data unless the table already has a commit.

        The first write also does this, but an explicit call can run while that write's rows are computed.
        A micro-batch passes its own ``session``, so a single pass copies the seed and finds its maximum id.
        """
        if self._seed is None or self.exists():
            return
        if ids := self._id_observation(session or self.spark):
            staging_dir = self._stage(rebind_to_session(session, self._seed), ids=ids)
            last_id = ids.get["last_id"]
        else:
            staging_dir, last_id = run_in_parallel(
                self.spark,
                lambda: self._stage(self._seed),
                lambda: self._last_id(self._seed),
            )
        schema = self._seed.schema.jsonValue()
        self._reveal(
            staging_dir,
            Commit(
                0,
                schema=schema,
                key=self.key,
                settled=self._folders(staging_dir, 0),
                last_id=last_id,
            ),
        )

    def last_seed_id(self) -> int:
        """Return the seed's maximum ``row_id``, as recorded when it was copied. Higher ids were added later."""
        return self._commit(0).last_id if self.exists() else self._last_id(self._seed)

    def compact(self) -> None:
        """Compact accumulated deltas to keep reads cheap in a long-running job. Unchanged partitions are skipped."""
        snapshot = self._state()
        if len(snapshot.changes) < MAX_LIVE_COMMITS:
            return
        delta_dirs = list(chain(*snapshot.changes))
        affected_snapshot = _prune_partitions(
            snapshot, set(map(_parse_partition_day, delta_dirs))
        )
        rewrite_base = self._size(delta_dirs) >= REWRITE_SHARE * self._size(
            affected_snapshot.settled
        )
        staging_dir = self._stage(
            self._merge(
                affected_snapshot if rewrite_base else replace(snapshot, settled=())
            ),
            "folded",
        )
        compacted_dirs = self._folders(staging_dir, snapshot.version + 1, "folded")
        unaffected_dirs = sorted(set(snapshot.settled) - set(affected_snapshot.settled))
        layers = (
            {"settled": unaffected_dirs + compacted_dirs, "changes": []}
            if rewrite_base
            else {"changes": [compacted_dirs]}
        )
        self._reveal(
            staging_dir,
            replace(
                snapshot, version=snapshot.version + 1, tag="", written=(), **layers
            ),
        )

    def _write(self, rows: DataFrame, tag: str, afresh: bool) -> DataFrame:
        self.schema = self.schema or rows.schema
        if self.has(tag):
            return self.written(tag)
        self.copy_seed()
        snapshot = replace(self._state(), schema=rows.schema.jsonValue())
        if self.row_id:
            new_id = monotonically_increasing_id() + (snapshot.last_id + 1)
            rows = rows.withColumn(self.row_id, coalesce(self.row_id, new_id))
        ids = self._id_observation(rows.sparkSession)
        staging_dir = self._stage(rows, ids=ids) if ids else self._stage(rows)
        written_dirs = self._folders(staging_dir, snapshot.version + 1)
        if ids and written_dirs:
            snapshot = replace(
                snapshot, last_id=max(snapshot.last_id, ids.get["last_id"])
            )
        elif self.row_id and written_dirs:
            staged_ids_df = self.spark.read.schema(f"{self.row_id} bigint").parquet(
                join(staging_dir, "rows")
            )
            snapshot = replace(
                snapshot, last_id=max(snapshot.last_id, self._last_id(staged_ids_df))
            )
        if afresh or not (snapshot.settled or snapshot.changes):
            snapshot = replace(snapshot, settled=written_dirs, changes=[])
        elif written_dirs:
            snapshot = replace(snapshot, changes=[*snapshot.changes, written_dirs])
        commit = replace(
            snapshot,
            version=snapshot.version + 1,
            tag=tag,
            key=self.key or snapshot.key,
            written=written_dirs,
        )
        return self._scan(self._reveal(staging_dir, commit), written_dirs)

    def _id_observation(self, session: SparkSession) -> Observation | None:
        """Return an Observation that captures the maximum id during a micro-batch write, saving a scan.

        Return None for the job's session: observing would make it unserializable, which breaks Spark ML's forests.
        """
        return Observation() if self.row_id and session is not self.spark else None

    def _stage(
        self, rows: DataFrame, subdir: str = "rows", ids: Observation | None = None
    ) -> str:
        staging_dir = join(self.folder, f"_staged-{uuid.uuid4().hex}")
        if self.day:
            rows = rows.withColumn(_DAY_PARTITION_COLUMN, self._day_text()).hint(
                "rebalance", col(_DAY_PARTITION_COLUMN)
            )
        if ids:
            # Observe after the shuffle, since Spark drops the observations of a stage that turns out empty.
            rows = rows.observe(ids, zeroifnull(F.max(self.row_id)).alias("last_id"))
        rows.write.parquet(
            join(staging_dir, subdir),
            partitionBy=_DAY_PARTITION_COLUMN if self.day else None,
        )
        return staging_dir

    def _folders(
        self, staging_dir: str, version: int, subdir: str = "rows"
    ) -> list[str]:
        """Return the staged data's relative paths after commit: one per partition, or one if unpartitioned."""
        folder = join(_commit_name(version), subdir)
        if not self.day:
            return [folder]
        return sorted(
            join(folder, entry)
            for entry in SharedPath(self.spark, join(staging_dir, subdir)).names()
            if "=" in entry
        )

    def _reveal(self, staging_dir: str, commit: Commit) -> Commit:
        if self._state().version != commit.version - 1:
            raise RuntimeError(
                f"another job wrote to {self.folder} in the meantime; this write was not applied"
            )
        SharedPath(self.spark, join(staging_dir, _COMMIT_FILE)).create_if_absent(
            json.dumps(asdict(commit))
        )
        if commit.tag:
            self._path("_tags", commit.tag, str(commit.version)).create_if_absent("")
        SharedPath(self.spark, staging_dir).rename(
            join(self.folder, _commit_name(commit.version))
        )
        return commit

    def _state(self, before: str | None = None) -> Commit:
        if tagged_commit := self._tagged(before):
            return self._commit(tagged_commit.version - 1)
        # Versions are contiguous, so an exponential search finds the latest one.
        version, stride = self._latest_known.version, 1
        while stride:
            found = self._path(_commit_name(version + stride)).exists()
            version, stride = (
                (version + stride, 2 * stride) if found else (version, stride // 2)
            )
        if version != self._latest_known.version:
            self._latest_known = self._commit(version)
        return self._latest_known

    def _tagged(self, tag: str | None) -> Commit | None:
        """Find the commit with this tag. Markers are written before committing, so some may be from failed attempts."""
        markers = self._path("_tags", tag).names() if tag else []
        candidates = [
            self._commit(int(marker)) for marker in markers if marker.isdigit()
        ]
        return next((commit for commit in candidates if commit.tag == tag), None)

    def _commit(self, version: int) -> Commit:
        commit_file = self._path(_commit_name(version), _COMMIT_FILE)
        return (
            Commit(**json.loads(commit_file.read_text()))
            if commit_file.exists()
            else Commit()
        )

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        schema = self.schema or StructType.fromJson(commit.schema)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *[join(self.folder, folder) for folder in folders]
        )

    def _merge(self, snapshot: Commit) -> DataFrame:
        if not (snapshot.key and snapshot.changes):
            return self._scan(
                snapshot, list(chain(snapshot.settled, *snapshot.changes))
            )
        delta_df, *later_dfs = [
            self._scan(snapshot, folders) for folders in snapshot.changes
        ]
        if later_dfs:
            versioned_dfs = [
                df.withColumn("_version", lit(index))
                for index, df in enumerate([delta_df, *later_dfs])
            ]
            delta_df = last_per_key(
                reduce(DataFrame.union, versioned_dfs), snapshot.key, ["_version"]
            ).drop("_version")
        return delta_df.unionByName(
            self._scan(snapshot, snapshot.settled).join(
                delta_df, list(snapshot.key), "left_anti"
            )
        )

    def _day_text(self) -> Column:
        return expr(f"coalesce(string({self.day}), 'none')")

    def _last_id(self, rows: DataFrame) -> int:
        return (rows.agg(F.max(self.row_id)).first()[0] or 0) if self.row_id else 0

    def _size(self, folders: Sequence[str]) -> int:
        return sum(self._path(folder).size() for folder in folders)

    def _path(self, *parts: str) -> SharedPath:
        return SharedPath(self.spark, join(self.folder, *parts))


def collect_distinct_days(rows: DataFrame, day: Column) -> set[str]:
    """Collect the distinct ``day`` values as strings for ``Table.read``. Dates are few enough to collect safely."""
    return {
        row[0]
        for row in rows.select(day.alias("day"))
        .select(col("day").cast("string"))
        .distinct()
        .collect()
    }


def collect_days_within(rows: DataFrame, time: str, tolerance_micros: int) -> set[str]:
    """Collect the days within ``tolerance_micros`` of any timestamp in the ``time`` column of ``rows``."""
    start_date, end_date = (
        to_date(timestamp_micros(unix_micros(time) + offset))
        for offset in (-tolerance_micros, tolerance_micros)
    )
    return collect_distinct_days(rows, explode(sequence(start_date, end_date)))


def _commit_name(version: int) -> str:
    return f"commit-{version:08d}"


def _parse_partition_day(folder: str) -> str:
    return folder.partition("=")[2]


def _prune_partitions(snapshot: Commit, days: Collection[str]) -> Commit:
    base_dirs, *delta_layers = (
        [path for path in layer if _parse_partition_day(path) in days]
        for layer in (snapshot.settled, *snapshot.changes)
    )
    return replace(
        snapshot, settled=base_dirs, changes=list(filter(None, delta_layers))
    )


class Output:
    """The output directory for a job's tables. Defaults to a new directory under the shared root."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(
            folder or join(get_shared_root(spark), f"aerolag-run-{uuid.uuid4().hex}")
        )
        if not folder:
            log.info("No output folder was given: writing to %s", self.folder)

    def path(self, *parts: str) -> str:
        return join(self.folder, *parts)

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
        day: str | None = None,
    ) -> Table:
        return Table(self.spark, self.path(name), schema, key, day)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the contents of the table ``name`` with ``rows`` and return the written rows."""
        return self.table(name).replace(rows)

    def working_copy(self, data_dir: str, name: str) -> Table:
        """Return this output directory's writable copy of an input table. The input itself is never modified.

        Topic-fed tables are partitioned by day, assign ids to new rows and record the message that last set each row.
        """
        seed = read_input(self.spark, data_dir, name)
        if name not in DAY_PARTITION_EXPRS:
            return Table(self.spark, self.path(name), key=TABLE_KEYS[name], seed=seed)
        seed = seed.withColumn("last_message_id", lit(None).cast("long"))
        return Table(
            self.spark,
            self.path(name),
            key=TABLE_KEYS[name],
            day=DAY_PARTITION_EXPRS[name],
            seed=seed,
            row_id=seed.columns[0],
        )
