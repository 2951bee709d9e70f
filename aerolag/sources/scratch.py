"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from aerolag.sources.files import SharedPath, join

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="aerolag-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return join(
        _temporary_folder.get() or get_shared_root(spark),
        f"aerolag-{label}-{uuid.uuid4().hex}",
    )


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and give Spark size statistics.

    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "scratch")
    rows.write.options(**(options or {})).parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them."""
    materialized = materialize(rows)
    return materialized, materialized.count()


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with a reliable checkpoint, preserving partitioning and ordering."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_root(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Store data materialized inside the block in a temporary directory that is deleted on exit."""
    temp_dir = new_scratch_path(spark, "temporary")
    token = _temporary_folder.set(temp_dir)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        SharedPath(spark, temp_dir).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
