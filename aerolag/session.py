"""Spark session settings that the jobs depend on."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

REQUIRED_SETTINGS = {
    # All dates, hours and key strings in the service use UTC.
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to split partitions skewed by a hot key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Applied only if not already set on the session.
TUNING_SETTINGS = {
    # The JVM does not JIT-compile larger methods, and whole-stage codegen over all model features would exceed this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Lets recurring stages, such as those in every micro-batch, reuse their compiled classes.
    "spark.sql.codegen.useIdInClassName": "false",
    # Even a small shuffle block of compressed JSON or sorted time series is expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Partition discovery should avoid launching a job, or at least avoid one task per day partition.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark delete its checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job has several hundred generated classes; a class loader per stream would recompile them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARALLEL_ACTIONS = 8


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and tuning defaults to a session that may have been started elsewhere."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in TUNING_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("aerolag").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to another session of the same application.

    This works because a union runs in the session of its left-hand DataFrame.
    """
    return spark.createDataFrame([], df.schema).limit(0).union(df)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, wrap_target(action))
            for action in actions
        ]
        return [future.result() for future in futures]
