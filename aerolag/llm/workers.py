"""Run NumPy code on executors in batches of a few megabytes."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerolag.sources.files import SharedPath, join
from aerolag.sources.scratch import get_shared_root

# Target slice size, in bytes for text or elements for lists. A single larger value is never split.
SLICE_SIZE = 2**21

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors so it need not be installed there, and default to small Arrow batches."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    if sc in _prepared_contexts:
        return
    package = Path(__file__).parents[1]
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        path = join(get_shared_root(spark), f"{package.name}-{sc.applicationId}.zip")
        SharedPath(spark, path).create_if_absent(buffer.getvalue())
        sc.addPyFile(path)
    _prepared_contexts.add(sc)


def map_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace a text or list ``column`` with the columns declared in ``output_ddl``.

    ``func`` receives a slice of the values and returns one array of the same length per new column.
    """
    prepare_workers(df.sparkSession)
    new_fields = StructType.fromDDL(output_ddl)
    new_schema = to_arrow_schema(new_fields)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(batch[column]):
                result = batch[chunk].drop_columns([column])
                for field, values in zip(
                    new_schema, func(batch[column][chunk]), strict=True
                ):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result

    return df.mapInArrow(
        map_batches, StructType(df.drop(column).schema.fields + new_fields.fields)
    )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def batch_slices(values: pa.Array, size: int = SLICE_SIZE) -> list[slice]:
    """Return consecutive slices of a text or list array, each with roughly ``size`` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return bounded_slices(length_func(values).fill_null(0).to_numpy(), size)


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total size, excluding each slice's first element, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``values`` at ``bounds`` into a list array, reinterpreting uint64 hashes as signed for Spark."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), signed)
