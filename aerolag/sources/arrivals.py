"""Incremental file ingestion and message deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerolag.operators.joins import measured
from aerolag.sources.inputs import SCHEMAS, input_path
from aerolag.sources.tables import Output


class IncrementalFileReader:
    """Incremental reader for a stream's secondary input table. Each file is read once, and again if it changes."""

    def __init__(
        self, output: Output, reader_name: str, data_dir: str, table_name: str
    ) -> None:
        self.ledger = output.table(
            f"state/{reader_name}_files",
            "path string, length bigint, modificationTime timestamp",
        )
        self._folder = input_path(data_dir, table_name)
        self._schema = SCHEMAS[table_name]

    def rows(self, tag: str) -> DataFrame | None:
        """Read the new or modified files for step ``tag``, or return None if there are none. Safe to replay."""
        spark = self.ledger.spark
        processed_files = self.ledger.read(before=tag)
        current_files = (
            spark.read.format("binaryFile")
            .load(self._folder)
            .select(*processed_files.columns)
        )
        new_paths = [
            row.path
            for row in self.ledger.add(
                current_files.subtract(processed_files), tag
            ).collect()
        ]
        return (
            spark.read.schema(self._schema).parquet(*new_paths) if new_paths else None
        )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate rows, shuffling only the payloads whose ``message_id`` occurs more than once."""
    if (
        messages.rdd.getNumPartitions()
        < messages.sparkSession.sparkContext.defaultParallelism
    ):
        # With fewer partitions than cores, the input needs a shuffle anyway to parallelize decoding.
        return messages.distinct()
    duplicate_ids = measured(
        messages.groupBy("message_id").count().filter("count > 1").drop("count")
    )
    duplicates = messages.join(duplicate_ids, "message_id", "left_semi")
    return messages.join(duplicate_ids, "message_id", "left_anti").union(
        duplicates.distinct()
    )
