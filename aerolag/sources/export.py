"""Export updated tables and published messages as input tables for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolag.sources.inputs import input_path, read_input
from aerolag.sources.tables import Output
from aerolag.sources.topics import TopicLog


def read_current_table(
    spark: SparkSession, data_dir: str, out_dir: str, table_name: str
) -> DataFrame:
    """Read the working copy of an input table, selecting only the columns of the input schema."""
    working_copy = Output(spark, out_dir).working_copy(data_dir, table_name).read()
    return working_copy.select(*read_input(spark, data_dir, table_name).columns)


def export_table(
    spark: SparkSession, data_dir: str, out_dir: str, table_name: str, new_data_dir: str
) -> None:
    """Write the result of ``read_current_table`` to a data directory that does not yet contain the table."""
    read_current_table(spark, data_dir, out_dir, table_name).write.parquet(
        input_path(new_data_dir, table_name)
    )


def export_new_messages(spark: SparkSession, out_dir: str, data_dir: str) -> None:
    """Append the messages published in ``out_dir`` since the last call to ``topic_messages`` in ``data_dir``.

    This function must be the target table's only writer.
    """
    output = Output(spark, out_dir)
    writer = TopicLog(output).stream().writeStream.trigger(availableNow=True)
    checkpoint = output.path("checkpoints", "deliver_messages")
    writer.start(
        input_path(data_dir, "topic_messages"), "parquet", checkpointLocation=checkpoint
    ).awaitTermination()
