"""Bridges between Kafka and the Parquet message log that all jobs read and write.

Only ``read_topics`` and ``forward_log_to_kafka`` need Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.streaming import StreamingQuery

from aerolag.session import configure
from aerolag.sources.tables import Output
from aerolag.sources.topics import MAX_MESSAGE_BYTES, TopicLog


def reader_options(
    bootstrap_servers: str,
    topics: Sequence[str],
    start: str | int = "earliest",
    messages_per_batch: int | None = None,
) -> dict[str, str]:
    """Build Kafka source options to read from ``start``: "earliest", "latest" or a timestamp in epoch milliseconds."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
    }
    if isinstance(start, int):
        options |= {
            "startingTimestamp": str(start),
            "startingOffsetsByTimestampStrategy": "latest",
        }
    else:
        options["startingOffsets"] = start
    if messages_per_batch:
        options["maxOffsetsPerTrigger"] = str(messages_per_batch)
    return options


def read_topics(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read a stream of Kafka records using options from ``reader_options``."""
    return configure(spark).readStream.format("kafka").options(**options).load()


def append_to_log(records: DataFrame, topic_log: TopicLog, tag: str) -> DataFrame:
    """Append Kafka records to the log, assigning message ids in order of timestamp, topic, partition and offset."""
    messages = records.select(
        "topic",
        "partition",
        "offset",
        col("timestamp").alias("published_at"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )
    return topic_log.publish(
        messages.orderBy("published_at", "topic", "partition", "offset"), tag
    )


def mirror_topics(
    records: DataFrame, output: Output, **trigger: str | bool
) -> StreamingQuery:
    """Start a query that mirrors Kafka records to the log in ``output`` with exactly-once semantics."""
    topic_log = TopicLog(output)
    writer = records.writeStream.foreachBatch(
        lambda batch, batch_id: append_to_log(batch, topic_log, f"kafka-{batch_id}")
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=output.path("checkpoints", "kafka_mirror")
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert log messages to the Kafka sink schema, keyed by message id so consumers can detect redeliveries."""
    return messages.select(
        "topic",
        col("message_id").cast("string").alias("key"),
        col("payload").alias("value"),
    )


def forward_log_to_kafka(
    output: Output, bootstrap_servers: str, **trigger: str | bool
) -> StreamingQuery:
    """Start a query that forwards the log in ``output`` to same-named Kafka topics with at-least-once delivery."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.max.request.size": str(MAX_MESSAGE_BYTES),
    }
    writer = (
        to_kafka_records(TopicLog(output).stream())
        .writeStream.format("kafka")
        .options(**options)
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=output.path("checkpoints", "kafka_forward")
    )
