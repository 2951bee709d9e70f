"""Measure how many records an event-time watermark on the flight topics would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    to_date,
    unix_micros,
    zeroifnull,
)

from aerolag.functions.text import first_matching_label
from aerolag.functions.times import DAY, HOUR
from aerolag.operators.running import id_blocks, running_max, aggregate_preceding_rows
from aerolag.sources.messages import FLIGHT_RECORD, decode
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output
from aerolag.streaming.event_time import FLIGHT_WATERMARK_DELAY
from aerolag.streaming.runner import CATCH_UP, StreamOptions, consume_topics

_COUNTS_SCHEMA = "topic string, published_on date, lateness string, record_count bigint, latest timestamp"


def count_lateness(messages: DataFrame, previous_counts: DataFrame) -> DataFrame:
    """Add the records in ``messages`` to ``previous_counts``, whose ``latest`` departures seed the watermark."""
    # The collected list of departures is bounded by the payload size of a single message.
    per_message = materialize(
        decode(messages, FLIGHT_RECORD.only(["sched_dep"]))
        .groupBy("topic", "message_id", to_date("published_at").alias("published_on"))
        .agg(
            F.max("sched_dep").alias("latest"),
            collect_list(struct("sched_dep")).alias("records"),
        )
    )
    running_aggs = {"in_batch": running_max("latest")}
    with_running_max = aggregate_preceding_rows(
        per_message, ["topic"], ["message_id"], id_blocks("message_id"), running_aggs
    )
    previous_max = previous_counts.groupBy("topic").agg(
        F.max("latest").alias("before_batch")
    )
    watermark = (
        unix_micros(greatest("in_batch", "before_batch")) - FLIGHT_WATERMARK_DELAY
    )
    lateness = watermark - unix_micros("sched_dep")
    buckets = {
        "no_time": isnull("sched_dep"),
        "on_time": zeroifnull(lateness) <= 0,
        "up_to_1h": lateness <= HOUR,
        "up_to_24h": lateness <= DAY,
        "over_24h": lateness > DAY,
    }
    records = (
        with_running_max.join(previous_max, "topic", "left")
        .select("*", inline("records"))
        .select(
            "topic", "published_on", first_matching_label(buckets), lit(1), "sched_dep"
        )
    )
    return (
        previous_counts.union(records)
        .groupBy("topic", "published_on", "lateness")
        .agg(
            F.sum("record_count").alias("record_count"), F.max("latest").alias("latest")
        )
    )


def flight_stream_lateness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Count flight records by lateness relative to a one-minute watermark, per topic and publish date.

    The watermark advances per message rather than per batch, so batching does not affect the counts.
    """
    output = Output(spark, out_dir)
    counts = output.table("flight_lateness", _COUNTS_SCHEMA)

    def process_batch(messages: DataFrame, tag: str) -> None:
        counts.replace(count_lateness(messages, counts.read(before=tag)), tag)

    consume_topics(
        "lateness", data_dir, FLIGHT_RECORD.topics, process_batch, output, pace
    )
    return counts.read().drop("latest")
