"""Run streams through micro-batch handlers with exactly-once writes.

Spark commits a batch only after the handler returns, and replays an uncommitted batch on restart.
Handlers write with the batch's tag and read their state from before that tag, so replays are idempotent.
State is kept in tables rather than in the state store, because the tables can be joined, pruned by
time and split when one key is hot, and no record has to be dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aerolag.operators.joins import measured
from aerolag.session import run_in_parallel
from aerolag.sources.arrivals import deduplicate_messages
from aerolag.sources.inputs import stream_input
from aerolag.sources.scratch import temporary_scratch
from aerolag.sources.tables import Output, Table
from aerolag.streaming.positions import EARLIEST, StartPosition

Handler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class StreamOptions:
    """Micro-batch size, trigger interval and start position for new topic consumers (see ``StartPosition``).

    Without an ``interval`` such as "30 seconds", the job processes all available data and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    start: str | datetime = EARLIEST

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


CATCH_UP = StreamOptions()


def run_stream(
    name: str,
    stream: DataFrame,
    handler: Handler,
    output: Output,
    pace: StreamOptions,
    tables_to_compact: Sequence[Table] = (),
) -> None:
    """Call ``handler(batch, tag)`` for each micro-batch, then compact the given tables to keep reads cheap."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(output.spark):
            handler(batch, f"{name}-{batch_id}")
        for table in tables_to_compact:
            table.compact()

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**pace.trigger)
    )
    query = writer.start(checkpointLocation=output.path("checkpoints", name))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def consume_topics(
    name: str,
    data_dir: str,
    topics: Sequence[str],
    handler: Handler,
    output: Output,
    pace: StreamOptions,
    tables_to_compact: Sequence[Table] = (),
    decode_events: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Consume ``topics`` with ``run_stream``, deduplicating messages within and across batches.

    If given, ``decode_events`` first converts the message stream into records.
    """
    spark = output.spark
    stream = stream_input(
        spark, data_dir, "topic_messages", pace.files_per_batch
    ).filter(col("topic").isin(*topics))
    position = StartPosition(output, name, data_dir, topics, pace.start)
    seen_ids = output.table(f"state/{name}_seen", "message_id bigint")

    def process_batch(batch: DataFrame, tag: str) -> None:
        messages = position.onward(batch)
        if seen_ids.exists(before=tag):
            # Ids increase over time, so this filter prunes nearly all files of the seen ids table.
            recent_ids = seen_ids.read(before=tag).filter(
                col("message_id") >= messages.agg(F.min("message_id")).first()[0]
            )
            duplicate_ids = measured(
                recent_ids.join(messages, "message_id", "left_semi")
            )
            messages = messages.join(duplicate_ids, "message_id", "left_anti")
        run_in_parallel(
            spark,
            lambda: handler(
                (
                    messages.distinct()
                    if decode_events
                    else deduplicate_messages(messages)
                ),
                tag,
            ),
            lambda: seen_ids.add(messages.select("message_id").distinct(), tag),
        )

    run_stream(
        name,
        decode_events(stream) if decode_events else stream,
        process_batch,
        output,
        pace,
        [seen_ids, *tables_to_compact],
    )
