"""The deduplicated webhook stream that all chat jobs consume.

Deliveries may arrive out of event-time order. Each micro-batch recomputes its message ids, and then each
sender whose messages changed, from the earliest affected timestamp, and stores only the changes. For
in-order data this covers just the batch itself. Results are therefore independent of batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from aerolag.functions.times import MINUTE
from aerolag.operators.throttle import throttle
from aerolag.session import run_in_parallel
from aerolag.sources.inputs import SCHEMAS, stream_input
from aerolag.sources.tables import Output, Table
from aerolag.streaming.journal import Journal
from aerolag.streaming.positions import EARLIEST
from aerolag.streaming.runner import CATCH_UP, StreamOptions, run_stream

# The deduplication window for message ids, and the inactivity timeout for dialogues and visits.
CHAT_TIMEOUT = 10 * MINUTE


@dataclass(frozen=True)
class ChatBatch:
    """The deliveries added or re-evaluated by one micro-batch; ``current`` is false for duplicates."""

    changes: DataFrame
    deliveries: Journal
    tag: str

    def senders(self) -> DataFrame:
        """Return each affected ``sender`` with the timestamp of their earliest change as ``since``."""
        return _get_earliest_delivery_times(
            self.changes.filter(isnotnull("sender")), "sender"
        )

    def messages(self, senders: DataFrame) -> DataFrame:
        """Return the senders' deduplicated messages from ``since``, which must not be after their first change."""
        unchanged = (
            self.deliveries.since(senders, self.tag)
            .drop("since")
            .join(self.changes, "delivery_id", "left_anti")
        )
        return unchanged.unionByName(self.changes).filter(
            "current AND sender IS NOT NULL"
        )


def consume_chat(
    name: str,
    data_dir: str,
    handler: Callable[[ChatBatch], object],
    output: Output,
    pace: StreamOptions,
    tables_to_compact: Sequence[Table] = (),
    table_name: str | None = None,
) -> DataFrame:
    """Call ``handler`` on each chat micro-batch and return all deduplicated messages. Receipts are excluded."""
    if pace.start != EARLIEST:
        raise ValueError(
            "only topics have start positions; the chat is always read from its beginning"
        )
    stream = stream_input(output.spark, data_dir, "chat_events", pace.files_per_batch)
    table_name = table_name or f"state/{name}_deliveries"
    journal = Journal(
        output, table_name, SCHEMAS["chat_events"], ["delivery_id"], "received_at"
    )

    def process_batch(incoming: DataFrame, tag: str) -> None:
        # Of the rows before an id's first new delivery, only the one retained within the timeout affects deduplication.
        history = journal.since(
            _get_earliest_delivery_times(incoming, "chat_message_id"), tag, CHAT_TIMEOUT
        )
        affected = history.filter("current OR received_at >= since")
        candidates = incoming.unionByName(affected.select(*incoming.columns))
        deduplicated = throttle(
            candidates, "chat_message_id", "received_at", "delivery_id", CHAT_TIMEOUT
        )
        flagged = candidates.withColumn("current", lit(False)).unionByName(
            deduplicated.withColumn("current", lit(True))
        )
        batch = ChatBatch(journal.differences(affected, flagged), journal, tag)
        run_in_parallel(
            output.spark,
            lambda: handler(batch),
            lambda: journal.record(batch.changes, tag),
        )

    messages = stream.filter(isnotnull("chat_message_id"))
    run_stream(
        name, messages, process_batch, output, pace, [journal.table, *tables_to_compact]
    )
    return journal.read()


def chat_message_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Deduplicate chat messages within a ten-minute window. Dropped duplicates do not extend the window."""
    output = Output(spark, out_dir)
    deduplicated = consume_chat(
        "chat_dedup",
        data_dir,
        lambda batch: None,
        output,
        pace,
        table_name="chat_messages",
    )
    return deduplicated.select(
        "delivery_id",
        "chat_message_id",
        "sender",
        "received_at",
        "message_type",
        "body_text",
        "button_id",
    )


def _get_earliest_delivery_times(deliveries: DataFrame, key_column: str) -> DataFrame:
    return deliveries.groupBy(key_column).agg(F.min("received_at").alias("since"))
