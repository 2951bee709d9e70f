"""Sessionize each user's chat messages and track the furthest funnel step per session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from aerolag.functions.times import period_start
from aerolag.sources.tables import Output
from aerolag.streaming.chat.deliveries import CHAT_TIMEOUT, ChatBatch, consume_chat
from aerolag.streaming.chat.dialogue import MENUS, clicked_button
from aerolag.streaming.journal import Journal
from aerolag.streaming.runner import CATCH_UP, StreamOptions

_VISITS_SCHEMA = """
    sender string, slot timestamp, session_start timestamp, session_end timestamp,
    message_count bigint, click_count bigint, furthest_step int, is_last boolean"""

# Aggregate function for each metric, used to merge partial sessions.
_VISIT_AGGREGATES = {
    "session_start": F.min,
    "session_end": F.max,
    "message_count": F.sum,
    "click_count": F.sum,
    "furthest_step": F.max,
}


def sessionize_messages(messages: DataFrame, previous_slots: DataFrame) -> DataFrame:
    """Return running session metrics per sender and non-empty ``slot``, flagging each session's last slot.

    A slot is as long as the timeout, so a sender's messages within it always share a session. They are
    pre-aggregated, so the gap-detection window sees only one row per slot even for the busiest sender.
    Metrics are cumulative, so one row in ``previous_slots`` is enough to continue a session of any length.
    """
    funnel_step = when(clicked_button() == "btn_yes", 1)
    for step, menu in enumerate(MENUS, start=2):
        funnel_step = funnel_step.when(
            clicked_button().startswith(f"sel_{menu}_"), step
        )
    is_click = col("message_type").eqNullSafe("interactive").cast("int")
    agg_inputs = zip(
        _VISIT_AGGREGATES,
        ("received_at", "received_at", lit(1), is_click, funnel_step.otherwise(0)),
        strict=True,
    )
    slots = messages.groupBy("sender", _slot_start("received_at").alias("slot")).agg(
        *[_VISIT_AGGREGATES[name](column).alias(name) for name, column in agg_inputs]
    )
    sender_window = Window.partitionBy("sender").orderBy("slot")
    is_new_session = (
        unix_micros("session_start")
        - unix_micros(lag("session_end").over(sender_window))
        >= CHAT_TIMEOUT
    )
    session_window = Window.partitionBy("sender", "visit_no").orderBy("slot")
    return (
        slots.unionByName(previous_slots.select(*slots.columns))
        .withColumn("begins", is_new_session)
        .withColumn("visit_no", count_if("begins").over(sender_window))
        .select(
            "sender",
            "slot",
            *[
                agg_func(name).over(session_window).alias(name)
                for name, agg_func in _VISIT_AGGREGATES.items()
            ],
            lead("slot").over(session_window).isNull().alias("is_last"),
        )
    )


def chat_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Return one row per session, open or closed by ten minutes of inactivity, with its furthest funnel step."""
    output = Output(spark, out_dir)
    sessions = Journal(
        output, "chat_sessions", _VISITS_SCHEMA, ["sender", "slot"], "slot"
    )

    def process_batch(batch: ChatBatch) -> None:
        senders = batch.senders().withColumn("since", _slot_start("since"))
        existing = sessions.since(senders, batch.tag, CHAT_TIMEOUT)
        updated = sessionize_messages(
            batch.messages(senders), existing.filter("current AND slot < since")
        )
        sessions.record(
            sessions.differences(existing, updated.withColumn("current", lit(True))),
            batch.tag,
        )

    consume_chat(
        "chat_sessions", data_dir, process_batch, output, pace, [sessions.table]
    )
    return sessions.read().filter("is_last").drop("slot", "is_last")


def _slot_start(time_col: str) -> Column:
    return timestamp_micros(period_start(time_col, CHAT_TIMEOUT))
