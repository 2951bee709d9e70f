"""Track each user's dialogue state through origin, destination, airline and time selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    replace,
    struct,
    substr,
    unix_micros,
    when,
)

from aerolag.functions.times import SECOND, period_start
from aerolag.operators.joins import lookup
from aerolag.operators.keyed import last_per_key
from aerolag.operators.running import (
    join_summaries,
    running_max,
    aggregate_preceding_rows,
)
from aerolag.session import run_in_parallel
from aerolag.sources.tables import Output, Table
from aerolag.streaming.chat.deliveries import CHAT_TIMEOUT, ChatBatch, consume_chat
from aerolag.streaming.journal import Journal
from aerolag.streaming.runner import CATCH_UP, Handler, StreamOptions

IDLE = "IDLE"

# Maps each opening button to the next step.
OPENING_BUTTONS = {"btn_yes": "SELECTING_ORIGIN", "btn_no": IDLE}

# Maps each menu, in dialogue order, to the field a selection sets and the next step.
MENUS = {
    "origin": ("origin_city", "SELECTING_DESTINATION"),
    "dest": ("dest_city", "SELECTING_AIRLINE"),
    "airline": ("airline_name", "SELECTING_TIME"),
    "time": ("dep_time", IDLE),
}

CHOICE_FIELDS = tuple(field for field, _ in MENUS.values())

# Skew threshold: a single task sorts each (sender, slot) group unless any group exceeds this row count.
CROWDED_SLOT = 100_000

_SLOT_KEY = ("sender", "slot")
_STATE_FIELDS = ("step", *CHOICE_FIELDS)
_DELIVERY_ORDER = ("received_at", "delivery_id")
_STATE_COLUMNS = ("delivery_id", "sender", "received_at", *_STATE_FIELDS)
_TURNS_SCHEMA = """
    delivery_id bigint, sender string, received_at timestamp, step string,
    origin_city string, dest_city string, airline_name string, dep_time string,
    chat_message_id string, message_type string, button_id string, sets_state boolean"""


def clicked_button() -> Column:
    """Return the button id of an interactive message, or null for other message types."""
    return F.expr("if(message_type = 'interactive', button_id, NULL)")


def chooses_from(menu: str) -> Column:
    """Return whether a message selects an option from ``menu``; the value may be absent."""
    return concat(clicked_button(), lit("_")).startswith(f"sel_{menu}_")


def compute_dialogue_states(
    messages: DataFrame, initial_states: DataFrame
) -> DataFrame:
    """Add the resulting ``step``, selections and a ``sets_state`` flag to each sender's messages.

    ``initial_states`` holds each sender's state at their last click before these messages. Time is
    bucketed into slots as long as the timeout, so state cannot expire between two clicks in one slot.
    Message-level windows are partitioned by slot, or by second if the data is skewed. Windows over a
    sender's full history process only one row per slot.
    """
    events = (
        _with_state_updates(messages.filter(isnotnull("sender")))
        .unionByName(initial_states, allowMissingColumns=True)
        .withColumn("slot", period_start("received_at", CHAT_TIMEOUT))
        .withColumn("click", when(isnotnull("step"), unix_micros("received_at")))
    )
    # Put the sort key first in each struct so that max returns the latest non-null value.
    sortable_exprs = {
        name: f"if({name} IS NULL, NULL, struct({', '.join(_DELIVERY_ORDER)}, {name} AS value))"
        for name in _STATE_FIELDS
    }
    running_aggs = {
        f"earlier_{name}": running_max(expr) for name, expr in sortable_exprs.items()
    } | {"negated": running_max("-click")}
    is_balanced = (
        events.groupBy(*_SLOT_KEY).count().filter(col("count") > CROWDED_SLOT).isEmpty()
    )
    sub_buckets, join_fn = (
        ([], join_summaries)
        if is_balanced
        else ([period_start("received_at", SECOND)], lookup)
    )
    with_running_aggs = aggregate_preceding_rows(
        events, _SLOT_KEY, _DELIVERY_ORDER, sub_buckets, running_aggs
    )
    resumed_at = coalesce(-col("negated"), unix_micros("received_at"))
    inherited_state = when(
        resumed_at - col("inherited.last_click") < CHAT_TIMEOUT, col("inherited")
    )
    return (
        join_fn(with_running_aggs, _get_slot_start_states(events), _SLOT_KEY)
        .filter(isnotnull("chat_message_id"))
        .withColumns(
            {
                name: coalesce(name, f"earlier_{name}.value", inherited_state[name])
                for name in _STATE_FIELDS
            }
        )
        .fillna({"step": IDLE})
        .select(
            *messages.columns, *_STATE_FIELDS, isnotnull("click").alias("sets_state")
        )
    )


def consume_dialogues(
    name: str,
    data_dir: str,
    handler: Handler,
    output: Output,
    pace: StreamOptions,
    tables_to_compact: Sequence[Table] = (),
) -> DataFrame:
    """Call ``handler(turns, tag)`` with each micro-batch's inserted, updated and retracted turns; return all turns.

    A turn is a row from ``compute_dialogue_states``. Retracted turns have ``current`` set to false.
    """
    journal = Journal(
        output, f"{name}_turns", _TURNS_SCHEMA, ["delivery_id"], "received_at"
    )

    def process_batch(batch: ChatBatch) -> None:
        senders = batch.senders()
        history = journal.since(senders, batch.tag, CHAT_TIMEOUT)
        prior_clicks = history.filter(
            "current AND sets_state AND received_at < since"
        ).select(*_STATE_COLUMNS)
        recomputed = compute_dialogue_states(
            batch.messages(senders).drop("body_text"),
            last_per_key(prior_clicks, ["sender"], _DELIVERY_ORDER),
        )
        changes = journal.differences(
            history.filter("received_at >= since"), recomputed
        )
        run_in_parallel(
            output.spark,
            lambda: handler(changes, batch.tag),
            lambda: journal.record(changes, batch.tag),
        )

    consume_chat(
        name, data_dir, process_batch, output, pace, [journal.table, *tables_to_compact]
    )
    return journal.read()


def chat_session_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Return each user's step and selections after every message. State expires ten minutes after the last click."""
    turns = consume_dialogues(
        "chat_state", data_dir, lambda turns, tag: None, Output(spark, out_dir), pace
    )
    return turns.select(*_STATE_COLUMNS)


def _with_state_updates(messages: DataFrame) -> DataFrame:
    """Add the state fields set by each message; fields it does not set are null."""
    transitions = [
        when(clicked_button() == button, step)
        for button, step in OPENING_BUTTONS.items()
    ]
    field_updates = {}
    for menu, (field, step) in MENUS.items():
        transitions.append(when(chooses_from(menu), step))
        value = substr("button_id", lit(len(f"sel_{menu}_") + 1))
        field_updates[field] = when(
            chooses_from(menu), replace(value, lit("_"), lit(" "))
        )
    return messages.withColumns({"step": coalesce(*transitions), **field_updates})


def _get_slot_start_states(events: DataFrame) -> DataFrame:
    """Return the state and timestamp of the last click before each slot, per sender."""
    slot_summaries = events.groupBy(*_SLOT_KEY).agg(
        F.min("click").alias("first_click"),
        F.max("click").alias("last_click"),
        *[
            max_by(name, when(isnotnull(name), struct(*_DELIVERY_ORDER))).alias(name)
            for name in _STATE_FIELDS
        ],
    )
    sender_window = Window.partitionBy("sender").orderBy("slot")
    idle_micros = col("first_click") - F.max("last_click").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    dialogue_window = Window.partitionBy("sender", "dialogue_no").orderBy("slot")
    state = struct(
        *[
            last(name, ignorenulls=True).over(dialogue_window).alias(name)
            for name in ("last_click", *_STATE_FIELDS)
        ]
    )
    return (
        slot_summaries.withColumn("expired", idle_micros >= CHAT_TIMEOUT)
        .withColumn("dialogue_no", count_if("expired").over(sender_window))
        .withColumn("state", state)
        .select("sender", "slot", lag("state").over(sender_window).alias("inherited"))
    )
