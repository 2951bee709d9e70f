"""Build the chat service's replies and write them to outbox tables for delivery by a gateway."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    split_part,
    struct,
    to_date,
    when,
)

from aerolag.functions.buttons import build_page_columns
from aerolag.functions.text import first_matching_label
from aerolag.plans.serving.menus import paginate_airlines, paginate_departure_times
from aerolag.plans.serving.places import (
    HOME_COUNTRY,
    filter_airports_by_country,
    rank_cities,
)
from aerolag.plans.serving.predictions import lookup_request_predictions
from aerolag.plans.serving.schedules import get_departures_for_requests
from aerolag.sources.arrivals import IncrementalFileReader
from aerolag.sources.inputs import (
    DAY_PARTITION_EXPRS,
    PREDICTION_KEY,
    SCHEMAS,
    read_input,
)
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output, collect_distinct_days
from aerolag.streaming.chat.dialogue import (
    CHOICE_FIELDS,
    MENUS,
    chooses_from,
    clicked_button,
    consume_dialogues,
)
from aerolag.streaming.journal import Journal
from aerolag.streaming.runner import CATCH_UP, StreamOptions

GREETING = "Hello! We tell you whether your flight is likely to leave late."
INVITATION = "Shall we check a flight?"
OPENING_TITLES = {"btn_yes": "Yes", "btn_no": "No"}
FAREWELL = "All right. Write to us whenever you like."
NO_OPTIONS = "There is nothing to choose from for this selection."
NO_FLIGHT = "We cannot find that flight among those that still leave today."
NO_PREDICTION = "There is no prediction for this flight yet."
NEXT_TITLE = "Next"
NOT_CHOSEN = "(not chosen)"

MENU_PROMPTS = {
    "origin": "Which city do you leave from?",
    "dest": "Which city do you fly to?",
    "airline": "Which airline do you fly with?",
    "time": "When does your flight leave (GMT)?",
}

# Confirmation template for each menu, and the columns that fill its placeholders.
CONFIRMATIONS = {
    "origin": ("Origin: %s", ["origin_city"]),
    "dest": ("Destination: %s", ["dest_city"]),
    "airline": ("Airline: %s", ["airline_name"]),
    "time": ("Looking up the flight from %s to %s with %s at %s GMT.", CHOICE_FIELDS),
}

FLIGHT_DETAILS = "*Flight %s*, %s\nFrom %s (%s)\nTo %s (%s)\nLeaves at %s GMT"

_ANSWERS_SCHEMA = """
    delivery_id bigint, sender string, received_at timestamp, origin_city string, dest_city string,
    airline_name string, dep_time string, outcome string, flight_id bigint, message string"""

_REPLIES_SCHEMA = """
    delivery_id bigint, reply_no int, sender string, received_at timestamp,
    reply_kind string, body string, button_ids array<string>, titles array<string>"""


def answer_completed_dialogues(
    turns: DataFrame, departures: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Look up the flight and prediction for each turn that completes a dialogue by selecting a time."""
    requests = _to_requests(turns.filter(chooses_from("time")))
    return requests.join(
        lookup_request_predictions(requests, departures, predictions), "request_id"
    )


def compose_replies(
    turns: DataFrame, cities: DataFrame, departures: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Build all outgoing messages for ``turns``, numbered from 0 per delivery in send order."""
    answers = _build_answer_replies(
        answer_completed_dialogues(turns, departures, predictions)
    )
    lookup_replies = (
        _build_menu_replies(turns, cities, departures)
        .union(answers)
        .toDF("delivery_id", "looked_up")
    )
    replies = array_compact(
        concat(_build_static_replies(), coalesce("looked_up", array()))
    )
    return (
        turns.join(lookup_replies, "delivery_id", "left")
        .select(
            "delivery_id",
            "sender",
            "received_at",
            posexplode(replies).alias("reply_no", "reply"),
        )
        .select("delivery_id", "reply_no", "sender", "received_at", "reply.*")
    )


def chat_prediction_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Answer every completed dialogue exactly once, using the user's choices, the schedule and the predictions."""

    def build_answers(
        turns: DataFrame, departures: DataFrame, predictions: DataFrame
    ) -> DataFrame:
        answers = answer_completed_dialogues(turns, departures, predictions)
        return answers.select(
            "delivery_id",
            "sender",
            "received_at",
            *CHOICE_FIELDS,
            "outcome",
            "flight_id",
            "message",
        )

    output = Output(spark, out_dir)
    outbox = Journal(
        output, "chat_answers", _ANSWERS_SCHEMA, ["delivery_id"], "received_at"
    )
    return _stream_to_outbox(
        "chat_answers", outbox, build_answers, data_dir, output, pace
    ).drop("received_at")


def chat_bot_replies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
    country_code: str = HOME_COUNTRY,
) -> DataFrame:
    """Generate all bot replies: greetings, paginated menus, confirmations, flight details and predictions."""

    def build_replies(
        turns: DataFrame, departures: DataFrame, predictions: DataFrame
    ) -> DataFrame:
        cities = rank_cities(
            filter_airports_by_country(
                read_input(spark, data_dir, "airports"), country_code
            )
        )
        return compose_replies(turns, cities, materialize(departures), predictions)

    output = Output(spark, out_dir)
    outbox = Journal(
        output,
        "chat_replies",
        _REPLIES_SCHEMA,
        ["delivery_id", "reply_no"],
        "received_at",
    )
    return _stream_to_outbox(
        "chat_replies", outbox, build_replies, data_dir, output, pace
    )


def _stream_to_outbox(
    name: str,
    outbox: Journal,
    respond: Callable[..., DataFrame],
    data_dir: str,
    output: Output,
    pace: StreamOptions,
) -> DataFrame:
    """Write ``respond(turns, departures, predictions)`` for each micro-batch and return the outbox rows.

    If a late delivery changes a turn, its rows are updated or retracted. Stored predictions are ingested
    once into a table partitioned by departure date, so each batch reads only the partitions it needs.
    """
    spark = output.spark
    prediction_reader = IncrementalFileReader(
        output, f"{name}_predictions", data_dir, "past_predictions"
    )
    predictions = output.table(
        f"state/{name}_predictions",
        SCHEMAS["past_predictions"],
        PREDICTION_KEY,
        DAY_PARTITION_EXPRS["past_predictions"],
    )

    def process_batch(changes: DataFrame, tag: str) -> None:
        if (new_predictions := prediction_reader.rows(tag)) is not None:
            predictions.add(new_predictions, tag)
        turns = changes.filter("current")
        flights = read_input(spark, data_dir, "flights")
        airports = read_input(spark, data_dir, "airports")
        departures = get_departures_for_requests(_to_requests(turns), flights, airports)
        responses = respond(
            turns,
            departures,
            predictions.read(days=collect_distinct_days(turns, to_date("received_at"))),
        )
        existing = outbox.since(
            changes.select("delivery_id", col("received_at").alias("since")), tag
        )
        outbox.record(
            outbox.differences(existing, responses.withColumn("current", lit(True))),
            tag,
        )

    consume_dialogues(
        name,
        data_dir,
        process_batch,
        output,
        pace,
        [outbox.table, predictions, prediction_reader.ledger],
    )
    return outbox.read()


def _to_requests(turns: DataFrame) -> DataFrame:
    return turns.withColumns(
        {"request_id": col("delivery_id"), "asked_at": col("received_at")}
    )


def _build_reply(
    kind: str,
    body: Column,
    button_ids: Column | None = None,
    titles: Column | None = None,
) -> Column:
    empty_array = array().cast("array<string>")
    return struct(
        lit(kind).alias("reply_kind"),
        body.alias("body"),
        (empty_array if button_ids is None else button_ids).alias("button_ids"),
        (empty_array if titles is None else titles).alias("titles"),
    )


def _build_static_replies() -> Column:
    """Build an array of the replies that need no lookup, with nulls for those that do not apply."""
    is_text = col("message_type") == "text"
    opening_buttons = lit(list(OPENING_TITLES)), lit(list(OPENING_TITLES.values()))
    replies = [
        when(is_text, _build_reply("greeting", lit(GREETING))),
        when(is_text, _build_reply("invitation", lit(INVITATION), *opening_buttons)),
        when(clicked_button() == "btn_no", _build_reply("farewell", lit(FAREWELL))),
    ]
    for menu, (template, fields) in CONFIRMATIONS.items():
        body = format_string(
            template, *[coalesce(name, lit(NOT_CHOSEN)) for name in fields]
        )
        replies.append(when(chooses_from(menu), _build_reply("confirmation", body)))
    return array(*replies)


def _build_menu_replies(
    turns: DataFrame, cities: DataFrame, departures: DataFrame
) -> DataFrame:
    """Build a menu page for each click that opens the next menu or requests another page."""
    open_conditions = zip(
        MENUS, [clicked_button() == "btn_yes", *map(chooses_from, MENUS)], strict=False
    )
    menu_conditions = {
        menu: opens_menu | clicked_button().startswith(f"next_{menu}_")
        for menu, opens_menu in open_conditions
    }
    requested_page = coalesce(
        split_part("button_id", lit("_"), lit(3)).try_cast("int"), lit(-1)
    )
    page_no = when(col("button_id").startswith("next_"), requested_page).otherwise(0)
    requests = _to_requests(turns).withColumns(
        {"menu": first_matching_label(menu_conditions), "page_no": page_no}
    )
    city_pages = cities.groupBy("page_no", "city_count").agg(
        sort_array(collect_list(struct("menu_pos", "city")))["city"].alias("cities")
    )

    def build_pages(menu: str) -> DataFrame:
        menu_requests = requests.filter(col("menu") == menu)
        if menu == "airline":
            return paginate_airlines(menu_requests, departures)
        if menu == "time":
            return paginate_departure_times(menu_requests, departures)
        buttons = build_page_columns(
            menu, col("cities"), col("page_no"), col("city_count")
        )
        return menu_requests.join(city_pages, "page_no", "left").select(
            "request_id", *buttons
        )

    def build_page_replies(menu: str) -> DataFrame:
        button_ids = array_compact(array_append("button_ids", col("next_button_id")))
        titles = array_compact(
            array_append("titles", when(isnotnull("next_button_id"), NEXT_TITLE))
        )
        page = _build_reply(f"{menu}_menu", lit(MENU_PROMPTS[menu]), button_ids, titles)
        reply = when(size("button_ids") > 0, page).otherwise(
            _build_reply("no_options", lit(NO_OPTIONS))
        )
        return build_pages(menu).select("request_id", array(reply))

    return reduce(DataFrame.union, map(build_page_replies, MENUS))


def _build_answer_replies(answers: DataFrame) -> DataFrame:
    """Build the flight details and prediction replies, with a fallback message if either is missing."""
    outcome = col("outcome")
    details = format_string(
        FLIGHT_DETAILS,
        "flight_number",
        "airline_name",
        "origin_airport",
        "origin",
        "dest_airport",
        "dest",
        "dep_time",
    )
    replies = array(
        when(outcome == "no_flight", _build_reply("no_flight", lit(NO_FLIGHT))),
        when(outcome != "no_flight", _build_reply("flight_details", details)),
        when(
            outcome == "no_prediction",
            _build_reply("no_prediction", lit(NO_PREDICTION)),
        ),
        when(outcome == "ok", _build_reply("prediction", col("message"))),
    )
    return answers.select("request_id", replies)
