"""Check the chat jobs against a reference implementation that processes the same events sequentially."""

from datetime import timedelta
from itertools import groupby

import pytest

from aerolag import jobs
from aerolag.streaming.chat import dialogue
from tests.support import chat
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.data import (
    make_airport,
    parse_utc,
    make_flight,
    read_rows,
    write_tables,
)

HOME_CITIES = [
    "Lagos",
    "Abuja",
    "Port Harcourt",
    "port harcourt",
    "Ẹ̀kọvári and its outskirts",
]


def expected_replies(tables, event, state_update, state):
    """Return the expected kind and button IDs of each reply to a message."""

    def build_page(menu, page_no):
        flights = chat.remaining_flights(tables, event, state)
        times = [
            f"{row['sched_dep']:%H:%M}"
            for row in flights
            if row["airline_name"] == state["airline_name"]
        ]
        all_options = {
            "airline": [row["airline_name"] for row in flights],
            "time": times,
        }.get(menu, HOME_CITIES)
        options = (
            list(dict.fromkeys(all_options))[2 * page_no :] if page_no >= 0 else []
        )
        buttons = [f"sel_{menu}_{option}" for option in options[:2]]
        if len(options) > 2:
            buttons.append(f"next_{menu}_{page_no + 1}")
        return f"{menu}_menu" if buttons else "no_options", buttons

    if event["message_type"] == "text":
        return [("greeting", []), ("invitation", ["btn_yes", "btn_no"])]
    if "dep_time" in state_update:
        outcome_kinds = {
            "no_flight": ["no_flight"],
            "no_prediction": ["flight_details", "no_prediction"],
        }
        kinds = outcome_kinds.get(
            chat.expected_answer(tables, event, state)["outcome"],
            ["flight_details", "prediction"],
        )
        return [(kind, []) for kind in ["confirmation", *kinds]]
    match chat.get_button_id(event).split("_"):
        case ["btn", "yes"]:
            return [build_page("origin", 0)]
        case ["btn", "no"]:
            return [("farewell", [])]
        case ["next", menu, page_no]:
            return [build_page(menu, int(page_no) if page_no.isdigit() else -1)]
        case ["sel", menu, *_] if state_update:
            return [
                ("confirmation", []),
                build_page(
                    {"origin": "dest", "dest": "airline", "airline": "time"}[menu], 0
                ),
            ]
    return []


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_dialogue_states(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        jobs.chat_session_state(spark, data_dir),
        chat.expected_states(read_rows(data_dir, "chat_events")),
    )


def test_dialogue_states_with_bursts_bucketed_by_second(
    spark, awkward, awkward_dir, monkeypatch
):
    monkeypatch.setattr(dialogue, "CROWDED_SLOT", 5)
    assert_same_rows(
        jobs.chat_session_state(spark, awkward_dir),
        chat.expected_states(awkward["chat_events"]),
    )


def test_answers_on_sample_data(spark, small_dir):
    tables = {
        name: read_rows(small_dir, name)
        for name in ("chat_events", "airports", "flights", "past_predictions")
    }
    assert_same_rows(
        jobs.chat_prediction_answers(spark, small_dir), chat.expected_answers(tables)
    )


def test_every_message_gets_its_replies_in_order(spark, awkward, awkward_dir):
    reply_rows = collect_rows(
        jobs.chat_bot_replies(spark, awkward_dir).orderBy("delivery_id", "reply_no")
    )
    actual = {
        delivery_id: [(row["reply_kind"], row["button_ids"]) for row in rows]
        for delivery_id, rows in groupby(reply_rows, lambda row: row["delivery_id"])
    }
    expected = {
        turn[0]["delivery_id"]: expected_replies(awkward, *turn)
        for turn in chat.iter_turns(awkward["chat_events"])
    }
    assert actual == {
        delivery_id: replies for delivery_id, replies in expected.items() if replies
    }
    assert all(
        row["body"] and len(row["titles"]) == len(row["button_ids"])
        for row in reply_rows
    )
    assert max(len(title) for row in reply_rows for title in row["titles"]) < 20


def test_conversation_end_to_end(spark, tmp_path):
    # Synthetic conversation.
    clicks = [
        "btn_yes",
        "sel_origin_Lagos",
        "sel_dest_Abuja",
        "sel_airline_QUILL_AIR",
        "sel_time_07:45",
    ]
    events = [
        {
            "delivery_id": i,
            "received_at": parse_utc("2025-11-03T05:00") + timedelta(minutes=9 * i),
            "chat_message_id": f"m{i}",
            "sender": "traveller",
            "message_type": "interactive",
            "button_id": button_id,
        }
        for i, button_id in enumerate(clicks)
    ]
    prediction = {
        "prediction_id": 1,
        "unique_key": "q7_2025-11-03t07:45:00z_los_abv",
        "predicted_at": parse_utc("2025-11-03"),
    }
    data_dir = write_tables(
        tmp_path,
        chat_events=events,
        airports=[
            make_airport(1, "LOS", "Lagos"),
            make_airport(2, "ABV", "Abuja"),
            make_airport(3, "AKR", "Akure"),
        ],
        flights=[make_flight(1, parse_utc("2025-11-03T07:45"))],
        past_predictions=[prediction | {"stage": 1, "prediction": 0}],
    )
    replies_df = jobs.chat_bot_replies(spark, data_dir).orderBy(
        "delivery_id", "reply_no"
    )
    assert replies_df.select("body", "titles").collect() == [
        ("Which city do you leave from?", ["Lagos", "Abuja", "Next"]),
        ("Origin: Lagos", []),
        ("Which city do you fly to?", ["Lagos", "Abuja", "Next"]),
        ("Destination: Abuja", []),
        ("Which airline do you fly with?", ["QUILL AIR"]),
        ("Airline: QUILL AIR", []),
        ("When does your flight leave (GMT)?", ["07:45"]),
        ("Looking up the flight from Lagos to Abuja with QUILL AIR at 07:45 GMT.", []),
        (
            "*Flight Q71*, QUILL AIR\nFrom LOS Airport (LOS)\nTo ABV Airport (ABV)\nLeaves at 07:45 GMT",
            [],
        ),
        ("Expect the flight to depart ON TIME!", []),
    ]
