"""Row-by-row reference implementation of the chat service, used to validate the set-based jobs."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

TIMEOUT = timedelta(minutes=10)
FIELDS = {
    "origin": "origin_city",
    "dest": "dest_city",
    "airline": "airline_name",
    "time": "dep_time",
}
NEXT_STEPS = {
    "origin": "SELECTING_DESTINATION",
    "dest": "SELECTING_AIRLINE",
    "airline": "SELECTING_TIME",
    "time": "IDLE",
}
INITIAL_STATE = {"step": "IDLE"} | dict.fromkeys(FIELDS.values())


def iter_turns(events: list[dict]) -> Iterator[tuple[dict, dict, dict]]:
    """Yield (event, state update, new state) for each deduplicated message that has an ID and a sender."""
    last_accepted_at, sessions = {}, {}
    for event in sorted(
        events, key=lambda row: (row["received_at"], row["delivery_id"])
    ):
        message_id = event["chat_message_id"]
        now = event["received_at"]
        if (
            message_id is None
            or now - last_accepted_at.get(message_id, now - TIMEOUT) < TIMEOUT
        ):
            continue
        last_accepted_at[message_id] = now
        if event["sender"] is None:
            continue
        clicked_at, state = sessions.get(event["sender"], (now, INITIAL_STATE))
        update = _get_state_update(get_button_id(event))
        state = (state if now - clicked_at < TIMEOUT else INITIAL_STATE) | update
        if update:
            sessions[event["sender"]] = (now, state)
        yield event, update, state


def get_button_id(event: dict) -> str:
    return event["message_type"] == "interactive" and event["button_id"] or ""


def expected_states(events: list[dict]) -> list[dict]:
    event_columns = ("delivery_id", "sender", "received_at")
    return [
        {name: event[name] for name in event_columns} | state
        for event, _, state in iter_turns(events)
    ]


def remaining_flights(tables: dict, event: dict, state: dict) -> list[dict]:
    cities = {
        row["iata_code"]: row["city"].lower()
        for row in tables["airports"]
        if row["city"] is not None
    }
    if state["origin_city"] is None or state["dest_city"] is None:
        return []
    route = (state["origin_city"].lower(), state["dest_city"].lower())
    now = event["received_at"]
    route_flights = [
        row
        for row in tables["flights"]
        if (cities.get(row["origin"]), cities.get(row["dest"])) == route
    ]
    remaining_today = [
        row
        for row in route_flights
        if row["sched_dep"] > now and row["sched_dep"].date() == now.date()
    ]
    return sorted(
        remaining_today,
        key=lambda row: (row["sched_dep"], row["airline_name"], row["flight_id"]),
    )


def expected_answers(tables: dict) -> list[dict]:
    return [
        {"delivery_id": event["delivery_id"], "sender": event["sender"]}
        | {name: state[name] for name in FIELDS.values()}
        | expected_answer(tables, event, state)
        for event, update, state in iter_turns(tables["chat_events"])
        if "dep_time" in update
    ]


def expected_answer(tables: dict, event: dict, state: dict) -> dict:
    for row in remaining_flights(tables, event, state):
        if (
            row["airline_name"] == state["airline_name"]
            and str(row["sched_dep"].time()) == f"{state['dep_time']}:00"
        ):
            break
    else:
        return {"outcome": "no_flight", "flight_id": None, "message": None}
    key = f"{row['airline_iata']}_{row['sched_dep']:%Y-%m-%dT%H:%M:%SZ}_{row['origin']}_{row['dest']}".lower()
    predictions = [
        record
        for record in tables["past_predictions"]
        if record["unique_key"].lower() == key
    ]
    if not predictions:
        return {
            "outcome": "no_prediction",
            "flight_id": row["flight_id"],
            "message": None,
        }
    _, stage, prediction = max(
        (record["predicted_at"], record["stage"], record["prediction"])
        for record in predictions
    )
    if stage != 2:
        text = "Expect the flight to depart ON TIME!"
    elif prediction == 0:
        text = "Flight departure will be *DELAYED* by less than 30 minutes"
    else:
        text = "Expect atleast 30 minutes *DELAY* in flight departure"
    return {"outcome": "ok", "flight_id": row["flight_id"], "message": text}


def _get_state_update(button_id: str) -> dict:
    match button_id.split("_"):
        case ["btn", "yes"]:
            return {"step": "SELECTING_ORIGIN"}
        case ["btn", "no"]:
            return {"step": "IDLE"}
        case ["sel", menu, *words] if menu in FIELDS:
            return {"step": NEXT_STEPS[menu], FIELDS[menu]: " ".join(words)}
    return {}
