"""Small edge-case input tables with many ties, nulls, duplicates and boundary values.

All data is synthetic, including the chat turns and the corrupted payloads.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from aerolag.sources.inputs import FLIGHT_KEY, PREDICTION_KEY
from aerolag.sources.messages import (
    FLIGHT_RECORD,
    PREDICTION_RECORD,
    WEATHER_RECORD,
    RecordFormat,
)
from tests.support.data import (
    make_airport,
    parse_utc,
    make_flight,
    make_message,
    make_reading,
)

CODES = [
    "LOS",
    "LOS",
    "LOS",
    "ABV",
    "ABV",
    "PHC",
    "PHG",
    "KAN",
    "LHR",
    "los",
    "ZZZ",
    "",
]
CITIES = [
    "Lagos",
    "LAGOS",
    "Lagos",
    "Abuja",
    "Abuja",
    "port harcourt",
    "Lagos ",
    "L_gos",
    None,
]
AIRLINES = [
    "QUILL AIR",
    "QUILL AIR",
    "quill air",
    " QUILL AIR",
    "ÉTÉ JET",
    "😀",
    "～",
    "",
    "0",
    "PRIVATE OWNER",
]
AIRLINES += ["NINETEEN CHARACTERS", "EXACTLY TWENTY CHARS"]
# Dates near the train/test split, week and quarter boundaries, and the fetch plans' horizon.
DAYS = [
    parse_utc(f"{day}T00:00")
    for day in ("2024-09-30", "2025-10-29", "2025-10-31", "2025-11-01", "2025-12-28")
]
TICK = timedelta(microseconds=1)

MEASURES = {
    "visibility": [1.9, 2.0, 9.5, 24.1],
    "precipitation": [0.0, 0.2, 0.3, 2.5, 7.6, 50.0, 50.1],
    "precipitation_probability": [0.0, 20.0, 100.0],
    "wind_speed": [0.0, 12.3, 50.0, 50.1, 60.0, 100.0, 100.1],
    "wind_direction": [-10, 0, 90, 180, 360, 725],
    "temperature": [-3.5, 0.0, 31.2],
    "humidity": [60.0, 60.1],
    "pressure": [1009.9, 1013.0],
    "cloud_cover": [0.0, 100.0],
}

UNREADABLE_PAYLOADS = [
    None,
    "",
    " ",
    "42",
    "null",
    '"text"',
    "timed out",
    "[1]",
    "[{}, null]",
    "[[{}]]",
    "{'a': 1}",
]
UNREADABLE_PAYLOADS += [
    "{} {}",
    "{},{}",
    "[{}]]",
    "[{}],[{}]",
    "[{}] tail",
    "[{}",
    '{"stage": 1',
    '[{}, {"a": "cut',
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    flights = _deduplicate([_random_flight(rng, 3 * i) for i in range(900)], FLIGHT_KEY)
    weather = [_random_reading(rng, 5 * i) for i in range(700)]
    predictions = _deduplicate(
        [_random_prediction(rng, i, flights) for i in range(700)], PREDICTION_KEY
    )
    return {
        "airports": _make_airports(),
        "airport_directory": [_random_directory_entry(rng, i) for i in range(300)],
        "flights": flights,
        "weather_hours": weather,
        "past_predictions": predictions,
        "flight_responses": [
            _random_flight_response(rng, 7 * i, flights) for i in range(40)
        ],
        "weather_responses": [_random_weather_response(rng, 7 * i) for i in range(40)],
        "tracked_flights": _with_duplicates(
            rng, [_random_tracked_flight(rng, i, flights) for i in range(400)]
        ),
        "topic_messages": _with_duplicates(
            rng, _random_messages(rng, flights, weather, predictions)
        ),
        "schedule_requests": [_random_request(rng, i, flights) for i in range(500)],
        "chat_events": _with_duplicates(rng, _random_chat_events(rng, flights)),
    }


def _make_airports() -> list[dict]:
    named_airports = [
        make_airport(1, "LOS", "Lagos"),
        make_airport(2, "ABV", "Abuja"),
        make_airport(3, "PHC", "Port Harcourt"),
        make_airport(4, "PHG", "port harcourt"),
        make_airport(5, "KAN"),
        make_airport(6, "LHR", "Lagos", country_code="PT"),
        make_airport(7, "YOL", "", country_code=""),
        make_airport(8, "ZAR", "Ẹ̀kọvári and its outskirts"),
    ]
    return named_airports + [
        make_airport(10 + 2 * i, f"{i:03d}", country_code="XX") for i in range(230)
    ]


def _value_or_none(rng: Random, value, keep_probability: float = 0.9):
    return value if rng.random() < keep_probability else None


def _deduplicate(rows: list[dict], key_columns: tuple[str, ...]) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return [row for row in rows for _ in range(rng.choice([1, 1, 1, 2, 3]))]


def _random_timestamp(rng: Random) -> datetime:
    offset = timedelta(minutes=30 * rng.randrange(-6, 54))
    return (
        rng.choice(DAYS) + offset + rng.choice([0, 0, 0, 0, 0, 1, -1, 1_500_000]) * TICK
    )


def _format_timestamp(timestamp: datetime | None, suffix: str = "") -> str | None:
    return (
        timestamp
        and timestamp.replace(tzinfo=None).isoformat(timespec="milliseconds") + suffix
    )


def _random_flight(rng: Random, flight_id: int) -> dict:
    departure = _random_timestamp(rng)
    return make_flight(
        flight_id,
        departure,
        rng.choice(CODES),
        rng.choice(CODES),
        flight_number=rng.choice(["Q71", "q71", "Q72", "W3", ""]),
        airline_name=rng.choice(
            AIRLINES + (["NEW AIR"] if departure >= DAYS[3] else [])
        ),
        airline_icao=rng.choice(["QLA", "", "", f"C{rng.randrange(400)}"]),
        airline_iata=rng.choice(["Q7", "q7", "", f"C{rng.randrange(90)}"]),
        sched_arr=_value_or_none(
            rng, departure + timedelta(minutes=rng.choice([30, 90, 240]))
        ),
        delay_min=_value_or_none(rng, rng.choice([-4, 1, 15, 16, 30, 31, 240]), 0.8),
        flight_status=_value_or_none(rng, rng.choice(["landed", "cancelled"])),
    )


def _random_measures(rng: Random) -> dict:
    return {
        name: _value_or_none(rng, rng.choice(values), 0.6)
        for name, values in MEASURES.items()
    }


def _random_reading(rng: Random, weather_id: int) -> dict:
    code = rng.choice(["LOS"] * 12 + ["ABV"] * 4 + ["PHC", "los", "ZZZ"])
    measures = _random_measures(rng) if code != "PHC" or rng.random() < 0.15 else {}
    return make_reading(weather_id, _random_timestamp(rng), code, **measures)


def _random_prediction(rng: Random, prediction_id: int, flights: list[dict]) -> dict:
    row = rng.choice(flights[:500])
    key = f"{row['airline_iata']}_{row['sched_dep']:%Y-%m-%dT%H:%M:%SZ}_{row['origin']}_{row['dest']}"
    return {
        "prediction_id": prediction_id,
        "unique_key": rng.choice([key, key, key.lower(), f"{key} "]),
        "predicted_at": row["sched_dep"] + rng.choice([-1, 0, 1]) * TICK,
        "stage": rng.choice([1, 2, 2, 3]),
        "prediction": rng.choice([0, 1, 2]),
    }


def _random_directory_entry(rng: Random, entry_id: int) -> dict:
    return {
        "entry_id": entry_id,
        "name_airport": _value_or_none(
            rng, rng.choice(["Field"] * 8 + [" ", "", "é" * 255, "é" * 256]), 0.97
        ),
        "code_iata_airport": _value_or_none(
            rng, rng.choice([f"n{rng.randrange(60)}"] * 12 + [*CODES[4:], "LONG"])
        ),
        "code_icao_airport": _value_or_none(
            rng, rng.choice([f"n{rng.randrange(60)}"] * 8 + ["dlos", ""]), 0.97
        ),
        "latitude_airport": _value_or_none(
            rng, rng.choice([0.0, 0.0, 0.0, 90.0, -90.0, -90.5]), 0.97
        ),
        "longitude_airport": _value_or_none(
            rng, rng.choice([0.0, 0.0, 0.0, 180.0, -180.0, 181.0]), 0.97
        ),
        "code_iso2_country": _value_or_none(
            rng, rng.choice(["ng", "NG", "GH", "GH", "", "GHA"]), 0.97
        ),
    }


def _random_flight_response(rng: Random, response_id: int, flights: list[dict]) -> dict:
    feed = rng.choice(["daily", "history"])

    def format_for_feed(text: str | None) -> str | None:
        return _value_or_none(
            rng, text and (text.lower() if feed == "history" else text), 0.97
        )

    def make_entry() -> dict:
        row = rng.choice(flights[:150])
        field_to_column = {
            "airline_name": "airline_name",
            "icao_code": "airline_icao",
            "iata_code": "airline_iata",
        }
        airline = {
            name: format_for_feed(row[column])
            for name, column in field_to_column.items()
        }
        arrival = {
            "iata_code": format_for_feed(row["dest"]),
            "scheduled_time": format_for_feed(_format_timestamp(row["sched_arr"])),
        }
        scheduled = rng.choice(
            [_format_timestamp(row["sched_dep"])] * 12 + ["", "0000-00-00T00:00:00.000"]
        )
        delay = rng.choice([row["delay_min"], row["delay_min"], 0])
        departure = {
            "iata_code": format_for_feed(row["origin"]),
            "scheduled_time": format_for_feed(scheduled),
            "delay_min": delay,
        }
        return {
            "flight": _value_or_none(
                rng, {"iata_number": format_for_feed(row["flight_number"])}, 0.97
            ),
            "airline": _value_or_none(rng, airline, 0.97),
            "departure": _value_or_none(rng, departure, 0.97),
            "arrival": _value_or_none(rng, arrival),
            "flight_status": rng.choice(
                [row["flight_status"], row["flight_status"], ""]
            ),
        }

    return {
        "response_id": response_id,
        "fetched_at": DAYS[-1],
        "feed": feed,
        "airport_iata": rng.choice([*CODES, "100", "200"]),
        "flight_list": _value_or_none(
            rng,
            [
                _value_or_none(rng, make_entry(), 0.98)
                for _ in range(rng.choice([0, 5, 30]))
            ],
        ),
    }


def _random_weather_response(rng: Random, response_id: int) -> dict:
    def make_hour() -> dict:
        field_names = "visibility precip precipprob windspeed winddir temperature humidity pressure cloudcover".split()
        time_text = rng.choice(
            [f"{rng.randrange(24):02d}:00:00"] * 12 + ["25:00:00", None]
        )
        direction = _value_or_none(rng, rng.choice([-0.5, 0.49, 2.5, 359.5]))
        return dict(zip(field_names, _random_measures(rng).values(), strict=True)) | {
            "time_text": time_text,
            "winddir": direction,
        }

    def make_day() -> dict:
        day_text = rng.choice(
            [f"{rng.choice(DAYS):%Y-%m-%d}"] * 12 + ["2025-02-30", None]
        )
        return {
            "day_text": day_text,
            "hour_list": _value_or_none(
                rng, [_value_or_none(rng, make_hour()) for _ in range(8)]
            ),
        }

    code = rng.choice(CODES)
    return {
        "response_id": response_id,
        "fetched_at": DAYS[-1],
        "icao_code": f"D{code}",
        "iata_code": code,
        "resolved_address": _value_or_none(rng, "6.5,3.3"),
        "day_list": _value_or_none(
            rng, [_value_or_none(rng, make_day()) for _ in range(rng.randrange(4))]
        ),
    }


def _random_tracked_flight(rng: Random, record_id: int, flights: list[dict]) -> dict:
    row = rng.choice(flights[:120])
    takeoff = row["sched_dep"] + timedelta(seconds=rng.choice([-7200, 900, 7200, 7201]))
    return {
        "record_id": record_id,
        "fetched_at": DAYS[-1],
        "flight_number": _value_or_none(rng, row["flight_number"].upper()),
        "reg": _value_or_none(rng, rng.choice(["", "5N-A", "5n-a"])),
        "datetime_takeoff": _value_or_none(
            rng, rng.choice([_format_timestamp(takeoff, "Z")] * 9 + ["unknown"])
        ),
        "orig_iata": _value_or_none(rng, row["origin"]),
        "dest_iata": _value_or_none(rng, row["dest"]),
        "first_seen": _value_or_none(
            rng, _format_timestamp(_random_timestamp(rng) - timedelta(days=2), "Z")
        ),
        "flight_ended": _value_or_none(rng, True),
    }


def _random_messages(
    rng: Random, flights: list[dict], weather: list[dict], predictions: list[dict]
) -> list[dict]:
    def to_wire_format(row: dict, record_format: RecordFormat) -> dict:
        def encode_value(value):
            if isinstance(value, datetime):
                return rng.choice(
                    [_format_timestamp(value, "Z")] * 20
                    + [value.isoformat(), "2025-13-41T25:00:00.000Z", "NaT"]
                )
            return value if isinstance(value, str) or rng.random() < 0.97 else "n/a"

        fields = [field for field in record_format.fields if rng.random() < 0.99]
        return {
            field.name: _value_or_none(rng, encode_value(row.get(field.column)), 0.98)
            for field in fields
        }

    def make_flight_update() -> dict:
        changes = {
            "delay_min": _value_or_none(rng, rng.randrange(60), 0.7),
            "airline_name": rng.choice(AIRLINES),
        }
        return to_wire_format(
            rng.choice(flights[:150]) | rng.choice([changes, {"flight_number": "N1"}]),
            FLIGHT_RECORD,
        )

    record_factories = {
        "flights": make_flight_update,
        "historical_flights": make_flight_update,
        "weather": lambda: to_wire_format(
            rng.choice(weather[:250]) | _random_measures(rng), WEATHER_RECORD
        ),
        "predictions": lambda: to_wire_format(
            rng.choice(predictions[:80]) | {"stage": 2}, PREDICTION_RECORD
        ),
        "Flights": make_flight_update,
    }
    messages = [
        (topic, payload)
        for topic in record_factories
        for payload in [*UNREADABLE_PAYLOADS, "[]", "{}"]
    ]
    for topic, make_record in record_factories.items():
        messages += [
            (topic, json.dumps([make_record() for _ in range(12)], ensure_ascii=i % 2))
            for i in range(35)
        ]
        messages += [
            (topic, f"\n {json.dumps(make_record(), indent=1)}\n") for _ in range(10)
        ]
    rng.shuffle(messages)
    start = parse_utc("2025-12-31T08:08") - timedelta(minutes=10 * 200)
    return [
        make_message(i**7 - 50, *message, start + timedelta(minutes=10 * i))
        for i, message in enumerate(messages)
    ]


def _random_request(rng: Random, request_id: int, flights: list[dict]) -> dict:
    row = rng.choice(flights)
    cities = {airport["iata_code"]: airport["city"] for airport in _make_airports()}
    return {
        "request_id": request_id,
        "asked_at": row["sched_dep"]
        - rng.choice([0 * TICK, TICK, timedelta(hours=1), timedelta(hours=9)]),
        "origin_city": rng.choice(
            [cities.get(row["origin"])] * 3 + [rng.choice(CITIES)]
        ),
        "dest_city": rng.choice([cities.get(row["dest"])] * 3 + [rng.choice(CITIES)]),
        "airline_name": _value_or_none(rng, row["airline_name"]),
        "dep_time": rng.choice(
            [f"{row['sched_dep']:%H:%M}"] * 8
            + [f"{row['sched_dep']:%H:%M:%S}", "7:30", None]
        ),
        "page_no": rng.choice([None, 0, 0, 1, 2, -1, 2**31 - 1, -(2**31)]),
    }


def _random_chat_events(rng: Random, flights: list[dict]) -> list[dict]:
    cities = {
        airport["iata_code"]: airport["city"]
        for airport in _make_airports()
        if airport["city"]
    }
    flights_with_cities = [
        row for row in flights if row["origin"] in cities and row["dest"] in cities
    ]
    selectable_flights = [
        row for row in flights_with_cities if not row["sched_dep"].microsecond
    ]

    def make_click_sequence() -> list[str]:
        remaining_today = [
            row
            for row in selectable_flights
            if row["sched_dep"] > now and row["sched_dep"].date() == now.date()
        ]
        row = rng.choice(remaining_today or selectable_flights)
        choices = {
            "origin": cities[row["origin"]],
            "dest": cities[row["dest"]].replace(" ", "_"),
            "airline": row["airline_name"],
            "time": f"{row['sched_dep']:%H:%M}",
        }
        clicks = ["btn_yes"]
        for menu, choice in choices.items():
            clicks += [f"next_{menu}_{rng.choice([0, 1, 1, 2, 'x'])}"] * rng.randrange(
                2
            )
            clicks.append(f"sel_{menu}_{choice}")
        return clicks

    unexpected_buttons = [
        "btn_no",
        "BTN_YES",
        "sel_origin",
        "sel_origin_",
        "sel_originLagos",
        "sel_time",
        "sel_seat_1",
        "",
        None,
    ]
    pending_clicks = {sender: [] for sender in ("busy", "other", "", None)}
    now, events = DAYS[2], []
    for i in range(1800):
        now += timedelta(
            seconds=rng.choice(
                [0, 0, 0, 0, 10, 20, 20, 100] * 30 + [300, 600] * 4 + [4800]
            )
        )
        sender = rng.choice(["busy"] * 6 + list(pending_clicks))
        pending_clicks[sender] = pending_clicks[sender] or make_click_sequence()
        message_id = rng.choice(
            [f"m{i}"] * 16 + [f"m{i - rng.randrange(12)}", "again", "again", None]
        )
        events.append(
            {
                "delivery_id": 11 * i,
                "received_at": now,
                "chat_message_id": message_id,
                "sender": sender,
                "message_type": rng.choice(
                    ["interactive"] * 20 + ["text", "image", None]
                ),
                "body_text": _value_or_none(rng, "hello", 0.2),
                "button_id": (
                    pending_clicks[sender].pop(0)
                    if rng.random() < 0.9
                    else rng.choice(unexpected_buttons)
                ),
            }
        )
    return events
