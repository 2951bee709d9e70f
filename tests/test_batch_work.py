"""A micro-batch reads no more stored rows when history that has nothing to do with it grows tenfold."""

import json
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from aerolag import jobs
from aerolag.sources.tables import Table
from tests.support.data import (
    make_airport,
    parse_utc,
    make_flight,
    make_message,
    make_reading,
    write_rows,
)
from tests.support.together import started_together

JOBS = [
    "stream_weather_features",
    "stream_flight_weather_join",
    "stream_cascade_scoring",
    "chat_prediction_answers",
    "chat_bot_replies",
]
TODAY = parse_utc("2025-11-20T10:00")


def make_day_of_data(number, moment, hours=3):
    """Flights, weather, predictions and chat clicks made up for the test."""
    times = [moment + timedelta(hours=hour) for hour in range(hours)]
    ids = [100 * number + hour for hour in range(hours)]
    trip = {
        "flightID": "Q71",
        "airlineIataCode": "Q7",
        "originAirportIata": "LOS",
        "destinationAirportIata": "ABV",
    }
    flights = [trip | {"scheduledDepartureTime": time.isoformat()} for time in times]
    weather = [
        {"icao_code": "DLOS", "iata_code": "LOS", "datetime": time.isoformat()}
        for time in times
    ]
    guess = {"predicted_at": moment, "stage": 1, "prediction": 0}
    click = {
        "sender": "ada",
        "message_type": "interactive",
        "button_id": "sel_time_12:00",
    }
    return {
        "topic_messages": [
            make_message(ids[0], "flights", json.dumps(flights)),
            make_message(ids[1], "weather", json.dumps(weather)),
        ],
        "weather_hours": [
            make_reading(row_id, time, wind_speed=9.0)
            for row_id, time in zip(ids, times, strict=True)
        ],
        "past_predictions": [
            guess
            | {
                "prediction_id": row_id,
                "unique_key": f"Q7_{time:%Y-%m-%dT%H:%M:%SZ}_LOS_ABV",
            }
            for row_id, time in zip(ids, times, strict=True)
        ],
        "chat_events": [
            click
            | {
                "delivery_id": number,
                "received_at": moment,
                "chat_message_id": str(number),
            }
        ],
    }


def land(folder, name, days):
    for table in days[0]:
        write_rows(
            folder / f"{table}.parquet" / f"{name}.parquet",
            table,
            [row for day in days for row in day[table]],
        )


@pytest.fixture(scope="module")
def rows_opened(spark, request, tmp_path_factory):
    """For each job, the stored rows in the files that today's batch opens after 3 and after 30 earlier days."""
    root = tmp_path_factory.mktemp("batches")
    read_so_far = defaultdict(set)
    read_by_batch = {}

    def folder_of(path):
        return next(
            (
                parent
                for parent in Path(path).parents
                if parent.name.startswith("history")
            ),
            None,
        )

    def note_files(reader, *paths, read=DataFrameReader.parquet):
        frame = read(reader, *paths)
        for file in frame.inputFiles():
            read_so_far[folder_of(file.removeprefix("file://"))].add(
                file.removeprefix("file://")
            )
        return frame

    def end_batch(table):
        read_by_batch[folder_of(table.folder)] = set(
            read_so_far[folder_of(table.folder)]
        )

    def after(days, job):
        folder = root / f"history-{job.__name__}-{days}"
        write_rows(
            folder / "airports.parquet",
            "airports",
            [make_airport(1, "LOS", "Lagos"), make_airport(2, "ABV", "Abuja")],
        )
        write_rows(folder / "flights.parquet", "flights", [make_flight(1, TODAY)])
        for name, backs in (("old", range(days, 0, -1)), ("new", [0])):
            land(
                folder,
                name,
                [
                    make_day_of_data(-back, TODAY - timedelta(days=back))
                    for back in backs
                ],
            )
            read_so_far[folder].clear()
            job(spark, str(folder), str(folder / "out"))
        # A draft holds the batch's own rows, and the ledger of message ids is skipped by its statistics.
        stored = [
            file
            for file in read_by_batch[folder]
            if "/_staged-" not in file and "_seen/" not in file
        ]
        return sum(pq.read_metadata(file).num_rows for file in stored)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", note_files)
        patch.setattr(Table, "compact", end_batch)
        with started_together(
            request, lambda name: [after(days, getattr(jobs, name)) for days in (3, 30)]
        ) as runs:
            yield runs


@pytest.mark.parametrize("name", JOBS)
def test_rows_read_do_not_grow_with_unrelated_history(rows_opened, name):
    short, long = rows_opened[name,].result()
    assert 0 < short == long
