"""Tests for late and out-of-order input, start positions, watermarks and quarantine."""

import json
import os

import pytest
from pyspark.sql.functions import window

from aerolag import jobs
from aerolag.sources.inputs import stream_input
from aerolag.sources.tables import Output
from aerolag.streaming.event_time import flight_events, weather_events
from aerolag.streaming.runner import StreamOptions
from tests.support.arrivals import IncrementalDataDir
from tests.support.compare import assert_same_rows, collect_rows, collect_sql_rows
from tests.support.data import (
    parse_utc,
    make_message,
    make_reading,
    write_rows,
    write_tables,
)


def test_late_delivery_corrects_stored_session_state(spark, tmp_path, out_dir):
    # Synthetic delivery events.
    def make_click_event(delivery_id, time, message_id, sender, button_id):
        metadata = {
            "delivery_id": delivery_id,
            "received_at": parse_utc(f"2025-11-03T{time}"),
            "chat_message_id": message_id,
        }
        return metadata | {
            "sender": sender,
            "message_type": "interactive",
            "button_id": button_id,
        }

    batches = [
        [
            make_click_event(1, "10:00:05", "a", "ada", "sel_origin_Lagos"),
            make_click_event(2, "12:00", "b", "bo", "btn_no"),
        ],
        [
            make_click_event(3, "10:00:00", "a", "ada", "sel_origin_Lagos"),
            make_click_event(4, "10:01", "a", "ada", "sel_origin_Lagos"),
            make_click_event(5, "10:02", "c", "ada", "sel_dest_Abuja"),
        ],
    ]
    for i, events in enumerate(batches):
        write_rows(
            tmp_path / "chat_events.parquet" / f"{i}.parquet", "chat_events", events
        )
        states_df = jobs.chat_session_state(spark, str(tmp_path), out_dir)
    expected = [(2, None, None), (3, "Lagos", None), (5, "Lagos", "Abuja")]
    assert (
        sorted(states_df.select("delivery_id", "origin_city", "dest_city").collect())
        == expected
    )
    for state_table in (
        "state/chat_state_deliveries_live",
        "state/chat_state_turns_live",
    ):
        assert Output(spark, out_dir).table(state_table).read().select(
            "delivery_id"
        ).collect() == [(2,)]


def test_flight_status_counts_each_late_record_across_restarts(
    spark, tmp_path, out_dir
):
    def make_status_record(hour, status):
        flight = {
            "flightID": "Q71",
            "originAirportIata": "LOS",
            "destinationAirportIata": "ABV",
        }
        return flight | {
            "scheduledDepartureTime": f"2025-11-03T{hour}:00:00Z",
            "status": status,
        }

    batches = [
        [make_status_record(10, "scheduled"), make_status_record(11, "scheduled")],
        [*[make_status_record(10, "gone")] * 5, make_status_record(11, "gone")],
        [],
    ]
    for i, records in enumerate(batches):
        message = make_message(
            i, "flights", json.dumps(records), parse_utc(f"2025-11-0{i + 1}")
        )
        write_rows(
            tmp_path / "topic_messages.parquet" / f"{i}.parquet",
            "topic_messages",
            [message],
        )
        result_df = jobs.watermarked_flight_status(spark, str(tmp_path), out_dir)
    statuses_df = result_df.orderBy("sched_dep").select("flight_status", "late_records")
    assert statuses_df.collect() == [("scheduled", 5), ("gone", 0)]
    watermarks_df = (
        Output(spark, out_dir).table("flight_watermarks").read().orderBy("batch_start")
    )
    assert watermarks_df.select("record_count", "dropped_records").collect() == [
        (2, 0),
        (6, 5),
    ]


@pytest.mark.parametrize("name", ["flight_stream_upsert", "stream_weather_features"])
def test_keeps_highest_message_id_regardless_of_file_order(
    spark, awkward, awkward_dir, tmp_path, out_dir, name
):
    source = IncrementalDataDir(tmp_path, awkward, "topic_messages")
    source.files.reverse()
    source.land(3)
    result_df = getattr(jobs, name)(
        spark, source.data_dir, out_dir, pace=StreamOptions(files_per_batch=2)
    )
    assert_same_rows(result_df, collect_sql_rows(awkward_dir, name))


@pytest.mark.parametrize(
    ("start", "counts"),
    [
        ("earliest", (6, 1, 4, 1, 3, 1, 4)),
        ("latest", (3, 4, 1, 1, 1, 0, 2)),
        (parse_utc("2025-11-02"), (5, 2, 3, 1, 2, 1, 3)),
    ],
)
def test_storage_sync_keeps_initial_start_position_on_restart(
    spark, tmp_path, out_dir, start, counts
):
    def make_prediction_message(message_id, day, stage=1):
        record = {
            "unique_key": f"k{message_id}",
            "stage": stage,
            "prediction": 0,
            "timestamp": "2025-11-03T07:45",
        }
        return make_message(
            message_id, "predictions", json.dumps(record), parse_utc(f"2025-11-0{day}")
        )

    existing_prediction = {
        "prediction_id": 7,
        "unique_key": "k3",
        "predicted_at": parse_utc("2025-10-01"),
        "stage": 1,
        "prediction": 0,
    }
    data_dir = write_tables(tmp_path / "data", past_predictions=[existing_prediction])
    log_dir = tmp_path / "log"
    first_batch = [
        make_prediction_message(1, 1),
        make_prediction_message(2, 2),
        make_prediction_message(3, 1),
    ]
    second_batch = [
        make_prediction_message(4, 1),
        make_prediction_message(4, 1),
        make_prediction_message(5, 3, stage="2d"),
        make_message(6, "predictions", "cut off"),
    ]
    for i, (messages, requested_start) in enumerate(
        [(first_batch, start), (second_batch, "latest")]
    ):
        write_rows(
            log_dir / "topic_messages.parquet" / f"{i}.parquet",
            "topic_messages",
            messages,
        )
        summary_df = jobs.storage_sync(
            spark,
            data_dir,
            out_dir,
            pace=StreamOptions(start=requested_start),
            log_dir=str(log_dir),
        )
    empty_counts = (0, None, 0, 0, 0, 0, 0)
    assert summary_df.collect() == [
        ("flights", *empty_counts),
        ("weather_hours", *empty_counts),
        ("past_predictions", *counts),
    ]


def test_stream_scoring_picks_up_newly_stored_weather(spark, tmp_path, out_dir):
    flight = {
        "airlineIataCode": "Q7",
        "originAirportIata": "LOS",
        "destinationAirportIata": "ABV",
    }
    payload = json.dumps(flight | {"scheduledDepartureTime": "2025-11-03T10:00:00Z"})
    for i, wind_speed in enumerate([10.0, 70.0]):
        reading = make_reading(i, parse_utc("2025-11-03T10:00"), wind_speed=wind_speed)
        for name, row in (
            ("weather_hours", reading),
            ("topic_messages", make_message(i, "flights", payload)),
        ):
            write_rows(tmp_path / f"{name}.parquet" / f"{i}.parquet", name, [row])
        scored_df = jobs.stream_cascade_scoring(spark, str(tmp_path), out_dir)
    assert dict(scored_df.select("message_id", "stage").collect()) == {0: 1, 1: 2}


def test_upsert_quarantines_all_rejected_records(spark, awkward_dir, out_dir):
    for _ in range(2):
        jobs.flight_stream_upsert(spark, awkward_dir, out_dir)
    quarantined_rows = collect_rows(
        Output(spark, out_dir).table("quarantined_flights").read()
    )
    dead_letters = [
        row
        for row in collect_sql_rows(awkward_dir, "message_dead_letters")
        if row["topic"].endswith("flights")
    ]
    invalid_rows = [
        row for row in quarantined_rows if not row["reason"].startswith("unknown_")
    ]
    assert sorted(
        (row["message_id"], row["record_pos"]) for row in invalid_rows
    ) == sorted((row["message_id"], row["record_pos"]) for row in dead_letters)
    unknown_origin_records = [
        json.loads(row["source_text"])
        for row in quarantined_rows
        if row["reason"] == "unknown_origin"
    ]
    assert {record["originAirportIata"] for record in unknown_origin_records} == {
        "los",
        "ZZZ",
        "",
    }


@pytest.mark.parametrize(
    ("events", "topic", "field", "time"),
    [
        (flight_events, "flights", "scheduledDepartureTime", "sched_dep"),
        (weather_events, "weather", "datetime", "observed_at"),
    ],
)
def test_watermarked_streams_close_windows_and_drop_late_records(
    spark, tmp_path, events, topic, field, time
):
    days = ["2025-11-01", "2025-11-10", "2025-11-20", "2025-11-01"]
    for i, day in enumerate(days):
        path = tmp_path / "topic_messages.parquet" / f"{i}.parquet"
        write_rows(
            path,
            "topic_messages",
            [make_message(i, topic, json.dumps([{field: f"{day}T07:45:00Z"}, {}]))],
        )
        os.utime(path, (1_700_000_000 + i,) * 2)
    hourly_counts_df = (
        events(stream_input(spark, str(tmp_path), "topic_messages", 1))
        .groupBy(window(time, "1 hour"))
        .count()
    )
    writer = hourly_counts_df.select("window.start", "count").writeStream.trigger(
        availableNow=True
    )
    writer.start(
        str(tmp_path / "hours"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    closed_windows = [
        {"start": parse_utc(f"{day}T07:00"), "count": 1} for day in days[:2]
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "hours")), closed_windows)
