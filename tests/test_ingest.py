"""Test the messages and tables the ingest jobs produce, and that the jobs are idempotent and resumable."""

import json
import time
from datetime import date, timedelta
from itertools import batched, groupby
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from aerolag import jobs
from aerolag.plans.ingest import cycle
from aerolag.plans.ingest.answers import build_weather_messages, weather_records
from aerolag.sources.export import export_new_messages
from aerolag.sources.inputs import read_input
from aerolag.sources.messages import FLIGHT_RECORD, WEATHER_RECORD, decode
from aerolag.sources.tables import Output
from aerolag.sources.topics import TopicLog
from tests.support.compare import assert_same_rows, collect_rows, collect_sql_rows
from tests.support.data import make_airport, parse_utc, make_flight, write_tables

FEEDS = {
    "daily_flight_ingest": (FLIGHT_RECORD.on("flights"), ["response_id", "record_pos"]),
    "historical_flight_ingest": (
        FLIGHT_RECORD.on("historical_flights"),
        ["response_id", "record_pos"],
    ),
    "weather_ingest": (WEATHER_RECORD, ["response_id", "day_pos", "hour_pos"]),
}


def read_published_records(topic_log, schema):
    return collect_rows(
        decode(topic_log.read(), schema)
        .orderBy("message_id", "record_pos")
        .select(*schema.columns)
    )


def read_stored_flights(spark, data_dir, out_dir):
    return (
        Output(spark, out_dir)
        .working_copy(data_dir, "flights")
        .read()
        .drop("last_message_id")
    )


@pytest.mark.parametrize("name", FEEDS)
def test_each_response_is_published_once_and_round_trips(
    spark, awkward_dir, out_dir, settings, name
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    schema, sort_keys = FEEDS[name]
    getattr(jobs, name)(spark, awkward_dir, out_dir)
    records_df = getattr(jobs, name)(spark, awkward_dir, out_dir)
    topic_log = TopicLog(Output(spark, out_dir))
    assert read_published_records(topic_log, schema) == collect_rows(
        records_df.orderBy(*sort_keys).select(*schema.columns)
    )
    assert (
        topic_log.read().count() == records_df.select("response_id").distinct().count()
    )


def test_incremental_ingest_exports_responses_in_order(
    spark, awkward, awkward_dir, tmp_path, out_dir
):
    initial_dir = write_tables(
        tmp_path / "earlier", flight_responses=awkward["flight_responses"][:20]
    )
    for data_dir in (initial_dir, awkward_dir):
        records_df = jobs.daily_flight_ingest(spark, data_dir, out_dir)
        export_new_messages(spark, out_dir, str(tmp_path / "consumer"))
    received_df = jobs.flight_message_decode(spark, str(tmp_path / "consumer")).orderBy(
        "message_id", "record_pos"
    )
    sent_df = records_df.orderBy("response_id", "record_pos")
    assert collect_rows(received_df.select(*FLIGHT_RECORD.columns)) == collect_rows(
        sent_df.select(*FLIGHT_RECORD.columns)
    )

    daily_responses = [
        row["flight_list"] or []
        for row in awkward["flight_responses"]
        if row["feed"] == "daily"
    ]
    report = {
        "answers": len(daily_responses),
        "fetched": sum(map(len, daily_responses)),
        "kept": sent_df.count(),
    }
    assert collect_rows(Output(spark, out_dir).table("daily_ingest_report").read()) == [
        report
    ]


def test_oversized_response_is_split_into_ordered_messages(spark, awkward_dir, out_dir):
    responses_df = read_input(spark, awkward_dir, "weather_responses")
    records_df = weather_records(responses_df)
    topic_log = TopicLog(Output(spark, out_dir))
    with pytest.raises(PySparkException, match="single record does not fit"):
        topic_log.publish(
            build_weather_messages(responses_df, topic_log, max_bytes=100)
        )
    messages = collect_rows(
        topic_log.publish(
            build_weather_messages(responses_df, topic_log, max_bytes=1000)
        )
    )
    assert 700 < max(len(row["payload"].encode()) for row in messages) < 1000
    expected_df = records_df.orderBy("response_id", "day_pos", "hour_pos").select(
        *WEATHER_RECORD.columns
    )
    assert read_published_records(topic_log, WEATHER_RECORD) == collect_rows(
        expected_df
    )


def test_interrupted_cycle_keeps_completed_batches(
    spark, small_dir, out_dir, monkeypatch
):
    def fail_on_second_commit(topic_log, messages, publish=TopicLog.publish):
        if topic_log.table.exists():
            raise OSError("the job was stopped")
        publish(topic_log, messages)

    monkeypatch.setattr(TopicLog, "publish", fail_on_second_commit)
    with pytest.raises(OSError, match="was stopped"):
        jobs.combined_ingest_cycle(spark, small_dir, out_dir)
    completed_batches = sorted(
        int(path.name.rpartition("-")[2])
        for path in Path(out_dir, "markers").glob("cycle-*")
    )
    assert completed_batches == list(range(len(completed_batches)))
    assert (
        0
        < len(completed_batches)
        < read_input(spark, small_dir, "airports").count() / cycle.AIRPORTS_PER_BATCH
    )


def test_existing_tracked_flights_are_not_duplicated(
    spark, awkward, awkward_dir, tmp_path, out_dir
):
    initial_rows = awkward["tracked_flights"][:300]
    initial_dir = write_tables(
        tmp_path / "earlier", airports=awkward["airports"], tracked_flights=initial_rows
    )
    for data_dir in (initial_dir, awkward_dir, awkward_dir):
        tracked_df = jobs.tracked_flight_ingest(spark, data_dir, out_dir)
    assert_same_rows(tracked_df, collect_sql_rows(awkward_dir, "tracked_flight_ingest"))
    reasons = {
        row["reason"]
        for row in collect_rows(
            Output(spark, out_dir).table("skipped_tracked_flights").read()
        )
    }
    assert reasons == {"missing_destination", "unknown_destination", "missing_origin"}


def test_historical_backfill_merge_is_idempotent(spark, awkward, awkward_dir, out_dir):
    first_run = collect_rows(
        jobs.historical_backfill_merge(spark, awkward_dir, out_dir)
    )
    assert {row["merge_action"] for row in first_run} == {
        "inserted",
        "updated",
        "unchanged",
    }
    merged = collect_rows(read_stored_flights(spark, awkward_dir, out_dir))
    assert len(merged) == len(awkward["flights"]) + sum(
        row["merge_action"] == "inserted" for row in first_run
    )
    updated_ids = {
        row["flight_id"] for row in first_run if row["merge_action"] == "updated"
    }
    original = collect_rows(read_input(spark, awkward_dir, "flights"))
    assert {row["flight_id"] for row in original if row not in merged} == updated_ids

    second_run = collect_rows(
        jobs.historical_backfill_merge(spark, awkward_dir, out_dir)
    )
    assert [row["merge_action"] for row in second_run] == ["unchanged"] * len(first_run)
    assert_same_rows(read_stored_flights(spark, awkward_dir, out_dir), merged)
    assert (
        not Output(spark, out_dir)
        .table("rejected_history")
        .read()
        .filter("reason = 'unknown_origin'")
        .isEmpty()
    )


def test_airline_backfill_keeps_all_flights_and_updates_only_icao(
    spark, awkward_dir, out_dir
):
    backfilled = {
        row["flight_id"]: row
        for row in collect_rows(jobs.airline_icao_backfill(spark, awkward_dir, out_dir))
    }
    original = collect_rows(read_input(spark, awkward_dir, "flights"))
    expected = [
        row | {"airline_icao": backfilled.get(row["flight_id"], row)["airline_icao"]}
        for row in original
    ]
    assert_same_rows(read_stored_flights(spark, awkward_dir, out_dir), expected)


def test_envelopes_contain_each_flight_once_in_order(spark, awkward, awkward_dir):
    def get_group_key(row):
        day = row["sched_dep"].date()
        return row["origin"], day - timedelta(days=(day - date(2024, 10, 1)).days % 14)

    def serialize_field(row, field):
        value = row.get(field.column)
        return (
            f"{value:%Y-%m-%dT%H:%M:%S.%f}"[:-3] + "Z"
            if value and field.type == "timestamp"
            else value
        )

    expected = []
    sorted_flights = sorted(
        awkward["flights"],
        key=lambda row: (get_group_key(row), row["sched_dep"], row["flight_id"]),
    )
    for (origin, chunk_start), flights in groupby(sorted_flights, get_group_key):
        for batch_no, batch in enumerate(batched(flights, 7)):
            records = [
                {
                    field.name: serialize_field(row, field)
                    for field in FLIGHT_RECORD.fields
                }
                for row in batch
            ]
            boundary_ids = batch[0]["flight_id"], batch[-1]["flight_id"]
            expected.append(
                (origin, chunk_start, batch_no, len(batch), *boundary_ids, records)
            )
    envelopes = sorted(
        jobs.flight_envelope_publish(
            spark, awkward_dir, flights_per_message=7
        ).collect()
    )
    assert [(*row[:-1], json.loads(row.payload)) for row in envelopes] == expected


def test_envelopes_are_split_by_size_and_oversized_flights_are_rejected(
    spark, tmp_path, out_dir
):
    rng = Random(4)
    names = ["é" * rng.choice([0, 0, 0, 0, 40, 300, 600]) for _ in range(90)]
    names[20], names[21] = "x" * 10_000, "y" * 2_000
    flights = [
        make_flight(i, parse_utc("2025-11-03T07:45"), airline_name=name)
        for i, name in enumerate(names)
    ]
    batches, batch_bytes = [], 0
    for row in flights:
        estimated_bytes = 1000 + 6 * sum(
            len(value.encode()) for value in row.values() if isinstance(value, str)
        )
        if (
            not batches
            or len(batches[-1]) == 4
            or batch_bytes + estimated_bytes >= 10_000
        ):
            batches, batch_bytes = [*batches, []], 0
        batches[-1].append(row["airline_name"])
        batch_bytes += estimated_bytes

    data_dir = write_tables(
        tmp_path,
        flights=[*flights, make_flight(99, parse_utc("2025-11-03"), origin="ZZZ")],
    )
    envelopes_df = jobs.flight_envelope_publish(
        spark, data_dir, out_dir, flights_per_message=4, max_bytes=10_000
    )
    decoded = [
        (row.piece_no, json.loads(row.payload))
        for row in sorted(envelopes_df.collect())
    ]
    actual = [
        (batch_no, [record["airlineName"] for record in records])
        for batch_no, records in decoded
    ]
    assert actual == [*enumerate(batches), (0, ["QUILL AIR"])]
    output = Output(spark, out_dir)
    assert output.table("rejected_envelopes").read().select(
        "first_flight_id", "record_count"
    ).collect() == [(20, 1)]
    assert output.table("flight_envelopes").read().count() == len(batches)


def test_fetch_plans_accept_now_and_look_back_parameters(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path,
        airports=[make_airport(1, "LOS")],
        flights=[make_flight(1, parse_utc("2023-03-20T10:00"))],
    )
    now = parse_utc("2025-03-10T23:00")
    jobs.historical_flight_fetch_plan(
        spark, data_dir, out_dir, now=now, look_back="3 years"
    )
    flight_plan_df = Output(spark, out_dir).table("historical_flight_fetch_plan").read()
    assert sorted(flight_plan_df.select("fetch_from", "fetch_to").collect()) == [
        (date(2023, 3, 15), date(2024, 3, 10)),
        (date(2024, 3, 10), date(2025, 3, 6)),
    ]
    weather_plan_df = jobs.weather_fetch_plan(
        spark, data_dir, now=now, look_back="15 days"
    )
    assert sorted(weather_plan_df.select("fetch_from", "fetch_to").collect()) == [
        (date(2025, 2, 23), date(2025, 3, 9)),
        (date(2025, 3, 9), date(2025, 3, 10)),
    ]
    with pytest.raises(ValueError, match="positive look-back"):
        jobs.tracked_flight_fetch_plan(spark, data_dir, look_back="0 days")
