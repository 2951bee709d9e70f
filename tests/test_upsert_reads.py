"""Tests that the storage consumers avoid redundant reads. All messages are synthetic."""

import json

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from aerolag import jobs
from aerolag.sources.tables import Output, Table
from aerolag.streaming import smoothing, upserts
from aerolag.streaming.runner import StreamOptions
from tests.support.compare import assert_same_rows, collect_sql_rows
from tests.support.data import (
    make_airport,
    parse_utc,
    make_flight,
    make_message,
    write_rows,
    write_tables,
)

AIRPORTS = [make_airport(1, "LOS"), make_airport(2, "ABV")]
DEPARTURE = parse_utc("2025-11-03T10:00")


def make_flight_message(message_id, flight_number, **overrides):
    record = {
        "flightID": f"Q7{flight_number}",
        "airlineName": "QUILL AIR",
        "airlineIcaoCode": "QLA",
        "airlineIataCode": "Q7",
        "scheduledDepartureTime": DEPARTURE.isoformat(),
        "originAirportIata": "LOS",
        "destinationAirportIata": "ABV",
    }
    return make_message(message_id, "flights", json.dumps([record | overrides]))


@pytest.fixture
def odd_dir(spark, tmp_path):
    """Write inputs with a duplicate flight, a duplicate message, a null key, a null topic, and null and empty payloads."""
    messages = [
        *[make_flight_message(1, 7)] * 2,
        make_flight_message(2, 8),
        make_flight_message(3, 9, flightID=None),
        make_message(4, None, "[]"),
        make_message(5, "weather", None),
        make_message(6, "historical_flights", ""),
    ]
    return write_tables(
        tmp_path / "data",
        airports=AIRPORTS,
        flights=[make_flight(7, DEPARTURE)] * 2,
        topic_messages=messages,
    )


def test_storage_sync_reports_counts_for_edge_case_messages(spark, odd_dir):
    assert jobs.storage_sync(spark, odd_dir).collect() == [
        ("flights", 4, 1, 2, 1, 1, 2, 3),
        ("weather_hours", 1, 5, 0, 0, 0, 0, 0),
        ("past_predictions", 0, None, 0, 0, 0, 0, 0),
    ]


def test_decoded_batch_has_single_reader_until_cached(
    spark, odd_dir, out_dir, monkeypatch
):
    quarantine_exists = []

    def spy_as_changes(*args, original=upserts.as_changes):
        quarantine_exists.append(
            Output(spark, out_dir).table("quarantined_flights").exists()
        )
        return original(*args)

    monkeypatch.setattr(upserts, "as_changes", spy_as_changes)
    jobs.flight_stream_upsert(spark, odd_dir, out_dir)
    assert quarantine_exists == [True]


def test_storage_sync_does_not_reread_copied_tables_on_restart(
    spark, odd_dir, out_dir, tmp_path
):
    first_summary = jobs.storage_sync(
        spark, odd_dir, out_dir, pace=StreamOptions(start="latest")
    ).collect()
    assert first_summary[0] == ("flights", 0, None, 0, 0, 0, 0, 2)
    # Corrupt the input so that any further read of it fails.
    (tmp_path / "data" / "flights.parquet").write_text("not Parquet")
    assert jobs.storage_sync(spark, odd_dir, out_dir).collect() == first_summary


@pytest.mark.parametrize("stored_ids", [[], [-5], [3, 70]])
def test_stream_assigns_new_ids_without_scanning_existing_ids(
    spark, tmp_path, out_dir, monkeypatch, stored_ids
):
    monkeypatch.delattr(Table, "_last_id")
    write_rows(tmp_path / "airports.parquet", "airports", AIRPORTS)
    write_rows(
        tmp_path / "flights.parquet",
        "flights",
        [make_flight(flight_id, DEPARTURE) for flight_id in stored_ids],
    )
    for message in (
        make_flight_message(1, 1),
        make_flight_message(2, 9, flightID=None),
        make_flight_message(3, 2),
    ):
        write_rows(
            tmp_path / "topic_messages.parquet" / f"{message['message_id']}.parquet",
            "topic_messages",
            [message],
        )
    jobs.flight_stream_upsert(
        spark, str(tmp_path), out_dir, pace=StreamOptions(files_per_batch=1)
    )
    rows = Output(spark, out_dir).table("flights").read().collect()
    new_ids = {row.flight_id for row in rows if row.last_message_id}
    assert sorted(row.flight_id for row in rows) == [*stored_ids, *sorted(new_ids)]
    assert len(new_ids) == 2


def test_random_forest_scores_after_upsert_in_same_session(spark, odd_dir):
    jobs.flight_stream_upsert(spark, odd_dir)
    labeled_df = spark.range(8).selectExpr("id", "id % 2 AS label")
    training_df = VectorAssembler(inputCols=["id"], outputCol="features").transform(
        labeled_df
    )
    assert (
        len(
            RandomForestClassifier(numTrees=1)
            .fit(training_df)
            .transform(training_df)
            .collect()
        )
        == 8
    )


def test_smoothing_looks_up_replaced_flights_once(spark, tmp_path, monkeypatch):
    lookups = []

    def spy_matching(table, rows, before, original=Table.matching):
        lookups.append(before)
        return original(table, rows, before)

    existing_flights = [
        make_flight(flight_id, DEPARTURE, delay_min=delay)
        for flight_id, delay in enumerate([10, 20, 30, None, 50])
    ]
    messages = [
        make_flight_message(1, 0, delay=None),
        *[make_flight_message(2, 1, airlineName="WREN AIR", delay=5)] * 2,
        make_flight_message(3, 2, airlineName="PRIVATE OWNER", delay=30),
        make_flight_message(4, 3, delay=7),
        make_flight_message(5, 9, delay=90),
        make_flight_message(6, 4, flightID=None, delay=1),
    ]
    data_dir = write_tables(
        tmp_path, airports=AIRPORTS, flights=existing_flights, topic_messages=messages
    )
    monkeypatch.setattr(Table, "matching", spy_matching)
    result_df = jobs.incremental_smoothing_refresh(spark, data_dir)
    assert_same_rows(
        result_df, collect_sql_rows(data_dir, "incremental_smoothing_refresh")
    )
    assert lookups == ["smoothing-0"]


@pytest.mark.parametrize("saves_previous", [True, False])
def test_smoothing_retracts_all_duplicates_of_updated_flight(
    spark, tmp_path, monkeypatch, saves_previous
):
    if not saves_previous:
        monkeypatch.setattr(smoothing, "_REVISABLE", ())
    existing_flights = [make_flight(1, DEPARTURE, delay_min=10)] * 2
    messages = [make_flight_message(1, 1, airlineName="", delay=4)]
    data_dir = write_tables(
        tmp_path, airports=AIRPORTS, flights=existing_flights, topic_messages=messages
    )
    assert jobs.incremental_smoothing_refresh(spark, data_dir).collect() == [
        ("", "LOS-ABV", 2, 4.0, 4.0, 4.0)
    ]
