"""Tests for the scoring cascade, batch markers and the end-to-end refresh."""

import json
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from aerolag import jobs
from aerolag.plans.scoring import refresh
from aerolag.plans.scoring.cascade import RULE_CASCADE, Cascade, ThresholdScorer
from aerolag.plans.scoring.live import LiveState
from aerolag.sources.inputs import read_input
from aerolag.sources.markers import Marker
from aerolag.sources.tables import Output
from aerolag.sources.topics import TopicLog
from tests.support.compare import assert_same_rows, collect_rows, collect_sql_rows
from tests.support.data import parse_utc, make_message, write_tables


@dataclass
class StubModel:
    column: str

    def score(self, flights_df):
        return flights_df

    def predicted(self):
        return col(self.column)


def test_failed_stage_rejects_only_flights_that_require_it(spark):
    cases = {
        ("key", 0, None): (1, 0, None, None),
        ("key", 0, 1): (1, 0, None, None),
        ("key", 1, 0): (2, 0, None, None),
        ("key", 1, 1): (2, 1, None, None),
        ("key", None, 1): (None, None, 1, "no_delay_verdict"),
        ("key", 1, None): (None, None, 2, "no_severity_verdict"),
        (None, 1, 1): (None, None, 1, "missing_key"),
    }
    flights_df = spark.createDataFrame(
        list(cases), "unique_key string, late int, severe int"
    )
    results = (
        Cascade(StubModel("late"), StubModel("severe")).apply(flights_df).collect()
    )
    assert {
        row[:3]: (row.stage, row.prediction, row.failed_stage, row.error_reason)
        for row in results
    } == cases


def test_baseline_thresholds_are_exclusive(spark):
    cases = {
        (50.0, 100.0, 100.0): (1, 0),
        (50.1, None, 100.0): (2, 0),
        (60.0, 20.0, 100.0): (2, 0),
    }
    cases |= {(60.1, 20.0, 100.0): (2, 1), None: (1, 0)}
    weather_fields = (
        "wind_speed_kmph double, precip_prob_pct double, cloud_cover_pct double"
    )
    schema = f"unique_key string, origin_weather struct<{weather_fields}>"
    scored_df = RULE_CASCADE.apply(
        spark.createDataFrame([("key", weather) for weather in cases], schema)
    )
    assert {
        row.origin_weather: (row.stage, row.prediction) for row in scored_df.collect()
    } == cases


@pytest.mark.parametrize("topic", ["flights", "weather"])
def test_scoring_writes_nothing_if_a_topic_is_empty(
    spark, awkward, tmp_path, out_dir, topic
):
    messages = [row for row in awkward["topic_messages"] if row["topic"] != topic]
    assert jobs.batch_delay_scoring(
        spark, write_tables(tmp_path, topic_messages=messages), out_dir
    ).isEmpty()
    assert not Path(out_dir).exists()


@pytest.mark.parametrize("text", [None, "", "pending", "12.5", "9" * 30])
def test_missing_or_invalid_marker_warns_and_matches_all_rows(
    spark, tmp_path, caplog, text
):
    if text is not None:
        (tmp_path / "marker").write_text(text)
    assert (
        spark.range(1).filter(Marker(spark, str(tmp_path / "marker")).covers()).count()
        == 1
    )
    assert "from the beginning" in caplog.text


def test_cleared_marker_is_handled_until_timestamp_changes(spark, tmp_path):
    path = tmp_path / "marker"
    path.write_text("1000")
    Marker(spark, str(path)).clear()
    assert Marker(spark, str(path)).is_handled
    path.write_text("2000")
    assert not Marker(spark, str(path)).is_handled


def test_interrupted_refresh_resumes_at_first_incomplete_stage(
    spark, awkward_dir, out_dir, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("the job was stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="was stopped"):
        patch.setattr(refresh, "as_changes", simulate_failure)
        jobs.ingest_to_prediction_refresh(spark, awkward_dir, out_dir)
    topic_log = TopicLog(Output(spark, out_dir))
    published_count = topic_log.read().count()

    monkeypatch.setattr(refresh, "flight_messages", simulate_failure)
    monkeypatch.setattr(refresh, "publish_outcomes", simulate_failure)
    for _ in range(2):
        result_df = jobs.ingest_to_prediction_refresh(spark, awkward_dir, out_dir)
        assert_same_rows(
            result_df, collect_sql_rows(awkward_dir, "ingest_to_prediction_refresh")
        )
    assert topic_log.read().select("message_id").distinct().count() == published_count


def test_refresh_accepts_custom_run_time_and_scorers(spark, awkward_dir):
    always_positive = ThresholdScorer(lambda: lit(1), 0)
    run_time = parse_utc("2026-02-03T04:05:06.000007")
    result_df = jobs.ingest_to_prediction_refresh(
        spark,
        awkward_dir,
        run_time=run_time,
        cascade=Cascade(always_positive, always_positive),
    )
    refreshed_rows = collect_rows(
        result_df.filter("refreshed")
        .select("stage", "prediction", "predicted_at")
        .distinct()
    )
    assert refreshed_rows == [{"stage": 2, "prediction": 1, "predicted_at": run_time}]


def test_incremental_refresh_scores_only_flights_affected_by_new_responses(
    spark, awkward, awkward_dir, tmp_path, out_dir
):
    def extract_predictions(rows):
        return {(row["unique_key"], row["stage"], row["prediction"]) for row in rows}

    initial_tables = awkward | {
        name: awkward[name][:-3] for name in ("flight_responses", "weather_responses")
    }
    jobs.ingest_to_prediction_refresh(
        spark, write_tables(tmp_path, **initial_tables), out_dir
    )
    second_run, third_run = (
        collect_rows(
            jobs.ingest_to_prediction_refresh(
                spark, awkward_dir, out_dir, run_time=parse_utc(f"2026-02-0{day}")
            )
        )
        for day in (1, 2)
    )
    full_refresh = extract_predictions(
        row
        for row in collect_sql_rows(awkward_dir, "ingest_to_prediction_refresh")
        if row["refreshed"]
    )
    assert (
        set()
        < extract_predictions(row for row in second_run if row["refreshed"])
        < full_refresh
        <= extract_predictions(second_run)
    )
    assert not any(row["refreshed"] for row in third_run)


def test_persisted_state_covers_expired_messages_and_cross_day_arrivals(
    spark, tmp_path, out_dir
):
    def make_flight_record(flight_number, departure, arrival, airline="QUILL AIR"):
        times = {
            "scheduledDepartureTime": f"2025-11-{departure}:00Z",
            "scheduledArrivalTime": f"2025-11-{arrival}:00Z",
        }
        route = {"originAirportIata": "LOS", "destinationAirportIata": "ABV"}
        return (
            "flights",
            {"flightID": flight_number, "airlineName": airline} | route | times,
        )

    def make_weather_record(time, wind_speed):
        airport = {"icao_code": "DABV", "iata_code": "ABV"}
        return "weather", airport | {
            "datetime": f"2025-11-{time}:00Z",
            "wind_speed": wind_speed,
        }

    def advance_and_get_arrival_winds(tag, records):
        messages = [
            make_message(message_id, topic, json.dumps(record))
            for message_id, (topic, record) in records.items()
        ]
        messages_df = read_input(
            spark,
            write_tables(tmp_path / tag, topic_messages=messages),
            "topic_messages",
        )
        flights_df = LiveState(Output(spark, out_dir), "live").advance(
            messages_df, ["wind_speed_kmph"], tag
        )
        return sorted(
            map(
                tuple,
                flights_df.select(
                    "flight_number", "dest_weather.wind_speed_kmph"
                ).collect(),
            )
        )

    flight_records = {
        1: make_flight_record("EARLY", "03T08:00", "03T09:00"),
        2: make_flight_record("LONG", "03T08:00", "20T09:00"),
        3: make_flight_record("SOLD", "20T08:00", "20T09:00"),
    }
    assert advance_and_get_arrival_winds("no-weather", flight_records) == []
    assert advance_and_get_arrival_winds(
        "all", flight_records | {4: make_weather_record("03T09:00", 7)}
    ) == [("EARLY", 7), ("LONG", None), ("SOLD", None)]
    # The earlier messages are no longer in the log, so the null wind speed is filled from persisted state.
    later_records = {
        5: make_weather_record("20T10:00", None),
        6: make_flight_record("SOLD", "20T08:00", "20T09:00", "PRIVATE OWNER"),
    }
    assert advance_and_get_arrival_winds("later", later_records) == [("LONG", 7)]
    assert advance_and_get_arrival_winds(
        "later", later_records | {7: make_weather_record("20T09:00", 30)}
    ) == [("LONG", 7)]
