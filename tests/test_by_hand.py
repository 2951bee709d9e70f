"""Check jobs against hand-computed results to catch logic errors shared by a job and its reference SQL."""

import json
import math
from datetime import date

import pytest

from aerolag import jobs
from tests.support.compare import collect_rows
from tests.support.data import (
    parse_utc,
    make_flight,
    make_message,
    make_reading,
    write_tables,
)


def at_time_on_test_date(time):
    return parse_utc(f"2025-11-03T{time}")


def values(df):
    return sorted(tuple(row.values()) for row in collect_rows(df))


def test_weather_gaps(spark, tmp_path):
    times = ["00:00", "01:00", "01:00", "02:00:59", "08:00"]
    weather = [
        make_reading(i, at_time_on_test_date(time)) for i, time in enumerate(times)
    ]
    # Only 04:01 and 05:59 fall inside the long gap and more than two hours from both ends.
    departures = ["04:00:59", "04:01", "05:59", "06:00", "23:00"]
    flights = [
        make_flight(i, at_time_on_test_date(time)) for i, time in enumerate(departures)
    ]
    flights.append(make_flight(9, at_time_on_test_date("05:00"), origin="ABV"))
    assert values(
        jobs.weather_gap_report(
            spark, write_tables(tmp_path, weather_hours=weather, flights=flights)
        )
    ) == [
        ("LOS", at_time_on_test_date("01:00"), at_time_on_test_date("02:00:59"), 60, 0),
        (
            "LOS",
            at_time_on_test_date("02:00:59"),
            at_time_on_test_date("08:00"),
            359,
            2,
        ),
    ]


def test_network_stress(spark, tmp_path):
    times = [
        "2025-11-03T23:30",
        "2025-11-03T23:30",
        "2025-11-04T00:30",
        "2025-11-04T01:30:01",
    ]
    flights = [
        *[make_flight(i, parse_utc(time)) for i, time in enumerate(times)],
        make_flight(4, parse_utc(times[0]), origin="ABV"),
    ]
    stress_df = jobs.network_stress_features(
        spark, write_tables(tmp_path, flights=flights)
    )
    assert values(stress_df.drop("origin", "sched_dep")) == [
        *[(flight_id, 2, pytest.approx(2 / 1.5)) for flight_id in range(3)],
        (3, 0, 0.0),
        (4, 0, None),
    ]


def test_time_aware_target_encoding(spark, tmp_path):
    flights = [
        make_flight(1, at_time_on_test_date("08:00"), delay_min=10),
        make_flight(2, at_time_on_test_date("08:00"), dest="KAN", delay_min=40),
        make_flight(
            3, at_time_on_test_date("09:00"), airline_name="OTHER", delay_min=-4
        ),
        make_flight(
            4,
            at_time_on_test_date("09:30"),
            airline_name="PRIVATE OWNER",
            delay_min=500,
        ),
        make_flight(5, at_time_on_test_date("10:00")),
        make_flight(6, at_time_on_test_date("11:00"), delay_min=99),
    ]
    assert values(
        jobs.time_aware_target_encoding(spark, write_tables(tmp_path, flights=flights))
    ) == [
        (1, 0, None, 0, None, 0, None),
        (2, 0, None, 0, None, 0, None),
        (3, 0, None, 1, 10.0, 0, None),
        (5, 2, 25.0, 2, 3.0, 1, 10.0),
        (6, 2, 25.0, 2, 3.0, 1, 10.0),
    ]


def test_prediction_coverage(spark, tmp_path):
    def make_prediction(prediction_id, key, time, stage):
        outcome = {
            "predicted_at": at_time_on_test_date(time),
            "stage": stage,
            "prediction": 0,
        }
        return {"prediction_id": prediction_id, "unique_key": key} | outcome

    flights = [
        make_flight(i, at_time_on_test_date(time))
        for i, time in enumerate(["08:00", "08:00", "09:00", "10:00"])
    ]
    predictions = [
        make_prediction(1, "Q7_2025-11-03T08:00:00Z_LOS_ABV", "08:00", 1),
        make_prediction(2, "q7_2025-11-03t08:00:00z_los_abv", "08:30", 1),
        make_prediction(3, "Q7_2025-11-03T09:00:00Z_LOS_ABV", "08:59", 1),
        make_prediction(4, "Q7_2025-11-03T09:00:00Z_LOS_ABV", "09:30", 2),
        make_prediction(5, "Q7_2025-11-03T11:00:00Z_LOS_ABV", "07:00", 1),
    ]
    coverage_df = jobs.prediction_coverage(
        spark, write_tables(tmp_path, flights=flights, past_predictions=predictions)
    )
    assert values(coverage_df) == [("LOS", date(2025, 11, 3), 4, 3, 1, 1, 2)]


def test_smoothing_strength_search(spark, tmp_path):
    flights = [
        make_flight(1, parse_utc("2025-10-01"), delay_min=10),
        make_flight(2, parse_utc("2025-10-02"), delay_min=30),
        make_flight(3, parse_utc("2025-10-03"), dest="KAN", delay_min=80),
        make_flight(4, parse_utc("2025-11-01"), delay_min=26),
        make_flight(5, parse_utc("2025-11-02"), airline_name="NEW", delay_min=48),
    ]
    scores_df = jobs.smoothing_strength_search(
        spark, write_tables(tmp_path, flights=flights)
    )
    # The unseen airline gets the global mean of 40 (error 8). Strength 2 smooths the known pair's mean from 20 to 30.
    assert values(scores_df.filter("strength IN (0, 2)")) == [
        pytest.approx((0, 2, 1, math.sqrt((6**2 + 8**2) / 2), 7)),
        pytest.approx((2, 2, 1, math.sqrt((4**2 + 8**2) / 2), 6)),
    ]


def test_training_serving_skew(spark, tmp_path):
    def make_flight_record(number, time):
        flight = {
            "airlineName": "QUILL AIR",
            "airlineIataCode": "Q7",
            "originAirportIata": "LOS",
        }
        return flight | {
            "destinationAirportIata": "ABV",
            "flightID": f"Q7{number}",
            "scheduledDepartureTime": time,
        }

    def make_weather_record(time, temperature):
        return {
            "icao_code": "DLOS",
            "iata_code": "LOS",
            "datetime": time,
            "temperature": temperature,
        }

    morning = "2025-11-03T08:00"
    evening = "2025-11-03T20:00"
    data_dir = write_tables(
        tmp_path,
        flights=[
            make_flight(0, parse_utc("2025-10-01"), delay_min=20),
            make_flight(1, parse_utc(morning)),
            make_flight(2, parse_utc(evening)),
        ],
        weather_hours=[
            make_reading(1, parse_utc(morning), temperature=25.0),
            make_reading(2, parse_utc(evening), temperature=20.0),
        ],
        topic_messages=[
            make_message(
                1,
                "flights",
                json.dumps(
                    [
                        make_flight_record(1, morning),
                        make_flight_record(2, evening),
                        make_flight_record(3, evening),
                    ]
                ),
            ),
            make_message(
                2,
                "weather",
                json.dumps(
                    [
                        make_weather_record(morning, 22.0),
                        make_weather_record(evening, 20.002),
                    ]
                ),
            ),
        ],
    )
    skew_by_feature = {
        row[1]: (row[0], *row[2:])
        for row in values(jobs.training_serving_skew(spark, data_dir))
    }
    assert skew_by_feature.pop("origin_temp_c") == (date(2025, 11, 3), 2, 1, 1.5, 3.0)
    assert list(skew_by_feature.values()) == [(date(2025, 11, 3), 2, 0, 0.0, 0.0)] * 52
