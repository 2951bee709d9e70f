"""Check that the approximate reports stay within their error bounds."""

from collections import defaultdict
from random import Random

import pytest

from aerolag import jobs
from tests.support.compare import collect_rows, collect_sql_rows
from tests.support.data import (
    make_airport,
    parse_utc,
    make_flight,
    read_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Write a single-airport dataset large enough that the sketches are no longer exact."""
    rng = Random(1)
    day = parse_utc("2025-01-01")
    flights = [
        make_flight(flight_id, day, delay_min=int(rng.expovariate(1e-4)) - 50)
        for flight_id in range(60_000)
    ]
    base_record = {
        "fetched_at": day,
        "orig_iata": "LOS",
        "dest_iata": "ABV",
        "first_seen": day.isoformat(),
    }
    tracked = [
        base_record | {"record_id": n, "flight_number": f"F{n}", "reg": f"R{n % 9000}"}
        for n in range(40_000)
    ]
    folder = tmp_path_factory.mktemp("busy")
    return write_tables(
        folder,
        airports=[make_airport(1, "ABV")],
        flights=flights,
        tracked_flights=tracked,
    )


@pytest.fixture(params=["awkward_dir", "busy_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_delay_percentiles(spark, data_dir):
    delays_by_origin = defaultdict(list)
    for row in read_rows(data_dir, "flights"):
        if row["delay_min"] is not None:
            delays_by_origin[row["origin"]].append(row["delay_min"])
    report = collect_rows(jobs.approx_delay_percentiles(spark, data_dir))
    assert len(report) == len(delays_by_origin)
    for row in report:
        delays = delays_by_origin[row["origin"]]
        assert row["flight_count"] == len(delays)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[column] in delays
            assert (
                sum(delay < row[column] for delay in delays)
                <= (quantile + 0.005) * len(delays) + 1
            )
            assert (
                sum(delay <= row[column] for delay in delays)
                >= (quantile - 0.005) * len(delays) - 1
            )


def test_distinct_traffic(spark, data_dir):
    flights_by_origin_month = defaultdict(list)
    for row in collect_sql_rows(data_dir, "tracked_flight_ingest"):
        if row["first_seen"]:
            flights_by_origin_month[
                row["origin"], row["first_seen"].date().replace(day=1)
            ].append(row)
    report = collect_rows(jobs.approx_distinct_traffic(spark, data_dir))
    assert len(report) == len(flights_by_origin_month)
    for row in report:
        flights = flights_by_origin_month[row["origin"], row["month_start"]]
        assert row["flight_count"] == len(flights)
        for estimate, column in (
            ("aircraft_estimate", "tail_number"),
            ("flight_number_estimate", "flight_number"),
        ):
            assert row[estimate] == pytest.approx(
                len({flight[column] for flight in flights} - {None}), rel=0.05
            )
