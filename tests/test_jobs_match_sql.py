"""Check that every job with a SQL equivalent returns the same rows as its reference query."""

import pytest

from aerolag import jobs
from aerolag.operators import spans
from aerolag.statements import list_statement_names
from tests.support.compare import assert_same_rows, collect_rows, collect_sql_rows
from tests.support.data import write_tables
from tests.support.together import started_together

JOBS_WITH_SQL = sorted(set(jobs.__all__) & set(list_statement_names()))

# One job for each family of inputs and operators.
REPRESENTATIVE_JOBS = [
    "airline_code_groups",
    "airline_options_page",
    "chat_sessions",
    "combined_ingest_cycle",
    "flight_prediction_lookup",
    "flight_stream_upsert",
    "model_feature_matrix",
    "rule_cascade_scoring",
    "smoothing_strength_search",
    "tracked_departure_match",
]

CASES = [
    *[
        (folder, name)
        for folder in ("awkward_dir", "small_dir")
        for name in JOBS_WITH_SQL
    ],
    *[("empty_dir", name) for name in REPRESENTATIVE_JOBS],
    *[
        ("untrained_dir", name)
        for name in (
            "model_feature_matrix",
            "route_frequency",
            "smoothing_strength_search",
        )
    ],
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def untrained_dir(spark, awkward, tmp_path_factory):
    """Write a dataset with an empty training set: no flight departs before the split date."""
    holdout_flights = [
        row for row in awkward["flights"] if row["sched_dep"].month == 12
    ]
    return write_tables(
        tmp_path_factory.mktemp("untrained"),
        flights=holdout_flights,
        weather_hours=awkward["weather_hours"],
    )


@pytest.fixture(scope="module")
def results(spark, request):
    data_dirs = {folder: request.getfixturevalue(folder) for folder, _ in CASES}
    with started_together(
        request,
        lambda folder, name: collect_rows(
            getattr(jobs, name)(spark, data_dirs[folder])
        ),
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    "name",
    ["model_feature_matrix", "target_encoding_apply", "smoothing_strength_search"],
)
def test_matches_sql_with_empty_training_set(spark, awkward, tmp_path, name):
    holdout_flights = [
        row for row in awkward["flights"] if row["sched_dep"].month == 12
    ]
    data_dir = write_tables(
        tmp_path, flights=holdout_flights, weather_hours=awkward["weather_hours"]
    )
    assert_same_rows(
        getattr(jobs, name)(spark, data_dir), collect_sql_rows(data_dir, name)
    )


@pytest.mark.parametrize(
    "name",
    ["flight_weather_merge", "weather_lookback_5h", "remaining_flights_for_request"],
)
def test_matches_sql_with_skewed_time_buckets(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(spans, "CROWDED_BUCKET", 2)
    monkeypatch.setattr(spans, "SPANS_PER_CELL", 1)
    assert_same_rows(
        getattr(jobs, name)(spark, awkward_dir), collect_sql_rows(awkward_dir, name)
    )


def test_results_are_utc_regardless_of_session_time_zone(spark, awkward_dir, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert_same_rows(
        jobs.flight_cleaning(spark, awkward_dir),
        collect_sql_rows(awkward_dir, "flight_cleaning"),
    )
