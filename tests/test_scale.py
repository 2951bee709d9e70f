"""Tests for the query plan properties needed to scale to large, skewed data."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aerolag import jobs
from aerolag.functions.times import HOUR
from aerolag.operators import running
from aerolag.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup,
    measured,
    within_range_of,
)
from aerolag.operators.spans import nearest_spans
from aerolag.plans.features import target_encoding
from aerolag.plans.ingest.answers import flight_messages
from aerolag.sources.arrivals import deduplicate_messages
from aerolag.sources.inputs import read_input
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output, Table
from aerolag.sources.topics import TopicLog
from tests.support.compare import assert_same_rows, get_final_plan, collect_sql_rows
from tests.support.data import make_airport, parse_utc, make_flight, write_tables

TWO_CITY_AIRPORTS = [make_airport(1, "LOS", "Lagos"), make_airport(2, "ABV", "Abuja")]
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "30",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share the same key and timestamp."""
    key_expr = "if(id % 3 = 0, 0, id % 500)"
    df = spark.range(0, 60_000, numPartitions=6)
    return df.selectExpr(
        "md5(string(id)) AS text",
        f"{key_expr} AS k",
        f"timestamp_seconds({key_expr} * 3600) AS t",
    )


def test_lookup_uses_skew_join_for_hot_key(skewed, settings, capsys):
    settings(NO_AUTO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF)
    assert "skew=true" in get_final_plan(
        lookup(skewed, skewed.groupBy("k").count(), ["k"]), capsys
    )


def test_span_join_uses_skew_join_for_hot_timestamp(skewed, settings, capsys):
    settings(NO_AUTO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF)
    spans = nearest_spans(
        skewed.select("k", col("t").alias("seen")).distinct(), ["k"], "seen", HOUR
    )
    assert "skew=true" in get_final_plan(spans.join_to(skewed, "t"), capsys)


@pytest.mark.parametrize(("length", "broadcast"), [(10, True), (10_000, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, settings, capsys, length, broadcast
):
    settings(NO_AUTO_BROADCAST_CONF | {BROADCAST_LIMIT_SETTING: "50000"})
    # Both tables have few rows and compress to almost nothing.
    lookup_df = measured(spark.range(100).withColumn("text", lit("x" * length)))
    assert (
        "BroadcastHashJoin"
        in get_final_plan(spark.range(100).join(lookup_df, "id"), capsys)
    ) is broadcast


def test_weather_join_does_not_sort_or_aggregate_flights(spark, awkward_dir, capsys):
    plan = get_final_plan(jobs.flight_weather_merge(spark, awkward_dir), capsys)
    assert plan.count("BroadcastHashJoin") == 2
    assert not [
        operator
        for operator in ("Sort", "Aggregate", "Window", "Generate")
        if operator in plan
    ]


def test_weather_features_scan_and_shuffle_readings_once(spark, awkward_dir, capsys):
    plan = get_final_plan(jobs.weather_features(spark, awkward_dir), capsys)
    assert plan.count("FileScan") == 1
    assert "ReusedExchange" in plan


def test_time_range_filter_is_pushed_down_to_every_commit_of_upserted_table(
    spark, skewed, out_dir, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    df = skewed.select("t", "k").distinct()
    table = Table(spark, out_dir, key=["t"], seed=df)
    for _ in range(2):
        table.add(df)
    table.read().filter(within_range_of("t", df.filter("k = 7"))).explain()
    scans = re.findall(r"FileScan.*", capsys.readouterr().out)
    assert scans
    assert all("GreaterThanOrEqual(t," in scan for scan in scans)


def test_responses_are_converted_to_ordered_messages_in_one_shuffle(
    spark, awkward_dir, capsys
):
    responses_df, airports_df = (
        read_input(spark, awkward_dir, name)
        for name in ("flight_responses", "airports")
    )
    plan = get_final_plan(
        flight_messages(responses_df, airports_df, TopicLog(Output(spark))), capsys
    )
    assert re.findall(r"\bExchange (\w+)", plan) == ["rangepartitioning"]


def test_cleaning_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(jobs.labelled_flight_split(spark, awkward_dir), capsys)
    assert "In(origin" in plan
    assert "flight_status" not in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "airline_options_page",
        "city_pair_schedule_board",
        "network_stress_features",
        "remaining_flights_for_request",
        "time_aware_target_encoding",
        "tracked_departure_match",
    ],
)
def test_plans_use_equi_joins_and_no_python_udfs(spark, awkward_dir, capsys, name):
    getattr(jobs, name)(spark, awkward_dir).explain()
    plan = capsys.readouterr().out
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoop", "Python")
        if operator in plan
    ]
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    )


def test_delay_aggregates_are_computed_without_weather_join(
    spark, awkward_dir, monkeypatch, capsys
):
    monkeypatch.setattr(
        target_encoding, "materialize", lambda df: df.explain() or materialize(df)
    )
    jobs.model_feature_matrix(spark, awkward_dir)
    jobs.delay_classifier_scores(spark, awkward_dir)
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") == 2 and "Join" not in plans


def test_row_numbering_distributes_skewed_departure_times_across_tasks(
    spark, tmp_path, settings, monkeypatch
):
    def record_max_partition_size(df):
        materialized_df = materialize(df)
        max_partition_sizes.append(
            materialized_df.groupBy("_range").count().agg(F.max("count")).first()[0]
        )
        return materialized_df

    max_partition_sizes = []
    settings(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(running, "materialize", record_max_partition_size)
    flights = [
        make_flight(
            n << 20, parse_utc("2025-11-03") + timedelta(minutes=n if n % 3 else 0)
        )
        for n in range(3000)
    ]
    data_dir = write_tables(tmp_path, flights=flights, airports=TWO_CITY_AIRPORTS)
    assert_same_rows(
        jobs.city_pair_schedule_board(spark, data_dir),
        collect_sql_rows(data_dir, "city_pair_schedule_board"),
    )
    envelope = (
        jobs.flight_envelope_publish(spark, data_dir)
        .orderBy("chunk_start", "piece_no")
        .first()
    )
    assert (
        envelope.record_count,
        envelope.first_flight_id,
        envelope.last_flight_id,
    ) == (1000, 0, 2997 << 20)
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) < 400


def test_airline_pagination_handles_high_cardinality_and_skew(spark, tmp_path):
    day = parse_utc("2025-11-03")
    dominant_airline_flights = [
        make_flight(n, day + timedelta(seconds=20 * n)) for n in range(1000)
    ]
    other_flights = [
        make_flight(
            n, day + timedelta(minutes=400 + n % 900), airline_name=f"AIR {n % 3000}"
        )
        for n in range(1000, 6000)
    ]
    city_pair = {"origin_city": "Lagos", "dest_city": "Abuja"}
    page_requests = [
        (hour, page) for hour in range(0, 24, 3) for page in (0, 1, 700, 1500, 1501)
    ]
    data_dir = write_tables(
        tmp_path,
        airports=TWO_CITY_AIRPORTS,
        flights=dominant_airline_flights + other_flights,
        schedule_requests=[
            city_pair
            | {
                "request_id": i,
                "asked_at": day + timedelta(hours=hour, minutes=page % 7),
                "page_no": page,
            }
            for i, (hour, page) in enumerate(page_requests)
        ],
    )
    assert_same_rows(
        jobs.airline_options_page(spark, data_dir),
        collect_sql_rows(data_dir, "airline_options_page"),
    )


def test_deduplicating_large_log_shuffles_only_duplicate_messages(spark, capsys):
    df = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism)
    deduplicated_df = deduplicate_messages(
        df.selectExpr("greatest(id, 300) AS message_id", "'text' AS payload")
    )
    assert sorted(row.message_id for row in deduplicated_df.collect()) == list(
        range(300, 1000)
    )
    above_shuffle, _, below_shuffle = get_final_plan(deduplicated_df, capsys).partition(
        "Exchange hashpartitioning"
    )
    assert (
        "LeftAnti" in above_shuffle
        and "LeftSemi" in below_shuffle
        and "Exchange hashpartitioning" not in below_shuffle
    )
