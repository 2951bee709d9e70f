"""Compare the generic operators with brute-force results, using inputs that cross block and bucket boundaries."""

from bisect import bisect
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from aerolag.functions.times import HOUR, MINUTE
from aerolag.operators import claims as claims_module
from aerolag.operators.claims import resolve_unique_conflicts
from aerolag.operators.components import connected_components
from aerolag.operators.keyed import first_per_key, last_per_key
from aerolag.operators.running import (
    id_blocks,
    running_max,
    number_rows,
    aggregate_preceding,
    total,
)
from aerolag.operators.series import fill_forward
from aerolag.operators.spans import CROWDED_BUCKET, nearest_spans, window_spans
from aerolag.operators.throttle import throttle
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.data import parse_utc

# Generate timestamps on both sides of the Unix epoch, since floor and truncation differ for negative values.
EPOCH = parse_utc("1970-01-01T00:00")


def generate_random_timestamps(rng, count, hours):
    jitter = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]
    return sorted(
        {
            EPOCH + timedelta(hours=rng.randint(-hours, hours)) + rng.choice(jitter)
            for _ in range(count)
        }
    )


def test_deduplication_preserves_nulls_in_selected_row(spark):
    rows = [("a", 1, "x"), ("a", 2, None), (None, 3, "y"), (None, 4, "z")]
    df = spark.createDataFrame(rows, "k string, n int, v string")
    assert set(last_per_key(df, ["k"], ["n"]).collect()) == {
        ("a", 2, None),
        (None, 4, "z"),
    }
    first_rows_df = first_per_key(df, ["k"], ["n"], copies=F.count("*"))
    assert set(first_rows_df.collect()) == {("a", 1, "x", 2), (None, 3, "y", 2)}


def test_running_aggregates_exclude_ties(spark):
    rng = Random(2)
    rows = [
        {
            "id": i,
            "k": rng.choice("ab"),
            "p": rng.randrange(-40, 40),
            "v": rng.choice([None, -3, 1, 8]),
        }
        for i in range(200)
    ]
    position = col("p")
    blocks = [floor(position / 4), floor(position / 16)]
    df = spark.createDataFrame(rows, "id int, k string, p long, v long")
    expected = []
    for row in rows:
        preceding = [
            other["v"]
            for other in rows
            if other["k"] == row["k"] and other["p"] < row["p"] and other["v"]
        ]
        expected.append(
            row | {"sum": sum(preceding), "max": max(preceding, default=None)}
        )
    assert_same_rows(
        aggregate_preceding(
            df, ["k"], position, blocks, {"sum": total("v"), "max": running_max("v")}
        ),
        expected,
    )


def test_row_numbering_covers_full_id_range(spark):
    ids = sorted(
        {
            sign * (2**bits + offset)
            for sign in (1, -1)
            for bits in range(0, 63, 4)
            for offset in (-1, 0, 1)
        }
    )
    numbered_df = number_rows(
        spark.createDataFrame(zip(ids), "id long"), [], ["id"], id_blocks("id"), "n"
    )
    assert dict(numbered_df.collect()) == {value: i for i, value in enumerate(ids)}


@pytest.mark.parametrize("block", [HOUR, 5 * HOUR, 10_000 * HOUR])
def test_forward_fill_and_lags_are_independent_of_block_size(spark, block):
    rng = Random(3)
    rows, expected = [], []
    for key in "ab":
        history = [None, None, None]
        for ts in generate_random_timestamps(rng, 60, 80):
            value = rng.choice([None, None, None, rng.randrange(1, 99)])
            rows.append((key, ts, value))
            lags = {f"v_lag{lag}": history[-lag] for lag in (1, 2, 3)}
            history.append(value or history[-1])
            expected.append({"k": key, "t": ts, "v": history[-1]} | lags)
    df = spark.createDataFrame(rows, "k string, t timestamp, v int")
    assert_same_rows(fill_forward(df, "k", "t", ["v"], depth=3, block=block), expected)


@pytest.mark.parametrize("hours", [0, 2, 30])
def test_nearest_match_has_inclusive_tolerance_and_prefers_earlier_on_ties(
    spark, hours
):
    rng = Random(hours)
    timestamps = generate_random_timestamps(rng, 40, 100)
    probes = generate_random_timestamps(rng, 500, 140)
    timeline_df = spark.createDataFrame(
        [("a", ts) for ts in timestamps], "k string, t timestamp"
    )
    probe_rows = [("a", probe) for probe in probes] + [
        ("a", None),
        (None, timestamps[0]),
        ("b", timestamps[0]),
    ]
    expected = []
    for key, probe in probe_rows:
        candidates = [
            ts
            for ts in timestamps
            if key == "a" and probe and abs(ts - probe) <= timedelta(hours=hours)
        ]
        _, nearest = min(
            ((abs(ts - probe), ts) for ts in candidates), default=(None, None)
        )
        expected.append({"k": key, "p": probe, "t": nearest})
    spans = nearest_spans(timeline_df, ["k"], "t", hours * HOUR)
    assert_same_rows(
        spans.join_to(spark.createDataFrame(probe_rows, "k string, p timestamp"), "p"),
        expected,
    )


def test_dense_timeline_is_split_into_bounded_buckets_and_matches_correctly(spark):
    seconds = sorted({*Random(7).sample(range(-14_400, 14_400), 3000), 20_000, 90_000})
    timestamps = [EPOCH + timedelta(seconds=second) for second in seconds]
    probes = [
        EPOCH + timedelta(seconds=half_seconds / 2)
        for half_seconds in range(-50_000, 200_000, 37)
    ]
    timeline_df = spark.createDataFrame(
        [("a", ts) for ts in timestamps], "k string, t timestamp"
    )
    spans = nearest_spans(timeline_df, ["k"], "t", 2 * HOUR).measured()
    assert (
        spans.pieces.groupBy("_bucket").count().agg(F.max("count")).first()[0]
        <= CROWDED_BUCKET
    )
    expected = []
    for probe in probes:
        index = bisect(timestamps, probe)
        distance, nearest = min(
            (abs(ts - probe), ts) for ts in timestamps[max(index - 1, 0) : index + 1]
        )
        expected.append(
            {
                "k": "a",
                "p": probe,
                "t": nearest if distance <= timedelta(hours=2) else None,
            }
        )
    probes_df = spark.createDataFrame(
        [("a", probe) for probe in probes], "k string, p timestamp"
    )
    assert_same_rows(spans.join_to(probes_df, "p"), expected)


@pytest.mark.parametrize(("before", "after"), [(5, 0), (2, 2), (0, 30)])
def test_window_aggregate_bounds_are_inclusive(spark, before, after):
    rng = Random(before)
    timestamps = generate_random_timestamps(rng, 70, 60)
    probes = generate_random_timestamps(rng, 400, 100)
    timeline_df = spark.createDataFrame(
        [("a", ts) for ts in timestamps], "k string, t timestamp"
    )
    spans = window_spans(
        timeline_df,
        ["k"],
        "t",
        before * HOUR,
        after * HOUR,
        {"n": total("1"), "latest": running_max("t")},
    )
    expected = []
    for probe in probes:
        in_window = [
            ts
            for ts in timestamps
            if -timedelta(hours=before) <= ts - probe <= timedelta(hours=after)
        ]
        expected.append(
            {
                "k": "a",
                "p": probe,
                "n": len(in_window),
                "latest": max(in_window, default=None),
            }
        )
    probes_df = spark.createDataFrame(
        [("a", probe) for probe in probes], "k string, p timestamp"
    )
    assert_same_rows(spans.join_to(probes_df, "p").fillna({"n": 0}), expected)


@pytest.mark.parametrize("max_gathered", [10_000, 50])
def test_throttle_is_consistent_for_normal_and_hot_keys(spark, max_gathered):
    rng = Random(4)
    events = [
        (
            rng.choice(["busy"] * 9 + ["a", "b"]),
            EPOCH + timedelta(seconds=100 * rng.randint(-60, 60)),
            event_id,
        )
        for event_id in range(300)
    ]
    events += [
        (key, ts - timedelta(microseconds=1), 1000 + event_id)
        for key, ts, event_id in events[:40]
    ]
    last_accepted_at, expected = {}, []
    for key, ts, event_id in sorted(events, key=lambda event: event[1:]):
        if key not in last_accepted_at or ts - last_accepted_at[key] >= timedelta(
            minutes=10
        ):
            last_accepted_at[key] = ts
            expected.append({"k": key, "t": ts, "n": event_id})
    df = spark.createDataFrame(events + events[:100], "k string, t timestamp, n int")
    assert_same_rows(throttle(df, "k", "t", "n", 10 * MINUTE, max_gathered), expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = list(range(200))
    Random(5).shuffle(chain)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(999, leaf) for leaf in range(500, 600)],
        (700, 700),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


@pytest.mark.parametrize("serial_claims", [1000, 25])
def test_unique_conflict_resolution_matches_sequential_inserts(spark, serial_claims):
    rng = Random(6)
    # Each row in the chain shares a key with the previous row, so its outcome depends on all earlier rows.
    chain = [(f"x{step // 2}", f"y{(step + 1) // 2}") for step in range(70)]
    key_pairs = [
        (f"a{rng.randrange(40)}", f"a{rng.randrange(40)}") for _ in range(200)
    ] + chain
    used_a_keys = set()
    used_b_keys = set()
    expected = []
    for i, (key_a, key_b) in enumerate(key_pairs):
        if key_a not in used_a_keys and key_b not in used_b_keys:
            used_a_keys.add(key_a)
            used_b_keys.add(key_b)
            expected.append(i)
    df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(key_pairs)], "n int, a string, b string"
    )
    assert (
        sorted(
            row["n"]
            for row in collect_rows(
                resolve_unique_conflicts(df, "a", "b", ["n"], serial_claims)
            )
        )
        == expected
    )


def test_conflicts_in_small_inputs_are_resolved_per_connected_component(
    spark, monkeypatch
):
    calls = []
    original = claims_module._grant_serially
    monkeypatch.setattr(
        claims_module,
        "_grant_serially",
        lambda df, *args: calls.append(df) or original(df, *args),
    )
    key_pairs = ["ap", "aq", "bq", "cr", "dr", "es", "ft"]
    input_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(key_pairs)], "n int, a string, b string"
    )
    assert sorted(
        row["n"]
        for row in collect_rows(resolve_unique_conflicts(input_df, "a", "b", ["n"]))
    ) == [0, 2, 3, 5, 6]
    rows = calls[0].collect()
    components = {
        frozenset(other["n"] for other in rows if other["_group"] == row["_group"])
        for row in rows
    }
    assert sorted(map(sorted, components)) == [[0, 1, 2], [3, 4], [5], [6]]


def test_many_long_conflict_chains_are_resolved_in_one_pass(spark, monkeypatch):
    calls = []
    original = claims_module._grant_serially
    monkeypatch.setattr(
        claims_module,
        "_grant_serially",
        lambda *args: calls.append(1) or original(*args),
    )
    steps_df = spark.range(20 * 300).selectExpr(
        "id AS n", "id % 20 AS chain", "id div 20 AS step"
    )
    chains_df = steps_df.selectExpr(
        "n", "1000 * chain + step div 2 AS a", "1000 * chain + (step + 1) div 2 AS b"
    )
    accepted_df = resolve_unique_conflicts(
        chains_df, "a", "b", ["n"], serial_claims=300
    )
    assert sorted(row["n"] for row in collect_rows(accepted_df)) == [
        n for n in range(20 * 300) if n // 20 % 2 == 0
    ]
    assert len(calls) == 2
