"""Tests for model training and scoring: holdout metrics, model persistence and label leakage."""

import json
from collections import Counter
from datetime import timedelta
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, zeroifnull

from aerolag import jobs
from aerolag.plans.features.matrix import MODEL_FEATURES, feature_values
from aerolag.plans.flights.labels import SPLIT_AT, held_out_flights, training_flights
from aerolag.plans.models import stages
from aerolag.plans.models.evaluation import threshold_for_recall
from aerolag.plans.models.stages import (
    DELAY_STAGE,
    SEVERITY_STAGE,
    STAGES,
    StageModel,
    train_stage,
)
from aerolag.plans.models.training import score_holdout
from aerolag.plans.scoring.cascade import Cascade
from aerolag.plans.scoring.imported import PythonModelScorer
from aerolag.plans.weather.matching import read_flights_with_weather
from aerolag.sources.export import export_new_messages
from aerolag.sources.markers import Marker
from aerolag.sources.tables import Output
from aerolag.sources.topics import TopicLog
from tests.support.compare import (
    area_under_roc,
    assert_same_rows,
    collect_rows,
    collect_sql_rows,
)
from tests.support.data import (
    parse_utc,
    make_flight,
    read_rows,
    make_reading,
    write_tables,
)

FLIGHT_KEY = ("flight_number", "sched_dep", "origin", "dest")


@pytest.fixture(scope="module")
def model_dir(spark, medium_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models"))
    jobs.two_stage_model_training(spark, medium_dir, path)
    return path


@pytest.fixture(scope="module")
def held_out(spark, medium_dir):
    return held_out_flights(read_flights_with_weather(spark, medium_dir))


@pytest.fixture(scope="module")
def scores(spark, model_dir, held_out):
    model_output = Output(spark, model_dir)
    return {
        stage: collect_rows(
            score_holdout(StageModel.load(stage, model_output), held_out)
        )
        for stage in STAGES
    }


@pytest.fixture(scope="module")
def labelled(medium_dir):
    return collect_sql_rows(medium_dir, "labelled_flight_split")


@pytest.mark.parametrize(
    ("stage", "least_auc"), [(DELAY_STAGE, 0.70), (SEVERITY_STAGE, 0.57)]
)
def test_saved_evaluation_matches_reloaded_model(
    spark, model_dir, scores, labelled, stage, least_auc
):
    stage_rows = [row for row in labelled if stage is DELAY_STAGE or row["is_delayed"]]
    label_prediction_pairs = [
        (row[stage.label], int(row[stage.score] >= 0.5)) for row in scores[stage]
    ]
    positives = sum(
        row[stage.label] for row in stage_rows if row["split_name"] == "test"
    )
    expected = {
        "stage": stage.number,
        "train_rows": sum(row["split_name"] == "train" for row in stage_rows),
        "test_rows": sum(row["split_name"] == "test" for row in stage_rows),
        "test_positives": positives,
        "true_pos": label_prediction_pairs.count((1, 1)),
        "false_pos": label_prediction_pairs.count((0, 1)),
        "false_neg": label_prediction_pairs.count((1, 0)),
        "true_neg": label_prediction_pairs.count((0, 0)),
        "recall": label_prediction_pairs.count((1, 1)) / positives,
        "auc": area_under_roc(scores[stage], stage.label, stage.score),
    }
    evaluation_df = Output(spark, model_dir).table("evaluation").read()
    assert_same_rows(evaluation_df.filter(col("stage") == stage.number), [expected])
    assert expected["auc"] >= least_auc


def test_scores_are_independent_of_holdout_labels_and_row_order(
    spark, medium_dir, tmp_path, scores
):
    flights = read_rows(medium_dir, "flights")
    Random(1).shuffle(flights)
    for row in flights:
        if row["sched_dep"] >= SPLIT_AT and row["delay_min"] is not None:
            row["delay_min"] = 500
    data_dir = write_tables(
        tmp_path, flights=flights, weather_hours=read_rows(medium_dir, "weather_hours")
    )
    expected = [row | {"is_delayed": 1} for row in scores[DELAY_STAGE]]
    assert_same_rows(jobs.delay_classifier_scores(spark, data_dir), expected)


def test_severity_stage_fits_separate_encoders(
    spark, medium_dir, out_dir, scores, labelled
):
    assert_same_rows(
        jobs.severity_classifier_scores(spark, medium_dir, out_dir),
        scores[SEVERITY_STAGE],
    )
    manifest = json.loads(Path(out_dir, "stage2-000000.json").read_text())
    assert manifest["features"] == list(MODEL_FEATURES)
    encodings_df = (
        Output(spark, f"{out_dir}/{manifest['encoders']}")
        .table("target_encodings")
        .read()
    )
    delayed_count = sum(
        row["is_delayed"] for row in labelled if row["split_name"] == "train"
    )
    assert (
        encodings_df.filter("dimension = 'global'").first().flight_count
        == delayed_count
    )


def test_model_rejects_invalid_feature_schema(spark, model_dir, held_out):
    model = StageModel.load(DELAY_STAGE, Output(spark, model_dir))
    df = model.encoders.add_features(held_out)
    features = col("features")
    incomplete_features = features.dropFields("temp_diff")
    assert len(MODEL_FEATURES) == 53
    with pytest.raises(ValueError, match="missing: temp_diff"):
        model.score_features(df.withColumn("features", incomplete_features))
    with pytest.raises(ValueError, match="out of order"):
        model.score_features(
            df.withColumn(
                "features", incomplete_features.withField("temp_diff", lit(1))
            )
        )
    with pytest.raises(TypeError, match="not numeric: route_freq"):
        model.score_features(
            df.withColumn("features", features.withField("route_freq", lit("many")))
        )


def test_null_and_non_finite_features_default_to_zero(spark):
    df = spark.sql(
        "SELECT struct(double(NULL), double('NaN'), double('inf'), double('-inf'), -2) AS features"
    )
    assert df.select(feature_values()).first()[0] == [0, 0, 0, 0, -2]


def test_batch_scoring_runs_cascade_and_publishes_every_flight(
    spark, medium_dir, model_dir, out_dir
):
    scored = collect_rows(
        jobs.batch_delay_scoring(spark, medium_dir, out_dir, model_dir=model_dir)
    )
    merged = collect_sql_rows(medium_dir, "live_flight_weather_merge")
    assert sorted([row[name] for name in FLIGHT_KEY] for row in scored) == sorted(
        [row[name] for name in FLIGHT_KEY]
        for row in merged
        if row["unique_key"] is not None
    )
    for row in scored:
        if row["delay_score"] < 0.5:
            assert (row["stage"], row["prediction"], row["severe_score"]) == (
                1,
                0,
                None,
            )
        else:
            assert (row["stage"], row["prediction"]) == (
                2,
                int(row["severe_score"] >= 0.5),
            )

    delays = {
        tuple(row[name] for name in FLIGHT_KEY): row["delay_min"]
        for row in read_rows(medium_dir, "flights")
    }
    holdout = [
        (row, delays.get(tuple(row[name] for name in FLIGHT_KEY)))
        for row in scored
        if row["sched_dep"] >= SPLIT_AT
    ]
    assert (
        area_under_roc(
            [row | {"late": delay > 15} for row, delay in holdout if delay],
            "late",
            "delay_score",
        )
        >= 0.70
    )

    output = Output(spark, out_dir)
    published = [
        json.loads(row["payload"]) for row in collect_rows(TopicLog(output).read())
    ]
    assert all(parse_utc(row.pop("timestamp")) for row in published)
    assert_same_rows(
        published,
        [
            {name: row[name] for name in ("unique_key", "stage", "prediction")}
            for row in scored
        ],
    )
    assert output.table("rejected_flights").read().count() == len(merged) - len(scored)


def test_batch_scoring_starts_at_marker_and_clears_it(
    spark, awkward, awkward_dir, model_dir, tmp_path
):
    marker_time = parse_utc("2025-12-31T08:10")
    marker_path = tmp_path / "marker"
    marker_path.write_text(f"{marker_time.timestamp() * 1000:.0f}\n")
    in_range = [
        row
        for row in awkward["topic_messages"]
        if row["published_at"] >= marker_time - timedelta(minutes=2)
    ]
    expected = collect_sql_rows(
        write_tables(tmp_path / "covered", topic_messages=in_range),
        "live_flight_weather_merge",
    )
    scored_df = jobs.batch_delay_scoring(
        spark, awkward_dir, model_dir=model_dir, marker_file=str(marker_path)
    )
    expected_keys = [
        row["unique_key"] for row in expected if row["unique_key"] is not None
    ]
    assert sorted(row["unique_key"] for row in collect_rows(scored_df)) == sorted(
        expected_keys
    )
    assert list(tmp_path.glob("marker.cleared-*"))


def test_batch_scoring_is_idempotent_per_ingest_marker(
    spark, awkward_dir, model_dir, tmp_path, out_dir
):
    ingest_dir = str(tmp_path / "ingested")
    log_dir = str(tmp_path / "log")
    jobs.combined_ingest_cycle(spark, awkward_dir, ingest_dir)
    export_new_messages(spark, ingest_dir, log_dir)
    options = {
        "model_dir": model_dir,
        "marker_file": f"{ingest_dir}/markers/cycle-1-batch-0",
    }
    first_count, rerun_count = (
        jobs.batch_delay_scoring(spark, log_dir, out_dir, **options).count()
        for _ in range(2)
    )
    assert (
        rerun_count
        == 0
        < first_count
        == TopicLog(Output(spark, out_dir)).read().count()
    )


def test_airport_batches_are_scored_once_in_isolation(
    spark, awkward, model_dir, tmp_path, out_dir, monkeypatch
):
    def clear_or_fail(marker, original_clear=Marker.clear):
        if marker.path.endswith("batch-2"):
            raise OSError("the job was stopped")
        original_clear(marker)

    airports = [
        row | {"airport_id": 10**9} if row["iata_code"] == "LOS" else row
        for row in awkward["airports"]
    ]
    data_dir = write_tables(tmp_path / "all", **awkward | {"airports": airports})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="was stopped"):
        patch.setattr(Marker, "clear", clear_or_fail)
        jobs.airport_batch_scoring_cycle(spark, data_dir, out_dir, model_dir=model_dir)
    scored_df = jobs.airport_batch_scoring_cycle(
        spark, data_dir, out_dir, model_dir=model_dir
    )
    output = Output(spark, out_dir)
    assert (
        TopicLog(output).read().filter("topic = 'predictions'").count()
        == scored_df.count()
    )
    successes = dict(
        output.table("batch_scoring_report")
        .read()
        .select("batch_no", "success_count")
        .collect()
    )
    assert (
        successes == {1: 0} | dict(scored_df.groupBy("batch_no").count().collect())
        and successes[0]
        and successes[2]
    )

    batch_iata_codes = {
        row["iata_code"]
        for row in sorted(airports, key=lambda row: row["airport_id"])[200:]
    }
    batch_data_dir = write_tables(
        tmp_path / "own",
        airports=airports,
        flight_responses=[
            row
            for row in awkward["flight_responses"]
            if row["airport_iata"] in batch_iata_codes
        ],
        weather_responses=[
            row
            for row in awkward["weather_responses"]
            if row["iata_code"] in batch_iata_codes
        ],
    )
    for ingest in (jobs.daily_flight_ingest, jobs.weather_ingest):
        ingest(spark, batch_data_dir, str(tmp_path / "ingested"))
    export_new_messages(spark, str(tmp_path / "ingested"), str(tmp_path / "log"))
    isolated_df = jobs.batch_delay_scoring(
        spark, str(tmp_path / "log"), model_dir=model_dir
    )
    assert_same_rows(
        scored_df.filter("batch_no = 2").select(*isolated_df.columns),
        collect_rows(isolated_df),
    )


def test_saves_model_family_with_highest_recall(spark, medium_dir, out_dir):
    rows = collect_rows(jobs.model_family_comparison(spark, medium_dir, out_dir))
    recalls = {}
    for family in ("boosted_trees", "random_forest"):
        family_rows = [row for row in rows if row["model_family"] == family]
        true_positive_flags = [
            row["delay_score"] >= 0.5 for row in family_rows if row["is_delayed"]
        ]
        recalls[family] = sum(true_positive_flags) / len(true_positive_flags)
        assert {row["family_recall"] for row in family_rows} == {recalls[family]}
        assert area_under_roc(family_rows, "is_delayed", "delay_score") >= 0.70
    champion = max(recalls, key=recalls.get)
    assert all(row["is_champion"] == (row["model_family"] == champion) for row in rows)
    assert (
        StageModel.load(DELAY_STAGE, Output(spark, out_dir)).manifest.family == champion
    )


def test_tuning_selects_highest_threshold_meeting_target_recall(
    spark, small_dir, out_dir
):
    rows = collect_rows(jobs.recall_threshold_tuning(spark, small_dir, out_dir))
    pos_scores = [
        row["delay_score"]
        for row in rows
        if row["is_delayed"] and row["sample_role"] == "tuning"
    ]
    threshold = max(
        score
        for score in pos_scores
        if sum(s >= score for s in pos_scores) >= 0.764 * len(pos_scores)
    )
    assert all(
        row["threshold"] == threshold
        and row["prediction"] == (row["delay_score"] >= threshold)
        for row in rows
    )
    assert (
        StageModel.load(DELAY_STAGE, Output(spark, out_dir)).manifest.threshold
        == threshold
    )


def test_target_recall_is_inclusive(spark):
    scored_df = spark.range(1, 251).selectExpr("1 AS label", "id / 250 AS score")
    assert threshold_for_recall(scored_df, "label", "score", 0.764) == 60 / 250
    assert threshold_for_recall(scored_df.limit(0), "label", "score", 0.764) is None


def test_future_labels_do_not_leak_into_backtest_scores(spark, small_dir, tmp_path):
    baseline = collect_rows(
        jobs.walk_forward_backtest(spark, small_dir).drop("is_delayed")
    )
    distinct_counts = Counter(
        quarter
        for quarter, _ in {
            (row["quarter_start"], row["delay_score"]) for row in baseline
        }
    )
    quarter = min(quarter for quarter, count in distinct_counts.items() if count > 1)

    flights = read_rows(small_dir, "flights")
    for row in flights:
        if row["sched_dep"].date() >= quarter and row["delay_min"] is not None:
            row["delay_min"] = 40 - row["delay_min"]
    data_dir = write_tables(
        tmp_path, flights=flights, weather_hours=read_rows(small_dir, "weather_hours")
    )
    rerun_df = (
        jobs.walk_forward_backtest(spark, data_dir)
        .filter(col("quarter_start") <= quarter)
        .drop("is_delayed")
    )
    assert_same_rows(
        rerun_df, [row for row in baseline if row["quarter_start"] <= quarter]
    )


def test_training_vectors_match_feature_matrix(spark, small_dir, monkeypatch):
    vectors = []
    monkeypatch.setattr(
        stages,
        "_fit_classifier",
        lambda family, trees, examples: vectors.extend(examples.collect()),
    )
    jobs.recall_threshold_tuning(spark, small_dir)
    train_ids = {
        row["flight_id"]
        for row in collect_sql_rows(small_dir, "labelled_flight_split")
        if row["split_name"] == "train"
    }
    reference_rows = collect_sql_rows(small_dir, "model_feature_matrix")
    expected = [
        [row[name] for name in MODEL_FEATURES]
        for row in reference_rows
        if row["flight_id"] in train_ids
    ]
    actual = [row["_vector"].toArray() for row in vectors]
    assert np.allclose(
        *(sorted(np.round(rows, 6).tolist()) for rows in (actual, expected)), atol=1e-5
    )


def test_each_backtest_quarter_trains_only_on_earlier_flights(
    spark, medium_dir, labelled
):
    rows = collect_rows(jobs.walk_forward_backtest(spark, medium_dir))
    assert len(rows) == sum(
        row["sched_dep"] >= parse_utc("2025-01-01") for row in labelled
    )
    for quarter, train_count in {
        (row["quarter_start"], row["train_rows"]) for row in rows
    }:
        assert train_count == sum(row["sched_dep"].date() < quarter for row in labelled)
    assert (
        area_under_roc(
            [row for row in rows if row["train_rows"] >= 1000],
            "is_delayed",
            "delay_score",
        )
        >= 0.68
    )


def test_model_learns_synthetic_weather_effect_and_retains_it_after_reload(
    spark, tmp_path, out_dir
):
    rng = Random(2)
    hours = [SPLIT_AT + timedelta(hours=offset) for offset in range(-600, 200)]
    wind_speeds = [rng.choice([5.0, 20.0, 70.0]) for _ in hours]
    airlines = ["QUILL AIR", "", " QUILL AIR", "ÉTÉ JET"]
    data_dir = write_tables(
        tmp_path,
        weather_hours=[
            make_reading(i, hour, wind_speed=wind_speeds[i])
            for i, hour in enumerate(hours)
        ],
        flights=[
            make_flight(
                i,
                hour,
                airline_name=rng.choice(airlines),
                delay_min=40 if wind_speeds[i] > 50 else -2,
            )
            for i, hour in enumerate(hours)
        ],
    )
    flights_df = read_flights_with_weather(spark, data_dir)
    model = train_stage(
        DELAY_STAGE, training_flights(flights_df), Output(spark, out_dir)
    )
    with pytest.raises(FileNotFoundError):
        StageModel.load(DELAY_STAGE, model.output)
    model.save()
    baseline = collect_rows(score_holdout(model, held_out_flights(flights_df)))
    assert [row["prediction"] == row["is_delayed"] for row in baseline] == [True] * 200
    assert_same_rows(
        score_holdout(
            StageModel.load(DELAY_STAGE, model.output), held_out_flights(flights_df)
        ),
        baseline,
    )
    model.with_threshold(0.25).save()
    assert StageModel.load(DELAY_STAGE, model.output).manifest.threshold == 0.25


def test_imported_model_receives_ordered_features_and_reports_row_level_errors(
    spark, model_dir, held_out
):
    wind_index = MODEL_FEATURES.index("origin_wind_speed_kmph")

    def load_model():
        return lambda features: np.where(
            features[:, wind_index] > 50, np.nan, features[:, wind_index] / 50
        )

    cascade = Cascade.load(Output(spark, model_dir))
    scored_df = Cascade(
        PythonModelScorer(DELAY_STAGE, cascade.delay.encoders, load_model),
        cascade.severity,
    ).apply(held_out)
    wind_speed = zeroifnull("origin_weather.wind_speed_kmph")
    assert set(
        scored_df.select(
            wind_speed >= 25, wind_speed > 50, "stage", "error_reason"
        ).collect()
    ) == {
        (False, False, 1, None),
        (True, False, 2, None),
        (True, True, None, "no_delay_verdict"),
    }


def test_training_handles_single_class_and_empty_training_sets(spark, tmp_path):
    flights = [
        make_flight(1, parse_utc("2025-01-01"), delay_min=3),
        make_flight(2, parse_utc("2025-12-01"), delay_min=90),
    ]
    report = collect_rows(
        jobs.two_stage_model_training(
            spark, write_tables(tmp_path, flights=flights)
        ).orderBy("stage")
    )
    assert [
        (row["train_rows"], row["false_neg"], row["recall"], row["auc"])
        for row in report
    ] == [
        (1, 1, 0.0, None),
        (0, 1, 0.0, None),
    ]
