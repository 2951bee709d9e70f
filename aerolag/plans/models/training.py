"""Train and evaluate both stages using a time-based train/test split."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from aerolag.plans.flights.labels import (
    SPLIT_AT,
    held_out_flights,
    label_flights,
    training_flights,
)
from aerolag.plans.models.evaluation import area_under_roc, confusion_counts, recall
from aerolag.plans.models.stages import (
    DEFAULT_TREE_PARAMS,
    DELAY_STAGE,
    SEVERITY_STAGE,
    STAGES,
    Stage,
    StageModel,
    TreeParams,
    deploy_stage,
)
from aerolag.plans.weather.matching import read_flights_with_weather
from aerolag.session import run_in_parallel
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output

# Flight columns required for training and evaluation.
_MODEL_INPUTS = (
    """flight_id sched_dep delay_min airline_name route dep_month dep_dow time_block
    origin_weather dest_weather""".split()
)


def load_labelled_flights_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled flights joined with weather, materialized to avoid repeating the join on each training pass."""
    return materialize(
        label_flights(read_flights_with_weather(spark, data_dir)).select(*_MODEL_INPUTS)
    )


def score_holdout(model: StageModel, held_out: DataFrame) -> DataFrame:
    """Return the true label, score and ``prediction`` for each held-out flight in the stage's population."""
    stage = model.stage
    scored = model.score(stage.members(held_out))
    return scored.select(
        "flight_id", stage.label, stage.score, model.predicted().alias("prediction")
    )


def evaluate(model: StageModel, held_out: DataFrame) -> DataFrame:
    """Return one row with the stage's confusion matrix counts, recall and ROC AUC."""
    stage = model.stage
    scored = materialize(score_holdout(model, held_out))
    counts = scored.agg(
        *confusion_counts(col(stage.label) == 1, col("prediction") == 1)
    )
    return counts.select(
        lit(stage.number).alias("stage"),
        lit(model.manifest.train_rows).cast("long").alias("train_rows"),
        expr("true_pos + false_pos + false_neg + true_neg AS test_rows"),
        expr("true_pos + false_neg AS test_positives"),
        *counts.columns,
        recall().alias("recall"),
        area_under_roc(scored, stage.label, stage.score).alias("auc"),
    )


def two_stage_model_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    split_at: datetime = SPLIT_AT,
    trees: TreeParams = DEFAULT_TREE_PARAMS,
) -> DataFrame:
    """Train the delay and severity models, each with its own encoders, and save them to ``out_dir``.

    Evaluates the reloaded models on flights from ``split_at`` onward. The metrics are saved alongside the
    models and returned.
    """
    output = Output(spark, out_dir)
    flights = load_labelled_flights_with_weather(spark, data_dir)

    def train_and_evaluate(stage: Stage) -> DataFrame:
        model = deploy_stage(stage, training_flights(flights, split_at), output, trees)
        return evaluate(model, held_out_flights(flights, split_at))

    stage_metrics = run_in_parallel(
        spark, *[partial(train_and_evaluate, stage) for stage in STAGES]
    )
    return output.save("evaluation", reduce(DataFrame.union, stage_metrics))


def delay_classifier_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    split_at: datetime = SPLIT_AT,
    trees: TreeParams = DEFAULT_TREE_PARAMS,
) -> DataFrame:
    """Train only stage 1, which predicts departure delays over 15 minutes, and score every held-out flight."""
    return _train_and_score_stage(
        DELAY_STAGE, data_dir, Output(spark, out_dir), split_at, trees
    )


def severity_classifier_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    split_at: datetime = SPLIT_AT,
    trees: TreeParams = DEFAULT_TREE_PARAMS,
) -> DataFrame:
    """Train only stage 2, which predicts whether a delay exceeds 30 minutes, and score the delayed held-out flights."""
    return _train_and_score_stage(
        SEVERITY_STAGE, data_dir, Output(spark, out_dir), split_at, trees
    )


def _train_and_score_stage(
    stage: Stage, data_dir: str, output: Output, split_at: datetime, trees: TreeParams
) -> DataFrame:
    flights = load_labelled_flights_with_weather(output.spark, data_dir)
    model = deploy_stage(stage, training_flights(flights, split_at), output, trees)
    return score_holdout(model, held_out_flights(flights, split_at))
