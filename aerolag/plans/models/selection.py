"""Model family selection, alert threshold tuning and backtesting for the delay model."""

from __future__ import annotations

from datetime import UTC, date, datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, trunc, when

from aerolag.functions.times import timestamp_literal
from aerolag.plans.flights.cleaning import read_clean_flights
from aerolag.plans.flights.labels import (
    SPLIT_AT,
    held_out_flights,
    label_flights,
    training_flights,
)
from aerolag.plans.models.evaluation import threshold_for_recall
from aerolag.plans.models.stages import (
    DEFAULT_THRESHOLD,
    DEFAULT_TREE_PARAMS,
    DELAY_STAGE,
    MODEL_FAMILIES,
    TreeParams,
    train_model_families,
    train_stage,
)
from aerolag.plans.models.training import load_labelled_flights_with_weather
from aerolag.session import run_in_parallel
from aerolag.sources.scratch import materialize, new_scratch_path
from aerolag.sources.tables import Output

# Fraction of delayed flights that should trigger an alert.
TARGET_RECALL = 0.764

# Held-out flights before this time are used to tune the threshold, and the rest to evaluate it.
HOLDOUT_FROM = datetime(2025, 12, 1, tzinfo=UTC)

_BACKTEST_SCHEMA = "flight_id bigint, quarter_start date, train_rows bigint, is_delayed int, delay_score double"


def model_family_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    split_at: datetime = SPLIT_AT,
    trees: TreeParams = DEFAULT_TREE_PARAMS,
) -> DataFrame:
    """Score the held-out flights with boosted trees and a random forest, and save the model with higher recall.

    Ties are resolved in favour of boosted trees.
    """
    flights = load_labelled_flights_with_weather(spark, data_dir)
    train = training_flights(flights, split_at)
    trained = train_model_families(
        DELAY_STAGE, train, Output(spark, out_dir), trees, *MODEL_FAMILIES
    )
    models = dict(zip(MODEL_FAMILIES, trained, strict=True))
    scored = trained[0].encoders.add_features(held_out_flights(flights, split_at))
    for name, model in models.items():
        scored = model.score_features(scored, name)
    scored = materialize(scored.select("flight_id", "is_delayed", *models))

    recall_exprs = [
        avg((col(name) >= DEFAULT_THRESHOLD).cast("int")).alias(name) for name in models
    ]
    recalls = scored.filter("is_delayed = 1").agg(*recall_exprs).first().asDict()
    champion = max(models, key=lambda name: recalls[name] or 0)
    models[champion].save()

    family = col("model_family")
    family_recall = coalesce(
        *[when(family == name, value) for name, value in recalls.items()]
    )
    return scored.unpivot(
        ["flight_id", "is_delayed"], list(models), "model_family", "delay_score"
    ).select(
        family,
        "flight_id",
        "is_delayed",
        "delay_score",
        family_recall.cast("double").alias("family_recall"),
        (family == champion).alias("is_champion"),
    )


def recall_threshold_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    split_at: datetime = SPLIT_AT,
    holdout_from: datetime = HOLDOUT_FROM,
    target_recall: float = TARGET_RECALL,
    trees: TreeParams = DEFAULT_TREE_PARAMS,
) -> DataFrame:
    """Find the alert threshold that achieves ``target_recall`` on the tuning set.

    The threshold is saved with the model and applied to all held-out flights.
    """
    flights = load_labelled_flights_with_weather(spark, data_dir)
    model = train_stage(
        DELAY_STAGE, training_flights(flights, split_at), Output(spark, out_dir), trees
    )
    role = (
        when(col("sched_dep") < timestamp_literal(holdout_from), "tuning")
        .otherwise("holdout")
        .alias("sample_role")
    )
    held_out = held_out_flights(flights, split_at)
    scored = materialize(
        model.score(held_out).select("flight_id", role, "is_delayed", "delay_score")
    )
    threshold = threshold_for_recall(
        scored.filter("sample_role = 'tuning'"),
        "is_delayed",
        "delay_score",
        target_recall,
    )
    tuned_model = model if threshold is None else model.with_threshold(threshold)
    tuned_model.save()
    return scored.withColumns(
        {
            "threshold": lit(tuned_model.manifest.threshold),
            "prediction": tuned_model.predicted(),
        }
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, *, trees: TreeParams = DEFAULT_TREE_PARAMS
) -> DataFrame:
    """Backtest by scoring each quarter with encoders and a delay model fitted only on earlier flights."""
    output = Output(spark, new_scratch_path(spark, "backtest"))
    quarter_start = trunc("sched_dep", "quarter")
    flights, quarters = run_in_parallel(
        spark,
        lambda: load_labelled_flights_with_weather(spark, data_dir),
        label_flights(read_clean_flights(spark, data_dir))
        .select(quarter_start)
        .distinct()
        .collect,
    )

    def backtest_quarter(quarter: date) -> DataFrame:
        train = training_flights(flights, datetime.combine(quarter, time(), UTC))
        model = train_stage(DELAY_STAGE, train, output, trees)
        train_rows = lit(model.manifest.train_rows).cast("long").alias("train_rows")
        scored = model.score(label_flights(flights).filter(quarter_start == quarter))
        return scored.select(
            "flight_id",
            quarter_start.alias("quarter_start"),
            train_rows,
            "is_delayed",
            "delay_score",
        )

    folds = run_in_parallel(
        spark,
        *[partial(backtest_quarter, quarter) for (quarter,) in sorted(quarters)[1:]],
    )
    return (
        reduce(DataFrame.union, folds)
        if folds
        else spark.createDataFrame([], _BACKTEST_SCHEMA)
    )
