"""Jobs that score flights from the topics using the trained models or the rule-based weather baseline."""

from __future__ import annotations

import logging
from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    isnull,
    to_date,
    when,
)

from aerolag.plans.flights.labels import training_flights
from aerolag.plans.models.stages import STAGES, deploy_stage
from aerolag.plans.models.training import load_labelled_flights_with_weather
from aerolag.plans.scoring.cascade import (
    OUTCOME_COLUMNS,
    RULE_CASCADE,
    Cascade,
    publish_outcomes,
)
from aerolag.plans.scoring.live import LiveBatch
from aerolag.session import run_in_parallel
from aerolag.sources.inputs import FLIGHT_KEY, read_input_repartitioned
from aerolag.sources.markers import Marker
from aerolag.sources.messages import ARRIVAL_ORDER
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output

log = logging.getLogger(__name__)

MODEL_OUTCOMES_SCHEMA = """
    message_id bigint, record_pos int, flight_number string, sched_dep timestamp, origin string, dest string,
    unique_key string, stage int, prediction int, failed_stage int, error_reason string,
    origin_observed_at timestamp, dest_observed_at timestamp, delay_score double, severe_score double"""


def run_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the flight, success and error counts of a scoring run."""
    return [
        count("*").alias("flight_count"),
        count_if(isnull("error_reason")).alias("success_count"),
        count("error_reason").alias("error_count"),
    ]


def load_or_train_cascade(
    data_dir: str, output: Output, model_dir: str | None
) -> Cascade:
    """Load the models from ``model_dir`` if given; otherwise use the output directory's, training them if missing."""
    spark = output.spark
    if model_dir:
        return Cascade.load(Output(spark, model_dir))
    models = Output(spark, output.path("models"))
    with suppress(FileNotFoundError):
        return Cascade.load(models)
    training_data = training_flights(
        load_labelled_flights_with_weather(spark, data_dir)
    )
    return Cascade(
        *run_in_parallel(
            spark,
            *[partial(deploy_stage, stage, training_data, models) for stage in STAGES],
        )
    )


def predict_with_scores(cascade: Cascade, flights: DataFrame) -> DataFrame:
    """Return the trained models' outcomes and scores; ``severe_score`` is null unless stage 2 made the prediction."""
    severe_score = when(col("stage") == 2, col("severe_score")).alias("severe_score")
    observed_at_columns = ["origin_observed_at", "dest_observed_at"]
    return cascade.apply(flights).select(
        *OUTCOME_COLUMNS, *observed_at_columns, "delay_score", severe_score
    )


def batch_delay_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    marker_file: str | None = None,
) -> DataFrame:
    """Run the main scoring job: predict delay and severity for the flights on the topics and publish the outcomes.

    Reads from two minutes before the batch marker, or from the beginning if there is none, and clears the
    marker on completion. Nothing is written if the marker was already cleared or either topic has no
    records. Without ``model_dir``, the models in the output directory are used; see ``load_or_train_cascade``.
    """
    output = Output(spark, out_dir)
    marker = Marker(spark, marker_file)
    outcomes = spark.createDataFrame([], MODEL_OUTCOMES_SCHEMA)
    if marker.is_handled:
        log.warning("The batch of %s has been scored already", marker_file)
    elif (
        batch := LiveBatch(
            read_input_repartitioned(spark, data_dir, "topic_messages").filter(
                marker.covers()
            )
        )
    ).is_empty:
        log.warning("No flight records or no weather records: nothing to score")
    else:
        cascade, flights = run_in_parallel(
            spark,
            lambda: load_or_train_cascade(data_dir, output, model_dir),
            batch.flights_with_weather,
        )
        outcomes = materialize(predict_with_scores(cascade, flights))
        publish_outcomes(outcomes, output, current_timestamp(), marker.tag)
        log.info(
            "Scoring finished: %s",
            outcomes.agg(*run_count_aggregates()).first().asDict(),
        )
    marker.clear()
    scored_flights = outcomes.filter(isnull("error_reason"))
    return scored_flights.select(
        *FLIGHT_KEY, "unique_key", "delay_score", "severe_score", "stage", "prediction"
    )


def rule_cascade_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score live flights with fixed weather thresholds and publish the outcomes. This baseline needs no trained model."""
    outcomes = materialize(
        _compute_baseline_outcomes(spark, data_dir).select(*OUTCOME_COLUMNS)
    )
    publish_outcomes(outcomes, Output(spark, out_dir), current_timestamp())
    return outcomes.drop(*ARRIVAL_ORDER, "failed_stage")


def scoring_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a baseline run's errors, outcomes and flights scored without weather, by departure date."""
    count_conditions = {
        "on_time_count": "stage = 1",
        "short_delay_count": "stage = 2 AND prediction = 0",
        "severe_delay_count": "stage = 2 AND prediction = 1",
        "no_origin_weather": "origin_observed_at IS NULL",
        "no_dest_weather": "dest_observed_at IS NULL",
    }
    counts = [
        expr(f"count_if(error_reason IS NULL AND {condition}) AS {name}")
        for name, condition in count_conditions.items()
    ]
    outcomes_by_day = _compute_baseline_outcomes(spark, data_dir).groupBy(
        to_date("sched_dep").alias("dep_date")
    )
    return outcomes_by_day.agg(*run_count_aggregates(), *counts)


def _compute_baseline_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = LiveBatch(read_input_repartitioned(spark, data_dir, "topic_messages"))
    return RULE_CASCADE.apply(batch.flights_with_weather(RULE_CASCADE.weather_features))
