"""Coverage and accuracy reports for stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, to_date

from aerolag.functions.times import month_start
from aerolag.operators.joins import lookup
from aerolag.plans.flights.cleaning import read_clean_flights
from aerolag.plans.flights.labels import label_flights
from aerolag.plans.models.evaluation import confusion_counts, recall
from aerolag.plans.serving.predictions import get_latest_predictions
from aerolag.sources.inputs import read_input


def prediction_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly confusion matrix counts, recall and precision for the latest delay and severity predictions.

    Severity is evaluated only on flights that reached stage 2.
    """
    flights = label_flights(read_clean_flights(spark, data_dir)).withColumn(
        "key_lower", lower("unique_key")
    )
    latest_predictions = get_latest_predictions(
        read_input(spark, data_dir, "past_predictions")
    )
    task_outcomes = expr("""stack(2,
            'delay', true, is_delayed = 1, stage = 2,
            'severity', stage = 2, is_severe = 1, prediction <> 0
        ) AS (task, covered, truth, predicted)""")
    return (
        lookup(flights, latest_predictions, ["key_lower"], "inner")
        .select(month_start("sched_dep").alias("month_start"), task_outcomes)
        .filter("covered")
        .groupBy("task", "month_start")
        .agg(*confusion_counts(col("truth"), col("predicted")))
        .withColumns(
            {
                "recall": recall(),
                "precision_rate": expr("try_divide(true_pos, true_pos + false_pos)"),
            }
        )
    )


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per airport and day with a prediction, a timely one, conflicting ones or a duplicate key."""
    key_lower = lower("unique_key").alias("key_lower")
    predictions = (
        read_input(spark, data_dir, "past_predictions")
        .groupBy(key_lower)
        .agg(
            F.min("predicted_at").alias("first_predicted_at"),
            expr(
                "min(stage) < max(stage) OR min(prediction) < max(prediction) AS conflicting"
            ),
        )
    )
    flights = (
        read_clean_flights(spark, data_dir)
        .groupBy(key_lower, "origin", "sched_dep")
        .agg(count("*").alias("flights"))
        .withColumn(
            "flights_with_key", F.sum("flights").over(Window.partitionBy("key_lower"))
        )
    )
    conditions = {
        "flight_count": "true",
        "predicted_count": "first_predicted_at IS NOT NULL",
        "timely_count": "first_predicted_at < sched_dep",
        "conflicting_count": "conflicting",
        "shared_key_count": "flights_with_key > 1",
    }
    return (
        flights.join(predictions, "key_lower", "left")
        .groupBy("origin", to_date("sched_dep").alias("dep_date"))
        .agg(
            *[
                expr(f"sum(if({condition}, flights, 0)) AS {name}")
                for name, condition in conditions.items()
            ]
        )
    )
