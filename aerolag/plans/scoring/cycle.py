"""Production loop: ingest, mark and score each batch of airports before starting the next."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, timestamp_millis

from aerolag.functions.times import epoch_millis, timestamp_literal
from aerolag.plans.flights.cleaning import clean_flights
from aerolag.plans.ingest.answers import DAILY_FEED, read_feed
from aerolag.plans.ingest.cycle import StagedBatches
from aerolag.plans.ingest.fetch_plans import DEFAULT_NOW
from aerolag.plans.scoring.cascade import Cascade, publish_outcomes
from aerolag.plans.scoring.live import LIVE_TOPICS, LiveBatch
from aerolag.plans.scoring.runs import (
    MODEL_OUTCOMES_SCHEMA,
    predict_with_scores,
    run_count_aggregates,
    load_or_train_cascade,
)
from aerolag.session import run_in_parallel
from aerolag.sources.inputs import FLIGHT_KEY
from aerolag.sources.markers import SAFETY_BUFFER_MILLIS, Marker, write_marker
from aerolag.sources.scratch import materialize_and_count
from aerolag.sources.tables import Output
from aerolag.sources.topics import TopicLog


def airport_batch_scoring_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    run_time: datetime = DEFAULT_NOW,
    minutes_apart: int = 3,
) -> DataFrame:
    """Publish timetables and weather, then score the flights, in sequential batches of 100 airports.

    Batches start at ``run_time``, at intervals of ``minutes_apart``. Messages and markers are stamped with the
    batch start time, so a read from a marker covers only that batch. A rerun with the same ``run_time`` resumes
    at the first batch with an unprocessed marker. Without ``model_dir``, both stages are trained first. Returns
    the scored flights and writes per-batch success and error counts to the ``batch_scoring_report`` table.
    """
    batch_interval = timedelta(minutes=minutes_apart)
    if batch_interval <= timedelta(milliseconds=SAFETY_BUFFER_MILLIS):
        raise ValueError("batches must start more than a marker's safety buffer apart")
    output = Output(spark, out_dir)
    run_id = f"run-{epoch_millis(run_time)}"
    topics = TopicLog(output)
    outcomes_table = output.table(
        f"batch_outcomes/{run_id}", f"{MODEL_OUTCOMES_SCHEMA}, batch_no int"
    )
    cascade, staged_batches = run_in_parallel(
        spark,
        lambda: load_or_train_cascade(data_dir, output, model_dir),
        lambda: StagedBatches(data_dir, read_feed(spark, data_dir, DAILY_FEED), topics),
    )

    def score_batch(batch_no: int, marker: Marker, ingest_tag: str) -> None:
        batch = LiveBatch(
            topics.read_where(
                marker.covers() & col("topic").isin(*LIVE_TOPICS), ingest_tag
            )
        )
        if not batch.is_empty:
            batch_outcomes = _compute_batch_outcomes(cascade, batch).withColumn(
                "batch_no", lit(batch_no)
            )
            saved_outcomes = outcomes_table.add(batch_outcomes, marker.tag)
            publish_outcomes(
                saved_outcomes, output, timestamp_millis(lit(marker.millis)), marker.tag
            )

    for batch_no in staged_batches.numbers:
        batch_start = run_time + batch_no * batch_interval
        marker_file = output.path("markers", f"{run_id}-batch-{batch_no}")
        if Marker(spark, marker_file).is_handled:
            continue
        ingest_tag = f"{run_id}-batch-{batch_no}"
        if (messages := staged_batches.messages([batch_no])) is not None:
            topics.publish(
                messages.withColumn("published_at", timestamp_literal(batch_start)),
                ingest_tag,
            )
        write_marker(spark, marker_file, str(epoch_millis(batch_start)))
        marker = Marker(spark, marker_file)
        if topics.table.has(ingest_tag):
            score_batch(batch_no, marker, ingest_tag)
        marker.clear()

    batch_counts = (
        outcomes_table.read().groupBy("batch_no").agg(*run_count_aggregates())
    )
    report = (
        staged_batches.batches.select("batch_no")
        .distinct()
        .join(batch_counts, "batch_no", "left")
    )
    output.save("batch_scoring_report", report.fillna(0))
    detail_columns = [
        "unique_key",
        "origin_observed_at",
        "dest_observed_at",
        "delay_score",
        "severe_score",
    ]
    scored_flights = outcomes_table.read().filter(isnull("error_reason"))
    return scored_flights.select(
        "batch_no", *FLIGHT_KEY, *detail_columns, "stage", "prediction"
    )


def _compute_batch_outcomes(cascade: Cascade, batch: LiveBatch) -> DataFrame:
    """Score a batch. Flights are decoded first so that weather features can be skipped if none pass cleaning."""
    flights, flight_count = materialize_and_count(clean_flights(batch.latest_flights()))
    if not flight_count:
        return flights.sparkSession.createDataFrame([], MODEL_OUTCOMES_SCHEMA).limit(0)
    return predict_with_scores(cascade, batch.with_weather(flights))
