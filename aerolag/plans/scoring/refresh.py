"""End-to-end pipeline: publish provider responses, score the flights and update the prediction table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aerolag.functions.times import epoch_millis, timestamp_literal
from aerolag.plans.ingest.answers import (
    DAILY_FEED,
    flight_messages,
    read_feed,
    build_weather_messages,
)
from aerolag.plans.ingest.fetch_plans import DEFAULT_NOW
from aerolag.plans.ingest.screening import as_changes
from aerolag.plans.scoring.cascade import (
    OUTCOME_COLUMNS,
    RULE_CASCADE,
    Cascade,
    outcomes_published,
    publish_outcomes,
)
from aerolag.plans.scoring.live import LiveState
from aerolag.sources.inputs import PREDICTION_KEY, read_input
from aerolag.sources.messages import PREDICTION_RECORD, decode
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output
from aerolag.sources.topics import TopicLog


def ingest_to_prediction_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_NOW,
    cascade: Cascade = RULE_CASCADE,
) -> DataFrame:
    """Publish the landed provider responses, score their flights and upsert the published predictions.

    Returns the prediction table, with ``refreshed`` true for rows written by this run. Each stage's commit is
    tagged with ``run_time``, so an interrupted run resumes at its first incomplete stage. Later runs are
    incremental: they decode only new messages, read only the affected day partitions and score only affected flights.
    """
    output = Output(spark, out_dir)
    topics = TopicLog(output)
    predictions_table = output.working_copy(data_dir, "past_predictions")
    ingest_tag, score_tag, store_tag = (
        f"refresh-{epoch_millis(run_time)}-{stage}"
        for stage in ("ingest", "score", "store")
    )

    if not topics.table.has(ingest_tag):
        airports = read_input(spark, data_dir, "airports")
        timetable_messages = flight_messages(
            read_feed(spark, data_dir, DAILY_FEED), airports, topics
        )
        weather_messages = build_weather_messages(
            read_input(spark, data_dir, "weather_responses"), topics
        )
        topics.publish(timetable_messages.union(weather_messages), ingest_tag)

    if not outcomes_published(output, score_tag):
        flights = LiveState(output, "refresh").advance(
            topics.read(), cascade.weather_features, score_tag
        )
        outcomes = materialize(cascade.apply(flights).select(*OUTCOME_COLUMNS))
        publish_outcomes(outcomes, output, timestamp_literal(run_time), score_tag)

    # Null out the message IDs: they are local to this output's log and cannot be ordered against the table's other messages.
    published_messages = topics.table.written(score_tag)
    records = decode(published_messages, PREDICTION_RECORD).withColumn(
        "message_id", lit(None).cast("long")
    )
    changes = predictions_table.add(
        as_changes(records, predictions_table, store_tag), store_tag
    )
    predictions_table.compact()

    refreshed_keys = changes.select(*PREDICTION_KEY, lit(True).alias("refreshed"))
    predictions = predictions_table.read().select(*PREDICTION_KEY, "predicted_at")
    return predictions.join(refreshed_keys, list(PREDICTION_KEY), "left").fillna(
        {"refreshed": False}
    )
