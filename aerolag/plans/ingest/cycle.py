"""Run one periodic ingest cycle for all airports."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, row_number

from aerolag.functions.times import epoch_millis
from aerolag.operators.joins import measured
from aerolag.plans.ingest.answers import flight_messages, build_weather_messages
from aerolag.sources.files import SharedPath, join
from aerolag.sources.inputs import read_input
from aerolag.sources.markers import write_marker
from aerolag.sources.messages import (
    HISTORICAL_FLIGHTS_TOPIC,
    LIVE_FLIGHTS_TOPIC,
    WEATHER_TOPIC,
)
from aerolag.sources.scratch import materialize, new_scratch_path
from aerolag.sources.tables import Output
from aerolag.sources.topics import TopicLog

AIRPORTS_PER_BATCH = 100
BATCHES_PER_COMMIT = 4

_COUNT_COLUMN_BY_TOPIC = {
    WEATHER_TOPIC: "weather_records",
    LIVE_FLIGHTS_TOPIC: "daily_records",
    HISTORICAL_FLIGHTS_TOPIC: "history_records",
}


def assign_airport_batches(airports: DataFrame) -> DataFrame:
    """Assign each airport a ``batch_no``. An unpartitioned window is safe for at most a few thousand airports."""
    row_index = row_number().over(Window.orderBy("airport_id")) - 1
    return airports.select(
        "iata_code", floor(row_index / AIRPORTS_PER_BATCH).cast("int").alias("batch_no")
    )


class StagedBatches:
    """Messages for all unpublished responses, built in one pass and staged in partitions by airport batch."""

    def __init__(
        self, data_dir: str, flight_responses: DataFrame, topics: TopicLog
    ) -> None:
        spark = flight_responses.sparkSession
        airports = read_input(spark, data_dir, "airports")
        weather_responses = read_input(spark, data_dir, "weather_responses")
        self.batches = materialize(assign_airport_batches(airports))
        self.numbers = range(math.ceil(self.batches.count() / AIRPORTS_PER_BATCH))

        def with_batch_no(
            messages: DataFrame, responses: DataFrame, airport_col: str
        ) -> DataFrame:
            sources = responses.select(
                col("response_id").alias("source_id"),
                col(airport_col).alias("iata_code"),
            )
            return messages.join(
                measured(sources.join(self.batches, "iata_code").drop("iata_code")),
                "source_id",
            )

        weather = with_batch_no(
            build_weather_messages(weather_responses, topics),
            weather_responses,
            "iata_code",
        )
        flights = with_batch_no(
            flight_messages(flight_responses, airports, topics),
            flight_responses,
            "airport_iata",
        )
        self._folder = new_scratch_path(spark, "batches")
        weather.union(flights).write.parquet(self._folder, partitionBy="batch_no")
        self._reader = spark.read.schema(weather.drop("batch_no").schema)
        self._filled = set(SharedPath(spark, self._folder).names())

    def messages(self, batch_numbers: Sequence[int]) -> DataFrame | None:
        """Return the messages for the given batches in response order, or None if there are none."""
        paths = [
            join(self._folder, name)
            for name in self._filled
            & {f"batch_no={batch_no}" for batch_no in batch_numbers}
        ]
        return (
            self._reader.parquet(*paths).orderBy("source_id", "topic", "part_no")
            if paths
            else None
        )


def combined_ingest_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cycle: int = 1,
    batches_per_commit: int = BATCHES_PER_COMMIT,
) -> DataFrame:
    """Publish weather, timetables and flight history for all airports, and return per-airport counts.

    Airport batches are published ``batches_per_commit`` at a time. Each batch's marker file for the scoring
    job, ``markers/cycle-C-batch-N``, holds its start time and is written only after its messages are published.
    Rerunning the same ``cycle`` skips batches that already have a marker.
    """
    output = Output(spark, out_dir)
    topics = TopicLog(output)
    flight_responses = read_input(spark, data_dir, "flight_responses")
    staged = StagedBatches(data_dir, flight_responses, topics)

    marker_files = {
        batch_no: output.path("markers", f"cycle-{cycle}-batch-{batch_no}")
        for batch_no in staged.numbers
    }
    pending = [
        batch_no
        for batch_no, path in marker_files.items()
        if not SharedPath(spark, path).exists()
    ]
    for batch_numbers in batched(pending, batches_per_commit):
        start_times = [
            _get_first_attempt_time(output, cycle, batch_no)
            for batch_no in batch_numbers
        ]
        if (messages := staged.messages(batch_numbers)) is not None:
            topics.publish(messages)
        for batch_no, start_time in zip(batch_numbers, start_times, strict=True):
            write_marker(spark, marker_files[batch_no], str(start_time))

    by_airport = flight_responses.withColumnRenamed("airport_iata", "iata_code")
    return _summarize_airport_counts(
        staged.batches,
        by_airport,
        read_input(spark, data_dir, "weather_responses"),
        topics.read(),
    )


def _get_first_attempt_time(output: Output, cycle: int, batch_no: int) -> int:
    """Get or record the batch's first start time, so its marker also covers messages from interrupted attempts."""
    state_file = SharedPath(
        output.spark, output.path("state", f"cycle-{cycle}-batch-{batch_no}-started")
    )
    state_file.create_if_absent(str(epoch_millis(datetime.now(UTC))))
    return int(state_file.read_text())


def _summarize_airport_counts(
    batches: DataFrame,
    flight_responses: DataFrame,
    weather_responses: DataFrame,
    published: DataFrame,
) -> DataFrame:
    """Count the responses and their published records per airport."""
    # Take each array's size from a single nested field so that Spark can prune the others.
    responses = flight_responses.selectExpr(
        "iata_code",
        "response_id AS source_id",
        "false AS is_weather",
        "int(flight_list.flight_status IS NULL) AS failed_answers",
        "array_size(flight_list.flight_status) AS fetched_flights",
    ).union(
        weather_responses.selectExpr(
            "iata_code", "response_id", "true", "int(day_list.day_text IS NULL)", "0"
        )
    )
    published_counts = published.groupBy(
        "source_id", (col("topic") == WEATHER_TOPIC).alias("is_weather")
    ).agg(
        *[
            expr(f"sum(record_count) FILTER (WHERE topic = '{topic}') AS {name}")
            for topic, name in _COUNT_COLUMN_BY_TOPIC.items()
        ]
    )
    count_cols = ["failed_answers", "fetched_flights", *_COUNT_COLUMN_BY_TOPIC.values()]
    totals = (
        responses.join(published_counts, ["source_id", "is_weather"], "left")
        .groupBy("iata_code")
        .agg(
            count("*").alias("answer_count"),
            *[F.sum(name).alias(name) for name in count_cols],
        )
    )
    return batches.join(totals, "iata_code", "left").fillna(0)
