"""Preview the messages that a batch marker covers before replaying the batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, explode, size, zeroifnull

from aerolag.functions.documents import parse_json_records
from aerolag.functions.text import all_matching_labels
from aerolag.sources.files import join
from aerolag.sources.inputs import read_input_repartitioned
from aerolag.sources.markers import Marker, write_marker
from aerolag.sources.scratch import new_scratch_path

# A marker for the batch started at 2025-12-31 08:10 UTC, and one that has no timestamp yet.
DEFAULT_MARKERS = ("1767168600000", "pending")


def compute_replay_coverage(
    messages: DataFrame, markers: Sequence[Marker]
) -> DataFrame:
    """Count the messages and records that each marker covers, per topic, in a single scan of the log."""
    matching_markers = all_matching_labels(
        {marker.text or "": marker.covers() for marker in markers}
    )
    record_count = zeroifnull(
        array_size(parse_json_records(col("payload"), ["unread"]))
    )
    return (
        messages.filter(size(matching_markers) > 0)
        .select(
            "message_id", "topic", "published_at", record_count.alias("record_count")
        )
        .distinct()
        .withColumn("marker", explode(matching_markers))
        .groupBy("marker", "topic")
        .agg(
            count("*").alias("message_count"),
            F.sum("record_count").alias("record_count"),
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
        )
    )


def topic_replay_from_marker(
    spark: SparkSession,
    data_dir: str,
    *,
    markers: Sequence[str] = DEFAULT_MARKERS,
    marker_files: Sequence[str] = (),
) -> DataFrame:
    """Summarize the messages that scoring would read for each batch marker.

    The read starts two minutes before the marker, or covers the whole log if the marker is unreadable.
    Pass existing ``marker_files``, or raw values in ``markers``, which are first written to scratch files.
    """
    if not marker_files:
        marker_dir = new_scratch_path(spark, "markers")
        marker_files = [
            join(marker_dir, f"marker-{index}") for index in range(len(markers))
        ]
        for path, text in zip(marker_files, markers, strict=True):
            write_marker(spark, path, text)
    loaded_markers = [Marker(spark, path) for path in marker_files]
    return compute_replay_coverage(
        read_input_repartitioned(spark, data_dir, "topic_messages"), loaded_markers
    )
