"""Publishing to topics, which are backed by an append-only message table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    count,
    current_timestamp,
    floor,
    lit,
    octet_length,
    raise_error,
    sort_array,
    struct,
    when,
)

from aerolag.session import run_in_parallel
from aerolag.sources.inputs import SCHEMAS
from aerolag.sources.tables import Output, Table

# The broker's message size limit.
MAX_MESSAGE_BYTES = 20_000_000


def collect_json_array(
    order_by: Sequence[str], record_column: str = "record"
) -> Column:
    """Aggregate a group's JSON objects into an ordered JSON array string. The group size must be bounded."""
    ordered = sort_array(collect_list(struct(*order_by, record_column)))
    return concat(lit("["), array_join(ordered[record_column], ","), lit("]"))


def pack_records(
    records: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    max_bytes: int = MAX_MESSAGE_BYTES,
) -> DataFrame:
    """Pack each group's ``record`` strings into a JSON array ``payload``, with its ``record_count``.

    Each group is exploded from a single input row, so its size is bounded. A group that exceeds
    ``max_bytes`` is split into parts ordered by ``part_no``.
    """
    group_window = Window.partitionBy(*group_by)
    record_size = octet_length("record") + 1
    capacity = max_bytes - 2
    offset = (
        F.sum(record_size).over(
            group_window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
        )
        - record_size
    )
    max_record_size = F.max(record_size).over(group_window)
    # Assign records to parts by start offset, reserving enough space for each part's last record to fit.
    part_no = (
        when(F.sum(record_size).over(group_window) <= capacity, 0)
        .when(
            max_record_size <= capacity,
            floor(offset / (capacity - max_record_size + 1)),
        )
        .otherwise(
            raise_error(
                lit(f"a single record does not fit a message of {max_bytes} bytes")
            )
        )
    )
    return (
        records.withColumn("part_no", part_no)
        .groupBy(*group_by, "part_no")
        .agg(
            count("*").alias("record_count"),
            collect_json_array(order_by).alias("payload"),
        )
    )


class TopicLog:
    """The log of messages published by jobs that share an output directory.

    In addition to the ``topic_messages`` columns, each message has a ``record_count`` and a ``source_id``
    identifying the provider response it was derived from, if any.
    """

    def __init__(self, output: Output) -> None:
        schema = f"{SCHEMAS['topic_messages']}, source_id bigint, record_count bigint"
        self.table = Table(
            output.spark, output.path("topic_messages"), schema, row_id="message_id"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def read_where(self, predicate: Column, tag: str) -> DataFrame:
        """Return the messages matching ``predicate``, reading only the commit tagged ``tag`` if it has them all.

        A full log scan assigns one commit's few files to only a task or two, and decodes unrelated payloads
        that compaction has stored with them. The counts read only the columns referenced by ``predicate``.
        """
        commit_matches = self.table.written(tag).filter(predicate)
        log_matches = self.read().filter(predicate)
        count_in_commit, count_in_log = run_in_parallel(
            self.table.spark, commit_matches.count, log_matches.count
        )
        return commit_matches if count_in_commit == count_in_log else log_matches

    def stream(self) -> DataFrame:
        """Return the messages as a stream that picks up each new commit."""
        return self.table.stream()

    def publish(self, messages: DataFrame, tag: str = "") -> DataFrame:
        """Atomically append ``messages`` (topic, payload). Their ids exceed all earlier ones and increase in row order."""
        defaults = {
            "published_at": current_timestamp(),
            "source_id": lit(None).cast("long"),
            "record_count": lit(None).cast("long"),
        }
        missing_columns = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        with_defaults = messages.withColumns(
            missing_columns | {"message_id": lit(None).cast("long")}
        )
        published = self.table.add(
            with_defaults.select("message_id", "topic", "payload", *defaults), tag
        )
        self.table.compact()
        return published
