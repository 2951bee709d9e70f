"""Starting offsets for topic consumers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from aerolag.functions.times import as_utc, timestamp_literal
from aerolag.sources.files import SharedPath
from aerolag.sources.inputs import read_input
from aerolag.sources.tables import Output

EARLIEST = "earliest"
LATEST = "latest"


def parse_start(text: str) -> str | datetime:
    """Parse a start position: "earliest", "latest" or an ISO timestamp."""
    return text if text in (EARLIEST, LATEST) else datetime.fromisoformat(text)


class StartPosition:
    """A consumer's starting offset in each topic.

    "earliest" reads all messages. "latest" reads those that arrive after the consumer first starts. A
    timestamp reads each topic from its first message published at or after that time. The position is
    persisted on the first run and reused, so a restart does not skip messages published during downtime.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        data_dir: str,
        topics: Sequence[str],
        start: str | datetime,
    ) -> None:
        def get_state_path(filename: str) -> SharedPath:
            return SharedPath(
                output.spark, output.path("state", f"{name}_start", filename)
            )

        if not get_state_path("position").exists():
            position = {"after_id": None, "time": None}
            if start == LATEST:
                message_log = read_input(output.spark, data_dir, "topic_messages")
                position["after_id"] = message_log.agg(F.max("message_id")).first()[0]
            elif isinstance(start, datetime):
                position["time"] = as_utc(start).isoformat()
            elif start != EARLIEST:
                raise ValueError(
                    f"a stream starts at {EARLIEST!r}, {LATEST!r} or a time, not at {start!r}"
                )
            get_state_path("position").create_if_absent(json.dumps(position))
        self._position = json.loads(get_state_path("position").read_text())
        self._first_ids = {
            topic: get_state_path(f"first-id-{topic}") for topic in topics
        }

    def onward(self, messages: DataFrame) -> DataFrame:
        """Filter the next batch to the messages at or after the start position."""
        if self._position["after_id"] is not None:
            return messages.filter(col("message_id") > self._position["after_id"])
        if self._position["time"] is None:
            return messages
        if not all(path.exists() for path in self._first_ids.values()):
            eligible = messages.filter(
                col("published_at")
                >= timestamp_literal(datetime.fromisoformat(self._position["time"]))
            )
            for topic, first_id in (
                eligible.groupBy("topic").agg(F.min("message_id")).collect()
            ):
                self._first_ids[topic].create_if_absent(str(first_id))
        offsets = {
            topic: int(path.read_text())
            for topic, path in self._first_ids.items()
            if path.exists()
        }
        first_id = coalesce(
            *[when(col("topic") == topic, offset) for topic, offset in offsets.items()],
            lit(None),
        )
        return messages.filter(col("message_id") >= first_id)
