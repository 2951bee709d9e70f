"""Batch marker files, which pass the start time of a message batch from ingestion to scoring."""

from __future__ import annotations

import logging
import re
from zlib import crc32

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from aerolag.sources.files import SharedPath

log = logging.getLogger(__name__)

# Start reading this long before the marker timestamp to tolerate producer clock skew.
SAFETY_BUFFER_MILLIS = 2 * 60 * 1000

_EPOCH_MILLIS = re.compile(r"\s*[+-]?[0-9]{1,15}\s*")


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a marker file, unless an earlier attempt already did."""
    SharedPath(spark, path).create_if_absent(text)


class Marker:
    """A snapshot of a marker file, taken when it is opened.

    The file is owned by the job that wrote it, so clearing it writes an acknowledgement file next to it.
    The marker then counts as processed until a different timestamp is written to it.
    """

    def __init__(self, spark: SparkSession, path: str | None) -> None:
        self.path = path
        self.text: str | None = None
        self.millis: int | None = None
        self.is_handled = False
        if path and SharedPath(spark, path).exists():
            self.text = SharedPath(spark, path).read_text()
        if self.text and _EPOCH_MILLIS.fullmatch(self.text):
            self.millis = int(self.text)
            self._receipt = SharedPath(spark, f"{path}.cleared-{self.millis}")
            self.is_handled = self._receipt.exists()

    @property
    def tag(self) -> str:
        """The idempotency tag for writing the batch's results; empty if the marker is missing or invalid."""
        return (
            ""
            if self.millis is None
            else f"marker-{self.millis}-{crc32(self.path.rpartition('/')[2].encode())}"
        )

    def covers(self) -> Column:
        """Return a filter for the batch's messages. It matches all messages if the marker is missing or invalid."""
        if self.millis is None:
            log.warning(
                "No usable batch marker (%s): reading the topics from the beginning",
                self.path or "none given",
            )
            return lit(True)
        return col("published_at") >= timestamp_millis(
            lit(self.millis - SAFETY_BUFFER_MILLIS)
        )

    def clear(self) -> None:
        """Mark the batch as processed."""
        if self.millis is not None:
            self._receipt.create_if_absent("")
            self.is_handled = True
