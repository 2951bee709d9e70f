"""Typed, watermarked topic streams for consumers that prefer bounded state to completeness.

The other streaming jobs accept records of any age. These drop and count records behind the watermark.
Spark advances its watermark once per micro-batch, so what its built-in operators drop depends on how fast
the log is read, and they do not report which records were dropped. These jobs advance it once per logical
batch of the log instead, so live processing and a single-pass replay produce the same result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, timestamp_micros, unix_micros

from aerolag.functions.times import DAY, MINUTE, SECOND, period_start
from aerolag.operators.joins import lookup
from aerolag.operators.keyed import last_per_key
from aerolag.operators.running import id_blocks, running_max, aggregate_preceding_rows
from aerolag.sources.inputs import DAY_PARTITION_EXPRS, FLIGHT_KEY
from aerolag.sources.messages import (
    ARRIVAL_ORDER,
    FLIGHT_RECORD,
    LIVE_FLIGHTS_TOPIC,
    WEATHER_RECORD,
    decode,
)
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output
from aerolag.streaming.runner import CATCH_UP, StreamOptions, consume_topics

# How far each watermark trails the latest event time seen. Weather is re-fetched with a one-day lookback.
FLIGHT_WATERMARK_DELAY = MINUTE
WEATHER_WATERMARK_DELAY = DAY

BATCH_MINUTES = DAY // MINUTE

_BATCHES_SCHEMA = """
    batch_start timestamp, record_count bigint, dropped_records bigint, latest timestamp, watermark timestamp"""

_STATUS_SCHEMA = """
    flight_number string, sched_dep timestamp, origin string, dest string, delay_min int, flight_status string,
    message_id bigint, record_pos int, late_records bigint"""


def flight_events(
    messages: DataFrame, delay: int = FLIGHT_WATERMARK_DELAY
) -> DataFrame:
    """Decode live flight records and watermark them on ``sched_dep``, dropping rows where it is null."""
    return _with_watermark(
        decode(messages, FLIGHT_RECORD.on(LIVE_FLIGHTS_TOPIC)), "sched_dep", delay
    )


def weather_events(
    messages: DataFrame, delay: int = WEATHER_WATERMARK_DELAY
) -> DataFrame:
    """Decode weather records and watermark them on ``observed_at``, dropping rows where it is null."""
    return _with_watermark(decode(messages, WEATHER_RECORD), "observed_at", delay)


class Watermark:
    """Track a watermark on the ``time`` column, storing each batch's watermark and dropped record count.

    Messages are processed in id order. A message starts a new batch if it was published in a later
    ``batch_minutes`` period than all preceding messages. After each batch, the watermark is the maximum
    event time so far minus ``delay``. Records in later batches are late if they are strictly before it.
    """

    def __init__(
        self, output: Output, name: str, time: str, delay: int, batch_minutes: int
    ) -> None:
        self.batches = output.table(name, _BATCHES_SCHEMA)
        self._time = time
        self._delay = delay
        self._period = batch_minutes * MINUTE

    def judge(self, records: DataFrame, tag: str) -> DataFrame:
        """Add an ``is_late`` flag to the incoming records and update the per-batch counts and watermarks."""
        records = materialize(records)
        previous_batches = self.batches.read(before=tag)
        period = timestamp_micros(period_start("published_at", self._period)).alias(
            "period"
        )
        messages = records.groupBy("message_id", period).agg(
            F.max(self._time).alias("latest")
        )
        with_max_period = aggregate_preceding_rows(
            messages,
            [],
            ["message_id"],
            id_blocks("message_id"),
            {"begun": running_max("period")},
        )
        batch_start = greatest(
            "period", "begun", previous_batches.agg(F.max("batch_start")).scalar()
        )
        batched = materialize(
            with_max_period.select(
                "message_id", batch_start.alias("batch_start"), "latest"
            )
        )

        event_times = batched.drop("message_id").union(
            previous_batches.select("batch_start", "latest")
        )
        cutoffs = event_times.groupBy("batch_start").agg(
            F.max("latest").alias("latest")
        )
        cutoffs = cutoffs.select("batch_start", self._after_batch(-1).alias("limit"))
        flagged = lookup(
            records,
            batched.drop("latest").join(cutoffs, "batch_start"),
            ["message_id"],
            "inner",
        )
        flagged = materialize(
            flagged.withColumn("is_late", expr(f"({self._time} < limit) IS TRUE")).drop(
                "limit"
            )
        )

        partial_counts = previous_batches.drop("watermark").union(
            flagged.selectExpr("batch_start", "1", "int(is_late)", self._time)
        )
        totals = partial_counts.groupBy("batch_start").agg(
            *[F.sum(name).alias(name) for name in ("record_count", "dropped_records")],
            F.max("latest").alias("latest"),
        )
        self.batches.replace(totals.withColumn("watermark", self._after_batch(0)), tag)
        return flagged

    def reached(self) -> Column:
        """Return the watermark after all records processed so far."""
        return self.batches.read().agg(F.max("watermark")).scalar()

    def binding(self) -> Column:
        """Return the watermark that applies to all future records, including those that extend the last batch."""
        return (
            self.batches.read()
            .select(self._after_batch(-1).alias("limit"))
            .agg(F.max("limit"))
            .scalar()
        )

    def _after_batch(self, offset: int) -> Column:
        running_window = Window.orderBy("batch_start").rowsBetween(
            Window.unboundedPreceding, offset
        )
        return timestamp_micros(
            unix_micros(F.max("latest").over(running_window)) - self._delay
        )


def watermarked_flight_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
    delay_minutes: int = FLIGHT_WATERMARK_DELAY // MINUTE,
    batch_minutes: int = BATCH_MINUTES,
) -> DataFrame:
    """Track each live flight's status and delay until the watermark passes its scheduled departure.

    Subsequent records only increment ``late_records``; a flight with only late records has a null status.
    Per-batch counts are stored in the ``flight_watermarks`` table.
    """
    output = Output(spark, out_dir)
    table = output.table(
        "flight_status", _STATUS_SCHEMA, FLIGHT_KEY, DAY_PARTITION_EXPRS["flights"]
    )
    watermark = Watermark(
        output, "flight_watermarks", "sched_dep", delay_minutes * MINUTE, batch_minutes
    )

    def merge_statuses(records: DataFrame) -> DataFrame:
        latest = last_per_key(
            records, FLIGHT_KEY, ARRIVAL_ORDER, all_late=F.sum("late_records")
        )
        return latest.drop("late_records").withColumnRenamed("all_late", "late_records")

    def process_batch(events: DataFrame, tag: str) -> None:
        flagged = watermark.judge(events.dropna(subset=FLIGHT_KEY), tag)
        on_time_exprs = [
            f"if(is_late, NULL, {name}) AS {name}"
            for name in ("delay_min", "flight_status", *ARRIVAL_ORDER)
        ]
        updates = materialize(
            merge_statuses(
                flagged.selectExpr(
                    *FLIGHT_KEY, *on_time_exprs, "int(is_late) AS late_records"
                )
            )
        )
        table.add(merge_statuses(updates.union(table.matching(updates, tag))), tag)

    decode_events = partial(flight_events, delay=delay_minutes * MINUTE)
    consume_topics(
        "flight_status",
        data_dir,
        [LIVE_FLIGHTS_TOPIC],
        process_batch,
        output,
        pace,
        [table],
        decode_events,
    )
    return table.read().drop("record_pos")


def _with_watermark(records: DataFrame, time: str, delay: int) -> DataFrame:
    return records.dropna(subset=[time]).withWatermark(
        time, f"{delay // SECOND} seconds"
    )
