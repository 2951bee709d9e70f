"""Keeping the stored flights, weather and predictions current from their topics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from aerolag.plans.ingest.screening import (
    as_changes,
    validate_flights,
    screen_predictions,
    validate_weather,
)
from aerolag.session import run_in_parallel
from aerolag.sources.inputs import read_input
from aerolag.sources.messages import (
    ARRIVAL_ORDER,
    FLIGHT_RECORD,
    PREDICTION_RECORD,
    WEATHER_RECORD,
    RecordFormat,
    source_text,
    parse_records,
)
from aerolag.sources.scratch import cached
from aerolag.sources.tables import Output, Table
from aerolag.streaming.runner import CATCH_UP, StreamOptions, consume_topics

_COUNTS_SCHEMA = "message_count bigint, first_message_id bigint, accepted_records bigint, rejected_records bigint"
_BATCH_COUNTS = (
    "count_if(record_pos <= 0) AS message_count",
    "min(message_id) AS first_message_id",
    "count_if(reason IS NULL) AS accepted_records",
    "count_if(reason IS NOT NULL AND problem IS NULL) AS rejected_records",
)


@dataclass(frozen=True)
class UpsertSpec:
    """Defines how one record type is parsed, validated, and then upserted or quarantined."""

    record: RecordFormat
    screen: Callable[[DataFrame], DataFrame]
    table: Table
    quarantine: Table
    # Optional metrics table with one row of message and record counts per batch.
    counts: Table | None = None
    # Columns whose previous values are saved with each change; see ``as_changes``.
    previous: Sequence[str] = ()

    def apply(self, messages: DataFrame, tag: str) -> DataFrame:
        """Upsert the latest valid record per key, quarantine invalid input, and return the changes."""
        reason = coalesce("problem", "reason")
        validated = self.screen(parse_records(messages, self.record)).withColumns(
            {"reason": reason, "source_text": when(reason.isNotNull(), source_text())}
        )
        with cached(validated.drop("as_sent")) as validated:
            accepted = validated.filter(isnull("reason"))
            rejected = validated.filter(isnotnull("reason")).select(
                *ARRIVAL_ORDER, "topic", "reason", "source_text"
            )
            # Populate the cache with a single reader first; concurrent readers would each decode the same messages.
            run_in_parallel(
                self.table.spark,
                lambda: self.quarantine.add(rejected, tag),
                lambda: self.table.copy_seed(messages.sparkSession),
            )
            changes, _ = run_in_parallel(
                self.table.spark,
                lambda: as_changes(accepted, self.table, tag, self.previous),
                lambda: self.counts
                and self.counts.add(validated.selectExpr(*_BATCH_COUNTS), tag),
            )
        return self.table.add(changes, tag)

    def run(
        self, name: str, data_dir: str, output: Output, pace: StreamOptions
    ) -> DataFrame:
        """Consume the topics and return the updated target table."""
        consume_topics(
            name,
            data_dir,
            self.record.topics,
            self.apply,
            output,
            pace,
            [self.table, self.quarantine],
        )
        return self.table.read().select(*self.record.columns, "last_message_id")


def flight_upsert(output: Output, data_dir: str) -> UpsertSpec:
    """Build the flight upsert spec. Airports are reloaded for each batch, so additions take effect immediately."""
    return UpsertSpec(
        FLIGHT_RECORD,
        lambda records: validate_flights(
            records, read_input(output.spark, data_dir, "airports")
        ),
        output.working_copy(data_dir, "flights"),
        output.table("quarantined_flights"),
    )


def weather_upsert(output: Output, data_dir: str) -> UpsertSpec:
    return UpsertSpec(
        WEATHER_RECORD,
        lambda records: validate_weather(
            records, read_input(output.spark, data_dir, "airports")
        ),
        output.working_copy(data_dir, "weather_hours"),
        output.table("quarantined_weather"),
    )


def prediction_upsert(output: Output, data_dir: str) -> UpsertSpec:
    table = output.working_copy(data_dir, "past_predictions")
    return UpsertSpec(
        PREDICTION_RECORD,
        screen_predictions,
        table,
        output.table("quarantined_predictions"),
    )


def flight_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Upsert flights from the live and historical topics; the latest record per key overwrites all values."""
    output = Output(spark, out_dir)
    return flight_upsert(output, data_dir).run("flight_upsert", data_dir, output, pace)


def weather_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Upsert hourly weather from the weather topic, accepting arbitrarily late revisions."""
    output = Output(spark, out_dir)
    return weather_upsert(output, data_dir).run(
        "weather_upsert", data_dir, output, pace
    )


def prediction_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Upsert predictions from the prediction topic, retaining every distinct outcome per flight."""
    output = Output(spark, out_dir)
    return prediction_upsert(output, data_dir).run(
        "prediction_upsert", data_dir, output, pace
    )


def storage_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
    log_dir: str | None = None,
) -> DataFrame:
    """Run the storage consumers for all four topics as one service and report cumulative counts.

    ``pace`` sets the starting position. Messages are read from the data directory ``log_dir``, if given.
    Returns one row per stored table. A row counts as updated if a message overwrote it, even with identical values.
    """
    output = Output(spark, out_dir)
    factories = {
        "flights": flight_upsert,
        "weather_hours": weather_upsert,
        "past_predictions": prediction_upsert,
    }
    upserts = {
        name: replace(
            factory(output, data_dir),
            counts=output.table(f"state/sync_{name}_counts", _COUNTS_SCHEMA),
        )
        for name, factory in factories.items()
    }

    def process_batch(messages: DataFrame, tag: str) -> None:
        run_in_parallel(
            spark,
            *[partial(upsert.apply, messages, tag) for upsert in upserts.values()],
        )

    def summarize_table(name: str, upsert: UpsertSpec) -> DataFrame:
        is_seed_row = col(upsert.table.row_id) <= upsert.table.last_seed_id()
        row_counts = upsert.table.read().agg(
            (count("*") - count_if(is_seed_row)).alias("inserted_rows"),
            count_if(is_seed_row & isnotnull("last_message_id")).alias("updated_rows"),
            count("*").alias("final_rows"),
        )
        metrics = upsert.counts.read().unionByName(row_counts, allowMissingColumns=True)
        totals = {column: zeroifnull(F.sum(column)) for column in metrics.columns}
        totals["first_message_id"] = F.min("first_message_id")
        return metrics.agg(
            lit(name).alias("table_name"),
            *[total.alias(column) for column, total in totals.items()],
        )

    topics = [topic for upsert in upserts.values() for topic in upsert.record.topics]
    tables = [
        table
        for upsert in upserts.values()
        for table in (upsert.table, upsert.quarantine, upsert.counts)
    ]
    consume_topics(
        "storage_sync", log_dir or data_dir, topics, process_batch, output, pace, tables
    )
    return reduce(
        DataFrame.union,
        [summarize_table(name, upsert) for name, upsert in upserts.items()],
    )
