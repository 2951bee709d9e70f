"""Update smoothed delays incrementally, without refitting on all flights."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from aerolag.plans.features.smoothing import (
    merge_delay_totals,
    delay_totals,
    fit_smoothing,
)
from aerolag.plans.flights.cleaning import clean_flights
from aerolag.sources.messages import FLIGHT_RECORD
from aerolag.sources.tables import Output, Table
from aerolag.streaming.runner import CATCH_UP, StreamOptions, consume_topics
from aerolag.streaming.upserts import flight_upsert

# Mutable columns that the totals depend on. They also depend on the flight key, which is immutable.
_REVISABLE = ("airline_name", "delay_min")


def update_delay_totals(
    totals: DataFrame, previous_versions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Update the delay totals after an upsert by adding ``changes`` and subtracting their ``previous_versions``."""
    retractions = _compute_totals(previous_versions).withColumns(
        {name: -col(name) for name in ("flight_count", "delay_sum")}
    )
    return merge_delay_totals(
        totals.union(_compute_totals(changes)).union(retractions)
    ).filter("flight_count > 0")


def incremental_smoothing_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Refresh the smoothed airline and route delays after every batch of new and corrected flights.

    The job upserts messages into its own flight table, so its totals cannot miss a change
    made by another writer.
    """
    output = Output(spark, out_dir)
    state = Output(spark, output.path("state", "smoothing"))
    upsert = replace(flight_upsert(state, data_dir), previous=_REVISABLE)
    totals = state.table("delay_totals")
    smoothed_delays = output.table("current_delay_smoothing")

    def process_batch(messages: DataFrame, tag: str) -> None:
        changes = upsert.apply(messages, tag)
        updated_totals = update_delay_totals(
            totals.read(before=tag), _read_previous_versions(upsert.table, tag), changes
        )
        smoothed_delays.replace(fit_smoothing(totals.replace(updated_totals, tag)), tag)

    smoothed_delays.replace(
        fit_smoothing(totals.replace(_compute_totals(upsert.table.read()), "start")),
        "start",
    )
    tables_to_compact = [upsert.table, upsert.quarantine]
    consume_topics(
        "smoothing",
        data_dir,
        FLIGHT_RECORD.topics,
        process_batch,
        output,
        pace,
        tables_to_compact,
    )
    return smoothed_delays.read()


def _read_previous_versions(flights: Table, tag: str) -> DataFrame:
    """Return the pre-update versions of the flights changed by write ``tag``. Inserted flights have no delay."""
    # Reading without the flight schema also exposes the previous values stored with each change.
    changes = Table(flights.spark, flights.folder).written(tag)
    if changes.columns == flights.schema.names:
        # A replayed batch may have been written without the previous values.
        return flights.matching(changes, tag)
    return changes.withColumns({name: col(f"previous_{name}") for name in _REVISABLE})


def _compute_totals(flights: DataFrame) -> DataFrame:
    return delay_totals(clean_flights(flights).filter(isnotnull("delay_min")))
