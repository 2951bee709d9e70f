"""Upserting fetched flight history directly into the flights table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import equal_null, isnotnull, isnull, lit, size, struct, when

from aerolag.functions.text import all_matching_labels
from aerolag.operators.joins import measure_and_broadcast
from aerolag.operators.keyed import last_per_key
from aerolag.plans.ingest.answers import HISTORY_FEED, parse_flight_records, read_feed
from aerolag.plans.ingest.screening import validate_flights
from aerolag.session import run_in_parallel
from aerolag.sources.inputs import FLIGHT_KEY, read_input
from aerolag.sources.messages import FLIGHT_RECORD
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output

_VALUE_COLUMNS = sorted(set(FLIGHT_RECORD.columns) - set(FLIGHT_KEY))


def classify_flight_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the stored ``flight_id``, the ``merge_action`` and the ``changed_columns`` to each incoming flight."""
    join_keys = list(FLIGHT_KEY)
    # Semi-join on the incoming keys first to avoid shuffling the large flights table.
    matched = stored.join(
        measure_and_broadcast(incoming.select(*join_keys)), join_keys, "left_semi"
    ).select(*join_keys, "flight_id", struct(*_VALUE_COLUMNS).alias("stored"))
    exists = isnotnull("stored")
    changed_columns = all_matching_labels(
        {name: exists & ~equal_null(name, f"stored.{name}") for name in _VALUE_COLUMNS}
    )
    action = (
        when(~exists, "inserted")
        .when(size("changed_columns") > 0, "updated")
        .otherwise("unchanged")
    )
    compared = incoming.join(matched, join_keys, "left").withColumn(
        "changed_columns", changed_columns
    )
    return compared.withColumn("merge_action", action).drop("stored")


def historical_backfill_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the fetched history into the stored flights, and return the merge action for each key."""
    output = Output(spark, out_dir)
    table = output.working_copy(data_dir, "flights")
    stored = table.read()
    airports = read_input(spark, data_dir, "airports")
    history = parse_flight_records(
        read_feed(spark, data_dir, HISTORY_FEED), airports
    ).drop("feed")
    validated = materialize(validate_flights(history, airports))
    incoming = last_per_key(
        validated.filter(isnull("reason")), FLIGHT_KEY, ["response_id", "record_pos"]
    )
    classified = materialize(classify_flight_changes(incoming, stored))
    upserts = classified.filter("merge_action <> 'unchanged'").withColumn(
        "last_message_id", lit(None).cast("long")
    )
    run_in_parallel(
        spark,
        lambda: table.add(upserts.select(*stored.columns)),
        lambda: output.save("rejected_history", validated.filter(isnotnull("reason"))),
    )
    return classified.select(
        *FLIGHT_KEY, "response_id", "flight_id", "merge_action", "changed_columns"
    )
