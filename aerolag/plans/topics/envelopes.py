"""Republish stored flights for a consumer that needs a full backfill."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    floor,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    to_date,
    zeroifnull,
)

from aerolag.operators.chains import split_greedily
from aerolag.operators.running import aggregate_preceding_by_ranges, total
from aerolag.plans.ingest.fetch_plans import CHUNK_DAYS
from aerolag.session import run_in_parallel
from aerolag.sources.inputs import read_input
from aerolag.sources.messages import FLIGHT_RECORD
from aerolag.sources.scratch import materialize, materialize_and_count
from aerolag.sources.tables import Output
from aerolag.sources.topics import MAX_MESSAGE_BYTES, collect_json_array

# Chunk boundaries are aligned to the first day of the stored history.
CHUNK_ANCHOR_DATE = date(2024, 10, 1)

FLIGHTS_PER_MESSAGE = 1000

# A flight's weight is an upper bound on its JSON size: a fixed overhead for field names, numbers and timestamps,
# plus its text bytes times a multiplier that allows for escaping.
FLIGHT_OVERHEAD_BYTES = 1000
TEXT_SIZE_MULTIPLIER = 6

_CHUNK_KEY = ["origin", "chunk_start"]


def flight_envelopes(
    flights: DataFrame,
    flights_per_message: int = FLIGHTS_PER_MESSAGE,
    max_bytes: int = MAX_MESSAGE_BYTES,
) -> DataFrame:
    """Batch flights into JSON arrays per origin and chunk, ordered by scheduled departure.

    Each array is filled greedily with up to ``flights_per_message`` flights whose total estimated size is
    under ``max_bytes``. An array always holds at least one flight, even if it exceeds the limit.
    """
    dep_date = to_date("sched_dep")
    text_sizes = [
        zeroifnull(octet_length(field.column))
        for field in FLIGHT_RECORD.fields
        if field.type == "string"
    ]
    sized_flights = flights.withColumns(
        {
            "chunk_start": date_sub(
                dep_date, pmod(datediff(dep_date, lit(CHUNK_ANCHOR_DATE)), CHUNK_DAYS)
            ),
            "weight": FLIGHT_OVERHEAD_BYTES
            + TEXT_SIZE_MULTIPLIER * sum(size.cast("long") for size in text_sizes),
        }
    )
    running_totals = {"position": total("1"), "weight_before": total("weight")}
    ordered = aggregate_preceding_by_ranges(
        sized_flights, _CHUNK_KEY, ["sched_dep", "flight_id"], running_totals
    )

    # Split by count alone, unless a chunk has a flight so large that a full message of such flights would not fit.
    piece_no = floor(col("position") / flights_per_message)
    large_flights = sized_flights.filter(
        col("weight") * flights_per_message >= max_bytes
    )
    large_chunks, large_chunk_count = materialize_and_count(
        large_flights.select(*_CHUNK_KEY).distinct()
    )
    if large_chunk_count:
        to_split = materialize(
            ordered.join(large_chunks, _CHUNK_KEY, "left_semi").select(
                *_CHUNK_KEY, "weight", *running_totals
            )
        )
        splits = split_greedily(to_split, _CHUNK_KEY, flights_per_message, max_bytes)
        ordered = ordered.join(splits, [*_CHUNK_KEY, "position"], "left")
        piece_no = coalesce("piece_no", piece_no)
    return (
        ordered.withColumns(
            {"piece_no": piece_no.cast("int"), "record": FLIGHT_RECORD.encode()}
        )
        .groupBy(*_CHUNK_KEY, "piece_no")
        .agg(
            count("*").cast("int").alias("record_count"),
            min_by("flight_id", "position").alias("first_flight_id"),
            max_by("flight_id", "position").alias("last_flight_id"),
            collect_json_array(["position"]).alias("payload"),
        )
    )


def flight_envelope_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    flights_per_message: int = FLIGHTS_PER_MESSAGE,
    max_bytes: int = MAX_MESSAGE_BYTES,
) -> DataFrame:
    """Write all stored flights as size-limited messages, one sequence per origin and 14-day chunk.

    A flight too large for any message is written untruncated to ``rejected_envelopes`` instead.
    Returns both the published and the rejected envelopes.
    """
    output = Output(spark, out_dir)
    envelopes = materialize(
        flight_envelopes(
            read_input(spark, data_dir, "flights"), flights_per_message, max_bytes
        )
    )
    within_size_limit = octet_length("payload") < max_bytes
    published, rejected = run_in_parallel(
        spark,
        lambda: output.save("flight_envelopes", envelopes.filter(within_size_limit)),
        lambda: output.save("rejected_envelopes", envelopes.filter(~within_size_limit)),
    )
    return published.union(rejected)
