"""Score flights as their messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, isnull

from aerolag.plans.flights.cleaning import clean_flights, is_domestic
from aerolag.plans.scoring.cascade import (
    OUTCOME_COLUMNS,
    RULE_CASCADE,
    Cascade,
    publish_outcomes,
)
from aerolag.plans.scoring.live import SCHEDULE_RECORD
from aerolag.plans.weather.store import FeatureStore
from aerolag.sources.arrivals import IncrementalFileReader
from aerolag.sources.messages import ARRIVAL_ORDER, decode
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output
from aerolag.streaming.runner import CATCH_UP, StreamOptions, consume_topics

_OUTCOMES_SCHEMA = """
    message_id bigint, record_pos int, flight_number string, sched_dep timestamp, origin string, dest string,
    unique_key string, stage int, prediction int, failed_stage int, error_reason string,
    origin_observed_at timestamp"""


def stream_cascade_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: StreamOptions = CATCH_UP,
    cascade: Cascade = RULE_CASCADE,
) -> DataFrame:
    """Score every live flight record against the stored weather, publishing each prediction exactly once.

    Each batch ingests any new weather files and reads features only for the dates it covers.
    """
    output = Output(spark, out_dir)
    weather_reader = IncrementalFileReader(
        output, "scoring_weather", data_dir, "weather_hours"
    )
    store = FeatureStore(output, "scoring_weather")
    outcomes = output.table("stream_outcomes", _OUTCOMES_SCHEMA)

    def process_batch(messages: DataFrame, tag: str) -> None:
        if (new_weather := weather_reader.rows(tag)) is not None:
            store.update(
                new_weather.filter(is_domestic("iata_code")), ["weather_id"], tag
            )
        flights = materialize(clean_flights(decode(messages, SCHEDULE_RECORD)))
        scored = cascade.apply(store.attach_to(flights, cascade.weather_features))
        saved_outcomes = outcomes.add(
            scored.select(*OUTCOME_COLUMNS, "origin_observed_at"), tag
        )
        publish_outcomes(saved_outcomes, output, current_timestamp(), tag)

    tables_to_compact = [outcomes, weather_reader.ledger, *store.tables]
    consume_topics(
        "cascade_scoring",
        data_dir,
        SCHEDULE_RECORD.topics,
        process_batch,
        output,
        pace,
        tables_to_compact,
    )
    published = outcomes.read().filter(isnull("error_reason"))
    return published.select(
        *ARRIVAL_ORDER, "unique_key", "origin_observed_at", "stage", "prediction"
    )
