"""Build scoring input directly from the flight and weather topics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, to_date, unix_micros
from pyspark.sql.types import StructType

from aerolag.operators.joins import measured
from aerolag.operators.keyed import last_per_key
from aerolag.plans.flights.cleaning import clean_flights, cleaning_rules, is_domestic
from aerolag.plans.weather.matching import (
    ENDPOINT_TIME_COLUMNS,
    MATCH_TOLERANCE,
    attach_weather,
    domestic_weather,
    matched_weather_exprs,
)
from aerolag.plans.weather.series import (
    READING_KEY,
    WEATHER_FEATURES,
    deduplicate_readings,
)
from aerolag.plans.weather.store import FeatureStore
from aerolag.session import run_in_parallel
from aerolag.sources.inputs import (
    DAY_PARTITION_EXPRS,
    FLIGHT_KEY,
    read_input_repartitioned,
)
from aerolag.sources.messages import (
    ARRIVAL_ORDER,
    FLIGHT_RECORD,
    LIVE_FLIGHTS_TOPIC,
    WEATHER_RECORD,
    decode,
)
from aerolag.sources.scratch import materialize
from aerolag.sources.tables import Output, collect_days_within, collect_distinct_days

# Exclude delay, status and actual times to prevent target leakage.
SCHEDULE_RECORD = FLIGHT_RECORD.on(LIVE_FLIGHTS_TOPIC).only(
    [*FLIGHT_KEY, "airline_name", "airline_iata", "sched_arr"]
)

# Topics consumed by a scoring run.
LIVE_TOPICS = (*SCHEDULE_RECORD.topics, *WEATHER_RECORD.topics)

_FLIGHTS_SCHEMA = """
    message_id bigint, record_pos int, flight_number string, sched_dep timestamp, origin string, dest string,
    airline_name string, airline_iata string, sched_arr timestamp"""


def parse_valid_weather(messages: DataFrame) -> DataFrame:
    """Decode weather records, dropping those with a null airport code or observation time."""
    return decode(messages, WEATHER_RECORD).dropna(subset=["icao_code", *READING_KEY])


class LiveBatch:
    """Flights and weather decoded from a batch of messages. Duplicates resolve to the latest record per key."""

    def __init__(self, messages: DataFrame) -> None:
        self._flights = decode(messages, SCHEDULE_RECORD).dropna(subset=FLIGHT_KEY)
        self.weather = parse_valid_weather(messages)

    @cached_property
    def is_empty(self) -> bool:
        """Whether either topic has no records."""
        return any(
            run_in_parallel(
                self.weather.sparkSession, self._flights.isEmpty, self.weather.isEmpty
            )
        )

    def latest_flights(self) -> DataFrame:
        """Return the latest record for each flight, before cleaning."""
        return last_per_key(
            self._flights.drop("topic", "published_at"), FLIGHT_KEY, ARRIVAL_ORDER
        )

    def with_weather(
        self, flights: DataFrame, features: Sequence[str] = WEATHER_FEATURES
    ) -> DataFrame:
        """Join this batch's weather ``features`` to cleaned flights at the origin and destination."""
        return attach_weather(
            flights,
            domestic_weather(
                deduplicate_readings(self.weather, ARRIVAL_ORDER), features
            ).measured(),
        )

    def flights_with_weather(
        self, features: Sequence[str] = WEATHER_FEATURES
    ) -> DataFrame:
        """Return cleaned flights with origin and destination ``features``, or no rows if either topic is empty."""
        enriched_flights = self.with_weather(
            clean_flights(self.latest_flights()), features
        )
        return enriched_flights.limit(0) if self.is_empty else enriched_flights


class LiveState:
    """Incremental state of domestic flights and weather, partitioned by day, so each message is decoded only once."""

    def __init__(self, output: Output, name: str) -> None:
        self._weather = FeatureStore(output, f"{name}_weather")
        self._flights = output.table(
            f"state/{name}_flights",
            _FLIGHTS_SCHEMA,
            FLIGHT_KEY,
            DAY_PARTITION_EXPRS["flights"],
        )
        # Maps each departure-day partition to its flights' departure and arrival dates; an arrival can have any date.
        self._ends = output.table(
            f"state/{name}_ends", "dep_day date, end_day date", ["dep_day", "end_day"]
        )
        self._position = output.table(f"state/{name}_position", "message_id bigint")

    def advance(
        self, messages: DataFrame, features: Sequence[str], tag: str
    ) -> DataFrame:
        """Ingest the ``messages`` after the stored offset and return the affected flights, as ``LiveBatch`` would.

        A flight is affected if the new messages update its record or its weather. Nothing is ingested until
        both topics have records. Repeating a call with the same ``tag`` returns the same flights.
        """
        for table in (self._flights, self._ends, *self._weather.tables):
            table.compact()
        start_offset = (
            self._position.read(before=tag).agg(F.max("message_id")).first()[0]
        )
        if start_offset is None and (initial_batch := LiveBatch(messages)).is_empty:
            return initial_batch.flights_with_weather(features)
        end_offset = self._position.replace(
            messages.agg(F.max("message_id").alias("message_id")), tag
        ).first()[0]
        new_messages = (
            messages
            if start_offset is None
            else messages.filter(col("message_id") > start_offset)
        )
        batch = LiveBatch(new_messages.filter(col("message_id") <= end_offset))
        updated_flights, updated_weather = run_in_parallel(
            messages.sparkSession,
            lambda: self._store_flights(batch.latest_flights(), tag),
            lambda: self._weather.update(
                batch.weather.filter(is_domestic("iata_code")), ARRIVAL_ORDER, tag
            ),
        )
        stale_flights = self._flights_near(updated_weather, tag).join(
            updated_flights, list(FLIGHT_KEY), "left_anti"
        )
        return self._weather.attach_to(
            materialize(clean_flights(updated_flights.unionByName(stale_flights))),
            features,
        )

    def _store_flights(self, flights: DataFrame, tag: str) -> DataFrame:
        """Upsert domestic flights uncleaned, since an update can make a previously valid flight fail a cleaning rule."""
        domestic_flights = flights.filter(cleaning_rules()["domestic"])
        stored_flights = self._flights.add(
            domestic_flights.select(*StructType.fromDDL(_FLIGHTS_SCHEMA).names), tag
        )
        endpoint_day = explode(array(*map(to_date, ENDPOINT_TIME_COLUMNS.values())))
        day_index = stored_flights.select(
            expr(DAY_PARTITION_EXPRS["flights"]).alias("dep_day"),
            endpoint_day.alias("end_day"),
        )
        self._ends.add(day_index.dropna().distinct(), tag)
        return stored_flights

    def _flights_near(self, updated_weather: DataFrame, tag: str) -> DataFrame:
        """Return previously stored flights whose nearest origin or destination reading may be in ``updated_weather``."""
        in_range = (
            col("end_day")
            .cast("string")
            .isin(*collect_days_within(updated_weather, "observed_at", MATCH_TOLERANCE))
        )
        flights = self._flights.read(
            tag,
            collect_distinct_days(
                self._ends.read(tag).filter(in_range), col("dep_day")
            ),
        )
        earliest_updates = measured(
            updated_weather.groupBy("iata_code").agg(
                F.min("observed_at").alias("since")
            )
        )
        columns = flights.columns
        is_affected = lit(False)
        for endpoint, time_column in ENDPOINT_TIME_COLUMNS.items():
            flights = flights.join(
                earliest_updates.toDF(endpoint, f"{endpoint}_since"), endpoint, "left"
            )
            is_affected |= (
                unix_micros(time_column)
                >= unix_micros(f"{endpoint}_since") - MATCH_TOLERANCE
            )
        return flights.filter(is_affected).select(*columns)


def live_flight_weather_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each live flight, cleaned, with origin and destination weather from the topic."""
    flights = LiveBatch(
        read_input_repartitioned(spark, data_dir, "topic_messages")
    ).flights_with_weather()
    return flights.selectExpr(
        *FLIGHT_KEY,
        "unique_key",
        "airline_name",
        "route",
        "sched_arr",
        *matched_weather_exprs(),
    )
