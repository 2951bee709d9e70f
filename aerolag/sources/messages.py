"""Schemas, serialization and deserialization for the JSON records published to topics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    to_json,
    when,
)

from aerolag.functions.documents import parse_flat_json_records
from aerolag.functions.text import (
    all_matching_labels,
    first_matching_label,
    parse_double,
    parse_integer,
)
from aerolag.functions.times import ISO_MICROS, ISO_MILLIS, parse_instant

LIVE_FLIGHTS_TOPIC = "flights"
HISTORICAL_FLIGHTS_TOPIC = "historical_flights"
WEATHER_TOPIC = "weather"
PREDICTIONS_TOPIC = "predictions"

# Sort key for the order in which records were published.
ARRIVAL_ORDER = ("message_id", "record_pos")

# Sentinel record_pos for a row that represents a whole message.
MESSAGE_LEVEL_POS = -1


@dataclass(frozen=True)
class Field:
    """A mapping from a JSON field to a typed column."""

    name: str
    column: str
    type: str = "string"
    required: bool = False

    def parse(self, text: Column) -> Column:
        """Parse ``text`` as the field's type, returning null if it is invalid."""
        if self.type == "timestamp":
            return parse_instant(text)
        if self.type == "double":
            return parse_double(text)
        return parse_integer(text) if self.type == "int" else text


@dataclass(frozen=True)
class RecordFormat:
    """The record schema for one or more topics."""

    topics: tuple[str, ...]
    fields: tuple[Field, ...]
    time_format: str = ISO_MILLIS

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    def on(self, topic: str) -> RecordFormat:
        """Return a copy of this format restricted to ``topic``."""
        return replace(self, topics=(topic,))

    def only(self, columns: Sequence[str]) -> RecordFormat:
        """Return a copy of this format pruned to ``columns``, which is cheaper to parse."""
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.column in columns),
        )

    def missing_fields(self) -> Column:
        """Return the names of the required fields that are missing or invalid in a decoded record."""
        return all_matching_labels(
            {
                field.name: isnull(field.column)
                for field in self.fields
                if field.required
            }
        )

    def encode(self) -> Column:
        """Serialize a row as a JSON object."""
        record = struct(*[col(field.column).alias(field.name) for field in self.fields])
        options = {
            "timestampFormat": self.time_format,
            "timeZone": "UTC",
            "ignoreNullFields": "false",
        }
        return to_json(record, options)


# Wire formats: field names match those used by producers and consumers.
FLIGHT_RECORD = RecordFormat(
    (LIVE_FLIGHTS_TOPIC, HISTORICAL_FLIGHTS_TOPIC),
    (
        Field("flightID", "flight_number", required=True),
        Field("airlineName", "airline_name", required=True),
        Field("airlineIcaoCode", "airline_icao", required=True),
        Field("airlineIataCode", "airline_iata", required=True),
        Field("scheduledDepartureTime", "sched_dep", "timestamp", required=True),
        Field("actualDepartureTime", "actual_dep", "timestamp"),
        Field("scheduledArrivalTime", "sched_arr", "timestamp"),
        Field("actualArrivalTime", "actual_arr", "timestamp"),
        Field("originAirportIata", "origin", required=True),
        Field("destinationAirportIata", "dest", required=True),
        Field("delay", "delay_min", "int"),
        Field("status", "flight_status"),
    ),
)

WEATHER_RECORD = RecordFormat(
    (WEATHER_TOPIC,),
    (
        Field("location", "resolved_address", required=True),
        Field("icao_code", "icao_code", required=True),
        Field("iata_code", "iata_code", required=True),
        Field("datetime", "observed_at", "timestamp", required=True),
        Field("visibility", "visibility", "double"),
        Field("precipitation", "precipitation", "double"),
        Field("precipitation_probability", "precipitation_probability", "double"),
        Field("wind_speed", "wind_speed", "double"),
        Field("wind_direction", "wind_direction", "int"),
        Field("temperature", "temperature", "double"),
        Field("humidity", "humidity", "double"),
        Field("pressure", "pressure", "double"),
        Field("cloud_cover", "cloud_cover", "double"),
    ),
)

PREDICTION_RECORD = RecordFormat(
    (PREDICTIONS_TOPIC,),
    (
        Field("unique_key", "unique_key", required=True),
        Field("stage", "stage", "int", required=True),
        Field("prediction", "prediction", "int", required=True),
        Field("timestamp", "predicted_at", "timestamp", required=True),
    ),
    time_format=ISO_MICROS,
)

RECORD_FORMATS = (FLIGHT_RECORD, WEATHER_RECORD, PREDICTION_RECORD)


def parse_records(messages: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Parse the messages on the format's topics into one typed row per record.

    A message without records yields one row with ``record_pos`` -1 and ``problem`` set to "unreadable"
    or "empty". ``as_sent`` holds the raw input used by ``source_text``.
    """
    metadata_columns = ["message_id", "topic", "published_at"]
    records = parse_flat_json_records(
        col("payload"), [field.name for field in record_format.fields]
    )
    error_reason = first_matching_label(
        {"unreadable": isnull("records"), "empty": size("records") == 0}
    )
    exploded = (
        messages.filter(col("topic").isin(*record_format.topics))
        .withColumn("records", records)
        .withColumns(
            {
                "problem": error_reason,
                "text": when(error_reason.isNotNull(), col("payload")),
            }
        )
        .select(
            *metadata_columns,
            "problem",
            "text",
            posexplode_outer("records").alias("position", "record"),
        )
    )
    return exploded.select(
        "message_id",
        coalesce("position", lit(MESSAGE_LEVEL_POS)).alias("record_pos"),
        "topic",
        "published_at",
        *[
            field.parse(col(f"record.{field.name}")).alias(field.column)
            for field in record_format.fields
        ],
        "problem",
        struct("text", "record").alias("as_sent"),
    )


def source_text() -> Column:
    """Return a ``parse_records`` row's raw fields as JSON, or the payload if its message has no records."""
    return coalesce("as_sent.text", to_json("as_sent.record"))


def decode(messages: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Return one typed row per record on the format's topics. Messages are not deduplicated."""
    return (
        parse_records(messages, record_format)
        .filter(col("record_pos") != MESSAGE_LEVEL_POS)
        .drop("problem", "as_sent")
    )
