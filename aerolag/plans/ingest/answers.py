"""Flattening nested provider responses and publishing them, one message per response."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    nullifzero,
    posexplode,
    replace,
    upper,
    zeroifnull,
)

from aerolag.functions.text import empty_to_null, first_matching_label
from aerolag.functions.times import parse_instant
from aerolag.sources.inputs import read_input
from aerolag.sources.messages import (
    FLIGHT_RECORD,
    HISTORICAL_FLIGHTS_TOPIC,
    LIVE_FLIGHTS_TOPIC,
    WEATHER_RECORD,
    WEATHER_TOPIC,
    RecordFormat,
)
from aerolag.sources.tables import Output
from aerolag.sources.topics import MAX_MESSAGE_BYTES, TopicLog, pack_records

log = logging.getLogger(__name__)

DAILY_FEED = "daily"
HISTORY_FEED = "history"
FEED_TOPICS = {DAILY_FEED: LIVE_FLIGHTS_TOPIC, HISTORY_FEED: HISTORICAL_FLIGHTS_TOPIC}

# Target records per task when packing messages. A task holds several copies of their JSON, about 50 MB each.
RECORDS_PER_TASK = 150_000


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the flight provider's raw responses for ``feed``."""
    return read_input(spark, data_dir, "flight_responses").filter(col("feed") == feed)


def parse_flight_records(responses: DataFrame, airports: DataFrame) -> DataFrame:
    """Flatten responses to one row per flight with a known destination airport, retaining ``feed``.

    A scheduled departure is required in the daily feed but optional in the history feed. The provider
    reports unknown delays as 0, so 0 is converted to null.
    """

    def parse_timestamp(field_path: str) -> Column:
        return parse_instant(replace(col(field_path), lit("t"), lit("T")))

    entries = responses.select(
        "feed", "response_id", posexplode("flight_list").alias("record_pos", "entry")
    )
    flattened = entries.filter(
        (col("feed") != DAILY_FEED) | isnotnull("entry.departure.scheduled_time")
    ).select(
        "feed",
        "response_id",
        "record_pos",
        upper("entry.flight.iata_number").alias("flight_number"),
        upper("entry.airline.airline_name").alias("airline_name"),
        upper("entry.airline.icao_code").alias("airline_icao"),
        upper("entry.airline.iata_code").alias("airline_iata"),
        parse_timestamp("entry.departure.scheduled_time").alias("sched_dep"),
        parse_timestamp("entry.departure.actual_time").alias("actual_dep"),
        parse_timestamp("entry.arrival.scheduled_time").alias("sched_arr"),
        parse_timestamp("entry.arrival.actual_time").alias("actual_arr"),
        upper("entry.departure.iata_code").alias("origin"),
        upper("entry.arrival.iata_code").alias("dest"),
        nullifzero("entry.departure.delay_min").alias("delay_min"),
        empty_to_null("entry.flight_status").alias("flight_status"),
    )
    return flattened.join(airports, col("dest") == col("iata_code"), "left_semi")


def weather_records(responses: DataFrame) -> DataFrame:
    """Flatten responses to one row per hour; rows with an invalid timestamp are kept with a null ``observed_at``."""
    location_columns = ["resolved_address", "icao_code", "iata_code"]
    days = responses.select(
        "response_id", *location_columns, posexplode("day_list").alias("day_pos", "day")
    )
    hours = days.select(
        "response_id",
        *location_columns,
        "day_pos",
        "day.day_text",
        posexplode("day.hour_list").alias("hour_pos", "hour"),
    )
    return hours.select(
        "response_id",
        "day_pos",
        "hour_pos",
        *location_columns,
        parse_instant(concat("day_text", lit("T"), "hour.time_text")).alias(
            "observed_at"
        ),
        "hour.visibility",
        col("hour.precip").alias("precipitation"),
        col("hour.precipprob").alias("precipitation_probability"),
        col("hour.windspeed").alias("wind_speed"),
        F.round("hour.winddir").try_cast("int").alias("wind_direction"),
        "hour.temperature",
        "hour.humidity",
        "hour.pressure",
        col("hour.cloudcover").alias("cloud_cover"),
    )


def flight_messages(
    responses: DataFrame,
    airports: DataFrame,
    topics: TopicLog,
    max_bytes: int = MAX_MESSAGE_BYTES,
) -> DataFrame:
    """Build ordered messages for flight responses not yet published to their feed's topic."""
    topic = first_matching_label(
        {name: col("feed") == feed for feed, name in FEED_TOPICS.items()}
    )
    unpublished = _filter_unpublished(
        responses.filter(topic.isNotNull()), topics, FLIGHT_RECORD
    )
    records = _partition_by_response_range(
        parse_flight_records(unpublished, airports),
        unpublished.select(array_size("flight_list.flight_status")),
    )
    return _build_messages(records, topic, FLIGHT_RECORD, ["record_pos"], max_bytes)


def build_weather_messages(
    responses: DataFrame, topics: TopicLog, max_bytes: int = MAX_MESSAGE_BYTES
) -> DataFrame:
    """Build ordered messages for weather responses not yet published to their topic."""
    unpublished = _filter_unpublished(responses, topics, WEATHER_RECORD)
    days = unpublished.select(explode("day_list.hour_list").alias("hours"))
    records = _partition_by_response_range(
        weather_records(unpublished), days.select(array_size("hours"))
    )
    return _build_messages(
        records, lit(WEATHER_TOPIC), WEATHER_RECORD, ["day_pos", "hour_pos"], max_bytes
    )


def daily_flight_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the daily timetables to the live flight topic, and return their flattened records."""
    return _ingest_flights(spark, data_dir, Output(spark, out_dir), DAILY_FEED)


def historical_flight_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the fetched flight history to the historical topic, and return its flattened records."""
    return _ingest_flights(spark, data_dir, Output(spark, out_dir), HISTORY_FEED)


def weather_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the fetched weather to the weather topic, and return its hourly records."""
    responses = read_input(spark, data_dir, "weather_responses")
    topics = TopicLog(Output(spark, out_dir))
    topics.publish(build_weather_messages(responses, topics))
    return weather_records(responses)


def _ingest_flights(
    spark: SparkSession, data_dir: str, output: Output, feed: str
) -> DataFrame:
    responses = read_feed(spark, data_dir, feed)
    airports = read_input(spark, data_dir, "airports")
    topics = TopicLog(output)
    topics.publish(flight_messages(responses, airports, topics))

    messages = topics.read().filter(col("topic") == FEED_TOPICS[feed])
    published_count = messages.join(
        responses, col("source_id") == col("response_id"), "left_semi"
    ).agg(F.sum("record_count"))
    counts = responses.agg(
        count("*").alias("answers"),
        zeroifnull(F.sum(array_size("flight_list.flight_status"))).alias("fetched"),
    )
    report = output.save(
        f"{feed}_ingest_report",
        counts.withColumn("kept", zeroifnull(published_count.scalar())),
    )
    log.info("Ingested the %s feed: %s", feed, report.first().asDict())
    return parse_flight_records(responses, airports).drop("feed")


def _filter_unpublished(
    responses: DataFrame, topics: TopicLog, record: RecordFormat
) -> DataFrame:
    published = topics.read().filter(col("topic").isin(*record.topics))
    return responses.join(
        published, col("response_id") == col("source_id"), "left_anti"
    )


def _partition_by_response_range(
    records: DataFrame, array_sizes: DataFrame
) -> DataFrame:
    """Range-partition by ``response_id``, so that packing and sorting avoid shuffling the much larger JSON.

    Ranges are balanced by record count, even when response sizes are skewed. The partition count is derived
    from the responses' array sizes, since the compressed size Spark would use is a poor estimate of the JSON size.
    """
    record_count = array_sizes.toDF("length").agg(F.sum("length")).first()[0] or 0
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    return records.repartitionByRange(
        max(math.ceil(record_count / RECORDS_PER_TASK), parallelism, 2), "response_id"
    )


def _build_messages(
    records: DataFrame,
    topic: Column,
    record: RecordFormat,
    order_by: Sequence[str],
    max_bytes: int,
) -> DataFrame:
    encoded = records.select(
        col("response_id").alias("source_id"),
        topic.alias("topic"),
        *order_by,
        record.encode().alias("record"),
    )
    return pack_records(encoded, ["source_id", "topic"], order_by, max_bytes).orderBy(
        "source_id", "part_no"
    )
