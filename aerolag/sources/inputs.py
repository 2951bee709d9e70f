"""Schemas, keys, and batch and streaming readers for the service's input tables.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolag.session import configure
from aerolag.sources.files import SharedPath, join

SCHEMAS = {
    "airports": """
        airport_id bigint, airport_name string, country_code string, city string,
        icao_code string, iata_code string, latitude_deg double, longitude_deg double""",
    "airport_directory": """
        entry_id bigint, name_airport string, code_iata_airport string, code_icao_airport string,
        latitude_airport double, longitude_airport double, code_iso2_country string""",
    "airport_uploads": """
        upload_id bigint, uploaded_at timestamp, upload_kind string, file_name string, file_text string""",
    "flight_responses": """
        response_id bigint, fetched_at timestamp, feed string, airport_iata string,
        flight_list array<struct<
            flight: struct<iata_number: string>,
            airline: struct<airline_name: string, icao_code: string, iata_code: string>,
            departure: struct<iata_code: string, scheduled_time: string, actual_time: string, delay_min: int>,
            arrival: struct<iata_code: string, scheduled_time: string, actual_time: string>,
            flight_status: string>>""",
    "weather_responses": """
        response_id bigint, fetched_at timestamp, icao_code string, iata_code string, resolved_address string,
        day_list array<struct<
            day_text: string,
            hour_list: array<struct<
                time_text: string, visibility: double, precip: double, precipprob: double, windspeed: double,
                winddir: double, temperature: double, humidity: double, pressure: double,
                cloudcover: double>>>>""",
    "tracked_flights": """
        record_id bigint, fetched_at timestamp, flight_number string, reg string, operating_as string,
        painted_as string, datetime_takeoff string, datetime_landed string, orig_iata string,
        orig_icao string, dest_iata string, dest_icao string, first_seen string, last_seen string,
        flight_ended boolean""",
    "topic_messages": "message_id bigint, published_at timestamp, topic string, payload string",
    "flights": """
        flight_id bigint, flight_number string, airline_name string, airline_icao string, airline_iata string,
        sched_dep timestamp, actual_dep timestamp, sched_arr timestamp, actual_arr timestamp,
        origin string, dest string, delay_min int, flight_status string""",
    "weather_hours": """
        weather_id bigint, resolved_address string, icao_code string, iata_code string, observed_at timestamp,
        visibility double, precipitation double, precipitation_probability double, wind_speed double,
        wind_direction int, temperature double, humidity double, pressure double, cloud_cover double""",
    "past_predictions": """
        prediction_id bigint, unique_key string, predicted_at timestamp, stage int, prediction int""",
    "schedule_requests": """
        request_id bigint, asked_at timestamp, origin_city string, dest_city string, airline_name string,
        dep_time string, page_no int""",
    "chat_events": """
        delivery_id bigint, received_at timestamp, chat_message_id string, sender string,
        message_type string, body_text string, button_id string""",
}

FLIGHT_KEY = ("flight_number", "sched_dep", "origin", "dest")
WEATHER_KEY = ("resolved_address", "icao_code", "iata_code", "observed_at")
PREDICTION_KEY = ("unique_key", "stage", "prediction")

# Upsert keys of the tables that jobs update.
TABLE_KEYS = {
    "airports": ("airport_id",),
    "flights": FLIGHT_KEY,
    "weather_hours": WEATHER_KEY,
    "past_predictions": PREDICTION_KEY,
}

# Tables loaded from topics derive their day partition from the row key. A prediction's key embeds its departure time.
DAY_PARTITION_EXPRS = {
    "flights": "to_date(sched_dep)",
    "weather_hours": "to_date(observed_at)",
    "past_predictions": "try_cast(regexp_extract(unique_key, '_([0-9]{4}-[0-9]{2}-[0-9]{2})[Tt]') AS date)",
}

# These tables may contain duplicate rows; in all others, the first column is unique.
TABLES_WITH_DUPLICATES = ("tracked_flights", "topic_messages", "chat_events")

_BYTES_PER_CORE = 16 * 1024 * 1024


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return join(data_dir, f"{table_name}.parquet")


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a snapshot of an input table. Files that arrive later are not included."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(input_path(data_dir, table_name))
    )


def read_input_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like ``read_input``, but repartition a single small file across all cores for expensive per-row work."""
    df = read_input(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    path = SharedPath(spark, input_path(data_dir, table_name))
    if not path.is_file() or path.size() >= num_cores * _BYTES_PER_CORE:
        return df
    # Hash partitioning on a unique id is cheaper than round-robin, but would put duplicates in the same partition.
    return (
        df.repartition(num_cores)
        if table_name in TABLES_WITH_DUPLICATES
        else df.repartition(num_cores, df.columns[0])
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    reader = configure(spark).readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = input_path(data_dir, table_name)
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or a glob pattern, so pass a single file as a glob.
        path = input_path(data_dir, f"{{{table_name}}}")
    return reader.parquet(path)
