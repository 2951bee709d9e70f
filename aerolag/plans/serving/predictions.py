"""Look up a traveller's flight and its latest prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    to_date,
    when,
)

from aerolag.functions.flights import prediction_key
from aerolag.functions.times import clock_time
from aerolag.operators.joins import lookup, measure_and_broadcast
from aerolag.operators.keyed import first_per_key, last_per_key
from aerolag.plans.serving.schedules import (
    CITY_PAIR,
    lowercase_cities,
    read_requests_and_departures,
)
from aerolag.sources.inputs import read_input
from aerolag.sources.scratch import materialize

# User-facing messages. The spelling intentionally matches the chat service's existing text.
ON_TIME_TEXT = "Expect the flight to depart ON TIME!"
SHORT_DELAY_TEXT = "Flight departure will be *DELAYED* by less than 30 minutes"
SEVERE_DELAY_TEXT = "Expect atleast 30 minutes *DELAY* in flight departure"


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction and its ``message`` per case-insensitive key, breaking ties by highest severity."""
    order_columns = ["predicted_at", "stage", "prediction"]
    keyed_predictions = predictions.select(
        lower("unique_key").alias("key_lower"), *order_columns
    )
    message = (
        when(col("stage") != 2, ON_TIME_TEXT)
        .when(col("prediction") == 0, SHORT_DELAY_TEXT)
        .otherwise(SEVERE_DELAY_TEXT)
    )
    latest_predictions = last_per_key(
        keyed_predictions, ["key_lower"], order_columns, version_count=count("*")
    )
    return latest_predictions.select(
        "key_lower", "version_count", *order_columns, message.alias("message")
    )


def lookup_request_predictions(
    requests: DataFrame, departures: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the matching flight and its latest prediction for each ``request_id``.

    ``outcome`` is "no_flight" (including flights that have already departed), "no_prediction" or "ok".
    """
    join_keys = [*CITY_PAIR, "airline_name", "sched_dep"]
    detail_columns = [
        "flight_id",
        "flight_number",
        "origin",
        "origin_airport",
        "dest",
        "dest_airport",
    ]
    flights = first_per_key(
        departures.select(*join_keys, *detail_columns, "airline_iata"),
        join_keys,
        ["flight_id"],
    )
    requested_dep = concat(
        to_date("asked_at").cast("string"), lit(" "), "dep_time"
    ).try_cast("timestamp")
    normalized_requests = lowercase_cities(requests).withColumn(
        "sched_dep",
        when(
            (clock_time(requested_dep) == col("dep_time"))
            & (requested_dep > col("asked_at")),
            requested_dep,
        ),
    )
    request_flights = materialize(
        lookup(normalized_requests.select("request_id", *join_keys), flights, join_keys)
        .withColumn("unique_key", prediction_key())
        .withColumn("key_lower", lower("unique_key"))
    )
    # Few stored predictions are requested, so filter with a semi join before the shuffle.
    requested_keys = measure_and_broadcast(
        request_flights.select("key_lower").dropna().distinct()
    )
    requested_predictions = predictions.join(
        requested_keys, lower("unique_key") == col("key_lower"), "left_semi"
    )
    outcome = (
        when(isnull("flight_id"), "no_flight")
        .when(isnull("message"), "no_prediction")
        .otherwise("ok")
    )
    return lookup(
        request_flights, get_latest_predictions(requested_predictions), ["key_lower"]
    ).select(
        "request_id",
        outcome.alias("outcome"),
        *detail_columns,
        when(isnotnull("flight_id"), col("sched_dep")).alias("sched_dep"),
        "unique_key",
        "stage",
        "prediction",
        "message",
    )


def latest_prediction_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored prediction for each flight key, with its user-facing message."""
    return get_latest_predictions(read_input(spark, data_dir, "past_predictions"))


def flight_prediction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight details and latest prediction for each stored request."""
    requests, departures = read_requests_and_departures(spark, data_dir)
    return lookup_request_predictions(
        requests, departures, read_input(spark, data_dir, "past_predictions")
    ).select(
        "request_id",
        "outcome",
        "flight_id",
        "flight_number",
        "sched_dep",
        "origin_airport",
        "dest_airport",
        "unique_key",
        "stage",
        "prediction",
        "message",
    )
