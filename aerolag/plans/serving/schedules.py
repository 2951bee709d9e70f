"""Departure schedules between city pairs, and the flights remaining on the day of a request.

Popular city pairs have many requests and many flights, so a direct many-to-many join is avoided.
Flights are first aggregated to one row per departure time, and each request then matches a single row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    lower,
    to_date,
    zeroifnull,
)

from aerolag.functions.times import DAY, clock_time
from aerolag.operators.joins import within_range_of
from aerolag.operators.keyed import first_per_key
from aerolag.operators.running import number_by_ranges
from aerolag.operators.spans import upcoming_spans
from aerolag.sources.inputs import read_input

CITY_PAIR = ["origin_city", "dest_city"]


def find_flights_between(
    flights: DataFrame, origins: Sequence[str], dests: Sequence[str], day: date
) -> DataFrame:
    """Return flights from any of ``origins`` to any of ``dests`` on a UTC day, sorted by departure time and airline."""
    day_start = lit(day).cast("timestamp")
    on_day = (col("sched_dep") >= day_start) & (
        col("sched_dep") < day_start + expr("INTERVAL 1 DAY")
    )
    on_route = col("origin").isin(*origins) & col("dest").isin(*dests)
    return flights.filter(on_day & on_route).orderBy(
        "sched_dep", "airline_name", "flight_id"
    )


def with_cities(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add origin and destination airport names and lowercase cities, dropping flights where either city is missing."""
    airport_cities = airports.filter(isnotnull("city")).select(
        "iata_code", lower("city"), "airport_name"
    )
    for endpoint in ("origin", "dest"):
        flights = flights.join(
            airport_cities.toDF(endpoint, f"{endpoint}_city", f"{endpoint}_airport"),
            endpoint,
        )
    return flights


def get_departures_for_requests(
    requests: DataFrame, flights: DataFrame, airports: DataFrame
) -> DataFrame:
    """Apply ``with_cities`` to flights around the dates of ``requests``; other dates are pruned from the scan."""
    return with_cities(
        flights.filter(within_range_of("sched_dep", requests, "asked_at", DAY)),
        airports,
    )


def lowercase_cities(requests: DataFrame) -> DataFrame:
    """Lowercase the requests' city columns to match those of the departures."""
    return requests.withColumns({name: lower(name) for name in CITY_PAIR})


def read_requests_and_departures(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored requests and their departures; see ``get_departures_for_requests``."""
    requests = read_input(spark, data_dir, "schedule_requests")
    flights = read_input(spark, data_dir, "flights")
    airports = read_input(spark, data_dir, "airports")
    return requests, get_departures_for_requests(requests, flights, airports)


def summarize_remaining_flights(
    requests: DataFrame, departures: DataFrame
) -> DataFrame:
    """Return the remaining flight count, next flight and last departure time for each request's city pair and day."""
    departure_times = first_per_key(
        departures.select(
            *CITY_PAIR, "sched_dep", "flight_id", "flight_number", "airline_name"
        ),
        [*CITY_PAIR, "sched_dep"],
        ["airline_name", "flight_id"],
        leaving=count("*"),
    )
    rest_of_day_window = Window.partitionBy(*CITY_PAIR, to_date("sched_dep")).orderBy(
        desc("sched_dep")
    )
    summary_columns = {
        "left": F.sum("leaving").over(rest_of_day_window),
        "last": F.max("sched_dep").over(rest_of_day_window),
    }
    return (
        upcoming_spans(
            departure_times.withColumns(summary_columns), CITY_PAIR, "sched_dep"
        )
        .measured()
        .join_to(lowercase_cities(requests), "asked_at", prefix="next_")
        .select(
            "request_id",
            zeroifnull("next_left").alias("flight_count"),
            "next_flight_id",
            "next_flight_number",
            "next_airline_name",
            "next_sched_dep",
            col("next_last").alias("last_sched_dep"),
        )
    )


def remaining_flights_for_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining same-day flight count and the next flight for each stored request's city pair."""
    return summarize_remaining_flights(*read_requests_and_departures(spark, data_dir))


def city_pair_schedule_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ordered daily departure board for each city pair, combining all airports in a city."""
    departures = with_cities(
        read_input(spark, data_dir, "flights"), read_input(spark, data_dir, "airports")
    )
    board = number_by_ranges(
        departures.withColumn("dep_date", to_date("sched_dep")),
        [*CITY_PAIR, "dep_date"],
        ["sched_dep", "airline_name", "flight_id"],
        "position",
    )
    return board.select(
        "flight_id",
        *CITY_PAIR,
        "dep_date",
        (col("position") + 1).cast("int").alias("board_pos"),
        clock_time("sched_dep").alias("dep_time"),
        "flight_number",
        "airline_name",
        "airline_iata",
        "origin",
        "origin_airport",
        "dest",
        "dest_airport",
    )
