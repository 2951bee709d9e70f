"""Airport lookups and city menus for traveller requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count,
    floor,
    lit,
    lower,
    row_number,
    upper,
    when,
)

from aerolag.functions.buttons import PAGE_SIZE, button_id, button_title, next_button_id
from aerolag.sources.inputs import read_input

# The country whose cities the chat service offers.
HOME_COUNTRY = "NG"

# Cities at the top of the menu, most popular first. All other cities get the default rank.
POPULAR_CITIES = (
    "Lagos",
    "Abuja",
    "Port Harcourt",
    "Kano",
    "Enugu",
    "Owerri",
    "Benin",
    "Uyo",
    "Asaba",
    "Ibadan",
    "Yola",
    "Calabar",
    "Kaduna",
)
DEFAULT_POPULARITY_RANK = 100


def filter_airports_by_code(airports: DataFrame, *iata_codes: str) -> DataFrame:
    """Return the airports that exactly match the given IATA codes."""
    return airports.filter(col("iata_code").isin(*iata_codes))


def filter_airports_by_country(
    airports: DataFrame, country_code: str = HOME_COUNTRY
) -> DataFrame:
    """Return a country's airports, sorted by city."""
    return airports.filter(col("country_code") == country_code).orderBy(
        asc_nulls_last("city"), "airport_id"
    )


def rank_cities(airports: DataFrame) -> DataFrame:
    """Return each country's cities with ``popularity``, ``menu_pos``, ``page_no`` and the country's ``city_count``.

    The airport table has only a few thousand rows at any scale, so a window partitioned by country is sufficient.
    """
    rank = array_position(lit([city.lower() for city in POPULAR_CITIES]), lower("city"))
    country_window = Window.partitionBy("country_code")
    return (
        airports.filter(col("city") != "")
        .select(
            "country_code",
            "city",
            when(rank > 0, rank)
            .otherwise(DEFAULT_POPULARITY_RANK)
            .cast("int")
            .alias("popularity"),
        )
        .distinct()
        .withColumn(
            "menu_pos",
            row_number().over(
                country_window.orderBy("popularity", lower("city"), "city")
            )
            - 1,
        )
        .withColumn("page_no", floor(col("menu_pos") / PAGE_SIZE).cast("int"))
        .withColumn("city_count", count("*").over(country_window))
    )


def ranked_city_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each country's paginated menu of origin cities, with popular cities first."""
    return rank_cities(read_input(spark, data_dir, "airports")).select(
        "country_code",
        "city",
        "popularity",
        "menu_pos",
        "page_no",
        button_id("origin", col("city")).alias("button_id"),
        button_title(col("city")).alias("title"),
        next_button_id("origin", col("page_no"), col("city_count")).alias(
            "next_button_id"
        ),
    )


def city_airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports serving each request's origin and destination cities, matched case-insensitively."""
    endpoints = read_input(spark, data_dir, "schedule_requests").selectExpr(
        "request_id",
        "stack(2, 'origin', origin_city, 'dest', dest_city) AS (trip_end, asked_city)",
    )
    iata_code = upper("iata_code").alias("iata_code")
    return endpoints.join(
        read_input(spark, data_dir, "airports"), lower("asked_city") == lower("city")
    ).select(
        "request_id",
        "trip_end",
        "airport_id",
        iata_code,
        "airport_name",
        "city",
        "country_code",
    )
