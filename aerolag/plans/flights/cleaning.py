"""Filtering flights to those the models cover, and deriving features from their schedule."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, expr, isnotnull, isnull

from aerolag.functions.flights import prediction_key, route, time_block
from aerolag.sources.inputs import read_input

# IATA codes of the Nigerian airports between which delays are predicted.
DOMESTIC_AIRPORTS = tuple(
    "ABB ABV AKR BCU BNI CBQ DKA ENU GMO IBA ILR JOS KAD KAN LOS MDI MIU MXJ PHC PHG QOW QRW QUO SKO YOL ZAR".split()
)

# Airline names under which unscheduled private flights are listed.
PRIVATE_OPERATORS = ("PRIVATE OWNER", "ANAP JETS")


def is_domestic(iata_column: str) -> Column:
    """Return whether ``iata_column`` holds a domestic airport code."""
    return expr(f"{iata_column} IN {DOMESTIC_AIRPORTS}")


def cleaning_rules() -> dict[str, Column]:
    """Return the named predicates a flight must satisfy, in the order they are applied."""
    return {
        "airline": isnull("airline_name")
        | ~col("airline_name").isin(*PRIVATE_OPERATORS),
        "domestic": is_domestic("origin") & is_domestic("dest"),
        "same_airport": col("origin") != col("dest"),
        "departure": isnotnull("sched_dep"),
    }


def clean_flights(flights: DataFrame) -> DataFrame:
    """Filter to flights that pass every rule, and add calendar features, ``route`` and ``unique_key``."""
    hour = F.hour("sched_dep")
    return flights.filter(reduce(and_, cleaning_rules().values())).withColumns(
        {
            "dep_dow": date_format("sched_dep", "EEEE"),
            "dep_month": date_format("sched_dep", "MMMM"),
            "dep_hour": hour,
            "time_block": time_block(hour),
            "route": route(),
            "unique_key": prediction_key(),
        }
    )


def read_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored flights and apply ``clean_flights``."""
    return clean_flights(read_input(spark, data_dir, "flights"))


def flight_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled domestic flights with their calendar features, route and prediction key."""
    return read_clean_flights(spark, data_dir).select(
        "flight_id",
        "flight_number",
        "airline_name",
        "airline_iata",
        "origin",
        "dest",
        "sched_dep",
        "sched_arr",
        "dep_dow",
        "dep_month",
        "dep_hour",
        "time_block",
        "route",
        "unique_key",
    )
