"""Ordinal encoding of categorical features, using vocabularies fitted on the training data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from aerolag.operators.lookups import Lookups
from aerolag.operators.running import number_by_ranges
from aerolag.plans.flights.labels import SPLIT_AT, training_flights
from aerolag.plans.weather.matching import (
    FLIGHT_WEATHER_COLUMNS,
    read_flights_with_weather,
)
from aerolag.sources.tables import Output

# Maps each categorical feature to its encoded output column.
ORDINAL_FEATURES = {
    "airline_name": "airline_code",
    "origin_rain_intensity": "origin_rain_code",
    "dest_rain_intensity": "dest_rain_code",
}

# These features have bounded cardinality: they only hold the rain classes.
CLOSED_VOCABULARIES = ("origin_rain_intensity", "dest_rain_intensity")

# The placeholder category for nulls, and the code for out-of-vocabulary values.
NULL_CATEGORY = "0"
UNSEEN_CODE = -1


def fit_vocabularies(train: DataFrame) -> DataFrame:
    """Assign a zero-based ``code`` to each distinct ``category`` of each ``feature``, in code point order."""
    pairs = [
        struct(lit(name).alias("feature"), _category(name).alias("category"))
        for name in ORDINAL_FEATURES
    ]
    categories = train.select(inline(array(*pairs))).distinct()
    indexed = number_by_ranges(categories, ["feature"], ["category"], "code")
    return indexed.select("feature", "category", col("code").cast("int"))


def apply_vocabularies(flights: DataFrame, lookups: Lookups) -> DataFrame:
    """Add an encoded column for each of the ``ORDINAL_FEATURES``."""
    for name, output_column in ORDINAL_FEATURES.items():
        flights = lookups.attach(
            flights, output_column, name, _category(name), lit(UNSEEN_CODE)
        )
    return flights


def ordinal_encoding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Fit vocabularies on the training split, save them, and encode each domestic flight's airline and rain classes."""
    flights = read_flights_with_weather(spark, data_dir, ["rain_intensity"])
    vocabularies = Output(spark, out_dir).save(
        "vocabularies", fit_vocabularies(training_flights(flights, split_at))
    )
    encoded = apply_vocabularies(flights, Lookups(vocabularies, CLOSED_VOCABULARIES))
    return encoded.select("flight_id", *ORDINAL_FEATURES.values())


def _category(feature: str) -> Column:
    return coalesce(FLIGHT_WEATHER_COLUMNS.get(feature, feature), lit(NULL_CATEGORY))
