"""The 53 numeric features shared by both models, and the encoders that produce them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import NumericType, StructType

from aerolag.functions.times import month_start
from aerolag.operators.lookups import Lookups
from aerolag.plans.features.ordinal import (
    CLOSED_VOCABULARIES,
    ORDINAL_FEATURES,
    apply_vocabularies,
    fit_vocabularies,
)
from aerolag.plans.features.routes import (
    MEDIAN_COLUMN,
    ROUTE_FEATURES,
    apply_route_frequency,
    route_lookup_entries,
)
from aerolag.plans.features.target_encoding import (
    CLOSED_DIMENSIONS,
    TARGET_FEATURES,
    apply_target_encodings,
    aggregate_delays_by_calendar,
    fit_target_encodings,
    target_lookup_entries,
)
from aerolag.plans.flights.cleaning import read_clean_flights
from aerolag.plans.flights.labels import SPLIT_AT, training_flights
from aerolag.plans.weather.matching import (
    FLIGHT_WEATHER_COLUMNS,
    STRESS_FEATURES,
    read_flights_with_weather,
    stress_features,
)
from aerolag.session import run_in_parallel
from aerolag.sources.tables import Output

MODEL_FEATURES = (
    "airline_name",
    *FLIGHT_WEATHER_COLUMNS,
    *TARGET_FEATURES.values(),
    *STRESS_FEATURES,
    *ROUTE_FEATURES,
)


def validate_feature_schema(
    schema: StructType, expected: Sequence[str] = MODEL_FEATURES
) -> None:
    """Raise unless ``schema`` has exactly the ``expected`` fields, in order and all numeric."""
    if missing := [name for name in expected if name not in schema.names]:
        raise ValueError(f"model features are missing: {', '.join(missing)}")
    if schema.names != list(expected):
        raise ValueError(
            f"model features are out of order or mixed with others: {', '.join(schema.names)}"
        )
    if non_numeric := [
        field.name for field in schema if not isinstance(field.dataType, NumericType)
    ]:
        raise TypeError(f"model features are not numeric: {', '.join(non_numeric)}")


def feature_values() -> Column:
    """Convert the ``features`` struct to an array of doubles, imputing 0 for null, NaN and infinity.

    Imputation runs last, so a difference feature with a missing operand is 0 rather than the other operand's value.
    """
    return expr(
        "transform(array(features.*), value -> if(abs(value) < double('inf'), value, 0d))"
    )


class Encoders:
    """Target, route frequency and ordinal encoders fitted on the training flights."""

    def __init__(self, target_encodings: DataFrame, vocabularies: DataFrame) -> None:
        self._target_encodings = target_encodings
        route_counts = target_encodings.filter("dimension = 'route'").select(
            "category", "flight_count"
        )
        entries = target_lookup_entries(target_encodings).union(
            route_lookup_entries(route_counts.toDF("route", "route_freq"))
        )
        self._lookups = Lookups(
            entries.union(vocabularies),
            [*CLOSED_DIMENSIONS, MEDIAN_COLUMN, *CLOSED_VOCABULARIES],
        )

    @classmethod
    def fit(cls, train: DataFrame, output: Output) -> Encoders:
        """Fit on labelled flights with weather, and save the fitted tables in ``output``."""
        tasks = (
            partial(save, train, output)
            for save in (_save_target_encodings, _save_vocabularies)
        )
        return cls(*run_in_parallel(output.spark, *tasks))

    @classmethod
    def load(cls, output: Output) -> Encoders:
        """Load the encoders saved in ``output``."""
        return cls(
            *run_in_parallel(
                output.spark,
                output.table("target_encodings").read,
                output.table("vocabularies").read,
            )
        )

    def fitted_on(self) -> int:
        """Return the number of flights the encoders were fitted on."""
        global_row = self._target_encodings.filter("dimension = 'global'").first()
        return global_row.flight_count if global_row else 0

    def add_features(self, flights: DataFrame) -> DataFrame:
        """Add ``features``, a struct of the ``MODEL_FEATURES``, to cleaned flights with weather."""
        encoded = flights
        for encode in (
            apply_target_encodings,
            apply_route_frequency,
            apply_vocabularies,
        ):
            encoded = encode(encoded, self._lookups)
        source_columns = (
            {name: name for name in MODEL_FEATURES}
            | FLIGHT_WEATHER_COLUMNS
            | ORDINAL_FEATURES
        )
        fields = ", ".join(
            f"{source} AS {name}" for name, source in source_columns.items()
        )
        return encoded.withColumns(stress_features()).selectExpr(
            *flights.columns, f"struct({fields}) AS features"
        )


def load_flights_and_fit_encoders(
    data_dir: str, output: Output, split_at: datetime
) -> tuple[DataFrame, Encoders]:
    """Return the stored flights with weather, and encoders fitted on their training split.

    Target encodings do not depend on weather, so they are fitted in parallel with the weather preparation.
    """

    def load_flights_and_fit_vocabularies() -> tuple[DataFrame, DataFrame]:
        flights = read_flights_with_weather(output.spark, data_dir)
        return flights, _save_vocabularies(training_flights(flights, split_at), output)

    train = training_flights(read_clean_flights(output.spark, data_dir), split_at)
    (flights, vocabularies), encodings = run_in_parallel(
        output.spark,
        load_flights_and_fit_vocabularies,
        lambda: _save_target_encodings(train, output),
    )
    return flights, Encoders(encodings, vocabularies)


def model_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    split_at: datetime = SPLIT_AT,
) -> DataFrame:
    """Write the feature matrix for all stored domestic flights, using encoders fitted on the training split."""
    output = Output(spark, out_dir)
    flights, encoders = load_flights_and_fit_encoders(data_dir, output, split_at)
    encoded = encoders.add_features(flights)
    validate_feature_schema(encoded.schema["features"].dataType)
    columns = [
        f"numbers[{index}] AS {name}" for index, name in enumerate(MODEL_FEATURES)
    ]
    matrix = encoded.withColumn("numbers", feature_values()).selectExpr(
        "flight_id", *columns
    )
    return output.save("feature_matrix", matrix)


def feature_imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and share of null values imputed with zero, per month and weather feature."""
    source_columns = FLIGHT_WEATHER_COLUMNS | {name: name for name in STRESS_FEATURES}
    count_exprs = ", ".join(
        f"'{name}', count({source})" for name, source in source_columns.items()
    )
    return (
        read_flights_with_weather(spark, data_dir)
        .withColumns(stress_features())
        .groupBy(month_start("sched_dep").alias("month_start"))
        .agg(count("*").alias("flight_count"), expr(f"map({count_exprs}) AS counts"))
        .selectExpr("*", "explode(counts) AS (feature_name, present)")
        .selectExpr(
            "month_start",
            "feature_name",
            "flight_count",
            "flight_count - present AS missing_count",
            "(flight_count - present) / flight_count AS missing_share",
        )
    )


def _save_target_encodings(train: DataFrame, output: Output) -> DataFrame:
    return output.save(
        "target_encodings", fit_target_encodings(aggregate_delays_by_calendar(train))
    )


def _save_vocabularies(train: DataFrame, output: Output) -> DataFrame:
    return output.save("vocabularies", fit_vocabularies(train))
