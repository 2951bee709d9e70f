"""Clean each airport's weather time series and derive features from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aerolag.functions.weather import nullify_wind_outliers, rain_intensity
from aerolag.operators.keyed import last_per_key
from aerolag.operators.series import fill_forward, lag_column_name
from aerolag.sources.inputs import read_input

READING_KEY = ("iata_code", "observed_at")

# Maps each raw measure column to its cleaned name, which includes the unit.
MEASURES = {
    "visibility": "visibility_km",
    "precipitation": "precip_mm",
    "precipitation_probability": "precip_prob_pct",
    "wind_speed": "wind_speed_kmph",
    "wind_direction": "wind_dir_deg",
    "temperature": "temp_c",
    "humidity": "humidity_pct",
    "pressure": "pressure_mb",
    "cloud_cover": "cloud_cover_pct",
}

# The weather features in the order that the models expect.
WEATHER_FEATURES = (
    *MEASURES.values(),
    "wind_speed_prev1h",
    "wind_speed_3h_mean",
    "precip_3h_sum",
    "visibility_3h_mean",
    "low_visibility_flag",
    "high_wind_flag",
    "high_humidity_flag",
    "rain_intensity",
    "wind_u",
    "wind_v",
)

# Thresholds and conditions for the warning flags.
LOW_VISIBILITY_KM = 2
HIGH_WIND_KMPH = 50
WARNING_FLAG_EXPRS = {
    "low_visibility_flag": f"visibility_km < {LOW_VISIBILITY_KM}",
    "high_wind_flag": f"wind_speed_kmph > {HIGH_WIND_KMPH}",
    "high_humidity_flag": "humidity_pct > 60",
}

# Rolling windows are row-based: the current reading plus this many before it, regardless of the time between them.
LOOKBACK_READINGS = 2


def deduplicate_readings(weather: DataFrame, arrival_order: Sequence[str]) -> DataFrame:
    """Return the latest reading by ``arrival_order`` for each airport and timestamp, preserving its null values."""
    valid = weather.filter("iata_code IS NOT NULL AND observed_at IS NOT NULL")
    return last_per_key(
        valid.selectExpr(*READING_KEY, *arrival_order, *MEASURES),
        READING_KEY,
        arrival_order,
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored weather and apply ``deduplicate_readings``."""
    return deduplicate_readings(
        read_input(spark, data_dir, "weather_hours"), ["weather_id"]
    )


def forward_fill_readings(readings: DataFrame, lagged: Sequence[str] = ()) -> DataFrame:
    """Null out wind outliers, then forward-fill all nulls, so an outlier takes the last valid wind speed."""
    cleaned = readings.withColumn(
        "wind_speed", nullify_wind_outliers(col("wind_speed"))
    )
    renamed = cleaned.selectExpr(
        *READING_KEY, *[f"{source} AS {name}" for source, name in MEASURES.items()]
    )
    return fill_forward(renamed, *READING_KEY, lagged, LOOKBACK_READINGS)


def derive_features(readings: DataFrame) -> DataFrame:
    """Compute the ``WEATHER_FEATURES`` for every reading."""
    filled = forward_fill_readings(
        readings, lagged=["wind_speed_kmph", "precip_mm", "visibility_km"]
    )
    angle = "radians(pmod(wind_dir_deg, 360))"
    exprs = {
        "precip_mm": "coalesce(precip_mm, 0)",
        "wind_dir_deg": "pmod(wind_dir_deg, 360)",
        "wind_speed_prev1h": lag_column_name("wind_speed_kmph", 1),
        "wind_speed_3h_mean": _round_half_even(_rolling_mean("wind_speed_kmph"), 3),
        "precip_3h_sum": _rolling_sum("precip_mm"),
        "visibility_3h_mean": _round_half_even(_rolling_mean("visibility_km"), 3),
        "wind_u": _round_half_even(f"-wind_speed_kmph * sin({angle})", 9),
        "wind_v": _round_half_even(f"-wind_speed_kmph * cos({angle})", 9),
        **{
            flag: f"if({condition}, 1, 0)"
            for flag, condition in WARNING_FLAG_EXPRS.items()
        },
    }
    classified = filled.withColumn("rain_intensity", rain_intensity("precip_mm"))
    return classified.selectExpr(
        *READING_KEY,
        *[f"{exprs.get(name, name)} AS {name}" for name in WEATHER_FEATURES],
    )


def weather_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored weather by airport and timestamp, null out wind outliers and forward-fill nulls."""
    return forward_fill_readings(read_readings(spark, data_dir))


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 19 features per stored reading: measures, lag, rolling aggregates, flags, rain class and wind vector."""
    return derive_features(read_readings(spark, data_dir))


def _lag_column_names(measure: str) -> list[str]:
    return [
        lag_column_name(measure, offset) for offset in range(LOOKBACK_READINGS, 0, -1)
    ]


def _rolling_sum(measure: str) -> str:
    # A forward-filled value is null only if all earlier values are, in which case the sum should be null too.
    return " + ".join(
        [*[f"coalesce({column}, 0)" for column in _lag_column_names(measure)], measure]
    )


def _rolling_mean(measure: str) -> str:
    count = " + ".join(
        [*[f"nvl2({column}, 1, 0)" for column in _lag_column_names(measure)], "1"]
    )
    return f"({_rolling_sum(measure)}) / ({count})"


def _round_half_even(expr: str, decimals: int) -> str:
    # Avoid bround, which allocates a BigDecimal per value. Adding zero normalizes -0.0 to 0.0.
    return f"rint(({expr}) * 1e{decimals}) / 1e{decimals} + 0"
