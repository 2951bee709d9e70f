"""Column expressions for features derived from a single weather reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Inclusive upper bounds of the rain classes, in millimetres per hour; higher values are very_heavy.
RAIN_CLASSES = {"none": 0.2, "light": 2.5, "moderate": 7.6, "heavy": 50.0}

# Weight of each feature in the weather index.
INDEX_WEIGHTS = {"wind_speed_kmph": 0.4, "precip_prob_pct": 0.3, "cloud_cover_pct": 0.3}

# Wind speeds above this threshold, in km/h, are treated as sensor errors.
MAX_WIND_SPEED = 100


def nullify_wind_outliers(speed: Column) -> Column:
    """Replace wind speeds above ``MAX_WIND_SPEED`` with null."""
    return when(speed <= MAX_WIND_SPEED, speed)


def rain_intensity(precip_col: str) -> Column:
    """Bucket a precipitation column (mm/h) into rain classes, treating null as no rain."""
    cases = [
        f"WHEN coalesce({precip_col}, 0) <= {bound} THEN '{name}'"
        for name, bound in RAIN_CLASSES.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 'very_heavy' END")


def weather_index(weather_col: str) -> Column:
    """Compute a weather struct's stress index: a weighted sum of wind speed, rain probability and cloud cover."""
    return expr(
        " + ".join(
            f"{weight} * {weather_col}.{feature}"
            for feature, weight in INDEX_WEIGHTS.items()
        )
    )
