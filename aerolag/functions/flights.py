"""Column expressions for labels and keys derived from a flight record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, lit

from aerolag.functions.text import first_matching_label
from aerolag.functions.times import ISO_SECONDS

# Inclusive hour range of each time-of-day block. Hour 0 is not in any block.
TIME_BLOCKS = {
    "Night": (1, 5),
    "Morning": (6, 11),
    "Afternoon": (12, 17),
    "Evening": (18, 23),
}


def time_block(hour: Column) -> Column:
    """Map an hour to its time-of-day block."""
    return first_matching_label(
        {name: hour.between(*hour_range) for name, hour_range in TIME_BLOCKS.items()}
    )


def route() -> Column:
    """Build the route code from the origin and destination, e.g. ``LOS-ABV``."""
    return concat("origin", lit("-"), "dest")


def prediction_key() -> Column:
    """The key of a flight's predictions, like ``Q7_2025-11-03T07:45:00Z_LOS_ABV``; null if a part is."""
    separator = lit("_")
    departure = date_format("sched_dep", ISO_SECONDS)
    return concat(
        "airline_iata", separator, departure, separator, "origin", separator, "dest"
    )
