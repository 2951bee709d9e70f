"""Column expressions for string cleaning and numeric parsing."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rint,
    when,
)

# The lookbehind avoids rescanning a long run of internal whitespace from each of its characters.
_PADDING_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return regexp_replace(text, _PADDING_PATTERN, "")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) <= sys.float_info.max, number)


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal string as a double, ignoring surrounding whitespace; return null if invalid."""
    return finite_or_null(regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double"))


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double. Unlike a plain cast, reject hexadecimal and suffixes as in ``12d``."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a decimal string as an integer, accepting forms like ``12.0``; return null for non-integers."""
    number = text.try_cast("double")
    return when(
        text.rlike(_DECIMAL_PATTERN) & (number == rint(number)), number.try_cast("int")
    )


def first_matching_label(cases: dict[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(*[when(condition, label) for label, condition in cases.items()])


def all_matching_labels(cases: dict[str, Column]) -> Column:
    """Return the labels of all true conditions, in order."""
    return array_compact(
        array(*[when(condition, label) for label, condition in cases.items()])
    )
