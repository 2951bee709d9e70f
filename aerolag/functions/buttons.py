"""Column expressions for paginated chat menu buttons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    substring,
    transform,
    when,
)

# A chat message is limited to three buttons: two options and "next".
PAGE_SIZE = 2

# Titles of LONG_TITLE_LENGTH or more characters do not fit on a button and are truncated.
LONG_TITLE_LENGTH = 20
SHORT_TITLE_LENGTH = 16


def button_id(menu: str, option: Column) -> Column:
    """Build the ID sent back when ``option`` is selected from ``menu``."""
    return concat(lit(f"sel_{menu}_"), option)


def button_title(option: Column) -> Column:
    """Return the option text, truncated if needed to fit on a button."""
    truncated = concat(substring(option, 1, SHORT_TITLE_LENGTH), lit("..."))
    return when(length(option) >= LONG_TITLE_LENGTH, truncated).otherwise(option)


def next_button_id(menu: str, page_no: Column, option_count: Column) -> Column:
    """Build the next-page button ID, or return null if the current page is empty or the last one."""
    next_page = page_no.cast("long") + 1
    has_next_page = (page_no >= 0) & (next_page * PAGE_SIZE < option_count)
    return when(has_next_page, concat(lit(f"next_{menu}_"), next_page.cast("string")))


def build_page_columns(
    menu: str, page_options: Column, page_no: Column, option_count: Column
) -> list[Column]:
    """Build the output columns for one menu page. Null ``page_options`` is treated as an empty page."""
    options = coalesce(page_options, array())
    count = coalesce(option_count, lit(0)).cast("long")
    return [
        count.alias("option_count"),
        transform(options, lambda option: button_id(menu, option)).alias("button_ids"),
        transform(options, button_title).alias("titles"),
        next_button_id(menu, page_no, count).alias("next_button_id"),
    ]
