"""Paginated menus of the airlines and departure times still available on the day of a request."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    lag,
    lead,
    least,
    row_number,
    sort_array,
    struct,
    to_date,
    transform,
    when,
    zeroifnull,
)

from aerolag.functions.buttons import PAGE_SIZE, build_page_columns
from aerolag.functions.times import DAY, MINUTE, clock_time, period_start
from aerolag.operators.joins import lookup
from aerolag.operators.spans import upcoming_spans
from aerolag.plans.serving.schedules import (
    CITY_PAIR,
    lowercase_cities,
    read_requests_and_departures,
)
from aerolag.session import run_in_parallel
from aerolag.sources.scratch import materialize, materialize_and_count

_ROUTE_DAY_KEY = [*CITY_PAIR, "day"]
_MENU_KEY = [*CITY_PAIR, "cutoff"]

# Departures scanned per required menu option. The lookahead grows by this factor on each subsequent pass.
_LOOKAHEAD_ROWS = 16


def paginate_airlines(requests: DataFrame, departures: DataFrame) -> DataFrame:
    """Return each request's page of airlines with flights remaining on its route that day, earliest departure first.

    The list only changes when a flight departs, so it is built once per ``cutoff`` (a request's next
    departure) and only up to the last requested page. Its total length is the number of airlines
    whose last flight of the day has not yet departed.
    """
    ranked_departures = materialize(_rank_airline_departures(departures))
    counts = count("*").alias("offers"), F.sum("is_last").alias("lasts")
    departure_times = ranked_departures.groupBy(*_ROUTE_DAY_KEY, "sched_dep").agg(
        *counts
    )
    rest_of_day_window = Window.partitionBy(*_ROUTE_DAY_KEY).orderBy(desc("sched_dep"))
    # Positions are negative offsets from the end of the day, so they can share a window with the option count.
    departure_times = departure_times.select(
        *_ROUTE_DAY_KEY,
        "sched_dep",
        (-F.sum("offers").over(rest_of_day_window)).alias("first_position"),
        F.sum("lasts").over(rest_of_day_window).alias("option_count"),
    )
    cutoffs = upcoming_spans(
        departure_times.withColumnRenamed("sched_dep", "cutoff"), CITY_PAIR, "cutoff"
    )
    indexed_departures = ranked_departures.join(
        departure_times, [*_ROUTE_DAY_KEY, "sched_dep"]
    )
    page_requests, indexed_departures = run_in_parallel(
        requests.sparkSession,
        lambda: materialize(
            cutoffs.measured().join_to(
                _normalize_page_requests(requests).drop("airline_name"), "asked_at"
            )
        ),
        lambda: materialize(
            indexed_departures.selectExpr(
                *_ROUTE_DAY_KEY,
                "first_position + turn AS position",
                "airline_name",
                "previous_dep",
            )
        ),
    )
    pages = _build_airline_pages(
        page_requests.filter(f"page_no >= 0 AND page_no < option_count / {PAGE_SIZE}"),
        indexed_departures,
    )
    joined = lookup(page_requests, pages, [*_MENU_KEY, "page_no"])
    return joined.select(
        "request_id",
        *build_page_columns(
            "airline", col("shown"), col("page_no"), col("option_count")
        ),
    )


def paginate_departure_times(requests: DataFrame, departures: DataFrame) -> DataFrame:
    """Return each request's page of remaining departure times for its airline, route and day."""
    timetable_key = [*CITY_PAIR, "airline_name", "day"]
    # Keep one entry per minute, capping each timetable at 1,440 entries regardless of the flight count.
    timetables = (
        departures.withColumn("day", to_date("sched_dep"))
        .groupBy(*timetable_key, period_start("sched_dep", MINUTE))
        .agg(F.max("sched_dep").alias("last_in_minute"))
        .groupBy(*timetable_key)
        .agg(sort_array(collect_list("last_in_minute")).alias("times"))
    )
    page_no = col("page_no")
    page_times = when(
        page_no.between(0, DAY // MINUTE),
        F.slice("remaining", page_no * PAGE_SIZE + 1, PAGE_SIZE),
    )
    buttons = build_page_columns(
        "time", transform(page_times, clock_time), page_no, array_size("remaining")
    )
    return (
        lookup(
            _normalize_page_requests(requests).withColumn("day", to_date("asked_at")),
            timetables,
            timetable_key,
        )
        .withColumn("remaining", F.filter("times", lambda time: time > col("asked_at")))
        .select("request_id", *buttons)
    )


def airline_options_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of airlines for each stored request, as chat buttons."""
    return paginate_airlines(*read_requests_and_departures(spark, data_dir))


def departure_time_options_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of departure times for each stored request, as chat buttons."""
    return paginate_departure_times(*read_requests_and_departures(spark, data_dir))


def _normalize_page_requests(requests: DataFrame) -> DataFrame:
    page_no = zeroifnull("page_no").alias("page_no")
    return lowercase_cities(requests).select(
        "request_id", "asked_at", *CITY_PAIR, "airline_name", page_no
    )


def _rank_airline_departures(departures: DataFrame) -> DataFrame:
    """Return distinct departure times per airline, route and day; ``turn`` ranks airlines departing at the same time."""
    airline_window = Window.partitionBy(*_ROUTE_DAY_KEY, "airline_name").orderBy(
        "sched_dep"
    )
    tiebreak_window = Window.partitionBy(*_ROUTE_DAY_KEY, "sched_dep").orderBy(
        "airline_name"
    )
    unique_departures = departures.select(
        *CITY_PAIR, to_date("sched_dep").alias("day"), "airline_name", "sched_dep"
    ).distinct()
    return unique_departures.withColumns(
        {
            "previous_dep": lag("sched_dep").over(airline_window),
            "is_last": lead("sched_dep").over(airline_window).isNull().cast("int"),
            "turn": row_number().over(tiebreak_window) - 1,
        }
    )


def _build_airline_pages(
    page_requests: DataFrame, indexed_departures: DataFrame
) -> DataFrame:
    """Collect the airlines on each menu page into ``shown``, up to the last page in ``page_requests``.

    Each menu scans a bounded number of departures starting at its cutoff. Menus with too few options
    after deduplicating airlines are retried with a larger lookahead.
    """
    required_count = least(
        (F.max("page_no").cast("long") + 1) * PAGE_SIZE, F.max("option_count")
    ).alias("needed")
    menus = page_requests.groupBy(*_MENU_KEY, "day", "first_position").agg(
        required_count
    )
    options_per_pass, pending, lookahead = [], True, 1
    while pending:
        lookahead *= _LOOKAHEAD_ROWS
        candidate_positions = expr(
            f"explode(sequence(first_position, least(first_position + needed * {lookahead}, -1)))"
        )
        options = materialize(
            menus.withColumn("position", candidate_positions)
            .join(indexed_departures, [*_ROUTE_DAY_KEY, "position"])
            .filter("(previous_dep >= cutoff) IS NOT TRUE")
            .withColumn(
                "place",
                row_number().over(Window.partitionBy(*_MENU_KEY).orderBy("position")),
            )
            .filter("place <= needed")
        )
        options_per_pass.append(options)
        menus, pending = materialize_and_count(
            menus.join(options.filter("place = needed"), _MENU_KEY, "left_anti")
        )
    page_no = expr(f"int((place - 1) div {PAGE_SIZE}) AS page_no")
    page_airlines = sort_array(collect_set(struct("place", "airline_name")))[
        "airline_name"
    ].alias("shown")
    return (
        reduce(DataFrame.unionByName, options_per_pass)
        .groupBy(*_MENU_KEY, page_no)
        .agg(page_airlines)
    )
