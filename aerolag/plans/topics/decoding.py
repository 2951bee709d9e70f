"""Reading the topics up to their current end: typed records, dead letters and what cleaning costs."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    to_date,
    when,
)

from aerolag.plans.flights.cleaning import cleaning_rules
from aerolag.sources.arrivals import deduplicate_messages
from aerolag.sources.inputs import read_input, read_input_repartitioned
from aerolag.sources.messages import (
    ARRIVAL_ORDER,
    FLIGHT_RECORD,
    PREDICTION_RECORD,
    RECORD_FORMATS,
    WEATHER_RECORD,
    RecordFormat,
    decode,
    source_text,
    parse_records,
)
from aerolag.sources.tables import Output


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log with each message once; rows that share an id are copies."""
    return deduplicate_messages(read_input(spark, data_dir, "topic_messages"))


def dead_letters(messages: DataFrame, record: RecordFormat) -> DataFrame:
    """The messages without records and the records without a required field, with their ``source_text``."""
    reason = coalesce("problem", when(size("bad_fields") > 0, "bad_record"))
    return (
        parse_records(messages, record)
        .withColumn(
            "bad_fields",
            when(isnull("problem"), record.missing_fields()).otherwise(array()),
        )
        .select(
            *ARRIVAL_ORDER,
            "topic",
            reason.alias("reason"),
            "bad_fields",
            source_text().alias("source_text"),
        )
        .filter(isnotnull("reason"))
    )


def flight_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the live and historical flight topics as a typed row."""
    return decode(read_messages(spark, data_dir), FLIGHT_RECORD)


def weather_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the weather topic as a typed row."""
    return decode(read_messages(spark, data_dir), WEATHER_RECORD).drop("topic")


def prediction_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the prediction topic as a typed row, whether it was sent alone or in an array."""
    return decode(read_messages(spark, data_dir), PREDICTION_RECORD).drop("topic")


def message_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Everything on the topics that cannot be used; the saved table keeps the text for repair and replay."""
    messages = read_input_repartitioned(spark, data_dir, "topic_messages")
    # Dead letters are few, so copies are removed from them and the payloads are never shuffled.
    letters = reduce(
        DataFrame.union, [dead_letters(messages, record) for record in RECORD_FORMATS]
    ).distinct()
    return Output(spark, out_dir).save("dead_letters", letters).drop("source_text")


def flight_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many incoming flight records are left after each cleaning rule, per topic and publishing day."""
    filtered_fields = FLIGHT_RECORD.only(
        ["airline_name", "origin", "dest", "sched_dep"]
    )
    records = decode(
        read_input_repartitioned(spark, data_dir, "topic_messages"), filtered_fields
    )
    rules = cleaning_rules()
    names = ["record_count", *[f"after_{rule}_filter" for rule in rules]]
    left = zip(names, accumulate(rules.values(), and_, initial=lit(True)), strict=True)
    # Copies of a message multiply all its counts alike. Dividing them out spares the payloads a shuffle.
    copies = count_if(col("record_pos") == 0).alias("copies")
    return (
        records.groupBy(
            "topic", to_date("published_at").alias("published_on"), "message_id"
        )
        .agg(copies, *[count_if(passed).alias(name) for name, passed in left])
        .groupBy("topic", "published_on")
        .agg(*[expr(f"sum({name} DIV copies) AS {name}") for name in names])
    )
