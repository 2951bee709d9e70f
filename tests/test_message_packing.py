"""The number of records each task packs into messages is bounded, regardless of input size or response size skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from aerolag.plans.ingest import answers
from aerolag.sources.inputs import read_input
from aerolag.sources.tables import Output
from aerolag.sources.topics import TopicLog
from tests.support.data import make_airport, write_tables


@pytest.mark.parametrize("table", ["flight_responses", "weather_responses"])
def test_consecutive_large_responses_are_distributed_across_tasks(
    spark, tmp_path, monkeypatch, table
):
    monkeypatch.setattr(answers, "RECORDS_PER_TASK", 200, raising=False)
    lengths = dict(enumerate([1] * 400 + [50] * 80))
    flight = {"arrival": {"iata_code": "ABV"}}
    hour = {"time_text": "08:00:00"}
    data_dir = write_tables(
        tmp_path,
        airports=[make_airport(1, "ABV")],
        flight_responses=[
            {"response_id": n, "feed": "history", "flight_list": [flight] * lengths[n]}
            for n in lengths
        ],
        weather_responses=[
            {"response_id": n, "day_list": [{"hour_list": [hour] * lengths[n]}]}
            for n in lengths
        ],
    )
    responses_df = read_input(spark, data_dir, table)
    topic_log = TopicLog(Output(spark))
    if table == "flight_responses":
        messages_df = answers.flight_messages(
            responses_df, read_input(spark, data_dir, "airports"), topic_log
        )
    else:
        messages_df = answers.build_weather_messages(responses_df, topic_log)
    published_df = topic_log.publish(messages_df)
    assert published_df.orderBy("message_id").select(
        "source_id", "record_count"
    ).collect() == list(lengths.items())
    task_counts_df = published_df.groupBy(input_file_name()).agg(
        F.sum("record_count").alias("records")
    )
    assert task_counts_df.agg(F.max("records")).first()[0] <= 400
