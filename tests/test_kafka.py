"""Test the Kafka bridge, using a file stream with the Kafka connector's schema in place of a broker."""

from aerolag.sources.kafka import to_kafka_records, mirror_topics, reader_options
from aerolag.sources.tables import Output
from aerolag.sources.topics import TopicLog
from tests.support.data import parse_utc

KAFKA_SCHEMA = (
    "value binary, topic string, partition int, offset bigint, timestamp timestamp"
)


def test_reader_options_support_starting_offsets_or_timestamp():
    assert reader_options("broker:9092", ["flights", "weather"], "latest", 100) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "flights,weather",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "100",
    }
    assert (
        reader_options("broker:9092", ["flights"], 1234)["startingTimestamp"] == "1234"
    )


def test_mirroring_preserves_message_order_across_runs(spark, tmp_path, out_dir):
    early = parse_utc("2025-11-01T00:00")
    late = parse_utc("2025-11-01T00:01")
    batches = [
        [
            (b"third", "flights", 0, 11, late),
            (b"second", "flights", 0, 10, late),
            (b"first", "weather", 1, 99, early),
        ],
        [(None, "weather", 1, 100, early)],
    ]
    output = Output(spark, out_dir)
    broker_dir = str(tmp_path / "broker")
    for records in batches:
        spark.createDataFrame(records, KAFKA_SCHEMA).write.mode("append").parquet(
            broker_dir
        )
        stream_df = spark.readStream.schema(KAFKA_SCHEMA).parquet(broker_dir)
        mirror_topics(stream_df, output, availableNow=True).awaitTermination()
    kafka_records = to_kafka_records(
        TopicLog(output).read().orderBy("message_id")
    ).collect()
    assert [(row.topic, row.value) for row in kafka_records] == [
        ("weather", "first"),
        ("flights", "second"),
        ("flights", "third"),
        ("weather", None),
    ]
    assert len({row.key for row in kafka_records}) == 4
