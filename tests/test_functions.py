"""Test parsing of subtly malformed values and JSON documents. The malformed inputs are synthetic."""

import pytest
from pyspark.sql.functions import col, explode, lit

from aerolag import jobs
from aerolag.functions.documents import parse_json_records
from aerolag.functions.text import parse_integer
from aerolag.functions.times import parse_instant
from aerolag.sources.tables import Output
from tests.support.awkward import UNREADABLE_PAYLOADS
from tests.support.compare import collect_rows
from tests.support.data import parse_utc, make_message, write_tables

TIMESTAMP_CASES = {
    "2025-11-03T07:45:00.000Z": parse_utc("2025-11-03T07:45"),
    "2025-11-03T07:45Z": parse_utc("2025-11-03T07:45"),
    "2025-11-03T07:45:12.345678": parse_utc("2025-11-03T07:45:12.345678"),
    "2025-11-03T00:45:00+01:00": parse_utc("2025-11-02T23:45"),
    "2024-02-29T00:00:00": parse_utc("2024-02-29"),
} | dict.fromkeys(
    [
        "2025-02-29T00:00:00",
        "2025-11-03T25:00:00",
        "2025",
        "07:45:00",
        "now",
        "Invalid Date",
        "",
        None,
    ]
)
TIMESTAMP_CASES |= {
    "2025-11-03T07:45+01:00": parse_utc("2025-11-03T06:45"),
    "2025-11-03T07:45-0130": parse_utc("2025-11-03T09:15"),
}
TIMESTAMP_CASES |= dict.fromkeys(
    ["2025-11-03T07:45:00ZZZ", "2025-11-03T07:45:00 PST", "2025-11-03T07:45:00Z\n"]
)

INTEGER_CASES = {"-7": -7, "12.0": 12, "1.0E2": 100} | dict.fromkeys(
    ["12.5", "2147483648", "NaN", "true", "", None]
)
INTEGER_CASES |= dict.fromkeys(["12d", "1f", "0x1p3"])

JSON_DOCUMENT_CASES = {
    "[]": [],
    ' {"a": 1.5, "other": [1]}\n': [{"a": "1.5"}],
    '[{"a": " x "}, {}, {"a": null, "A": 1}]': [{"a": " x "}, {"a": None}, {"a": None}],
} | dict.fromkeys(
    [
        *UNREADABLE_PAYLOADS,
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "\\q"}',
        '{"a": 1}, "b": 2}',
    ]
)
JSON_DOCUMENT_CASES |= dict.fromkeys(
    [
        '[{"a": "A"}],null] junk',
        '[{"a": "A"}],[{"a": ""}]] junk',
        '{"a": "A"}],null] junk',
    ]
)


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (parse_instant, TIMESTAMP_CASES),
        (parse_integer, INTEGER_CASES),
        (lambda text: parse_json_records(text, ["a"]), JSON_DOCUMENT_CASES),
    ],
    ids=["instants", "integers", "documents"],
)
def test_malformed_input_parses_to_null(spark, read, cases):
    df = spark.range(1).select(explode(lit(list(cases))).alias("text"))
    assert {
        row["text"]: row["value"]
        for row in collect_rows(df.withColumn("value", read(col("text"))))
    } == cases


def test_type_mismatch_produces_null_and_dead_letter(spark, tmp_path, out_dir):
    template = '{"unique_key": %s, "stage": %s, "prediction": %s, "timestamp": "2025-11-03T07:45", "more": {"b": [1]}}'
    messages = [
        ("predictions", template % ('"k"', '"2d"', '"1f"')),
        ("predictions", template % ('{"a": 1}', "[2]", "1")),
        ("predictions", template % ('"{\\"a\\":1}"', "2.0", '"1"')),
        (
            "weather",
            '{"location":"","icao_code":"","iata_code":"","datetime":"2025-11-03T07:45","humidity":"1d"}',
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        topic_messages=[
            make_message(i, *message) for i, message in enumerate(messages)
        ],
    )
    decoded_df = jobs.prediction_message_decode(spark, data_dir).orderBy("message_id")
    expected = [("k", None, None), (None, None, 1), ('{"a":1}', 2, 1)]
    assert decoded_df.select("unique_key", "stage", "prediction").collect() == expected
    assert jobs.weather_message_decode(spark, data_dir).first().humidity is None
    dead_letters_df = jobs.message_dead_letters(spark, data_dir, out_dir).select(
        "message_id", "bad_fields"
    )
    assert dict(dead_letters_df.collect()) == {
        0: ["stage", "prediction"],
        1: ["unique_key", "stage"],
    }
    stored_df = Output(spark, out_dir).table("dead_letters").read()
    assert '{\\"a\\":1}' in stored_df.filter("message_id = 1").first().source_text
