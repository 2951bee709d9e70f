"""Tests that the work per airport batch depends only on that batch, not on earlier log history."""

from pathlib import Path

from pyspark.sql.functions import col, hour, lit

from aerolag import jobs
from aerolag.plans.scoring import cycle, live
from aerolag.sources.tables import Output
from aerolag.sources.topics import TopicLog
from tests.support.data import make_airport, write_tables


def make_schedule_response(response_id, origin):
    entry = {
        "flight": {"iata_number": f"Q7{response_id}"},
        "airline": {"airline_name": "Quill Air", "iata_code": "Q7"},
        "departure": {"iata_code": origin, "scheduled_time": "2025-11-03T07:45"},
        "arrival": {"iata_code": "ABV"},
    }
    return {
        "response_id": response_id,
        "feed": "daily",
        "airport_iata": origin,
        "flight_list": [entry],
    }


def make_forecast_response(response_id, iata_code):
    day = {"day_text": "2025-11-03", "hour_list": [{"time_text": "08:00:00"}]}
    return {
        "response_id": response_id,
        "icao_code": f"D{iata_code}",
        "iata_code": iata_code,
        "day_list": [day],
    }


def test_batch_decodes_only_its_own_files_and_skips_weather_without_flights(
    spark, tmp_path, monkeypatch
):
    def spy_live_batch(messages_df):
        commit_counts.append(
            len({Path(file).parent for file in messages_df.inputFiles()})
        )
        return live.LiveBatch(messages_df)

    def spy_domestic_weather(readings_df, features, original=live.domestic_weather):
        weather_calls.append(features)
        return original(readings_df, features)

    commit_counts, weather_calls = [], []
    monkeypatch.setattr(cycle, "LiveBatch", spy_live_batch)
    monkeypatch.setattr(live, "domestic_weather", spy_domestic_weather)
    iata_codes = ["LOS", "ABV", *[f"X{i}" for i in range(98)], "ACC"]
    data_dir = write_tables(
        tmp_path,
        airports=[
            make_airport(airport_id, code) for airport_id, code in enumerate(iata_codes)
        ],
        flight_responses=[
            make_schedule_response(1, "LOS"),
            make_schedule_response(2, "ACC"),
        ],
        weather_responses=[
            make_forecast_response(1, "LOS"),
            make_forecast_response(2, "ACC"),
        ],
    )
    scored_df = jobs.airport_batch_scoring_cycle(spark, data_dir)
    assert scored_df.select(
        "batch_no", "flight_number", hour("origin_observed_at")
    ).collect() == [(0, "Q71", 8)]
    assert (commit_counts, len(weather_calls)) == ([1, 1], 1)


def test_read_where_includes_matching_messages_from_other_commits(spark, out_dir):
    topic_log = TopicLog(Output(spark, out_dir))
    for tag in ("earlier", "own"):
        topic_log.publish(
            spark.range(1).select(
                lit("weather").alias("topic"), lit(tag).alias("payload")
            ),
            tag,
        )
    assert sorted(
        row.payload
        for row in topic_log.read_where(col("topic") == "weather", "own").collect()
    ) == [
        "earlier",
        "own",
    ]
