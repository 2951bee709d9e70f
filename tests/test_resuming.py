"""Test that streaming jobs match the batch result regardless of batch boundaries, failures and replays."""

import json
from collections import Counter
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from aerolag import jobs
from aerolag.sources.tables import Output, Table
from aerolag.sources.topics import TopicLog
from aerolag.streaming.runner import StreamOptions
from tests.support import chat
from tests.support.arrivals import IncrementalDataDir
from tests.support.compare import assert_same_rows, collect_rows, collect_sql_rows
from tests.support.data import write_tables
from tests.support.together import started_together

# Maps each job to the table whose commit triggers an injected failure in the second micro-batch.
MESSAGE_JOBS = {
    "flight_stream_upsert": "flights",
    "weather_stream_upsert": "quarantined_weather",
    "prediction_stream_upsert": "past_predictions",
    "incremental_smoothing_refresh": "delay_totals",
    "stream_weather_features": "weather_features_readings",
    "stream_flight_weather_join": "match_readings",
    "stream_hourly_weather_rollup": "hourly_weather_rollup",
    "flight_stream_lateness": "flight_lateness",
    "watermarked_flight_status": "flight_watermarks",
    "watermarked_weather_spells": "weather_spells",
    "stream_cascade_scoring": "topic_messages",
}
CHAT_JOBS = {
    "chat_message_dedup": "chat_messages_live",
    "chat_sessions": "chat_sessions",
    "chat_session_state": "chat_state_turns_live",
    "chat_prediction_answers": "chat_answers",
    "chat_bot_replies": "chat_replies",
}
EVENT_ORDERINGS = ["in time order", "disordered"]


def disordered(events):
    """Deduplicate deliveries and swap the timestamps of about a fifth, shifting them by seconds to hours."""
    events = [
        dict(event)
        for event in {event["delivery_id"]: event for event in events}.values()
    ]
    rng = Random(3)
    for index in rng.sample(range(len(events)), len(events) // 10):
        event_a = events[index]
        event_b = events[index - rng.choice([1, 5, 40, 700])]
        event_a["received_at"], event_b["received_at"] = (
            event_b["received_at"],
            event_a["received_at"],
        )
    return events


@pytest.fixture(scope="module")
def interrupted(spark, awkward, request, tmp_path_factory):
    """Run each job on two files, fail it after a commit in the second micro-batch, then resume with a third file."""
    root = tmp_path_factory.mktemp("interrupted")
    failure_tables = {}

    def commit_then_fail(table, staging_dir, commit, publish_commit=Table._reveal):
        publish_commit(table, staging_dir, commit)
        run_dir, _, table_path = table.folder.partition("/out/")
        if table_path.rpartition("/")[2] == failure_tables.get(
            run_dir
        ) and commit.tag.endswith("-1"):
            raise OSError("the job was stopped")
        return commit

    def run_with_restart(name, order):
        tables = awkward | (
            {"chat_events": disordered(awkward["chat_events"])}
            if order == "disordered"
            else {}
        )
        run_dir = root / f"{name}-{EVENT_ORDERINGS.index(order)}"
        source = IncrementalDataDir(
            run_dir, tables, "chat_events" if name in CHAT_JOBS else "topic_messages"
        )
        job = getattr(jobs, name)
        output = Output(spark, run_dir / "out")
        source.land(2)
        failure_tables[str(run_dir)] = (MESSAGE_JOBS | CHAT_JOBS)[name]
        with pytest.raises(StreamingQueryException, match="was stopped"):
            job(
                spark,
                source.data_dir,
                output.folder,
                pace=StreamOptions(files_per_batch=1),
            )
        del failure_tables[str(run_dir)]
        source.land(1)
        rows = collect_rows(
            job(
                spark,
                source.data_dir,
                output.folder,
                pace=StreamOptions(files_per_batch=1),
            )
        )
        return SimpleNamespace(
            rows=rows,
            output=output,
            tables=tables,
            whole=write_tables(run_dir / "whole", **tables),
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_reveal", commit_then_fail)
        with started_together(request, run_with_restart) as futures:
            yield lambda *case: futures[case].result()


def parametrize_jobs_and_orderings(*names, orders=EVENT_ORDERINGS[:1]):
    return pytest.mark.parametrize(
        ("name", "order"), [(name, order) for name in names for order in orders]
    )


@parametrize_jobs_and_orderings(*MESSAGE_JOBS)
def test_message_jobs_resume_without_data_loss_or_duplicates(interrupted, name, order):
    run = interrupted(name, order)
    assert_same_rows(run.rows, collect_sql_rows(run.whole, name))


@parametrize_jobs_and_orderings("stream_cascade_scoring")
def test_each_streamed_flight_is_published_or_rejected_exactly_once(
    interrupted, name, order
):
    run = interrupted(name, order)
    published = [
        json.loads(row["payload"]) for row in collect_rows(TopicLog(run.output).read())
    ]
    assert Counter(
        (row["unique_key"], row["stage"], row["prediction"]) for row in published
    ) == Counter(
        (row["unique_key"], row["stage"], row["prediction"])
        for row in collect_sql_rows(run.whole, name)
    )
    rejected_df = run.output.table("rejected_flights").read()
    assert (
        rejected_df.count()
        == rejected_df.filter("error_reason = 'missing_key'").distinct().count()
        > 0
    )


@parametrize_jobs_and_orderings("watermarked_weather_spells")
def test_closed_spells_are_written_once_and_evicted_from_state(
    interrupted, name, order
):
    run = interrupted(name, order)
    written_spells = [
        row | {"is_closed": True}
        for row in collect_rows(run.output.table("weather_spells").read())
    ]
    assert written_spells and all(
        written_spells.count(row) == 1 and row in run.rows for row in written_spells
    )
    pending_reading_count = sum(
        row["reading_count"] for row in run.rows if row not in written_spells
    )
    assert (
        run.output.table("state/open_spell_readings").read().count()
        == pending_reading_count
    )


@parametrize_jobs_and_orderings("chat_message_dedup", orders=EVENT_ORDERINGS)
def test_dedup_state_survives_restart_and_evicts_expired_ids(interrupted, name, order):
    run = interrupted(name, order)
    assert_same_rows(run.rows, collect_sql_rows(run.whole, name))
    assert (
        0
        < run.output.table("state/chat_messages_live").read().count()
        < len(run.rows) / 10
    )


@parametrize_jobs_and_orderings("chat_sessions", orders=EVENT_ORDERINGS)
def test_open_sessions_survive_restart(interrupted, name, order):
    run = interrupted(name, order)
    assert_same_rows(run.rows, collect_sql_rows(run.whole, name))


@parametrize_jobs_and_orderings("chat_session_state", orders=EVENT_ORDERINGS)
def test_dialogue_state_survives_restart(interrupted, name, order):
    run = interrupted(name, order)
    assert_same_rows(run.rows, chat.expected_states(run.tables["chat_events"]))


@parametrize_jobs_and_orderings("chat_prediction_answers", orders=EVENT_ORDERINGS)
def test_each_click_is_answered_exactly_once(interrupted, name, order):
    run = interrupted(name, order)
    expected = chat.expected_answers(run.tables)
    assert {row["outcome"] for row in expected} == {"ok", "no_prediction", "no_flight"}
    assert_same_rows(run.rows, expected)


@parametrize_jobs_and_orderings("chat_bot_replies", orders=EVENT_ORDERINGS[1:])
def test_corrected_replies_match_single_batch_result(spark, interrupted, name, order):
    run = interrupted(name, order)
    assert_same_rows(jobs.chat_bot_replies(spark, run.whole), run.rows)
