import pytest

from aerolag import cli, jobs
from tests.support.compare import assert_same_rows, collect_sql_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in jobs.__all__)


def test_data_dir_is_required():
    with pytest.raises(SystemExit):
        cli.main(["flight_cleaning"])


def test_options_are_passed_to_job(spark, awkward_dir, out_dir):
    cli.main(
        [
            "labelled_flight_split",
            "--data-dir",
            awkward_dir,
            "--split-at",
            "2030-01-01",
            "--result-dir",
            out_dir,
        ]
    )
    assert spark.read.parquet(out_dir).select("split_name").distinct().collect() == [
        ("train",)
    ]


def test_streaming_job_accepts_files_per_batch(spark, awkward_dir):
    options = cli.build_parser().parse_args(
        ["chat_sessions", "--data-dir", awkward_dir, "--files-per-batch", "1"]
    )
    assert_same_rows(
        cli.run_job(spark, options), collect_sql_rows(awkward_dir, "chat_sessions")
    )
