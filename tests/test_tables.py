from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aerolag import jobs
from aerolag.sources import tables
from aerolag.sources.export import export_table
from aerolag.sources.files import SharedPath
from aerolag.sources.inputs import FLIGHT_KEY
from aerolag.sources.scratch import materialize, get_shared_root, temporary_scratch
from aerolag.sources.tables import Output, Table
from tests.support.compare import assert_same_rows, collect_sql_rows
from tests.support.data import read_rows


def create_key_value_df(spark, **values):
    values_sql = ", ".join(f"('{key}', {value})" for key, value in values.items())
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS pairs(k, v)")


def content(df):
    return sorted(map(tuple, df.collect()))


def test_add_upserts_rows_by_key(spark, out_dir):
    table = Table(
        spark, out_dir, key=["k"], seed=create_key_value_df(spark, a=0, b=0, c=0)
    )
    assert content(table.read()) == [("a", 0), ("b", 0), ("c", 0)]
    table.add(create_key_value_df(spark, b=1, c=1))
    table.add(create_key_value_df(spark, c=2, d=2))
    assert content(Table(spark, out_dir).read()) == [
        ("a", 0),
        ("b", 1),
        ("c", 2),
        ("d", 2),
    ]


def test_unkeyed_table_appends_rows_until_replaced(spark, out_dir):
    table = Table(spark, out_dir, "k string, v int")
    assert content(table.read()) == []
    table.add(create_key_value_df(spark, a=1))
    table.add(create_key_value_df(spark, a=2))
    snapshot_df = table.read()
    table.replace(create_key_value_df(spark, z=9))
    assert content(table.read()) == [("z", 9)]
    assert content(snapshot_df) == [("a", 1), ("a", 2)]


def test_tagged_write_is_idempotent_and_prior_snapshot_is_readable(spark, out_dir):
    table = Table(spark, out_dir)
    table.add(create_key_value_df(spark, a=1), "first")
    table.add(create_key_value_df(spark, b=2), "second")
    assert content(table.add(create_key_value_df(spark, b=3), "second")) == [("b", 2)]
    assert content(table.read(before="second")) == [("a", 1)]
    assert content(table.read(before="third")) == [("a", 1), ("b", 2)]


def test_failed_write_leaves_table_unchanged(spark, out_dir):
    table = Table(spark, out_dir, key=["k"])
    table.add(create_key_value_df(spark, a=1))
    failing_df = spark.range(4).selectExpr(
        "string(id) AS k", "if(id = 3, raise_error('lost'), 1) AS v"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df, "attempt")
    assert content(table.read()) == [("a", 1)]
    assert not table.has("attempt")


def test_concurrent_write_conflict_raises(spark, out_dir, monkeypatch):
    slow_writer = Table(spark, out_dir)
    fast_writer = Table(spark, out_dir)

    def stage_with_concurrent_commit(df, original=slow_writer._stage):
        fast_writer.add(create_key_value_df(spark, quick=1), "quick")
        return original(df)

    monkeypatch.setattr(slow_writer, "_stage", stage_with_concurrent_commit)
    with pytest.raises(RuntimeError, match="another job"):
        slow_writer.add(create_key_value_df(spark, slow=1), "slow")
    assert content(fast_writer.read()) == [("quick", 1)]


def test_reading_missing_table_raises(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        Output(spark, out_dir).table("absent").read()


@pytest.mark.parametrize("rewrite_share", [0, 1000])
@pytest.mark.parametrize("key", [["k"], []])
def test_compaction_preserves_rows_and_tags(
    spark, out_dir, monkeypatch, rewrite_share, key
):
    monkeypatch.setattr(tables, "MAX_LIVE_COMMITS", 2)
    monkeypatch.setattr(tables, "REWRITE_SHARE", rewrite_share)
    compacted, uncompacted = (
        Output(spark, out_dir).table(name, key=key) for name in ("compacted", "plain")
    )
    for step in range(5):
        for table in (compacted, uncompacted):
            table.add(
                create_key_value_df(spark, **{"shared": step, f"own{step}": step}),
                f"step-{step}",
            )
        compacted.compact()
    assert content(compacted.read()) == content(uncompacted.read())
    assert content(compacted.read(before="step-4")) == content(
        uncompacted.read(before="step-4")
    )
    assert len({Path(file).parent for file in compacted.read().inputFiles()}) <= 2
    assert compacted.has("step-1")


def test_temporary_scratch_removes_only_files_created_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        scratch_files = materialize(spark.range(3)).inputFiles()
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in scratch_files
    )
    assert outer_df.agg(F.sum("id")).first()[0] == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_export_preserves_existing_ids_and_assigns_ids_to_new_rows(
    spark, awkward, awkward_dir, out_dir, tmp_path
):
    jobs.flight_stream_upsert(spark, awkward_dir, out_dir)
    export_table(spark, awkward_dir, out_dir, "flights", str(tmp_path / "next"))
    exported_rows = read_rows(str(tmp_path / "next"), "flights")
    exported_ids = {
        tuple(row[name] for name in FLIGHT_KEY): row.pop("flight_id")
        for row in exported_rows
    }
    existing_ids = {
        tuple(row[name] for name in FLIGHT_KEY): row["flight_id"]
        for row in awkward["flights"]
    }
    assert existing_ids.items() <= exported_ids.items()
    assert min(
        exported_ids[key] for key in exported_ids.keys() - existing_ids.keys()
    ) > max(existing_ids.values())
    assert len(set(exported_ids.values())) == len(exported_rows)
    expected = collect_sql_rows(awkward_dir, "flight_stream_upsert")
    assert_same_rows(
        exported_rows,
        [{name: row[name] for name in exported_rows[0]} for row in expected],
    )


def test_upsert_gives_every_flight_a_unique_id_for_airline_backfill(
    spark, awkward, awkward_dir, out_dir
):
    jobs.flight_stream_upsert(spark, awkward_dir, out_dir)
    flight_ids = [
        row.flight_id
        for row in jobs.airline_icao_backfill(spark, awkward_dir, out_dir).collect()
    ]
    assert None not in flight_ids and len(set(flight_ids)) == len(flight_ids)
    assert set(flight_ids) - {row["flight_id"] for row in awkward["flights"]}


def test_compaction_rewrites_only_changed_date_partitions(spark, out_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_COMMITS", 2)
    values_by_day = {f"2025-11-0{day}": 0 for day in range(1, 6)}
    table = Table(
        spark,
        out_dir,
        key=["k"],
        day="date(k)",
        seed=create_key_value_df(spark, **values_by_day),
    )
    for value in (1, 2):
        table.add(create_key_value_df(spark, **{"2025-11-02": value}))
    table.compact()
    assert content(Table(spark, out_dir).read()) == sorted(
        (values_by_day | {"2025-11-02": 2}).items()
    )
    commits = sorted(Path(file).parents[2].name for file in table.read().inputFiles())
    assert commits == ["commit-00000000"] * 4 + ["commit-00000003"]
    assert len(table.read(days={"2025-11-04"}).inputFiles()) == 1


def test_reads_and_writes_do_not_list_full_commit_history(spark, out_dir, monkeypatch):
    for step in range(12):
        Table(spark, out_dir).replace(
            create_key_value_df(spark, a=step), f"step-{step}"
        )
    listed_names, original = [], SharedPath.names
    monkeypatch.setattr(
        SharedPath,
        "names",
        lambda path: listed_names.extend(entries := original(path)) or entries,
    )
    table = Table(spark, out_dir)
    table.add(create_key_value_df(spark, b=1), "next")
    assert content(table.read()) == [("a", 11), ("b", 1)]
    assert content(table.read(before="step-3")) == [("a", 2)]
    assert listed_names == ["3"]
