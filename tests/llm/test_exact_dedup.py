import random
from collections import Counter

import pytest

from aerolag.llm.corpus import read_table
from aerolag.llm.exact_dedup import (
    DUPLICATE_GROUPS_SQL,
    drop_exact_duplicates,
    exact_copies,
    find_heavy_hitters,
    flag_exact_duplicates,
    misra_gries,
)
from tests.llm.support import documents, make_edge_case_rows, collect_row_counts
from tests.support.compare import assert_same_rows, get_final_plan

ROWS = [
    *[(doc_id, "Hot Text" if doc_id % 2 else "hot text") for doc_id in range(100)],
    *[(99, "HOT TEXT"), (None, "hot text")],
    *[(doc_id, f"rare {doc_id // 2}") for doc_id in range(100, 220)],
    *[(300, "É"), (301, "é"), (302, "a b"), (303, "a  b")],
    *make_edge_case_rows(),
]


@pytest.mark.parametrize("counters", [4, 4096])
def test_duplicate_groups_match_sql_regardless_of_heavy_hitter_count(
    spark, run_sql, counters
):
    docs = documents(spark, ROWS)
    assert_same_rows(
        flag_exact_duplicates(docs, counters), run_sql(DUPLICATE_GROUPS_SQL, docs)
    )


def test_job_matches_sql_and_plan_has_no_python_operators(
    spark, run_sql, small_dir, capsys
):
    result = exact_copies(spark, small_dir)
    assert_same_rows(
        result, run_sql(DUPLICATE_GROUPS_SQL, read_table(spark, small_dir, "documents"))
    )
    assert not any(
        keyword in get_final_plan(result, capsys)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs, counters=4)
    assert deduplicated.columns == docs.columns
    expected_ids = [
        99,
        *range(101, 220, 2),
        300,
        301,
        302,
        303,
        *range(9001, 9006),
        9050,
        9050,
        None,
    ]
    assert collect_row_counts(deduplicated.select("doc_id")) == Counter(
        (doc_id,) for doc_id in expected_ids
    )


def test_merged_misra_gries_summaries_respect_size_and_error_bounds(spark):
    rng = random.Random(1)
    values = [str(int(400 ** rng.random())) for _ in range(3000)]
    digests = documents(spark, list(enumerate(values)), partitions=5).selectExpr(
        "doc_id", "text AS digest"
    )
    summary = dict(misra_gries(digests, 15).collect())
    assert len(summary) <= 15
    assert all(
        0 <= count - summary.get(value, 0) <= 3000 / 16
        for value, count in Counter(values).items()
    )
    heavy_hitters = {
        row.digest: row.group_size
        for row in find_heavy_hitters(digests, 3000, 15).collect()
    }
    assert (
        heavy_hitters
        == {
            value: count
            for value, count in Counter(values).items()
            if count > 3000 / 16
        }
        != {}
    )


def test_empty_input_returns_no_rows(spark):
    assert flag_exact_duplicates(documents(spark, [])).isEmpty()
