import random
from collections import Counter, defaultdict

import pytest

from aerolag.llm.mixing import (
    SOURCE_TARGETS_SQL,
    assign_cyclic_weights,
    mix_sources,
    materialize_mix,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    random_text,
    table,
    collect_row_counts,
)
from tests.support.compare import assert_same_rows, collect_rows

BLOCK_SIZE = 64
_rng = random.Random(6)
_SOURCES = ["hot"] * 8 + ["B", "a", "a", "é", "￿", "😀", "", None]
ROWS = [
    (doc_id, random_text(_rng, _rng.randrange(150)), _rng.choice(_SOURCES))
    for doc_id in range(300)
]
ROWS += [
    (400, None, "only empty"),
    (401, "a\xa0b\x0bc", "tiny"),
    *make_edge_case_rows(long_words=5000),
]


@pytest.fixture(scope="module")
def mix(spark):
    docs = documents(spark, ROWS)
    return mix_sources(docs, assign_cyclic_weights(docs), block_words=BLOCK_SIZE)


@pytest.fixture(scope="module")
def taken(mix):
    return collect_rows(mix.documents)


def test_targets_match_iterative_redistribution_in_sql(spark, run_sql, taken):
    actual = [
        {name: row[name] for name in ("doc_id", "size", "source_size", "target")}
        for row in taken
    ]
    assert_same_rows(actual, run_sql(SOURCE_TARGETS_SQL, documents(spark, ROWS)))


def test_each_source_meets_its_target_word_count(taken):
    totals = Counter()
    for row in taken:
        assert 0 <= row["taken"] <= 2 * row["size"]
        totals[row["source"]] += row["taken"]
    assert all(abs(totals[row["source"]] - row["target"]) <= 0.5 for row in taken)


def test_blocks_are_full_and_every_prefix_preserves_source_proportions(mix):
    slot_sizes, slot_sources = defaultdict(int), {}
    for row in mix.schedule.orderBy("slot", "offset").collect():
        assert (
            row.offset == slot_sizes[row.slot]
            and slot_sources.setdefault(row.slot, row.source) == row.source
        )
        slot_sizes[row.slot] += row.length
    assert (
        max(
            Counter(
                slot_sources[slot]
                for slot, size in slot_sizes.items()
                if size != BLOCK_SIZE
            ).values()
        )
        == 1
    )
    total_counts = Counter(slot_sources.values())
    prefix_counts = Counter()
    for prefix_len, source in enumerate(slot_sources.values(), 1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[name] - prefix_len * total / len(slot_sources)) < 4
            for name, total in total_counts.items()
        )


def test_mix_is_independent_of_row_order_and_partitioning(spark, taken):
    docs = documents(spark, ROWS[::-1], partitions=5)
    assert_same_rows(
        mix_sources(
            docs, assign_cyclic_weights(docs), block_words=BLOCK_SIZE
        ).documents,
        taken,
    )


def test_materialize_mix_repeats_whole_documents_by_rounded_sampling_ratio(
    spark, mix, taken
):
    docs = documents(spark, ROWS)
    mixed = materialize_mix(docs, mix)
    assert mixed.columns == docs.columns
    repeat_counts = collect_row_counts(mixed.select("doc_id"))
    for row in taken:
        if row["doc_id"] in range(402):
            assert repeat_counts[row["doc_id"],] == int(
                row["taken"] / max(row["size"], 1) + 0.5
            )


def test_unweighted_source_is_excluded_and_remaining_source_is_capped(spark):
    docs = documents(spark, [(1, "a b c d e f", "x"), (2, "g", "y")])
    mix = mix_sources(
        docs,
        table(spark, "source string, w int", [("y", 5)]).selectExpr(
            "source", "w AS weight"
        ),
    )
    assert set(
        collect_row_counts(mix.documents.select("doc_id", "target", "taken"))
    ) == {(1, 0.0, 0), (2, 2.0, 2)}


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs)).documents.isEmpty()
