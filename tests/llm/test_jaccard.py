import random
from collections import Counter
from itertools import combinations, compress

import numpy as np
import pyarrow as pa
import pytest

from aerolag.llm.jaccard import (
    Jaccard,
    drop_near_duplicates,
    cluster_near_duplicates,
    intersection_sizes,
)
from tests.llm.support import (
    connected_components,
    documents,
    make_edge_case_rows,
    random_text,
    collect_row_counts,
    words,
)


def shingles(text):
    tokens = (text or "").lower().encode().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def make_corpus():
    rng = random.Random(9)
    base_words = words(rng, 120)
    chain_words = words(rng, 400)
    prefix = random_text(rng, 60)
    edited = [
        " ".join(w if rng.random() > 0.012 else f"edit{n}" for w in base_words)
        for n in range(70)
    ]
    sliding_windows = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)
    ]
    prefixed = [f"{prefix} {random_text(rng, rng.randrange(30))}" for _ in range(30)]
    # Sets of four, five and seven n-grams give similarities exactly at and below the threshold.
    boundary_cases = [" ".join("qrstuvwxyzp"[:count]) for count in (8, 9, 11)]
    texts = [
        *edited,
        *sliding_windows,
        *prefixed,
        *boundary_cases,
        *["The  same\ntext", "the same text"] * 20,
    ]
    texts += [random_text(rng, 50) for _ in range(40)]
    rng.shuffle(texts)
    edge_cases = make_edge_case_rows(long_words=30_000)
    return [
        *enumerate(texts),
        *edge_cases,
        (9100, edge_cases[5][1] + " one more"),
        (None, edited[0]),
    ]


def brute_force_clusters(rows):
    sets = [shingles(text) for _, text in rows]
    pairs = (
        (i, j, len(sets[i] & sets[j])) for i, j in combinations(range(len(rows)), 2)
    )
    edges = [
        (i, j)
        for i, j, overlap in pairs
        if overlap and 5 * overlap >= 4 * (len(sets[i]) + len(sets[j]) - overlap)
    ]
    return connected_components([doc_id for doc_id, _ in rows], edges)


@pytest.mark.parametrize("home_items", [16, 2048])
def test_clusters_and_degrees_match_brute_force_regardless_of_bucket_splitting(
    spark, home_items
):
    rows = make_corpus()
    expected = Counter(
        (row[0], min_id, degree)
        for row, (degree, min_id) in zip(rows, brute_force_clusters(rows))
    )
    assert (
        collect_row_counts(
            cluster_near_duplicates(documents(spark, rows), home_items=home_items).drop(
                "kept"
            )
        )
        == expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingJaccard(Jaccard):
        def matches(self, left, right):
            comparison_count.add(len(left) * len(right))
            return super().matches(left, right)

    rng = random.Random(22)
    base_words = words(rng, 150)
    # Most near-duplicates have one edited word. Ten have three, so they match only some of the others.
    edits = [rng.sample(range(150), 3 if doc_id < 10 else 1) for doc_id in range(600)]
    rows = [
        (
            n,
            " ".join(
                f"edit{n}" if i in positions else w for i, w in enumerate(base_words)
            ),
        )
        for n, positions in enumerate(edits)
    ]
    rows += [(700, rows[20][1]), (701, rows[0][1])]
    expected = Counter(
        (row[0], min_id, degree)
        for row, (degree, min_id) in zip(rows, brute_force_clusters(rows))
    )
    assert (
        collect_row_counts(
            cluster_near_duplicates(
                documents(spark, rows), CountingJaccard(), home_items=32
            ).drop("kept")
        )
        == expected
    )
    assert 0 < comparison_count.value <= 10 * 600


def test_central_sets_match_pairwise_for_any_centre():
    rng, similarity = random.Random(23), Jaccard()
    sets = [sorted(rng.sample(range(20), rng.randrange(15, 21))) for _ in range(400)]
    contents = [np.array(elements, np.uint64).tobytes() for elements in sets]
    for centre in (similarity.centre(contents), *contents[:20]):
        central = list(compress(contents, similarity.are_central(contents, centre)))
        assert (
            0 < len(central) < len(contents)
            and similarity.matches(central, central).all()
        )
    assert not similarity.are_central(contents, b"").any()


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = random_text(random.Random(10), 80)
    docs = documents(
        spark,
        [(3, text), *[(2, text + " more")] * 2, (None, text), (2, "other"), (5, None)],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_row_counts(deduplicated.select("doc_id", "text")) == Counter(
        [(2, text + " more"), (2, "other"), (5, None)]
    )


def test_lsh_banding_achieves_target_recall_at_threshold():
    similarity = Jaccard(recall=0.9)
    texts = [
        " ".join(f"{pair}w{n}" for n in range(start, start + 49))
        for pair in range(1500)
        for start in (0, 5)
    ]
    buckets = similarity.buckets(similarity.contents(pa.array(texts))).to_pylist()
    collision_count = sum(
        not set(left).isdisjoint(right)
        for left, right in zip(buckets[::2], buckets[1::2])
    )
    assert 0.88 < collision_count / 1500 < 0.94
    assert Jaccard().banding() == (31, 6)


def test_rejects_unattainable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        Jaccard(threshold=0.01, max_hashes=16)


def test_intersection_sizes_count_both_frequent_and_rare_elements():
    rng = random.Random(11)
    sets = [{int(50_000 ** rng.random()) for _ in range(80)} for _ in range(150)]
    contents = [np.array(sorted(elements), np.uint64).tobytes() for elements in sets]
    assert intersection_sizes(contents[:70], contents[70:]).tolist() == [
        [len(a & b) for b in sets[70:]] for a in sets[:70]
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
