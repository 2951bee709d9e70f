import math
from collections import Counter

import numpy as np
import pyarrow as pa

from aerolag.llm.cap_filters import (
    SphericalCapFilters,
    find_embedding_components,
    list_decode,
)
from tests.llm.support import connected_components, table, collect_row_counts

SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(rng, vectors, cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    noise = rng.standard_normal(vectors.shape)
    noise -= unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )


def test_list_decode_finds_exactly_the_directions_above_threshold():
    dot_products = np.random.default_rng(12).standard_normal((200, 3, 9))
    sums = (
        dot_products[:, 0, :, None, None]
        + dot_products[:, 1, None, :, None]
        + dot_products[:, 2, None, None, :]
    )
    meets_threshold = sums.reshape(200, -1) >= 3.5
    vector_indices, filter_ids = list_decode(dot_products, 3.5)
    actual = Counter(
        tuple(vector_indices[filter_ids == filter_id]) for filter_id in set(filter_ids)
    )
    assert actual == Counter(
        tuple(np.flatnonzero(column)) for column in meets_threshold.T if column.any()
    )


def test_pairs_at_threshold_share_a_bucket_and_unrelated_vectors_do_not():
    rng = np.random.default_rng(13)
    base_vectors = rng.standard_normal((600, 64))
    filters = SphericalCapFilters.planned(50_000, 0.95, 0.995)
    embeddings = pa.array(
        [*base_vectors, *make_vectors_at_cosine(rng, base_vectors, 0.95)]
    )
    buckets = [
        set(bucket_ids)
        for bucket_ids in filters.buckets(filters.contents(embeddings)).to_pylist()
    ]
    assert sum(bool(buckets[n] & buckets[n + 600]) for n in range(600)) >= 594
    assert not any(buckets[n] & buckets[n + 1] for n in range(599))


def test_vectors_within_half_the_threshold_angle_are_central():
    filters = SphericalCapFilters(0.95, codes=1, books=1, words=1)
    half_angle = math.acos(0.95) / 2
    fractions = [-1.001, -0.999, 0, 0.999, 1.001]
    vectors = [
        [norm * math.cos(fraction * half_angle), norm * math.sin(fraction * half_angle)]
        for norm, fraction in enumerate(fractions, 1)
    ]
    contents = filters.contents(pa.array([*vectors, [1.0, 0.0, 0.0]]))
    assert filters.are_central(contents, filters.centre(contents)).tolist() == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]
    assert filters.matches(contents[1:4], contents[1:4]).all()


def test_components_match_brute_force(spark):
    rng = np.random.default_rng(14)
    base = rng.standard_normal((60, 32))
    chain = [rng.standard_normal((1, 32))]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.97))
    dense_cluster = make_vectors_at_cosine(rng, np.repeat(base[:1], 60, axis=0), 0.99)
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(rng, base[1:20], 0.9499),
            *chain,
            dense_cluster,
            [base[30]] * 40,
            3 * base[31:33],
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = [*rng.permutation(len(vectors) - 2).tolist(), None, 5]
    expected = connected_components(
        ids, list(zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1))))
    )

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    edge_cases = [
        *enumerate(invalid_vectors, 1000),
        (2000, [1e300, 1e300]),
        (2001, [1e-300, 1e-300]),
        (2002, [1.0, 1.0, 0.0]),
    ]
    expected += [
        *[(0, vec_id) for vec_id in range(1000, 1012)],
        (1, 2000),
        (1, 2000),
        (0, 2002),
    ]
    rows = [*zip(ids, vectors.tolist()), *edge_cases]
    result = find_embedding_components(table(spark, SCHEMA, rows), home_items=16)
    assert collect_row_counts(result) == Counter(
        (n, degree, min_id, n == min_id)
        for (n, _), (degree, min_id) in zip(rows, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_components(table(spark, SCHEMA, [])).isEmpty()
