import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from aerolag.llm.corpus import read_table
from aerolag.llm.importance import (
    HashedNgrams,
    gumbel_top_k,
    compute_importance_weights,
    quality_resampling,
)
from tests.llm.support import documents, make_edge_case_rows, random_text
from tests.support.compare import area_under_roc, collect_rows


def features(text):
    tokens = re.findall(
        r"[a-z\x80-\U0010ffff]+|[^a-z\x80-\U0010ffff\s]+",
        (text or "").lower(),
        re.ASCII,
    )
    return [*tokens, *pairwise(tokens)]


def test_weights_equal_target_to_raw_likelihood_ratio(spark):
    rng, num_buckets = random.Random(7), 2**21
    raw = [
        *[(n, random_text(rng, 30, 9) + " Stop!!" * (n % 3)) for n in range(30)],
        *make_edge_case_rows(long_words=20),
    ]
    raw.append((77, "long text " * 40_000))
    raw_counts = Counter(feature for _, text in raw for feature in features(text))
    target_counts = Counter(
        feature for _, text in raw[:10] for feature in features(text)
    )

    def log_ratio(feature):
        raw_prob = (raw_counts[feature] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[feature] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    expected = [
        sum(n * log_ratio(f) for f, n in Counter(features(text)).items())
        for _, text in raw
    ]
    weighted = compute_importance_weights(
        documents(spark, raw),
        documents(spark, raw[:10]),
        HashedNgrams(buckets=num_buckets),
    )
    assert [row.log_weight for row in weighted.collect()] == pytest.approx(expected)
    ranked_rows = gumbel_top_k(weighted, 0.5).collect()
    assert sorted(row.draw for row in ranked_rows) == list(range(len(raw)))
    assert sum(row.selected for row in ranked_rows) == len(raw) // 2


def test_sampling_follows_weights_and_is_deterministic(spark):
    def sample_ids(partitions):
        weighted = spark.range(0, 20_000, 1, partitions).selectExpr(
            "id AS doc_id", "ln(1 + 2 * (id % 2)) AS log_weight"
        )
        return {
            row.doc_id
            for row in gumbel_top_k(weighted, 0.05).filter("selected").collect()
        }

    selected_ids = sample_ids(1)
    assert (
        len(selected_ids) == 1000
        and 700 < sum(doc_id % 2 for doc_id in selected_ids) < 790
    )
    assert selected_ids == sample_ids(4)


def test_weights_rank_held_out_documents_by_quality(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 0
    weighted = compute_importance_weights(
        docs,
        docs.join(
            labels.filter(~is_held_out).filter("quality = 1"), "doc_id", "left_semi"
        ),
    )
    assert (
        area_under_roc(
            collect_rows(weighted.join(labels.filter(is_held_out), "doc_id")),
            "quality",
            "log_weight",
        )
        > 0.9
    )


def test_job_weights_every_document_and_selects_expected_fraction(spark, small_dir):
    rows = quality_resampling(spark, small_dir).collect()
    assert len(rows) == read_table(spark, small_dir, "documents").count()
    assert sum(row.selected for row in rows) == round(0.8 * len(rows))


def test_handles_empty_raw_or_target_corpus(spark):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, [(1, "some text")])
    assert compute_importance_weights(
        single_doc, empty_docs
    ).first().log_weight == pytest.approx(0)
    assert gumbel_top_k(
        compute_importance_weights(empty_docs, single_doc), 0.5
    ).isEmpty()
