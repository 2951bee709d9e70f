import math
import random

import pytest

from aerolag.llm.backoff import TRIGRAM_SCORES_SQL, compute_backoff_scores
from tests.llm.support import documents, make_edge_case_rows, random_text
from tests.support.compare import assert_same_rows


def test_scores_match_sql(spark, run_sql):
    rng = random.Random(8)
    rows = [
        (n, random_text(rng, rng.randrange(40), 60) + " Of THE" * (n % 3))
        for n in range(200)
    ]
    docs = documents(spark, [*rows, *make_edge_case_rows()], partitions=3)
    assert_same_rows(compute_backoff_scores(docs), run_sql(TRIGRAM_SCORES_SQL, docs))


def test_score_with_separate_training_corpus_matches_manual_calculation(spark):
    corpus = documents(spark, [(1, "a b c"), (2, "a b d"), (3, "c d")])
    (scored,) = compute_backoff_scores(
        documents(spark, [(7, "A b c d new")]), corpus, passes=1
    ).collect()
    # Unigram "a", bigram "a b", trigram "a b c", "c d" after one backoff, and an out-of-vocabulary word after two.
    expected_score = (3 / 9) * (2 / 2) * (1 / 2) * (0.4 * 1 / 2) * (0.4**2 / 9)
    assert tuple(scored) == pytest.approx(
        (7, 5, math.log(expected_score), expected_score ** (-1 / 5))
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_input_without_tokens(spark, rows):
    scores = compute_backoff_scores(documents(spark, rows), passes=1)
    assert sorted(scores.collect()) == [(doc_id, 0, 0.0, None) for doc_id, _ in rows]
