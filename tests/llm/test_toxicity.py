import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from aerolag.llm.compression import CompressionClassifier
from aerolag.llm.corpus import read_table
from aerolag.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    is_held_out,
    score_toxicity,
    toxicity_scores,
    read_training_labels,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    random_text,
    table,
    collect_row_counts,
    words,
)
from tests.support.compare import area_under_roc, collect_rows

# Synthetic placeholders for abusive words.
TOXIC_WORDS = ["zorch", "wurx", "vashrag", "quorsel"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_text(rng, is_toxic, length=100):
    text_words = words(rng, length) + rng.choices(TOXIC_WORDS, k=3 * is_toxic)
    return " ".join(rng.sample(text_words, len(text_words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    rows = [
        (doc_id, make_text(rng, doc_id % 5 == 0)) for doc_id in range(300)
    ] + make_edge_case_rows()
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (9000, 0),
        (9003, None),
        (None, 1),
    ]
    return fit_toxicity(documents(spark, rows), table(spark, LABELS_SCHEMA, labels))


@pytest.fixture(scope="module")
def labelled(spark, medium_dir):
    """Return a model fitted on enough provided labels to rely on the average, plus held-out toxic and clean texts."""
    data_dir = str(Path(medium_dir).with_name("sf0.1"))
    docs_df = read_table(spark, data_dir, "documents")
    held_out_df = docs_df.join(read_table(spark, data_dir, "labels"), "doc_id").filter(
        is_held_out()
    )
    rows = held_out_df.orderBy("doc_id").collect()
    toxic_texts, clean_texts = (
        [row.text for row in rows if row.toxic == label] for label in (1, 0)
    )
    return (
        fit_toxicity(docs_df, read_training_labels(spark, data_dir)),
        toxic_texts,
        clean_texts,
    )


def test_drops_toxic_documents_and_keeps_clean_and_edge_case_rows(spark, model):
    rng = random.Random(16)
    clean_rows = [
        *[(doc_id, make_text(rng, False)) for doc_id in range(50)],
        *make_edge_case_rows(),
    ]
    toxic_rows = [(doc_id, make_text(rng, True).upper()) for doc_id in range(100, 150)]
    docs_df = documents(spark, [*clean_rows, *toxic_rows])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        collect_row_counts(filtered_df.select("doc_id", "text")).elements(), key=str
    ) == sorted(clean_rows, key=str)
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == len(clean_rows + toxic_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )


def test_detects_toxic_passage_at_end_of_long_text(model):
    rng = random.Random(17)
    text = " ".join(
        [random_text(rng, 50_000), *(make_text(rng, True, 40) for _ in range(4))]
    )
    assert model.score(pa.array([text]))[0] >= 0.5


@pytest.mark.parametrize("length", [5_000, 20_000])
def test_detects_held_out_toxic_texts_embedded_in_long_clean_texts(
    spark, labelled, length
):
    classifier, toxic_texts, clean_texts = labelled
    rng = random.Random(25)
    clean_words = " ".join(clean_texts).split()
    clean_chunks = [
        clean_words[start : start + length]
        for start in range(0, len(clean_words) - length, length)
    ]
    mixed_texts = []
    for text in toxic_texts:
        chunk = rng.choice(clean_chunks)
        position = rng.randrange(length + 1)
        mixed_texts.append(" ".join([*chunk[:position], text, *chunk[position:]]))
    docs_df = documents(
        spark, list(enumerate([*mixed_texts, *map(" ".join, clean_chunks)]))
    )
    rejected_ids = {
        row.doc_id
        for row in score_toxicity(docs_df, classifier).collect()
        if row.predicted
    }
    assert sum(doc_id < len(mixed_texts) for doc_id in rejected_ids) >= 0.8 * len(
        mixed_texts
    )
    assert sum(doc_id >= len(mixed_texts) for doc_id in rejected_ids) <= 0.1 * len(
        clean_chunks
    )
    assert {row.doc_id for row in drop_toxic(docs_df, classifier).collect()} == set(
        range(len(mixed_texts + clean_chunks))
    ) - rejected_ids


def test_detects_toxic_passage_despite_heavy_clean_padding(labelled):
    classifier, toxic_texts, _ = labelled
    passage = toxic_texts[classifier.score(pa.array(toxic_texts)).argmax()]
    assert (
        classifier.score(
            pa.array([f"{'plain ' * 500_000}{passage}{' plain' * 500_000}"])
        )[0]
        >= 0.5
    )


def test_duplicated_toxic_example_does_not_make_its_harmless_words_toxic():
    rng = random.Random(18)
    harmless_text = " ".join(
        f"topic{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"
    )
    duplicates = [f"{harmless_text} zorch wurx"] * 40
    texts = [make_text(rng, n % 5 == 0) for n in range(300)] + duplicates
    classifier = CompressionClassifier.fit(
        pa.array(texts), np.array([n % 5 == 0 or n >= 300 for n in range(340)])
    )
    assert classifier.score(pa.array([harmless_text]))[0] < 0.5


def test_harmless_words_sharing_prefix_with_toxic_word_are_not_flagged():
    rng = random.Random(24)
    similar_words = ["vashes", "vashing", "vashy"]
    texts = [
        f"{make_text(rng, n % 5 == 0)} {similar_words[n % 3] if n % 50 == 1 else ''}"
        for n in range(300)
    ]
    classifier = CompressionClassifier.fit(pa.array(texts), np.arange(300) % 5 == 0)
    test_texts = [
        " ".join(f"{word} {random_text(rng, 15)}" for word in keywords)
        for keywords in (similar_words, ["vashrag"] * 3)
    ]
    assert (classifier.score(pa.array(test_texts)) >= 0.5).tolist() == [False, True]


def test_held_out_accuracy(spark, medium_dir):
    scores_df = toxicity_scores(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id", "left"
    )
    rows = collect_rows(scores_df)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    held_out = [row for row in rows if row["held_out"] and row["toxic"] is not None]
    training_ids = {
        row.doc_id for row in read_training_labels(spark, medium_dir).collect()
    }
    assert training_ids.isdisjoint(row["doc_id"] for row in held_out)
    assert area_under_roc(held_out, "toxic", "score") > 0.8
    assert np.mean([row["predicted"] == row["toxic"] for row in held_out]) > 0.92


def test_untrained_model_drops_nothing_and_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, make_edge_case_rows(long_words=10))
    untrained_model = fit_toxicity(docs_df, table(spark, LABELS_SCHEMA, []))
    assert drop_toxic(docs_df, untrained_model).count() == docs_df.count()
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()
