"""Classify toxicity by comparing how well text windows compress with toxic and non-toxic dictionaries.

Both dictionaries are trained on a bounded sample of labelled documents (see ``compression``). Every
window of every document is then scored map-side, without a shuffle.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    octet_length,
    xxhash64,
)

from aerolag.llm.compression import CompressionClassifier
from aerolag.llm.corpus import read_table, sanitize_text
from aerolag.llm.workers import prepare_workers, batch_slices

EXAMPLES_PER_CLASS = 4000
EXAMPLE_BYTES_PER_CLASS = 12_000_000


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels outside the holdout set, then score every document for toxicity."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation holdout. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    bytes_per_class: int = EXAMPLE_BYTES_PER_CLASS,
) -> CompressionClassifier:
    """Train a classifier on whole documents with a ``toxic`` label of 1 or 0, sampled by a hash of their id.

    Each class is capped at ``examples_per_class`` rows and ``bytes_per_class`` bytes. Texts larger than
    an eighth of the byte limit are excluded. Null labels and ids are ignored, and conflicting labels
    resolve to toxic. Without toxic examples, the model never predicts toxic.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    id_hash = xxhash64("doc_id")
    toxic, benign = (
        doc_labels.filter(f"toxic = {label}").orderBy(id_hash).limit(examples_per_class)
        for label in (1, 0)
    )
    num_bytes = octet_length("text")
    candidates = docs.select("doc_id", sanitize_text()).join(
        broadcast(toxic.union(benign)), "doc_id"
    )
    class_window = Window.partitionBy("toxic").orderBy(id_hash)
    examples = (
        candidates.filter(num_bytes <= bytes_per_class // 8)
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("bytes", F.sum(num_bytes).over(class_window))
        .filter(col("bytes") <= bytes_per_class)
    )

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("doc_id")
        model = CompressionClassifier.fit(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1
        )
        return pa.table({"model": [pickle.dumps(model)]})

    # Train in a single task so that only the small model is collected to the driver.
    prepare_workers(docs.sparkSession)
    model_row = examples.groupBy().applyInArrow(fit, "model binary").first()
    if model_row is None:
        return CompressionClassifier.fit(pa.array([], pa.string()), np.zeros(0, bool))
    return pickle.loads(model_row.model)


def score_toxicity(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

    The score depends only on the full text, so null and duplicate ids are allowed. Null and empty texts
    get the same score as any text with no toxic matches. Empty input produces an empty result.
    """
    scores = docs.select(
        "doc_id", _toxicity_score(docs.sparkSession, model).alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """Filter out documents predicted to be toxic, preserving all columns."""
    return docs.filter(_toxicity_score(docs.sparkSession, model) < 0.5)


def _toxicity_score(spark: SparkSession, model: CompressionClassifier) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.zeros(0),
                    *(model.score(texts[chunk]) for chunk in batch_slices(texts)),
                ]
            )
        )

    prepare_workers(spark)
    return arrow_udf(score, "double")(sanitize_text())
