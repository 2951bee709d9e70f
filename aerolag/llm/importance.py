"""Select documents similar to a target corpus using importance resampling.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two generative
models over hashed word n-grams are fitted, one on all target text and one on all raw text. A document's
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking
the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from aerolag.llm.corpus import read_table, sanitize_text
from aerolag.llm.words import LETTERS_OR_MARKS, ngram_hashes, segment_ids, split_words
from aerolag.llm.workers import map_column, prepare_workers, batch_slices
from aerolag.operators.joins import measure_and_broadcast
from aerolag.operators.running import number_rows
from aerolag.sources.scratch import materialize_and_count

SAMPLE_FRACTION = 0.8


@dataclass(frozen=True)
class HashedNgrams:
    """Hash n-grams of up to ``order`` lowercased words or punctuation marks into ``buckets`` features."""

    order: int = 2
    buckets: int = 10_000

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the bucket and source text index of every n-gram."""
        words = split_words(texts, LETTERS_OR_MARKS)
        hashes = words.hashes()
        text_indices = segment_ids(words.bounds)
        for n in range(1, self.order + 1):
            ngrams, starts = ngram_hashes(hashes, words.bounds, n)
            yield (ngrams % np.uint64(self.buckets)).astype(np.int64), text_indices[
                starts
            ]

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the occurrences of each bucket across ``docs``. Each task emits at most one row per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for chunk in batch_slices(batch["text"]):
                    for buckets, _ in self.of(batch["text"][chunk]):
                        counts += np.bincount(buckets, minlength=self.buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        prepare_workers(docs.sparkSession)
        partial_counts = docs.select(sanitize_text()).mapInArrow(
            count_partition, "bucket long, count long"
        )
        totals = np.zeros(self.buckets, np.int64)
        for bucket, count in partial_counts.groupBy("bucket").sum("count").collect():
            totals[bucket] = count
        return totals


def quality_resampling(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Weight documents by similarity to those labelled high quality and mark a ``fraction`` as selected."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    target_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    return gumbel_top_k(
        compute_importance_weights(
            docs, docs.join(measure_and_broadcast(target_ids), "doc_id", "left_semi")
        ),
        fraction,
    )


def compute_importance_weights(
    raw: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``n_features`` and ``score`` (log weight per feature) per raw document.

    The raw model uses add-one smoothing and the target model is smoothed towards the raw model, so all
    log weights are 0 if the target is empty. Null and empty texts have a log weight and score of 0.
    """
    raw_counts = features.count(raw)
    target_counts = features.count(target)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + features.buckets)
    target_model = (target_counts + features.buckets * raw_model) / (
        target_counts.sum() + features.buckets
    )
    log_ratios = np.log(target_model / raw_model)

    def compute_log_weights(texts: pa.Array) -> list[np.ndarray]:
        log_weights = np.zeros(len(texts))
        counts = np.zeros(len(texts), np.int64)
        for buckets, text_indices in features.of(texts):
            log_weights += np.bincount(text_indices, log_ratios[buckets], len(texts))
            counts += np.bincount(text_indices, minlength=len(texts))
        return [log_weights, counts]

    weighted_docs = map_column(
        raw.select("doc_id", sanitize_text()),
        "text",
        compute_log_weights,
        "log_weight double, n_features long",
    )
    return weighted_docs.withColumn(
        "score", col("log_weight") / greatest("n_features", lit(1))
    )


def gumbel_top_k(weighted_docs: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample by ``log_weight``, adding ``draw`` (the zero-based sampling rank) and a ``selected`` flag.

    Exactly ``round(fraction * row_count)`` rows are selected. The noise is a hash of ``doc_id`` and ``seed``,
    so it is deterministic across reruns and task retries. Rows with the same id, including null, get the
    same noise but distinct ranks.
    """
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2.0**52
    sort_key = log(-log(uniform)) - col("log_weight")
    rows = weighted_docs.drop("draw", "selected").select(
        struct("*").alias("row"), sort_key.alias("lateness")
    )
    rows, row_count = materialize_and_count(rows)
    # Even with equal weights, the noise spreads rows so that the finest block holds about a millionth of them.
    blocks = [floor(col("lateness") * scale) for scale in (2.0**18, 2.0**0)]
    ranked = number_rows(rows, [], ["lateness", "row.doc_id"], blocks, "draw")
    return ranked.select(
        "row.*", "draw", (col("draw") < round(fraction * row_count)).alias("selected")
    )
