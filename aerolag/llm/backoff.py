"""Stupid Backoff language-model scoring with distributed n-gram count tables.

See Brants et al., "Large Language Models in Machine Translation" (2007). A word's score is the count of
the longest observed n-gram ending in it divided by the count of that n-gram's context, multiplied by ``alpha``
for each backoff step. The unigram score is (word count + 1) / (total words + 1).

Documents are exploded into n-grams, which are hash-partitioned and aggregated into a count table. That
table is joined back to the n-grams, partition by partition, and the log scores are summed per document.

N-grams are shuffled as packed arrays rather than one per row: each block of documents emits one sorted
run of distinct n-grams and their counts per hash shard. A shuffled n-gram therefore costs about eight bytes,
and even the most frequent one is sent only once per block. Shards are processed in several passes, and
shuffle files are cleaned up after each pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, monotonically_increasing_id, try_divide

from aerolag.llm.corpus import read_table, sanitize_text
from aerolag.llm.words import (
    as_list,
    lengths_to_bounds,
    split_bytes,
    hash_values,
    ngram_hashes,
    segment_ids,
    split_words,
    text_bytes,
)
from aerolag.llm.workers import prepare_workers, short_lived_shuffles, batch_slices
from aerolag.sources.scratch import materialize

ORDER = 3
ALPHA = 0.4

_BLOCK_BYTES = 2**22
_NGRAMS_PER_SHARD = 2**20
_MIN_SHARDS_PER_PASS = 64
# Each block is a multi-megabyte row, so the Parquet writer must check its buffer sizes after every row.
_BLOCK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}

TRIGRAM_SCORES_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), positions AS (
    SELECT row_no, unnest(words) AS w3, generate_subscripts(words, 1) AS place FROM texts
), trigrams AS (
    SELECT *, lag(w3, 2) OVER text AS w1, lag(w3) OVER text AS w2
    FROM positions WINDOW text AS (PARTITION BY row_no ORDER BY place)
), others AS (
    SELECT row_no, place, count(*) OVER () AS total,
           count(w1) OVER (PARTITION BY w1, w2, w3) - 1 AS c3,
           count(w2) OVER (PARTITION BY w2, w3) - 1 AS c2,
           count(w3) OVER (PARTITION BY w3) - 1 AS c1
    FROM trigrams
), scores AS (
    SELECT row_no, CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text
                        WHEN c2 > 0 THEN pow({ALPHA}, least(place, 3) - 2) * c2 / lag(c1) OVER text
                        ELSE pow({ALPHA}, least(place, 3) - 1) * (c1 + 1) / total END AS score
    FROM others WINDOW text AS (PARTITION BY row_no ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(ln(score)), 0) AS log_score, exp(-avg(ln(score))) AS perplexity
FROM texts LEFT JOIN scores USING (row_no) GROUP BY row_no, doc_id
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all documents."""
    return compute_backoff_scores(read_table(spark, data_dir, "documents"))


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    alpha: float = ALPHA,
    passes: int = 3,
) -> DataFrame:
    """Score ``docs`` against ``corpus``, returning ``doc_id``, ``n_words``, ``log_score`` (base e) and ``perplexity``.

    If ``corpus`` is omitted, counts come from ``docs`` and exclude the occurrence being scored (leave-one-out),
    since no n-gram would otherwise be unseen. Text is lowercased and split on ASCII whitespace.
    Null and empty texts have no words, a log score of 0 and null perplexity. Every row is counted and
    scored, even if its ID is null or duplicated. Empty input produces an empty result.
    """
    blocks = build_word_blocks(docs)
    corpus_blocks, held_out_count = (
        (blocks, 1) if corpus is None else (build_word_blocks(corpus), 0)
    )
    n_corpus_words = _count_words(corpus_blocks)
    max_words = (
        n_corpus_words if corpus is None else max(n_corpus_words, _count_words(blocks))
    )
    shards_per_pass = max(
        math.ceil(order * max_words / _NGRAMS_PER_SHARD / passes), _MIN_SHARDS_PER_PASS
    )

    joined = []
    for first_shard in range(0, passes * shards_per_pass, shards_per_pass):
        ngram_args = (
            order,
            passes * shards_per_pass,
            range(first_shard, first_shard + shards_per_pass),
        )
        ngrams = explode_ngrams(blocks, *ngram_args)
        counts = count_ngrams(
            ngrams if corpus is None else explode_ngrams(corpus_blocks, *ngram_args),
            held_out_count,
        )
        with short_lived_shuffles(docs.sparkSession):
            joined.append(
                materialize(_join_counts(ngrams, counts), {"compression": "zstd"})
            )

    scores = _score_documents(
        blocks,
        reduce(DataFrame.union, joined),
        order,
        alpha,
        n_corpus_words - held_out_count,
    )
    return scores.withColumn(
        "perplexity", exp(try_divide(-col("log_score"), "n_words"))
    )


def build_word_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize documents once and materialize their word hashes as one row per ``block`` of a few megabytes."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(batch["text"], _BLOCK_BYTES):
                words = split_words(batch["text"][row_slice])
                vocabulary = pa.array(hash_values(words.vocabulary)).dictionary_encode()
                list_offsets = pa.array([0, len(words.bounds) - 1], pa.int32())
                columns = {
                    "doc_ids": pa.ListArray.from_arrays(
                        list_offsets, batch["doc_id"][row_slice]
                    ),
                    "lengths": pa.ListArray.from_arrays(
                        list_offsets, np.diff(words.bounds)
                    ),
                    "n_words": [len(words.indices)],
                    "vocabulary": [vocabulary.dictionary.to_numpy().tobytes()],
                    "indices": [
                        _compress_ints(vocabulary.indices.to_numpy()[words.indices])
                    ],
                }
                yield pa.record_batch(columns)

    prepare_workers(docs.sparkSession)
    schema = "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, indices binary"
    blocks = docs.select(col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        encode_blocks, schema
    )
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()), _BLOCK_WRITE_OPTIONS
    )


def explode_ngrams(
    blocks: DataFrame, order: int, n_shards: int, shard_range: range
) -> DataFrame:
    """Emit the sorted distinct ``grams`` and their ``counts`` per ``block`` and hash ``shard`` in ``shard_range``."""
    width = 2**64 // n_shards + 1

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            grams = np.concatenate(
                [hashes for hashes, _ in _extract_ngrams(block, order)]
            )
            in_range = (grams >= shard_range.start * width) & (
                grams <= min(shard_range.stop * width, 2**64) - 1
            )
            grams, counts = np.unique(grams[in_range], return_counts=True)
            shard_ids, sizes = np.unique(
                (grams // np.uint64(width)).astype(np.int32), return_counts=True
            )
            columns = {
                "shard": shard_ids,
                "block": pa.repeat(block["block"][0], len(shard_ids)),
                "grams": split_bytes(grams, 8 * lengths_to_bounds(sizes)).cast(
                    pa.binary()
                ),
                "counts": split_bytes(
                    counts.astype(np.int32), 4 * lengths_to_bounds(sizes)
                ).cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    return blocks.drop("doc_ids").mapInArrow(
        explode_blocks, "shard int, block long, grams binary, counts binary"
    )


def count_ngrams(ngrams: DataFrame, held_out_count: int = 0) -> DataFrame:
    """Sum counts by ``shard`` and n-gram hash (``gram``), subtract ``held_out_count`` and keep positive counts."""

    def count_shard(key: tuple, runs: pa.Table) -> pa.Table:
        grams, inverse = np.unique(
            _binary_to_numpy(runs["grams"], np.int64), return_inverse=True
        )
        counts = (
            np.bincount(inverse, _binary_to_numpy(runs["counts"], np.int32)).astype(
                np.int64
            )
            - held_out_count
        )
        is_seen = counts > 0
        return pa.table(
            {
                "shard": pa.repeat(key[0], is_seen.sum()),
                "gram": grams[is_seen],
                "count": counts[is_seen],
            }
        )

    return ngrams.groupBy("shard").applyInArrow(
        count_shard, "shard int, gram long, count long"
    )


def _join_counts(ngrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Left-join each run to the count table. Emit ``totals`` without hashes, as each block can rebuild their order."""

    def join_shard(runs: pa.Table, shard_counts: pa.Table) -> pa.Table:
        grams, offsets = text_bytes(runs["grams"].combine_chunks())
        match_indices = pc.index_in(
            np.frombuffer(grams, np.int64), shard_counts["gram"].combine_chunks()
        )
        totals = np.split(
            shard_counts["count"].take(match_indices).fill_null(0).to_numpy(),
            offsets // 8,
        )[1:-1]
        return runs.select(["block", "shard"]).append_column(
            "totals", pa.array(map(_compress_ints, totals), pa.binary())
        )

    by_shard = ngrams.groupBy("shard").cogroup(counts.groupBy("shard"))
    return by_shard.applyInArrow(join_shard, "block long, shard int, totals binary")


def _score_documents(
    blocks: DataFrame, joined: DataFrame, order: int, alpha: float, total_words: int
) -> DataFrame:
    def score_block(block: pa.Table, runs: pa.Table) -> pa.Table:
        ngrams = _extract_ngrams(block, order)
        _, ranks = np.unique(
            np.concatenate([hashes for hashes, _ in ngrams]), return_inverse=True
        )
        totals = np.concatenate(
            [
                np.zeros(0, np.int64),
                *map(_decompress_ints, as_list(runs.sort_by("shard")["totals"])),
            ]
        )
        counts = np.split(
            totals[ranks], np.cumsum([len(starts) for _, starts in ngrams])
        )

        scores = (counts[0] + 1) / (total_words + 1)
        context_counts = counts[0].copy()
        for context_len in range(1, order):
            starts, ngram_counts = ngrams[context_len][1], counts[context_len]
            ratios = ngram_counts / np.maximum(context_counts[starts], 1)
            scores[starts + context_len] = np.where(
                ngram_counts > 0, ratios, alpha * scores[starts + context_len]
            )
            context_counts[starts] = ngram_counts

        lengths = block["lengths"][0].values
        log_scores = np.bincount(
            segment_ids(lengths_to_bounds(lengths.to_numpy())),
            np.log(scores),
            len(lengths),
        ).astype(float)
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_words": lengths,
                "log_score": log_scores,
            }
        )

    by_block = blocks.groupBy("block").cogroup(joined.groupBy("block"))
    return by_block.applyInArrow(
        score_block, "doc_id long, n_words long, log_score double"
    )


def _extract_ngrams(
    block: pa.RecordBatch | pa.Table, order: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a block's n-gram hashes and start positions for each n from 1 to ``order``."""
    vocabulary = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)
    word_hashes = vocabulary[_decompress_ints(block["indices"][0].as_py())]
    bounds = lengths_to_bounds(block["lengths"][0].values.to_numpy())
    return [ngram_hashes(word_hashes, bounds, n) for n in range(1, order + 1)]


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with zstd. Best for mostly small values."""
    n_planes = max(-(-int(numbers.max(initial=0)).bit_length() // 8), 1)
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :n_planes].T
    return bytes([n_planes]) + zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return sum(
        plane.astype(np.int64) << 8 * byte_index
        for byte_index, plane in enumerate(planes)
    )


def _binary_to_numpy(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(text_bytes(column.combine_chunks())[0], dtype)


def _count_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_words")).first()[0] or 0
