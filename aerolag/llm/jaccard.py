"""Join documents on the Jaccard similarity of their word n-grams using MinHash LSH.

Each document's n-gram set gets a MinHash signature, which is split into bands (Broder 1997; Leskovec,
Rajaraman and Ullman, "Mining of Massive Datasets", chapter 3). Documents that share a band hash become
candidate pairs and are verified against their full sets. There are therefore no false positives, and
the banding parameters control the false negative rate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh3_64_digest

from aerolag.llm.corpus import read_table, repeat_rows, row_key, sanitize_text
from aerolag.llm.linking import MAX_BLOCK_ITEMS, ROUNDING_MARGIN, link_similar
from aerolag.llm.words import (
    lengths_to_bounds,
    extend_hashes,
    ngram_hashes,
    segment_ids,
    concat_ranges,
    split_words,
)
from aerolag.llm.workers import to_list_array, bounded_slices

# An n-gram shared by more than this fraction of a tile's pairs is cheaper to count by matrix multiplication.
_DENSITY_THRESHOLD = 1 / 512
_CELLS_PER_BATCH = 2**21


@dataclass(frozen=True)
class Jaccard:
    """Match texts whose sets of ``ngram_words``-word n-grams have a Jaccard similarity of at least ``threshold``.

    Text is lowercased and split on ASCII whitespace. A text shorter than ``ngram_words`` is treated as a
    single n-gram. A pair exactly at the threshold is found with probability ``recall``; more similar pairs
    are found with higher probability.
    """

    threshold: float = 0.8
    ngram_words: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows per band) that meet the recall with the most rows, minimizing false candidates."""
        best = None
        for rows in range(1, self.max_hashes + 1):
            bands = math.ceil(
                math.log1p(-self.recall) / math.log1p(-(self.threshold**rows))
            )
            if bands * rows > self.max_hashes:
                break
            best = bands, rows
        if best is None:
            raise ValueError(
                f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
            )
        return best

    def contents(self, values: pa.Array) -> list[bytes]:
        """Encode each text as its sorted, distinct 64-bit n-gram hashes."""
        words = split_words(values)
        hashes = words.hashes()
        ngrams, starts = ngram_hashes(hashes, words.bounds, self.ngram_words)
        ngram_sets = []
        for text_idx, (start, end) in enumerate(
            pairwise(np.searchsorted(starts, words.bounds).tolist())
        ):
            if start < end:
                sorted_ngrams = np.sort(ngrams[start:end])
                ngram_sets.append(
                    sorted_ngrams[
                        np.append(True, sorted_ngrams[1:] != sorted_ngrams[:-1])
                    ].tobytes()
                )
            else:
                hash_bytes = hashes[
                    words.bounds[text_idx] : words.bounds[text_idx + 1]
                ].tobytes()
                ngram_sets.append(hash_bytes and xxh3_64_digest(hash_bytes))
        return ngram_sets

    def buckets(self, contents: list[bytes]) -> pa.Array:
        """Return the band hashes of each set's MinHash signature."""
        bands, rows = self.banding()
        ngrams, bounds = _flatten(contents)
        has_ngrams = np.diff(bounds) > 0
        starts = bounds[:-1][has_ngrams]
        ngrams_u32 = (ngrams >> np.uint64(32)).astype(np.uint32)
        permutations = np.random.default_rng(self.seed).integers(
            2**32, size=(bands, rows, 2), dtype=np.uint32
        )
        hashes = np.tile(np.arange(bands, dtype=np.uint64), (len(starts), 1))
        permuted = np.empty_like(ngrams_u32)
        for band in range(bands):
            for factor, offset in permutations[band]:
                np.multiply(ngrams_u32, factor | 1, out=permuted)
                permuted += offset
                hashes[:, band] = extend_hashes(
                    hashes[:, band], np.minimum.reduceat(permuted, starts)
                )
        return to_list_array(hashes.ravel(), lengths_to_bounds(has_ngrams * bands))

    def matches(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        return _pairwise_jaccard(left, right) >= self.threshold

    def centre(self, contents: list[bytes]) -> bytes:
        """Return the n-grams that occur in more than half of the sets."""
        ngrams, doc_freqs = np.unique(_flatten(contents)[0], return_counts=True)
        return ngrams[2 * doc_freqs > len(contents)].tobytes()

    def are_central(self, contents: list[bytes], centroid: bytes) -> np.ndarray:
        """Flag sets whose Jaccard distance (1 - similarity) to ``centroid`` is within half the distance threshold."""
        return (
            _pairwise_jaccard(contents, [centroid])[:, 0]
            >= (1 + self.threshold) / 2 + ROUNDING_MARGIN
        )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def cluster_near_duplicates(
    docs: DataFrame, similarity: Jaccard = Jaccard(), home_items: int = MAX_BLOCK_ITEMS
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each document.

    ``n_links`` counts the other matching rows, including exact duplicates. ``class_id`` is the smallest id
    in the connected component, and ``kept`` flags that document. Null texts and texts without words match
    nothing. Rows with a null or duplicate id are processed normally; rows with the same id and text get
    identical results. Empty input returns an empty result. ``home_items`` is the target number of items
    per comparison block.
    """
    return _link_documents(docs, similarity, home_items).selectExpr(
        "key.id AS doc_id", "first.id AS class_id", "n_links", "key = first AS kept"
    )


def drop_near_duplicates(docs: DataFrame, similarity: Jaccard = Jaccard()) -> DataFrame:
    """Keep exactly one document per cluster, the one with the smallest id, preserving all columns."""
    canonical_keys = (
        _link_documents(docs, similarity, MAX_BLOCK_ITEMS)
        .filter("key = first")
        .select("key")
        .distinct()
    )
    return repeat_rows(docs, _key(), canonical_keys.withColumn("times", lit(1)))


def intersection_sizes(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    left_ngrams, left_bounds = _flatten(left)
    right_ngrams, right_bounds = _flatten(right)
    order = np.argsort(right_ngrams)
    right_ngrams = right_ngrams[order]
    postings = segment_ids(right_bounds)[order]

    # Identify each left n-gram that also occurs on the right by the start offset of its posting list.
    order = np.argsort(left_ngrams)
    left_ngrams = left_ngrams[order]
    rows = segment_ids(left_bounds)[order]
    starts = np.searchsorted(right_ngrams, left_ngrams, "left")
    counts = np.searchsorted(right_ngrams, left_ngrams, "right") - starts
    rows = rows[counts > 0]
    starts = starts[counts > 0]
    counts = counts[counts > 0]
    is_dense = np.bincount(starts)[starts] * counts > _DENSITY_THRESHOLD * len(
        left
    ) * len(right)

    intersections = np.zeros((len(left), len(right)), np.int32)
    _add_dense_intersections(
        intersections, rows[is_dense], starts[is_dense], counts[is_dense], postings
    )
    _add_sparse_intersections(
        intersections, rows[~is_dense], starts[~is_dense], counts[~is_dense], postings
    )
    return intersections


def _pairwise_jaccard(left: list[bytes], right: list[bytes]) -> np.ndarray:
    intersections = intersection_sizes(left, right)
    sizes = [
        np.array([len(content) // 8 for content in side], np.int32)
        for side in (left, right)
    ]
    return intersections / (np.add.outer(*sizes) - intersections)


def _add_dense_intersections(
    intersections: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    postings: np.ndarray,
) -> None:
    _, first_indices, columns = np.unique(
        starts, return_index=True, return_inverse=True
    )
    width = max(_CELLS_PER_BATCH // max(intersections.shape), 1)
    for column in range(0, len(first_indices), width):
        batch = first_indices[column : column + width]
        entries = slice(*np.searchsorted(columns, [column, column + width]))
        left, right = (
            np.zeros((size, len(batch)), np.float32) for size in intersections.shape
        )
        left[rows[entries], columns[entries] - column] = 1
        right[
            postings[concat_ranges(starts[batch], counts[batch])],
            segment_ids(lengths_to_bounds(counts[batch])),
        ] = 1
        intersections += (left @ right.T).astype(np.int32)


def _add_sparse_intersections(
    intersections: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    postings: np.ndarray,
) -> None:
    for batch in bounded_slices(counts, _CELLS_PER_BATCH):
        flat_indices = (
            np.repeat(rows[batch] * intersections.shape[1], counts[batch])
            + postings[concat_ranges(starts[batch], counts[batch])]
        )
        np.add.at(intersections.ravel(), flat_indices, np.int32(1))


def _flatten(contents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(contents), np.uint64), lengths_to_bounds(
        [len(content) // 8 for content in contents]
    )


def _key() -> Column:
    return row_key("doc_id", "text")


def _link_documents(docs: DataFrame, similarity: Jaccard, home_items: int) -> DataFrame:
    return link_similar(
        docs.select(_key(), sanitize_text().alias("value")), similarity, home_items
    )
