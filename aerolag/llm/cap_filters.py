"""Near-duplicate detection for embeddings, using spherical-cap filters from random product codes.

See Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with applications to
lattice sieving" (SODA 2016). A vector passes a filter if its inner product with the filter's direction
exceeds the cap height. A product code consists of a few small codebooks of random codewords, and every sum
of one codeword per codebook is a direction. There are too many directions for a brute-force search, but the
few filters that a vector passes can be list-decoded from its inner products with the codewords. Vectors
that pass the same filter become candidate pairs and are compared exactly.

The codewords are Gaussian, so a unit vector's inner products are standard normal regardless of dimension
or data. The number of codes needed for a target recall can therefore be computed before any data is read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from aerolag.llm.corpus import read_table, row_key
from aerolag.llm.linking import MAX_BLOCK_ITEMS, ROUNDING_MARGIN, link_similar
from aerolag.llm.words import lengths_to_bounds, extend_hashes, concat_ranges
from aerolag.llm.workers import to_list_array

MIN_COSINE = 0.95
RECALL = 0.995

_MAX_CODEBOOK_SIZE = 1024
_FILTERS_PER_CODE = 2
_VECTOR_BATCH_SIZE = 256
_TRIAL_MEETINGS, _MAX_TRIAL_PAIRS = 400, 2**18


@dataclass(frozen=True)
class SphericalCapFilters:
    """Links vectors of equal dimension whose cosine similarity is at least ``min_cosine``.

    Uses ``codes`` product codes, each with ``books`` codebooks of ``words`` codewords.
    """

    min_cosine: float
    codes: int
    books: int
    words: int
    seed: int = 0

    @classmethod
    def planned(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> SphericalCapFilters:
        """Size the filters so that a pair at exactly ``min_cosine`` is found with probability ``recall``.

        More directions reduce collisions between unrelated vectors, but also between similar ones, which then
        requires more codes. The direction count therefore grows superlinearly but subquadratically in
        ``num_vectors``. As few codebooks as possible are used, because filters that share codewords are correlated.
        """
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")
        num_directions = 6000 * max(num_vectors, 100) ** 1.5
        num_codebooks = math.ceil(math.log(num_directions, _MAX_CODEBOOK_SIZE))
        codebook_size = math.ceil(num_directions ** (1 / num_codebooks))
        rng = np.random.default_rng(seed)
        collisions = 0
        trials = 0
        while collisions < _TRIAL_MEETINGS and trials < _MAX_TRIAL_PAIRS:
            collisions = collisions + _count_colliding_pairs(
                rng, num_codebooks, codebook_size, min_cosine
            )
            trials = trials + _VECTOR_BATCH_SIZE
        collisions_lower_bound = collisions - 2 * math.sqrt(collisions)
        if collisions_lower_bound <= 0:
            raise ValueError(
                f"a cosine of {min_cosine} is too low for filters made for near duplicates"
            )
        return cls(
            min_cosine,
            math.ceil(
                math.log1p(-recall) / math.log1p(-collisions_lower_bound / trials)
            ),
            num_codebooks,
            codebook_size,
            seed,
        )

    def contents(self, values: pa.Array) -> list[bytes]:
        """Serialize each vector as doubles, or as empty bytes if it is invalid.

        Vectors are scaled by a power of two so that computing their norm cannot overflow or underflow.
        """
        components = values.flatten().to_numpy(zero_copy_only=False)
        payloads = []
        for start, end in pairwise(
            lengths_to_bounds(
                pc.list_value_length(values).fill_null(0).to_numpy()
            ).tolist()
        ):
            max_abs = np.abs(components[start:end]).max(initial=0)
            is_valid = 0 < max_abs < math.inf
            payloads.append(
                np.ldexp(components[start:end], -math.frexp(max_abs)[1]).tobytes()
                if is_valid
                else b""
            )
        return payloads

    def buckets(self, payloads: list[bytes]) -> pa.Array:
        """Return the ids of the filters that each vector passes, across all codes."""
        dims = np.array([len(payload) // 8 for payload in payloads])
        cap_height = _calibrate_cap_height(self.books, self.words)
        row_indices = [np.zeros(0, np.int64)]
        filter_ids = [np.zeros(0, np.uint64)]
        for dim in np.unique(dims[dims > 0]).tolist():
            dim_rows = np.flatnonzero(dims == dim)
            vectors, norms = _stack([payloads[row] for row in dim_rows])
            unit_vectors = (vectors / norms[:, None]).astype(np.float32)
            for code in range(self.codes):
                rng = np.random.default_rng([self.seed, dim, code])
                codewords = rng.standard_normal(
                    (dim, self.books * self.words), np.float32
                )
                code_salt = rng.integers(2**64, dtype=np.uint64)
                for batch_start in range(0, len(dim_rows), _VECTOR_BATCH_SIZE):
                    products = (
                        unit_vectors[batch_start : batch_start + _VECTOR_BATCH_SIZE]
                        @ codewords
                    )
                    batch_indices, hashes = list_decode(
                        products.reshape(-1, self.books, self.words), cap_height
                    )
                    row_indices.append(dim_rows[batch_start + batch_indices])
                    filter_ids.append(hashes ^ code_salt)
        row_indices = np.concatenate(row_indices)
        filter_ids = np.concatenate(filter_ids)
        return to_list_array(
            filter_ids[np.argsort(row_indices)],
            lengths_to_bounds(np.bincount(row_indices, minlength=len(payloads))),
        )

    def matches(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        is_match = np.zeros((len(left), len(right)), bool)
        for size in set(map(len, left)) & set(map(len, right)):
            rows, columns = (
                [i for i, payload in enumerate(side) if len(payload) == size]
                for side in (left, right)
            )
            left_vectors, left_norms = _stack([left[row] for row in rows])
            right_vectors, right_norms = _stack([right[column] for column in columns])
            is_match[np.ix_(rows, columns)] = (
                left_vectors @ right_vectors.T / np.outer(left_norms, right_norms)
                >= self.min_cosine
            )
        return is_match

    def centre(self, payloads: list[bytes]) -> bytes:
        """Return the mean direction of the vectors that have the same dimension as the first."""
        vectors, norms = _stack(
            [payload for payload in payloads if len(payload) == len(payloads[0])]
        )
        return (vectors / norms[:, None]).mean(axis=0).tobytes()

    def are_central(self, payloads: list[bytes], centroid: bytes) -> np.ndarray:
        """Check whether each vector is within half the angular distance threshold of ``centroid``."""
        half_angle_filters = replace(
            self, min_cosine=math.sqrt((1 + self.min_cosine) / 2) + ROUNDING_MARGIN
        )
        return half_angle_filters.matches(payloads, [centroid])[:, 0]


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's connected component of near duplicates and whether the embedding is kept."""
    return find_embedding_components(read_table(spark, data_dir, "embeddings"))


def find_embedding_components(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    home_items: int = MAX_BLOCK_ITEMS,
) -> DataFrame:
    """Return one row per ``embedding`` with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Cosine similarity is verified in double precision. ``n_links`` counts the other directly linked rows,
    including exact duplicates. ``component_id`` is the smallest id in the connected component, and the vector
    with that id is kept. Vectors that are null, empty or zero, or contain a null or non-finite element, are
    never linked, nor are vectors of different dimensions. Rows with a null or duplicate id are processed like
    any other. Empty input produces an empty result.
    """
    value = col("embedding").cast("array<double>")
    # Spark's hash skips null elements, so include the length to distinguish such a vector from a shorter one.
    keyed_df = embeddings.select(
        row_key("vec_id", value, array_size(value)), value.alias("value")
    )
    linked_df = link_similar(
        keyed_df,
        SphericalCapFilters.planned(embeddings.count(), min_cosine, recall),
        home_items,
    )
    return linked_df.selectExpr(
        "key.id AS vec_id",
        "n_links",
        "first.id AS component_id",
        "key.id <=> first.id AS kept",
    )


def list_decode(
    products: np.ndarray, cap_height: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find all codeword combinations whose ``products[vector, codebook, codeword]`` sum to at least ``cap_height``.

    A combination has one codeword per codebook. Returns the vector index and a 64-bit hash of each one.
    A vector's slack is the amount by which its best combination exceeds the cap height. Combinations are
    extended one codebook at a time and pruned once their gap to the best exceeds the slack, so every
    remaining partial combination yields a result.
    """
    max_products = products.max(axis=2)
    slack = max_products.sum(axis=1) - cap_height
    active_rows = np.flatnonzero(slack >= 0)
    slack = slack[active_rows]
    vector_indices = np.arange(len(active_rows))
    budget = slack
    hashes = np.ones(len(active_rows), np.uint64)
    for codebook in range(products.shape[1]):
        gaps = (
            max_products[active_rows, codebook, None] - products[active_rows, codebook]
        )
        rows, codewords = np.nonzero(gaps <= slack[:, None])
        counts = np.bincount(rows, minlength=len(active_rows))
        parents = np.repeat(np.arange(len(vector_indices)), counts[vector_indices])
        candidates = concat_ranges(
            lengths_to_bounds(counts)[vector_indices], counts[vector_indices]
        )
        budget = budget[parents] - gaps[rows, codewords][candidates]
        parents = parents[budget >= 0]
        candidates = candidates[budget >= 0]
        budget = budget[budget >= 0]
        vector_indices = vector_indices[parents]
        hashes = extend_hashes(hashes[parents], codewords[candidates].astype(np.uint64))
    return active_rows[vector_indices], hashes


def _calibrate_cap_height(num_codebooks: int, codebook_size: int) -> float:
    """Return the cap height at which a unit vector passes ``_FILTERS_PER_CODE`` filters per code on average."""
    return -math.sqrt(num_codebooks) * NormalDist().inv_cdf(
        _FILTERS_PER_CODE / codebook_size**num_codebooks
    )


def _count_colliding_pairs(
    rng: np.random.Generator, num_codebooks: int, codebook_size: int, cosine: float
) -> int:
    """Simulate ``_VECTOR_BATCH_SIZE`` pairs at ``cosine``, each with its own code, and count those sharing a filter."""
    base_products, noise = rng.standard_normal(
        (2, _VECTOR_BATCH_SIZE, num_codebooks, codebook_size), np.float32
    )
    passed_filters = [
        set(
            zip(
                *(
                    column.tolist()
                    for column in list_decode(
                        products, _calibrate_cap_height(num_codebooks, codebook_size)
                    )
                ),
                strict=True,
            )
        )
        for products in (
            base_products,
            cosine * base_products + math.sqrt(1 - cosine**2) * noise,
        )
    ]
    return len({pair_index for pair_index, _ in passed_filters[0] & passed_filters[1]})


def _stack(payloads: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.frombuffer(b"".join(payloads), np.float64).reshape(len(payloads), -1)
    return vectors, np.linalg.norm(vectors, axis=1)
