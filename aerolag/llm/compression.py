"""A binary text classifier based on two zstandard dictionaries.

Each window of words is compressed with both class dictionaries. The window's gain is the number of bytes
that the positive dictionary saves over the negative one, and a window whose gain reaches a threshold is a
hit. Logistic regression maps a text's hits to a probability. The regression and the thresholds are
calibrated on examples held out from dictionary training.

Training on uniformly positive examples makes the regression average over the text, so it misses a single
positive passage in a long text. The passage with the most hits therefore has a separate threshold that is
independent of text length, as does the densest two-window burst. Both allow multiple hits per window.

Most words are equally common in both classes, and their chance dictionary matches would overwhelm the
signal. Only discriminative terms are therefore serialized in a window: words or word prefixes that are far
more frequent in one class than in the other. Each term is followed by its checksum, so that even a short
term saves bytes on a full match, while a partial match saves little.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from xxhash import xxh3_64_digest

from aerolag.llm.words import (
    LETTERS,
    as_list,
    lengths_to_bounds,
    ngram_hashes,
    split_words,
)
from aerolag.llm.workers import batch_slices

WINDOW_WORDS = 8
PASSAGE_WINDOWS = 64

_TERM_BYTES = (4, 5, 6, 7, 8, 32)
_MAX_TERMS = 4096
# A discriminative term must reach this ratio of class rates and one of these log-likelihood ratio thresholds.
# Small training sets need a low threshold; in large ones, some terms would reach it by chance.
_MIN_RATE_RATIO = 10.0
_MIN_STRENGTH_CANDIDATES = (13.0, 20.0, 40.0)
_DICTIONARY_BYTES = 2**17
_COMPRESSION_LEVEL = 6
# zstandard stores very small inputs uncompressed unless part of the input is guaranteed to compress.
_PADDING = bytes(32)
_NUM_FOLDS = 5
_MIN_GAIN_CANDIDATES = range(4, 16)
_RIDGE_PENALTY = 0.1
# Smoothing: hit-free windows added to each passage, so that one hit in a short text does not give a high density.
_PRIOR_WINDOWS = 4
# One passage of either span makes a text positive at a hit count that only this share of long negative texts reach.
_PASSAGE_SPANS = (2, PASSAGE_WINDOWS)
_FALSE_POSITIVE_RATE = 0.05
_LONG_TEXT_WINDOWS = 20_000 // WINDOW_WORDS


class _WindowGains(NamedTuple):
    """The text index, index within that text, gain and term count of each window with a discriminative term."""

    texts: np.ndarray
    numbers: np.ndarray
    saved: np.ndarray
    terms: np.ndarray

    def hits(
        self, min_gain: int, per_window: int = WINDOW_WORDS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and window index of each hit.

        A window has one hit per ``min_gain`` bytes saved, capped by its term count and by ``per_window``.
        """
        hit_counts = np.clip(
            self.saved // min_gain, 0, np.minimum(self.terms, per_window)
        )
        return np.repeat(self.texts, hit_counts), np.repeat(self.numbers, hit_counts)


@dataclass(frozen=True)
class Dictionaries:
    """The discriminative terms, strongest first, and the dictionary content for each class."""

    terms: tuple[bytes, ...]
    negative: bytes
    positive: bytes

    def gains(self, term_ids: np.ndarray, bounds: np.ndarray) -> _WindowGains:
        """Compute the gain of each window that contains a discriminative term."""
        text_indices, window_indices, windows, term_counts = _serialize_windows(
            self.terms, term_ids, bounds
        )
        compressed_sizes = []
        for content in (self.negative, self.positive):
            dictionary = zstandard.ZstdCompressionDict(
                _PADDING + content, zstandard.DICT_TYPE_RAWCONTENT
            )
            compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary).compress
            compressed_sizes.append(
                np.array(
                    [len(compress(_PADDING + window + _PADDING)) for window in windows],
                    np.int64,
                )
            )
        return _WindowGains(
            text_indices,
            window_indices,
            compressed_sizes[0] - compressed_sizes[1],
            term_counts,
        )


@dataclass(frozen=True)
class CompressionClassifier:
    """Both dictionaries and their calibrated parameters; under a megabyte regardless of training set size."""

    dictionaries: Dictionaries
    least_gain: int
    weights: tuple[float, ...]
    least_passage_hits: tuple[int, ...]

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> CompressionClassifier:
        """Train on texts with boolean labels. Without positive examples, no text scores 0.5 or more."""
        examples = _EncodedExamples.of(texts, labels)
        folds = np.empty(len(examples.labels), np.int64)
        folds[np.argsort(examples.labels, kind="stable")] = (
            np.arange(len(folds)) % _NUM_FOLDS
        )
        held_out_gains = {min_strength: [] for min_strength in _MIN_STRENGTH_CANDIDATES}
        for fold in range(_NUM_FOLDS):
            selected_terms = examples.telling_terms(folds != fold)
            for min_strength, gains in held_out_gains.items():
                dictionaries, term_ids = examples.train(
                    folds != fold, selected_terms.at_least(min_strength)
                )
                gains.append(
                    dictionaries.gains(
                        examples.only(term_ids, folds == fold), examples.bounds
                    )
                )

        fits, pooled_gains = {}, {}
        for min_strength, fold_gains in held_out_gains.items():
            gains = pooled_gains[min_strength] = _WindowGains(
                *map(np.concatenate, zip(*fold_gains, strict=True))
            )
            for min_gain in _MIN_GAIN_CANDIDATES:
                fits[min_strength, min_gain] = _fit_logistic(
                    _build_features(gains, examples.bounds, min_gain), examples.labels
                )
        min_strength, min_gain = min(fits, key=lambda thresholds: fits[thresholds][0])
        dictionaries, _ = examples.train(
            folds >= 0, examples.telling_terms(folds >= 0).at_least(min_strength)
        )
        passage_thresholds = tuple(
            _calibrate_passage_threshold(
                pooled_gains[min_strength], examples, min_gain, span
            )
            for span in _PASSAGE_SPANS
        )
        return cls(
            dictionaries,
            min_gain,
            tuple(fits[min_strength, min_gain][1]),
            passage_thresholds,
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's positive-class probability, at least 0.5 if any passage reaches its hit threshold."""
        words = split_words(texts, LETTERS)
        terms = pa.array(self.dictionaries.terms, pa.binary())
        prefix_term_ids = [
            pc.index_in(prefixes, terms).fill_null(_MAX_TERMS)
            for prefixes in _extract_prefix_terms(words.vocabulary)
        ]
        gains = self.dictionaries.gains(
            np.min(prefix_term_ids, axis=0)[words.indices], words.bounds
        )
        scores = _sigmoid(
            _build_features(gains, words.bounds, self.least_gain) @ self.weights
        )
        for span, min_hits in zip(_PASSAGE_SPANS, self.least_passage_hits, strict=True):
            hits = _max_passage_hits(
                *gains.hits(self.least_gain), _window_counts(words.bounds), span
            )
            scores = np.maximum(
                scores, np.where(hits >= min_hits, hits / (hits + min_hits), 0)
            )
        return scores


class _DiscriminativeTerms(NamedTuple):
    """Ranked discriminative terms: the index among all terms, associated class and strength of each."""

    places: np.ndarray
    leanings: np.ndarray
    strengths: np.ndarray

    def at_least(self, min_strength: float) -> _DiscriminativeTerms:
        return _DiscriminativeTerms(
            *(column[self.strengths >= min_strength] for column in self)
        )


@dataclass(frozen=True)
class _EncodedExamples:
    """Integer-encoded training texts: ``words`` index the rows of ``word_terms``, whose entries index ``terms``."""

    terms: pa.Array
    word_terms: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    labels: np.ndarray
    distinct_words: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, labels: np.ndarray) -> _EncodedExamples:
        """Encode the texts and drop near duplicates, which would make all their words look discriminative."""
        vocabularies = [pa.array([], pa.binary())]
        unique_examples = {}
        vocab_offset = 0
        for batch in batch_slices(texts):
            words = split_words(texts[batch], LETTERS)
            hashes = words.hashes()
            for label, (start, end) in zip(
                labels[batch], pairwise(words.bounds), strict=True
            ):
                ngrams, _ = ngram_hashes(
                    hashes[start:end], np.array([0, end - start]), 5
                )
                fingerprint = (
                    ngrams.min() if len(ngrams) else hashes[start:end].tobytes()
                )
                unique_examples.setdefault(
                    (label, fingerprint), words.indices[start:end] + vocab_offset
                )
            vocabularies.append(pa.array(words.vocabulary, pa.binary()))
            vocab_offset += len(words.vocabulary)
        vocabulary = pa.concat_arrays(vocabularies).dictionary_encode()
        terms = pa.concat_arrays(
            _extract_prefix_terms(vocabulary.dictionary)
        ).dictionary_encode()
        word_terms = terms.indices.to_numpy().reshape(len(_TERM_BYTES), -1).T.copy()
        encoded_texts = [
            vocabulary.indices.to_numpy()[indices]
            for indices in unique_examples.values()
        ]
        return cls(
            terms.dictionary,
            word_terms,
            np.concatenate([np.zeros(0, np.int32), *encoded_texts]),
            lengths_to_bounds([len(words) for words in encoded_texts]),
            np.array([label for label, _ in unique_examples], bool),
            [np.unique(words) for words in encoded_texts],
        )

    def only(self, term_ids: np.ndarray, text_mask: np.ndarray) -> np.ndarray:
        """Mask out the terms of all texts not selected by ``text_mask``."""
        return np.where(
            np.repeat(text_mask, np.diff(self.bounds)), term_ids, _MAX_TERMS
        )

    def telling_terms(self, train_mask: np.ndarray) -> _DiscriminativeTerms:
        """Select the terms that occur in multiple training texts of one class and far less often in the other.

        A text counts once for each of its distinct words with the term. Each word is then assigned to its
        strongest term, with ties going to the longest, and a term must remain discriminative on the words
        assigned to it. This prevents a discriminative word's prefix from flagging neutral words that share it.
        """
        word_doc_freq = np.zeros((2, len(self.word_terms)), np.int32)
        term_doc_freq = np.zeros((2, len(self.terms)), np.int32)
        for text_index in np.flatnonzero(train_mask):
            word_doc_freq[
                int(self.labels[text_index]), self.distinct_words[text_index]
            ] += 1
            term_doc_freq[
                int(self.labels[text_index]),
                self.word_terms[self.distinct_words[text_index]],
            ] += 1
        class_shares = (word_doc_freq.sum(axis=1, keepdims=True) + 1) / (
            word_doc_freq.sum() + 2
        )
        candidates = np.flatnonzero(term_doc_freq.max(axis=0) > 1)
        # A short word yields the same term at several prefix lengths, so count it only once.
        by_length = zip(
            self.word_terms.T,
            np.diff(self.word_terms, prepend=np.int32(-1)).T != 0,
            strict=True,
        )
        counts = sum(
            _sum_by_group(terms, word_doc_freq * is_new, len(self.terms))[:, candidates]
            for terms, is_new in by_length
        )
        strengths = _compute_term_strengths(counts, class_shares)
        order = np.lexsort(
            [-pc.binary_length(self.terms.take(candidates)).to_numpy(), -strengths]
        )
        candidates = candidates[order[strengths[order] >= _MIN_STRENGTH_CANDIDATES[0]]][
            :_MAX_TERMS
        ]
        while True:
            counts = _sum_by_group(
                self._first_terms(candidates), word_doc_freq, _MAX_TERMS + 1
            )[:, : len(candidates)]
            strengths = _compute_term_strengths(counts, class_shares)
            is_rejected = counts.any(axis=0) & (strengths < _MIN_STRENGTH_CANDIDATES[0])
            if not is_rejected.any():
                return _DiscriminativeTerms(
                    candidates,
                    counts[1] / class_shares[1] > counts[0] / class_shares[0],
                    strengths,
                )
            candidates = candidates[~is_rejected]

    def train(
        self, train_mask: np.ndarray, selected_terms: _DiscriminativeTerms
    ) -> tuple[Dictionaries, np.ndarray]:
        """Return dictionaries trained on the texts in ``train_mask``, and the term id of every word in all texts."""
        terms = tuple(as_list(self.terms.take(selected_terms.places)))
        term_ids = self._first_terms(selected_terms.places)[self.words]
        contents = []
        for label in (False, True):
            is_class_term = np.pad(
                selected_terms.leanings == label, (0, _MAX_TERMS + 1 - len(terms))
            )[term_ids]
            class_term_ids = self.only(
                np.where(is_class_term, term_ids, _MAX_TERMS),
                train_mask & (self.labels == label),
            )
            contents.append(
                _train_dictionary(
                    list(
                        dict.fromkeys(
                            _serialize_windows(terms, class_term_ids, self.bounds)[2]
                        )
                    )
                )
            )
        return Dictionaries(terms, *contents), term_ids

    def _first_terms(self, term_indices: np.ndarray) -> np.ndarray:
        """For each distinct word, return the rank of its first matching term in ``term_indices``."""
        ranks = np.full(len(self.terms), _MAX_TERMS, np.int16)
        ranks[term_indices] = np.arange(len(term_indices))
        return ranks[self.word_terms].min(axis=1)


def _extract_prefix_terms(vocabulary: list[bytes] | pa.Array) -> list[pa.Array]:
    """Return the prefixes of each word. A trailing space marks the end of the word."""
    terminated_words = pc.binary_join_element_wise(
        pa.array(vocabulary, pa.binary()), b"", b" "
    )
    return [pc.binary_slice(terminated_words, 0, length) for length in _TERM_BYTES]


def _sum_by_group(
    group_ids: np.ndarray, counts: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum ``counts`` by group, separately for each class."""
    return np.array(
        [np.bincount(group_ids, class_counts, num_groups) for class_counts in counts],
        np.int32,
    )


def _compute_term_strengths(counts: np.ndarray, class_shares: np.ndarray) -> np.ndarray:
    """Return each term's log-likelihood ratio statistic against the classes' shares of all words.

    Terms whose rate ratio is below ``_MIN_RATE_RATIO`` get 0.
    """
    expected = class_shares * np.maximum(counts.sum(axis=0), 1)
    statistics = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    rates = counts / class_shares
    return np.where(
        rates.max(axis=0) >= _MIN_RATE_RATIO * rates.min(axis=0), statistics, 0
    )


def _train_dictionary(windows: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, windows, k=64, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails when there are too few samples, in which case they all fit in the dictionary.
        return b"".join(windows)[-_DICTIONARY_BYTES:]


def _serialize_windows(
    terms: tuple[bytes, ...], term_ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
    """Return the text index, window index, bytes and term count of each window with a discriminative term."""
    positions = np.flatnonzero(term_ids < _MAX_TERMS)
    text_indices = np.searchsorted(bounds, positions, "right") - 1
    window_indices = (positions - bounds[text_indices]) // WINDOW_WORDS
    starts = np.flatnonzero(
        (np.diff(text_indices, prepend=-1) != 0)
        | (np.diff(window_indices, prepend=-1) != 0)
    )
    encoded_terms = [term + xxh3_64_digest(term) for term in terms]
    tokens = [encoded_terms[term_id] for term_id in term_ids[positions].tolist()]
    windows = [
        b"".join(tokens[start:end])
        for start, end in pairwise([*starts.tolist(), len(tokens)])
    ]
    return (
        text_indices[starts],
        window_indices[starts],
        windows,
        np.diff(starts, append=len(tokens)),
    )


def _window_counts(bounds: np.ndarray) -> np.ndarray:
    return -(-np.diff(bounds) // WINDOW_WORDS)


def _count_passage_hits(positions: np.ndarray, span: int) -> np.ndarray:
    """Count the hits in the ``span`` windows starting at each hit. ``positions`` must be in ascending order."""
    return np.searchsorted(positions, positions + span) - np.arange(len(positions))


def _max_passage_hits(
    text_indices: np.ndarray,
    window_indices: np.ndarray,
    window_counts: np.ndarray,
    span: int,
) -> np.ndarray:
    """Return each text's maximum hit count over any ``span`` consecutive windows."""
    positions = np.sort(
        lengths_to_bounds(window_counts + span)[text_indices] + window_indices
    )
    max_hits = np.zeros(len(window_counts), np.int64)
    np.maximum.at(max_hits, np.sort(text_indices), _count_passage_hits(positions, span))
    return max_hits


def _calibrate_passage_threshold(
    gains: _WindowGains, examples: _EncodedExamples, min_gain: int, span: int
) -> int:
    """Return the lowest passage hit threshold that meets the target false positive rate on long negative texts.

    Long texts are simulated by concatenating the negative examples. This captures how hits cluster, but a
    small training set yields too few long texts to estimate the tail. The threshold must therefore also meet
    the target under a binomial model, where hits occur independently at the observed rate.
    """
    text_indices, window_indices = gains.hits(min_gain)
    starts = lengths_to_bounds(_window_counts(examples.bounds) * ~examples.labels)
    positions = np.sort(
        (starts[text_indices] + window_indices)[~examples.labels[text_indices]]
    )
    max_hits = np.zeros(starts[-1] // _LONG_TEXT_WINDOWS + 1, np.int64)
    np.maximum.at(
        max_hits, positions // _LONG_TEXT_WINDOWS, _count_passage_hits(positions, span)
    )
    # Round up so that a single mislabelled example never determines the threshold.
    max_false_positives = math.ceil(_FALSE_POSITIVE_RATE * len(max_hits))

    hit_rate = (len(positions) + 1) / (int(starts[-1]) * WINDOW_WORDS + 2)
    trials = span * WINDOW_WORDS - 1
    binomial_pmf = [
        math.comb(trials, n) * hit_rate**n * (1 - hit_rate) ** (trials - n)
        for n in range(trials + 1)
    ]
    for threshold in range(1, len(binomial_pmf) + 1):
        expected_false_positives = (
            _LONG_TEXT_WINDOWS
            * WINDOW_WORDS
            * hit_rate
            * sum(binomial_pmf[threshold - 1 :])
        )
        if (
            expected_false_positives <= _FALSE_POSITIVE_RATE
            and np.count_nonzero(max_hits >= threshold) <= max_false_positives
        ):
            return threshold
    return len(binomial_pmf) + 1


def _build_features(
    gains: _WindowGains, bounds: np.ndarray, min_gain: int
) -> np.ndarray:
    """Build one feature row per text.

    The features are an intercept, whether the densest passage has multiple hits, and the scaled square roots
    of the hit density in that passage and in the whole text.
    """
    window_counts = _window_counts(bounds)
    text_indices, window_indices = gains.hits(min_gain, per_window=1)
    max_hits = _max_passage_hits(
        text_indices, window_indices, window_counts, PASSAGE_WINDOWS
    )
    passage_density = max_hits / (
        np.minimum(window_counts, PASSAGE_WINDOWS) + _PRIOR_WINDOWS
    )
    overall_density = np.bincount(text_indices, minlength=len(window_counts)) / (
        window_counts + _PRIOR_WINDOWS
    )
    return np.column_stack(
        [
            np.ones(len(window_counts)),
            max_hits > 1,
            4 * np.sqrt(passage_density),
            4 * np.sqrt(overall_density),
        ]
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression and return its loss and weights.

    A synthetic negative example with no hits is added to break ties.
    """
    identity = np.eye(features.shape[1])
    features = np.vstack([features, identity[0]])
    labels = np.append(labels, False)
    weights = np.zeros(len(identity))
    for _ in range(25):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _RIDGE_PENALTY * identity
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + _RIDGE_PENALTY * weights
        )
    logits = features @ weights
    return float((np.logaddexp(0, logits) - labels * logits).sum()), weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
