"""Vectorized word splitting and hashing for Arrow text batches, avoiding a per-word Python loop."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Lookup tables from byte value to class. A word is a maximal run of bytes with the same non-zero class.
NON_SPACE = bytes(not bytes([code]).isspace() for code in range(256))
LETTERS = bytes(code > 127 or bytes([code]).isalpha() for code in range(256))
LETTERS_OR_MARKS = bytes(
    non_space + letter for non_space, letter in zip(NON_SPACE, LETTERS, strict=True)
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch. Text ``i`` has ``vocabulary[indices[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: list[bytes]
    indices: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in text order."""
        return hash_values(self.vocabulary)[self.indices]


def split_words(texts: pa.Array, class_table: bytes = NON_SPACE) -> TokenizedTexts:
    """Split texts into lowercase words. Texts must not be null."""
    data, offsets = text_bytes(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    is_word = byte_classes[splits[:-1]] != 0
    encoded = split_bytes(data, splits).filter(is_word).dictionary_encode()
    lowered = pc.utf8_lower(encoded.dictionary.view(pa.large_string())).view(
        pa.large_binary()
    )
    return TokenizedTexts(
        as_list(lowered),
        encoded.indices.to_numpy(),
        np.searchsorted(splits[:-1][is_word], offsets),
    )


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets, including the final end offset."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_values(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def extend_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the hash of the next element."""
    return (
        prefix_hashes ^ (prefix_hashes >> np.uint64(29))
    ) * _ODD_MULTIPLIER + next_hashes


def ngram_hashes(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of every word n-gram that does not cross a text boundary."""
    starts = np.flatnonzero(remaining_lengths(bounds) >= n)
    ngrams = hashes
    for shift in range(1, n):
        ngrams = extend_hashes(ngrams[:-1], hashes[shift:])
    return ngrams[starts], starts


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def remaining_lengths(bounds: np.ndarray) -> np.ndarray:
    """Return the number of elements from each position (inclusive) to the end of its segment."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
