"""Find word sequences repeated across pages using a suffix array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from aerolag.llm.words import segment_ids, remaining_lengths


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens, then by position. Tokens must be small non-negative integers.

    Returns the sorted start positions and a mask of the suffixes that share ``depth`` tokens with their
    predecessor. Uses prefix doubling (Manber and Myers 1993), stopping at the requested depth.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (ranks.max(initial=0) + 1)
        keys[: max(len(keys) - step, 0)] += ranks[step:]
        order = np.argsort(keys)
        matches_previous = np.diff(keys[order], prepend=-1) == 0
        groups = np.cumsum(~matches_previous)
        prefix_length += step
        if prefix_length >= depth or not matches_previous.any():
            return (
                np.sort(groups * len(order) + order) - groups * len(order),
                matches_previous,
            )
        ranks[order] = groups


def find_repeated_windows(
    words: np.ndarray, bounds: np.ndarray, length: int, min_pages: int
) -> np.ndarray:
    """Return one start position for each distinct ``length``-word window found in at least ``min_pages`` pages.

    Longer repeats are unions of these windows. Identical windows are adjacent in the suffix array, in page order.
    """
    starts, matches_previous = build_suffix_array(
        pa.array(words).dictionary_encode().indices.to_numpy(), length
    )
    within_page = remaining_lengths(bounds)[starts] >= length
    starts = starts[within_page]
    groups = np.cumsum(~matches_previous)[within_page]
    is_first = np.diff(groups, prepend=0) != 0
    is_new_page = is_first | (np.diff(segment_ids(bounds)[starts], prepend=-1) != 0)
    page_counts = np.bincount(groups[is_new_page])
    return starts[is_first & (page_counts[groups] >= min_pages)]
