"""Bin packing within one partition: best-fit decreasing, and a lower bound for evaluating it."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_ROUNDING_FUNCTIONS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin ID (the index of the bin's first item) and offset in the bin. Ties keep input order."""
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item_index, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit_index = bisect_left(free_capacities, length)
        if best_fit_index == len(free_capacities):
            free_capacity, bin_id = capacity, item_index
        else:
            free_capacity = free_capacities[best_fit_index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[best_fit_index]
        bin_ids[item_index], offsets[item_index] = bin_id, capacity - free_capacity
        if not bins_by_free_capacity[free_capacity - length]:
            insort(free_capacities, free_capacity - length)
        bins_by_free_capacity[free_capacity - length].append(bin_id)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins required by any packing.

    A dual feasible function maps lengths so that items which fit together still do, so the mapped volume
    is also a bound. This takes the maximum over the functions of Fekete and Schepers, "New classes of fast lower
    bounds for bin packing problems" (2001): for each threshold, ignore items below it, assign a full bin to
    items longer than ``capacity - threshold``, and round the rest down to multiples of 1 / k.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    dual_feasible_functions = [sizes]
    for k in range(1, _ROUNDING_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        dual_feasible_functions.append(
            np.where(remainder == 0, sizes * k, quotient * capacity)
        )

    thresholds = sizes[: capacity // 2 + 1]
    n_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    best_bound = 0
    for mapped_sizes in dual_feasible_functions:
        cumulative_volume = np.concatenate([[0], np.cumsum(counts * mapped_sizes)])
        medium_item_volume = (
            cumulative_volume[capacity - thresholds + 1] - cumulative_volume[thresholds]
        )
        best_bound = max(
            best_bound,
            int(
                (n_large_items - (-medium_item_volume // mapped_sizes[capacity])).max()
            ),
        )
    return best_bound
