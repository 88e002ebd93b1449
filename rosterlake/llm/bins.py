"""Bin packing within a single partition, and lower bounds on the number of bins required."""

from collections import defaultdict

import numpy as np

from rosterlake.llm.batches import lengths_to_offsets

NUM_STEP_FUNCTIONS = 20


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin ID, placing items largest first into the fullest bin with enough space."""
    order = np.argsort(-sizes, kind="stable")
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    assignments, bin_count = [], 0
    for size in sizes[order].tolist():
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = bin_count
            bin_count = bin_count + 1
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << free_space - size
        assignments.append(bin_id)
    return np.array(assignments, np.int64)[np.argsort(order)]


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function transforms sizes so that items that fit in one bin still fit. The transformed total,
    measured in bins, is therefore a lower bound. This returns the tightest bound over Fekete and Schepers' staircase
    functions and the identity, each composed with every threshold function. A threshold function drops items below
    the threshold and rounds items larger than ``capacity - threshold`` up to a full bin.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    size_range = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    complements = capacity + 1 - thresholds
    large_item_counts = len(sizes) - lengths_to_offsets(counts)[complements]
    transforms = [(size_range, capacity)]
    for num_steps in range(1, NUM_STEP_FUNCTIONS + 1):
        step, remainder = np.divmod(size_range * (num_steps + 1), capacity)
        transforms.append(
            (
                np.where(remainder == 0, size_range * num_steps, step * capacity),
                capacity * num_steps,
            )
        )

    def compute_bound(transformed_sizes: np.ndarray, transformed_capacity: int) -> int:
        prefix_sums = lengths_to_offsets(counts * transformed_sizes)
        return int(
            (
                large_item_counts
                - (prefix_sums[thresholds] - prefix_sums[complements])
                // transformed_capacity
            ).max()
        )

    return max(compute_bound(*transform) for transform in transforms)


def repack(sizes: np.ndarray, bin_ids: np.ndarray, capacity: int) -> np.ndarray:
    """Return whichever uses the fewest bins: the current packing, a repack of underfilled bins, or a full repack."""
    in_underfilled_bin = (np.bincount(bin_ids, sizes) < capacity)[bin_ids]
    partial_repack = bin_ids.copy()
    partial_repack[in_underfilled_bin] = (
        bin_ids.max() + 1 + best_fit_decreasing(sizes[in_underfilled_bin], capacity)
    )
    packings = (
        renumber_bins(packing)
        for packing in (partial_repack, best_fit_decreasing(sizes, capacity), bin_ids)
    )
    return min(packings, key=np.max)


def renumber_bins(bin_ids: np.ndarray) -> np.ndarray:
    """Renumber bins consecutively from 0 without changing the packing."""
    return np.unique(bin_ids, return_inverse=True)[1]
