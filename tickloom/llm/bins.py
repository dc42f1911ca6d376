"""Bin packing within a partition: best-fit decreasing, and a lower bound to check optimality."""

import numpy as np

# Staircase functions with more steps than this rarely give the tightest bound.
_MAX_STEPS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's 0-based bin, placing items longest first in the fullest bin that fits."""
    order = np.argsort(-lengths, kind="stable")
    assignments = []
    # Index open bins by free space. Bit i of the mask is set if some bin has exactly i free.
    bins_by_space = [[] for _ in range(capacity + 1)]
    space_mask = 0
    num_bins = 0
    for length in lengths[order].tolist():
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << free_space - length
        assignments.append(bin_id)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bins needed for `counts[x]` items of each length x in 0..capacity.

    A dual-feasible function transforms lengths so that items that fit in one bin still fit. The
    transformed total, rounded up, is therefore a lower bound. This returns the tightest bound from
    composing the two families in Fekete and Schepers, "New classes of fast lower bounds for bin
    packing problems" (2001):

    - for each threshold, shorter items count as 0, and items that leave less free space than the
      threshold count as a full bin;
    - for each k, a length is rounded down to a multiple of 1/(k+1) bins, and each counts as 1/k.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    staircases = [lengths] + [
        np.where(scaled % capacity == 0, lengths * steps, scaled // capacity * capacity)
        for steps in range(1, _MAX_STEPS + 1)
        for scaled in [lengths * (steps + 1)]
    ]
    num_large_items = counts.sum() - np.cumsum(counts)[capacity - thresholds]
    best_bound = 0
    for weights in staircases:
        prefix_sums = np.cumsum(weights * counts)
        bin_weight = weights[capacity]
        totals = (
            num_large_items * bin_weight
            + prefix_sums[capacity - thresholds]
            - prefix_sums[thresholds - 1]
        )
        best_bound = max(best_bound, int(-(-totals.max() // bin_weight)))
    return best_bound
