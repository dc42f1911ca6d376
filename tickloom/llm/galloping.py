"""Align two tokenizations of the same bytes by galloping intersection of their token end offsets.

Galloping (exponential) search is from Bentley and Yao, "An almost optimal algorithm for unbounded
searching" (1976). It is vectorized with NumPy across many pairs of lists, one element per step.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickloom.llm.ragged import to_list_array, lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class TokenBatch:
    """Flattened tokens of non-empty texts, where text i spans `offsets[i]` to `offsets[i + 1]`.

    `ends` holds byte offsets from the start of the first text, so it increases across the batch.
    """

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Alignment:
    """Aligned groups and overlap links of two tokenizations, using `TokenBatch` token indices.

    `a_closes` and `b_closes` mark the last token of each group on each side. Link i pairs the
    overlapping tokens `a_links[i]` and `b_links[i]`. Links are in text order, and `link_offsets`
    delimits the links of each text.
    """

    a: TokenBatch
    b: TokenBatch
    a_closes: np.ndarray
    b_closes: np.ndarray
    a_links: np.ndarray
    b_links: np.ndarray
    link_offsets: np.ndarray

    @classmethod
    def of(cls, a: TokenBatch, b: TokenBatch) -> "Alignment":
        """Align each text by searching for the shorter side's token ends in the longer side's."""
        n_a = np.diff(a.offsets)
        n_b = np.diff(b.offsets)
        b_base = len(a.ids)
        ends = np.concatenate([a.ends, b.ends])
        starts = (a.offsets[:-1], b.offsets[:-1] + b_base)
        a_is_probe = n_a <= n_b
        probe_counts = np.minimum(n_a, n_b)
        probes = concat_ranges(np.where(a_is_probe, *starts), probe_counts)
        search_starts = np.where(a_is_probe, *reversed(starts))
        offsets = lengths_to_offsets(probe_counts)
        matches = galloping_search(
            ends[probes],
            offsets,
            ends,
            search_starts,
            search_starts + np.maximum(n_a, n_b) - 1,
        )

        is_shared_end = ends[matches] == ends[probes]
        is_group_end = np.zeros(len(ends), bool)
        is_group_end[probes[is_shared_end]] = is_group_end[matches[is_shared_end]] = (
            True
        )
        # A probe token overlaps every token from where the previous probe ended through its match.
        overlap_starts = np.roll(matches + is_shared_end, 1)
        overlap_starts[offsets[:-1]] = search_starts
        overlap_counts = matches - overlap_starts + 1
        probe_links = np.repeat(probes, overlap_counts)
        match_links = concat_ranges(overlap_starts, overlap_counts)
        links = (
            np.minimum(probe_links, match_links),
            np.maximum(probe_links, match_links) - b_base,
        )
        return cls(
            a,
            b,
            is_group_end[:b_base],
            is_group_end[b_base:],
            *links,
            lengths_to_offsets(overlap_counts)[offsets]
        )

    def group_counts(self) -> np.ndarray:
        """Return the number of groups in each text."""
        return np.diff(lengths_to_offsets(self.a_closes)[self.a.offsets])

    def group_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of tokens in each group, for side A and side B."""
        group_end_masks = (self.a_closes, self.b_closes)
        return tuple(
            np.diff(np.flatnonzero(mask), prepend=-1).astype(np.int32)
            for mask in group_end_masks
        )

    def interleaved(self, a_values: np.ndarray, b_values: np.ndarray) -> pa.ListArray:
        """Interleave each text's per-token values by group, with side A before side B."""
        sizes = np.column_stack(self.group_sizes())
        is_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        values = np.empty(len(is_a), a_values.dtype)
        values[is_a], values[~is_a] = a_values, b_values
        return to_list_array(self.a.offsets + self.b.offsets, values)


def galloping_search(
    targets: np.ndarray,
    offsets: np.ndarray,
    values: np.ndarray,
    first_indices: np.ndarray,
    last_indices: np.ndarray,
) -> np.ndarray:
    """Return each target's lower bound: the first index in its range with a value >= the target.

    `offsets` splits `targets` into lists, and list i is searched for in `values` from
    `first_indices[i]` to `last_indices[i]` inclusive. Each list and its range must be sorted, and
    the range's last value must be >= all of its targets. Each search resumes from the previous
    result, doubles its stride until it overshoots, then binary searches the remaining interval.
    """
    result = np.empty(len(targets), np.int64)
    nonempty = np.flatnonzero(np.diff(offsets))
    cursors = offsets[nonempty]
    low = first_indices[nonempty]
    stops = offsets[nonempty + 1]
    last_indices = last_indices[nonempty]
    while len(cursors):
        target = targets[cursors]
        high = low.copy()
        stride = 1
        galloping = np.flatnonzero(values[high] < target)
        while len(galloping):
            low[galloping] = high[galloping] + 1
            high[galloping] = np.minimum(
                high[galloping] + stride, last_indices[galloping]
            )
            galloping = galloping[values[high[galloping]] < target[galloping]]
            stride = 2 * stride
        bisecting = np.flatnonzero(low < high)
        while len(bisecting):
            mid = (low[bisecting] + high[bisecting]) // 2
            is_below = values[mid] < target[bisecting]
            low[bisecting[is_below]], high[bisecting[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            bisecting = bisecting[low[bisecting] < high[bisecting]]
        result[cursors] = low
        has_next = cursors + 1 < stops
        cursors = cursors[has_next] + 1
        low = low[has_next]
        stops = stops[has_next]
        last_indices = last_indices[has_next]
    return result
