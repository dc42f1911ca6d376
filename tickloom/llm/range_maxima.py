"""Exact top-k search over one shard's posting lists, without scoring most of its documents.

A sparse table returns any list's maximum impact within a document range in constant time. Summed
over a query's terms, these maxima give an upper bound on every score in that interval. The
branch-and-bound search takes the interval with the highest bound, scores the document that
contributes most to it, and splits the interval around that document, until no remaining interval
can enter the top k. Each step is vectorized with NumPy across many queries and intervals.
"""

from dataclasses import dataclass

import numpy as np

from tickloom.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    concat_ranges,
)

# A table entry packs an impact (high bits) and a document's tiebreak key (low bits) into 32 bits.
_TIEBREAK_BITS = 12
MAX_DOCUMENTS = 2**_TIEBREAK_BITS
MAX_IMPACT = 2 ** (32 - _TIEBREAK_BITS) - 1
# Break impact ties randomly, so that a run of duplicates splits evenly rather than one at a time.
_TIEBREAK_KEYS = np.random.default_rng(0).permutation(MAX_DOCUMENTS)
_DOCUMENT_BY_TIEBREAK_KEY = np.argsort(_TIEBREAK_KEYS)
_NO_ID = np.iinfo(np.int64).min


class PostingLists:
    """Concatenated posting lists, sorted by document, with a sparse table over their impacts."""

    def __init__(self, offsets: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        """Lists must be ordered longest first, so each level covers only the lists that need it."""
        self.offsets = offsets
        self._impacts = impacts
        lengths = np.diff(offsets)
        self._keys = parent_indices(offsets) << _TIEBREAK_BITS | documents
        levels = [
            (impacts << _TIEBREAK_BITS | _TIEBREAK_KEYS[documents]).astype(np.uint32)
        ]
        while n_postings := offsets[np.count_nonzero(lengths >= 2 ** len(levels))]:
            half = 2 ** (len(levels) - 1)
            prev_level = levels[-1]
            n_windows = n_postings - 2 * half + 1
            levels.append(
                np.maximum(prev_level[:n_windows], prev_level[half : half + n_windows])
            )
        self._table = np.concatenate(levels)
        self._levels = lengths_to_offsets(list(map(len, levels)))

    def maxima(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the maximum table entry in each posting range. A range must not span lists."""
        level = np.frexp(end - start)[1] - 1
        offset = self._levels[level]
        return np.maximum(
            self._table[offset + start], self._table[offset + end - (1 << level)]
        )

    def seek(self, start: np.ndarray, end: np.ndarray, documents: np.ndarray) -> tuple:
        """Return each document's insertion point, whether its range has it, and its impact or 0."""
        search_keys = self._keys[start] & -MAX_DOCUMENTS | documents
        positions = np.searchsorted(self._keys, search_keys)
        clamped = np.minimum(positions, end - 1)
        is_found = self._keys[clamped] == search_keys
        return positions, is_found, self._impacts[clamped] * is_found


class TopKResults:
    """Each query's running top k by score, with ties going to the lower id. Empty slots score 0."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.zeros((n_queries, k), np.int64)
        self.ids = np.full((n_queries, k), _NO_ID)
        self.scored = 0

    def would_enter(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each candidate outranks its query's current kth result."""
        kth_score = self.scores[queries, -1]
        kth_id = self.ids[queries, -1]
        return (scores > kth_score) | (scores == kth_score) & (ids < kth_id)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge newly scored documents into the top-k results."""
        self.scored += len(queries)
        qualifies = self.would_enter(queries, scores, ids)
        k = self.scores.shape[1]
        changed = np.unique(queries[qualifies])
        queries = np.concatenate([np.repeat(changed, k), queries[qualifies]])
        scores = np.concatenate([self.scores[changed].ravel(), scores[qualifies]])
        ids = np.concatenate([self.ids[changed].ravel(), ids[qualifies]])
        order = np.lexsort((ids, -scores, queries))
        top_indices = order[positions_in_runs(queries[order]) < k].reshape(-1, k)
        self.scores[changed], self.ids[changed] = scores[top_indices], ids[top_indices]


@dataclass(frozen=True)
class _Intervals:
    """A batch of document intervals, each belonging to one `query` and starting at document `low`.

    `terms` counts the query terms with postings in each interval. The last three arrays hold each
    such term's weight and posting range, grouped by interval.
    """

    query: np.ndarray
    low: np.ndarray
    bound: np.ndarray
    peak: np.ndarray
    terms: np.ndarray
    weight: np.ndarray
    first: np.ndarray
    end: np.ndarray

    @classmethod
    def bounded(
        cls,
        postings: PostingLists,
        query: np.ndarray,
        low: np.ndarray,
        n_terms: np.ndarray,
        *per_term,
    ) -> "_Intervals":
        """Drop empty ranges and intervals, then compute each upper bound and pivot (`peak`)."""
        has_postings = per_term[1] < per_term[2]
        weight, start, end = (values[has_postings] for values in per_term)
        n_terms = np.diff(lengths_to_offsets(has_postings)[lengths_to_offsets(n_terms)])
        query = query[n_terms > 0]
        low = low[n_terms > 0]
        n_terms = n_terms[n_terms > 0]
        maxima = postings.maxima(start, end)
        offsets = lengths_to_offsets(n_terms)[:-1]
        term_bounds = weight * (maxima >> _TIEBREAK_BITS)
        pivot_keys = np.maximum.reduceat(
            term_bounds & -MAX_DOCUMENTS | maxima & MAX_DOCUMENTS - 1, offsets
        )
        pivot = _DOCUMENT_BY_TIEBREAK_KEY[pivot_keys & MAX_DOCUMENTS - 1]
        return cls(
            query,
            low,
            np.add.reduceat(term_bounds, offsets),
            pivot,
            n_terms,
            weight,
            start,
            end,
        )

    def pick(self, indices: np.ndarray) -> "_Intervals":
        term_idx = concat_ranges(
            lengths_to_offsets(self.terms)[indices], self.terms[indices]
        )
        fields = (
            arr[indices]
            for arr in (self.query, self.low, self.bound, self.peak, self.terms)
        )
        return _Intervals(
            *fields, self.weight[term_idx], self.first[term_idx], self.end[term_idx]
        )


def search_shard(
    postings: PostingLists,
    ids: np.ndarray,
    top_k: TopKResults,
    queries: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Search one shard and update `top_k` in place. The document `ids` must be in ascending order.

    The last three arrays have one entry per query term, grouped by query: the query index, the
    term's posting list index, and its weight. Each iteration splits every query's highest-bound
    intervals, starting with one and doubling each time, as the results converge and prune the rest.
    """
    query_ids, n_terms = np.unique(queries, return_counts=True)
    full_ranges = weights, postings.offsets[terms], postings.offsets[terms + 1]
    pending = _Intervals.bounded(
        postings, query_ids, np.zeros_like(query_ids), n_terms, *full_ranges
    )
    batch_size = 1
    while True:
        active = np.flatnonzero(
            top_k.would_enter(pending.query, pending.bound, ids[pending.low])
        )
        if not len(active):
            return
        active = active[np.lexsort((-pending.bound[active], pending.query[active]))]
        in_batch = positions_in_runs(pending.query[active]) < batch_size
        batch, remaining = pending.pick(active[in_batch]), pending.pick(
            active[~in_batch]
        )

        pivots = np.repeat(batch.peak, batch.terms)
        positions, is_found, impacts = postings.seek(batch.first, batch.end, pivots)
        scores = np.add.reduceat(
            batch.weight * impacts, lengths_to_offsets(batch.terms)[:-1]
        )
        top_k.offer(batch.query, scores, ids[batch.peak])
        splits = (batch.low, batch.first, positions), (
            batch.peak + 1,
            positions + is_found,
            batch.end,
        )
        parts = [remaining] + [
            _Intervals.bounded(
                postings, batch.query, low, batch.terms, batch.weight, start, end
            )
            for low, start, end in splits
        ]
        columns = zip(*(vars(part).values() for part in parts))
        pending = _Intervals(*map(np.concatenate, columns))
        batch_size = min(2 * batch_size, MAX_DOCUMENTS)
