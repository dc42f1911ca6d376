"""Vector-approximation files (Weber, Schek and Blott, 1998): score bounds from quantized vectors."""

from typing import NamedTuple

import numpy as np

from tickloom.llm.ragged import positions_in_runs

_BOUNDS_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-9


class Candidates(NamedTuple):
    """Candidate (query index, vector id) pairs, each with a score bounded by `low` and `high`."""

    queries: np.ndarray
    ids: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def contenders(self, k: int) -> "Candidates":
        """Prune candidates that cannot be in their query's top k. Ties go to the smaller id."""
        order = np.lexsort((self.ids, -self.low, self.queries))
        queries, ids, low, high = (column[order] for column in self)
        ranks = positions_in_runs(queries)
        kth_index = np.arange(len(ranks)) - (ranks - (k - 1)).clip(min=0)
        keep_mask = (high > low[kth_index]) | (high == low[kth_index]) & (
            ids <= ids[kth_index]
        )
        return Candidates(
            queries[keep_mask], ids[keep_mask], low[keep_mask], high[keep_mask]
        )


class ApproximationFile(NamedTuple):
    """A block of vectors quantized to one byte per component.

    `cells` holds the codes, `centres` the cell centroids, and `errors` each vector's distance
    from its reconstruction.
    """

    ids: np.ndarray
    cells: np.ndarray
    centres: np.ndarray
    errors: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, bits: int
    ) -> "ApproximationFile":
        """Quantize each dimension into at most `2 ** bits` equal-frequency cells."""
        cells = np.zeros(vectors.shape, np.uint8)
        centres = np.zeros((1 << bits, vectors.shape[1]))
        for dimension, values in enumerate(vectors.T):
            boundaries = np.unique(
                np.sort(values)[(np.arange(1 << bits) * len(values)) >> bits]
            )
            cells[:, dimension] = codes = (
                np.searchsorted(boundaries, values, "right") - 1
            )
            centres[: len(boundaries), dimension] = np.bincount(
                codes, values
            ) / np.bincount(codes)
        errors = np.linalg.norm(vectors - np.take_along_axis(centres, cells, 0), axis=1)
        errors += _ROUNDING_TOLERANCE * (np.linalg.norm(vectors, axis=1) + errors)
        return cls(ids, cells, centres[: int(cells.max()) + 1], errors)


class BoundScan:
    """Scans approximation files and accumulates the top-k candidates for each query."""

    def __init__(self, queries: np.ndarray, k: int):
        self._queries, self._k = queries.astype(float), k
        self._norms = np.linalg.norm(self._queries, axis=1)
        # Per-query lower bound on the k-th best score among the vectors scanned so far.
        self._floors = np.full(len(queries), -np.inf)
        self.found = Candidates(*np.empty((2, 0), np.int64), *np.empty((2, 0)))

    def read(self, file: ApproximationFile) -> None:
        """Scan one file and update the candidates.

        A vector's true score differs from that of its reconstruction by at most the query norm
        times the quantization error.
        """
        num_dims = min(self._queries.shape[1], file.cells.shape[1])
        reconstructed = np.take_along_axis(file.centres, file.cells, 0)[:, :num_dims]
        candidate_sets = [self.found]
        batch_size = max(1, _BOUNDS_PER_BATCH // len(file.ids))
        for start in range(0, len(self._queries), batch_size):
            batch = slice(start, start + batch_size)
            estimates = self._queries[batch, :num_dims] @ reconstructed.T
            margins = np.outer(self._norms[batch], file.errors)
            thresholds = self._floors[batch]
            if len(file.ids) >= self._k and np.isinf(thresholds).any():
                thresholds = np.partition(estimates - margins, -self._k)[:, -self._k]
            pairs = rows, columns = np.nonzero(
                estimates + margins >= thresholds[:, None]
            )
            bounds = (
                estimates[pairs] - margins[pairs],
                estimates[pairs] + margins[pairs],
            )
            candidate_sets.append(
                Candidates(rows + start, file.ids[columns], *bounds).contenders(self._k)
            )
        self.found = Candidates(*map(np.concatenate, zip(*candidate_sets))).contenders(
            self._k
        )
        is_kth = positions_in_runs(self.found.queries) == self._k - 1
        self._floors[self.found.queries[is_kth]] = self.found.low[is_kth]
