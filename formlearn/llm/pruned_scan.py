"""Top-k inner product search over one block of candidates, pruning most pairs before scoring.

Candidates are sorted by descending norm and pruned with two Cauchy-Schwarz bounds:

1. `q·p <= |q||p|`. A query's scan stops early once this falls below its k-th best score.
2. In the singular vector basis, the leading coordinates account for most of a vector's norm, so
   `q·p <= q_head·p_head + |q_tail||p_tail|` is tight. Only pairs that pass are scored exactly.

Bounds are floating point with a rounding tolerance, and scores are exact integers.
"""

from typing import NamedTuple

import numpy as np

from formlearn.operators.matrices import places_in_runs, mark_run_starts, iter_slices

# Well above the relative rounding error of a bound, but far too small to weaken pruning.
BOUND_TOLERANCE = 1e-9

_QUERIES_PER_BATCH = 1024
_MAX_STRIP_WIDTH = 2048
_PAIRS_PER_BATCH = 8192


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray


class Matches(NamedTuple):
    """Scored (query row index, candidate id) pairs."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class PrunedScan:
    """`candidates` must be sorted by descending norm; `head` holds the leading singular vectors."""

    def __init__(
        self, candidates: Vectors, head: np.ndarray, k: int, skip_same_id: bool
    ):
        self._candidates, self._head = candidates, head
        self._k, self._skip_same_id = k, skip_same_id
        self._lengths, self._sketches = self._sketch(candidates.values)
        self.n_multiplied = 0

    def _sketch(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's norm and sketch (head coordinates followed by the tail norm)."""
        values = values.astype(np.float64)
        head_coords = values @ self._head
        tail_norms = np.linalg.norm(values - head_coords @ self._head.T, axis=1)
        return np.linalg.norm(values, axis=1), np.column_stack(
            [head_coords, tail_norms]
        )

    def search(
        self, queries: Vectors, thresholds: np.ndarray
    ) -> tuple[Matches, np.ndarray]:
        """Return each query's top k matches that score at or above its threshold.

        Also returns the thresholds, raised to the k-th best score where k matches were found.
        """
        thresholds = thresholds.astype(np.float64)
        results = [_NO_MATCHES]
        for batch in iter_slices(len(thresholds), _QUERIES_PER_BATCH):
            top_k = self._search_some(
                Vectors(queries.ids[batch], queries.values[batch]), thresholds[batch]
            )
            results.append(top_k._replace(rows=top_k.rows + batch.start))
        return Matches(*map(np.concatenate, zip(*results))), thresholds

    def _search_some(self, queries: Vectors, thresholds: np.ndarray) -> Matches:
        norms, sketches = self._sketch(queries.values)
        top_k, start = _NO_MATCHES, 0
        while start < len(self._lengths):
            norm_bounds = norms * self._lengths[start]
            cutoffs = thresholds - BOUND_TOLERANCE * norm_bounds
            active = np.flatnonzero(norm_bounds >= cutoffs)
            if len(active) == 0:
                break
            # Start with small candidate slices, because thresholds rise fastest early in the scan.
            stop = start + min(max(start, 2 * self._k), _MAX_STRIP_WIDTH)
            sketch_bounds = sketches[active] @ self._sketches[start:stop].T
            rows, columns = np.nonzero(sketch_bounds >= cutoffs[active, None])
            rows, columns = active[rows], start + columns
            if self._skip_same_id:
                is_different_id = self._candidates.ids[columns] != queries.ids[rows]
                rows = rows[is_different_id]
                columns = columns[is_different_id]
            may_overflow = (
                norms[rows] * self._lengths[columns] * (1 + BOUND_TOLERANCE) >= 2**63
            )
            _check_int64_overflow(
                queries.values[rows[may_overflow]],
                self._candidates.values[columns[may_overflow]],
            )
            new_matches = self._multiply(queries, rows, columns, thresholds)
            top_k = self._keep_best(
                Matches(*map(np.concatenate, zip(top_k, new_matches))), thresholds
            )
            start = stop
        return top_k

    def _multiply(
        self,
        queries: Vectors,
        rows: np.ndarray,
        columns: np.ndarray,
        thresholds: np.ndarray,
    ) -> Matches:
        scores = np.empty(len(rows), np.int64)
        for batch in iter_slices(len(rows), _PAIRS_PER_BATCH):
            pairs = queries.values[rows[batch]], self._candidates.values[columns[batch]]
            scores[batch] = np.einsum("ij,ij->i", *pairs, dtype=np.int64)
        self.n_multiplied += len(rows)
        ids = self._candidates.ids[columns]
        is_match = scores >= thresholds[rows]
        return Matches(rows[is_match], ids[is_match], scores[is_match])

    def _keep_best(self, matches: Matches, thresholds: np.ndarray) -> Matches:
        """Keep each query's top k, breaking ties by smaller id, and update `thresholds` in place."""
        order = np.lexsort((matches.ids, -matches.scores, matches.rows))
        ranks = places_in_runs(mark_run_starts(matches.rows[order]))
        kth_indices = order[ranks == self._k - 1]
        thresholds[matches.rows[kth_indices]] = matches.scores[kth_indices]
        return Matches(*(column[order[ranks < self._k]] for column in matches))


def _check_int64_overflow(left: np.ndarray, right: np.ndarray) -> None:
    scores = (left.astype(object) * right.astype(object)).sum(axis=1)
    if any(abs(score) >= 2**63 for score in scores):
        raise ValueError("An inner product of these vectors doesn't fit 64 bits.")


_NO_MATCHES = Matches(*np.empty((3, 0), np.int64))
