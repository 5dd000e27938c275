"""Candidate pair filtering that scores several training rows per multiplication.

Vectors are quantized to small integers, so the coordinates of four or six rows can be bit-packed
into one double. One exact matrix product then yields a score in each row's lane (bit field).
Scores are offset so that a lane's top bit flags pairs that may be within a distance bound. Bounds
are widened by the measured quantization errors, so there are no false negatives.

Sparse features, such as most terms, are sum-pooled into shared coordinates. They are non-negative,
so pooling can only raise a score: it shrinks the product without adding false negatives.
"""

import heapq
import math
from functools import cached_property
from typing import NamedTuple

import numpy as np

from formlearn.operators.matrices import iter_slices

_WORD_BITS = 48
_NARROW_BITS, _WIDE_BITS = 8, 12
# Adding this to an integer places the integer in the low mantissa bits of the double.
_ALIGNED = 1.5 * 2.0**52
# The grid is scaled so that _SHARE_TO_FIT of the vectors use at most _SHARE_TO_FILL of a lane.
_SHARE_TO_FIT, _SHARE_TO_FILL = 0.9, 0.85
# If a larger fraction of packed words holds a candidate pair, the grid is too coarse to be useful.
_MAX_FLAGGED_SHARE = 1 / 8
# Pooling may raise the mean score by this fraction of the sparse features' squared norm.
_POOLING_LOSS = 0.015
# Approximate cost of one exact distance computation, in matrix product multiplications.
_COST_OF_MEASURING = 10_000
# Values per chunk, small enough to stay in the CPU cache between operations.
_VALUES_PER_STEP = 2**15


class Snapped(NamedTuple):
    """Quantized points with their squared norms and quantization errors, in grid units.

    Using the lower-dimensional `pooled` points raises a pair's score by at most the sum of its
    two `surplus` values.
    """

    points: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray
    pooled: np.ndarray
    surplus: np.ndarray

    def take(self, indices: np.ndarray) -> "Snapped":
        return Snapped(*(values[indices] for values in self))


class QuantizationGrid:
    """A quantization grid fitted to `sample`. Small counts and flags are represented exactly."""

    def __init__(self, sample: np.ndarray):
        self._centre = np.quantile(sample, 0.5, axis=0, method="lower").astype(float)
        centred = sample - self._centre
        lengths = np.einsum("ij,ij->i", centred, centred)
        cutoff = np.quantile(lengths, _SHARE_TO_FIT, method="lower")
        is_small_int = cutoff < 2 ** (_NARROW_BITS - 1) and np.array_equal(
            centred, np.rint(centred)
        )
        self.bits = _NARROW_BITS if is_small_int else _WIDE_BITS
        self.top_bit = 2 ** (self.bits - 1)
        squared_scale = _SHARE_TO_FILL * self.top_bit / np.clip(cutoff, 1e-30, 1e30)
        self._scale = 1.0 if is_small_int else math.sqrt(squared_scale)
        pools = _group_sparse_features(
            centred[lengths <= cutoff], np.flatnonzero(centred.min(axis=0) >= 0)
        )
        self._pooled = np.array([feature for pool in pools for feature in pool], int)
        self._alone = np.setdiff1d(np.arange(sample.shape[1]), self._pooled)
        self._pooling = np.eye(len(pools), dtype=np.float32).repeat(
            [*map(len, pools)], axis=0
        )
        self.n_pooled_away = len(self._pooled) - len(pools)

    def snap(self, vectors: np.ndarray) -> Snapped:
        """Quantize a non-empty batch of vectors."""
        chunks = iter_slices(len(vectors), _VALUES_PER_STEP // vectors.shape[1])
        return Snapped(
            *map(np.concatenate, zip(*(self._snap(vectors[chunk]) for chunk in chunks)))
        )

    def _snap(self, vectors: np.ndarray) -> Snapped:
        scaled = np.clip(
            (vectors - self._centre) * self._scale, -self.top_bit, self.top_bit
        )
        points = np.rint(scaled)
        scaled -= points
        lengths, errors = (np.einsum("ij,ij->i", x, x) for x in (points, scaled))
        points = points.astype(np.int16)
        sparse = points.take(self._pooled, axis=1).astype(np.float32)
        sums = sparse @ self._pooling
        surplus = np.ceil((np.vecdot(sums, sums) - np.vecdot(sparse, sparse)) / 2)
        surplus[sparse.min(axis=1, initial=0) < 0] = np.inf
        sums = sums.clip(0, self.top_bit).astype(np.int16)
        pooled = np.hstack([points.take(self._alone, axis=1), sums])
        return Snapped(points, lengths, np.sqrt(errors), pooled, surplus)

    def fits(self, quantized: Snapped) -> np.ndarray:
        """Return a mask of the points small enough that no pairwise score is below `-top_bit`.

        Pooling must also leave half of a lane's upper range free for the allowance.
        """
        return (quantized.lengths < self.top_bit) & (
            quantized.surplus <= self.top_bit / 4
        )

    def allowance(
        self, bounds: np.ndarray, lengths: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """Return the offset that makes any pair within a squared bound score at least `top_bit`."""
        radius = np.sqrt(bounds) * self._scale + errors + 1e-6
        return np.floor((radius * radius - lengths % 2) / 2)


class PackedVectors:
    """A non-empty batch of vectors, bit-packed several per word. All must pass `grid.fits`.

    A pair's score is `top_bit` minus half its squared distance, plus an allowance. A negative
    score sets its own top bit and borrows from the next lane, so it can't cause a false negative.
    """

    def __init__(self, grid: QuantizationGrid, vectors: Snapped):
        self._grid = grid
        self._shifts = np.arange(0, _WORD_BITS, grid.bits)
        self._vectors = vectors
        self._lengths = vectors.lengths
        self._errors = vectors.errors
        self._ones = self._packed(np.ones(len(self._lengths)))
        self._start = self._packed(grid.top_bit - self._lengths // 2) + _ALIGNED
        self._top_bits = int((grid.top_bit << self._shifts).sum())

    @cached_property
    def _words(self) -> np.ndarray:
        return np.column_stack(
            [self._packed(self._vectors.points), self._ones, self._start]
        )

    @cached_property
    def _pooled_words(self) -> np.ndarray:
        return np.column_stack(
            [self._packed(self._vectors.pooled), self._ones, self._start]
        )

    def near(
        self,
        queries: Snapped,
        bounds: np.ndarray,
        row_bounds: np.ndarray | None = None,
        pooled: bool = False,
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return candidate `(query, row)` indices covering all pairs within either squared bound.

        Return None if the queries or bounds would overflow a lane, or if too few pairs are pruned.
        """
        grid, top_bit = self._grid, self._grid.top_bit
        if pooled:
            points = queries.pooled
            packed = self._pooled_words
            headroom = top_bit - 1 - queries.surplus.max() - self._vectors.surplus.max()
            max_fraction = min(
                _MAX_FLAGGED_SHARE, grid.n_pooled_away / _COST_OF_MEASURING
            )
        else:
            points, packed = queries.points, self._words
            headroom = top_bit - 1
            max_fraction = _MAX_FLAGGED_SHARE
        query_offsets = grid.allowance(
            bounds, queries.lengths, queries.errors + self._errors.max()
        )
        if query_offsets.max() >= headroom or not grid.fits(queries).all():
            return None
        if row_bounds is not None:
            row_offsets = grid.allowance(
                row_bounds, self._lengths, self._errors + queries.errors.max()
            )
            if row_offsets.max() >= headroom:
                return None

        factors = [
            points,
            query_offsets - queries.lengths // 2,
            np.ones(len(query_offsets)),
        ]
        scores = (np.column_stack(factors) @ packed.T).view(np.int64)
        if row_bounds is not None:
            # Derive the row-side score by replacing the query's offset with the row's.
            packed_row_offsets = self._packed(row_offsets).astype(np.int64)
            packed_query_offsets = query_offsets.astype(np.int64) * (
                self._top_bits // top_bit
            )
        is_flagged = np.empty(scores.shape, bool)
        for chunk in iter_slices(len(scores), _VALUES_PER_STEP // len(packed)):
            combined = scores[chunk]
            if row_bounds is not None:
                combined = combined + packed_row_offsets
                combined -= packed_query_offsets[chunk, None]
                combined |= scores[chunk]
            np.not_equal(combined & self._top_bits, 0, out=is_flagged[chunk])
        flagged = np.flatnonzero(is_flagged)
        if len(flagged) > _MAX_FLAGGED_SHARE * scores.size:
            return None

        query, word = np.divmod(flagged, len(packed))
        scores = [scores.take(flagged)]
        if row_bounds is not None:
            scores.append(
                scores[0] + packed_row_offsets[word] - packed_query_offsets[query]
            )
        lanes = [words[:, None] >> self._shifts & 2 * top_bit - 1 for words in scores]
        flagged_idx, lane = np.nonzero(np.max(lanes, axis=0) >= top_bit - 1)
        query, row = query[flagged_idx], word[flagged_idx] * len(self._shifts) + lane
        flagged_idx, lane, query, row = (
            idx[row < len(self._lengths)] for idx in (flagged_idx, lane, query, row)
        )

        # The first pass assumed the worst-case quantization error. Refine with per-pair errors.
        errors = queries.errors[query] + self._errors[row]
        slack = query_offsets[query] - grid.allowance(
            bounds[query], queries.lengths[query], errors
        )
        is_candidate = lanes[0][flagged_idx, lane] - slack >= top_bit - 1
        if row_bounds is not None:
            slack = row_offsets[row] - grid.allowance(
                row_bounds[row], self._lengths[row], errors
            )
            is_candidate |= lanes[1][flagged_idx, lane] - slack >= top_bit - 1
        return query[is_candidate], row[is_candidate]

    def _packed(self, values: np.ndarray) -> np.ndarray:
        words = values[:: len(self._shifts)].astype(float)
        for lane, shift in enumerate(self._shifts[1:], 1):
            lane_values = values[lane :: len(self._shifts)]
            words[: len(lane_values)] += lane_values * 2.0**shift
        return words


def _group_sparse_features(
    sample: np.ndarray, sparse_cols: np.ndarray
) -> list[list[int]]:
    """Group `sparse_cols` by repeatedly merging the two rarest pools within the loss budget."""
    values = sample[:, sparse_cols]
    loss_budget = _POOLING_LOSS * (values * values).sum() / len(sample)
    pools = sorted(
        (mean, [feature]) for mean, feature in zip(values.mean(axis=0), sparse_cols)
    )
    while len(pools) > 1:
        rarest = heapq.heappop(pools)
        loss_budget -= 2 * rarest[0] * pools[0][0]
        if not loss_budget >= 0:
            pools.append(rarest)
            break
        heapq.heapreplace(pools, (rarest[0] + pools[0][0], rarest[1] + pools[0][1]))
    return [features for _, features in pools if len(features) > 1]
