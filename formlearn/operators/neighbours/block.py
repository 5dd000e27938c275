"""The step that runs inside a task: a batch of queries against one block of training vectors."""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from formlearn.operators.matrices import places_in_runs, run_starts, slices
from formlearn.operators.neighbours.boxes import Boxes
from formlearn.operators.neighbours.lanes import Grid, Lanes, Snapped

DISTANCE_DECIMALS = 9
NEIGHBOURS_TYPE = (
    "array<struct<squared_distance: double, row_id: bigint, label: {label}>>"
)

# The positions of the features that a distance is taken over.
View = Sequence[int]

_TIE_MARGIN = 2 * 10.0**-DISTANCE_DECIMALS
_QUERIES_PER_PASS = 2**14
_QUERIES_PER_STEP = 256
_ROWS_PER_SLAB = 2**14
_ROWS_PER_BOX = 2**10
_QUERIES_PER_BOX_STEP = 2**10
# Boxes pay for this many queries or more, if they leave at most this share of the pairs.
_MIN_BOX_QUERIES, _MAX_BOX_SHARE = 256, 0.5
_SHARE_IN_BOXES = 0.9
_N_PROBES = 32
_VALUES_PER_STEP = 2**15
_MAX_UNSORTED_HITS = 2**20
# With fewer features, the matrix product is not what takes the time.
_MIN_LANE_WIDTH = 32
# Pooled features need tight bounds. Where they fail, they aren't tried for this many steps.
_STEPS_WITHOUT_POOLING = 12
# Coordinates are clipped to this for screening, so that their squares fit single precision.
_SCREEN_RANGE = 1e15
_HOPELESS = float(np.finfo(np.float32).max)


class Hits(NamedTuple):
    """Pairs of positions, sorted by query, then distance, then training id."""

    query: np.ndarray
    row: np.ndarray
    squared_distance: np.ndarray


NO_HITS = Hits(np.empty(0, int), np.empty(0, int), np.empty(0))


def group_copies(
    vectors: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rearrange `order`, stably, to put equal vectors side by side; also mark where runs start."""
    direction = np.random.default_rng(0).random(vectors.shape[1])
    projected = np.einsum("ij,j->i", vectors, direction)
    _require_finite(projected)
    order = order[np.argsort(projected[order], kind="stable")]
    is_start = run_starts(projected[order])
    alike = np.flatnonzero(~is_start)
    is_start[alike] = (vectors[order[alike]] != vectors[order[alike - 1]]).any(axis=1)
    return order, is_start


def narrowed(vectors: np.ndarray, view: View) -> np.ndarray:
    """The columns `view` of a matrix, without a copy if those are all of them."""
    is_whole = list(view) == list(range(vectors.shape[1]))
    return vectors if is_whole else vectors.take(np.array(view, int), axis=1)


class _Slab:
    """Rows that are screened together, and what a `Block` has so far had to prepare for that."""

    def __init__(self, rows: np.ndarray, fits: bool):
        self.rows, self.fits = rows, fits
        self.lanes: Lanes | None = None
        self.screen: np.ndarray | None = None

    def steps(
        self, asking: np.ndarray, fits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, bool]]:
        """A few of the queries `asking` at a time, and whether lanes can screen them here."""
        size = (
            _QUERIES_PER_STEP
            if len(self.rows) > _ROWS_PER_BOX
            else _QUERIES_PER_BOX_STEP
        )
        return (
            (asking[own], fit) for own, fit in _by_fit(fits[asking] & self.fits, size)
        )


class _Best:
    """Gathers each query's `k` nearest hits, and now and then tightens `bounds` in place."""

    def __init__(self, ids: np.ndarray, k: int, bounds: np.ndarray):
        self._ids, self._k, self.bounds = ids, k, bounds
        self._held, self._n_unsorted = [NO_HITS], 0

    def add(self, query: np.ndarray, row: np.ndarray, distance: np.ndarray) -> None:
        within = np.flatnonzero(distance <= self.bounds[query])
        self._held.append(Hits(query[within], row[within], distance[within]))
        self._n_unsorted += len(within)
        if self._n_unsorted >= min(_MAX_UNSORTED_HITS, self._k * len(self.bounds)):
            self.settle()

    def settle(self) -> Hits:
        if self._n_unsorted:
            self._held = [nearest_of(self._held, self._ids, self._k, self.bounds)]
            self._n_unsorted = 0
        return self._held[0]


class Block:
    """Finds the exact `k` nearest of a bounded set of vectors.

    One single-precision matrix product gives a lower bound on every distance. Only the few rows
    whose bound leaves them a chance are then measured exactly, in double precision. Once a query
    has a bound to beat, `Lanes` do the screening at a fraction of the cost wherever they can.
    If a few probes show that `Boxes` rule out enough, a query is screened only in those near it.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._rows_per_step = _VALUES_PER_STEP // max(1, vectors.shape[1])
        # Among identical vectors, only the k with the lowest ids can ever be neighbours.
        order, is_start = group_copies(vectors, np.argsort(ids))
        rows = self._rows = np.sort(order[places_in_runs(is_start) < k])

        n_rows, width = len(rows), vectors.shape[1]
        self._centre = np.median(vectors[rows[:: 1 + n_rows // 64]], axis=0).astype(
            float
        )
        # Shrinking the squared lengths by this factor outweighs all single-precision errors.
        self._shrink = 1 - 2 * (width + 4) * float(np.finfo(np.float32).eps)
        self._grid = (
            Grid(vectors[rows[:: 1 + n_rows // 512]])
            if width >= _MIN_LANE_WIDTH
            else None
        )
        self._snapped, self._fits = self._snap(vectors)
        self._steps_until_pooling = 0

    def _snap(self, vectors: np.ndarray) -> tuple[Snapped | None, np.ndarray]:
        """The vectors' grid points, and which of those fit a lane."""
        if not self._grid or not len(vectors):
            return None, np.zeros(len(vectors), bool)
        snapped = self._grid.snap(vectors)
        return snapped, self._grid.fits(snapped)

    def _slabs_of(self, rows: np.ndarray) -> list[_Slab]:
        size = math.ceil(len(rows) / max(1, math.ceil(len(rows) / _ROWS_PER_SLAB)))
        return [_Slab(rows[own], fit) for own, fit in _by_fit(self._fits[rows], size)]

    @cached_property
    def _slabs(self) -> list[_Slab]:
        return self._slabs_of(self._rows)

    @cached_property
    def _boxes(self) -> Boxes:
        groups = [
            self._rows[own]
            for own, _ in _by_fit(self._fits[self._rows], len(self._rows))
        ]
        return Boxes(self._vectors, groups, _ROWS_PER_BOX)

    @cached_property
    def _slabs_by_box(self) -> list[tuple[int, _Slab]]:
        members = enumerate(self._boxes.members)
        return [(box, slab) for box, rows in members for slab in self._slabs_of(rows)]

    def _near(
        self, slab: _Slab, queries: Snapped, *bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """`Lanes.near` for a slab, on pooled features for as long as those rule out enough."""
        slab.lanes = slab.lanes or Lanes(self._grid, self._snapped.take(slab.rows))
        if self._steps_until_pooling:
            self._steps_until_pooling -= 1
        elif self._grid.n_pooled_away:
            if near := slab.lanes.near(queries, *bounds, pooled=True):
                return near
            self._steps_until_pooling = _STEPS_WITHOUT_POOLING
        return slab.lanes.near(queries, *bounds)

    def _n_stripes(self, rows: np.ndarray) -> int:
        """A slab's rows are dealt into stripes, whose smallest score can rule out all of them."""
        return min(len(rows), 2 * math.isqrt(len(rows) * self._k))

    def _screen(self, slab: _Slab) -> np.ndarray:
        """A slab's screening matrix, padded to whole stripes with hopeless entries."""
        if slab.screen is None:
            rows = slab.rows
            padded = len(rows) + -len(rows) % self._n_stripes(rows)
            slab.screen = np.zeros((padded, self._vectors.shape[1] + 1), np.float32)
            slab.screen[len(rows) :, -1] = _HOPELESS
            for step in slices(len(rows), self._rows_per_step):
                coarse, lengths = self._coarse(self._vectors[rows[step]])
                slab.screen[step] = np.column_stack([-2 * coarse, lengths])
        return slab.screen

    def nearest(self, queries: np.ndarray, bounds: np.ndarray | None = None) -> Hits:
        """Up to `k` hits per query, within its squared bound. Equal queries share one search."""
        bounds = np.full(len(queries), np.inf) if bounds is None else bounds
        # Of equal queries, the one with the widest bound stands for all.
        order, is_start = group_copies(queries, np.argsort(-bounds, kind="stable"))
        distinct, found = order[is_start], [NO_HITS]
        for part in slices(len(distinct), _QUERIES_PER_PASS):
            hits = self._search(queries[distinct[part]], bounds[distinct[part]])
            found.append(hits._replace(query=hits.query + part.start))
        hits = Hits(*map(np.concatenate, zip(*found)))

        searched_as = np.empty(len(queries), int)
        searched_as[order] = np.cumsum(is_start) - 1
        firsts = np.searchsorted(hits.query, np.arange(len(distinct) + 1))
        query = np.repeat(np.arange(len(queries)), np.diff(firsts)[searched_as])
        hit = firsts[searched_as[query]] + places_in_runs(run_starts(query))
        is_within = hits.squared_distance[hit] <= bounds[query]
        return Hits(query[is_within], *(values[hit[is_within]] for values in hits[1:]))

    def _search(self, queries: np.ndarray, bounds: np.ndarray) -> Hits:
        """Each query's hits, by the cheaper of two ways. Both tighten `bounds` in place."""
        if self._share_in_reach(queries, bounds) <= _MAX_BOX_SHARE:
            return self._search_boxes(queries, bounds)
        return self._search_slabs(queries, bounds)

    def _share_in_reach(self, queries: np.ndarray, bounds: np.ndarray) -> float:
        """An estimate of the share of all pairs that a search in boxes would have to screen."""
        if len(queries) < _MIN_BOX_QUERIES or len(self._rows) <= 4 * _ROWS_PER_BOX:
            return 1.0
        probes, reach = (
            own[:: 1 + len(queries) // _N_PROBES].copy() for own in (queries, bounds)
        )
        if np.isinf(reach).any():
            self._search_slabs(probes, reach)
        return self._boxes.share_within(probes, reach)

    def _search_boxes(self, queries: np.ndarray, bounds: np.ndarray) -> Hits:
        best = _Best(self._ids, self._k, bounds)
        snapped = self._snap(queries)
        gaps = np.fromiter(self._boxes.gaps(queries), (float, (len(queries),)))
        # A query without a bound gets a good one from its nearest box.
        home = np.where(np.isinf(bounds), gaps.argmin(axis=0), -1)
        for box, slab in self._slabs_by_box:
            self._visit(slab, queries, np.flatnonzero(home == box), best, *snapped)
        best.settle()
        for box, slab in self._slabs_by_box:
            asking = np.flatnonzero((gaps[box] <= bounds + _TIE_MARGIN) & (home != box))
            self._visit(slab, queries, asking, best, *snapped)
        return best.settle()

    def _search_slabs(self, queries: np.ndarray, bounds: np.ndarray) -> Hits:
        best = _Best(self._ids, self._k, bounds)
        snapped = self._snap(queries)
        for slab in self._slabs:
            self._visit(slab, queries, np.arange(len(queries)), best, *snapped)
            best.settle()
        return best.settle()

    def _visit(
        self,
        slab: _Slab,
        queries: np.ndarray,
        asking: np.ndarray,
        best: _Best,
        snapped: Snapped | None,
        fits: np.ndarray,
    ) -> None:
        """Add to `best` what a slab has for the queries at the positions `asking`."""
        for step, fit in slab.steps(asking, fits):
            limits = best.bounds[step]
            if near := fit and self._near(
                slab, snapped.take(step), limits + _TIE_MARGIN
            ):
                query, row = near[0], slab.rows[near[1]]
            else:
                query, row = self._candidates(
                    queries[step], limits, slab.rows, self._screen(slab)
                )
            best.add(step[query], row, self._measure(queries, step[query], row))

    def nearest_both_ways(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        bounds: np.ndarray,
        own_bounds: np.ndarray,
    ) -> list[Hits]:
        """`nearest` for other rows, and for this block's rows among those, from the same products.

        Of this block's equal vectors, only the `k` with the lowest ids get hits.
        """
        theirs = _Best(self._ids, self._k, bounds.copy())
        own = _Best(ids, self._k, own_bounds.copy())
        for other, row in self._mutual_candidates(vectors, theirs.bounds, own.bounds):
            distance = self._measure(vectors, other, row)
            theirs.add(other, row, distance)
            own.add(row, other, distance)
        return [theirs.settle(), own.settle()]

    def _mutual_candidates(
        self, vectors: np.ndarray, bounds: np.ndarray, own_bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs that may be within either side's bound, which the caller can tighten on the way."""
        snapped, fits = self._snap(vectors)
        for slab, asking in self._mutual_visits(vectors, bounds, own_bounds):
            rows = slab.rows
            for step, fit in slab.steps(asking, fits):
                limits = bounds[step] + _TIE_MARGIN, own_bounds[rows] + _TIE_MARGIN
                near = fit and self._near(slab, snapped.take(step), *limits)
                if not near:
                    screen = self._screen(slab)
                    coarse, lengths = self._coarse(vectors[step])
                    lower = (
                        np.column_stack([coarse, np.ones(len(coarse), np.float32)])
                        @ screen.T
                    )
                    lower += lengths.astype(np.float32)[:, None]
                    is_near = (
                        lower[:, : len(rows)] <= _rounded_up(bounds[step])[:, None]
                    )
                    is_near |= lower[:, : len(rows)] <= _rounded_up(own_bounds[rows])
                    near = np.divmod(np.flatnonzero(is_near), len(rows))
                yield step[near[0]], rows[near[1]]

    def _mutual_visits(
        self, vectors: np.ndarray, bounds: np.ndarray, own_bounds: np.ndarray
    ) -> Iterator[tuple[_Slab, np.ndarray]]:
        """Slabs of all rows, each with the vectors that either side's bounds bring within reach."""
        slabs = self._slabs
        if self._share_in_reach(vectors, bounds) <= _MAX_BOX_SHARE:
            # One far-reaching row would bring every vector to its box, so such rows are set apart.
            is_usual = own_bounds <= np.quantile(
                own_bounds, _SHARE_IN_BOXES, method="lower"
            )
            slabs = self._slabs_of(self._rows[~is_usual[self._rows]])
            for rows, gaps in zip(self._boxes.members, self._boxes.gaps(vectors)):
                for slab in self._slabs_of(rows[is_usual[rows]]):
                    reach = np.maximum(bounds, own_bounds[slab.rows].max())
                    yield slab, np.flatnonzero(gaps <= reach + _TIE_MARGIN)
        yield from ((slab, np.arange(len(vectors))) for slab in slabs)

    def _coarse(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centred = np.clip(vectors - self._centre, -_SCREEN_RANGE, _SCREEN_RANGE)
        return centred.astype(np.float32), self._shrink * np.einsum(
            "ij,ij->i", centred, centred
        )

    def _candidates(
        self,
        queries: np.ndarray,
        bounds: np.ndarray,
        rows: np.ndarray,
        screen: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The pairs in a slab whose lower bound is within an upper bound on the k-th distance."""
        coarse, lengths = self._coarse(queries)
        n_stripes = self._n_stripes(rows)
        scores = np.column_stack([coarse, np.ones(len(coarse), np.float32)]) @ screen.T
        scores = scores.reshape(len(queries), -1, n_stripes)
        lowest = scores.min(axis=1)
        limits = np.minimum(bounds + _TIE_MARGIN - lengths, _HOPELESS / 2)

        # Any k rows bound the k-th distance: take the best of each of the k best stripes.
        loose = np.flatnonzero((lowest <= limits[:, None]).sum(axis=1) > 2 * self._k)
        if len(loose):
            stripe = np.argpartition(lowest[loose], self._k - 1, axis=1)[
                :, : self._k
            ].ravel()
            query = np.repeat(loose, self._k)
            row = rows[scores[query, :, stripe].argmin(axis=1) * n_stripes + stripe]
            reach = self._measure(queries, query, row).reshape(-1, self._k).max(axis=1)
            limits[loose] = np.minimum(
                limits[loose], reach + _TIE_MARGIN - lengths[loose]
            )

        query, stripe = np.divmod(np.flatnonzero(lowest <= limits[:, None]), n_stripes)
        pair, layer = np.nonzero(scores[query, :, stripe] <= limits[query, None])
        return query[pair], rows[layer * n_stripes + stripe[pair]]

    def _measure(
        self, queries: np.ndarray, query: np.ndarray, row: np.ndarray
    ) -> np.ndarray:
        distance = np.empty(len(query))
        for step in slices(len(query), self._rows_per_step):
            difference = queries[query[step]]
            difference -= self._vectors[row[step]]
            distance[step] = np.einsum("ij,ij->i", difference, difference)
        return distance.round(DISTANCE_DECIMALS)


def nearest_of(found: list[Hits], ids: np.ndarray, k: int, bounds: np.ndarray) -> Hits:
    """Each query's first `k` hits. Where it has that many, its bound is tightened in place."""
    query, row, distance = map(np.concatenate, zip(*found))
    order, places = np.argsort(ids[row]), np.arange(len(row))
    # Sorting keys with their places in the low digits is stable, and much faster than a lexsort.
    for key in (np.unique_inverse(distance).inverse_indices, query):
        order = order[np.sort(key[order] * len(order) + places) % len(order)]
    rank = places_in_runs(run_starts(query[order]))
    last = order[rank == k - 1]
    np.minimum.at(bounds, query[last], distance[last])
    return Hits(*(values[order[rank < k]] for values in (query, row, distance)))


def _by_fit(fits: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, bool]]:
    """Up to `size` positions at a time, which either all fit or all don't."""
    for fit in (True, False):
        positions = np.flatnonzero(fits == fit)
        yield from ((positions[step], fit) for step in slices(len(positions), size))


def _rounded_up(bounds: np.ndarray) -> np.ndarray:
    limits = np.minimum(bounds + _TIE_MARGIN, _HOPELESS / 2).astype(np.float32)
    return np.nextafter(limits, np.float32(np.inf))


def _require_finite(vectors: np.ndarray) -> None:
    if not np.isfinite(vectors).all():
        raise ValueError(
            "Nearest neighbours need features without null, NaN or infinite values."
        )
