"""The two sides of a tile, which stay sparse while one part of each is compared at a time.

A task can so hold several times more rows than as dense matrices, and every row is shuffled to
that many times fewer tiles. Each part's hits tighten the bounds that the next part has to beat.
"""

import math
from itertools import combinations, product

import numpy as np
import pyarrow as pa

from formlearn.operators.matrices import slices, unpack_sparse
from formlearn.operators.neighbours.block import (
    NO_HITS,
    Block,
    Hits,
    View,
    narrowed,
    nearest_of,
)
from formlearn.operators.neighbours.hit_lists import Bounds, as_lists


class Side:
    """At least one row with a sparse `vector`, in parts of at most `dense_rows`.

    The rows collect their `k` nearest from one side, which may be this one itself.
    """

    def __init__(
        self,
        rows: pa.Table,
        k: int,
        width: int,
        dense_rows: int,
        view: View,
        view_no: int = 0,
    ):
        self._rows = rows
        self._k = k
        self._width = width
        self._view = view
        self._view_no = view_no
        n_parts = math.ceil(len(rows) / dense_rows)
        self._parts = list(slices(len(rows), math.ceil(len(rows) / n_parts)))
        self._bounds = Bounds.of(rows, view_no)
        self._limits = self._bounds.squared_distance.copy()
        self._best = {part.start: NO_HITS for part in self._parts}

    def visit(self, members: "Side") -> pa.Table:
        """The hit lists of these rows among `members`."""
        for theirs in members._parts:
            block = members._block(theirs)
            for own in self._parts:
                self._keep(
                    own,
                    block.nearest(self._dense(own), self._limits[own]),
                    members,
                    theirs,
                )
        return self._lists(members)

    def meet(self, guests: "Side") -> list[pa.Table]:
        """The hit lists of both sides among each other, from one product per pair of parts."""
        for own, theirs in product(self._parts, guests._parts):
            self._compare(own, guests, theirs)
        return [guests._lists(self), self._lists(guests)]

    def meet_itself(self) -> pa.Table:
        """The hit lists of these rows among themselves. Each pair of parts is compared once."""
        for own in self._parts:
            self._keep(own, self._block(own).nearest(self._dense(own)), self, own)
        for own, other in combinations(self._parts, 2):
            self._compare(own, self, other)
        return self._lists(self)

    def _compare(self, own: slice, guests: "Side", theirs: slice) -> None:
        of_guests, of_own = self._block(own).nearest_both_ways(
            guests._ids()[theirs],
            guests._dense(theirs),
            guests._limits[theirs],
            self._limits[own],
        )
        guests._keep(theirs, of_guests, self, own)
        self._keep(own, of_own, guests, theirs)

    def _ids(self) -> np.ndarray:
        return self._rows["row_id"].to_numpy()

    def _dense(self, part: slice) -> np.ndarray:
        return narrowed(
            unpack_sparse(self._rows["vector"][part], self._width), self._view
        )

    def _block(self, part: slice) -> Block:
        return Block(self._ids()[part], self._dense(part), self._k)

    def _keep(self, own: slice, hits: Hits, members: "Side", theirs: slice) -> None:
        found = [self._best[own.start], hits._replace(row=hits.row + theirs.start)]
        self._best[own.start] = nearest_of(
            found, members._ids(), self._k, self._limits[own]
        )

    def _lists(self, members: "Side") -> pa.Table:
        placed = [
            hits._replace(query=hits.query + start)
            for start, hits in self._best.items()
        ]
        hits = Hits(*map(np.concatenate, zip(*placed)))
        return as_lists(hits, self._bounds, self._rows, members._rows, self._view_no)
