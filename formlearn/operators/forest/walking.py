"""Vectorized tree traversal within a task, for a batch of rows and a bounded set of nodes."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formlearn.operators.forest.hashing import bootstrap_weights, child_numbers
from formlearn.operators.forest.model import BRANCH_HEIGHT
from formlearn.operators.forest.settings import ForestSettings
from formlearn.operators.matrices import to_matrix, with_columns

TRAVERSAL_COLUMNS = (
    "tree_id",
    "node_no",
    "depth",
    "parent_rows",
    "feature_index",
    "threshold",
    "missing_goes_left",
    "share_change",
)


class LinkedNodes(NamedTuple):
    """Node arrays with resolved child indices. An index of -1 means the child is not in the set."""

    tree_id: np.ndarray
    node_no: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    missing_goes_left: np.ndarray
    children: np.ndarray
    ends_branch: np.ndarray
    cell: np.ndarray
    change: np.ndarray


def locate(
    tree_id: np.ndarray,
    node_no: np.ndarray,
    query_tree_id: np.ndarray,
    query_node_no: np.ndarray,
) -> np.ndarray:
    """Return the index of each queried node among the given nodes, or -1 if it is absent."""
    codes = (
        pa.array(np.concatenate([node_no, query_node_no]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    keys = np.concatenate([tree_id, query_tree_id]) * len(codes) + codes
    node_keys, query_keys = np.split(keys, [len(node_no)])
    return pc.index_in(query_keys, pa.array(node_keys)).fill_null(-1).to_numpy()


class Ballot:
    """Aggregates votes for many cuts (truncated versions) of a forest in a single traversal.

    Tree count, depth and minimum split size are the three axes of a cube. Each node maps to the
    cell of the smallest cut that contains it, so a cut's votes are a cumulative sum over the cube.
    A vote vector holds one summed probability per label, followed by the number of voting trees.
    """

    fields = "cut_no int, prediction string, probability double, n_trees int"

    def __init__(
        self, cuts: Sequence[ForestSettings], labels: Sequence[str], out_of_bag: bool
    ):
        self.labels, self.n_cuts = list(labels), len(cuts)
        self._cuts = list(cuts)
        self.out_of_bag = out_of_bag
        self._bag_seed = cuts[0].seed if out_of_bag else None
        limits = np.array(
            [(c.n_estimators, c.depth_limit, -c.min_samples_split) for c in cuts]
        ).T
        self._axes = [np.unique(values) for values in limits]
        self._shape = tuple(map(len, self._axes))
        self._cut_cells = self._cell(*limits)
        self.n_cells = int(np.prod(self._shape))

    @property
    def sizes(self) -> np.ndarray:
        """The distinct tree counts of the cuts, in ascending order."""
        return self._axes[0]

    def for_any_size(self) -> "Ballot":
        """Return a ballot with the tree-count axis collapsed, for trees between adjacent `sizes`."""
        if len(self.sizes) == 1:
            return self
        return Ballot(list(self._stops()[0]), self.labels, self.out_of_bag)

    def over_sizes(self, increments: np.ndarray) -> np.ndarray:
        """Accumulate each size's incremental `for_any_size` votes into totals by row and cut."""
        if len(self.sizes) == 1:
            return increments[:, 0]
        totals = increments.cumsum(axis=1).reshape(
            *increments.shape[:2], -1, len(self.labels) + 1
        )
        size_indices = np.searchsorted(
            self.sizes, [cut.n_estimators for cut in self._cuts]
        )
        return totals[:, size_indices, self._stops()[1]]

    def _stops(self) -> tuple[dict[ForestSettings, int], list[int]]:
        """Deduplicate cuts ignoring tree count. Return their index map and each cut's index."""
        normalized_cuts = [
            replace(cut, n_estimators=int(self.sizes[-1])) for cut in self._cuts
        ]
        index_by_cut = {
            cut: index for index, cut in enumerate(dict.fromkeys(normalized_cuts))
        }
        return index_by_cut, [index_by_cut[cut] for cut in normalized_cuts]

    def _cell(self, *coordinates: np.ndarray) -> np.ndarray:
        indices = tuple(map(np.searchsorted, self._axes, coordinates))
        return np.ravel_multi_index(indices, self._shape)

    def link(self, nodes: pa.Table) -> LinkedNodes:
        tree_id, node_no, depth, parent_rows = (
            nodes[c].to_numpy() for c in TRAVERSAL_COLUMNS[:4]
        )
        is_internal = nodes["feature_index"].is_valid().to_numpy()
        children = np.full((len(nodes), 2), -1, np.int32)
        child_keys = (
            tree_id[is_internal].repeat(2),
            child_numbers(node_no[is_internal]).ravel(),
        )
        children[is_internal] = locate(tree_id, node_no, *child_keys).reshape(-1, 2)
        return LinkedNodes(
            tree_id,
            node_no,
            nodes["feature_index"].fill_null(0).to_numpy(),
            nodes["threshold"].to_numpy(),
            nodes["missing_goes_left"].to_numpy(),
            children,
            is_internal & ((depth + 1) % BRANCH_HEIGHT == 0),
            self._cell(tree_id, depth, -parent_rows).astype(np.int32),
            np.vstack(
                [to_matrix(nodes["share_change"], len(self.labels)).T, depth == 0]
            ),
        )

    def voters(
        self, batch: pa.RecordBatch, tree_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `(row, tree)` index pairs to score: all, or only the out-of-bag ones."""
        if self._bag_seed is None:
            return np.nonzero(np.ones((len(batch), len(tree_ids)), bool))
        weights = bootstrap_weights(
            self._bag_seed, tree_ids, batch["row_id"].to_numpy()
        )
        return np.nonzero(weights.T == 0)

    def walk(
        self, nodes: LinkedNodes, vectors: np.ndarray, row: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trees for each `row` index, starting at the corresponding `node` index.

        Returns the votes by row and cut, and the `(row, tree_id, node_no)` of each traversal that
        continues in a deeper branch.
        """
        # Leaves read a dummy feature, which must exist even if there are no real ones.
        vectors = vectors if vectors.shape[1] else np.zeros((len(vectors), 1))
        visited_rows = [row]
        visited_nodes = [node]
        endpoints = [np.empty((3, 0), np.int64)]
        while len(row):
            value = vectors.ravel()[row * vectors.shape[1] + nodes.feature[node]]
            goes_left = value <= nodes.threshold[node]
            missing = np.flatnonzero(np.isnan(value))
            goes_left[missing] = nodes.missing_goes_left[node[missing]]
            side = 1 - goes_left
            child = nodes.children.ravel()[2 * node + side]

            active = np.flatnonzero(child >= 0)
            stopped = np.flatnonzero(child < 0)
            endpoints.append([row[stopped], node[stopped], side[stopped]])
            row = row[active]
            node = child[active].astype(np.int64)
            visited_rows.append(row)
            visited_nodes.append(node)

        visited = np.concatenate(visited_rows), np.concatenate(visited_nodes)
        votes = self._votes(nodes, len(vectors), *visited)
        endpoints = np.concatenate(endpoints, axis=1)
        row, node, side = endpoints[:, nodes.ends_branch[endpoints[1]]]
        next_node_no = child_numbers(nodes.node_no[node])[np.arange(len(node)), side]
        return votes, np.array([row, nodes.tree_id[node], next_node_no])

    def _votes(
        self, nodes: LinkedNodes, n_rows: int, row: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        """Aggregate votes by row and cut over all the nodes each row visited."""
        bins = nodes.cell[node].astype(np.int64) * n_rows + row
        sums = [
            np.bincount(bins, delta[node], self.n_cells * n_rows)
            for delta in nodes.change
        ]
        cube = np.stack(sums, axis=-1, dtype=np.float64).reshape(*self._shape, -1)
        for axis in range(3):
            for previous, current in pairwise(np.moveaxis(cube, axis, 0)):
                current += previous
        return cube.reshape(self.n_cells, n_rows, -1)[self._cut_cells].swapaxes(0, 1)

    def decide(self, batch: pa.RecordBatch, votes: np.ndarray) -> pa.RecordBatch:
        """Repeat each row per cut with the prediction `fields`. Ties go to the smallest label."""
        votes = votes.reshape(-1, len(self.labels) + 1)
        n_trees = votes[:, -1].astype(np.int32)
        probabilities = votes[:, :-1] / np.maximum(n_trees, 1)[:, None]
        label_idx = probabilities.round(9).argmax(axis=1)
        row, cut_no = np.divmod(np.arange(len(votes)), self.n_cuts)
        return with_columns(
            batch.take(row),
            cut_no=cut_no.astype(np.int32),
            prediction=pa.array(self.labels).take(
                pa.array(label_idx, mask=n_trees == 0)
            ),
            probability=pa.array(
                probabilities[np.arange(len(votes)), label_idx], mask=n_trees == 0
            ),
            n_trees=n_trees,
        )
