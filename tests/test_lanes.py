"""Test that prefiltering high-dimensional vectors with packed multiplication keeps k-NN exact."""

import numpy as np
import pytest

from formlearn.operators.neighbours import block, lanes
from formlearn.operators.neighbours.block import Block
from tests.test_neighbours import _check_bidirectional_search, brute_force_knn

DISTRIBUTIONS = ["counts", "weights", "mixed", "opposed", "clusters", "tiny", "copies"]


def _make_high_dim_points(kind: str, n_points: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    points = rng.poisson(0.4, (n_points, 48)).astype(float)
    if kind in ("weights", "tiny"):
        points *= rng.random(points.shape) * (1e-5 if kind == "tiny" else 1)
    if kind == "mixed":
        points[1::40] += rng.random(48)
        points[3::50] *= 4
        points[5::90, 0] = 1e30
    if kind == "opposed":
        points[:, 0] = rng.choice([-10, 0, 0, 0, 10], n_points)
        points[:, 30:] = 0
    if kind == "clusters":
        points += 1e6 * rng.integers(0, 3, (n_points, 1))
    if kind == "copies":
        points[rng.random(n_points) < 0.95] = 1
    return points


@pytest.mark.parametrize("kind", DISTRIBUTIONS)
def test_high_dim_knn_matches_brute_force(kind, monkeypatch):
    monkeypatch.setattr(block, "_ROWS_PER_SLAB", 203)
    monkeypatch.setattr(lanes, "_MAX_FLAGGED_SHARE", 1)
    points = _make_high_dim_points(kind, 1000)
    ids = np.arange(len(points))[::-1]
    queries = points[::3]
    hits = Block(ids, points, 5).nearest(queries)
    expected = [
        pair for query in queries for pair in brute_force_knn(ids, points, query, 5)
    ]
    assert list(zip(hits.squared_distance, ids[hits.row])) == expected
    _check_bidirectional_search(points, 5)


@pytest.mark.parametrize("kind", ["counts", "weights"])
def test_prefilter_prunes_most_candidate_pairs(kind, monkeypatch):
    pair_counts = []
    original_candidates = Block._candidates

    def candidates_spy(self, queries, bounds, rows, *args):
        pair_counts.append(len(queries) * len(rows))
        return original_candidates(self, queries, bounds, rows, *args)

    monkeypatch.setattr(Block, "_candidates", candidates_spy)
    queries, train = np.split(_make_high_dim_points(kind, 130_200), [200])
    Block(np.arange(len(train)), train, 3).nearest(queries)
    assert sum(pair_counts) < len(queries) * len(train) / 4
