"""Work that an exact neighbour search saves without losing a neighbour."""

import tracemalloc

import numpy as np
import pytest

from formlearn.operators.neighbours import block, lanes
from formlearn.operators.neighbours.block import Block
from tests.test_neighbours import _check_both_ways, brute_force


@pytest.fixture
def screened(monkeypatch) -> list[int]:
    """The number of pairs in each single-precision product."""
    n_pairs, candidates = [], Block._candidates

    def counting(self, queries, bounds, rows, *rest):
        n_pairs.append(len(queries) * len(rows))
        return candidates(self, queries, bounds, rows, *rest)

    monkeypatch.setattr(Block, "_candidates", counting)
    return n_pairs


def _check(
    train: np.ndarray, queries: np.ndarray, k: int, bounds: np.ndarray | None = None
):
    ids = np.arange(len(train))[::-1]
    hits = Block(ids, train, k).nearest(queries, bounds)
    assert list(zip(hits.query, hits.squared_distance, ids[hits.row])) == [
        (place, *pair)
        for place, query in enumerate(queries)
        for pair in brute_force(ids, train, query, k)
        if bounds is None or pair[0] <= bounds[place]
    ]


def test_equal_queries_are_screened_once_and_keep_their_own_bounds(screened):
    chance = np.random.default_rng(1)
    queries = chance.integers(0, 2, (400, 3)).astype(float)
    _check(
        chance.normal(size=(200, 3)),
        queries,
        5,
        chance.choice([0, 0.2, 0.5, np.inf], 400),
    )
    assert sum(screened) == 8 * 200


def _rated(n_rows: int, n_weights: int) -> np.ndarray:
    """Five ratings, a few of them far out of range, and some small sparse weights."""
    chance = np.random.default_rng(2)
    weights = chance.poisson(0.1, (n_rows, n_weights)) * 0.3
    points = np.hstack([chance.integers(1, 6, (n_rows, 5)), weights])
    points[::301, 0] = 2**31 - 1
    return points


@pytest.mark.parametrize("n_weights", [0, 10, 60])
def test_queries_pass_by_rows_whose_ratings_are_out_of_reach(
    n_weights, screened, monkeypatch
):
    monkeypatch.setattr(block, "_ROWS_PER_BOX", 100, raising=False)
    queries, train = np.split(_rated(3400, n_weights), [400])
    _check(train, queries, 4)
    assert sum(screened) < len(queries) * len(train) / 2
    _check(train, queries, 4, np.resize([0, 1, 2, np.inf], len(queries)))


@pytest.mark.parametrize("kind", ["counts", "weights"])
def test_rare_words_share_coordinates_without_hiding_a_neighbour(kind, monkeypatch):
    chance = np.random.default_rng(3)
    widths = []
    near = lanes.Lanes.near

    def recording(self, queries, *bounds, **how):
        pairs = near(self, queries, *bounds, **how)
        if pairs and how:
            widths.append(queries.pooled.shape[1])
        return pairs

    monkeypatch.setattr(lanes.Lanes, "near", recording)
    monkeypatch.setattr(lanes, "_MAX_FLAGGED_SHARE", 1)
    monkeypatch.setattr(lanes, "_COST_OF_MEASURING", 1, raising=False)
    points = chance.poisson(2 / np.arange(2, 202), (1500, 200)).astype(float)
    if kind == "weights":
        points *= chance.random(points.shape)
    # Pooling would hide a pair with negative values, and overflow on one with many rare words.
    points[[1, 101], 150] = -3
    points[[2, 102], 170:] = 1 if kind == "counts" else 0.4
    queries, train = np.split(points, [100])
    bounds = np.array(
        [brute_force(range(1400), train, query, 3)[-1][0] for query in queries]
    )
    _check(train, queries, 3, bounds)
    assert widths and max(widths) < 100


@pytest.mark.parametrize("n_weights", [0, 60])
def test_two_blocks_meet_only_where_either_is_within_reach(n_weights, monkeypatch):
    n_pairs, near = [], lanes.Lanes.near

    def counting(self, queries, bounds, own_bounds, **how):
        n_pairs.append(len(bounds) * len(own_bounds))
        return near(self, queries, bounds, own_bounds, **how)

    monkeypatch.setattr(lanes.Lanes, "near", counting)
    monkeypatch.setattr(block, "_ROWS_PER_BOX", 40, raising=False)
    _check_both_ways(_rated(2400, n_weights), 3)
    assert sum(n_pairs) < 1200 * 1200 / 2


def test_screening_for_both_sides_makes_no_copies_of_the_scores():
    points = np.random.default_rng(4).poisson(0.4, (12_256, 48)).astype(float)
    grid = lanes.Grid(points[:500])
    packed = lanes.Lanes(grid, grid.snap(points[256:]))
    queries = grid.snap(points[:256])
    tracemalloc.start()
    try:
        assert packed.near(queries, np.full(256, 12.0), np.full(12_000, 13.0))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    score_bytes = 256 * 12_000 // 6 * 8
    assert peak < 2 * score_bytes


def test_hits_are_ranked_by_distance_and_id_without_a_lexsort(monkeypatch):
    monkeypatch.delattr(np, "lexsort")
    chance = np.random.default_rng(5)
    query, row = np.divmod(chance.permutation(20 * 50), 50)
    ids = (chance.permutation(50) - 25) * 2**57
    distance = chance.choice([0, 0.5, np.inf], 1000)
    hits = block.nearest_of(
        [block.Hits(query, row, distance)], ids, 40, np.full(20, np.inf)
    )
    ranked = sorted(zip(query, distance, ids[row]))
    expected = [hit for place, hit in enumerate(ranked) if place % 50 < 40]
    assert list(zip(hits.query, hits.squared_distance, ids[hits.row])) == expected
