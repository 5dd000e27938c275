import math
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from formlearn.operators.features import FeatureSet
from formlearn.operators.matrices import pack_sparse, unpack_sparse
from formlearn.operators.neighbours import block, hit_lists, tiles, tuning
from formlearn.operators.neighbours.block import Block
from formlearn.operators.neighbours.index import NeighbourIndex
from formlearn.operators.neighbours.sides import Side
from formlearn.operators.neighbours.tuning import search_k
from formlearn.operators.neighbours.voting import majority_vote_per_k
from formlearn.plans import neighbours
from formlearn.plans.inputs import count_features, tfidf_features
from formlearn.schema import ANSWERS
from formlearn.sources.tables import StoredCodebook
from tests.support import (
    assert_same_rows,
    column,
    get_physical_plan,
    to_sorted_rows,
    make_vector_df,
)

PARTITIONED_OPTIONS = {"max_broadcast_bytes": 0, "block_rows": 64}


def brute_force_knn(ids, train, query, k) -> list[tuple[float, int]]:
    distances = np.einsum("ij,ij->i", query - train, query - train).round(9)
    return sorted(zip(distances.tolist(), np.asarray(ids).tolist()))[:k]


def majority(labels):
    return min(Counter(labels).items(), key=lambda entry: (-entry[1], entry[0]))[0]


def _make_points(kind: str, rng: np.random.Generator, n: int) -> np.ndarray:
    if kind == "ties":
        return rng.integers(0, 3, (n, 6)).astype(float)
    points = rng.normal(size=(n, 6)) + 20 * rng.integers(0, 3, (n, 1))
    if kind == "copies":
        points[::3] = 1.0
    if kind == "outliers":
        points[::50, 0] = 2**31 - 1
    return points


def _extract_neighbours(result_df) -> list[list[tuple[float, int]]]:
    return [
        [entry[:2] for entry in matches] for matches in column(result_df, "neighbours")
    ]


EDGE_CASE_POINTS = arrays(
    np.float64,
    st.tuples(st.integers(2, 400), st.integers(0, 4)),
    elements=st.one_of(
        st.integers(0, 2).map(float),
        st.floats(-1e-4, 1e-4),
        st.floats(1e6, 1e6 + 1),
        st.floats(allow_nan=False, allow_infinity=False, width=32),
    ),
)


@settings(max_examples=150, deadline=None, database=None)
@given(EDGE_CASE_POINTS, st.integers(1, 20))
def test_candidate_filtering_keeps_all_true_neighbours(points, k):
    ids = np.arange(len(points))[::-1]
    queries = points[::7] + 1e-5
    matches = Block(ids, points, k).nearest(queries)
    expected = [
        pair for query in queries for pair in brute_force_knn(ids, points, query, k)
    ]
    assert list(zip(matches.squared_distance, ids[matches.row])) == expected


def _check_bidirectional_search(points: np.ndarray, k: int) -> None:
    """Check a bidirectional search between two halves of the points against brute force.

    Each point's bound is the squared distance to its k-th neighbour within its own half.
    """
    ids = np.arange(len(points))[::-1]
    sides = [(ids[side::2], points[side::2]) for side in (0, 1)]
    bounds = [
        np.array([brute_force_knn(*side, row, k)[-1][0] for row in side[1]])
        for side in sides
    ]
    results = Block(*sides[1], k).nearest_both_ways(*sides[0], *bounds)
    for matches, source, target, source_bounds in zip(
        results, sides, sides[::-1], bounds
    ):
        # IDs are descending, so deduplicating keeps the lowest ID for each vector.
        for query_idx in {tuple(row): i for i, row in enumerate(source[1])}.values():
            mask = matches.query == query_idx
            assert list(
                zip(matches.squared_distance[mask], target[0][matches.row[mask]])
            ) == [
                pair
                for pair in brute_force_knn(*target, source[1][query_idx], k)
                if pair[0] <= source_bounds[query_idx]
            ]


@settings(max_examples=80, deadline=None, database=None)
@given(EDGE_CASE_POINTS, st.integers(1, 20))
def test_bidirectional_search_matches_brute_force(points, k):
    _check_bidirectional_search(points, k)


def test_bidirectional_search_is_exact_with_intermediate_pruning(monkeypatch):
    monkeypatch.setattr(block, "_MAX_UNSORTED_HITS", 50)
    monkeypatch.setattr(block, "_ROWS_PER_SLAB", 100)
    _check_bidirectional_search(_make_points("ties", np.random.default_rng(1), 1200), 5)


@pytest.mark.parametrize("kind", ["clusters", "ties", "copies", "outliers"])
def test_block_search_is_exact_across_multiple_chunks(kind):
    rng = np.random.default_rng(2)
    train = np.hstack(
        [_make_points(kind, rng, 60_000), rng.integers(0, 3, (60_000, 4))]
    )
    ids = rng.permutation(len(train))
    queries = train[:12] + rng.integers(0, 2, (12, 10))
    matches = Block(ids, train, 15).nearest(queries)
    expected = [
        pair for query in queries for pair in brute_force_knn(ids, train, query, 15)
    ]
    assert list(zip(matches.squared_distance, ids[matches.row])) == expected


@pytest.mark.parametrize(
    "limits", [{}, PARTITIONED_OPTIONS], ids=["broadcast", "partitioned"]
)
@pytest.mark.parametrize("kind", ["clusters", "ties", "copies", "outliers"])
def test_search_is_exact(spark, kind, limits):
    rng = np.random.default_rng(3)
    ids = rng.permutation(900) - 400
    train = _make_points(kind, rng, 900)
    queries = _make_points(kind, rng, 300)
    index = NeighbourIndex(make_vector_df(spark, ids, ids % 3, train), 7, 6, **limits)
    result_df = index.search(make_vector_df(spark, range(300), "x" * 300, queries))
    assert _extract_neighbours(result_df) == [
        brute_force_knn(ids, train, query, 7) for query in queries
    ]


@pytest.mark.parametrize(
    "limits", [{}, PARTITIONED_OPTIONS], ids=["broadcast", "partitioned"]
)
def test_search_views_uses_each_feature_subset(spark, limits):
    points = _make_points("ties", np.random.default_rng(4), 200)
    views = [(0, 2, 5), ()]
    df = make_vector_df(spark, range(200), "x" * 200, points)
    result_df = NeighbourIndex(df, 3, 6, **limits).search_views(df, views)
    for view_no, view in enumerate(views):
        projected = points[:, list(view)]
        expected = [
            brute_force_knn(range(200), projected, query, 3) for query in projected
        ]
        assert _extract_neighbours(result_df.filter(f"view_no = {view_no}")) == expected


@pytest.mark.parametrize(
    "kind, n, block_rows",
    [
        ("ties", 600, 60),
        ("copies", 600, 140),
        ("outliers", 200, 200),
        ("clusters", 9, 1),
    ],
    ids=["even ring", "odd ring", "one block", "empty blocks"],
)
def test_search_is_exact_when_queries_include_training_rows(spark, kind, n, block_rows):
    points = _make_points(kind, np.random.default_rng(8), n + 5)
    ids = np.arange(n + 5)
    df = make_vector_df(spark, ids, ids % 3, points)
    index = NeighbourIndex(df.filter(df.row_id < n), 7, 6, None, 0, block_rows)
    expected = [brute_force_knn(ids[:n], points[:n], query, 7) for query in points]
    assert _extract_neighbours(index.search(df, is_train=df.row_id < n)) == expected


def _make_side(ids: np.ndarray, points: np.ndarray, k: int, dense_rows: int) -> Side:
    table = pa.table(
        {"visitor": ids, "row_id": ids, "label": ids, "vector": pack_sparse(points)}
    )
    return Side(table, k, points.shape[1], dense_rows, range(points.shape[1]))


def _assert_exact_neighbours(
    neighbour_lists: pa.Table, queries, candidates, k: int
) -> None:
    """Compare neighbour lists with brute force, using the lowest (last) ID of each vector."""
    actual = {
        row["visitor"]: list(zip(row["squared_distance"], row["row_id"]))
        for row in neighbour_lists.to_pylist()
    }
    for vector, query_id in dict(zip(map(tuple, queries[1]), queries[0])).items():
        assert actual[query_id] == brute_force_knn(*candidates, np.array(vector), k)


@settings(max_examples=40, deadline=None, database=None)
@given(EDGE_CASE_POINTS, st.integers(1, 20), st.integers(1, 5))
def test_side_search_is_exact_across_multiple_chunks(points, k, n_chunks):
    ids = np.arange(len(points))[::-1]
    left, right = ((ids[offset::2], points[offset::2]) for offset in (0, 1))
    make_side = partial(_make_side, k=k, dense_rows=math.ceil(len(left[0]) / n_chunks))
    _assert_exact_neighbours(make_side(*left).visit(make_side(*right)), left, right, k)
    _assert_exact_neighbours(make_side(*left).meet_itself(), left, left, k)
    right_neighbours, left_neighbours = make_side(*left).meet(make_side(*right))
    _assert_exact_neighbours(left_neighbours, left, right, k)
    _assert_exact_neighbours(right_neighbours, right, left, k)


def test_sparse_rows_use_fewer_blocks_and_round_size_is_capped(spark, monkeypatch):
    n_blocks = 3 + math.isqrt(spark.sparkContext.defaultParallelism)
    rng = np.random.default_rng(5)
    n = 4 * 20 * n_blocks
    points = rng.binomial(2, 0.02, (n + 5, 80)).astype(float)
    ids = np.arange(n + 5)
    df = make_vector_df(spark, ids, ids % 3, points)
    round_sizes, original_each_of = [], tiles._each_of

    def spy_each_of(blocks):
        round_sizes.append(len(blocks))
        return original_each_of(blocks)

    monkeypatch.setattr(tiles, "_each_of", spy_each_of)
    monkeypatch.setattr(tiles, "_MAX_BLOCKS_PER_ROUND", 2)
    index = tiles.TileIndex(df.filter(df.row_id < n), 7, 80, n, block_rows=20)
    expected = [brute_force_knn(ids[:n], points[:n], query, 7) for query in points]
    assert _extract_neighbours(index.search(df, [range(80)])) == expected
    assert sum(round_sizes) == n_blocks and max(round_sizes) == 2
    assert (
        _extract_neighbours(index.search_own(df.filter(df.row_id < n))) == expected[:n]
    )


def test_each_pair_of_training_blocks_is_compared_once(spark, monkeypatch):
    n_tiles = spark.sparkContext.accumulator(0)
    original_mutual_hits = tiles._mutual_hits

    def spy_mutual_hits(*args):
        n_tiles.add(1)
        return original_mutual_hits(*args)

    monkeypatch.setattr(tiles, "_mutual_hits", spy_mutual_hits)
    df = make_vector_df(spark, range(300), "x" * 300, np.arange(300)[:, None])
    assert (
        len(tiles.TileIndex(df, 3, 1, 300, block_rows=50).search_own(df).collect())
        == 300
    )
    assert n_tiles.value == 6 * 7 // 2


def test_tiles_return_only_matches_within_distance_bound(spark, monkeypatch):
    merge_inputs = []
    original_merged = hit_lists.merged

    def spy_merged(matches_df, k):
        merge_inputs.append(matches_df.collect())
        return original_merged(matches_df, k)

    monkeypatch.setattr(hit_lists, "merged", spy_merged)
    points = _make_points("ties", np.random.default_rng(9), 1600)
    df = make_vector_df(spark, range(1600), "x" * 1600, points)
    views = [range(6), range(2)]
    tiles.TileIndex(df, 5, 6, 1600, block_rows=25).search(
        df.filter("row_id < 20"), views
    )
    n_lists = len(merge_inputs[0])
    # The four rounds search 1, 3, 12 and 48 blocks, and each also merges the current top five.
    avg_matches = [
        sum(len(row.row_id) for row in rows) / n_lists for rows in merge_inputs
    ]
    assert len(avg_matches) == 4 and max(avg_matches) <= 5 * 5
    assert all(row.row_id for rows in merge_inputs for row in rows)


@pytest.mark.parametrize(
    "query", [neighbours.tuned_knn_job, neighbours.knn_tfidf_evaluation]
)
def test_job_results_are_unchanged_with_partitioned_index(
    spark, awkward, monkeypatch, query
):
    expected = query(spark, awkward).toArrow()
    query_counts = Counter()
    original_search = tiles.TileIndex.search

    def spy_search(index, queries, views):
        query_counts.update((row.split, row.row_id) for row in queries.collect())
        return original_search(index, queries, views)

    monkeypatch.setattr(tiles.TileIndex, "search", spy_search)
    monkeypatch.setattr(
        tuning, "NeighbourIndex", partial(NeighbourIndex, **PARTITIONED_OPTIONS)
    )
    assert_same_rows(query(spark, awkward), expected)
    assert set(query_counts.values()) == {1} and {
        split for split, _ in query_counts
    } == {"val", "test"}


def test_heavily_duplicated_vectors_are_searched_without_shuffle(spark):
    points = np.random.default_rng(5).integers(0, 2, (3000, 3))
    df = make_vector_df(spark, range(3000), "x" * 3000, points)
    result_df = NeighbourIndex(df, 3, 3, max_broadcast_bytes=2000).search(df)
    assert "Exchange" not in get_physical_plan(result_df)
    assert _extract_neighbours(result_df)[::100] == [
        brute_force_knn(range(3000), points, q, 3) for q in points[::100]
    ]


def test_approximate_search_returns_k_rows_even_from_tiny_cells(spark):
    points = _make_points("clusters", np.random.default_rng(6), 120)
    df = make_vector_df(spark, range(120), "x" * 120, points)
    index = NeighbourIndex(df, 30, 6, recall=0.1, block_rows=8)
    assert {
        len({row_id for _, row_id in matches})
        for matches in _extract_neighbours(index.search(df))
    } == {30}
    assert index.search(df.filter("row_id < 0")).count() == 0


def test_approximate_search_is_independent_of_partitioning(spark):
    points = np.random.default_rng(7).normal(size=(1500, 6))
    df = make_vector_df(spark, range(1500), "x" * 1500, points)

    def run_search(input_df) -> list:
        return _extract_neighbours(
            NeighbourIndex(input_df, 5, 6, recall=0.7, calibration_queries=6).search(
                input_df
            )
        )

    approximate = run_search(df)
    assert approximate == run_search(df.repartition(5, "features"))
    assert approximate[:200] != [
        brute_force_knn(range(1500), points, q, 5) for q in points[:200]
    ]


@pytest.mark.parametrize("width", [0, 1, 64, 170])
def test_sparse_vector_packing_round_trips(width):
    dense = np.random.default_rng(width).normal(size=(30, width))
    dense[1:] *= dense[1:] > 1
    packed = pack_sparse(dense)
    assert np.array_equal(unpack_sparse(packed, width), dense)
    assert packed.total_values_length == 8 * (
        np.count_nonzero(dense) + 30 * math.ceil(width / 64)
    )


def test_rejects_insufficient_or_non_finite_training_rows(spark):
    df = make_vector_df(spark, [1, 2], "ab", np.array([[0.0], [math.nan]]))
    with pytest.raises(ValueError, match="at least 3 training rows"):
        NeighbourIndex(df, 3, 1)
    with pytest.raises(Exception, match="NaN or infinite"):
        NeighbourIndex(df, 1, 1).search(df).collect()


def test_majority_vote_breaks_ties_by_smallest_label(spark):
    train_df = make_vector_df(
        spark, range(5), ["b", "c", "a", "c", "b"], np.arange(5)[:, None]
    )
    neighbours_df = NeighbourIndex(train_df, 5, 1).search(train_df.filter("row_id = 0"))
    votes_df = majority_vote_per_k(neighbours_df, [1, 3, 4, 5]).select(
        "k", "prediction", "votes"
    )
    assert to_sorted_rows(votes_df) == [
        (1, "b", 1),
        (3, "a", 1),
        (4, "c", 2),
        (5, "b", 2),
    ]


def test_search_k_selects_smallest_k_without_validation_rows(spark, awkward):
    features = count_features(spark, awkward)
    search = search_k(
        FeatureSet(features.parsed.filter("split <> 'val'"), features.encoder)
    )
    assert to_sorted_rows(search.trials.filter("is_best")) == [
        (1, 0, 0, None, None, None, None, True)
    ]


class CollectedFeatures:
    """A small feature set collected to the driver for brute-force comparisons."""

    def __init__(self, features: FeatureSet):
        self.rows = {row.row_id: row for row in features.rows.collect()}
        self.train_ids = [id for id, row in self.rows.items() if row.split == "train"]
        self.train = np.array([self.rows[id].features for id in self.train_ids])

    def nearest(self, row_id: int, k: int, view=slice(None)):
        query = np.array(self.rows[row_id].features)
        return brute_force_knn(self.train_ids, self.train[:, view], query[view], k)

    def predict(self, row_id: int, k: int, view=slice(None)) -> str:
        return majority(self.rows[id].label for _, id in self.nearest(row_id, k, view))


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approximate_neighbours_are_valid_and_meet_recall_target(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    data = CollectedFeatures(count_features(spark, data_dir))
    kth_sq_distance = {
        id: data.nearest(id, 15)[-1][0]
        for id, r in data.rows.items()
        if r.split != "train"
    }
    pairs = to_sorted_rows(neighbours.approx_knn_neighbours(spark, data_dir))
    assert [pair[:2] for pair in pairs] == [
        (id, n) for id in sorted(kth_sq_distance) for n in range(1, 16)
    ]
    assert pairs == sorted(pairs, key=lambda pair: (pair[0], pair[3], pair[2]))
    assert len({(id, neighbour_id) for id, _, neighbour_id, _ in pairs}) == len(pairs)
    for id, _, neighbour_id, distance in pairs:
        assert data.rows[neighbour_id].split == "train"
        true_distance = math.dist(
            data.rows[id].features, data.rows[neighbour_id].features
        )
        assert distance == pytest.approx(true_distance)
    assert (
        np.mean(
            [distance <= math.sqrt(kth_sq_distance[id]) for id, _, _, distance in pairs]
        )
        >= 0.9
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approximate_classification_matches_exact_within_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    data = CollectedFeatures(tfidf_features(spark, data_dir))
    rows = neighbours.approx_knn_classify(spark, data_dir).collect()
    assert len(rows) == len(data.rows) - len(data.train_ids)
    exact = {row.row_id: data.predict(row.row_id, 15) for row in rows}
    assert np.mean([row.prediction == exact[row.row_id] for row in rows]) >= 0.9
    accuracy_drop = np.mean(
        [(exact[r.row_id] == r.label) - (r.prediction == r.label) for r in rows]
    )
    assert accuracy_drop <= 0.02 + len(rows) ** -0.5


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_forward_selection_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    features = count_features(spark, data_dir)
    data = CollectedFeatures(features)
    val_rows = [row for row in data.rows.values() if row.split == "val"]

    def evaluate_subset(questions: list[str]) -> tuple[int, int]:
        view = [
            i
            for i, f in enumerate(features.encoder.features)
            if f.question in questions
        ]
        return len(view), sum(
            data.predict(row.row_id, 3, view) == row.label for row in val_rows
        )

    expected, selected, score = [], [], 0
    for step_no in range(1, len(ANSWERS) + 1):
        trials = {
            name: evaluate_subset([*selected, name])
            for name in sorted(set(ANSWERS) - set(selected))
        }
        best = max(trials, key=lambda name: trials[name][1])
        if trials[best][1] <= score:
            break
        selected, score = [*selected, best], trials[best][1]
        expected.append((step_no, best, *trials[best], score / len(val_rows)))
    assert to_sorted_rows(neighbours.knn_forward_selection(spark, data_dir)) == expected


def test_model_comparison_matches_brute_force(spark, sample):
    features = count_features(spark, sample)
    data = CollectedFeatures(features)
    test_rows = [row for row in data.rows.values() if row.split == "test"]
    basic_options = StoredCodebook(spark, sample).basic_options
    basic_view = [0, 1] + [
        i for i, f in enumerate(features.encoder.features) if f.item in basic_options
    ]
    majority_label = majority(data.rows[id].label for id in data.train_ids)
    best_k = search_k(features).best_k

    comparison_df = neighbours.model_comparison(spark, sample)
    n_correct = dict(to_sorted_rows(comparison_df.select("model_name", "n_correct")))
    assert n_correct.pop("forest") >= n_correct["majority"] + 0.25 * len(test_rows)
    assert n_correct == {
        "majority": sum(row.label == majority_label for row in test_rows),
        "knn_basic": sum(
            row.label == data.predict(row.row_id, 3, basic_view) for row in test_rows
        ),
        "knn_tuned": sum(
            row.label == data.predict(row.row_id, best_k) for row in test_rows
        ),
    }


def test_query_batch_size_is_bounded_for_skewed_cells(spark, monkeypatch):
    batch_sizes = []
    original_visit_blocks = tiles.visit_blocks

    def spy_visit_blocks(*args):
        batch_sizes.append(args[-1])
        return original_visit_blocks(*args)

    monkeypatch.setattr(tiles, "visit_blocks", spy_visit_blocks)
    df = make_vector_df(spark, range(40), "x" * 40, np.eye(40, 170))
    assert NeighbourIndex(df, 15, 170, recall=0.9).search(df).count() == 40
    assert max(batch_sizes) * 170 * 8 <= 16 * 2**20


def test_excess_duplicates_are_not_broadcast_even_under_size_limit(spark):
    df = spark.range(200_000).selectExpr(
        "id AS row_id",
        "'x' AS label",
        "array(double(id % 5), double(id % 4)) AS features",
    )
    index = NeighbourIndex(df, 3, 2)
    assert _extract_neighbours(index.search(df.filter("row_id = 107"))) == [
        [(0, 7), (0, 27), (0, 47)]
    ]
    assert sorted(index._shared.value[0]) == list(range(60))
