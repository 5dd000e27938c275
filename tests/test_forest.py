from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from formlearn.operators.forest.hashing import (
    bootstrap_weights,
    sample_candidate_features,
    child_numbers,
)
from formlearn.operators.forest.scoring import Scorer, predict
from formlearn.operators.forest.settings import ForestGrid, ForestSettings
from formlearn.plans.inputs import load_stored_model
from formlearn.sources.tables import read_table
from tests.support import get_physical_plan, to_sorted_rows, make_vector_df

WIDTH = 9
SETTINGS = ForestSettings(
    n_estimators=6, max_depth=None, min_samples_split=3, min_samples_leaf=1
)


def _make_noisy_table(n_rows: int = 2000):
    """Generate continuous, sparse, binary and constant features; a third of rows share a vector."""
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(n_rows, WIDTH))
    vectors[:, 1:5] = np.maximum(vectors[:, 1:5] - 0.8, 0)
    vectors[:, 5:8] = vectors[:, 5:8] > 0
    vectors[:, 8] = 4
    vectors[::3] = vectors[0]
    signal = vectors[:, 0] + 2 * vectors[:, 5] + rng.normal(size=n_rows)
    labels = np.array(list("abc"))[np.digitize(signal, [0, 2])]
    return rng.permutation(n_rows) * 3 - 500, labels, vectors


IDS, LABELS, VECTORS = _make_noisy_table()


@pytest.fixture(scope="module")
def rows(spark):
    return make_vector_df(spark, IDS, LABELS, VECTORS)


def _weighted_gini_impurity(weights: np.ndarray) -> float:
    class_weights = np.array([weights[LABELS == label].sum() for label in "abc"])
    return class_weights.sum() - (class_weights**2).sum() / class_weights.sum()


def _predict_tree_probabilities(
    nodes: dict, tree_id: int, vector: np.ndarray
) -> np.ndarray:
    node = nodes[tree_id, 1]
    while node.feature_index is not None:
        child_index = int(vector[node.feature_index] > node.threshold)
        node = nodes[tree_id, child_numbers(np.array([node.node_no]))[0, child_index]]
    return np.array(node.class_weights) / sum(node.class_weights)


def test_bootstrap_weights_are_poisson_and_independent_across_trees():
    weights = bootstrap_weights(42, np.arange(1, 5), np.arange(100_000))
    frequencies = np.bincount(weights.ravel()) / weights.size
    assert frequencies[:3] == pytest.approx([0.368, 0.368, 0.184], abs=0.005)
    assert np.abs(np.corrcoef(weights) - np.eye(4)).max() < 0.02


def test_candidate_features_are_distinct_and_uniform():
    candidates = sample_candidate_features(
        42, np.ones(20_000, int), np.arange(20_000), 24
    )
    assert {len(set(features)) for features in candidates} == {4}
    assert np.bincount(candidates.ravel()) / 20_000 == pytest.approx(
        [4 / 24] * 24, abs=0.015
    )


def test_partitioned_scoring_matches_broadcast_for_incomplete_stored_forest(
    spark, awkward
):
    model = load_stored_model(spark, awkward)
    encoded_df = model.encode(
        read_table(spark, awkward, "submissions").drop("use_text"), ["arrival_no"]
    )
    scorer = Scorer(model.forest, [model.forest.settings], max_broadcast_bytes=400_000)
    assert "Exchange" in get_physical_plan(
        partitioned_df := scorer.predict(encoded_df).drop("cut_no")
    )
    assert to_sorted_rows(partitioned_df) == to_sorted_rows(
        predict(model.forest, encoded_df)
    )


def test_default_grid_varies_last_parameter_fastest():
    points = [point.parameters for point in ForestGrid().points()]
    assert (points[0], points[1], points[-1]) == (
        (8, 6, 2, 1),
        (8, 6, 2, 2),
        (300, None, 20, 12),
    )
    assert set(Counter(points).values()) == {1} and len(points) == 1280
