"""Tests for storing and scoring forests that are too large to broadcast."""

import numpy as np
import pytest

from formlearn.operators.forest import groves, scoring
from formlearn.operators.forest.settings import ForestGrid
from tests.support import make_vector_df
from tests.test_forest import IDS, LABELS, VECTORS

GRID_POINTS = ForestGrid((24, 3, 5), (4, None), (2, 10), (1,)).points()


@pytest.fixture(scope="module")
def rows(spark):
    return make_vector_df(spark, IDS[:300], LABELS[:300], VECTORS[:300])


def test_tree_groups_cover_each_tree_once_and_align_with_forest_sizes():
    forest_sizes = ForestGrid().n_estimators
    groups = groves._group_trees(np.array(forest_sizes), 10)
    assert [tree_id for group in groups for tree_id in group] == list(range(1, 301))
    assert {group[-1] for group in groups} >= set(forest_sizes) and len(
        groups
    ) <= 10 + len(forest_sizes)
