"""Tests for the data that k-NN jobs index and the number of searches they run."""

import pytest

from formlearn.operators.neighbours import index
from formlearn.operators.neighbours.index import NeighbourIndex
from formlearn.plans import neighbours
from tests.test_neighbours import _extract_neighbours


@pytest.fixture
def searches(monkeypatch) -> list[tuple[int, int]]:
    """Record (index feature count, view feature count) for each view searched."""
    feature_counts = []
    original_search_views = NeighbourIndex.search_views

    def spy_search_views(self, queries, views):
        feature_counts.extend((self.width, len(view)) for view in views)
        return original_search_views(self, queries, views)

    monkeypatch.setattr(NeighbourIndex, "search_views", spy_search_views)
    return feature_counts


def test_model_comparison_baseline_indexes_only_its_own_features(
    spark, awkward, searches
):
    neighbours.model_comparison(spark, awkward)
    assert sorted(searches) == [(9, 9), (169, 169), (169, 169)]


def test_skips_deduplication_when_duplicates_are_rare(spark, monkeypatch):
    monkeypatch.delattr(index, "_first_copies")
    df = spark.range(200).selectExpr(
        "id AS row_id", "'x' AS label", "array(double(greatest(id, 4))) AS features"
    )
    partitioned_index = NeighbourIndex(df, 2, 1, max_broadcast_bytes=0, block_rows=100)
    expected = [[(0, 0), (0, 1)]] * 5 + [[(0, 5), (1, 0)]]
    expected += [[(0, row_id), (1, row_id - 1)] for row_id in range(6, 200)]
    assert (
        _extract_neighbours(partitioned_index.search(df, df["label"] == "x"))
        == expected
    )


def test_all_encoders_share_one_search(spark, awkward, searches):
    assert neighbours.knn_encoder_refit_cost(spark, awkward).count() == 4
    assert len(searches) == 1
