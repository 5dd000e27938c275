"""Tests for how a partitioned k-NN search distributes queries across cores."""

import math

import numpy as np

from formlearn.operators.neighbours import tiles
from tests.support import make_vector_df
from tests.test_neighbours import _extract_neighbours, brute_force_knn


def test_single_block_round_uses_one_query_group_per_core(spark, monkeypatch):
    group_sizes = []
    original_visit_blocks = tiles.visit_blocks

    def visit_blocks_spy(*args):
        group_sizes.append(args[-1])
        return original_visit_blocks(*args)

    monkeypatch.setattr(tiles, "visit_blocks", visit_blocks_spy)
    num_cores = spark.sparkContext.defaultParallelism
    train, queries = np.split(
        np.random.default_rng(2).normal(size=(100 + 10 * num_cores, 3)), [100]
    )
    index = tiles.TileIndex(
        make_vector_df(spark, range(100), "x" * 100, train), 3, 3, 100, 100
    )
    query_df = make_vector_df(spark, range(len(queries)), "x" * len(queries), queries)
    expected = [brute_force_knn(range(100), train, query, 3) for query in queries]
    assert _extract_neighbours(index.search(query_df, [range(3)])) == expected
    assert [math.ceil(len(queries) / size) for size in group_sizes] == [num_cores]
