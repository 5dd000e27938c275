import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from formlearn.llm import queries_sql
from formlearn.llm.pruned_scan import PrunedScan, Vectors
from formlearn.llm.queries import similar_embeddings
from formlearn.llm.top_k import quantize, top_inner_products
from formlearn.runtime import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    get_physical_plan,
    to_sorted_rows,
)

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidate_ids = [vec_id for vec_id in vectors if vec_id != query_id]
        scores = {
            c: sum(a * b for a, b in zip(vectors[query_id], vectors[c]))
            for c in candidate_ids
        }
        top_ids = sorted(candidate_ids, key=lambda vec_id: (-scores[vec_id], vec_id))[
            :k
        ]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(rows)


def make_anisotropic_vectors(n: int, width: int) -> np.ndarray:
    """Generate vectors with widely varying norms and most variance along a few rotated axes."""
    rng = np.random.default_rng(0)
    rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
    rotated = rng.normal(size=(n, width)) * 0.7 ** np.arange(width) @ rotation
    return np.rint(40 * rotated * rng.lognormal(size=(n, 1))).astype(np.int64)


def test_pruned_scan_skips_most_pairs_and_matches_brute_force():
    values = make_anisotropic_vectors(6000, 16)
    order = np.argsort(-np.linalg.norm(values, axis=1))
    principal_axes = np.linalg.svd(values, full_matrices=False)[2][:4].T
    scan = PrunedScan(
        Vectors(order, values[order]), principal_axes, k=5, skip_same_id=True
    )
    actual, _ = scan.search(Vectors(np.arange(40), values[:40]), np.full(40, -np.inf))
    expected = brute_force_top_k(dict(enumerate(values.tolist())), range(40), 5)
    assert list(zip(*actual)) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]
    assert scan.n_multiplied < 0.02 * 40 * 6000


@pytest.mark.parametrize("kind", ["uneven", "ties", "beyond doubles"])
def test_search_over_many_small_blocks_matches_brute_force(spark, kind):
    small_values = np.random.default_rng(1).integers(-1, 2, (600, 4))
    small_values[::3] = 1
    datasets = {
        "uneven": make_anisotropic_vectors(600, 4),
        "ties": small_values,
        "beyond doubles": small_values + 10**9,
    }
    values = datasets[kind]
    vectors = dict(enumerate(values.tolist()))
    df = create_local_df(spark, vectors.items(), SCHEMA).repartition(3)
    top_k_df = top_inner_products(
        df.filter("vec_id % 5 = 0"), df, 7, block_values=4 * 50
    )
    assert to_sorted_rows(top_k_df) == brute_force_top_k(vectors, range(0, 600, 5), 7)
    assert not any(
        operator in get_physical_plan(top_k_df)
        for operator in ("Cartesian", "NestedLoop")
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = {1: [1, 2], 2: [-3], 3: [], 4: [0, 0, 0], 5: [1, 2, 9]}
    invalid_rows = [(None, [9, 9]), (6, None), (7, [9, None]), (1, [1, 2]), (1, [5, 5])]
    df = with_clashing_columns(
        create_local_df(spark, [*valid_vectors.items(), *invalid_rows], SCHEMA)
    )
    assert to_sorted_rows(top_inner_products(df, df, 20)) == brute_force_top_k(
        valid_vectors, valid_vectors, 20
    )
    assert top_inner_products(df, df.limit(0), 3).collect() == []
    assert top_inner_products(df.limit(0), df.limit(0), 3).collect() == []


def test_raises_on_score_overflow(spark):
    df = create_local_df(spark, [(1, [2**40]), (2, [2**40])], SCHEMA)
    with pytest.raises(PythonException, match="ValueError: .* 64 bits"):
        top_inner_products(df, df, 1)


def test_supports_large_norm_vectors_when_scores_fit_in_int64(spark):
    vectors = {0: [64 * 10**8, 0], 1: [64, 3], 2: [-5, 64], 3: [7, 7], 4: [1, 2**40]}
    df = create_local_df(spark, vectors.items(), SCHEMA)
    assert to_sorted_rows(top_inner_products(df, df, 20)) == brute_force_top_k(
        vectors, vectors, 20
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_local_df(
        spark, [([0.5, -0.01, math.nan, -math.inf, None],)], "e array<float>"
    )
    assert df.select(quantize("e", 64)).first()[0] == [32, -1, None, None, None]


def test_similar_embeddings_match_reference_sql(spark, sample):
    expected = run_duckdb_query(sample, queries_sql.SIMILAR_EMBEDDINGS)
    assert_same_rows(similar_embeddings(spark, sample), expected)
