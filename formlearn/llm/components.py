"""Connected components for graphs too large to fit on the driver or in a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from formlearn.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `node` and its `component` (smallest reachable node), given edges `a`, `b`.

    The smallest node of each component is omitted. This alternates the large-star and small-star
    steps of Kiveris et al. (2014), so even a long chain converges in few iterations. No step
    collects a node's neighbours: minima are pre-aggregated, and both sides of each join are
    materialized, which lets adaptive query execution split partitions skewed by high-degree nodes.
    """
    ordered = edge_list.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(ordered.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return materialize(edges.groupBy("high").agg(F.min("low")).toDF(join_key, "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low").hint("merge"), "low", "left")
    return materialize(
        joined.select("high", coalesce("least", "low").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges, "high").hint("merge"), "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return materialize(
        joined.select(new_high.alias("high"), col("least").alias("low")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only larger neighbours or a single, smaller one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high AND n > 1").count() == 0


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of `a[i]` and `b[i]` in place; `roots` maps each node to its set's minimum."""
    while len(a):
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while len(a) and not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
