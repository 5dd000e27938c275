"""Majority voting over neighbour lists. Votes are counted within each row, with no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    col,
    explode,
    size,
    struct,
    transform,
)

from formlearn.functions.literals import int_array


def majority_vote(neighbours_df: DataFrame, k: int | Column) -> DataFrame:
    """Add `prediction`, the most frequent label among the first `k` neighbours, and its `votes`.

    Ties go to the smallest label.
    """
    labels = col("_labels")

    def build_sort_key(label: Column) -> Column:
        votes_against = size(array_remove(labels, label))
        return struct(votes_against.alias("against"), label.alias("label"))

    return (
        neighbours_df.withColumn("_labels", F.slice("neighbours.label", 1, k))
        .withColumn(
            "_winner", array_min(transform(array_distinct(labels), build_sort_key))
        )
        .select(
            *neighbours_df.columns,
            col("_winner.label").alias("prediction"),
            (size(labels) - col("_winner.against")).alias("votes"),
        )
    )


def majority_vote_per_k(neighbours_df: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Return one prediction per query and `k`, reusing a single search for `max(ks)` neighbours."""
    return majority_vote(
        neighbours_df.withColumn("k", explode(int_array(ks))), col("k")
    )
