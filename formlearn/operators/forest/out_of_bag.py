"""Incremental out-of-bag predictions as trees are added to a forest.

Running vote totals per row are kept in Spark, so tasks load and traverse only the new trees. Class
probabilities sum exactly in any order, so the result is identical to scoring the whole forest.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64, zip_with

from formlearn.operators.forest.model import Forest
from formlearn.operators.forest.scoring import Scorer
from formlearn.operators.forest.walking import Ballot
from formlearn.operators.matrices import matrix_to_lists, to_matrix, with_columns
from formlearn.runtime import materialize


class _PartialVoteAggregator(Ballot):
    """Returns a single cut's raw votes instead of predictions, so they can be accumulated."""

    fields = "votes array<double>"

    def decide(self, batch: pa.RecordBatch, votes: np.ndarray) -> pa.RecordBatch:
        return with_columns(
            batch, votes=matrix_to_lists(votes.reshape(-1, len(self.labels) + 1))
        )


class OutOfBagVotes:
    """Accumulates one growing forest's out-of-bag votes on its `(row_id, label, features)` rows."""

    def __init__(self, train: DataFrame):
        # Row IDs may be duplicated, but rows with the same ID and features get the same votes.
        join_key = struct("row_id", xxhash64("features").alias("digest")).alias("key")
        self._rows = train.select("row_id", "label", "features", join_key)
        self._totals, self._n_trees = None, 0

    def predict(self, forest: Forest) -> DataFrame:
        """Return out-of-bag predictions at the forest's current size, as `scoring.predict` does."""
        ballot = Ballot([forest.settings], forest.labels, out_of_bag=True)
        n_scored_trees = (
            self._n_trees if self._n_trees < forest.settings.n_estimators else 0
        )
        votes_df = self._votes_after(forest, n_scored_trees)
        if n_scored_trees:
            previous_df = self._totals.selectExpr(
                "key", "votes AS earlier"
            ).dropDuplicates(["key"])
            vote_sum = zip_with(
                "votes", "earlier", lambda new, previous: new + previous
            )
            votes_df = votes_df.join(previous_df.hint("merge"), "key").withColumn(
                "votes", vote_sum
            )
        self._totals = materialize(votes_df.select("row_id", "label", "key", "votes"))
        self._n_trees = forest.settings.n_estimators

        def predict_from_votes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                totals = to_matrix(batch["votes"], len(ballot.labels) + 1)
                yield ballot.decide(batch.drop_columns("votes"), totals)

        totals_df = self._totals.drop("key")
        schema = f"{totals_df.drop('votes').schema.toDDL()}, {ballot.fields}"
        return totals_df.mapInArrow(predict_from_votes, schema).drop("cut_no")

    def _votes_after(self, forest: Forest, n_scored_trees: int) -> DataFrame:
        """Compute each row's `votes`, skipping the first `n_scored_trees` trees."""
        new_trees = replace(
            forest, nodes=forest.nodes.filter(col("tree_id") > n_scored_trees)
        )
        ballot = _PartialVoteAggregator(
            [forest.settings], forest.labels, out_of_bag=True
        )
        return Scorer(new_trees, [forest.settings], True, ballot=ballot).predict(
            self._rows
        )
