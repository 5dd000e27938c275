"""Explain forest predictions as per-question contributions along the decision paths."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    flatten,
    lit,
    sequence,
    substring_index,
    transform,
    when,
)

from formlearn.functions.literals import string_array
from formlearn.operators.forest.model import Forest
from formlearn.operators.forest.scoring import MAX_BROADCAST_BYTES, Scorer
from formlearn.operators.forest.walking import Ballot
from formlearn.operators.matrices import with_columns
from formlearn.operators.metrics import DECIMALS, round_score


class _ContributionAccumulator(Ballot):
    """Accumulates class probabilities in buckets: one per question, plus root and residual."""

    fields = (
        "question string, prediction string, probability double, base_share double, "
        "contribution double"
    )

    def __init__(self, forest: Forest, questions: Sequence[str]):
        super().__init__(
            [forest.settings], forest.labels * (len(questions) + 2), out_of_bag=False
        )
        self._questions = list(questions)

    def decide(self, batch: pa.RecordBatch, votes: np.ndarray) -> pa.RecordBatch:
        n_questions = len(self._questions)
        votes = votes.reshape(len(batch), -1)
        means = votes[:, :-1] / np.maximum(votes[:, -1:], 1)
        buckets = means.reshape(len(batch), n_questions + 2, -1)
        predicted_idx = buckets.sum(axis=1).round(DECIMALS).argmax(axis=1)
        contributions = buckets[np.arange(len(batch)), :, predicted_idx]
        row_idx, question_idx = np.divmod(
            np.arange(len(batch) * n_questions), n_questions
        )
        return with_columns(
            batch.take(row_idx),
            question=pa.array(self._questions).take(question_idx),
            prediction=pa.array(self.labels).take(predicted_idx[row_idx]),
            probability=contributions.sum(axis=1)[row_idx],
            base_share=contributions[row_idx, n_questions],
            contribution=contributions[row_idx, question_idx],
        )


def explain(
    forest: Forest,
    df: DataFrame,
    questions: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one contribution per encoded response and question, for a forest from `import_forest`.

    Each step down a tree changes the predicted label's probability, and that change is attributed
    to the question the parent node splits on. `contribution` is the mean attribution across trees,
    so `base_share` (the mean root probability) plus all contributions equals `probability`. This
    takes a single traversal and uses the same execution strategies as scoring.
    """
    question_pos = array_position(
        string_array(questions), substring_index("parent_feature", ":", 1)
    )
    bucket_idx = (
        when(col("depth") == 0, len(questions))
        .when(question_pos > 0, question_pos - 1)
        .otherwise(len(questions) + 1)
    )
    zeros = array_repeat(lit(0.0), len(forest.labels))
    buckets = transform(
        sequence(lit(0), lit(len(questions) + 1)),
        lambda i: when(i == bucket_idx, col("share_change")).otherwise(zeros),
    )
    attribution_forest = replace(
        forest, nodes=forest.nodes.withColumn("share_change", flatten(buckets))
    )
    scorer = Scorer(
        attribution_forest,
        [forest.settings],
        False,
        max_broadcast_bytes,
        _ContributionAccumulator(forest, questions),
    )
    return scorer.predict(df).withColumn("contribution", round_score("contribution"))
