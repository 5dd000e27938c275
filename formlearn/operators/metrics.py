"""Classification metrics over rows with a `label` and a `prediction`, for any grouping.

All metrics derive from counts that are partially aggregated before each shuffle, so one huge run
costs no more than many small ones. A null or misspelt prediction counts as incorrect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    struct,
    try_divide,
    when,
)

METRICS = ("accuracy", "weighted_precision", "weighted_recall", "f1_score")

# Scores are compared at this precision, so that summation order never breaks a tie.
DECIMALS = 9


def round_score(score: Column | str) -> Column:
    """Round a score to the precision used for ranking and for reporting differences."""
    return F.round(score, DECIMALS)


def _is_correct() -> Column:
    return col("label").eqNullSafe(col("prediction"))


def accuracy(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `n_correct` and `accuracy` per group."""
    counts = predictions.groupBy(*by).agg(
        count("*").alias("n_rows"), count_if(_is_correct()).alias("n_correct")
    )
    return counts.withColumn("accuracy", try_divide("n_correct", "n_rows"))


def class_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `support`, `n_predicted` and `n_correct` per group and label. Supports streaming."""
    unpivoted_df = predictions.selectExpr(
        *by,
        "label <=> prediction AS is_correct",
        "stack(2, true, label, false, prediction) AS (is_truth, label)",
    )
    return (
        unpivoted_df.filter("label IS NOT NULL")
        .groupBy(*by, "label")
        .agg(
            expr("count_if(is_truth) AS support"),
            expr("count_if(NOT is_truth) AS n_predicted"),
            expr("count_if(is_truth AND is_correct) AS n_correct"),
        )
    )


def class_scores(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to `class_counts`, dropping labels with zero support."""
    return counts.filter("support > 0").selectExpr(
        "*",
        "n_correct / greatest(n_predicted, 1) AS class_precision",
        "n_correct / support AS class_recall",
        "2 * n_correct / (support + n_predicted) AS class_f1",
    )


def scores_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the same metrics as `scores` from the output of `class_counts`."""
    return (
        class_scores(counts)
        .groupBy(*by)
        .agg(
            expr("sum(support) AS n_rows"),
            expr("sum(n_correct) AS n_correct"),
            expr("sum(n_correct) / sum(support) AS accuracy"),
            expr("sum(class_precision * support) / sum(support) AS weighted_precision"),
            # Support-weighted recall equals accuracy.
            expr("sum(n_correct) / sum(support) AS weighted_recall"),
            expr("sum(class_f1 * support) / sum(support) AS f1_score"),
        )
    )


def scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `n_correct`, accuracy and support-weighted precision/recall/F1 by group."""
    return scores_from_counts(class_counts(predictions, by), by)


def with_trial_scores(
    trials: DataFrame, predictions: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left join `scores` to `trials`. Trials with no predictions get 0 counts and null metrics."""
    scored_df = trials.join(scores(predictions, by), list(by), "left")
    return scored_df.fillna(0, ["n_rows", "n_correct"])


def confusion_matrix(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the non-empty `(label, prediction)` cells, each with its share of the label's rows."""
    counts = predictions.groupBy(*by, "label", "prediction").agg(
        count("*").alias("n_rows")
    )
    label_total = F.sum("n_rows").over(Window.partitionBy(*by, "label"))
    return counts.withColumn("label_share", col("n_rows") / label_total)


def error_rates(predictions: DataFrame) -> DataFrame:
    """Compute each response's run and error counts, error rate and most frequent wrong label."""
    counts = predictions.groupBy("row_id", "label", "prediction").count()
    error_sort_key = when(
        col("prediction") != col("label"), struct(-col("count"), col("prediction"))
    )
    n_wrong = F.sum(when(_is_correct(), 0).otherwise(col("count")))
    return counts.groupBy("row_id", "label").agg(
        F.sum("count").alias("n_runs"),
        n_wrong.alias("n_wrong"),
        (n_wrong / F.sum("count")).alias("error_rate"),
        F.min(error_sort_key)["prediction"].alias("mistaken_for"),
    )


def calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute mean predicted probability and observed accuracy per `probability` bin."""
    bin_idx = least(floor(round_score(col("probability") * n_bins)), lit(n_bins - 1))
    return predictions.groupBy(bin_idx.cast("int").alias("band_no")).agg(
        count("*").alias("n_rows"),
        avg("probability").alias("mean_probability"),
        avg(_is_correct().cast("double")).alias("accuracy"),
    )


def prediction_distribution(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each predicted label's share and mean `probability` per group.

    Ground-truth labels are not required.
    """
    counts = predictions.groupBy(*by, "prediction").agg(
        count("*").alias("n_rows"), avg("probability").alias("mean_probability")
    )
    group_total = F.sum("n_rows").over(Window.partitionBy(*by))
    return counts.withColumn("share", col("n_rows") / group_total)


def with_gaps_to_train(split_scores: DataFrame) -> DataFrame:
    """Add accuracy and F1 gaps (train minus split) to one model's per-split `scores`."""

    def get_gap(metric: str) -> Column:
        train_score = F.max(when(col("split") == "train", col(metric)))
        return round_score(train_score.over(Window.partitionBy()) - col(metric))

    return split_scores.withColumns(
        {"accuracy_gap": get_gap("accuracy"), "f1_gap": get_gap("f1_score")}
    )
