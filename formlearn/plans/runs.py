"""Metrics and rankings of the logged experiment runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formlearn.jobs.export import export_leaderboard
from formlearn.operators import metrics, significance, trials
from formlearn.operators.forest.settings import ForestGrid
from formlearn.runtime import scratch_path
from formlearn.sources.csv_tables import read_csv
from formlearn.sources.tables import StoredCodebook, read_table

_RUN_SPLIT = ["run_id", "split"]


def _load_labelled_predictions(spark: SparkSession, folder: str) -> DataFrame:
    predictions_df, responses_df = (
        read_table(spark, folder, name) for name in ("run_predictions", "responses")
    )
    return trials.graded(
        predictions_df, responses_df, StoredCodebook(spark, folder).missing_tokens
    )


def _load_runs_and_scores(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "model_runs"), run_metrics(spark, folder)


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 per run and split."""
    return metrics.scores(_load_labelled_predictions(spark, folder), _RUN_SPLIT)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix for each run and split."""
    return metrics.confusion_matrix(
        _load_labelled_predictions(spark, folder), _RUN_SPLIT
    )


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each run and split."""
    return metrics.class_scores(
        metrics.class_counts(_load_labelled_predictions(spark, folder), _RUN_SPLIT)
    )


def response_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each response's held-out error rate and most frequent incorrect prediction."""
    return metrics.error_rates(
        _load_labelled_predictions(spark, folder).filter(
            col("split").isin("val", "test")
        )
    )


def overfit_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gap between training and validation scores for each run."""
    return trials.overfit_gaps(run_metrics(spark, folder))


def best_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Select each search's best trial, by validation accuracy for k-NN and by F1 for forests."""
    return trials.best_trials(*_load_runs_and_scores(spark, folder))


def winner_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each search's best trial significantly outperforms each of its other trials."""
    runs_df = read_table(spark, folder, "model_runs")
    return significance.winner_significance(
        runs_df, _load_labelled_predictions(spark, folder)
    )


def top_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Return each search's top ten trials by validation F1."""
    return trials.top_trials(*_load_runs_and_scores(spark, folder))


def search_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per search: trial counts, the best run, and its scores and overfit gaps."""
    return trials.search_summaries(*_load_runs_and_scores(spark, folder))


def parameter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean gap to the search's best F1 for each hyperparameter value."""
    return trials.parameter_effects(*_load_runs_and_scores(spark, folder))


def leaderboard_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export every search's trials to CSV, best first, and read the export back."""
    leaderboard_df = trials.leaderboard(*_load_runs_and_scores(spark, folder))
    path = export_leaderboard(leaderboard_df, scratch_path(spark, "leaderboard"))
    return read_csv(spark, path, leaderboard_df.schema.toDDL())


def pending_grid_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parameter combinations in the full forest grid that each search has yet to run."""
    runs_df, predictions_df = (
        read_table(spark, folder, name) for name in ("model_runs", "run_predictions")
    )
    return trials.pending_trials(runs_df, predictions_df, ForestGrid())
