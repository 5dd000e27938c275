"""Train/validation/test splits of the survey, and checks for student leakage between them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from formlearn.jobs import export
from formlearn.operators import diagnostics, leakage, splits
from formlearn.operators.features import build_features, prepare_training_responses
from formlearn.operators.recipes import BASIC, COUNTS, TFIDF
from formlearn.operators.splits import FOREST_SPLIT_RATIOS, KNN_SPLIT_RATIOS
from formlearn.runtime import run_in_parallel, materialize, scratch_path
from formlearn.sources.tables import StoredCodebook, read_repartitioned, read_table


def respondent_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign students to splits in exact ratios: 80/5/15 for k-NN and 80/10/10 for forests."""
    responses = read_table(spark, folder, "responses").dropna(subset="student_id")
    knn_split, forest_split = splits.exact_splits(
        responses, [KNN_SPLIT_RATIOS, FOREST_SPLIT_RATIOS]
    )
    row_counts = responses.groupBy("student_id").agg(count("*").alias("n_rows"))
    split_cols = knn_split.alias("knn_split"), forest_split.alias("forest_split")
    return row_counts.select("student_id", *split_cols, "n_rows")


def approx_respondent_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split students roughly 80/10/10 by hash, so assignments stay stable as the survey grows."""
    split_df = splits.split_by_hash(
        read_table(spark, folder, "responses"), FOREST_SPLIT_RATIOS
    )
    return split_df.select("row_id", "student_id", "split")


def _build_holdout(spark: SparkSession, folder: str) -> DataFrame:
    responses = read_table(spark, folder, "responses")
    id_cols = ["row_id", "student_id"]
    cleaned_df = prepare_training_responses(
        responses, BASIC, StoredCodebook(spark, folder), id_cols
    )
    return splits.ordered_holdout(materialize(cleaned_df.select(*id_cols)), ["row_id"])


def ordered_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline split: the first 70% of cleaned rows are train and the rest are test."""
    return _build_holdout(spark, folder).select("row_id", "row_no", "split")


def holdout_leak_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find students with responses in both the train and test splits of the ordered holdout."""
    student_counts = leakage.rows_per_split(_build_holdout(spark, folder))
    return student_counts.filter("n_train_rows > 0 AND n_test_rows > 0").drop(
        "n_val_rows"
    )


def run_leak_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the students shared by each pair of splits in every logged run."""
    students = read_table(spark, folder, "responses").select("row_id", "student_id")
    predictions = read_table(spark, folder, "run_predictions").join(
        students, "row_id", "left"
    )
    return leakage.overlap_counts(predictions, ["run_id"])


def shared_respondent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training responses of students who also submitted forms for scoring."""
    responses = read_table(spark, folder, "responses")
    return leakage.rows_of_students_in(
        responses, read_table(spark, folder, "submissions")
    )


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report student, row and feature counts and label balance per split for both main recipes."""
    responses = read_repartitioned(spark, folder, "responses")
    codebook = StoredCodebook(spark, folder)
    configs = {
        "counts": (COUNTS, KNN_SPLIT_RATIOS),
        "tfidf": (TFIDF, FOREST_SPLIT_RATIOS),
    }

    def summarize(name: str) -> DataFrame:
        recipe, ratios = configs[name]
        split_df = splits.split_by_student(responses, ratios)
        summary = diagnostics.split_summary(
            split_df, build_features(split_df, recipe, codebook)
        )
        return summary.select(lit(name).alias("recipe"), "*")

    return reduce(DataFrame.unionByName, run_in_parallel(spark, summarize, configs))


def split_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the 80/10/10 splits as three CSV outputs, then read them back."""
    responses = read_repartitioned(spark, folder, "responses")
    codebook = StoredCodebook(spark, folder)
    paths = export.export_splits(responses, codebook, scratch_path(spark, "splits"))
    return export.read_splits(spark, paths, codebook, responses.schema)
