"""Input loading and preparation shared by several queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formlearn.functions.dates import utc_month
from formlearn.models import NodeTableModel
from formlearn.operators.cleaning import build_answer_columns
from formlearn.operators.features import (
    FeatureSet,
    build_features,
    build_holdout_features,
)
from formlearn.operators.recipes import COUNTS, TFIDF, Recipe
from formlearn.operators.splits import (
    FOREST_SPLIT_RATIOS,
    KNN_SPLIT_RATIOS,
    Shares,
    split_by_student,
)
from formlearn.runtime import scratch_path
from formlearn.schema import TEXTS
from formlearn.sources import exports, task_files
from formlearn.sources.tables import StoredCodebook, read_repartitioned, read_table


def build_split_features(
    spark: SparkSession, data_dir: str, recipe: Recipe, split_ratios: Shares
) -> FeatureSet:
    """Split the responses by student, then clean and encode them using `recipe`."""
    split_df = split_by_student(
        read_repartitioned(spark, data_dir, "responses"), split_ratios
    )
    return build_features(split_df, recipe, StoredCodebook(spark, data_dir))


def count_features(spark: SparkSession, data_dir: str) -> FeatureSet:
    """Build the term-count features for k-NN, with an 80/5/15 train/val/test split."""
    return build_split_features(spark, data_dir, COUNTS, KNN_SPLIT_RATIOS)


def tfidf_features(spark: SparkSession, data_dir: str) -> FeatureSet:
    """Build the TF-IDF features for random forests, with an 80/10/10 train/val/test split."""
    return build_split_features(spark, data_dir, TFIDF, FOREST_SPLIT_RATIOS)


def baseline_features(spark: SparkSession, data_dir: str) -> FeatureSet:
    """Build the baseline features (two ratings, basic option flags), split 70/30 in file order."""
    responses_df = read_repartitioned(spark, data_dir, "responses")
    return build_holdout_features(
        responses_df, StoredCodebook(spark, data_dir), ["row_id"]
    )


def tokenized_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all responses with each free-text column tokenized into an array of terms."""
    token_columns = build_answer_columns(StoredCodebook(spark, data_dir), texts=TEXTS)
    return read_repartitioned(spark, data_dir, "responses").withColumns(token_columns)


def stage_exports(spark: SparkSession, data_dir: str) -> str:
    """Extract the `survey_files` archive to a new staging directory and return its path."""
    staging_dir = scratch_path(spark, "exports")
    exports.land_exports(
        read_repartitioned(spark, data_dir, "survey_files"), staging_dir
    )
    return staging_dir


def stage_export_pieces(spark: SparkSession, data_dir: str) -> str:
    """Reassemble the files from `export_pieces` in a new staging directory and return its path."""
    staging_dir = scratch_path(spark, "pieces")
    task_files.land_pieces(read_table(spark, data_dir, "export_pieces"), staging_dir)
    return staging_dir


def cast_record_no_to_int(df: DataFrame) -> DataFrame:
    """Cast `record_no` to int, which is safe for files that each fit in one archive table cell."""
    return df.withColumn("record_no", col("record_no").cast("int"))


def monthly_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions that have a timestamp, truncated to its UTC month as `month_start`."""
    timestamped_df = read_repartitioned(spark, data_dir, "submissions").dropna(
        subset="submitted_at"
    )
    return timestamped_df.withColumn("month_start", utc_month("submitted_at"))


def load_stored_model(spark: SparkSession, data_dir: str) -> NodeTableModel:
    """Load the random forest trained on an earlier survey from `forest_nodes`."""
    return NodeTableModel(
        read_table(spark, data_dir, "forest_nodes"), StoredCodebook(spark, data_dir)
    )
