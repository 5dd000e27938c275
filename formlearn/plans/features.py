"""Feature tables for training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode

from formlearn.functions.reshape import select_elements
from formlearn.jobs import export
from formlearn.operators import diagnostics
from formlearn.operators.encoder import Encoder, read_encoder_state
from formlearn.operators.features import FeatureSet, prepare_training_responses
from formlearn.operators.recipes import BASIC, get_group_questions
from formlearn.plans.inputs import count_features, monthly_submissions, tfidf_features
from formlearn.runtime import materialize, scratch_path
from formlearn.sources.tables import StoredCodebook, read_repartitioned, read_table

# Requests may list feature groups in any order, include unknown groups, or be empty.
GROUP_REQUESTS = (("subopt_tasks", "ratings"), ("text", "mood", "best_tasks"), ())


def features_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Build the labelled baseline feature matrix: two raw ratings and shortlisted option flags."""
    codebook = StoredCodebook(spark, folder)
    keep_cols = ["row_id", "label"]
    responses = read_table(spark, folder, "responses")
    parsed = materialize(
        prepare_training_responses(responses, BASIC, codebook, keep_cols)
    )
    vectors = Encoder.fit(parsed, BASIC, codebook).vectorize(parsed, keep_cols)
    return vectors.select("row_id", col("features").cast("array<int>"), "label")


def _write_and_read_features(spark: SparkSession, features: FeatureSet) -> DataFrame:
    path = export.export_features(features, scratch_path(spark, "features"))
    long_features = features.encoder.long_form(
        export.read_features(spark, path), ["row_id", "split"]
    )
    return long_features.select(
        "row_id", "feature_index", "split", "feature", "feature_value"
    )


def features_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write raw ratings, option flags and word counts by split, and return them in long format."""
    return _write_and_read_features(spark, count_features(spark, folder))


def features_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Write scaled ratings, shortlist flags and TF-IDF by split, and return them in long format."""
    return _write_and_read_features(spark, tfidf_features(spark, folder))


def feature_group_subsets(
    spark: SparkSession,
    folder: str,
    requests: tuple[tuple[str, ...], ...] = GROUP_REQUESTS,
) -> DataFrame:
    """Select the count features that belong to each request's feature groups."""
    features = count_features(spark, folder)
    subset_indices = [
        features.encoder.positions(get_group_questions(groups)) for groups in requests
    ]
    subsets = posexplode(
        array(*[select_elements("features", indices) for indices in subset_indices])
    )
    return features.rows.select("row_id", subsets).selectExpr(
        "pos + 1 AS request_no",
        "row_id",
        "size(col) AS n_features",
        "CAST(col AS ARRAY<INT>) AS features",
    )


def encoder_state_export(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted TF-IDF encoder and return the state table that a separate scorer reads."""
    path = scratch_path(spark, "encoder")
    tfidf_features(spark, folder).encoder.save(spark, path)
    return read_encoder_state(spark, path).drop("question", "item", "term_rank")


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the fitted TF-IDF encoder to unlabelled forms. Missing values are imputed, not dropped."""
    encoder = tfidf_features(spark, folder).encoder
    vectors = encoder.encode(
        read_repartitioned(spark, folder, "submissions"), ["arrival_no"]
    )
    long_features = encoder.long_form(vectors, ["arrival_no"])
    return long_features.select(
        "arrival_no", "feature_index", "feature", "feature_value"
    )


def scoring_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift in each feature's mean between training and scoring data, by month."""
    features = tfidf_features(spark, folder)
    vectors = features.encoder.encode(
        monthly_submissions(spark, folder), ["month_start"]
    )
    return diagnostics.feature_drift(features, vectors, "month_start")
