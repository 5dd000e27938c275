"""Nearest-neighbour search, classification and tuning."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, size

from formlearn.jobs import comparison, knn
from formlearn.operators import metrics
from formlearn.operators.features import FeatureSet, prepare_training_responses
from formlearn.operators.neighbours import tuning
from formlearn.operators.neighbours.index import (
    leave_one_out_neighbours,
    neighbour_pairs,
)
from formlearn.operators.neighbours.voting import majority_vote
from formlearn.operators.recipes import COUNTS, get_group_questions
from formlearn.operators.splits import KNN_SPLIT_RATIOS, Shares, with_folds
from formlearn.plans.inputs import (
    baseline_features,
    count_features,
    stage_exports,
    stage_export_pieces,
    build_split_features,
    tfidf_features,
)
from formlearn.runtime import scratch_path
from formlearn.sources.tables import (
    StoredCodebook,
    read_existing_columns,
    read_repartitioned,
)

N_NEIGHBOURS = 15
TARGET_RECALL = 0.96
VOCABULARY_SIZES = (25, 50, 100, 200)
N_FOLDS = 5
EMBEDDING_WIDTH = 64


def _held_out_neighbours(
    features: FeatureSet, recall: float | None = None
) -> DataFrame:
    return tuning.train_index(features, N_NEIGHBOURS, recall).search(
        features.part("val", "test")
    )


def knn_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact 15 nearest training responses for each held-out response."""
    neighbours_df = _held_out_neighbours(count_features(spark, folder).stored())
    return neighbour_pairs(neighbours_df.select("row_id", "neighbours"))


def approx_knn_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate 15 nearest training responses by probing only the closest cells."""
    neighbours_df = _held_out_neighbours(
        count_features(spark, folder).stored(), TARGET_RECALL
    )
    return neighbour_pairs(neighbours_df.select("row_id", "neighbours")).drop(
        "neighbour_label"
    )


def approx_knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify held-out responses with approximate k-NN (k=15) on the TF-IDF features."""
    neighbours_df = _held_out_neighbours(
        tfidf_features(spark, folder).stored(), TARGET_RECALL
    )
    return majority_vote(neighbours_df, N_NEIGHBOURS).drop("neighbours")


def knn_basic_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every response with the baseline k-NN model (k=3)."""
    return tuning.classify(baseline_features(spark, folder), knn.BASELINE_K).drop(
        "neighbours"
    )


def knn_tfidf_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-split metrics for k-NN (k=3) on the TF-IDF features."""
    features = tfidf_features(spark, folder).stored()
    return metrics.scores(tuning.classify(features, knn.BASELINE_K), ["split"])


def knn_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compute validation metrics for each candidate `k` and flag the best."""
    return tuning.search_k(count_features(spark, folder).stored()).trials


def knn_feature_group_search(spark: SparkSession, folder: str) -> DataFrame:
    """Rank combinations of feature groups and option lists by k-NN validation accuracy."""
    codebook = StoredCodebook(spark, folder)
    option_lists = {"all": codebook.options, "basic": codebook.basic_options}
    return tuning.search_feature_groups(
        count_features(spark, folder).stored(), option_lists
    )


def knn_text_settings_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compare validation accuracy across vocabulary sizes, using term counts and TF-IDF."""
    max_vocab_recipe = replace(COUNTS, max_terms=max(VOCABULARY_SIZES))
    features = build_split_features(spark, folder, max_vocab_recipe, KNN_SPLIT_RATIOS)
    return tuning.search_text_settings(features, VOCABULARY_SIZES)


def knn_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate each `k` on five folds grouped by student, refitting encoders per fold."""
    responses_df = read_repartitioned(spark, folder, "responses")
    codebook = StoredCodebook(spark, folder)
    parsed_df = prepare_training_responses(
        responses_df, COUNTS, codebook, ["row_id", "student_id", "label"]
    )
    return tuning.cross_validate(
        with_folds(parsed_df, responses_df, N_FOLDS), COUNTS, codebook
    )


def knn_encoder_refit_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the accuracy lost by encoding each held-out split with its own vocabulary."""
    features = count_features(spark, folder).stored()
    codebook = StoredCodebook(spark, folder)
    return tuning.compare_encoder_fits(features, codebook, N_NEIGHBOURS)


def knn_forward_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Choose a subset of questions by forward selection and report the selection order."""
    return tuning.select_questions(
        count_features(spark, folder).stored(), knn.BASELINE_K
    )


def knn_dense_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each valid, labelled embedding with leave-one-out k-NN (k=3)."""
    vectors_df = read_repartitioned(spark, folder, "embeddings").selectExpr(
        "vec_id AS row_id", "label", "CAST(embedding AS ARRAY<DOUBLE>) AS features"
    )
    is_finite = forall("features", lambda value: F.abs(value) < float("inf"))
    valid_df = vectors_df.dropna().filter(
        (size("features") == EMBEDDING_WIDTH) & is_finite
    )
    neighbours_df = leave_one_out_neighbours(valid_df, knn.BASELINE_K, EMBEDDING_WIDTH)
    return majority_vote(neighbours_df, knn.BASELINE_K).selectExpr(
        "row_id AS vec_id",
        "label",
        "prediction",
        "votes",
        "neighbours[0].row_id AS nearest_id",
    )


def baseline_knn_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the baseline k-NN job on the raw CSV exports and return train and test accuracy."""
    staging_dir = stage_exports(spark, folder)
    return knn.run_baseline(
        spark, staging_dir, StoredCodebook(spark, folder)
    ).accuracies


def tuned_knn_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tune `k` on the survey responses and return the best model's accuracy on all three splits."""
    tuning_result = knn.tune_knn(
        read_existing_columns(spark, folder, "responses"), StoredCodebook(spark, folder)
    )
    tuning_result.save_trials(scratch_path(spark, "knn-trials"))
    return tuning_result.accuracies()


def configured_knn_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return k-NN accuracy on the campus-wide CSV with a custom split, features and `k` values."""
    questions = get_group_questions(["ratings", "best_tasks", "text"])
    recipe = replace(COUNTS, max_terms=100, tfidf=True).only(questions)
    settings = knn.KnnSettings(recipe, ks=(21, 5, 11), shares=Shares(0.7, 0.15), seed=7)
    staging_dir = stage_export_pieces(spark, folder)
    codebook = StoredCodebook(spark, folder)
    run = knn.tune_on_exports(
        spark, staging_dir, codebook, scratch_path(spark, "knn"), settings
    )
    return run.accuracies


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a constant baseline, both k-NN models and a forest on the same test students."""
    features = count_features(spark, folder).stored()
    return comparison.compare_models(features, StoredCodebook(spark, folder))
