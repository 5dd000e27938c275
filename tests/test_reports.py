"""Tests for reports, using small tables with hand-computed expected values."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest

from formlearn.models import NodeTableModel
from formlearn.operators import diagnostics, metrics, profiles, significance, trials
from formlearn.operators.features import build_features, build_text_features
from formlearn.operators.forest.explaining import explain
from formlearn.operators.forest.settings import ForestGrid
from formlearn.operators.recipes import Recipe
from formlearn.operators.text_vectors import full_vocabulary_tfidf
from formlearn.runtime import create_local_df
from formlearn.schema import ANSWERS, TABLE_SCHEMAS
from tests.support import CODEBOOK, make_responses, to_sorted_rows


def assert_rows_approx_equal(df, *expected_rows: tuple) -> None:
    assert to_sorted_rows(df) == [pytest.approx(row) for row in expected_rows]


@pytest.fixture(scope="module")
def runs(spark):
    """Return model runs for a k-NN search (1) and a forest search (2).

    In search 2, run 21 is a later trial than run 22, and run 23 has no scores.
    """
    rows = [
        (11, 1, 1, "knn", 1, None, None, None, None, None),
        (12, 1, 2, "knn", 3, None, None, None, None, None),
        (21, 2, 2, "forest", None, 8, None, 2, 1, None),
        (22, 2, 1, "forest", None, 8, 6, 2, 1, None),
        (23, 2, 2, "forest", None, 16, 6, 2, 1, None),
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["model_runs"])


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        (11, "val", 0.8, 0.5),
        (11, "train", 0.9, 0.4),
        (11, "test", 0.1, 0.2),
        (12, "val", 0.6, 0.7),
        (21, "val", 0.9, 0.6 + 1e-12),
        (22, "val", 0.3, 0.6),
    ]
    df = create_local_df(
        spark, rows, "run_id long, split string, accuracy double, f1_score double"
    )
    return df.selectExpr(
        "*", "0.0D AS weighted_precision", "accuracy AS weighted_recall"
    )


def test_best_trial_uses_accuracy_for_knn_and_trial_order_for_forest_ties(runs, scores):
    assert_rows_approx_equal(
        trials.best_trials(runs, scores).select("run_id", "score"), (11, 0.8), (22, 0.6)
    )
    assert_rows_approx_equal(
        trials.search_summaries(runs, scores),
        (1, 2, 2, 2, 11, 0.9, 0.8, 0.1, 0.4, 0.5, 0.2, 0.1, -0.1),
        (2, 3, 2, 2, 22, None, 0.3, None, None, 0.6, None, None, None),
    )


def test_trials_are_ranked_by_f1_for_all_models(runs, scores):
    top_df = trials.top_trials(runs, scores)
    ranked_df = top_df.select("search_id", "trial_rank", "run_id", "behind_best")
    assert_rows_approx_equal(
        ranked_df, (1, 1, 12, 0), (1, 2, 11, 0.2), (2, 1, 22, 0), (2, 2, 21, 0)
    )
    assert_rows_approx_equal(
        trials.top_trials(runs, scores, n=1).select("run_id"), (12,), (22,)
    )
    leaderboard_df = trials.leaderboard(runs, scores).select("run_id", "trial_rank")
    assert_rows_approx_equal(leaderboard_df, (11, 2), (12, 1), (21, 2), (22, 1))


def test_overfit_gap_is_train_minus_validation(scores):
    assert_rows_approx_equal(
        trials.overfit_gaps(scores), (11, 0.9, 0.8, 0.1, 0.4, 0.5, -0.1)
    )


def test_parameter_effects_measure_gap_to_best_per_search(runs, scores):
    effects_df = trials.parameter_effects(runs, scores).filter(
        "parameter_name IN ('k', 'max_depth')"
    )
    assert_rows_approx_equal(
        effects_df,
        ("k", "1", 1, 0.5, 0.2),
        ("k", "3", 1, 0.7, 0),
        ("max_depth", "6", 1, 0.6, 0),
        ("max_depth", "none", 1, 0.6, 0),
    )


def test_grid_points_without_validation_scores_are_pending(runs, scores):
    pending_df = trials.pending_trials(
        runs, scores, ForestGrid((8, 16), (6, None), (2,), (1,))
    )
    assert_rows_approx_equal(pending_df, (2, 3, 16, 6, 2, 1), (2, 4, 16, None, 2, 1))


def test_winner_significance_requires_enough_discordant_pairs(spark, runs):
    predictions = {11: "aaaaaaaa", 12: "bbbbbba", 21: "ab", 22: "baaa"}
    rows = [
        (run_id, row_id, "val", pred, "a")
        for run_id, preds in predictions.items()
        for row_id, pred in enumerate(preds)
    ]
    rows += [(23, 99, "val", None, "a"), (23, 0, "train", "b", "a")]
    schema = "run_id long, row_id long, split string, prediction string, label string"
    assert_rows_approx_equal(
        significance.winner_significance(runs, create_local_df(spark, rows, schema)),
        (12, 1, 11, 7, 6, 0, 2 / 64, True),
        (21, 2, 22, 2, 1, 1, 1.0, False),
        (23, 2, 22, 0, 0, 0, 1.0, False),
    )


@pytest.mark.parametrize(
    "heads, tails", [(2, 8), (480, 521), (3000, 2400), (3, 1000), (0, 1100)]
)
def test_sign_test_matches_exact_binomial_p_value(heads, tails):
    n_outcomes = sum(math.comb(heads + tails, n) for n in range(min(heads, tails) + 1))
    exact_p_value = float(Fraction(2 * n_outcomes, 2 ** (heads + tails)))
    expected = exact_p_value if exact_p_value >= 1e-300 else 0
    assert significance.sign_test(heads, tails) == pytest.approx(
        expected, rel=1e-10, abs=0
    )


def test_classification_error_and_calibration_metrics(spark):
    rows = [
        (1, "a", "a", 1.0),
        (1, "a", "c", 0.9),
        (1, "a", "b", 0.3),
        (2, "b", None, 0.35),
    ]
    schema = "row_id int, label string, prediction string, probability double"
    predictions_df = create_local_df(spark, rows, schema)
    assert_rows_approx_equal(
        metrics.confusion_matrix(predictions_df, []),
        *(("a", prediction, 1, 1 / 3) for prediction in "abc"),
        ("b", None, 1, 1.0),
    )
    assert_rows_approx_equal(
        metrics.error_rates(predictions_df),
        (1, "a", 3, 2, 2 / 3, "b"),
        (2, "b", 1, 1, 1.0, None),
    )
    assert_rows_approx_equal(
        metrics.calibration(predictions_df), (3, 2, 0.325, 0.0), (9, 2, 0.95, 0.5)
    )
    distribution_df = metrics.prediction_distribution(
        predictions_df.replace("c", "a", "prediction"), ["row_id"]
    )
    assert_rows_approx_equal(
        distribution_df,
        (1, "a", 2, 0.95, 2 / 3),
        (1, "b", 1, 0.3, 1 / 3),
        (2, None, 1, 0.35, 1.0),
    )


def test_survey_profiles(spark):
    responses_df = make_responses(
        spark,
        {"academic_rating": "1", "best_tasks": "Sums,Code"},
        {"academic_rating": "8", "subopt_tasks": "Code"},
        {"academic_rating": "N/A"},
        {"academic_rating": "often"},
        {"academic_rating": None, "label": None},
    )
    missing_df = profiles.profile_missing_answers(responses_df, CODEBOOK.missing_tokens)
    with_nulls_df = missing_df.filter("n_null > 0")
    assert_rows_approx_equal(
        with_nulls_df, ("academic_rating", 5, 1, 1, 1, 1), ("label", 5, 1, 0, 0, 0)
    )
    ratings_df = profiles.ratings_by_label(responses_df, CODEBOOK).filter(
        "question = 'academic_rating'"
    )
    assert_rows_approx_equal(ratings_df, ("a", "academic_rating", 2, 2, 1, 4.5, 4.5))
    assert_rows_approx_equal(
        profiles.tasks_by_label(responses_df, CODEBOOK).filter("n_best > 0"),
        ("a", "Code", 4, 1, 1, 0, 0.25, 0.25),
        ("a", "Sums", 4, 4, 3, 3, 1.0, 0.75),
    )


def test_completeness_is_counted_by_utc_day(spark):
    responses_df = make_responses(
        spark, {}, {"verify_rating": "x"}, dict.fromkeys(ANSWERS), {}
    )
    end_of_day = datetime(2024, 9, 1, 23, 59, tzinfo=UTC)
    timestamps = [(1, end_of_day), (2, end_of_day), (3, end_of_day), (4, None)]
    timestamps_df = create_local_df(
        spark, timestamps, "row_id long, submitted_at timestamp"
    )
    daily_df = profiles.daily_completeness(
        responses_df.join(timestamps_df, "row_id"), CODEBOOK.missing_tokens
    )
    assert to_sorted_rows(daily_df) == [(date(2024, 9, 1), 3, 2, 1, 2)]


def test_split_diagnostics(spark):
    texts = ["cat dog", "cat dog dog", "owl", "dog owl", "dog owl emu", None]
    responses = [
        {"use_text": text, "label": label} for text, label in zip(texts, "aabbbb")
    ]
    split_df = make_responses(spark, *responses).selectExpr(
        "*", "if(row_id < 4, 'train', 'val') split"
    )
    features = build_features(split_df, Recipe().only(["use_text"]), CODEBOOK)

    summary_df = diagnostics.split_summary(split_df, features)
    assert_rows_approx_equal(
        summary_df, ("train", 3, 3, 3, 2 / 3, 2), ("val", 3, 3, 2, 1.0, 2)
    )
    assert_rows_approx_equal(
        diagnostics.vocabulary_alignment(features.parsed, ["use_text"]).filter(
            "NOT aligned"
        ),
        ("val", "use_text", 0, "dog", "cat", 1, False),
        ("val", "use_text", 1, "owl", "dog", None, False),
    )
    assert_rows_approx_equal(
        diagnostics.vocabulary_coverage(features),
        ("train", "use_text", 3, 6, 5, 5 / 6, 1, 1),
        ("val", "use_text", 2, 5, 2, 2 / 5, 0, 2),
    )
    assert_rows_approx_equal(
        diagnostics.feature_drift(features, features.part("val"), "split"),
        ("val", "use_text:cat", 2, 2 / 3, 0.0, -2 / 3),
        ("val", "use_text:dog", 2, 1.0, 1.0, 0.0),
    )
    distinctive_df = diagnostics.distinctive_terms(
        *build_text_features(split_df, CODEBOOK, ["label"]), n=1
    )
    assert_rows_approx_equal(
        distinctive_df.filter("question = 'use_text'"),
        ("a", "use_text", 1, "cat", 1.0, 1.0),
        ("b", "use_text", 1, "owl", 0.75, 0.75),
    )


def test_full_vocabulary_tfidf_upweights_rare_terms(spark):
    documents = [
        (1, ["cat", "dog", "cat"]),
        (2, ["cat", "once"]),
        (3, ["cat"]),
        (4, ["dog"]),
    ]
    tfidf_df = full_vocabulary_tfidf(
        create_local_df(spark, documents, "row_id long, q array<string>"), ["q"]
    )
    cat_weight = 2 * (math.log(5 / 4) + 1)
    dog_weight = math.log(5 / 3) + 1
    assert_rows_approx_equal(
        tfidf_df.filter("row_id < 3"),
        (1, "q", "cat", 0, cat_weight / math.hypot(cat_weight, dog_weight)),
        (1, "q", "dog", 1, dog_weight / math.hypot(cat_weight, dog_weight)),
        (2, "q", "cat", 0, 1.0),
    )


@pytest.fixture(scope="module")
def two_trees(spark) -> NodeTableModel:
    """Return a two-tree forest whose root probabilities for class "a" are 1/2 and 1/4."""
    nodes = [
        (1, 1, "academic_rating", 3.0, 9.0, [("a", 4), ("b", 4)]),
        (1, 2, "use_text:code", 1.5, 0.0, [("a", 3), ("b", 1)]),
        (1, 3, None, None, 0.0, [("a", 1), ("b", 3)]),
        (1, 4, None, None, 0.0, [("b", 1)]),
        (1, 5, None, None, 0.0, [("a", 3)]),
        (2, 1, "best_tasks:Code", 0.5, 1.0, [("a", 1), ("b", 3)]),
        (2, 2, None, None, 0.0, [("b", 2)]),
        (2, 3, None, None, 0.0, [("a", 1), ("b", 1)]),
    ]
    return NodeTableModel(
        create_local_df(spark, nodes, TABLE_SCHEMAS["forest_nodes"]), CODEBOOK
    )


def test_stored_forest_predictions_match_manual_traversal(spark, two_trees):
    responses_df = make_responses(
        spark,
        {"use_text": "Code, more code", "best_tasks": "Code"},
        {"use_text": "code code"},
        {"use_text": "code"},
        dict.fromkeys(ANSWERS),
    )
    # The rows reach leaves 5 and 3; 5 and 2 (a tie); 4 and 2; and 3 and 3 (via imputed values).
    expected = (1, "a", 0.75), (2, "a", 0.5), (3, "b", 1.0), (4, "b", 0.625)
    assert_rows_approx_equal(two_trees.predict(responses_df, ["row_id"]), *expected)


@pytest.mark.parametrize(
    "max_broadcast_bytes", [2**20, 0], ids=["broadcast", "partitioned"]
)
def test_explain_attributes_probability_changes_to_split_questions(
    spark, two_trees, max_broadcast_bytes
):
    encoded_df = two_trees.encode(
        make_responses(spark, {"use_text": "code"}), ["row_id"]
    )
    contributions_df = explain(
        two_trees.forest, encoded_df, ANSWERS, max_broadcast_bytes
    )
    assert contributions_df.count() == 9
    # Along the decision path, P("b") is 1/2, 1/4, 1 in the first tree and 3/4, 1 in the second.
    assert_rows_approx_equal(
        contributions_df.filter("contribution != 0"),
        (1, "academic_rating", "b", 1.0, 0.625, -0.125),
        (1, "best_tasks", "b", 1.0, 0.625, 0.125),
        (1, "use_text", "b", 1.0, 0.625, 0.375),
    )
