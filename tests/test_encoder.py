from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from formlearn.operators.encoder import Encoder
from formlearn.operators.features import build_features, build_text_features
from formlearn.operators.recipes import COUNTS, TFIDF, Recipe, get_group_questions
from formlearn.operators.splits import Shares, split_by_student
from formlearn.runtime import create_local_df
from formlearn.schema import ANSWERS
from tests.support import CODEBOOK, column, make_responses, get_physical_plan

FORMS = [
    {"use_text": "code code math", "academic_rating": "1", "best_tasks": "Sums"},
    {"use_text": "code essay", "academic_rating": "2", "best_tasks": "Sums,Code"},
    {"use_text": "math essay code", "academic_rating": "3"},
    {"use_text": "typo typo typo typo typo", "academic_rating": "5"},
    {"use_text": "?", "academic_rating": "unsure"},
]


def _fit(spark, recipe: Recipe, *val_forms: dict):
    split = when(col("row_id") <= len(FORMS), "train").otherwise("val")
    responses_df = make_responses(spark, *FORMS, *val_forms)
    return build_features(responses_df.withColumn("split", split), recipe, CODEBOOK)


def test_tfidf_matches_known_values(spark):
    responses_df = make_responses(spark, *FORMS)
    vectors_df, encoder = build_text_features(
        responses_df, CODEBOOK, ["row_id"], tfidf=True
    )
    assert encoder.items("use_text") == ["code", "essay", "math"]
    idfs = [feature.idf for feature in encoder.features_of("use_text")]
    assert idfs == pytest.approx([1.405465, 1.693147, 1.693147], abs=1e-6)
    weights = column(vectors_df, F.slice("features", 1, 3))
    assert weights[0] == pytest.approx([0.856606, 0, 0.515971], abs=1e-6)
    assert weights[3:] == [[0, 0, 0], [0, 0, 0]]


def test_validation_data_does_not_leak_into_encoder(spark):
    outlier = {
        "use_text": "novel " * 99,
        "academic_rating": "99",
        "subopt_tasks": "Code",
    }
    assert (
        _fit(spark, TFIDF).encoder
        == _fit(spark, TFIDF, outlier, outlier, outlier).encoder
    )


def test_encodes_only_options_seen_in_training(spark):
    encoder = _fit(spark, COUNTS).encoder
    assert encoder.items("best_tasks") == ["Code", "Sums"]
    assert encoder.items("subopt_tasks") == ["Sums"]


def test_unparsable_ratings_are_dropped_imputed_or_rejected(spark):
    first_feature = col("features")[0]
    assert column(_fit(spark, COUNTS).rows, first_feature) == [1, 2, 3, 5]
    assert (
        column(
            _fit(spark, replace(COUNTS, on_unparsable="impute")).rows, first_feature
        )[-1]
        == 2.5
    )
    with pytest.raises(Exception, match="academic_rating has an unparsable answer"):
        _fit(spark, replace(COUNTS, on_unparsable="error"))


@pytest.mark.parametrize(
    "groups, width",
    [((), 0), (("mood",), 0), (("best_tasks", "ratings"), 6), (("text",), 7)],
)
def test_vector_width_matches_selected_feature_groups(spark, groups, width):
    features = _fit(spark, COUNTS.only(get_group_questions(groups)))
    assert features.encoder.width == width
    assert set(column(features.rows, size("features"))) == {width}


def test_text_columns_are_optional_but_ratings_are_required(spark):
    train_df = make_responses(spark, *FORMS).withColumn("split", lit("train"))
    encoder = build_features(train_df.drop("use_text"), COUNTS, CODEBOOK).encoder
    assert encoder.recipe.texts == ("subopt_text", "verify_text")
    with pytest.raises(ValueError, match="verify_rating"):
        build_features(train_df.drop("verify_rating"), COUNTS, CODEBOOK)


def test_supports_custom_survey_schema_with_string_ids(spark):
    rows = [
        (n, f"guest {n // 2}", "a", "4 stars", "Code", "tasty soup") for n in range(20)
    ]
    answer_schema = "stars string, `ate at` string, why string"
    schema = f"row_id int, student_id string, label string, {answer_schema}"
    split_df = split_by_student(create_local_df(spark, rows, schema), Shares(0.5, 0.2))
    recipe = Recipe(ratings=("stars",), multiselects=("ate at",), texts=("why",))
    features = build_features(split_df, recipe, CODEBOOK)
    names = [feature.name for feature in features.encoder.features]
    assert names == ["stars", "ate at:Code", "why:soup", "why:tasty"]
    assert column(features.part("val"), "features") == [[4, 1, 1, 1]] * 4


def test_truncating_vocabulary_matches_refitting(spark):
    refitted = _fit(spark, replace(COUNTS, max_terms=2, tfidf=True)).encoder
    assert _fit(spark, COUNTS).encoder.with_text_settings(2, tfidf=True) == refitted


def test_reloaded_encoder_imputes_missing_answers_without_shuffle(spark, tmp_path):
    fitted = _fit(spark, TFIDF).encoder
    fitted.save(spark, str(tmp_path / "encoder"))
    encoder = Encoder.load(spark, str(tmp_path / "encoder"))
    assert encoder == fitted

    unanswered_df = make_responses(
        spark, dict.fromkeys(ANSWERS), dict.fromkeys(ANSWERS, "1.#IND")
    )
    vectors_df = encoder.encode(unanswered_df.drop("label", "verify_text"), ["row_id"])
    assert (
        column(vectors_df, "features") == [[0.375, 0.5] + [0] * (encoder.width - 2)] * 2
    )
    assert "Exchange" not in get_physical_plan(vectors_df)
