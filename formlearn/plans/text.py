"""Tokenization, vocabularies and vectorization for the free-text answers."""

from pyspark.sql import DataFrame, SparkSession

from formlearn.operators import diagnostics, sketches, text_vectors
from formlearn.operators.cleaning import labelled
from formlearn.operators.features import (
    ROW_COLUMNS,
    build_text_features,
    prepare_training_responses,
)
from formlearn.operators.recipes import COUNTS
from formlearn.operators.splits import KNN_SPLIT_RATIOS, split_by_student
from formlearn.operators.vocabulary import term_counts, term_lists, vocabulary
from formlearn.plans.inputs import count_features, tokenized_responses
from formlearn.schema import TEXTS
from formlearn.sources.tables import StoredCodebook, read_repartitioned


def text_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each free-text answer into lowercase words, removing stop words."""
    return term_lists(tokenized_responses(spark, folder), TEXTS, ["row_id"])


def text_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text question's 50 most frequent terms that occur in at least two responses."""
    terms = vocabulary(term_counts(tokenized_responses(spark, folder), TEXTS))
    return terms.select("question", "term", "term_index", "total_count", "n_rows")


def _vectors(spark: SparkSession, folder: str, tfidf: bool) -> DataFrame:
    responses = read_repartitioned(spark, folder, "responses")
    vectors, encoder = build_text_features(
        responses, StoredCodebook(spark, folder), ["row_id"], tfidf
    )
    return encoder.term_form(vectors, ["row_id"])


def count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each answer as term counts over its question's vocabulary."""
    return _vectors(spark, folder, tfidf=False)


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each answer as an L2-normalized TF-IDF vector over its question's vocabulary."""
    return _vectors(spark, folder, tfidf=True)


def tfidf_full_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each answer as sparse TF-IDF over all terms that occur in at least two responses."""
    return text_vectors.full_vocabulary_tfidf(tokenized_responses(spark, folder), TEXTS)


def top_terms_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most distinctive terms per question for each label (assistant)."""
    codebook = StoredCodebook(spark, folder)
    responses = read_repartitioned(spark, folder, "responses")
    vectors, encoder = build_text_features(responses, codebook, ["label"], tfidf=True)
    return diagnostics.distinctive_terms(
        labelled(vectors, codebook.missing_tokens), encoder
    )


def per_split_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Report where term indices would be misaligned if each split fitted its own vocabulary."""
    split_df = split_by_student(
        read_repartitioned(spark, folder, "responses"), KNN_SPLIT_RATIOS
    )
    parsed_df = prepare_training_responses(
        split_df, COUNTS, StoredCodebook(spark, folder), ROW_COLUMNS
    )
    return diagnostics.vocabulary_alignment(parsed_df, TEXTS)


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each split's text the training vocabularies cover."""
    return diagnostics.vocabulary_coverage(count_features(spark, folder))


def approx_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each question's 50 most frequent terms without counting the long tail."""
    top_terms = sketches.frequent_terms(tokenized_responses(spark, folder), TEXTS)
    return top_terms.selectExpr(
        "question", "term_rank", "term", "total_count AS estimated_count"
    )


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct students and terms, per label and overall."""
    missing_tokens = StoredCodebook(spark, folder).missing_tokens
    return sketches.distinct_counts(
        labelled(tokenized_responses(spark, folder), missing_tokens), TEXTS
    )
