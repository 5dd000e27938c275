"""Cleaning, parsing and profiling ratings and multi-selects."""

from pyspark.sql import DataFrame, SparkSession

from formlearn.functions.reshape import explode_by_question
from formlearn.operators import choices, cleaning, profiles
from formlearn.schema import MULTISELECTS, RATINGS
from formlearn.sources.tables import StoredCodebook, read_table


def complete_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the responses with no missing values in any column, as used for training."""
    missing_tokens = StoredCodebook(spark, folder).missing_tokens
    return cleaning.drop_incomplete(
        read_table(spark, folder, "responses"), missing_tokens
    )


def missing_answer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and unparsable answers per question to show where training rows are lost."""
    missing_tokens = StoredCodebook(spark, folder).missing_tokens
    return profiles.profile_missing_answers(
        read_table(spark, folder, "responses"), missing_tokens
    )


def rating_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the number from each rating answer, or null if it contains none."""
    ratings = cleaning.build_answer_columns(
        StoredCodebook(spark, folder), ratings=RATINGS
    )
    return read_table(spark, folder, "responses").select(
        "row_id", explode_by_question(ratings, "rating")
    )


def rating_impute_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing ratings with the question's median, then rescale from 1-5 to 0-1."""
    return choices.impute_ratings(rating_extract(spark, folder))


def rating_profile_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for each assistant and rating question."""
    responses = read_table(spark, folder, "responses")
    return profiles.ratings_by_label(responses, StoredCodebook(spark, folder))


def multiselect_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each multi-select answer into a list of the known options it contains."""
    options = cleaning.build_answer_columns(
        StoredCodebook(spark, folder), multiselects=MULTISELECTS
    )
    return read_table(spark, folder, "responses").select(
        "row_id", explode_by_question(options, "selected")
    )


def multi_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-hot encode each multi-select answer over the options selected at least once."""
    return choices.option_flags(multiselect_parse(spark, folder))


def task_shares_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each task is selected as an assistant's strength, weakness or both."""
    responses = read_table(spark, folder, "responses")
    return profiles.tasks_by_label(responses, StoredCodebook(spark, folder))
