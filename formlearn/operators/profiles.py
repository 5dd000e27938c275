"""Data profiling reports for the raw survey."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
)

from formlearn.codebook import Codebook
from formlearn.functions.answers import rating
from formlearn.functions.dates import utc_day
from formlearn.functions.literals import string_array
from formlearn.functions.reshape import explode_by_question
from formlearn.operators.cleaning import labelled, missing_flags, build_answer_columns
from formlearn.operators.ranking import exact_medians
from formlearn.schema import ANSWERS, MULTISELECTS, RATINGS, SURVEY_COLUMNS


def profile_missing_answers(
    responses: DataFrame, missing_tokens: Sequence[str]
) -> DataFrame:
    """Count nulls, missing-value tokens and unparsable values per survey column.

    `n_only_missing` counts the responses in which only this column is missing.
    """
    flags = missing_flags(responses.select(*SURVEY_COLUMNS), missing_tokens)
    flagged_df = responses.withColumns(
        {
            **{f"{name}_missing": flag for name, flag in flags.items()},
            **{f"{name}_number": rating(name, missing_tokens) for name in RATINGS},
        }
    ).withColumn(
        "n_missing", expr(" + ".join(f"int({name}_missing)" for name in flags))
    )

    def build_profile_expr(name: str) -> str:
        unparsable = (
            f"NOT {name}_missing AND {name}_number IS NULL"
            if name in RATINGS
            else "false"
        )
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS n_rows,
            count_if({name} IS NULL) AS n_null,
            count_if({name} IS NOT NULL AND {name}_missing) AS n_token,
            count_if({name}_missing AND n_missing = 1) AS n_only_missing,
            count_if({unparsable}) AS n_unparsable)"""

    totals = flagged_df.selectExpr(
        f"array({', '.join(map(build_profile_expr, SURVEY_COLUMNS))}) AS profiles"
    )
    return totals.select(inline("profiles"))


def ratings_by_label(responses: DataFrame, codebook: Codebook) -> DataFrame:
    """Compute counts, mean and exact median of the parsed ratings per label and question."""
    group = ["label", "question"]
    ratings = labelled(responses, codebook.missing_tokens).select(
        "label",
        explode_by_question(build_answer_columns(codebook, ratings=RATINGS), "rating"),
    )
    stats_df = ratings.groupBy(*group).agg(
        count_if(~col("rating").between(1, 5)).alias("n_out_of_range"),
        avg("rating").alias("mean_rating"),
    )
    return stats_df.join(exact_medians(ratings, group, "rating"), group).selectExpr(
        *group,
        "n_values AS n_rated",
        "n_rows - n_values AS n_unrated",
        "n_out_of_range",
        "mean_rating",
        "median AS median_rating",
    )


def tasks_by_label(responses: DataFrame, codebook: Codebook) -> DataFrame:
    """Count how often each option is selected as a strength, a weakness or both, per label."""
    parsed_df = labelled(responses, codebook.missing_tokens).withColumns(
        build_answer_columns(codebook, multiselects=MULTISELECTS)
    )
    option = explode(string_array(sorted(set(codebook.options))))
    is_best, is_subopt = (
        array_contains(name, col("option_text")) for name in MULTISELECTS
    )
    return (
        parsed_df.withColumn("option_text", option)
        .groupBy("label", "option_text")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_best).alias("n_best"),
            count_if(is_subopt).alias("n_subopt"),
            count_if(is_best & is_subopt).alias("n_both"),
        )
        .selectExpr(
            "*", "n_best / n_rows AS best_share", "n_subopt / n_rows AS subopt_share"
        )
    )


def daily_completeness(
    submissions: DataFrame, missing_tokens: Sequence[str]
) -> DataFrame:
    """Count forms that are complete, empty or missing a rating per UTC day. Supports streaming."""
    missing = missing_flags(submissions.select(*ANSWERS), missing_tokens).values()
    unrated = [rating(name, missing_tokens).isNull() for name in RATINGS]
    return (
        submissions.filter(col("submitted_at").isNotNull())
        .groupBy(utc_day("submitted_at").alias("submitted_on"))
        .agg(
            count("*").alias("n_rows"),
            count_if(~greatest(*missing)).alias("n_complete"),
            count_if(least(*missing)).alias("n_empty"),
            count_if(greatest(*unrated)).alias("n_imputed"),
        )
    )
