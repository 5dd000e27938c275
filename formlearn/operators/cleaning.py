"""Validate, cast, filter and parse raw survey responses."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from formlearn.codebook import Codebook
from formlearn.functions.answers import (
    answer,
    is_missing,
    all_present,
    rating,
    selected_options,
    terms,
)
from formlearn.schema import SURVEY_COLUMNS


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing any of `columns` that are missing from `df`."""
    missing_cols = sorted(set(columns) - set(df.columns))
    if missing_cols:
        raise ValueError(
            f"The input lacks required columns: {', '.join(missing_cols)}."
        )


def with_optional_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any missing `columns` as null string columns."""
    missing_cols = [name for name in columns if name not in df.columns]
    return df.withColumns({name: lit(None).cast("string") for name in missing_cols})


def cast_survey_columns(
    input_cols: Collection[str], missing_tokens: Sequence[str], text_ids: bool = False
) -> list[Column]:
    """Build expressions that cast the survey columns in `input_cols` from CSV strings."""
    typed = {
        name: answer(name, missing_tokens)
        for name in SURVEY_COLUMNS
        if name in input_cols
    }
    if "student_id" in typed and not text_ids:
        typed["student_id"] = typed["student_id"].try_cast("bigint")
    return [column.alias(name) for name, column in typed.items()]


def _missing_tokens_by_column(
    df: DataFrame, missing_tokens: Sequence[str]
) -> dict[str, Sequence[str]]:
    """Map each column to its missing-value tokens, which apply only to string columns."""
    return {
        name: missing_tokens if dtype == "string" else () for name, dtype in df.dtypes
    }


def missing_flags(df: DataFrame, missing_tokens: Sequence[str]) -> dict[str, Column]:
    """Return a boolean missing-value indicator for each column."""
    tokens = _missing_tokens_by_column(df, missing_tokens)
    return {name: is_missing(name, tokens[name]) for name in df.columns}


def drop_incomplete(df: DataFrame, missing_tokens: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any column, including columns that no model uses."""
    return df.filter(all_present(_missing_tokens_by_column(df, missing_tokens)))


def labelled(df: DataFrame, missing_tokens: Sequence[str]) -> DataFrame:
    """Keep rows that have a label, regardless of missing values in other columns."""
    return df.filter(~is_missing("label", missing_tokens))


def build_answer_columns(
    codebook: Codebook,
    ratings: Iterable[str] = (),
    multiselects: Iterable[str] = (),
    texts: Iterable[str] = (),
) -> dict[str, Column]:
    """Build expressions that parse each answer into an int, an option array or a term array."""
    tokens = codebook.missing_tokens
    return {
        **{name: rating(name, tokens) for name in ratings},
        **{
            name: selected_options(name, tokens, codebook.options)
            for name in multiselects
        },
        **{name: terms(name, tokens, codebook.stop_words) for name in texts},
    }
