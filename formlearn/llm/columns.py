"""Helpers for adding result columns to any DataFrame without column name collisions."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    translate,
)

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def text_or_empty(column: str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"{NON_SPACE}+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def stash_columns(rows: DataFrame, **inputs: Column) -> DataFrame:
    """Add the named `inputs`, renaming the columns of `rows` by position to avoid collisions."""
    temp_names = (f"_{index}" for index in range(len(rows.columns)))
    return rows.select("*", *inputs.values()).toDF(*temp_names, *inputs)


def stashed_column_name(rows: DataFrame, column: str) -> str:
    """Return the temporary name that `stash_columns` assigns to a column of `rows`."""
    return f"_{[name.lower() for name in rows.columns].index(column.lower())}"


def restore_columns(
    stashed_df: DataFrame, rows: DataFrame, result_cols: Sequence[str] = ()
) -> DataFrame:
    """Restore the stashed columns of `rows` and append `result_cols`, replacing same-named ones."""
    original_cols = [
        col(f"_{index}").alias(name)
        for index, name in enumerate(rows.columns)
        if name.lower() not in result_cols
    ]
    return stashed_df.select(*original_cols, *result_cols)


def with_non_inlined_columns(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns that the optimizer can't inline into downstream lambdas and filters.

    An expression inlined into a lambda is re-evaluated for each array element. To avoid this, the
    values are computed in a projection, which supports codegen, and passed through a generator.
    """
    return rows.withColumns(exprs).select(*rows.columns, inline(array(struct(*exprs))))
