"""Expressions for parsing answers: missing values, ratings, multi-selects and free text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_extract

from formlearn.functions.literals import sql_in, sql_name, sql_string, string_array

# Every match is one whole word. Group 1 captures it only if it is three or more letters a-z.
_WORD_PATTERN = r"([a-z]{3,}+)(?![\p{L}\p{N}_])|[\p{L}\p{N}_]++"


def _answer_sql(column: str, missing_tokens: Sequence[str]) -> str:
    name = sql_name(column)
    return f"CASE WHEN NOT {sql_in(name, missing_tokens)} THEN {name} END"


def answer(column: str, missing_tokens: Sequence[str]) -> Column:
    """Return the string in `column`, or null if it exactly matches a missing-value token."""
    return expr(_answer_sql(column, missing_tokens))


def _missing_sql(column: str, missing_tokens: Sequence[str]) -> str:
    name = sql_name(column)
    return f"({name} IS NULL OR {sql_in(name, missing_tokens)})"


def is_missing(column: str, missing_tokens: Sequence[str]) -> Column:
    """Check whether `column` is null or a missing-value token. The result is never null."""
    return expr(_missing_sql(column, missing_tokens))


def all_present(tokens_by_column: Mapping[str, Sequence[str]]) -> Column:
    """Check that none of the given columns has a missing value."""
    return expr(
        " AND ".join(
            f"NOT {_missing_sql(*entry)}" for entry in tokens_by_column.items()
        )
    )


def rating(column: str, missing_tokens: Sequence[str]) -> Column:
    """Extract the leading integer from an answer such as '3 - Sometimes'.

    Return null if the answer is missing, doesn't start with an ASCII digit or overflows an int.
    """
    return regexp_extract(answer(column, missing_tokens), "^[0-9]+", 0).try_cast("int")


def scale_rating(value: Column, min_rating: int = 1, max_rating: int = 5) -> Column:
    """Min-max scale a rating to [0, 1] using fixed bounds. Outliers aren't clipped."""
    return (value - min_rating) / (max_rating - min_rating)


def selected_options(
    column: str, missing_tokens: Sequence[str], options: Sequence[str]
) -> Column:
    """Return the options found in a multi-select answer, in the order of `options`.

    Options are matched as literal substrings because some contain the delimiter.
    """
    text = answer(column, missing_tokens)
    return F.filter(string_array(options), lambda option: text.contains(option))


def terms(
    column: str, missing_tokens: Sequence[str], stop_words: Sequence[str] = ()
) -> Column:
    """Tokenize a free-text answer into lowercase terms, in order, and remove stop words.

    Only words of three or more letters a-z are kept. Words containing a digit, an underscore or
    an accented letter are dropped rather than split. A missing answer yields an empty array.
    """
    text = f"lower(coalesce({_answer_sql(column, missing_tokens)}, ''))"
    words = f"regexp_extract_all({text}, {sql_string(_WORD_PATTERN)}, 1)"
    return expr(f"filter({words}, word -> NOT {sql_in('word', ['', *stop_words])})")
