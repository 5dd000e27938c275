"""Counting terms and building each text question's vocabulary.

The input has one `array<string>` column of terms per question.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    desc,
    expr,
    log,
    posexplode,
    row_number,
    size,
)

from formlearn.functions.reshape import explode_by_question
from formlearn.operators.ranking import top_per_group, with_row_number
from formlearn.runtime import materialize

MAX_TERMS = 50

# A term must occur in at least this many answers, which filters out typos and one-off pasted text.
MIN_DOC_FREQ = 2


def term_lists(
    parsed: DataFrame, questions: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per form and question, with `keep_cols` and the answer's `terms`."""
    return parsed.select(
        *keep_cols,
        explode_by_question({name: col(name) for name in questions}, "terms"),
    )


def term_counts(
    parsed: DataFrame, questions: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute occurrences (`total_count`) and document frequency (`n_rows`) per question and term.

    Each answer's distinct terms are prepended to its full term list. Both metrics are then plain
    counts, which are partially aggregated before the shuffle and need no row ids. Also supports
    streaming input.
    """
    answer_terms = term_lists(parsed, questions, by).withColumn(
        "once", array_distinct("terms")
    )
    exploded = answer_terms.select(
        *by,
        "question",
        size("once").alias("n_once"),
        posexplode(concat("once", "terms")).alias("place", "term"),
    )
    return exploded.groupBy(*by, "question", "term").agg(
        expr("count_if(place >= n_once) AS total_count"),
        expr("count_if(place < n_once) AS n_rows"),
    )


def top_terms(counts: DataFrame, max_terms: int, by: Sequence[str] = ()) -> DataFrame:
    """Return each question's most frequent eligible terms with a one-based `term_rank`."""
    eligible = counts.filter(col("n_rows") >= MIN_DOC_FREQ)
    sort_keys = [desc("total_count"), "term"]
    return top_per_group(eligible, [*by, "question"], sort_keys, max_terms, "term_rank")


def vocabulary(
    counts: DataFrame, max_terms: int = MAX_TERMS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top terms from `term_counts` with a zero-based, alphabetical `term_index`."""
    term_window = Window.partitionBy(*by, "question").orderBy("term")
    selected_terms = top_terms(counts, max_terms, by).drop("term_rank")
    return selected_terms.withColumn("term_index", row_number().over(term_window) - 1)


def full_vocabulary(counts: DataFrame) -> DataFrame:
    """Build a `vocabulary` with no size limit. It grows with the data, so indexing is distributed."""
    eligible = materialize(counts.filter(col("n_rows") >= MIN_DOC_FREQ))
    numbered = with_row_number(eligible, ["term"], "term_index", group=["question"])
    return numbered.withColumn("term_index", col("term_index") - 1)


def idf(n_docs: Column, doc_freq: Column) -> Column:
    """Compute smoothed inverse document frequency. It is at least 1, so no term gets zero weight."""
    return log((1 + n_docs) / (1 + doc_freq)) + 1
