"""Approximate counts for sizing splits and vocabularies. Only fixed-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    posexplode_outer,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from formlearn.functions.literals import sql_in, sql_name
from formlearn.functions.reshape import explode_by_question
from formlearn.operators.vocabulary import MAX_TERMS, top_terms, term_counts, term_lists
from formlearn.runtime import materialize

ALL_LABELS = "(all)"

# 2**15 entries: exact up to that many distinct values, with a standard error of 0.55% beyond.
_THETA_LOG_SIZE = 15

# Together these keep every term with at least 0.1% of all occurrences among the candidates.
_MAX_TRACKED_TERMS = 20_000
_N_CANDIDATES = 2_000


def distinct_counts(parsed: DataFrame, questions: Sequence[str]) -> DataFrame:
    """Estimate the distinct students and the distinct terms per question, by label and overall.

    A theta sketch depends only on the set of values, so duplicate forms do not affect estimates.
    Overall counts come from merging the per-label sketches, which avoids a second pass.
    """
    value_columns = {"student_id": array(col("student_id").cast("string"))}
    value_columns.update({name: col(name) for name in questions})
    exploded = parsed.select(
        "label", explode_by_question(value_columns, "values")
    ).select("label", col("question").alias("column_name"), posexplode_outer("values"))
    per_label = exploded.groupBy("label", "column_name").agg(
        expr("count_if(coalesce(pos, 0) = 0) AS n_rows"),
        theta_sketch_agg("col", _THETA_LOG_SIZE).alias("sketch"),
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", _THETA_LOG_SIZE))
    return (
        per_label.groupingSets(
            [["label", "column_name"], ["column_name"]], "label", "column_name"
        )
        .agg(F.sum("n_rows").alias("n_rows"), estimate.alias("estimate"))
        .fillna(ALL_LABELS, ["label"])
    )


def frequent_terms(
    parsed: DataFrame, questions: Sequence[str], n: int = MAX_TERMS
) -> DataFrame:
    """Approximate `vocabulary.top_terms` without counting or shuffling the long tail.

    A frequent-items sketch selects candidates, and a second pass counts only those. Questions
    with fewer than `n` eligible candidates fall back to an exact count of all their terms.
    """
    parsed = materialize(parsed.select(*map(sql_name, questions)))
    occurrences = term_lists(parsed, questions).select(
        "question", explode("terms").alias("term")
    )
    heavy_hitters = expr(
        f"approx_top_k(term, {_N_CANDIDATES}, {_MAX_TRACKED_TERMS}).item"
    )
    candidates = dict(occurrences.groupBy("question").agg(heavy_hitters).collect())
    filtered = parsed.withColumns(
        {
            name: expr(f"filter({sql_name(name)}, term -> {sql_in('term', terms)})")
            for name, terms in candidates.items()
        }
    )
    approx_top = materialize(top_terms(term_counts(filtered, questions), n))
    complete_questions = [
        row.question for row in approx_top.filter(col("term_rank") == n).collect()
    ]
    fallback_questions = [name for name in candidates if name not in complete_questions]
    if not fallback_questions:
        return approx_top
    exact_top = top_terms(term_counts(parsed, fallback_questions), n)
    return approx_top.filter(col("question").isin(complete_questions)).unionByName(
        exact_top
    )
