"""Encoding lists of terms as word counts or TF-IDF weights."""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, sort_array, sqrt

from formlearn.operators.joins import salted_join
from formlearn.operators.vocabulary import full_vocabulary, idf, term_lists
from formlearn.runtime import materialize


def with_term_vector(
    parsed: DataFrame,
    question: str,
    terms: Sequence[str],
    idfs: Sequence[float] | None = None,
) -> DataFrame:
    """Replace the term list in `question` with an `array<double>`, one entry per vocabulary term.

    Entries are counts or, given `idfs`, L2-normalized TF-IDF weights. Out-of-vocabulary terms are
    ignored, so an answer with no vocabulary terms becomes a zero vector. No shuffle is needed.
    """
    if not terms:
        return parsed.withColumn(question, array().cast("array<double>"))
    stages = [CountVectorizerModel.from_vocabulary(list(terms), question, "_counts")]
    if idfs is not None:
        weights = Vectors.dense(idfs)
        stages += [
            ElementwiseProduct(
                scalingVec=weights, inputCol="_counts", outputCol="_tfidf"
            ),
            Normalizer(inputCol="_tfidf", outputCol="_unit"),
        ]
    for stage in stages:
        parsed = stage.transform(parsed)
    output_cols = [stage.getOutputCol() for stage in stages]
    return parsed.withColumn(question, vector_to_array(col(output_cols[-1]))).drop(
        *output_cols
    )


def full_vocabulary_tfidf(parsed: DataFrame, questions: Sequence[str]) -> DataFrame:
    """Compute TF-IDF for all eligible terms as `(row_id, question, term, term_index, weight)`.

    The vocabulary grows with the survey, so it stays a DataFrame and is joined, not broadcast.
    """
    term_freqs = materialize(
        _counts_per_answer(term_lists(parsed, questions, ["row_id"]))
    )
    doc_freqs = term_freqs.groupBy("question", "term").agg(count("*").alias("n_rows"))
    vocab = full_vocabulary(doc_freqs).withColumn(
        "idf", idf(lit(parsed.count()), col("n_rows"))
    )

    tfidf = col("count") * col("idf")
    l2_norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("row_id", "question")))
    return salted_join(
        term_freqs, vocab, ["question", "term"], spread_by="row_id"
    ).select(
        "row_id", "question", "term", "term_index", (tfidf / l2_norm).alias("weight")
    )


def _counts_per_answer(answer_terms: DataFrame) -> DataFrame:
    """Count each term per answer by run-length encoding the sorted terms, avoiding a shuffle."""
    run_starts = "array_compact(transform(terms, (t, i) -> if(t <=> get(terms, i - 1), NULL, i)))"
    runs = """transform(starts, (start, run) -> struct(
        terms[start] AS term, coalesce(get(starts, run + 1), size(terms)) - start AS count))"""
    return (
        answer_terms.withColumn("terms", sort_array("terms"))
        .withColumn("starts", expr(run_starts))
        .selectExpr("row_id", "question", f"inline({runs})")
    )
