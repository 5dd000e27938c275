"""Feature diagnostics: split sizes, vocabulary checks, distinctive terms and drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    expr,
    lit,
    posexplode_outer,
    try_divide,
    when,
)

from formlearn.functions.literals import sql_in, sql_name
from formlearn.functions.reshape import explode_by_question
from formlearn.operators.encoder import Encoder
from formlearn.operators.features import FeatureSet
from formlearn.operators.metrics import round_score
from formlearn.operators.ranking import top_per_group
from formlearn.operators.vocabulary import term_counts, vocabulary


def split_summary(responses: DataFrame, features: FeatureSet) -> DataFrame:
    """Report raw student and row counts, then cleaned rows, class balance and width, per split."""
    raw_stats = responses.groupBy("split").agg(
        count_distinct("student_id").alias("n_students"), count("*").alias("n_raw_rows")
    )
    label_counts = features.parsed.groupBy("split", "label").count()
    cleaned_stats = label_counts.groupBy("split").agg(
        F.sum("count").alias("n_rows"),
        (F.max("count") / F.sum("count")).alias("majority_share"),
    )
    summary = raw_stats.join(cleaned_stats, "split", "left").fillna(0, ["n_rows"])
    return summary.withColumn("n_features", lit(features.encoder.width))


def vocabulary_alignment(parsed: DataFrame, questions: Sequence[str]) -> DataFrame:
    """Fit a separate vocabulary per split and compare its term indexes with the training split's.

    Rows where `aligned` is false mark feature indexes whose meaning would differ between splits.
    """
    vocab = vocabulary(term_counts(parsed, questions, ["split"]), by=["split"])

    def lookup_train_value(value_col: str, key_col: str):
        train_value = when(col("split") == "train", col(value_col))
        return F.max(train_value).over(Window.partitionBy("question", key_col))

    return vocab.select(
        "split",
        "question",
        "term_index",
        "term",
        lookup_train_value("term", key_col="term_index").alias("train_term"),
        lookup_train_value("term_index", key_col="term").alias("train_index"),
    ).withColumn("aligned", col("term").eqNullSafe(col("train_term")))


def vocabulary_coverage(features: FeatureSet) -> DataFrame:
    """Compute vocabulary coverage and out-of-vocabulary counts per split and text question."""
    encoder = features.encoder

    def build_stats(question: str):
        name = sql_name(question)
        in_vocab = sql_in("term", encoder.items(question))
        oov_terms = f"filter({name}, term -> NOT {in_vocab})"
        return expr(f"struct(size({name}) AS size, {oov_terms} AS unknown)")

    group_cols = ["split", "question"]
    answers = features.parsed.select(
        "split",
        explode_by_question(
            {name: build_stats(name) for name in encoder.recipe.texts}, "answer"
        ),
    ).selectExpr(
        *group_cols, "answer.*", "answer.size - size(answer.unknown) AS n_known"
    )
    totals = answers.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        F.sum("size").alias("n_terms"),
        F.sum("n_known").alias("n_known"),
        try_divide(F.sum("n_known"), F.sum("size")).alias("coverage"),
        count_if(col("n_known") == 0).alias("n_zero_rows"),
    )
    oov_counts = (
        answers.select(*group_cols, explode_outer("unknown").alias("term"))
        .groupBy(*group_cols)
        .agg(count_distinct("term").alias("n_unknown_terms"))
    )
    return totals.join(oov_counts, group_cols)


def _feature_sums(vectors: DataFrame, group_col: str) -> DataFrame:
    """Compute the row count (`n_rows`) and feature sum (`total`) per group and `feature_index`."""
    exploded = vectors.select(
        group_col, posexplode_outer("features").alias("feature_index", "value")
    )
    sums = exploded.groupBy(group_col, "feature_index").agg(
        count("*").alias("n_rows"), F.sum("value").alias("total")
    )
    return sums.filter(col("feature_index").isNotNull())


def distinctive_terms(vectors: DataFrame, encoder: Encoder, n: int = 10) -> DataFrame:
    """Return the top `n` terms per label and question, by mean weight minus other labels' mean."""
    feature_window = Window.partitionBy("feature_index")

    def sum_others(column: str):
        return F.sum(column).over(feature_window) - col(column)

    mean = col("total") / col("n_rows")
    others_mean = coalesce(
        try_divide(sum_others("total"), sum_others("n_rows")), lit(0.0)
    )
    lifts = _feature_sums(vectors, "label").withColumns(
        {
            "mean_weight": mean,
            "lift": round_score(mean - others_mean),
            **encoder.term_columns(),
        }
    )
    ranked = top_per_group(
        lifts, ["label", "question"], [desc("lift"), "term"], n, "term_rank"
    )
    return ranked.select(
        "label", "question", "term_rank", "term", "mean_weight", "lift"
    )


def feature_drift(
    features: FeatureSet, scored: DataFrame, period_col: str
) -> DataFrame:
    """Compare each feature's per-period mean in the encoded `scored` rows to its training mean."""
    mean = col("total") / col("n_rows")
    train_means = _feature_sums(features.part("train"), "split").select(
        "feature_index", mean.alias("train_mean")
    )
    # The broadcast side has one row per feature.
    joined = _feature_sums(scored, period_col).join(
        broadcast(train_means), "feature_index", "left"
    )
    return joined.select(
        period_col,
        features.encoder.name_of("feature_index").alias("feature"),
        "n_rows",
        "train_mean",
        mean.alias("scoring_mean"),
        round_score(mean - col("train_mean")).alias("mean_shift"),
    )
