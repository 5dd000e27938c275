"""Classify URLs as rejected or accepted using two character-level language models.

Each model is a variable-order Markov chain with Witten-Bell smoothing: a context is interpolated
with the next shorter one, with a weight that depends on its counts. The counts cover every labelled
URL and stay in a Spark DataFrame. Only built-in DataFrame operations are used.

Hosts are hashed into folds, and each URL is scored with out-of-fold counts. This prevents a host's
own labels from leaking into its score, so labelled and unlabelled URLs score alike. N-grams and
contexts are prefixed with the digit of the fold they are used to score.
"""

import math
from dataclasses import dataclass, replace
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    exp,
    explode,
    expr,
    length,
    lit,
    log,
    map_from_entries,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    translate,
    try_element_at,
    unhex,
    var_pop,
    when,
)

from formlearn.llm.columns import (
    ascii_lower,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from formlearn.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from formlearn.runtime import materialize

FALSE_BLOCK_RATE = 0.05

_START, _END = "\x02", "\x03"
# Visible ASCII minus uppercase and digits 1-9, plus a space (any other character) and the end marker.
_N_SYMBOLS = 94 - 26 - 9 + 2
_CLASS_NAMES = ("rejected", "accepted")


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier. `contexts` holds per-class next-symbol counts for each observed context.

    A URL should be blocked if its `log_ratio` is above `cutoff`.
    """

    contexts: DataFrame
    order: int
    n_folds: int
    max_broadcast_rows: int = MAX_BROADCAST_ROWS
    slope: float = 0.0
    midpoint: float = 0.0
    cutoff: float = math.inf

    def score(self, df: DataFrame, url_col: str = "url") -> DataFrame:
        """Add `log_ratio` and `p_reject`, which exceeds 0.5 if the rejected class is more likely.

        `log_ratio` is the per-character log-likelihood under the rejected model minus that under
        the accepted model. Null URLs are treated as empty, and long URLs are not truncated.
        Duplicate rows are preserved, empty input gives empty output, and existing columns with the
        same names are overwritten.
        """
        urls = stash_columns(df, spelling=_normalize_url(url_col)).withColumn(
            "digest", _url_digest()
        )
        ratios = materialize(self._log_ratios(urls.select("spelling").distinct()))
        urls = urls.drop("spelling").withColumn("spread", spark_partition_id())
        scored = lookup_join(
            urls, ratios, ["digest"], "spread", "inner", self.max_broadcast_rows
        )
        p_reject = 1 / (1 + exp(self.slope * (self.midpoint - col("log_ratio"))))
        return restore_columns(
            scored.withColumn("p_reject", p_reject), df, ["log_ratio", "p_reject"]
        )

    def _log_ratios(self, urls: DataFrame) -> DataFrame:
        """Return `digest` and `log_ratio` for distinct normalized URLs, scoring each n-gram once."""
        occurrences = urls.withColumn("digest", _url_digest())
        occurrences = _explode_ngrams(occurrences, "digest", self.order, self.n_folds)
        ngrams = materialize(self._ngram_ratios(occurrences.select("ngram").distinct()))
        scored = lookup_join(
            occurrences, ngrams, ["ngram"], "digest", "inner", self.max_broadcast_rows
        )
        # Sum in fixed point so the result does not depend on aggregation order.
        mean = F.sum(F.round(col("log_ratio") * 1e9).cast("long")) / F.count("*") / 1e9
        return scored.groupBy("digest").agg(mean.alias("log_ratio"))

    def _ngram_ratios(self, ngrams: DataFrame) -> DataFrame:
        # A context row can hold counts for every symbol, so use a lower broadcast limit.
        broadcast_limit = self.max_broadcast_rows // 10
        levels = _explode_contexts(ngrams, self.order)
        levels = lookup_join(
            levels, self.contexts, ["context"], "ngram", "left", broadcast_limit
        )
        counts = try_element_at("counts", "symbol")
        class_stats = [
            struct(
                coalesce(counts[class_name], lit(0)).alias("seen"), f"{class_name}.*"
            ).alias(class_name)
            for class_name in _CLASS_NAMES
        ]
        sorted_levels = sort_array(
            collect_list(struct(length("context"), *class_stats))
        )
        rejected, accepted = (
            _log_probability("ladder", class_name) for class_name in _CLASS_NAMES
        )
        ngram_stats = levels.groupBy("ngram").agg(sorted_levels.alias("ladder"))
        return ngram_stats.select("ngram", (rejected - accepted).alias("log_ratio"))


def fit_url_model(
    labelled: DataFrame,
    url_col: str = "url",
    label_col: str = "is_rejected",
    order: int = 4,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    false_block_rate: float = FALSE_BLOCK_RATE,
    n_folds: int = 5,
) -> UrlModel:
    """Fit a model with contexts of up to `order` characters on all URLs with a non-null label.

    URLs are normalized (scheme stripped, lowercased, digits mapped to 0) and deduplicated. The model
    is calibrated on their log ratios, assuming two normal distributions with equal priors. The
    cutoff is the midpoint of the class means, raised if needed to block at most `false_block_rate`
    of the accepted distribution. If the means are less than half a standard deviation apart,
    blocking would be close to random, so no cutoff is set. If rejected URLs do not score higher on
    average, `p_reject` is always 0.5. A single fold holds nothing out, which makes the calibration
    overconfident.
    """
    if not 1 <= n_folds <= 10:
        raise ValueError("n_folds must be from 1 to 10.")
    examples = materialize(
        labelled.select(
            _normalize_url(url_col).alias("spelling"),
            col(label_col).alias("is_rejected"),
        )
        .dropna()
        .distinct()
    )
    model = UrlModel(
        _count_contexts(examples, order, n_folds), order, n_folds, max_broadcast_rows
    )
    by_label = model.score(examples, "spelling").groupBy("is_rejected")
    match sorted(by_label.agg(avg("log_ratio"), var_pop("log_ratio")).collect()):
        case [(_, accepted_mean, accepted_var), (_, rejected_mean, rejected_var)] if (
            rejected_mean > accepted_mean
        ):
            variance = max((accepted_var + rejected_var) / 2, 1e-3)
            midpoint = (accepted_mean + rejected_mean) / 2
            model = replace(
                model,
                slope=(rejected_mean - accepted_mean) / variance,
                midpoint=midpoint,
            )
            min_cutoff = accepted_mean + NormalDist().inv_cdf(
                1 - false_block_rate
            ) * math.sqrt(accepted_var)
            if rejected_mean - accepted_mean >= math.sqrt(variance) / 2:
                return replace(model, cutoff=max(midpoint, min_cutoff))
    return model


def _normalize_url(url_col: str) -> Column:
    """Normalize a URL to the models' alphabet. This is idempotent."""
    without_scheme = regexp_replace(
        ascii_lower(text_or_empty(url_col)), r"\A(?:[^:/?#]*+://)++", ""
    )
    return regexp_replace(
        translate(without_scheme, "123456789", "0" * 9), r"[^\x21-\x7E]", " "
    )


def _url_digest() -> Column:
    """Hash the normalized URL to a join key, as it may be too long to repeat on every n-gram row."""
    return unhex(md5("spelling"))


def assign_fold(url_col: str, n_folds: int) -> Column:
    """Assign a normalized URL to a fold by hashing its host."""
    return crc32(regexp_extract(url_col, "^[^/?#]*", 0)) % n_folds


def _explode_ngrams(
    urls: DataFrame, keep_col: str, order: int, n_folds: int
) -> DataFrame:
    """Explode `spelling` into one `ngram` ending at each character and one at the end marker."""
    padded = concat(lit(_START * order), "spelling", lit(_END))
    ngram = explode(regexp_extract_all(padded, lit(f"(?=(.{{{order + 1}}})).")))
    with_folds = urls.withColumn(
        "fold", assign_fold("spelling", n_folds).cast("string")
    )
    return with_folds.select(keep_col, "fold", ngram).select(
        keep_col, concat("fold", "col").alias("ngram")
    )


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per suffix of the context preceding its last `symbol`."""
    fold = substring("ngram", 1, 1)
    suffixes = [
        concat(fold, substring("ngram", -1 - size, size)) for size in range(order + 1)
    ]
    return ngrams.select(
        "*",
        substring("ngram", -1, 1).alias("symbol"),
        explode(array(*suffixes)).alias("context"),
    )


def _count_contexts(examples: DataFrame, order: int, n_folds: int) -> DataFrame:
    """Return, per `context`, a map of `counts` by symbol and each class's `total` and `n_kinds`."""
    is_rejected = col("is_rejected")
    target_fold = f"(int(left(ngram, 1)) + further) % {n_folds}"
    ngrams = (
        _explode_ngrams(examples, "is_rejected", order, n_folds)
        .groupBy("ngram")
        .agg(
            count_if(is_rejected).alias("rejected"),
            count_if(~is_rejected).alias("accepted"),
        )
        .withColumn("further", expr(f"explode(sequence(1, {max(1, n_folds - 1)}))"))
        .withColumn("ngram", expr(f"concat({target_fold}, substring(ngram, 2))"))
    )
    sums = [F.sum(class_name).alias(class_name) for class_name in _CLASS_NAMES]
    symbol_counts = (
        _explode_contexts(ngrams, order).groupBy("context", "symbol").agg(*sums)
    )
    totals = [
        struct(
            F.sum(class_name).alias("total"),
            count_if(col(class_name) > 0).alias("n_kinds"),
        )
        for class_name in _CLASS_NAMES
    ]
    # The alphabet bounds the size of this map.
    counts = map_from_entries(collect_list(struct("symbol", struct(*_CLASS_NAMES))))
    contexts = symbol_counts.groupBy("context").agg(counts, *totals)
    return materialize(contexts.toDF("context", "counts", *_CLASS_NAMES))


def _log_probability(levels_col: str, class_name: str) -> Column:
    """Return the Witten-Bell log probability, interpolating from uniform to the longest context."""

    def interpolate(backoff_prob: Column, level: Column) -> Column:
        count, total, n_distinct = (
            level[class_name][name] for name in ("seen", "total", "n_kinds")
        )
        return when(
            total > 0, (count + n_distinct * backoff_prob) / (total + n_distinct)
        ).otherwise(backoff_prob)

    return log(aggregate(levels_col, lit(1 / _N_SYMBOLS), interpolate))
