"""Exact McNemar tests comparing each search's best trial with its other trials."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from formlearn.operators import metrics
from formlearn.operators.joins import lookup_join
from formlearn.operators.trials import best_trials
from formlearn.runtime import materialize

_EPSILON = 1e-300
# Exact integer arithmetic is fast enough up to this many binomial trials.
_MAX_EXACT_BINOMIAL_TRIALS = 1000


def winner_significance(
    runs: DataFrame, predictions: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Compare each validated trial with its search's best trial on their shared validation rows.

    The test uses only discordant pairs, where exactly one of the two trials is correct. A trial
    is `clearly_worse` if those pairs favour the best trial at significance level `alpha`.
    """
    val_predictions = materialize(predictions.filter("split = 'val'"))
    scores = materialize(metrics.scores(val_predictions, ["run_id", "split"]))
    best_runs = best_trials(runs, scores)
    best_run_ids = materialize(
        best_runs.selectExpr("search_id", "run_id AS best_run_id")
    )
    validated = runs.select("run_id", "search_id").join(scores, "run_id", "left_semi")
    other_runs = materialize(
        lookup_join(validated, best_run_ids, ["search_id"], "run_id").filter(
            "run_id != best_run_id"
        )
    )

    outcomes = val_predictions.selectExpr(
        "run_id", "row_id", "label <=> prediction AS is_right"
    )
    best_outcomes = outcomes.toDF("best_run_id", "row_id", "best_is_right")
    discordant_counts = (
        lookup_join(outcomes, other_runs, ["run_id"], "row_id")
        .join(best_outcomes, ["best_run_id", "row_id"], "left")
        .groupBy("run_id", "search_id", "best_run_id")
        .agg(
            expr("count(best_is_right) AS n_shared"),
            expr("count_if(best_is_right AND NOT is_right) AS n_only_best"),
            expr("count_if(is_right AND NOT best_is_right) AS n_only_other"),
        )
    )

    @arrow_udf("double")
    def sign_test_udf(successes: pa.Array, failures: pa.Array) -> pa.Array:
        return pa.array(
            map(sign_test, successes.to_pylist(), failures.to_pylist()), pa.float64()
        )

    results = discordant_counts.withColumn(
        "p_value", sign_test_udf("n_only_best", "n_only_other")
    )
    is_worse = col("n_only_best") > col("n_only_other")
    return results.withColumn("clearly_worse", (col("p_value") < alpha) & is_worse)


def sign_test(successes: int, failures: int) -> float:
    """Return the two-sided p-value of a binomial test with success probability 0.5."""
    n = successes + failures
    k = min(successes, failures)
    if 2 * k + 1 >= n:
        return 1.0
    if n <= _MAX_EXACT_BINOMIAL_TRIALS:
        p_value = sum(math.comb(n, i) for i in range(k + 1)) / 2 ** (n - 1)
    else:
        # Sum the tail relative to its largest term. Terms beyond ten standard deviations are negligible.
        counts = np.arange(k, max(k - 5 * math.isqrt(n), 0), -1)
        relative_tail = 1 + np.cumprod(counts / (n - counts + 1)).sum()
        log_comb = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        p_value = math.exp(log_comb - (n - 1) * math.log(2)) * float(relative_tail)
    return min(p_value, 1.0) if p_value >= _EPSILON else 0.0
