"""Reports on logged hyperparameter searches.

`runs` has one row per trial (see the `model_runs` table), and `run_scores` has the metrics for each
`run_id` and `split`. Ties always go to the earlier trial, so rank 1 is also the selected model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    first,
    get,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from formlearn.functions.literals import int_array
from formlearn.operators.cleaning import labelled
from formlearn.operators.forest.settings import FOREST_PARAMETERS, ForestGrid
from formlearn.operators.metrics import METRICS, round_score
from formlearn.operators.ranking import first_per_group, top_per_group, with_row_number
from formlearn.runtime import materialize
from formlearn.schema import SPLITS

PARAMETERS = {"knn": ("k",), "forest": FOREST_PARAMETERS}
TRIAL_COLUMNS = ("trial_no", "model_kind", "k", *FOREST_PARAMETERS)


def deduplicate_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the distinct predictions from a batch or streaming log."""
    return prediction_log.select("run_id", "row_id", "split", "prediction").distinct()


def graded(
    prediction_log: DataFrame, responses: DataFrame, missing_tokens: Sequence[str]
) -> DataFrame:
    """Join deduplicated predictions with their ground-truth `label`.

    Predictions for unknown or unlabelled responses cannot be evaluated and are dropped.
    """
    labels = labelled(responses, missing_tokens).select("row_id", "label")
    return deduplicate_predictions(prediction_log).join(labels, "row_id")


def _ranking_order(score: Column | str) -> list[Column]:
    return [-round_score(score), col("trial_no"), col("run_id")]


def _selection_score(accuracy_col: str, f1_col: str) -> Column:
    """Return the model selection metric: accuracy for k-NN and F1 for all other models."""
    return when(col("model_kind") == "knn", col(accuracy_col)).otherwise(col(f1_col))


def _join_validation_scores(runs: DataFrame, run_scores: DataFrame) -> DataFrame:
    return runs.join(run_scores.filter("split = 'val'"), "run_id")


def _pivot_scores_by_split(run_scores: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Pivot to one row per run with `<split>_accuracy`, `<split>_f1` and train-minus-val gaps."""
    pivoted = (
        run_scores.filter(col("split").isin(*splits))
        .groupBy("run_id")
        .agg(
            *[
                F.max(when(col("split") == split, col(metric))).alias(
                    f"{split}_{suffix}"
                )
                for metric, suffix in (("accuracy", "accuracy"), ("f1_score", "f1"))
                for split in splits
            ]
        )
    )
    gaps = {
        f"{m}_gap": round_score(expr(f"train_{m} - val_{m}"))
        for m in ("accuracy", "f1")
    }
    return pivoted.withColumns(gaps)


def overfit_gaps(run_scores: DataFrame) -> DataFrame:
    """Return the train-minus-validation score gaps for runs scored on both splits."""
    pivoted = _pivot_scores_by_split(run_scores, ["train", "val"]).filter(
        "accuracy_gap IS NOT NULL"
    )
    return pivoted.select(
        "run_id",
        "train_accuracy",
        "val_accuracy",
        "accuracy_gap",
        "train_f1",
        "val_f1",
        "f1_gap",
    )


def best_trials(runs: DataFrame, run_scores: DataFrame) -> DataFrame:
    """Return each search's best trial and the validation `score` used to select it."""
    score = _selection_score("accuracy", "f1_score")
    scored = _join_validation_scores(runs, run_scores).withColumn("score", score)
    best_runs = first_per_group(scored, ["search_id"], _ranking_order("score"))
    return best_runs.select("search_id", "run_id", *TRIAL_COLUMNS, "score")


def top_trials(runs: DataFrame, run_scores: DataFrame, n: int = 10) -> DataFrame:
    """Return each search's top `n` trials by validation F1, with their gap to the best F1."""
    sort_keys = _ranking_order("f1_score")
    top = top_per_group(
        _join_validation_scores(runs, run_scores),
        ["search_id"],
        sort_keys,
        n,
        "trial_rank",
    )
    best_f1 = first("f1_score").over(
        Window.partitionBy("search_id").orderBy("trial_rank")
    )
    gap_to_best = round_score(best_f1 - col("f1_score")).alias("behind_best")
    return top.select(
        "search_id", "trial_rank", "run_id", "trial_no", "f1_score", gap_to_best
    )


def leaderboard(runs: DataFrame, run_scores: DataFrame) -> DataFrame:
    """Return all validated trials with their metrics and their `trial_rank` within the search."""
    trials = materialize(_join_validation_scores(runs, run_scores))
    ranked = with_row_number(
        trials, _ranking_order("f1_score"), "trial_rank", group=["search_id"]
    )
    rank = col("trial_rank").cast("int")
    return ranked.select("run_id", "search_id", rank, *TRIAL_COLUMNS, *METRICS)


def search_summaries(runs: DataFrame, run_scores: DataFrame) -> DataFrame:
    """Return one row per search with run and trial counts, the best run and its scores by split."""
    pivoted = _pivot_scores_by_split(run_scores, SPLITS)
    score = _selection_score("val_accuracy", "val_f1")
    sort_key = when(score.isNotNull(), struct(*_ranking_order(score)))
    run_result = struct(col("run_id").alias("best_run_id"), *pivoted.columns[1:])
    return (
        runs.join(pivoted, "run_id", "left")
        .groupBy("search_id")
        .agg(
            count("*").alias("n_runs"),
            count_distinct("trial_no").alias("n_trials"),
            count(score).alias("n_scored"),
            min_by(run_result, sort_key).alias("winner"),
        )
        .select("search_id", "n_runs", "n_trials", "n_scored", "winner.*")
    )


def parameter_effects(runs: DataFrame, run_scores: DataFrame) -> DataFrame:
    """Return the mean F1 and mean gap to the search's best F1 for each hyperparameter value."""
    trials = materialize(_join_validation_scores(runs, run_scores))
    param_structs = [
        struct(
            when(col("model_kind") == kind, name).alias("parameter_name"),
            coalesce(col(name).cast("string"), lit("none")).alias("parameter_value"),
        )
        for kind, names in PARAMETERS.items()
        for name in names
    ]
    # Pre-aggregate per search so that a large search does not become a hot key in the join.
    per_search = (
        trials.select("search_id", "f1_score", inline(array(*param_structs)))
        .filter("parameter_name IS NOT NULL")
        .groupBy("search_id", "parameter_name", "parameter_value")
        .agg(count("*").alias("n_runs"), F.sum("f1_score").alias("f1_sum"))
    )
    best_scores = trials.groupBy("search_id").agg(F.max("f1_score").alias("best"))
    total_shortfall = F.sum(col("n_runs") * col("best") - col("f1_sum"))
    return (
        per_search.join(best_scores, "search_id")
        .groupBy("parameter_name", "parameter_value")
        .agg(
            F.sum("n_runs").alias("n_runs"),
            (F.sum("f1_sum") / F.sum("n_runs")).alias("mean_f1"),
            round_score(total_shortfall / F.sum("n_runs")).alias("mean_shortfall"),
        )
    )


def pending_trials(
    runs: DataFrame, prediction_log: DataFrame, grid: ForestGrid
) -> DataFrame:
    """Return the points of `grid` with no logged validation predictions, per forest search.

    `grid_no` is a mixed-radix index with one digit per parameter. Runs are encoded as indices and
    missing indices are decoded back to parameters, avoiding a cross join of searches and the grid.
    """
    axes = [(name, values, grid.stride(name)) for name, values in grid.axes().items()]

    def encode_param(name: str, values: Sequence[int | None]) -> Column:
        matches = [
            when(col(name).eqNullSafe(v), index) for index, v in enumerate(values)
        ]
        return coalesce(*matches)

    def decode_param(values: Sequence[int | None], stride: int) -> Column:
        return get(
            int_array(values), expr(f"int((grid_no - 1) div {stride} % {len(values)})")
        )

    grid_no = sum(
        (encode_param(name, values) * stride for name, values, stride in axes), lit(1)
    )
    val_counts = prediction_log.filter("split = 'val'").groupBy("run_id").count()
    finished = (
        runs.filter("model_kind = 'forest'")
        .join(val_counts, "run_id", "left")
        .groupBy("search_id")
        .agg(collect_set(when(col("count") > 0, grid_no)).alias("finished"))
    )
    remaining = array_except(sequence(lit(1), lit(grid.size)), "finished")
    return finished.select(
        "search_id", explode(remaining).alias("grid_no")
    ).withColumns({name: decode_param(values, stride) for name, values, stride in axes})
