"""DuckDB reference SQL for the exact `neighbours` queries.

These statements use brute-force search over every training row, so they suit small tables only.
"""

from collections.abc import Sequence
from itertools import combinations

from formlearn.plans import inputs_sql as sql
from formlearn.plans.ingestion_sql import records

_K_VALUES = [1, 3, 5, 7, 9, 11, 13, 15]


def nearest(queries: str, candidate_filter: str = "t.split = 'train'") -> str:
    """Build the `neighbours` CTE: the 15 nearest rows `t` of `vectors` per row `q` of `queries`."""
    return f"""neighbours AS (
        SELECT row_id, split, label, generate_subscripts(found, 1)::INT AS neighbour_rank,
               unnest(found, recursive := true)
        FROM (SELECT q.row_id, q.split, q.label,
                     min(struct_pack(
                         squared := round(list_distance(q.features, t.features) ** 2, 9),
                         neighbour_id := t.row_id, neighbour_label := t.label), 15) AS found
              FROM {queries} q JOIN vectors t ON {candidate_filter} GROUP BY ALL))"""


def votes(k_values: Sequence[int]) -> str:
    """Build the `predictions` and `accuracies` CTEs by majority vote of the top `k` neighbours."""
    return f"""predictions AS (
        SELECT k, row_id, split, label, neighbour_label AS prediction, count(*)::INT AS votes
        FROM neighbours JOIN (SELECT unnest({list(k_values)}) AS k) ON neighbour_rank <= k
        GROUP BY k, row_id, split, label, prediction
        QUALIFY row_number() OVER (PARTITION BY k, row_id, split
                                   ORDER BY votes DESC, prediction) = 1),
    accuracies AS (
        SELECT k, split, count(*) AS n_rows, count(*) FILTER (prediction = label) AS n_correct,
               n_correct / n_rows AS accuracy
        FROM predictions GROUP BY k, split)"""


TUNING_CTES = f"""{votes(_K_VALUES)},
best AS (SELECT * FROM accuracies WHERE split = 'val' ORDER BY n_correct DESC, k LIMIT 1)"""

_VAL_SUBQUERY = "(FROM vectors WHERE split = 'val')"
_COUNT_VECTOR_CTES = f"WITH {sql.count_feature_ctes()}, {sql.vectors()}"
_THREE_NN_CTES = f"{sql.vectors()}, {nearest('vectors')}, {votes([3])}"

KNN_NEIGHBOURS = f"""{_COUNT_VECTOR_CTES}, {nearest("(FROM vectors WHERE split <> 'train')")}
SELECT row_id, neighbour_rank, neighbour_id, neighbour_label, sqrt(squared) AS distance
FROM neighbours"""

KNN_BASIC_PREDICTIONS = f"""
WITH {sql.SURVEY_CTE}, {sql.holdout_cte("survey", "row_id")}, {sql.BASIC_FEATURE_CTES}, {_THREE_NN_CTES}
SELECT row_id, split, label, prediction, votes FROM predictions"""

BASELINE_KNN_JOB = f"""WITH {records()},
numbered AS (SELECT *, row_number() OVER (ORDER BY file_id, record_no) AS row_id FROM records),
{sql.holdout_cte("numbered", "row_id")}, {sql.BASIC_FEATURE_CTES}, {_THREE_NN_CTES}
SELECT split, n_rows, n_correct, accuracy FROM accuracies"""

KNN_TFIDF_EVALUATION = f"""
WITH {sql.TFIDF_FEATURE_CTES}, {_THREE_NN_CTES}, {sql.scores("predictions", "split")}
SELECT * FROM scores"""

KNN_K_SEARCH = f"""{_COUNT_VECTOR_CTES}, {nearest(_VAL_SUBQUERY)}, {TUNING_CTES}, {sql.scores("predictions", "k")}
SELECT *, k = (SELECT k FROM best) AS is_best FROM scores"""

TUNED_KNN_JOB = f"""{_COUNT_VECTOR_CTES}, {nearest("vectors")}, {TUNING_CTES}
SELECT split, k AS best_k, (SELECT count(*)::INT FROM encoder) AS n_features,
       n_rows, n_correct, accuracy
FROM accuracies WHERE k = (SELECT k FROM best)"""


def _tuned_trial_query(feature_filter: str = "true") -> str:
    return f"""(WITH {sql.vectors(feature_filter)}, {nearest(_VAL_SUBQUERY)}, {TUNING_CTES}
        SELECT (SELECT count(*)::INT FROM encoder WHERE {feature_filter}) AS n_features, k AS best_k,
               n_correct, accuracy FROM best)"""


_GROUP_FILTERS = {
    "ratings": "feature_kind = 'rating'",
    "best_tasks": "question = 'best_tasks'",
    "subopt_tasks": "question = 'subopt_tasks'",
    "text": "feature_kind = 'term'",
}
_OPTION_LIST_FILTERS = {
    "all": "true",
    "basic": """feature_kind <> 'option'
                OR item IN (SELECT option_text FROM task_options WHERE is_basic)""",
}
_GROUP_TRIALS = " UNION ALL ".join(
    f"""SELECT '{"+".join(groups)}' AS feature_groups, '{name}' AS option_list, *
        FROM {_tuned_trial_query(f"({' OR '.join(map(_GROUP_FILTERS.get, groups))}) AND ({option_filter})")}"""
    for size in range(1, 5)
    for groups in combinations(_GROUP_FILTERS, size)
    for name, option_filter in _OPTION_LIST_FILTERS.items()
)

KNN_FEATURE_GROUP_SEARCH = f"""WITH {sql.count_feature_ctes()}
SELECT *,
       (row_number() OVER (ORDER BY n_correct DESC, feature_groups, option_list))::INT AS trial_rank
FROM ({_GROUP_TRIALS})"""

KNN_TEXT_SETTINGS_SEARCH = " UNION ALL ".join(
    f"""(WITH {sql.count_feature_ctes(max_terms=vocab_size, tfidf=tfidf)}
         SELECT {vocab_size} AS max_features, {tfidf} AS use_tfidf, * FROM {_tuned_trial_query()})"""
    for vocab_size in (25, 50, 100, 200)
    for tfidf in (False, True)
)

_FOLDS = " UNION ALL ".join(
    f"""(WITH {sql.count_feature_ctes(f"if(place % 5 = {fold}, 'val', 'train')")},
         {sql.vectors()}, {nearest(_VAL_SUBQUERY)}, {votes(_K_VALUES)}
         SELECT {fold} AS fold, k, n_rows, n_correct, accuracy FROM accuracies)"""
    for fold in range(5)
)

KNN_CROSS_VALIDATION = f"""
SELECT *, avg(accuracy) OVER (PARTITION BY k) AS mean_accuracy FROM ({_FOLDS})"""

_ENCODER_FITS = " UNION ALL ".join(f"""(WITH asked AS MATERIALIZED (
             WITH {sql.count_feature_ctes(fitted_on=fitted_on)}, {sql.vectors()}
             FROM vectors WHERE split = '{split}'),
         {nearest("(FROM asked WHERE len(features) = (SELECT count(*) FROM encoder))")},
         {votes([15])}
         SELECT '{split}' AS split, '{fitted_on}' AS fitted_on,
                max(len(features))::INT AS n_features, count(*) AS n_rows,
                (SELECT n_correct FROM accuracies) AS n_correct,
                (SELECT accuracy FROM accuracies) AS accuracy
         FROM asked)""" for split in ("val", "test") for fitted_on in ("train", split))

KNN_ENCODER_REFIT_COST = f"{_COUNT_VECTOR_CTES} SELECT * FROM ({_ENCODER_FITS})"

KNN_DENSE_VECTORS = f"""
WITH vectors AS (
    SELECT vec_id AS row_id, 'train' AS split, label, embedding::DOUBLE[] AS features
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64
      AND len([value FOR value IN embedding IF isfinite(value)]) = 64),
{nearest("vectors", "t.row_id <> q.row_id")}, {votes([3])}
SELECT row_id AS vec_id, label, prediction, votes, neighbour_id AS nearest_id
FROM predictions JOIN neighbours USING (row_id, label) WHERE neighbour_rank = 1"""
