"""DuckDB reference SQL for the `runs` queries."""

from formlearn.plans.inputs_sql import SURVEY_CTE, scores

_FOREST_PARAMETERS = "n_estimators, max_depth, min_samples_split, min_samples_leaf"
_TRIAL_COLUMNS = f"trial_no, model_kind, k, {_FOREST_PARAMETERS}"

_RUN_SCORE_CTES = f"""WITH {SURVEY_CTE},
graded AS (
    SELECT * FROM (SELECT DISTINCT * FROM run_predictions) JOIN survey USING (row_id)
    WHERE label IS NOT NULL),
{scores("graded", "run_id, split")},
trials AS (
    SELECT *, if(model_kind = 'knn', accuracy, f1_score) AS score,
           (row_number() OVER (PARTITION BY search_id
                               ORDER BY round(f1_score, 9) DESC, trial_no, run_id)
                               )::INT AS trial_rank
    FROM model_runs JOIN scores USING (run_id) WHERE split = 'val'),
winners AS (
    SELECT * FROM trials QUALIFY row_number() OVER (
        PARTITION BY search_id ORDER BY round(score, 9) DESC, trial_no, run_id) = 1)"""

RUN_METRICS = f"{_RUN_SCORE_CTES} SELECT * FROM scores"

CLASS_REPORT = f"{_RUN_SCORE_CTES} SELECT * FROM classes"

CONFUSION_MATRIX = f"""{_RUN_SCORE_CTES}
SELECT run_id, split, label, prediction, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, split, label) AS label_share
FROM graded GROUP BY run_id, split, label, prediction"""

RESPONSE_ERROR_RATES = f"""{_RUN_SCORE_CTES},
held_out AS (FROM graded WHERE split IN ('val', 'test')),
mistakes AS (
    SELECT row_id, prediction AS mistaken_for FROM held_out WHERE prediction <> label
    GROUP BY row_id, prediction
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY count(*) DESC, prediction) = 1)
SELECT row_id, label, count(*) AS n_runs,
       count(*) FILTER (prediction IS DISTINCT FROM label) AS n_wrong,
       n_wrong / n_runs AS error_rate, mistaken_for
FROM held_out LEFT JOIN mistakes USING (row_id) GROUP BY row_id, label, mistaken_for"""

OVERFIT_GAP = f"""{_RUN_SCORE_CTES}
SELECT run_id, train.accuracy AS train_accuracy, val.accuracy AS val_accuracy,
       round(train.accuracy - val.accuracy, 9) AS accuracy_gap,
       train.f1_score AS train_f1, val.f1_score AS val_f1,
       round(train.f1_score - val.f1_score, 9) AS f1_gap
FROM scores train JOIN scores val USING (run_id)
WHERE train.split = 'train' AND val.split = 'val'"""

BEST_TRIAL = (
    f"{_RUN_SCORE_CTES} SELECT search_id, run_id, {_TRIAL_COLUMNS}, score FROM winners"
)

WINNER_SIGNIFICANCE = f"""{_RUN_SCORE_CTES},
outcomes AS (
    SELECT run_id, row_id, prediction IS NOT DISTINCT FROM label AS is_right
    FROM graded WHERE split = 'val'),
compared AS (
    SELECT trials.run_id, search_id, winners.run_id AS best_run_id,
           count(best.is_right) AS n_shared,
           count(*) FILTER (best.is_right AND NOT other.is_right) AS n_only_best,
           count(*) FILTER (other.is_right AND NOT best.is_right) AS n_only_other,
           n_only_best + n_only_other AS m
    FROM trials JOIN winners USING (search_id) JOIN outcomes other ON other.run_id = trials.run_id
    LEFT JOIN outcomes best ON best.run_id = winners.run_id AND best.row_id = other.row_id
    WHERE trials.run_id <> winners.run_id GROUP BY trials.run_id, search_id, winners.run_id)
SELECT * EXCLUDE (m),
       least(1, 2 * list_sum(list_transform(
           generate_series(0, least(n_only_best, n_only_other)),
           lambda s: exp(lgamma(m + 1) - lgamma(s + 1) - lgamma(m - s + 1) - m * ln(2)))))
           AS p_value,
       p_value < 0.05 AND n_only_best > n_only_other AS clearly_worse
FROM compared"""

TOP_TRIALS = f"""{_RUN_SCORE_CTES}
SELECT search_id, trial_rank, run_id, trial_no, f1_score,
       round(arg_min(f1_score, trial_rank) OVER (PARTITION BY search_id) - f1_score, 9)
           AS behind_best
FROM trials WHERE trial_rank <= 10"""

LEADERBOARD_EXPORT = f"""{_RUN_SCORE_CTES}
SELECT run_id, search_id, trial_rank, {_TRIAL_COLUMNS},
       accuracy, weighted_precision, weighted_recall, f1_score
FROM trials"""

SEARCH_SUMMARY = f"""{_RUN_SCORE_CTES}
SELECT search_id, n_runs, n_trials, coalesce(n_scored, 0) AS n_scored, val.run_id AS best_run_id,
       train.accuracy AS train_accuracy, val.accuracy AS val_accuracy,
       test.accuracy AS test_accuracy,
       train.f1_score AS train_f1, val.f1_score AS val_f1, test.f1_score AS test_f1,
       round(train.accuracy - val.accuracy, 9) AS accuracy_gap,
       round(train.f1_score - val.f1_score, 9) AS f1_gap
FROM (SELECT search_id, count(*) AS n_runs, count(DISTINCT trial_no) AS n_trials
      FROM model_runs GROUP BY ALL)
LEFT JOIN (SELECT search_id, count(*) AS n_scored FROM trials GROUP BY ALL) USING (search_id)
LEFT JOIN winners val USING (search_id)
LEFT JOIN scores train ON train.run_id = val.run_id AND train.split = 'train'
LEFT JOIN scores test ON test.run_id = val.run_id AND test.split = 'test'"""

PARAMETER_EFFECTS = f"""{_RUN_SCORE_CTES}
SELECT parameter_name, coalesce(setting::VARCHAR, 'none') AS parameter_value, count(*) AS n_runs,
       avg(f1_score) AS mean_f1, round(avg(shortfall), 9) AS mean_shortfall
FROM (SELECT *, max(f1_score) OVER (PARTITION BY search_id) - f1_score AS shortfall FROM trials)
UNPIVOT INCLUDE NULLS (setting FOR parameter_name IN (k, {_FOREST_PARAMETERS}))
WHERE model_kind = if(parameter_name = 'k', 'knn', 'forest') GROUP BY ALL"""

PENDING_GRID_TRIALS = f"""
WITH grid AS (
    SELECT (row_number() OVER (ORDER BY {_FOREST_PARAMETERS}))::INT AS grid_no, *
    FROM (SELECT *, unnest([1, 2, 4, 8, 12]) AS min_samples_leaf
          FROM (SELECT *, unnest([2, 5, 10, 20]) AS min_samples_split
                FROM (SELECT *, unnest([6, 8, 10, 12, 14, 16, 20, NULL]) AS max_depth
                      FROM (SELECT unnest([8, 16, 32, 64, 100, 128, 200, 300]) AS n_estimators))))),
forest_runs AS (FROM model_runs WHERE model_kind = 'forest'),
wanted AS (
    SELECT search_id, unnest((SELECT list(grid) FROM grid), recursive := true)
    FROM (SELECT DISTINCT search_id FROM forest_runs))
SELECT * FROM wanted w WHERE NOT EXISTS (
    SELECT 1 FROM forest_runs r
    WHERE r.search_id = w.search_id AND r.n_estimators = w.n_estimators
      AND r.max_depth IS NOT DISTINCT FROM w.max_depth
      AND r.min_samples_split = w.min_samples_split AND r.min_samples_leaf = w.min_samples_leaf
      AND r.run_id IN (SELECT run_id FROM run_predictions WHERE split = 'val'))"""
