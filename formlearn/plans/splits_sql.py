"""DuckDB SQL equivalents of the exact queries in `splits`."""

from formlearn.plans.inputs_sql import (
    STUDENTS_CTE,
    SURVEY_CTE,
    TFIDF_FEATURE_CTES,
    count_feature_ctes,
    holdout_cte,
)

_HOLDOUT_CTES = f"WITH {SURVEY_CTE}, {holdout_cte('survey', 'row_id')}"

RESPONDENT_SPLIT = f"""WITH {STUDENTS_CTE}
SELECT student_id, knn_split, forest_split, n_rows FROM students"""

ORDERED_HOLDOUT = f"{_HOLDOUT_CTES} SELECT row_id, row_no, split FROM kept"

HOLDOUT_LEAK_CHECK = f"""{_HOLDOUT_CTES}
SELECT student_id, count(*) FILTER (split = 'train') AS n_train_rows,
       count(*) FILTER (split = 'test') AS n_test_rows
FROM kept GROUP BY ALL HAVING n_train_rows > 0 AND n_test_rows > 0"""

RUN_LEAK_CHECK = """
WITH members AS (
    SELECT run_id, student_id, list(DISTINCT split) AS splits
    FROM run_predictions JOIN responses USING (row_id)
    WHERE student_id IS NOT NULL AND split IN ('train', 'val', 'test') GROUP BY ALL)
SELECT run_id, count(student_id) AS n_students,
       count(*) FILTER (list_has_all(splits, ['train', 'val'])) AS n_train_val,
       count(*) FILTER (list_has_all(splits, ['train', 'test'])) AS n_train_test,
       count(*) FILTER (list_has_all(splits, ['val', 'test'])) AS n_val_test,
       n_train_val + n_train_test + n_val_test = 0 AS leak_free
FROM (SELECT DISTINCT run_id FROM run_predictions) LEFT JOIN members USING (run_id)
GROUP BY run_id"""

SHARED_RESPONDENT_ROWS = """
SELECT * FROM responses WHERE student_id IN (SELECT student_id FROM submissions)"""


def _summary_query(recipe: str, feature_ctes: str, split_col: str) -> str:
    return f"""(WITH {feature_ctes}
    SELECT '{recipe}' AS recipe, split, n_students, n_raw_rows, coalesce(n_kept, 0) AS n_rows,
           majority_share, (SELECT count(*)::INT FROM encoder) AS n_features
    FROM (SELECT {split_col} AS split, count(*) AS n_students, sum(n_rows)::BIGINT AS n_raw_rows
          FROM students GROUP BY ALL)
    LEFT JOIN (SELECT split, sum(n)::BIGINT AS n_kept, max(n) / sum(n) AS majority_share
               FROM (SELECT split, label, count(*) AS n FROM kept GROUP BY ALL) GROUP BY ALL)
    USING (split))"""


SPLIT_SUMMARY = f"""{_summary_query("counts", count_feature_ctes(), "knn_split")}
UNION ALL {_summary_query("tfidf", TFIDF_FEATURE_CTES, "forest_split")}"""

SPLIT_EXPORT_JOB = f"""WITH {SURVEY_CTE}, {STUDENTS_CTE}
SELECT row_id, forest_split AS split, survey.* EXCLUDE (row_id)
FROM survey JOIN students USING (student_id)"""
