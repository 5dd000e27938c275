"""DuckDB SQL reference implementations of the queries in `answers`."""

from formlearn.plans.inputs_sql import (
    SURVEY_CTE,
    is_usable,
    to_sql_list,
    number,
    parsed,
)
from formlearn.schema import MULTISELECTS, RATINGS, SURVEY_COLUMNS

_PARSED_CTES = f"WITH {SURVEY_CTE}, {parsed('survey')}"

COMPLETE_RESPONSES = f"WITH {SURVEY_CTE} SELECT * FROM survey WHERE {is_usable()}"

MISSING_ANSWER_PROFILE = f"""
WITH cells AS (
    SELECT row_id, unnest([{to_sql_list(SURVEY_COLUMNS)}]) AS column_name,
           unnest([{", ".join(f"{name}::VARCHAR" for name in SURVEY_COLUMNS)}]) AS answer
    FROM responses),
marked AS (
    SELECT *, answer IS NULL OR (column_name <> 'student_id'
              AND answer IN (SELECT token FROM missing_tokens)) AS missing
    FROM cells)
SELECT column_name, count(*) AS n_rows, count(*) FILTER (answer IS NULL) AS n_null,
       count(answer) FILTER (missing) AS n_token,
       count(*) FILTER (missing AND n_missing = 1) AS n_only_missing,
       count(*) FILTER (column_name IN ({to_sql_list(RATINGS)}) AND NOT missing
                        AND {number("answer")} IS NULL) AS n_unparsable
FROM (SELECT *, sum(missing::INT) OVER (PARTITION BY row_id) AS n_missing FROM marked)
GROUP BY ALL"""

RATING_EXTRACT = f"{_PARSED_CTES} SELECT * FROM survey_ratings"

RATING_IMPUTE_SCALE = f"""{_PARSED_CTES}
SELECT row_id, question, imputed, filled AS rating, (filled - 1) / 4 AS scaled
FROM (SELECT *, rating IS NULL AS imputed,
             coalesce(rating, median(rating::DOUBLE) OVER (PARTITION BY question)) AS filled
      FROM survey_ratings)"""

RATING_PROFILE_BY_LABEL = f"""{_PARSED_CTES}
SELECT label, question, count(rating) AS n_rated, count(*) - count(rating) AS n_unrated,
       count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS n_out_of_range,
       avg(rating) AS mean_rating, median(rating::DOUBLE) AS median_rating
FROM survey_ratings JOIN survey USING (row_id) WHERE label IS NOT NULL GROUP BY ALL"""

MULTISELECT_PARSE = f"""{_PARSED_CTES}
SELECT row_id, question,
       coalesce(list(option_text ORDER BY option_id) FILTER (option_id IS NOT NULL), []) AS selected
FROM survey_answers LEFT JOIN survey_options USING (row_id, question)
WHERE question IN ({to_sql_list(MULTISELECTS)}) GROUP BY ALL"""

MULTI_HOT = f"""{_PARSED_CTES},
classes AS (
    SELECT *,
           (row_number() OVER (PARTITION BY question ORDER BY option_text) - 1)::INT AS class_index
    FROM (SELECT DISTINCT question, option_text FROM survey_options))
SELECT row_id, question, option_text, class_index,
       coalesce(contains(answer, option_text), false)::INT AS flag
FROM survey_answers JOIN classes USING (question)"""

TASK_SHARES_BY_LABEL = f"""WITH {SURVEY_CTE}
SELECT label, option_text, count(*) AS n_rows,
       count(*) FILTER (contains(best_tasks, option_text)) AS n_best,
       count(*) FILTER (contains(subopt_tasks, option_text)) AS n_subopt,
       count(*) FILTER (contains(best_tasks, option_text)
                        AND contains(subopt_tasks, option_text)) AS n_both,
       n_best / n_rows AS best_share, n_subopt / n_rows AS subopt_share
FROM (SELECT *, unnest((SELECT list(option_text) FROM task_options)) AS option_text FROM survey)
WHERE label IS NOT NULL GROUP BY label, option_text"""
