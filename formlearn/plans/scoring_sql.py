"""DuckDB reference SQL for the exact `scoring` queries."""

from collections.abc import Sequence

from formlearn.plans import inputs_sql as sql
from formlearn.plans.ingestion_sql import records
from formlearn.plans.neighbours_sql import TUNING_CTES, nearest
from formlearn.schema import ANSWERS, MULTISELECTS, RATINGS, TEXTS

_NO_DEPTH_LIMIT = [2**31 - 1]


def _forest_prediction_ctes(
    source: str,
    tree_counts: Sequence[int] = _NO_DEPTH_LIMIT,
    max_depths: Sequence[int] = _NO_DEPTH_LIMIT,
) -> str:
    """Build the `winners` CTE: stored forest predictions per `source` row, tree count and depth."""
    return f"""{sql.parsed(source)},
    nodes AS (
        SELECT *, dense_rank() OVER (ORDER BY tree_id) AS tree_no,
               split_part(feature, ':', 1) AS question,
               if(contains(feature, ':'), feature[strpos(feature, ':') + 1:], NULL) AS item
        FROM forest_nodes),
    given AS (
        SELECT row_id, feature,
               CASE WHEN question IN ({sql.to_sql_list(RATINGS)}) AND item IS NULL
                    THEN {sql.number("answer")}
                    WHEN question IN ({sql.to_sql_list(MULTISELECTS)}) THEN contains(answer, item)::INT
                    WHEN question IN ({sql.to_sql_list(TEXTS)}) AND item IS NOT NULL THEN coalesce(n, 0)
               END AS given_value
        FROM {source}_answers
        JOIN (SELECT DISTINCT feature, question, item FROM nodes) USING (question)
        LEFT JOIN (SELECT row_id, question, term AS item, count(*) AS n FROM {source}_terms
                   GROUP BY ALL) USING (row_id, question, item)
        WHERE answer IS NOT NULL),
    walks AS (
        SELECT row_id, unnest((SELECT list(tree_no) FROM nodes WHERE node_no = 1)) AS tree_no,
               1::BIGINT AS node_no, 0 AS moves
        FROM {source}
        UNION ALL
        SELECT row_id, child.tree_no, child.node_no, moves + 1
        FROM walks JOIN nodes here USING (tree_no, node_no) LEFT JOIN given USING (row_id, feature)
        JOIN nodes child ON child.tree_no = here.tree_no AND child.node_no =
             2 * here.node_no + (coalesce(given_value, here.fill_value) > here.threshold)::INT
        WHERE here.feature IS NOT NULL),
    shares AS (
        SELECT tree_no, node_no, label,
               weight / sum(weight) OVER (PARTITION BY tree_no, node_no) AS share
        FROM (SELECT tree_no, node_no, unnest(class_weights, recursive := true) FROM nodes)
        WHERE label IS NOT NULL AND weight IS NOT NULL),
    ends AS (
        SELECT row_id, tree_no, max_depth, max(node_no) AS node_no
        FROM walks JOIN (SELECT unnest({list(max_depths)}) AS max_depth) ON moves <= max_depth
        GROUP BY ALL),
    scored AS (
        SELECT row_id, n_trees, max_depth, label AS prediction,
               sum(share) / least(n_trees, (SELECT max(tree_no) FROM nodes)) AS probability
        FROM ends JOIN shares USING (tree_no, node_no)
        JOIN (SELECT unnest({list(tree_counts)}) AS n_trees) ON tree_no <= n_trees
        GROUP BY row_id, n_trees, max_depth, label),
    winners AS (
        SELECT * FROM scored
        QUALIFY row_number() OVER (PARTITION BY row_id, n_trees, max_depth
                                   ORDER BY round(probability, 9) DESC, prediction) = 1)"""


STORED_FOREST_SCORING = f"""WITH RECURSIVE {sql.FORMS_CTE}, {_forest_prediction_ctes("forms")}
SELECT row_id AS arrival_no, prediction, probability FROM winners"""

STORED_FOREST_EXPLANATIONS = f"""WITH RECURSIVE {sql.FORMS_CTE}, {_forest_prediction_ctes("forms")},
credits AS (
    SELECT row_id, if(moves = 0, '(root)', asked) AS question,
           sum(change) / (SELECT max(tree_no) FROM nodes) AS credit
    FROM (SELECT row_id, moves, lag(question) OVER path AS asked,
                 coalesce(share, 0) - coalesce(lag(share) OVER path, 0) AS change
          FROM walks JOIN nodes USING (tree_no, node_no)
          JOIN (SELECT row_id, prediction AS label FROM winners) USING (row_id)
          LEFT JOIN (SELECT tree_no, node_no, label, sum(share) AS share FROM shares GROUP BY ALL)
              USING (tree_no, node_no, label)
          WINDOW path AS (PARTITION BY row_id, tree_no ORDER BY moves))
    GROUP BY 1, 2)
SELECT row_id AS arrival_no, question, prediction, probability, base_share,
       round(coalesce(credit, 0), 9) AS contribution
FROM (SELECT *, unnest([{sql.to_sql_list(ANSWERS)}]) AS question FROM winners)
JOIN (SELECT row_id, credit AS base_share FROM credits WHERE question = '(root)') USING (row_id)
LEFT JOIN credits USING (row_id, question)"""

STORED_FOREST_SIZE_CURVE = f"""
WITH RECURSIVE {sql.SURVEY_CTE}, complete AS (FROM survey WHERE {sql.is_usable()}),
{_forest_prediction_ctes("complete", [8, 16, 32], [6, 8, 10, 12])},
{sql.scores("winners JOIN complete USING (row_id)", "n_trees, max_depth")}
SELECT * FROM scores"""

STORED_FOREST_CALIBRATION = f"""
WITH RECURSIVE {sql.SURVEY_CTE}, complete AS (FROM survey WHERE {sql.is_usable()}),
{_forest_prediction_ctes("complete")}
SELECT least(floor(round(probability * 10, 9)), 9)::INT AS band_no, count(*) AS n_rows,
       avg(probability) AS mean_probability, avg((prediction = label)::INT) AS accuracy
FROM winners JOIN complete USING (row_id) GROUP BY ALL"""

PREDICTED_MIX_BY_MONTH = f"""
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY month_start) AS share
FROM (SELECT date_trunc('month', make_timestamp(epoch_us(submitted_at)))::DATE AS month_start,
             prediction, count(*) AS n_rows, avg(probability) AS mean_probability
      FROM ({STORED_FOREST_SCORING}) JOIN submissions USING (arrival_no)
      WHERE submitted_at IS NOT NULL GROUP BY ALL)"""

FILE_SCORING_JOB = f"""
WITH RECURSIVE {records("is_required AND column_name NOT IN ('student_id', 'label')")},
numbered AS (SELECT *, row_number() OVER (ORDER BY file_id, record_no) AS row_id FROM records),
{_forest_prediction_ctes("numbered")}
SELECT file_id, record_no, prediction, probability FROM winners JOIN numbered USING (row_id)"""

KNN_SCORING_JOB = f"""WITH {sql.count_feature_ctes()}, {sql.vectors()}, {sql.FORMS_CTE},
{sql.parsed("forms")}, {sql.encoding_ctes("forms", scale_ratings=False, tfidf=False)},
asked AS (
    SELECT * FROM vectors WHERE split = 'val'
    UNION ALL
    SELECT row_id, 'form', NULL, list(coalesce(feature_value, 0) ORDER BY feature_index)
    FROM (SELECT row_id, unnest((SELECT list(feature_index) FROM encoder)) AS feature_index
          FROM forms)
    LEFT JOIN forms_features USING (row_id, feature_index) GROUP BY row_id),
{nearest("asked")}, {TUNING_CTES}
SELECT row_id AS arrival_no, prediction, votes FROM predictions
WHERE split = 'form' AND k = (SELECT k FROM best)"""
