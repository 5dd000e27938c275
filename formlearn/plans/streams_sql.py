"""DuckDB SQL for the final results of the `streams` queries, computed in batch over all rows."""

from formlearn.plans import inputs_sql as sql
from formlearn.plans.ingestion_sql import CSV_INGEST, RESPONSE_UPSERT
from formlearn.plans.runs_sql import RUN_METRICS
from formlearn.plans.scoring_sql import STORED_FOREST_SCORING
from formlearn.plans.text_sql import TEXT_VOCABULARY
from formlearn.schema import ANSWERS, RATINGS

STREAM_CSV_INGEST = CSV_INGEST

STREAM_RESPONSE_UPSERT = RESPONSE_UPSERT

STREAM_RUN_METRICS = RUN_METRICS

STREAM_SCORING = f"""
SELECT submission_id, arrival_no, prediction, probability
FROM (SELECT submission_id, min(arrival_no) AS arrival_no FROM submissions GROUP BY ALL)
JOIN ({STORED_FOREST_SCORING}) USING (arrival_no)"""

STREAM_VOCABULARY = f"""
WITH known AS MATERIALIZED ({TEXT_VOCABULARY}),
{sql.FORMS_CTE}, {sql.parsed("forms")}, {sql.vocabulary_cte("forms")}
SELECT question, term, total_count, n_rows,
       question || ':' || term NOT IN (SELECT question || ':' || term FROM known) AS is_new
FROM vocabulary"""

STREAM_DAILY_COMPLETENESS = f"""WITH {sql.FORMS_CTE}
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on, count(*) AS n_rows,
       count(*) FILTER (list_count([{", ".join(ANSWERS)}]) = 9) AS n_complete,
       count(*) FILTER (list_count([{", ".join(ANSWERS)}]) = 0) AS n_empty,
       count(*) FILTER (list_count([{", ".join(map(sql.number, RATINGS))}]) < 4) AS n_imputed
FROM forms WHERE submitted_at IS NOT NULL GROUP BY ALL"""

STREAM_LEAK_ALERTS = """
WITH members AS (
    SELECT DISTINCT run_id, student_id, split FROM run_predictions JOIN responses USING (row_id))
SELECT run_id, student_id, one.split || '_' || other.split AS split_pair
FROM members one JOIN members other USING (run_id, student_id)
WHERE split_pair IN ('train_val', 'train_test', 'val_test')"""
