"""DuckDB SQL equivalents of the exact queries in `text`."""

from formlearn.plans.inputs_sql import (
    SURVEY_CTE,
    count_feature_ctes,
    kept,
    to_sql_list,
    parsed,
    vocabulary_cte,
    weights,
)
from formlearn.schema import RATINGS, SPLITS, TEXTS

_PARSED_CTES = f"WITH {SURVEY_CTE}, {parsed('survey')}"
_FITTED_CTES = f"{_PARSED_CTES}, {vocabulary_cte('survey')}, {weights('survey')}"

TEXT_TOKENS = f"""{_PARSED_CTES}
SELECT row_id, question, coalesce(list(term ORDER BY place) FILTER (term IS NOT NULL), []) AS terms
FROM survey_answers LEFT JOIN survey_terms USING (row_id, question)
WHERE question IN ({to_sql_list(TEXTS)}) GROUP BY ALL"""

TEXT_VOCABULARY = f"""{_FITTED_CTES}
SELECT question, term, term_index, total_count, n_rows FROM vocabulary"""

COUNT_VECTORS = f"""{_FITTED_CTES}
SELECT row_id, question, term, term_index, term_count FROM survey_weights"""

TFIDF_VECTORS = f"{_FITTED_CTES} SELECT row_id, question, term, term_index, weight FROM survey_weights"

TFIDF_FULL_VOCABULARY = f"""{_PARSED_CTES}, {vocabulary_cte("survey", max_terms=2**62)}, {weights("survey")}
SELECT row_id, question, term, term_index::BIGINT AS term_index, weight FROM survey_weights"""

TOP_TERMS_BY_LABEL = f"""{_FITTED_CTES},
labels AS (SELECT label, count(*) AS n FROM survey WHERE label IS NOT NULL GROUP BY ALL),
sums AS (
    SELECT label, question, term, sum(weight) AS total
    FROM survey_weights JOIN survey USING (row_id) GROUP BY ALL),
means AS (
    SELECT label, question, term, coalesce(total, 0) / n AS mean_weight,
           coalesce(sum(total) OVER other_labels / sum(n) OVER other_labels, 0) AS others_mean
    FROM (SELECT *, unnest((SELECT list(struct_pack(question, term)) FROM vocabulary),
                           recursive := true) FROM labels)
    LEFT JOIN sums USING (label, question, term)
    WINDOW other_labels AS (PARTITION BY question, term
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
SELECT label, question,
       (row_number() OVER (PARTITION BY label, question ORDER BY lift DESC, term))::INT
           AS term_rank,
       term, mean_weight, lift
FROM (SELECT *, round(mean_weight - others_mean, 9) AS lift FROM means) QUALIFY term_rank <= 10"""

_SPLIT_VOCABULARY_UNION = " UNION ALL ".join(
    f"""(WITH {vocabulary_cte("kept", f"split = '{split}'")}
         SELECT '{split}' AS split, question, term_index, term FROM vocabulary)"""
    for split in SPLITS
)

PER_SPLIT_VOCABULARY = f"""
WITH {kept("knn_split", RATINGS)}, {parsed("kept")}, own AS ({_SPLIT_VOCABULARY_UNION}),
train AS (SELECT * FROM own WHERE split = 'train')
SELECT own.*, same_index.term AS train_term, same_term.term_index AS train_index,
       coalesce(own.term = same_index.term, false) AS aligned
FROM own
LEFT JOIN train same_index
       ON (same_index.question, same_index.term_index) = (own.question, own.term_index)
LEFT JOIN train same_term ON (same_term.question, same_term.term) = (own.question, own.term)"""

VOCABULARY_COVERAGE = f"""WITH {count_feature_ctes()}
SELECT split, question, count(DISTINCT row_id) AS n_rows, count(term) AS n_terms,
       count(term_index) AS n_known, n_known / nullif(n_terms, 0) AS coverage,
       count(DISTINCT row_id) - count(DISTINCT row_id) FILTER (term_index IS NOT NULL)
           AS n_zero_rows,
       count(DISTINCT term) FILTER (term_index IS NULL) AS n_unknown_terms
FROM kept JOIN kept_answers USING (row_id)
LEFT JOIN kept_terms USING (row_id, question) LEFT JOIN vocabulary USING (question, term)
WHERE question IN ({to_sql_list(TEXTS)}) GROUP BY split, question"""
