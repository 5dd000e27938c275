"""DuckDB SQL reference implementations of the queries in `features`."""

from formlearn.plans import inputs_sql as sql

_LONG_FORM_SELECT = """
SELECT row_id, feature_index, split, feature, feature_value
FROM kept_features JOIN kept USING (row_id)"""

_SCORING_CTES = f"""WITH {sql.TFIDF_FEATURE_CTES}, {sql.FORMS_CTE}, {sql.parsed("forms")},
{sql.encoding_ctes("forms", scale_ratings=True, tfidf=True)}"""

FEATURES_BASIC = f"""
WITH {sql.SURVEY_CTE}, {sql.holdout_cte("survey", "row_id")}, {sql.BASIC_FEATURE_CTES}, {sql.vectors()}
SELECT row_id, features::INT[] AS features, label FROM vectors"""

FEATURES_COUNTS = f"WITH {sql.count_feature_ctes()} {_LONG_FORM_SELECT}"

FEATURES_TFIDF = f"WITH {sql.TFIDF_FEATURE_CTES} {_LONG_FORM_SELECT}"

FEATURE_GROUP_SUBSETS = f"""WITH {sql.count_feature_ctes()}
SELECT request_no, row_id, len(features)::INT AS n_features, features::INT[] AS features
FROM ((WITH {sql.vectors("question = 'subopt_tasks' OR feature_kind = 'rating'")}
       SELECT 1 AS request_no, row_id, features FROM vectors)
      UNION ALL
      (WITH {sql.vectors("question = 'best_tasks' OR feature_kind = 'term'")}
       SELECT 2, row_id, features FROM vectors)
      UNION ALL SELECT 3, row_id, [] FROM kept)"""

ENCODER_STATE_EXPORT = f"""WITH {sql.TFIDF_FEATURE_CTES}
SELECT feature_index, feature, feature_kind, n_train_rows, median_rating, idf FROM encoder"""

SCORING_FEATURES = f"""{_SCORING_CTES}
SELECT row_id AS arrival_no, feature_index, feature, feature_value FROM forms_features"""

SCORING_FEATURE_DRIFT = f"""{_SCORING_CTES},
dated AS (
    SELECT row_id, date_trunc('month', make_timestamp(epoch_us(submitted_at)))::DATE AS month_start
    FROM forms WHERE submitted_at IS NOT NULL),
months AS (
    SELECT *, unnest((SELECT list(feature) FROM encoder)) AS feature
    FROM (SELECT month_start, count(*) AS n_rows FROM dated GROUP BY ALL)),
scoring AS (
    SELECT month_start, feature, sum(feature_value) AS scoring_sum
    FROM forms_features JOIN dated USING (row_id) GROUP BY ALL),
training AS (
    SELECT feature, sum(feature_value) AS train_sum
    FROM kept_features JOIN fitted_rows USING (row_id) GROUP BY ALL)
SELECT month_start, feature, n_rows,
       coalesce(train_sum, 0) / (SELECT count(*) FROM fitted_rows) AS train_mean,
       coalesce(scoring_sum, 0) / n_rows AS scoring_mean,
       round(scoring_mean - coalesce(train_sum, 0) / (SELECT count(*) FROM fitted_rows), 9)
           AS mean_shift
FROM months LEFT JOIN scoring USING (month_start, feature) LEFT JOIN training USING (feature)"""
