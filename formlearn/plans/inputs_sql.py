"""Shared SQL fragments for the DuckDB reference queries.

The `*_sql` modules define each expected result as simply as possible, with no regard for scale, and
share no logic with the Spark code. The tests compare the two on small tables. Most functions here
return one or more common table expressions (CTEs).
"""

from collections.abc import Sequence

from formlearn.schema import ANSWERS, MULTISELECTS, RATINGS, SURVEY_COLUMNS, TEXTS


def to_sql_list(names: Sequence[str]) -> str:
    return ", ".join(f"'{name}'" for name in names)


def number(answer: str) -> str:
    return f"TRY_CAST(regexp_extract({answer}, '^[0-9]+') AS INTEGER)"


def nullify_missing(columns: Sequence[str]) -> str:
    """Build a select list that replaces missing-value tokens with null."""
    return ", ".join(
        f"CASE WHEN {name} NOT IN (SELECT token FROM missing_tokens) THEN {name} END AS {name}"
        for name in columns
    )


def is_usable(ratings: Sequence[str] = ()) -> str:
    required_exprs = [*SURVEY_COLUMNS, *map(number, ratings)]
    return " AND ".join(f"{expr} IS NOT NULL" for expr in required_exprs)


SURVEY_CTE = f"survey AS (SELECT row_id, student_id, {nullify_missing([*ANSWERS, 'label'])} FROM responses)"

FORMS_CTE = f"""forms AS (
    SELECT arrival_no AS row_id, submission_id, submitted_at, {nullify_missing(ANSWERS)} FROM submissions)"""

STUDENTS_CTE = """students AS (
    SELECT student_id, n_rows, place,
           CASE WHEN place < floor(0.8::DOUBLE * n) THEN 'train'
                WHEN place < floor(0.8::DOUBLE * n) + floor(0.05::DOUBLE * n) THEN 'val'
                ELSE 'test' END AS knn_split,
           CASE WHEN place < floor(0.8::DOUBLE * n) THEN 'train'
                WHEN place < floor(0.8::DOUBLE * n) + floor(0.1::DOUBLE * n) THEN 'val'
                ELSE 'test' END AS forest_split
    FROM (SELECT student_id, count(*) AS n_rows, count(*) OVER () AS n,
                 row_number() OVER (ORDER BY md5('42:' || student_id), student_id) - 1 AS place
          FROM responses WHERE student_id IS NOT NULL GROUP BY student_id))"""


def holdout_cte(source: str, order_by: str) -> str:
    """Build the `kept` CTE: valid rows of `source`, numbered by `order_by` and split 70/30."""
    return f"""kept AS (
        SELECT *, row_number() OVER (ORDER BY {order_by}) AS row_no,
               if(row_no <= floor(0.7::DOUBLE * count(*) OVER ()), 'train', 'test') AS split
        FROM {source} WHERE {is_usable(RATINGS[:2])})"""


def kept(split_expr: str, ratings: Sequence[str] = ()) -> str:
    """Build the `kept` CTE: valid responses, assigned a split by `split_expr` over `students`."""
    return f"""{SURVEY_CTE}, {STUDENTS_CTE}, kept AS (
        SELECT survey.*, {split_expr} AS split FROM survey JOIN students USING (student_id)
        WHERE {is_usable(ratings)})"""


def parsed(source: str) -> str:
    """Build the long-format `<source>_answers`, `_ratings`, `_options` and `_terms` CTEs."""
    return rf"""{source}_answers AS (
        SELECT row_id, unnest([{to_sql_list(ANSWERS)}]) AS question,
               unnest([{", ".join(ANSWERS)}]) AS answer
        FROM {source}),
    {source}_ratings AS (
        SELECT row_id, question, {number("answer")} AS rating
        FROM {source}_answers WHERE question IN ({to_sql_list(RATINGS)})),
    {source}_options AS (
        SELECT row_id, question, option_id, option_text, is_basic
        FROM {source}_answers JOIN task_options ON contains(answer, option_text)
        WHERE question IN ({to_sql_list(MULTISELECTS)})),
    {source}_terms AS (
        SELECT * FROM (
            SELECT row_id, question, unnest(words) AS term, generate_subscripts(words, 1) AS place
            FROM (SELECT *, regexp_extract_all(lower(answer), '[\pL\pN_]+') AS words
                  FROM {source}_answers WHERE question IN ({to_sql_list(TEXTS)})))
        WHERE regexp_full_match(term, '[a-z]{{3,}}')
          AND term NOT IN (SELECT word FROM stop_words))"""


def vocabulary_cte(source: str, fit_filter: str = "true", max_terms: int = 50) -> str:
    """Build the `vocabulary` CTE, fitted on the rows of a `parsed` source matching `fit_filter`."""
    return f"""fitted_rows AS (SELECT row_id FROM {source} WHERE {fit_filter}),
    vocabulary AS (
        SELECT *, (row_number() OVER (PARTITION BY question ORDER BY term) - 1)::INT AS term_index,
               ln((1 + (SELECT count(*) FROM fitted_rows)) / (1 + n_rows)) + 1 AS idf
        FROM (SELECT question, term, count(*) AS total_count, count(DISTINCT row_id) AS n_rows
              FROM {source}_terms JOIN fitted_rows USING (row_id)
              GROUP BY question, term HAVING n_rows >= 2
              QUALIFY row_number() OVER (PARTITION BY question ORDER BY total_count DESC, term)
                      <= {max_terms}))"""


def weights(source: str) -> str:
    """Build the `<source>_weights` CTE: count and TF-IDF weight per answer and vocabulary term."""
    return f"""{source}_weights AS (
        SELECT *, term_count * idf
                  / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY row_id, question))
                  AS weight
        FROM (SELECT row_id, question, term, term_index, idf, count(*)::INT AS term_count
              FROM {source}_terms JOIN vocabulary USING (question, term) GROUP BY ALL))"""


def encoder(
    ratings: Sequence[str], option_filter: str, max_terms: int, fit_filter: str
) -> str:
    """Build the `encoder` CTE: one row per feature, fitted on `kept`.

    `option_filter` is a SQL predicate on `task_options`.
    """
    return f"""{parsed("kept")}, {vocabulary_cte("kept", fit_filter, max_terms)},
    encoder AS (
        SELECT *, concat_ws(':', question, item) AS feature,
               (row_number() OVER (ORDER BY list_position(
                   [{to_sql_list([*RATINGS, *MULTISELECTS, *TEXTS])}], question), item) - 1
               )::INT AS feature_index
        FROM (SELECT question, 'rating' AS feature_kind, count(rating) AS n_train_rows,
                     median(rating::DOUBLE) AS median_rating
              FROM kept_ratings JOIN fitted_rows USING (row_id)
              WHERE question IN ({to_sql_list(ratings)}) GROUP BY ALL
              UNION ALL BY NAME
              SELECT question, option_text AS item, 'option' AS feature_kind,
                     count(*) AS n_train_rows
              FROM kept_options JOIN fitted_rows USING (row_id) WHERE {option_filter} GROUP BY ALL
              UNION ALL BY NAME
              SELECT question, term AS item, 'term' AS feature_kind, n_rows AS n_train_rows, idf
              FROM vocabulary))"""


def encoding_ctes(source: str, scale_ratings: bool, tfidf: bool) -> str:
    """Build the `<source>_features` CTE: ratings and non-zero features of a `parsed` source."""
    imputed = "coalesce(rating, median_rating)"
    return f"""{weights(source)}, {source}_features AS (
        SELECT row_id, feature_index, feature, feature_value::DOUBLE AS feature_value
        FROM (SELECT row_id, feature,
                     {f"({imputed} - 1) / 4" if scale_ratings else imputed} AS feature_value
              FROM {source}_ratings JOIN encoder USING (question)
              UNION ALL SELECT row_id, question || ':' || option_text, 1 FROM {source}_options
              UNION ALL
              SELECT row_id, question || ':' || term, {"weight" if tfidf else "term_count"}
              FROM {source}_weights)
        JOIN encoder USING (feature))"""


def count_feature_ctes(
    split_expr: str = "knn_split",
    max_terms: int = 50,
    tfidf: bool = False,
    fitted_on: str = "train",
) -> str:
    encoder_sql = encoder(RATINGS, "true", max_terms, f"split = '{fitted_on}'")
    return f"{kept(split_expr, RATINGS)}, {encoder_sql}, {encoding_ctes('kept', False, tfidf)}"


TFIDF_FEATURE_CTES = ", ".join(
    [
        kept("forest_split"),
        encoder(RATINGS[:2], "is_basic", 50, "split = 'train'"),
        encoding_ctes("kept", scale_ratings=True, tfidf=True),
    ]
)

# These CTEs must follow `holdout_cte`, which defines `kept`.
BASIC_FEATURE_CTES = f"{encoder(RATINGS[:2], 'is_basic', 0, 'true')}, {encoding_ctes('kept', False, False)}"


def vectors(feature_filter: str = "true") -> str:
    """Build the `vectors` CTE: `kept` with dense vectors of features matching `feature_filter`."""
    return f"""vectors AS (
        SELECT row_id, split, label,
               list(coalesce(feature_value, 0) ORDER BY feature_index) AS features
        FROM (SELECT row_id, split, label,
                     unnest((SELECT list(feature_index) FROM encoder WHERE {feature_filter}))
                         AS feature_index
              FROM kept)
        LEFT JOIN kept_features USING (row_id, feature_index) GROUP BY ALL)"""


def scores(source: str, keys: str) -> str:
    """Build the `classes` and `scores` CTEs: classification metrics for `source` by `keys`."""
    return f"""classes AS (
        SELECT {keys}, label, support, coalesce(predicted, 0) AS n_predicted, n_correct,
               if(n_predicted = 0, 0, n_correct / n_predicted) AS class_precision,
               n_correct / support AS class_recall,
               2 * n_correct / (support + n_predicted) AS class_f1
        FROM (SELECT {keys}, label, count(*) AS support,
                     count(*) FILTER (prediction = label) AS n_correct FROM {source} GROUP BY ALL)
        LEFT JOIN (SELECT {keys}, prediction AS label, count(*) AS predicted
                   FROM {source} GROUP BY ALL) USING ({keys}, label)),
    scores AS (
        SELECT {keys}, sum(support)::BIGINT AS n_rows, sum(n_correct)::BIGINT AS n_correct,
               sum(n_correct) / sum(support) AS accuracy,
               weighted_avg(class_precision, support) AS weighted_precision,
               weighted_avg(class_recall, support) AS weighted_recall,
               weighted_avg(class_f1, support) AS f1_score
        FROM classes GROUP BY ALL)"""
