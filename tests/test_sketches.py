import pytest

from formlearn.operators import sketches
from formlearn.operators.vocabulary import top_terms, term_counts
from formlearn.plans import text
from formlearn.plans.inputs_sql import SURVEY_CTE, parsed
from formlearn.plans.text_sql import TEXT_VOCABULARY
from tests.support import assert_same_rows, run_duckdb_query, to_sorted_rows


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approx_vocabulary_finds_most_frequent_terms(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""
        SELECT question, row_number() OVER (PARTITION BY question ORDER BY total_count DESC, term)
               AS term_rank, term, total_count AS estimated_count FROM ({TEXT_VOCABULARY})"""
    assert_same_rows(
        text.approx_vocabulary(spark, data_dir), run_duckdb_query(data_dir, exact_sql)
    )


def test_frequent_terms_handles_long_tail_exceeding_sketch_capacity(spark):
    answers_df = spark.range(120_000).selectExpr(
        "array(concat('rare', id), concat('head', int(sqrt(id % 400)))) AS headed",
        "array(concat('rare', if(id < 10, id div 2, id))) AS flat",
        "array_repeat('pasted', if(id = 0, 500, 0)) AS pasted",
    )
    expected_df = top_terms(term_counts(answers_df, answers_df.columns), 10)
    assert_same_rows(
        sketches.frequent_terms(answers_df, answers_df.columns, 10), expected_df
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_distinct_counts_are_exact_within_sketch_capacity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""WITH {SURVEY_CTE}, {parsed("survey")}
        SELECT coalesce(label, '(all)') AS label, question AS column_name,
               count(DISTINCT row_id) AS n_rows, count(DISTINCT term) AS estimate
        FROM (SELECT row_id, question, term
              FROM survey_answers LEFT JOIN survey_terms USING (row_id, question)
              WHERE question LIKE '%text'
              UNION ALL SELECT row_id, 'student_id', student_id::VARCHAR FROM survey)
        JOIN survey USING (row_id) WHERE label IS NOT NULL GROUP BY question, ROLLUP (label)"""
    assert_same_rows(
        text.approx_distinct_counts(spark, data_dir),
        run_duckdb_query(data_dir, exact_sql),
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    responses_df = spark.range(300_000).selectExpr(
        "string(id % 2) AS label",
        "id AS student_id",
        "array_repeat('none', 0) AS silent",
    )
    estimates = to_sorted_rows(
        sketches.distinct_counts(responses_df, ["silent"]).drop("n_rows")
    )
    with_duplicates_df = sketches.distinct_counts(
        responses_df.union(responses_df).repartition(5), ["silent"]
    )
    assert to_sorted_rows(with_duplicates_df.drop("n_rows")) == estimates
    exact_counts = [0, 300_000, 0, 150_000, 0, 150_000]
    assert [row[-1] for row in estimates] == pytest.approx(exact_counts, rel=0.02)
