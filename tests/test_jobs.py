"""End-to-end tests for job outputs, failure recovery and idempotency."""

import csv
import hashlib
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from formlearn.jobs.edits import CountVectorTable, ResponseTable
from formlearn.operators.cleaning import drop_incomplete
from formlearn.operators.forest.scoring import predict
from formlearn.operators.forest.settings import ForestGrid
from formlearn.operators.splits import split_by_student
from formlearn.plans.ingestion import response_upsert
from formlearn.plans.ingestion_sql import COUNT_VECTORS_REFRESH, RESPONSE_UPSERT
from formlearn.plans.neighbours import configured_knn_job, tuned_knn_job
from formlearn.sources.tables import StoredCodebook, read_table
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    stopped_before_commit,
)

SMALL_GRID = ForestGrid((2, 5), (3, None), (2, 10), (1, 4))


def _read_csv_rows(folder: str) -> list[dict]:
    part_files = sorted(Path(folder).glob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_tuning_skips_missing_text_column_but_raises_on_required_column(
    spark, awkward, tmp_path
):
    shutil.copytree(awkward, tmp_path, dirs_exist_ok=True)
    responses = pq.read_table(tmp_path / "responses.parquet")
    pq.write_table(responses.drop_columns("use_text"), tmp_path / "responses.parquet")
    assert 100 < tuned_knn_job(spark, str(tmp_path)).first().n_features <= 120
    pq.write_table(responses.drop_columns("best_tasks"), tmp_path / "responses.parquet")
    with pytest.raises(ValueError, match="best_tasks"):
        tuned_knn_job(spark, str(tmp_path))


def test_interrupted_upsert_leaves_table_readable_and_can_be_retried(
    spark, awkward, tmp_path
):
    responses_df = read_table(spark, awkward, "responses")
    edits_df = read_table(spark, awkward, "response_edits")
    table = ResponseTable(spark, str(tmp_path))
    table.create(responses_df)
    with stopped_before_commit():
        table.apply(edits_df)
    assert_same_rows(table.read().drop("edit_id"), responses_df)
    table.apply(edits_df)
    with stopped_before_commit():
        table.compact()
    table.compact()
    table.apply(edits_df)
    assert_same_rows(table.read(), run_duckdb_query(awkward, RESPONSE_UPSERT))


def test_count_vector_refresh_is_idempotent_after_reopening(spark, awkward, tmp_path):
    responses_df = read_table(spark, awkward, "responses")
    edits_df = read_table(spark, awkward, "response_edits")
    CountVectorTable.build(
        responses_df, StoredCodebook(spark, awkward), str(tmp_path)
    ).apply(edits_df)
    reopened_table = CountVectorTable(spark, str(tmp_path))
    reopened_table.apply(edits_df)
    assert_same_rows(
        reopened_table.read(), run_duckdb_query(awkward, COUNT_VECTORS_REFRESH)
    )
