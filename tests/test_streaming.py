"""Tests for streaming jobs with out-of-order data and failures before or after a batch commit."""

import os

import pytest
from pyspark.sql.functions import col

from formlearn.models import NodeTableModel
from formlearn.runtime import create_local_df
from formlearn.sources.tables import StoredCodebook, read_table
from formlearn.streaming import forms, runs
from tests.support import (
    CODEBOOK,
    make_responses,
    to_sorted_rows,
    stopped_before_commit,
)

SOURCE_TABLES = {
    "STREAM_CSV_INGEST": "survey_files",
    "STREAM_RESPONSE_UPSERT": "response_edits",
    "STREAM_SCORING": "submissions",
    "STREAM_VOCABULARY": "submissions",
    "STREAM_DAILY_COMPLETENESS": "submissions",
    "STREAM_RUN_METRICS": "run_predictions",
    "STREAM_LEAK_ALERTS": "run_predictions",
}


def _make_job(name: str, spark, data_dir: str, job_dir: str):
    codebook = StoredCodebook(spark, data_dir)
    responses = read_table(spark, data_dir, "responses")
    if name == "STREAM_SCORING":
        model = NodeTableModel(read_table(spark, data_dir, "forest_nodes"), codebook)
        return forms.SubmissionScoring(spark, job_dir, model)
    job_class, *job_args = {
        "STREAM_CSV_INGEST": (forms.ExportIngest, codebook),
        "STREAM_RESPONSE_UPSERT": (forms.ResponseUpserts, responses),
        "STREAM_VOCABULARY": (forms.TermCounts, codebook),
        "STREAM_DAILY_COMPLETENESS": (forms.DailyCompleteness, codebook),
        "STREAM_RUN_METRICS": (runs.RunMetrics, responses, codebook),
        "STREAM_LEAK_ALERTS": (runs.LeakAlerts, responses),
    }[name]
    return job_class(spark, job_dir, *job_args)


def test_leak_alert_is_emitted_once_on_first_detection(spark, tmp_path):
    responses = make_responses(spark, *[{"student_id": 8}] * 4)
    job = runs.LeakAlerts(spark, str(tmp_path / "job"), responses)
    inbox = str(tmp_path / "inbox")
    schema = "run_id bigint, row_id bigint, split string"
    alerts = []
    for row_id, split in enumerate(["val", "train", "train", "test"], 1):
        create_local_df(spark, [(1, row_id, split)], schema).write.mode(
            "append"
        ).parquet(inbox)
        job.catch_up(spark.readStream.schema(schema).parquet(inbox))
        alerts.append(
            [pair for (pair,) in to_sorted_rows(job.read().select(col("split_pair")))]
        )
    assert alerts == [
        [],
        ["train_val"],
        ["train_val"],
        ["train_test", "train_val", "val_test"],
    ]


def test_batch_is_counted_once_after_failure_between_table_commits(spark, tmp_path):
    responses = make_responses(spark, *[{"label": label} for label in "aabb"])
    job = runs.RunMetrics(spark, str(tmp_path / "job"), responses, CODEBOOK)
    schema = "run_id bigint, split string, row_id bigint, prediction string"

    def append_to_stream(*predictions):
        batch_df = create_local_df(
            spark, [(1, "val", *row) for row in predictions], schema
        )
        batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        return spark.readStream.schema(schema).parquet(str(tmp_path / "inbox"))

    job.catch_up(append_to_stream((1, "a"), (2, "b")))
    stream = append_to_stream((1, "a"), (3, "b"), (4, "b"))
    with stopped_before_commit(after=1):
        job.catch_up(stream)
    job.catch_up(append_to_stream((99, "a")))
    assert to_sorted_rows(job.read().select("n_rows", "n_correct", "accuracy")) == [
        (4, 3, 0.75)
    ]
