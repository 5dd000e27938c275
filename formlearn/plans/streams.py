"""Backfills of the streaming jobs from stored tables, across several micro-batches and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from formlearn.operators.vocabulary import MAX_TERMS, top_terms
from formlearn.plans.inputs import load_stored_model, cast_record_no_to_int
from formlearn.plans.text import text_vocabulary
from formlearn.runtime import scratch_path
from formlearn.sources.tables import StoredCodebook, read_repartitioned, read_table
from formlearn.streaming import forms, runs
from formlearn.streaming.replay import replay_exports, replay_table


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all CSV exports through a watched directory and return the response table."""
    job = forms.ExportIngest(
        spark, scratch_path(spark, "ingest"), StoredCodebook(spark, folder)
    )
    records = replay_exports(job, read_repartitioned(spark, folder, "survey_files"))
    return cast_record_no_to_int(records)


def stream_response_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of edits, including late and duplicate ones, into the stored responses."""
    responses = read_table(spark, folder, "responses")
    job = forms.ResponseUpserts(spark, scratch_path(spark, "upserts"), responses)
    return replay_table(job, read_table(spark, folder, "response_edits"), "edit_id")


def stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming forms with the stored forest, returning one prediction per submission."""
    model = load_stored_model(spark, folder)
    job = forms.SubmissionScoring(spark, scratch_path(spark, "scoring"), model)
    return replay_table(job, read_table(spark, folder, "submissions"), "arrival_no")


def stream_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Build vocabularies from incoming forms and flag terms not in the training vocabularies."""
    job = forms.TermCounts(
        spark, scratch_path(spark, "terms"), StoredCodebook(spark, folder)
    )
    counts = replay_table(job, read_table(spark, folder, "submissions"), "arrival_no")
    # The broadcast side has at most `MAX_TERMS` rows per question.
    train_vocab = broadcast(
        text_vocabulary(spark, folder).select("question", "term", "term_index")
    )
    joined_df = top_terms(counts, MAX_TERMS).join(
        train_vocab, ["question", "term"], "left"
    )
    return joined_df.select(*counts.columns, col("term_index").isNull().alias("is_new"))


def stream_daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the incoming forms per day that are complete, are empty or need rating imputation."""
    codebook = StoredCodebook(spark, folder)
    job = forms.DailyCompleteness(spark, scratch_path(spark, "completeness"), codebook)
    return replay_table(job, read_table(spark, folder, "submissions"), "arrival_no")


def stream_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Update each run's metrics as its predictions are logged."""
    responses = read_table(spark, folder, "responses")
    codebook = StoredCodebook(spark, folder)
    job = runs.RunMetrics(
        spark, scratch_path(spark, "run-metrics"), responses, codebook
    )
    return replay_table(job, read_table(spark, folder, "run_predictions"), "scored_at")


def stream_leak_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert whenever a student appears in two splits of a running experiment."""
    responses = read_table(spark, folder, "responses")
    job = runs.LeakAlerts(spark, scratch_path(spark, "leak-alerts"), responses)
    return replay_table(job, read_table(spark, folder, "run_predictions"), "scored_at")
