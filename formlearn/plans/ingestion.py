"""Loading exports and applying edits."""

from pyspark.sql import DataFrame, SparkSession

from formlearn.jobs import ingest
from formlearn.jobs.edits import CountVectorTable, ResponseTable
from formlearn.plans.inputs import (
    stage_exports,
    stage_export_pieces,
    cast_record_no_to_int,
)
from formlearn.runtime import scratch_path
from formlearn.sources import exports
from formlearn.sources.tables import StoredCodebook, read_repartitioned, read_table
from formlearn.streaming.replay import split_into_deliveries


def _read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    questions = StoredCodebook(spark, folder).questions
    return exports.cut_into_lines(
        read_repartitioned(spark, folder, "survey_files"), questions
    )


def csv_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each export's missing or unknown columns and field count mismatches before loading."""
    return exports.file_report(_read_export_lines(spark, folder))


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files and records that ingestion would reject, with reasons, for senders to fix."""
    return cast_record_no_to_int(exports.quarantined(_read_export_lines(spark, folder)))


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load all export files into one typed response table and return it."""
    input_dir = stage_exports(spark, folder)
    output_dir = scratch_path(spark, "ingest")
    path = ingest.ingest_exports(
        spark, input_dir, StoredCodebook(spark, folder), output_dir
    )
    records = spark.read.schema(exports.RECORD_SCHEMA).parquet(f"{path}/records")
    return cast_record_no_to_int(records)


def large_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load a campus-wide export too large for one task to parse, keeping student ids as strings."""
    input_dir = stage_export_pieces(spark, folder)
    output_dir = scratch_path(spark, "ingest")
    path = ingest.ingest_exports(
        spark, input_dir, StoredCodebook(spark, folder), output_dir, text_ids=True
    )
    return spark.read.parquet(f"{path}/records").drop("file_name")


def csv_reload_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports in two batches, keeping the latest records for each file name."""
    codebook = StoredCodebook(spark, folder)
    table = ingest.LatestExports(spark, scratch_path(spark, "latest-exports"), codebook)
    for batch in split_into_deliveries(
        read_repartitioned(spark, folder, "survey_files"), "file_id", 2
    ):
        table.load(batch)
    return cast_record_no_to_int(table.read())


def response_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all updates, inserts and deletes into a stored copy of the responses."""
    table = ResponseTable(spark, scratch_path(spark, "responses"))
    table.create(read_table(spark, folder, "responses"))
    table.apply(read_table(spark, folder, "response_edits"))
    table.compact()
    return table.read()


def count_vectors_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the count vectors, then refresh them incrementally by encoding only edited responses."""
    responses = read_repartitioned(spark, folder, "responses")
    path = scratch_path(spark, "count-vectors")
    table = CountVectorTable.build(responses, StoredCodebook(spark, folder), path)
    table.apply(read_table(spark, folder, "response_edits"))
    return table.read()
