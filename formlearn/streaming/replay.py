"""Backfill a streaming job by replaying an archived table in arrival order.

The archive is written to an input directory in a few chunks. After each chunk the job resumes from
its checkpoint, processes the available data and stops, just as it would in a scheduled run.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formlearn.sources import exports
from formlearn.streaming.base import StreamJob
from formlearn.streaming.forms import ExportIngest

N_DELIVERIES = 3
FILES_PER_BATCH = 20_000


def split_into_deliveries(
    archive_df: DataFrame, arrival_col: str, n_chunks: int = N_DELIVERIES
) -> Iterator[DataFrame]:
    """Split `archive_df` into roughly equal chunks by `arrival_col`, which must be non-null."""
    sort_key = col(arrival_col).cast("double")
    probabilities = [i / n_chunks for i in range(1, n_chunks)]
    boundaries = archive_df.select(sort_key.alias("place")).approxQuantile(
        "place", probabilities, 0.001
    )
    for start, end in zip([-float("inf"), *boundaries], [*boundaries, float("inf")]):
        yield archive_df.filter((sort_key > start) & (sort_key <= end))


def replay_table(job: StreamJob, archive_df: DataFrame, arrival_col: str) -> DataFrame:
    """Stream the rows of `archive_df` through `job` and return its result."""
    input_dir = f"{job.path}/inbox"
    reader = job.spark.readStream.schema(archive_df.schema)
    for chunk_df in split_into_deliveries(archive_df, arrival_col):
        chunk_df.write.mode("append").parquet(input_dir)
        job.catch_up(
            reader.option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(input_dir)
        )
    return job.read()


def replay_exports(job: ExportIngest, archive_df: DataFrame) -> DataFrame:
    """Stream a table of exports through `job`, one file per export, and return its result."""
    input_dir = f"{job.path}/inbox"
    for chunk_df in split_into_deliveries(archive_df, "file_id"):
        exports.land_exports(chunk_df, input_dir)
        job.load_new(input_dir)
    return job.read()
