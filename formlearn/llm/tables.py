"""Helpers for reading corpus tables and persisting an operator's large intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from formlearn.runtime import default_setting, scratch_path
from formlearn.session import ARROW_BATCH_BYTES, RECOMMENDED_SETTINGS
from formlearn.sources import files

_SMALL_BYTES_PER_CORE = 16 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows may be megabytes long, so Parquet must start checking the row group size at the first row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def read_corpus(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning across all cores if it has only a few small files.

    This is the entry point for the built-in jobs. If the session has no Arrow batch size
    configured, it is set to the value that `build_session` recommends for long texts.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, RECOMMENDED_SETTINGS[ARROW_BATCH_BYTES])
    path = f"{directory}/{name}.parquet"
    df = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    has_few_files = len(df.inputFiles()) < n_cores
    if (
        not has_few_files
        or files.get_size_bytes(spark, path) > n_cores * _SMALL_BYTES_PER_CORE
    ):
        return df
    return df.repartition(n_cores, df[0])


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to Parquet, by default in the shared scratch directory, and read it back.

    The upstream shuffle files are no longer needed, so Spark cleans them up immediately.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    with default_setting(spark, _SHUFFLE_CLEANUP, "true"):
        df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared scratch directory and delete it on exit."""
    path = files.ensure_folder(spark, scratch_path(spark, "work"))
    try:
        yield path
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
