"""Helpers for running on a cluster: checkpointing, bounded collects and parallel trials."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_FOLDER_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="formlearn-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet to allow column pruning and predicate pushdown."""
    path = scratch_path(df.sparkSession, "columns")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Larger scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small_scan = (
        df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism, key) if is_small_scan else df


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Set a Spark config for the duration of the block, unless the session already sets it."""
    already_set = spark.conf.get(name, None) is not None
    if not already_set:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if not already_set:
            spark.conf.unset(name)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """List files with one task per core. By default Spark starts one per directory or file."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_setting(spark, conf_key, spark.sparkContext.defaultParallelism)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from in-memory tuples, so the optimizer knows its exact size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def meanwhile(spark: SparkSession, func: Callable[[], object]) -> Iterator[None]:
    """Run `func` in a background thread. On exit, wait for it and propagate any exception."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(func))
        try:
            yield
        finally:
            future.result()


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 5,
) -> list[Result]:
    """Submit the Spark jobs of independent trials concurrently; return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
