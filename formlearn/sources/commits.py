"""Atomic writes that never overwrite or delete earlier output.

In a `CommitLog`, every write goes to a new subdirectory and is committed only once its marker file
exists. An interrupted job leaves earlier output readable, and nothing is renamed, which suits
object stores. A `RunOutputStore` holds the outputs of a single run under fixed names. Concurrent
jobs must not write to the same directory.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from formlearn.runtime import create_local_df
from formlearn.sources import files

_MARKERS = "_finished"


class CommitLog:
    """A directory of numbered commits.

    Use `latest` when each commit supersedes the previous one, and `read` when commits append rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def finished(self) -> dict[int, str]:
        """Return completed commit paths by ascending commit number, ignoring duplicate numbers."""
        paths: dict[int, str] = {}
        for name in files.list_names(self.spark, f"{self.path}/{_MARKERS}"):
            paths.setdefault(int(name.partition("-")[0]), f"{self.path}/{name}")
        return paths

    def latest(self) -> str:
        """Return the path of the latest completed commit."""
        paths = self.finished()
        if not paths:
            raise FileNotFoundError(f"No finished output in {self.path}.")
        return paths[max(paths)]

    @contextmanager
    def commit(self, commit_no: int | None = None) -> Iterator[str]:
        """Yield a new output path, and commit it if the block exits without an error.

        `commit_no` defaults to the next in sequence. A stream passes its batch number, so that
        replaying a batch after a restart doesn't duplicate its rows.
        """
        if commit_no is None:
            commit_no = max(self.finished(), default=0) + 1
        name = f"{commit_no:010d}-{uuid.uuid4().hex[:12]}"
        yield f"{self.path}/{name}"
        files.write_text(self.spark, f"{self.path}/{_MARKERS}/{name}", "")

    def read(self, table: str, schema: str) -> DataFrame:
        """Read the Parquet table `table` across all completed commits."""
        paths = [f"{path}/{table}" for path in self.finished().values()]
        return read_parquet_folders(self.spark, paths, schema)


class RunOutputStore:
    """The outputs of one run, each published to a fixed path only once it is complete.

    `digest` identifies the run's inputs and settings. A rerun with the same digest writes only the
    missing outputs. A non-empty directory without this run's marker raises `FileExistsError`.
    """

    def __init__(self, spark: SparkSession, path: str, digest: str):
        self.spark, self.path = spark, path.rstrip("/")
        run_marker = f"_run-{digest}"
        existing_names = files.list_names(spark, path)
        if not existing_names:
            files.write_text(spark, f"{self.path}/{run_marker}", "")
        elif run_marker not in existing_names:
            raise FileExistsError(
                f"{path} holds other output; this run needs a folder of its own."
            )

    def write(self, name: str, writer: Callable[[str], None]) -> str:
        """Stage output `name` with `writer` and publish it, unless it exists. Return its path."""
        path = f"{self.path}/{name}"
        if not files.exists(self.spark, path):
            staging_path = f"{self.path}/{uuid.uuid4().hex}._COPYING_"
            writer(staging_path)
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, staging_path)
            if not fs.rename(
                hadoop_path, files.resolve_hadoop_path(self.spark, path)[1]
            ):
                raise OSError(f"Could not rename {staging_path} to {path}.")
        return path


def checksum_aggregates(df: DataFrame) -> list[Column]:
    """Return count and XOR-hash aggregates: an order-independent checksum if rows are distinct."""
    return [count("*"), bit_xor(xxhash64(*df.columns))]


def compute_digest(*inputs: object) -> str:
    """Return a short, deterministic hash of the given DataFrames and settings."""
    components = [
        (
            tuple(value.agg(*checksum_aggregates(value)).first())
            if isinstance(value, DataFrame)
            else value
        )
        for value in inputs
    ]
    return hashlib.sha256(repr(components).encode()).hexdigest()[:16]


def read_parquet_folders(
    spark: SparkSession, paths: Iterable[str], schema: str
) -> DataFrame:
    """Read zero or more Parquet directories into one DataFrame."""
    paths = list(paths)
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )
