"""Readers for a directory of survey tables, each stored as `<name>.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from formlearn.codebook import Codebook, Question
from formlearn.runtime import collect_bounded, spread
from formlearn.schema import TABLE_SCHEMAS

MAX_LOOKUP_ROWS = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema declared for it in `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like `read_table`, but repartition small inputs so that per-row work uses every core."""
    df = read_table(spark, folder, name)
    return spread(df, df.columns[0])


def read_existing_columns(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like `read_repartitioned`, but infer the schema, so missing columns are absent, not null."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return spread(df, df.columns[0])


class StoredCodebook(Codebook):
    """A codebook backed by the lookup tables in a directory. Each table is loaded lazily.

    Tables are collected to the driver, so one with more than `max_rows` rows raises an error.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_rows: int = MAX_LOOKUP_ROWS
    ):
        self._max_rows = max_rows
        self._spark = spark
        self._folder = folder

    def _lookup(self, name: str) -> list[Row]:
        df = read_table(self._spark, self._folder, name)
        return sorted(collect_bounded(df, self._max_rows, f"rows in {name}"))

    @cached_property
    def missing_tokens(self) -> list[str]:
        return [row.token for row in self._lookup("missing_tokens")]

    @cached_property
    def stop_words(self) -> list[str]:
        return [row.word for row in self._lookup("stop_words")]

    @cached_property
    def questions(self) -> list[Question]:
        return [Question(*row) for row in self._lookup("questions")]

    @cached_property
    def _task_options(self) -> list[Row]:
        return self._lookup("task_options")

    @property
    def options(self) -> list[str]:
        return [row.option_text for row in self._task_options]

    @property
    def basic_options(self) -> list[str]:
        return [row.option_text for row in self._task_options if row.is_basic]
