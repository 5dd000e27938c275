"""Shared test helpers for sample tables, survey data, DuckDB queries and result comparison."""

import contextlib
import io
import itertools
import math
import os
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from formlearn.codebook import Codebook, Question
from formlearn.runtime import create_local_df
from formlearn.schema import (
    ANSWERS,
    MULTISELECTS,
    RATINGS,
    SURVEY_COLUMNS,
    TABLE_SCHEMAS,
    TEXTS,
)
from formlearn.sources import files


def get_sample_folder(name: str) -> str:
    """Return the path of a sample dataset, such as "sf0.01", under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def run_duckdb_query(folder: str, query: str) -> pa.Table:
    """Run SQL in DuckDB with the Parquet tables in `folder` registered as views."""
    with duckdb.connect(config={"memory_limit": "8GB", "temp_directory": ""}) as conn:
        for table_path in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return conn.sql(query).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values so rounding can't affect the order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert column names and rows match, ignoring row order. Doubles may differ by about 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for row, expected_row in zip(to_sorted_rows(actual), to_sorted_rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-12, abs_tol=1.5e-9)
    return actual == wanted


# This survey and all answers in the tests are synthetic.
CODEBOOK = Codebook(
    missing_tokens=("", "N/A", "1.#IND"),
    stop_words=("the", "and"),
    options=("Sums", "Notes (e.g. letters, cafés)", "Code"),
    basic_options=("Sums", "Code"),
    questions=[
        Question(
            name,
            f'On "{name}", i.e. what?' if name in ANSWERS else name,
            name not in TEXTS,
        )
        for name in SURVEY_COLUMNS
    ],
)

_DEFAULT_FORM = {
    **dict.fromkeys(RATINGS, "3 - Sometimes"),
    **dict.fromkeys(MULTISELECTS, "Sums"),
    **dict.fromkeys(TEXTS, "plain words"),
    "label": "a",
}


def make_responses(spark: SparkSession, *forms: dict) -> DataFrame:
    """Build one response per form, defaulting to complete answers and a distinct student ID."""
    records = [
        {"row_id": row_id, "student_id": row_id, **_DEFAULT_FORM, **form}
        for row_id, form in enumerate(forms, 1)
    ]
    rows = [
        [record[name] for name in ("row_id", *SURVEY_COLUMNS)] for record in records
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["responses"])


def column(df: DataFrame, expr: Column | str, order_by: str = "row_id") -> list:
    return [row[0] for row in df.orderBy(order_by).select(expr).collect()]


def make_vector_df(spark: SparkSession, ids, labels, vectors: np.ndarray) -> DataFrame:
    rows = zip(map(int, ids), map(str, labels), vectors.astype(float).tolist())
    return create_local_df(
        spark, rows, "row_id bigint, label string, features array<double>"
    )


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextlib.contextmanager
def stopped_before_commit(after: int = 0):
    """Allow `after` commits, then inject and expect a failure that leaves written data uncommitted."""
    write_text = files.write_text
    attempts = itertools.count()

    def failing_write_text(spark: SparkSession, path: str, text: str) -> None:
        if "/_finished/" in path and next(attempts) >= after:
            raise InterruptedError("stopped by the test")
        write_text(spark, path, text)

    with mock.patch.object(files, "write_text", failing_write_text):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextlib.contextmanager
def spark_setting(spark: SparkSession, key: str, value):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
