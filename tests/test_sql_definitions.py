"""Tests that each query with a SQL definition matches it and uses a scalable physical plan."""

import importlib
import importlib.util

import pytest

from formlearn.plans.catalog import all_queries
from tests.support import assert_same_rows, run_duckdb_query, get_physical_plan

QUERIES = all_queries()


def _get_sql_definition(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if _get_sql_definition(name)]
)
def test_query_matches_sql_definition(spark, awkward, name):
    result_df = QUERIES[name](spark, awkward)
    plan = get_physical_plan(result_df)
    assert not any(
        operator in plan
        for operator in ("Cartesian", "NestedLoopJoin", "BatchEvalPython")
    )
    assert_same_rows(result_df, run_duckdb_query(awkward, _get_sql_definition(name)))
