"""Helpers for rendering lists of values as SQL literals.

Passing a list to `isin` or `lit` makes one JVM call per element, which for a stop word list takes
longer than running the query. A SQL string sends the whole list in a single call.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SAFE_LITERAL_PATTERN = re.compile(r"[\w #/.,:<>()-]*")


def sql_name(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """Build a string literal that parses identically under any SQL parser configuration."""
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def sql_in(operand: str, values: Iterable[str]) -> str:
    """Build the predicate `operand IN (values)`, or `false` if `values` is empty."""
    literals = ", ".join(map(sql_string, values))
    return f"({operand} IN ({literals}))" if literals else "false"


def string_array(values: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    return expr(f"CAST(array({', '.join(map(sql_string, values))}) AS ARRAY<STRING>)")


def int_array(values: Iterable[int | None]) -> Column:
    """Build a literal array of integers."""
    literals = ", ".join("NULL" if value is None else f"{value:d}" for value in values)
    return expr(f"CAST(array({literals}) AS ARRAY<INT>)")
