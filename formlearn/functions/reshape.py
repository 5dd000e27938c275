"""Expressions for unpivoting columns and selecting vector elements."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, arrays_zip, get, inline, transform

from formlearn.functions.literals import int_array, string_array


def explode_by_question(values: Mapping[str, Column], value_name: str) -> Column:
    """Unpivot `values` into one `(question, value_name)` row per entry."""
    pairs = arrays_zip(string_array(values), array(*values.values()))
    return inline(pairs).alias("question", value_name)


def select_elements(array_col: str, indices: Sequence[int]) -> Column:
    """Select the elements of an array column at the given zero-based indices."""
    return transform(int_array(indices), lambda index: get(array_col, index))
