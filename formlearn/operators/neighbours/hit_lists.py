"""Tile search output: one packed match list for each query whose results the tile improves.

Each row has a query key (`visitor`), a `view_no` and three parallel arrays, which shuffles far less
data than one row per match. A query's bound is its current k-th match; only matches that rank
ahead of it are kept.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    flatten,
    get,
    sort_array,
    struct,
)

from formlearn.operators.matrices import to_lists
from formlearn.operators.neighbours.block import NeighbourMatches

_FIELDS = ("squared_distance", "row_id", "label")


class Bounds(NamedTuple):
    """Per-query distance and tie-breaking row id that a new match must rank ahead of."""

    squared_distance: np.ndarray
    row_id: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table, view_no: int) -> "Bounds":
        """Read a view's bounds from the `bounds` column. Unbounded queries accept any match."""
        if "bounds" not in queries.column_names:
            return cls(np.full(len(queries), np.inf), np.zeros(len(queries), int))
        distance, row_id = pc.list_element(queries["bounds"], view_no).flatten()
        return cls(
            distance.fill_null(np.inf).to_numpy(), row_id.fill_null(0).to_numpy()
        )


def match_list_schema(queries: DataFrame, train: DataFrame) -> str:
    key_type = dict(queries.dtypes)["visitor"]
    label_type = dict(train.dtypes)["label"]
    array_fields = f"squared_distance array<double>, row_id array<bigint>, label array<{label_type}>"
    return f"visitor {key_type}, view_no int, {array_fields}"


def to_match_lists(
    matches: NeighbourMatches,
    bounds: Bounds,
    queries: pa.Table,
    train: pa.Table,
    view_no: int,
) -> pa.Table:
    """Pack the matches that rank ahead of their query's bound into `match_list_schema` rows."""
    kth_distance, kth_id = (values[matches.query] for values in bounds)
    has_lower_id = train["row_id"].to_numpy()[matches.row] < kth_id
    in_bounds = (matches.squared_distance < kth_distance) | (
        matches.squared_distance == kth_distance
    ) & has_lower_id
    query, row, distance = (values[in_bounds] for values in matches)
    matched_queries, counts = np.unique_counts(query)
    values = [
        distance,
        *(train[name].take(row).combine_chunks() for name in _FIELDS[1:]),
    ]
    key_columns = [
        queries["visitor"].take(matched_queries),
        np.full(len(matched_queries), view_no, np.int32),
    ]
    list_columns = [to_lists(column, counts) for column in values]
    return pa.table([*key_columns, *list_columns], ["visitor", "view_no", *_FIELDS])


def merged(match_lists: DataFrame, k: int) -> DataFrame:
    """Merge match lists into one per query and view, keeping the `k` nearest matches."""
    grouped = match_lists.repartition("visitor").groupBy("visitor", "view_no")
    matches = flatten(collect_list(arrays_zip(*_FIELDS)))
    top_k = grouped.agg(F.slice(sort_array(matches), 1, k).alias("hits"))
    return top_k.select("visitor", "view_no", *(f"hits.{name}" for name in _FIELDS))


def with_distance_bounds(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Add a `bounds` column with each query's current k-th match per view, from `merged` lists."""
    kth_match = struct(
        *(get(name, k - 1).alias(name) for name in Bounds._fields)
    ).alias("last")
    bounds_by_view = sort_array(collect_list(struct("view_no", kth_match)))["last"]
    bounds = top_k.groupBy("visitor").agg(bounds_by_view.alias("bounds"))
    return queries.join(bounds.hint("merge"), "visitor", "left")


def to_neighbours(top_k: DataFrame) -> DataFrame:
    """Return `visitor`, `view_no` and the `neighbours` array used for voting."""
    return top_k.select("visitor", "view_no", arrays_zip(*_FIELDS).alias("neighbours"))
