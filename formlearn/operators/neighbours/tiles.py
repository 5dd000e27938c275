"""Exact nearest neighbour search over a training set of any size, in a few rounds of large tiles.

With well over a hundred features, spatial pruning is ineffective, so every query is compared with
every block. The search minimizes shuffle volume instead: vectors are sparse-encoded, queries are
deduplicated, and one tile serves all views. Each query also carries its current k-th distance, and
tiles return only closer matches. Blocks are random samples, so after m blocks the next yields about
k / m such matches. A round at most quadruples the blocks searched, and so returns up to about 3k
matches per query. Later rounds search a fixed number of blocks to cap query replication.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formlearn.operators.joins import MAX_TILE_TASKS, salted_join, visit_blocks
from formlearn.operators.matrices import pack_sparse, to_matrix, with_columns
from formlearn.operators.neighbours import hit_lists
from formlearn.operators.neighbours.block import View
from formlearn.operators.neighbours.sides import Side
from formlearn.operators.ranking import first_per_group
from formlearn.runtime import materialize

_HITS_PER_TILE = 2**22
_GROWTH_PER_ROUND = 4
_MAX_BLOCKS_PER_ROUND = 64
# Tile runtime is quadratic in this value, and all of that work is redone if an executor is lost.
_MAX_PARTS_PER_SIDE = 4
# With smaller lanes (query batches), unpacking the block would dominate the runtime.
_MAX_LANES_PER_PART = 16
# Per-row memory overhead in a task, excluding the vector: ids, label and bounds.
_ROW_BYTES = 64


class TileIndex:
    """The `n_rows` rows `(row_id, label, features)` of `train`, materialized in hashed blocks.

    A block uses the memory of `block_rows` dense rows, so it holds more rows if they are sparse.
    """

    def __init__(
        self, train: DataFrame, k: int, width: int, n_rows: int, block_rows: int
    ):
        self._k = k
        self._width = width
        self._dense_rows = block_rows
        packed_df = materialize(pack_features(train, width))
        self._n_blocks = math.ceil(n_rows / self._side_rows(packed_df))
        self._blocks = packed_df.withColumn(
            "block", pmod(xxhash64("row_id"), self._n_blocks)
        )

    def search(self, queries: DataFrame, views: Sequence[View]) -> DataFrame:
        """Return the `neighbours` of each query for each `view_no`."""
        search_args = self._k, self._width, self._dense_rows

        def search_round(
            batch_size: int, n_queries: int, query_df: DataFrame, blocks: range
        ) -> DataFrame:
            # Use smaller query batches in rounds with few blocks to keep every core busy.
            cores = query_df.sparkSession.sparkContext.defaultParallelism
            rows_per_task = math.ceil(
                n_queries / min(cores, math.ceil(3 * cores / len(blocks)))
            )
            batch_size = min(
                batch_size, max(rows_per_task, self._dense_rows // _MAX_LANES_PER_PART)
            )
            probes = query_df.withColumn("block", _each_of(blocks))
            train_df = self._blocks.where(col("block").between(blocks[0], blocks[-1]))
            return search_blocks(probes, train_df, views, *search_args, batch_size)

        def find_neighbours(distinct_df: DataFrame) -> DataFrame:
            query_df = materialize(distinct_df)
            batch_size = min(
                self._side_rows(query_df), 1 + _HITS_PER_TILE // (self._k * len(views))
            )
            search_fn = partial(search_round, batch_size, query_df.count())
            return self._in_rounds(query_df, search_fn, self._n_blocks)

        return search_distinct_vectors(queries, self._width, find_neighbours)

    def search_own(self, rows: DataFrame) -> DataFrame:
        """Return the `neighbours` of training rows, including self-matches.

        Distances are symmetric, so only half the tiles are needed. Each block is paired with those
        up to halfway around a ring of blocks, and a tile returns matches for both of its blocks.
        """
        train_df = self._blocks.withColumn("visitor", col("row_id"))
        neighbours_df = self._in_rounds(train_df, self._meet, self._n_blocks // 2 + 1)
        hashed_df = train_df.select("visitor", _vector_hash().alias("digest"))
        deduped_df = neighbours_df.join(
            first_per_group(hashed_df, ["digest"], ["visitor"]), "visitor"
        )
        neighbours_by_hash = deduped_df.selectExpr("digest AS visitor", "neighbours")
        return search_distinct_vectors(rows, self._width, lambda _: neighbours_by_hash)

    def _side_rows(self, packed_df: DataFrame) -> int:
        """Return the number of rows per tile side, based on the mean sparse vector size."""
        n_rows, mean_bytes = packed_df.agg(
            count("*"), avg(octet_length("vector"))
        ).first()
        memory_cap = int(
            (8 * self._width + _ROW_BYTES) / ((mean_bytes or 0) + _ROW_BYTES)
        )
        # Cap the side size so that there is still at least one tile per core.
        cores = packed_df.sparkSession.sparkContext.defaultParallelism
        parallelism_cap = n_rows // (self._dense_rows * math.ceil(math.sqrt(cores)))
        return self._dense_rows * max(
            1, min(memory_cap, parallelism_cap, _MAX_PARTS_PER_SIDE)
        )

    def _in_rounds(
        self,
        query_df: DataFrame,
        search_fn: Callable[[DataFrame, range], DataFrame],
        n_steps: int,
    ) -> DataFrame:
        top_k = hit_lists.merged(search_fn(query_df, range(1)), self._k)
        start = 1
        while start < n_steps:
            stop = min(
                n_steps, start * _GROWTH_PER_ROUND, start + _MAX_BLOCKS_PER_ROUND
            )
            top_k = materialize(top_k)
            steps = range(start, stop)
            bounded = materialize(
                hit_lists.with_distance_bounds(query_df, top_k, self._k)
            )
            top_k = hit_lists.merged(top_k.union(search_fn(bounded, steps)), self._k)
            start = stop
        return hit_lists.to_neighbours(top_k)

    def _meet(self, train_df: DataFrame, offsets: range) -> DataFrame:
        """Compare each block with the blocks at the given ring `offsets` and return match lists."""
        search_args = (self._k, self._width, self._dense_rows)
        n_blocks = self._n_blocks
        schema = hit_lists.match_list_schema(train_df, train_df)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def search_tile(rows: pa.Table) -> pa.Table:
            match_lists = [
                table.cast(arrow_schema) for table in _mutual_hits(rows, *search_args)
            ]
            return pa.concat_tables([arrow_schema.empty_table(), *match_lists])

        host_expr = (
            f"explode(array_distinct(array(block, pmod(block - offset, {n_blocks}))))"
        )
        n_tasks = min(n_blocks * len(offsets), MAX_TILE_TASKS)
        return (
            train_df.withColumn("offset", _each_of(offsets))
            .withColumn("host", expr(host_expr))
            # Blocks directly opposite each other in the ring would otherwise be paired twice.
            .where(f"2 * offset < {n_blocks} OR host < offset")
            .withColumn("task", expr(f"int((offset * {n_blocks} + host) % {n_tasks})"))
            .repartitionById(n_tasks, "task")
            .groupBy("task", "host", "offset")
            .applyInArrow(search_tile, schema)
        )


def _mutual_hits(rows: pa.Table, k: int, width: int, dense_rows: int) -> list[pa.Table]:
    is_left = pc.field("block") == pc.field("host")
    left = rows.filter(is_left)
    right = rows.filter(~is_left)
    make_side = partial(
        Side, k=k, width=width, dense_rows=dense_rows, view=range(width)
    )
    if rows["offset"][0].as_py() == 0:
        return [make_side(left).meet_itself()]
    return make_side(left).meet(make_side(right)) if len(left) and len(right) else []


def _each_of(numbers: range) -> Column:
    return expr(f"explode(sequence({numbers[0]}L, {numbers[-1]}L))")


def _vector_hash() -> Column:
    return unhex(md5("vector"))


def pack_features(rows: DataFrame, width: int) -> DataFrame:
    """Replace `features` with a sparse-encoded binary `vector` column."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = pack_sparse(to_matrix(batch["features"], width))
            yield with_columns(batch.drop_columns("features"), vector=vectors)

    return rows.mapInArrow(
        pack_batches, f"{rows.drop('features').schema.toDDL()}, vector binary"
    )


def search_distinct_vectors(
    queries: DataFrame, width: int, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run `search_fn` on deduplicated `(visitor, vector)` rows and join back to every query."""
    key_cols = {"visitor": _vector_hash(), "_spread": monotonically_increasing_id()}
    keyed_df = materialize(pack_features(queries, width).withColumns(key_cols))
    results_df = search_fn(keyed_df.select("visitor", "vector").distinct())
    return salted_join(
        keyed_df.drop("vector"), results_df, ["visitor"], "_spread"
    ).drop(*key_cols)


def search_blocks(
    probes: DataFrame,
    blocks: DataFrame,
    views: Sequence[View],
    k: int,
    width: int,
    dense_rows: int,
    batch_size: int | None = None,
) -> DataFrame:
    """Return the `k` nearest rows within any `bounds` for each query-block pair and view.

    A tile unpacks `dense_rows` rows per side at a time and handles `batch_size` queries, which
    defaults to `dense_rows`.
    """

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        match_lists = []
        for view_no, view in enumerate(views):
            side_args = k, width, dense_rows, view, view_no
            match_lists.append(
                Side(queries, *side_args).visit(Side(candidates, *side_args))
            )
        return pa.concat_tables(match_lists)

    schema = hit_lists.match_list_schema(probes, blocks)
    return visit_blocks(probes, blocks, search_tile, schema, batch_size or dense_rows)
