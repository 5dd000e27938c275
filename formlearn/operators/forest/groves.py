"""Score with a forest that is too large to broadcast, but whose trees each fit in task memory.

Each tile pairs a row bucket (`lane`) with a group of consecutive trees (`grove`). A task keeps the
rows and their vote totals in memory and streams the trees one block at a time. There are only
enough tree groups to keep all cores busy, so row and vote replication doesn't grow with tree size.
Rows and nodes are shuffled as opaque, serialized Arrow batches (`parcel`).
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from formlearn.operators.forest.model import Forest
from formlearn.operators.forest.walking import TRAVERSAL_COLUMNS, Ballot
from formlearn.operators.joins import MAX_TILE_TASKS
from formlearn.operators.matrices import (
    pack_rows,
    pack_sparse,
    iter_slices,
    to_matrix,
    unpack_rows,
    unpack_sparse,
    with_columns,
)
from formlearn.runtime import materialize

Batches = Iterator[pa.RecordBatch]

_TILES_PER_CORE = 2
_VALUES_PER_STEP = 2**19
_TRAVERSALS_PER_STEP = 2**14


def predict_by_tree_block(
    forest: Forest,
    df: DataFrame,
    aggregator: Ballot,
    trees_per_block: int,
    bucket_bytes: int,
) -> DataFrame:
    """Replace `features` with the aggregator's output, one row per input row and forest setting."""
    width = forest.width
    passthrough_schema = df.drop("features").schema
    group_aggregator = aggregator.for_any_size()
    n_votes = group_aggregator.n_cuts * (len(aggregator.labels) + 1)
    queries = materialize(_to_sparse_queries(df, width))
    n_bytes = queries.agg(F.sum(octet_length("vector") + 8 * (n_votes + 3))).first()[0]
    n_buckets = math.ceil((n_bytes or 1) / bucket_bytes)
    n_tiles = _TILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    tree_groups = _group_trees(aggregator.sizes, math.ceil(n_tiles / n_buckets))
    size_idx_by_group = np.searchsorted(
        aggregator.sizes, [group.start for group in tree_groups]
    )

    def score_tiles(batches: Batches) -> Batches:
        records = (record for batch in batches for record in zip(*batch.columns))
        for tile, tile_records in groupby(records, itemgetter(0)):
            tables = (
                _deserialize_batches(map(itemgetter(2), run))
                for _, run in groupby(tile_records, itemgetter(1))
            )
            bucket = next(tables)
            if "visitor" not in bucket.column_names:
                continue
            votes = np.zeros((len(bucket), n_votes))
            for block in tables:
                _add_votes(votes, bucket, block, group_aggregator, width)
            query_ids = bucket["visitor"].to_numpy()
            size_idx = np.full(
                len(bucket), size_idx_by_group[tile.as_py() // n_buckets]
            )
            for row_slice in iter_slices(len(bucket), _VALUES_PER_STEP // n_votes):
                columns = [
                    query_ids[row_slice],
                    size_idx[row_slice],
                    pack_rows(votes[row_slice]),
                ]
                yield pa.record_batch(columns, ["visitor", "size_no", "votes"])

    def predict_from_votes(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(
                len(batch), _VALUES_PER_STEP // (len(tree_groups) * n_votes)
            ):
                chunk = batch[row_slice]
                size_idx, votes = chunk["votes"].flatten().flatten()
                indexes = (
                    pc.list_parent_indices(chunk["votes"]).to_numpy(),
                    size_idx.to_numpy(),
                )
                totals = np.zeros((len(chunk), len(aggregator.sizes), n_votes))
                np.add.at(totals, indexes, unpack_rows(votes, np.float64, n_votes))
                yield aggregator.decide(
                    chunk.drop_columns("votes"), aggregator.over_sizes(totals)
                )

    query_vectors = queries.select(
        "visitor", "vector", *(["row_id"] if aggregator.out_of_bag else [])
    )
    tiles = _tiles(query_vectors, n_buckets, forest.nodes, tree_groups, trees_per_block)
    partial_votes = materialize(
        tiles.mapInArrow(score_tiles, "visitor bigint, size_no bigint, votes binary")
    )
    votes_by_query = partial_votes.groupBy("visitor").agg(
        expr("collect_list(struct(size_no, votes)) AS votes")
    )
    joined = queries.join(votes_by_query, "visitor").select(
        *passthrough_schema.names, "votes"
    )
    return joined.mapInArrow(
        predict_from_votes, f"{passthrough_schema.toDDL()}, {aggregator.fields}"
    )


def _to_sparse_queries(df: DataFrame, width: int) -> DataFrame:
    """Replace `features` with a sparse `vector` and add a unique query ID (`visitor`)."""

    def pack_features(batches: Batches) -> Batches:
        for batch in batches:
            vectors = pack_sparse(to_matrix(batch["features"], width))
            yield with_columns(batch.drop_columns("features"), vector=vectors)

    packed = df.mapInArrow(
        pack_features, f"{df.drop('features').schema.toDDL()}, vector binary"
    )
    return packed.withColumn("visitor", monotonically_increasing_id())


def _group_trees(forest_sizes: np.ndarray, n_groups: int) -> list[range]:
    """Split tree IDs into about `n_groups` ranges that never cross a `forest_sizes` boundary."""
    max_group_size = math.ceil(forest_sizes[-1] / n_groups)
    id_ranges = [
        range(prev_size + 1, size + 1)
        for prev_size, size in pairwise([0, *forest_sizes])
    ]
    return [
        ids[id_slice]
        for ids in id_ranges
        for id_slice in iter_slices(len(ids), max_group_size)
    ]


def _tiles(
    queries: DataFrame,
    n_buckets: int,
    nodes: DataFrame,
    tree_groups: list[range],
    trees_per_block: int,
) -> DataFrame:
    """Build `(tile, block, parcel)` rows, sorted by tile and block within each partition.

    Block 0 holds the tile's row bucket. Its node blocks follow, each keyed by its first tree ID.
    """
    block_starts = np.array(
        [tree_id for group in tree_groups for tree_id in group[::trees_per_block]]
    )
    group_starts = [group.start for group in tree_groups]

    def get_bucket_ids(batch: pa.RecordBatch) -> np.ndarray:
        return batch["visitor"].to_numpy() % n_buckets

    def get_block_ids(batch: pa.RecordBatch) -> np.ndarray:
        return block_starts[
            np.searchsorted(block_starts, batch["tree_id"].to_numpy(), "right") - 1
        ]

    buckets = _serialize_by_key(queries, "lane", get_bucket_ids).selectExpr(
        "*", "0L AS block", f"explode(sequence(0L, {len(tree_groups) - 1})) AS grove"
    )
    group_idx = (
        F.size(F.filter(lit(group_starts), lambda start: start <= col("block"))) - 1
    )
    trees = _serialize_by_key(
        nodes.select(*TRAVERSAL_COLUMNS), "block", get_block_ids
    ).withColumn("grove", group_idx)
    trees = trees.selectExpr("*", f"explode(sequence(0L, {n_buckets - 1})) AS lane")
    n_tasks = min(n_buckets * len(tree_groups), MAX_TILE_TASKS)
    return (
        buckets.unionByName(trees)
        .selectExpr(f"grove * {n_buckets} + lane AS tile", "block", "parcel")
        .repartitionById(n_tasks, expr(f"int(tile % {n_tasks})"))
        .sortWithinPartitions("tile", "block")
    )


def _serialize_by_key(
    df: DataFrame, key_col: str, key_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Group each batch's rows by key and serialize each group to Arrow IPC bytes (`parcel`)."""

    def serialize(batches: Batches) -> Batches:
        for batch in batches:
            keys = key_fn(batch)
            order = np.argsort(keys, kind="stable")
            unique_keys, starts = np.unique(keys[order], return_index=True)
            for key, row_idx in zip(unique_keys, np.split(order, starts[1:])):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as writer:
                    writer.write_batch(batch.take(row_idx))
                yield pa.record_batch(
                    [[key], [sink.getvalue().to_pybytes()]], [key_col, "parcel"]
                )

    return df.mapInArrow(serialize, f"{key_col} bigint, parcel binary")


def _deserialize_batches(payloads: Iterable[pa.BinaryScalar]) -> pa.Table:
    return pa.concat_tables(
        pa.ipc.open_stream(payload.as_py()).read_all() for payload in payloads
    )


def _add_votes(
    votes: np.ndarray, bucket: pa.Table, block: pa.Table, aggregator: Ballot, width: int
) -> None:
    trees = aggregator.link(block)
    roots = np.flatnonzero(trees.node_no == 1)
    values_per_row = max(
        width, votes.shape[1], aggregator.n_cells * (len(aggregator.labels) + 1)
    )
    chunk_size = min(
        _TRAVERSALS_PER_STEP // max(1, len(roots)), _VALUES_PER_STEP // values_per_row
    )
    for row_slice in iter_slices(len(bucket), chunk_size):
        chunk = bucket[row_slice]
        row_idx, tree_idx = aggregator.voters(chunk, trees.tree_id[roots])
        chunk_votes, _ = aggregator.walk(
            trees, unpack_sparse(chunk["vector"], width), row_idx, roots[tree_idx]
        )
        votes[row_slice] += chunk_votes.reshape(len(chunk), -1)
