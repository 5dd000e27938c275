"""Forest inference, with the execution strategy chosen by measured model size.

A forest within the broadcast limit is broadcast, which avoids a shuffle. A larger one stays
partitioned and is scored in blocks of trees. If even a single tree is too large for a task, rows
are shuffled to the branches they reach, one tier at a time, and their partial votes are summed.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    transform,
    xxhash64,
)

from formlearn.operators.forest.groves import predict_by_tree_block
from formlearn.operators.forest.model import BRANCH_HEIGHT, Forest
from formlearn.operators.forest.settings import ForestSettings, covering_settings
from formlearn.operators.forest.walking import (
    TRAVERSAL_COLUMNS,
    Ballot,
    LinkedNodes,
    locate,
)
from formlearn.operators.joins import visit_blocks
from formlearn.operators.matrices import (
    pack_rows,
    pack_sparse,
    iter_slices,
    to_lists,
    to_matrix,
    unpack_rows,
    unpack_sparse,
    with_columns,
)
from formlearn.runtime import materialize

MAX_BROADCAST_BYTES = 192 * 2**20

_BYTES_PER_NODE = 56
_WALKS_PER_STEP = 2**16
_BUCKET_BYTES = 256 * 2**20
_ENTRIES_FIELD = "entries array<struct<tree_id: bigint, node_no: bigint>>"


def predict(forest: Forest, df: DataFrame, out_of_bag: bool = False) -> DataFrame:
    """Predict the label with the highest mean leaf probability across the trees.

    Replaces `features` with `prediction`, its mean `probability`, and the number of voting trees,
    `n_trees`. With `out_of_bag`, a tree votes only on training rows whose `row_id` is outside its
    bootstrap sample; a row sampled by every tree gets nulls.
    """
    return Scorer(forest, [forest.settings], out_of_bag).predict(df).drop("cut_no")


class Scorer:
    """Scores several cuts (truncated versions) of a forest at once. Reusable across batches."""

    def __init__(
        self,
        forest: Forest,
        cuts: Sequence[ForestSettings],
        out_of_bag: bool = False,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        ballot: Ballot | None = None,
    ):
        if out_of_bag and forest.is_exact:
            raise ValueError(
                "A row's id doesn't tell which trees of an exact forest drew it."
            )
        self._forest = forest.cut(covering_settings(cuts))
        self._ballot = ballot or Ballot(cuts, forest.labels, out_of_bag)
        nodes_df = self._forest.nodes
        sc = forest.nodes.sparkSession.sparkContext
        n_nodes = nodes_df.count()
        max_nodes = max_broadcast_bytes // (
            _BYTES_PER_NODE + 8 * len(self._ballot.labels)
        )
        nodes_per_core = n_nodes // sc.defaultParallelism
        self._block_nodes = 1 + min(max(nodes_per_core, max_nodes // 8), max_nodes // 2)
        self._shared = None
        if n_nodes <= max_nodes:
            linked_nodes = self._ballot.link(
                nodes_df.select(*TRAVERSAL_COLUMNS).toArrow()
            )
            self._shared = sc.broadcast(tuple(linked_nodes))
        else:
            max_tree_size = (
                nodes_df.groupBy("tree_id").count().agg(F.max("count")).first()[0]
            )
            self._trees_per_block = (1 + max_nodes // 2) // max_tree_size

    def predict(self, df: DataFrame) -> DataFrame:
        """Score like the module-level `predict`, with one row per cut, identified by `cut_no`."""
        if self._shared is not None:
            return _predict_with_broadcast(
                self._shared, df, self._ballot, self._forest.width
            )
        if n_trees := self._trees_per_block:
            return predict_by_tree_block(
                self._forest, df, self._ballot, n_trees, _BUCKET_BYTES
            )
        return _predict_by_tier(self._forest, df, self._ballot, self._block_nodes)


def _predict_with_broadcast(
    nodes_bc: Broadcast, df: DataFrame, ballot: Ballot, width: int
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = LinkedNodes(*nodes_bc.value)
        roots = np.flatnonzero(trees.node_no == 1)
        for batch in batches:
            for span in iter_slices(
                len(batch), _WALKS_PER_STEP // max(len(roots), ballot.n_cells)
            ):
                chunk = batch[span]
                row, tree = ballot.voters(chunk, trees.tree_id[roots])
                votes, _ = ballot.walk(
                    trees, to_matrix(chunk["features"], width), row, roots[tree]
                )
                yield ballot.decide(chunk.drop_columns("features"), votes)

    return df.mapInArrow(
        score_batches, f"{df.drop('features').schema.toDDL()}, {ballot.fields}"
    )


class _Tier(NamedTuple):
    """Branches rooted at one depth, and a function mapping a branch's tree and root to a block."""

    nodes: DataFrame
    block_of: Callable[[Column, Column], Column]


def _build_tiers(nodes_df: DataFrame, block_size: int) -> list[_Tier]:
    """Group branches into tiers, each hash-partitioned into blocks of about `block_size` nodes."""

    def make_partitioner(n_blocks: int) -> Callable[[Column, Column], Column]:
        return lambda tree_id, branch_no: pmod(
            xxhash64(tree_id, branch_no), lit(n_blocks)
        )

    tier = expr(f"depth div {BRANCH_HEIGHT}")
    return [
        _Tier(
            nodes_df.filter(tier == tier_no),
            make_partitioner(math.ceil(n_nodes / block_size)),
        )
        for tier_no, n_nodes in sorted(nodes_df.groupBy(tier).count().collect())
    ]


def _predict_by_tier(
    forest: Forest, df: DataFrame, ballot: Ballot, block_size: int
) -> DataFrame:
    passthrough_schema = df.drop("features").schema
    indexed_df = df.withColumn("visitor", monotonically_increasing_id())
    initial_df = materialize(_init_traversal(indexed_df, ballot, forest))

    active_df, partial_votes = initial_df, []
    for tier in _build_tiers(forest.nodes, block_size):
        if partial_votes:
            pending = partial_votes[-1].filter("size(entries) > 0").groupBy("visitor")
            entries_df = pending.agg(flatten(collect_list("entries")).alias("entries"))
            vectors_df = initial_df.select("visitor", "vector")
            active_df = materialize(entries_df.join(vectors_df, "visitor", "left"))
        partial_votes.append(_traverse_tier(active_df, tier, ballot, forest))

    # A row has at most one list of votes per tree and tier.
    by_row = reduce(DataFrame.unionByName, partial_votes).groupBy("visitor")
    votes_df = initial_df.join(
        by_row.agg(collect_list("votes").alias("votes")), "visitor", "left"
    )
    n_votes = ballot.n_cuts * (len(ballot.labels) + 1)

    def predict_from_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in iter_slices(len(batch), _WALKS_PER_STEP // ballot.n_cuts):
                chunk = batch[span]
                totals = np.zeros((len(chunk), n_votes))
                votes = unpack_rows(chunk["votes"].flatten(), np.float64, n_votes)
                np.add.at(
                    totals, pc.list_parent_indices(chunk["votes"]).to_numpy(), votes
                )
                yield ballot.decide(chunk.drop_columns("votes"), totals)

    schema = f"{passthrough_schema.toDDL()}, {ballot.fields}"
    return votes_df.select(*passthrough_schema.names, "votes").mapInArrow(
        predict_from_votes, schema
    )


def _build_entry_lists(
    n_rows: int, row: np.ndarray, tree_id: np.ndarray, node_no: np.ndarray
):
    """Build each row's list of the nodes where its traversals continue."""
    order = np.argsort(row, kind="stable")
    entries = pa.StructArray.from_arrays(
        [tree_id[order], node_no[order]], ["tree_id", "node_no"]
    )
    return to_lists(entries, np.bincount(row, minlength=n_rows))


def _init_traversal(df: DataFrame, ballot: Ballot, forest: Forest) -> DataFrame:
    """Replace `features` with a sparse `vector` and add the voting trees' roots as `entries`."""
    width = forest.width
    tree_ids = np.arange(1, forest.settings.n_estimators + 1)

    def init_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, tree = ballot.voters(batch, tree_ids)
            entries = _build_entry_lists(
                len(batch), row, tree_ids[tree], np.ones_like(row)
            )
            vectors = pack_sparse(to_matrix(batch["features"], width))
            yield with_columns(
                batch.drop_columns("features"), vector=vectors, entries=entries
            )

    passthrough_ddl = df.drop("features").schema.toDDL()
    return df.mapInArrow(
        init_batches, f"{passthrough_ddl}, vector binary, {_ENTRIES_FIELD}"
    )


def _traverse_tier(
    active_df: DataFrame, tier: _Tier, ballot: Ballot, forest: Forest
) -> DataFrame:
    """Traverse one tier, returning `votes` and the next tier's `entries` per row and block."""
    width, (nodes_df, partitioner) = forest.width, tier

    def get_block_id(entry: Column) -> Column:
        return partitioner(entry["tree_id"], entry["node_no"])

    def traverse_block(probes: pa.Table, block: pa.Table) -> pa.Table:
        branches = ballot.link(block)
        probes = probes.combine_chunks()
        row = pc.list_parent_indices(probes["entries"]).to_numpy()
        entry_keys = (
            values.to_numpy() for values in pc.list_flatten(probes["entries"]).flatten()
        )
        node = locate(branches.tree_id, branches.node_no, *entry_keys)
        row, node = row[node >= 0], node[node >= 0]

        results = []
        traversals_per_row = max(len(row) // len(probes), ballot.n_cells)
        for span in iter_slices(len(probes), _WALKS_PER_STEP // traversals_per_row):
            in_span = slice(*np.searchsorted(row, [span.start, span.stop]))
            vectors = unpack_sparse(probes["vector"][span], width)
            votes, pending = ballot.walk(
                branches, vectors, row[in_span] - span.start, node[in_span]
            )
            packed = pack_rows(votes.reshape(len(votes), -1))
            columns = [
                probes["visitor"][span],
                packed,
                _build_entry_lists(len(votes), *pending),
            ]
            results.append(pa.table(columns, ["visitor", "votes", "entries"]))
        return pa.concat_tables(results)

    # Shuffle a row's vector once per block, even if several of its traversals enter that block.
    probe_df = active_df.withColumn(
        "block", explode(array_distinct(transform("entries", get_block_id)))
    ).select(
        "block",
        "visitor",
        "vector",
        F.filter("entries", lambda entry: get_block_id(entry) == col("block")).alias(
            "entries"
        ),
    )
    block_id = partitioner(col("tree_id"), col("branch_no"))
    blocks_df = nodes_df.select(block_id.alias("block"), *TRAVERSAL_COLUMNS)
    n_votes = ballot.n_cuts * (len(ballot.labels) + 1)
    bucket_rows = (
        _BUCKET_BYTES // (8 * (width + n_votes + 2 * forest.settings.n_estimators)) + 1
    )
    schema = f"visitor bigint, votes binary, {_ENTRIES_FIELD}"
    return materialize(
        visit_blocks(probe_df, blocks_df, traverse_block, schema, bucket_rows)
    )
