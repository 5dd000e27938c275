"""K-nearest-neighbour join that selects its strategy from the measured training set size."""

from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    octet_length,
    posexplode,
    xxhash64,
)

from formlearn.functions.reshape import select_elements
from formlearn.operators.matrices import to_lists, to_matrix, with_columns
from formlearn.operators.neighbours.block import (
    NEIGHBOURS_TYPE,
    Block,
    View,
    select_columns,
)
from formlearn.operators.neighbours.cells import CALIBRATION_QUERIES, CellIndex
from formlearn.operators.neighbours.tiles import TileIndex
from formlearn.operators.ranking import top_per_group
from formlearn.runtime import materialize

MAX_BROADCAST_BYTES = 192 * 2**20
# The dense size of the training rows that one task holds in a partitioned search.
BLOCK_BYTES = 96 * 2**20
# Up to this size, dropping excess duplicates in every task is cheaper than doing it once in Spark.
_MAX_COPIES_BYTES = 4 * 2**20
# Above this fraction of distinct vectors, the deduplication sort costs more than it saves.
_MAX_DISTINCT_SHARE = 0.85


class NeighbourIndex:
    """Finds each query's `k` nearest neighbours among training rows `(row_id, label, features)`.

    A training set within `max_broadcast_bytes` is broadcast, so queries need no shuffle. If it has
    many duplicates, those that can never be neighbours are dropped first. If it is still too
    large, it is searched in tiles. These strategies are all exact. Passing `recall` selects
    approximate search at any size; see `CellIndex` for `recall` and `calibration_queries`.
    """

    def __init__(
        self,
        train: DataFrame,
        k: int,
        width: int,
        recall: float | None = None,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        block_rows: int | None = None,
        calibration_queries: int = CALIBRATION_QUERIES,
    ):
        if k < 1:
            raise ValueError("k must be at least 1.")
        self.k, self.width = k, width
        self._recall = recall
        self._calibration_queries = calibration_queries
        self._block_rows = block_rows or BLOCK_BYTES // (8 * (width + 8))
        self._train = train.select("row_id", "label", "features")
        self._n_rows, n_bytes, n_distinct = self._measure()
        if self._n_rows < k:
            raise ValueError(
                f"{k} neighbours need at least {k} training rows, not {self._n_rows}."
            )
        is_mostly_duplicates = (
            n_bytes > _MAX_COPIES_BYTES and 2 * k * n_distinct < self._n_rows
        )
        should_deduplicate = n_bytes > max_broadcast_bytes
        if recall is None:
            has_duplicates = n_distinct < _MAX_DISTINCT_SHARE * self._n_rows
            should_deduplicate = is_mostly_duplicates or (
                should_deduplicate and has_duplicates
            )
        if should_deduplicate:
            self._train = materialize(_first_copies(self._train, k))
            self._n_rows, n_bytes, _ = self._measure()
        self._is_small = recall is None and n_bytes <= max_broadcast_bytes

    def search(self, queries: DataFrame, is_train: Column | None = None) -> DataFrame:
        """Replace each query's `features` with `neighbours`, an array of k entries, nearest first.

        Each entry holds a training row's `squared_distance`, `row_id` and `label`. If the queries
        include the training rows, flagging them with `is_train` halves the tiles they require.
        """
        if self._recall is not None:
            return self._cells.search(queries)
        if self._is_small or is_train is None:
            return self.search_views(queries, [range(self.width)]).drop("view_no")
        train_results = self._tiles.search_own(queries.filter(is_train))
        other_queries = queries.filter(~is_train.eqNullSafe(True))
        return (
            train_results
            if other_queries.isEmpty()
            else train_results.unionByName(self.search(other_queries))
        )

    def search_views(self, queries: DataFrame, views: Sequence[View]) -> DataFrame:
        """Run `search` for each feature subset in `views`, tagging the results with `view_no`."""
        if self._is_small:
            return self._search_in_place(queries, views)
        if self._recall is None:
            return self._tiles.search(queries, views)
        results = []
        for view_no, view in enumerate(views):
            view_features = select_elements("features", view)
            cell_index = self._cells_of(
                self._train.withColumn("features", view_features), len(view)
            )
            view_results = cell_index.search(
                queries.withColumn("features", view_features)
            )
            results.append(view_results.withColumn("view_no", lit(view_no)))
        return reduce(DataFrame.unionByName, results)

    def _measure(self) -> tuple[int, int, int]:
        """Return the training row count, size in bytes and approximate distinct vector count."""
        row_bytes = 8 * (self.width + 2) + octet_length(col("label").cast("string"))
        n_distinct = approx_count_distinct(xxhash64("features"))
        return tuple(self._train.agg(count("*"), F.sum(row_bytes), n_distinct).first())

    @cached_property
    def _tiles(self) -> TileIndex:
        return TileIndex(
            self._train, self.k, self.width, self._n_rows, self._block_rows
        )

    @cached_property
    def _cells(self) -> CellIndex:
        return self._cells_of(self._train, self.width)

    def _cells_of(self, train: DataFrame, width: int) -> CellIndex:
        settings = self._recall, self._block_rows, self._calibration_queries
        return CellIndex(train, self.k, width, self._n_rows, *settings)

    @cached_property
    def _shared(self) -> Broadcast:
        table = self._train.toArrow()
        labels = table["label"].combine_chunks()
        vectors = to_matrix(table["features"], self.width)
        # Downcast to float32 when lossless (e.g. counts and flags) to halve what each task loads.
        vectors_f32 = vectors.astype(np.float32)
        vectors = vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors
        sc = self._train.sparkSession.sparkContext
        return sc.broadcast((table["row_id"].to_numpy(), labels, vectors))

    def _search_in_place(self, queries: DataFrame, views: Sequence[View]) -> DataFrame:
        k = self.k
        width = self.width
        train_broadcast = self._shared

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            ids, labels, train = train_broadcast.value
            block = None
            for batch in batches:
                vectors = to_matrix(batch["features"], width)
                for view_no, view in enumerate(views):
                    # Only one view's block is kept at a time, which bounds the task's memory.
                    if block is None or len(views) > 1:
                        block = Block(ids, select_columns(train, view), k)
                    _, row, distance = block.nearest(select_columns(vectors, view))
                    entries = pa.StructArray.from_arrays(
                        [distance, ids[row], labels.take(row)],
                        ["squared_distance", "row_id", "label"],
                    )
                    yield with_columns(
                        batch.drop_columns("features"),
                        neighbours=to_lists(entries, np.full(len(batch), k)),
                        view_no=np.full(len(batch), view_no, np.int32),
                    )

        passthrough_ddl = queries.drop("features").schema.toDDL()
        neighbours_type = NEIGHBOURS_TYPE.format(
            label=dict(self._train.dtypes)["label"]
        )
        return queries.mapInArrow(
            search_partition,
            f"{passthrough_ddl}, neighbours {neighbours_type}, view_no int",
        )


def _first_copies(train: DataFrame, k: int) -> DataFrame:
    """Keep the `k` rows with the lowest ids for each distinct vector.

    Vectors are keyed by a 128-bit digest, which sorts many times faster than an array.
    """
    digest_columns = {
        f"_digest_{seed}": xxhash64(lit(seed), "features") for seed in range(2)
    }
    deduplicated = top_per_group(
        train.withColumns(digest_columns), list(digest_columns), ["row_id"], k
    )
    return deduplicated.select(*train.columns)


def neighbour_pairs(results: DataFrame) -> DataFrame:
    """Explode to one row per query and neighbour: 1-based rank, id, label, Euclidean distance."""
    exploded = results.select("*", posexplode("neighbours").alias("place", "neighbour"))
    return exploded.selectExpr(
        *results.drop("neighbours").columns,
        "place + 1 AS neighbour_rank",
        "neighbour.row_id AS neighbour_id",
        "neighbour.label AS neighbour_label",
        "sqrt(neighbour.squared_distance) AS distance",
    )


def leave_one_out_neighbours(rows: DataFrame, k: int, width: int) -> DataFrame:
    """Find each row's `k` nearest neighbours, excluding itself, for leave-one-out evaluation."""
    results = NeighbourIndex(rows, k + 1, width).search(rows, is_train=lit(True))
    without_self = F.filter(
        "neighbours", lambda neighbour: neighbour["row_id"] != col("row_id")
    )
    return results.withColumn("neighbours", F.slice(without_self, 1, k))
