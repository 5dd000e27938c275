"""Approximate neighbour search over a training set that is partitioned into k-means cells.

Every training row is indexed. A query probes only the cells with the nearest centroids, in a single
pass. The number of cells to probe is calibrated against an exact search on a sample of the queries.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, pmod, sequence, xxhash64

from formlearn.operators.matrices import (
    iter_slices,
    to_lists,
    unpack_sparse,
    with_columns,
)
from formlearn.operators.neighbours import hit_lists
from formlearn.operators.neighbours.block import Block
from formlearn.operators.neighbours.tiles import (
    search_blocks,
    search_distinct_vectors,
    pack_features,
)
from formlearn.operators.ranking import hash_sample, top_per_group
from formlearn.runtime import materialize

CALIBRATION_QUERIES = 400

_MAX_CELLS = 65_536
_MAX_CENTRE_VALUES = 2**23
_SAMPLE_ROWS_PER_CELL = 128
_DISTANCES_PER_STEP = 2**21
# Budget of feature and match values for the queries that one task processes at a time.
_VALUES_PER_BUCKET = 2**21


class CellIndex:
    """A distributed index of `(row_id, label, features)` rows, never collected to one process.

    Each search is calibrated to reach the target `recall` on about `calibration_queries` distinct
    queries. These are sampled by content, so the sample is independent of partitioning.
    """

    def __init__(
        self,
        train: DataFrame,
        k: int,
        width: int,
        n_rows: int,
        recall: float,
        block_rows: int,
        calibration_queries: int = CALIBRATION_QUERIES,
    ):
        self._k = k
        self._width = width
        self._recall = recall
        self._block_rows = block_rows
        self._calibration_queries = calibration_queries
        sc = train.sparkSession.sparkContext

        rows_per_cell = min(4 * math.sqrt(n_rows), block_rows / 2)
        max_cells = min(_MAX_CELLS, _MAX_CENTRE_VALUES // max(1, width))
        n_cells = min(math.ceil(n_rows / rows_per_cell), max_cells)
        self._centres = centroids = sc.broadcast(
            _fit_centroids(train, n_cells, n_rows, width)
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, distances in _iter_centroid_distances(batches, centroids.value):
                yield with_columns(batch, cell=distances.argmin(axis=1))

        vectors = pack_features(train, width)
        schema = f"{vectors.schema.toDDL()}, cell long"
        self._members = materialize(vectors.mapInArrow(assign_cells, schema))

        # Collects only one row per cell to the driver.
        cell_counts = self._members.groupBy("cell").count().toArrow()
        cell_ids, counts = (column.to_numpy() for column in cell_counts.columns)
        self._sizes = sc.broadcast(np.bincount(cell_ids, counts, len(centroids.value)))

        # Split oversized cells into multiple blocks. A query searches every block of its cells.
        n_blocks = -(-counts // block_rows)
        layout = {
            "cell": cell_ids,
            "first": np.cumsum(n_blocks) - n_blocks,
            "n_blocks": n_blocks,
        }
        self._layout = broadcast(train.sparkSession.createDataFrame(pa.table(layout)))

    def search(self, queries: DataFrame) -> DataFrame:
        """Replace each query's `features` with its `neighbours`, nearest first."""
        return search_distinct_vectors(queries, self._width, self._find).drop("view_no")

    def _find(self, queries: DataFrame) -> DataFrame:
        queries = materialize(queries)
        first_block = col("first")
        n_blocks = col("n_blocks")
        train_block = (first_block + pmod(xxhash64("row_id"), n_blocks)).alias("block")
        query_blocks = explode(sequence(first_block, first_block + n_blocks - 1)).alias(
            "block"
        )
        routed = self._route(queries, self._cells_needed(queries)).join(
            self._layout, "cell"
        )
        match_lists = search_blocks(
            routed.select(query_blocks, "visitor", "vector"),
            self._members.join(self._layout, "cell").select(
                train_block, "row_id", "label", "vector"
            ),
            [range(self._width)],
            self._k,
            self._width,
            self._block_rows,
            self._lane_rows(),
        )
        return hit_lists.to_neighbours(hit_lists.merged(match_lists, self._k))

    def _lane_rows(self) -> int:
        """Size query buckets to at least the mean cell size, as each gets a copy of its cell."""
        row_budget = _VALUES_PER_BUCKET // (self._width + 3 * self._k)
        return min(
            self._block_rows, max(row_budget, math.ceil(self._sizes.value.mean()))
        )

    def _route(self, queries: DataFrame, n_cells: int) -> DataFrame:
        """Explode each query over its `n_cells` nearest cells, or more if needed to get k rows."""
        k = self._k
        centroids = self._centres
        sizes = self._sizes

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, distances in _iter_centroid_distances(batches, centroids.value):
                cell_order = distances.argsort(axis=1)
                rows_before = (
                    np.cumsum(sizes.value[cell_order], axis=1) - sizes.value[cell_order]
                )
                probe_mask = (np.arange(cell_order.shape[1]) < n_cells) | (
                    rows_before < k
                )
                yield batch.append_column(
                    "cell", to_lists(cell_order[probe_mask], probe_mask.sum(axis=1))
                )

        routed = queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, cell array<long>"
        )
        return materialize(routed).withColumn("cell", explode("cell"))

    def _cells_needed(self, queries: DataFrame) -> int:
        """Estimate how many of its nearest cells a query must probe to reach the target recall."""
        k, width = self._k, self._width
        sample = hash_sample(
            queries, "visitor", self._calibration_queries, queries.count()
        )
        sample_vectors = unpack_sparse(
            sample.toArrow().sort_by("visitor")["vector"], width
        )
        if len(sample_vectors) == 0:
            return len(self._centres.value)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = unpack_sparse(batch["vector"], width)
                matches = Block(batch["row_id"].to_numpy(), vectors, k).nearest(
                    sample_vectors
                )
                matched_rows = batch.select(["row_id", "cell"]).take(matches.row)
                yield with_columns(
                    matched_rows, probe=matches.query, distance=matches.squared_distance
                )

        matches = self._members.mapInArrow(
            search_partition, "row_id long, cell long, probe long, distance double"
        )
        ground_truth = top_per_group(
            matches, ["probe"], ["distance", "row_id"], k
        ).toArrow()
        cell_ranks = (
            _squared_distances(sample_vectors, self._centres.value)
            .argsort(axis=1)
            .argsort(axis=1)
        )
        ranks = cell_ranks[
            ground_truth["probe"].to_numpy(), ground_truth["cell"].to_numpy()
        ]
        return int(np.quantile(ranks, self._recall, method="higher")) + 1


def _fit_centroids(
    train: DataFrame, n_cells: int, n_rows: int, width: int
) -> np.ndarray:
    """Fit approximate k-means centroids. They affect search cost, not which rows are indexed."""
    if n_cells < 2 or width == 0:
        return np.zeros((1, width))
    sample = hash_sample(train, "row_id", n_cells * _SAMPLE_ROWS_PER_CELL, n_rows)
    # K-means initialization depends on row order, so partition and sort by id for determinism.
    sorted_sample = sample.repartition(
        1 + n_cells // 64, "row_id"
    ).sortWithinPartitions("row_id")
    points = materialize(
        sorted_sample.select(array_to_vector(col("features")).alias("features"))
    )
    model = KMeans(k=n_cells, initMode="random", maxIter=5, seed=0).fit(points)
    return np.array(model.clusterCenters())


def _iter_centroid_distances(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batch slices with the squared distance from each row to each centroid."""
    for batch in batches:
        for row_slice in iter_slices(len(batch), _DISTANCES_PER_STEP // len(centroids)):
            vectors = unpack_sparse(batch["vector"][row_slice], centroids.shape[1])
            yield batch[row_slice], _squared_distances(vectors, centroids)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_norm_sums = np.einsum("ij,ij->i", left, left)[:, None] + np.einsum(
        "ij,ij->i", right, right
    )
    return np.maximum(sq_norm_sums - 2 * left @ right.T, 0)
