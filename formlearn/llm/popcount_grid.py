"""Hamming-distance similarity join on 64-bit fingerprints, using per-segment popcounts.

Each fingerprint maps to a point with 32 coordinates: the number of set bits in each 2-bit segment.
Flipping a bit moves the point by one, so Manhattan distance is a lower bound on Hamming distance.

The range join runs on grids of unit cells. The coordinates are split into
`max_distance + kept_groups` groups, with one grid per combination of `kept_groups` groups. Two
points within the distance differ in at most that many groups, so they share a cell in some grid,
and no neighbouring cells have to be searched. Candidate pairs in the same cell are filtered by the
Manhattan bound and then verified against the exact Hamming distance.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from formlearn.llm.components import union_components
from formlearn.operators.matrices import places_in_runs, mark_run_starts
from formlearn.runtime import materialize

_N_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
_TILE_COLUMNS = ["cell", "first_block", "second_block"]
# Probability that two random segments have the same popcount: 1/16 + 1/4 + 1/16.
_EQUAL_COUNT_PROBABILITY = 3 / 8
# Shuffling and sorting a point for one grid takes about as long as this many comparisons.
_COMPARISONS_PER_SHUFFLED_POINT = 128


def segment_counts(fingerprint: Column) -> Column:
    """Encode each segment's popcount in unary (00, 01 or 11) in that segment's two bits.

    The Manhattan distance between two encoded points is the number of bits in which they differ.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def grid_masks(max_distance: int, kept_groups: int) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting the segments used as its axes."""
    n_groups = max_distance + kept_groups
    if max_distance < 0 or kept_groups < 1 or n_groups > _N_SEGMENTS:
        raise ValueError(
            f"The distance plus the kept groups must be from 1 to {_N_SEGMENTS}."
        )
    group_masks = [
        sum(0b11 << 2 * segment for segment in range(group, _N_SEGMENTS, n_groups))
        for group in range(n_groups)
    ]
    masks = map(sum, itertools.combinations(group_masks, kept_groups))
    return [mask - (mask >> 63 << 64) for mask in masks]


def choose_kept_groups(n_points: int, max_distance: int) -> int:
    """Return the `kept_groups` value that minimises the expected shuffle and comparison cost.

    For fixed grids, random cell collisions grow quadratically with the number of points. Finer
    grids reduce collisions, but more grids are needed.
    """

    def estimate_cost_per_point(kept_groups: int) -> float:
        n_groups = max_distance + kept_groups
        n_axes = _N_SEGMENTS * kept_groups / n_groups
        n_comparisons = n_points * _EQUAL_COUNT_PROBABILITY**n_axes / 2
        return math.comb(n_groups, kept_groups) * (
            _COMPARISONS_PER_SHUFFLED_POINT + n_comparisons
        )

    if not 0 <= max_distance < _N_SEGMENTS:
        raise ValueError(f"The distance must be from 0 to {_N_SEGMENTS - 1}.")
    return min(range(1, _N_SEGMENTS - max_distance + 1), key=estimate_cost_per_point)


def find_spanning_edges(
    points: DataFrame,
    max_distance: int,
    kept_groups: int | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the connected components of pairs within `max_distance` bits.

    `points` must be materialized, with one `node` per distinct `fingerprint`. A larger
    `kept_groups` gives more and finer grids but the same components; by default it is chosen from
    the number of points. Skewed cells are split into blocks of about `block_rows` rows, and each
    pair of blocks is compared in its own tile. A tile emits fewer edges than it has points,
    regardless of how many pairs match.
    """
    if kept_groups is None:
        kept_groups = choose_kept_groups(points.count(), max_distance)
    masks = lit(grid_masks(max_distance, kept_groups)).cast("array<long>")
    grid_points = points.select(
        "node",
        "fingerprint",
        segment_counts(col("fingerprint")).alias("counts"),
        explode(masks).alias("mask"),
    )
    # Hash collisions between cells only add candidate pairs.
    cell = xxhash64("mask", col("counts").bitwiseAND(col("mask")))
    grid_points = grid_points.select("node", "fingerprint", cell.alias("cell"))
    shared_cells = materialize(
        grid_points.groupBy("cell")
        .count()
        .filter("count > 1")
        .select("cell", ceil(col("count") / block_rows).cast("int").alias("n_blocks"))
    )
    tiles = (
        replicate_to_tiles(grid_points, shared_cells)
        .repartition(*_TILE_COLUMNS)
        .sortWithinPartitions(*_TILE_COLUMNS, "own")
        .withColumn("counts", segment_counts(col("fingerprint")))
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield _find_tile_edges(batch, max_distance)

    return tiles.mapInArrow(find_partition_edges, "a long, b long")


def replicate_to_tiles(grid_points: DataFrame, cells: DataFrame) -> DataFrame:
    """Replicate each point to every tile containing its `own` block, given its cell's `n_blocks`.

    Blocks are repartitioned before the explode so that no task replicates an entire skewed cell.
    """
    n_partitions = int(
        grid_points.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        grid_points.join(cells.hint("merge"), "cell")
        .withColumn("own", pmod(F.hash("fingerprint"), "n_blocks"))
        .repartition(n_partitions, "cell", "own")
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .select(
            "own", *grid_points.columns, least("own", "other"), greatest("own", "other")
        )
        .toDF("own", "node", "fingerprint", *_TILE_COLUMNS)
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.logical_or.reduce(
        [mark_run_starts(batch[name].to_numpy()) for name in _TILE_COLUMNS]
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile crosses a batch boundary."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = np.flatnonzero(_tile_starts(combined))[-1]
        yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _find_tile_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Link each point to the first point of its connected component within the tile.

    In a single-block tile, each point is compared with the preceding points. In a two-block tile,
    points in the second block are compared with those in the first.
    """
    counts, fingerprints = (
        batch[name].to_numpy().view(np.uint64) for name in ("counts", "fingerprint")
    )
    is_tile_start = _tile_starts(batch)
    block_ids = batch["own"].to_numpy()
    pos_in_tile, pos_in_block = map(
        places_in_runs, (is_tile_start, is_tile_start | mark_run_starts(block_ids))
    )
    is_cross_block = batch["first_block"].to_numpy() != batch["second_block"].to_numpy()
    n_candidates = pos_in_tile - pos_in_block * is_cross_block
    roots = np.arange(len(batch))
    active = np.arange(len(batch))
    tile_starts = active - pos_in_tile
    for offset in range(n_candidates.max(initial=0)):
        active = active[n_candidates[active] > offset]
        lower_bounds = np.bitwise_count(
            counts[active] ^ counts[tile_starts[active] + offset]
        )
        matches = active[lower_bounds <= max_distance]
        matches = matches[
            np.bitwise_count(
                fingerprints[matches] ^ fingerprints[tile_starts[matches] + offset]
            )
            <= max_distance
        ]
        union_components(roots, matches, tile_starts[matches] + offset)
    nodes = batch["node"].to_numpy()
    non_roots = np.flatnonzero(roots != np.arange(len(batch)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})
