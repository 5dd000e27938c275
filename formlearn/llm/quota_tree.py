"""Allocate exact per-source block quotas to shards, as a global random shuffle would.

The root of a binary tree holds every source's quota. Each node assigns a multivariate
hypergeometric sample to its left child and the remainder to its right. A node's sample depends only
on the seed and its shard range, so each shard computes its allocation by traversing from the root,
with no coordination.
"""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from formlearn.llm.batches import sizes_to_offsets

# NumPy's hypergeometric sampler requires a population smaller than this.
MAX_BLOCKS = 10**9


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], n_shards: int, seed: int
) -> DataFrame:
    """Return one (`source_no`, `block`, `shard`) row per block index below its source's quota.

    Shard sizes differ by at most one block.
    """
    sizes = np.array(quotas, np.int64)
    strides, shifts = _permutation_params(quotas, seed)

    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in itertools.chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            offsets, counts = compute_shard_allocation(sizes, n_shards, shard, seed)
            sources = np.repeat(np.arange(len(sizes), dtype=np.int32), counts)
            draw_indices = (
                np.arange(len(sources))
                + (offsets - sizes_to_offsets(counts)[:-1])[sources]
            )
            yield pa.record_batch(
                {
                    "source_no": sources,
                    "block": (draw_indices * strides[sources] + shifts[sources])
                    % sizes[sources],
                    "shard": np.full(len(sources), shard),
                }
            )

    n_partitions = max(
        min(n_shards, spark.sparkContext.defaultParallelism), sum(quotas) >> 22
    )
    shards = spark.range(n_shards, numPartitions=n_partitions)
    return shards.mapInArrow(
        generate_assignments, "source_no int, block long, shard long"
    )


def compute_shard_allocation(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts allocated to earlier shards and to this shard."""
    total = int(quotas.sum())
    low, high = 0, n_shards
    offsets, counts = np.zeros_like(quotas), quotas
    while high - low > 1 and counts.any():
        middle = (low + high) // 2
        n_left = total * middle // n_shards - total * low // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, n_left)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def _permutation_params(
    quotas: Sequence[int], seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stride and shift of an affine permutation of each source's blocks."""
    sizes = np.maximum(np.array(quotas, np.int64), 1)
    initial_strides, shifts = np.random.default_rng(seed).integers(
        0, sizes, (2, len(sizes))
    )
    strides = [
        next(
            stride
            for stride in itertools.count(initial_stride)
            if math.gcd(stride, size) == 1
        )
        for initial_stride, size in zip(initial_strides.tolist(), sizes.tolist())
    ]
    return np.array(strides, np.int64), shifts
