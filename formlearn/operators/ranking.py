"""Ranks, row numbers and order statistics that never shuffle a table or hot key into one task."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    substring,
    xxhash64,
)

from formlearn.runtime import materialize

SortKeys = Sequence[Column | str]

# Hex digits added to the prefix in each pass of `keys_at_ranks`: at most 65,536 counts per rank.
_DIGITS_PER_PASS = 4


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: SortKeys,
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_col`.

    Spark pushes limits of up to 1,000 below the shuffle, so even a skewed group shuffles only
    `n` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, group: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group, order_by, 1, "_rank").drop("_rank")


def hash_sample(
    df: DataFrame, key_col: str, sample_size: int, n_rows: int
) -> DataFrame:
    """Sample about `sample_size` of the `n_rows` rows by hashing the unique `key_col`.

    Intended for estimating boundaries such as bin edges. The sample is independent of partitioning.
    """
    return df.filter(pmod(xxhash64(key_col), lit(max(1, n_rows))) < sample_size)


def with_row_number(
    df: DataFrame, order_by: SortKeys, output_col: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group, sorted by `order_by`. Group keys must not be null.

    Equivalent to `row_number` without the single task per group: rows are range-partitioned and
    sorted, and each partition is offset by the number of preceding rows. Without `group`, the
    result also stays sorted.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group, *order_by)
        .sortWithinPartitions(*group, *order_by)
        .withColumns(
            {"_part": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned_df.groupBy("_part", *group).agg(
        count("*").alias("size"), F.min("_slot").alias("first_slot")
    )
    # This window runs over one summary row per partition, not the full data.
    running_count = F.sum("size").over(Window.partitionBy(*group).orderBy("_part"))
    offset = running_count - col("size") + 1 - col("first_slot")
    offsets_df = partition_stats.select("_part", *group, offset.alias("_shift"))
    if not group:
        offsets_df = broadcast(materialize(offsets_df))
    return partitioned_df.join(offsets_df, ["_part", *group], "left").select(
        *df.columns, (col("_slot") + col("_shift")).alias(output_col)
    )


def with_exclusive_cumsum(
    df: DataFrame,
    group: Sequence[str],
    order_by: SortKeys,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value_col` over each group's preceding rows. Group keys must not be null.

    As in `with_row_number`, large groups are split across range partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group, *order_by).withColumn(
            "_part", spark_partition_id()
        )
    )
    partition_sums = partitioned_df.groupBy("_part", *group).agg(
        F.sum(value_col).alias("_sum")
    )
    offset = F.sum("_sum").over(Window.partitionBy(*group).orderBy("_part")) - col(
        "_sum"
    )
    offsets_df = partition_sums.select("_part", *group, offset.alias("_shift"))
    window = Window.partitionBy("_part", *group).orderBy(*order_by)
    cumsum = F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.join(offsets_df, ["_part", *group]).select(
        *df.columns, (col("_shift") + cumsum - col(value_col)).alias(output_col)
    )


def keys_at_ranks(
    keys: DataFrame, choose_ranks: Callable[[int], Sequence[int]]
) -> list[str | None]:
    """Return exact order statistics of `key`, a column of unique strings prefixed by hex hashes.

    `choose_ranks` maps the key count to the zero-based target ranks; a rank past the end yields
    None. Uses radix selection instead of a sort: keys are counted by prefix, and the prefix holding
    a rank is extended until the target is its smallest key. Hashes need one to three passes.
    """
    prefix_len = _DIGITS_PER_PASS
    buckets = _count_by_prefix(keys, prefix_len)
    n_keys = sum(size for _, size, _ in buckets)
    ranks = choose_ranks(n_keys)
    pending = {rank: ("", rank) for rank in ranks if rank < n_keys}
    key_by_rank = {}
    while True:
        for rank, (prefix, offset) in list(pending.items()):
            sub_buckets = [bucket for bucket in buckets if bucket[0].startswith(prefix)]
            end_offsets = np.cumsum([size for _, size, _ in sub_buckets])
            bucket_idx = int(np.searchsorted(end_offsets, offset, side="right"))
            prefix, size, min_key = sub_buckets[bucket_idx]
            offset -= int(end_offsets[bucket_idx]) - size
            if offset == 0:
                key_by_rank[rank] = min_key
                del pending[rank]
            else:
                pending[rank] = (prefix, offset)
        if not pending:
            return [key_by_rank.get(rank) for rank in ranks]
        prefixes = [prefix for prefix, _ in pending.values()]
        candidate_keys = keys.filter(substring("key", 1, prefix_len).isin(prefixes))
        prefix_len += _DIGITS_PER_PASS
        buckets = _count_by_prefix(candidate_keys, prefix_len)


def _count_by_prefix(keys: DataFrame, prefix_len: int) -> list[tuple[str, int, str]]:
    """Return `(prefix, key count, min key)` tuples in ascending order."""
    counts = (
        keys.groupBy(substring("key", 1, prefix_len))
        .agg(count("*"), F.min("key"))
        .toArrow()
    )
    return sorted(zip(*(column.to_pylist() for column in counts.columns)))


def exact_medians(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Compute `n_rows`, `n_values` (non-null count) and `median` (null if no values) per group.

    For an even count, the median is the mean of the two middle values. Values are pre-aggregated
    into counts before the shuffle, so a group is only as large as its number of distinct values.
    """
    counts = df.groupBy(*group, value_col).agg(count("*").alias("n_rows"))
    return medians_from_counts(counts, group, value_col)


def medians_from_counts(
    counts: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Compute `exact_medians` from each group's distinct values and their `n_rows` counts."""
    n_values = "sum(if(value IS NULL, 0, n_rows))"
    partition_by = f"PARTITION BY {', '.join(group)}"
    cumulative_df = counts.withColumn(
        "value", col(value_col).cast("double")
    ).selectExpr(
        "*",
        f"{n_values} OVER ({partition_by} ORDER BY value) AS through",
        f"{n_values} OVER ({partition_by}) AS n",
    )
    lower, upper = (
        f"min(value) FILTER (WHERE 2 * through {op} n)" for op in (">=", ">")
    )
    return cumulative_df.groupBy(*group).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("max(n) AS n_values"),
        expr(f"({lower} + {upper}) / 2 AS median"),
    )
