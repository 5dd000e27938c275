"""Joins that keep partitions balanced when the join key is skewed."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formlearn.runtime import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_TILE_TASKS = 200_000

_MAX_SALTS = 1024
_MAX_BROADCAST_BLOCKS = 1_000_000
# Tiles, or (block, salt bucket) pairs, are assigned to tasks round-robin, which is more even than
# hashing. This prime stride keeps one block's buckets from concentrating on a few tasks.
_BUCKET_STRIDE = 1_000_003


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows."""
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Use a broadcast join if `lookup_df` is small enough, otherwise `salted_join`.

    The lookup is sized by counting its rows, so it should be materialized and narrow.
    """
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner, left or semi join a possibly skewed `df` to a `lookup_df` of any size.

    A fixed-size sketch finds hot keys that would overload a shuffle partition. Their rows are
    salted by `spread_by`, and only their lookup rows are replicated across the salts. Adaptive
    query execution doesn't handle this skew when the lookup comes directly from an aggregation.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = min(n_partitions, _MAX_SALTS)
    digest = xxhash64(*keys)
    sketch = df.select(digest.alias("digest")).freqItems(
        ["digest"], max(0.5 / n_partitions, 1e-4)
    )
    is_hot = digest.isin(sketch.first()[0])
    salt = when(is_hot, pmod(F.hash(spread_by), lit(n_salts))).otherwise(0)
    salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    replicated_df = lookup_df.withColumn("_salt", explode(salts))
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def build_key_range_filter(df: DataFrame, key: str, max_ranges: int = 32) -> Column:
    """Build a predicate of a few ranges that cover all values of the integer `key` in `df`.

    Applied to the other side of a join, it lets Parquet skip the data between the ranges.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    step = ((max_key or 0) - (min_key or 0)) // max_ranges + 1
    ranges = df.groupBy(expr(f"{key} div {step}")).agg(F.min(key), F.max(key)).collect()
    return reduce(
        or_, (col(key).between(*key_range[1:]) for key_range in ranges), lit(False)
    )


def visit_blocks(
    probe_df: DataFrame,
    blocks_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    bucket_rows: int,
) -> DataFrame:
    """Cogroup both sides by `block` and apply `func(probes, block)` to each group.

    The caller must bound the size of each block. The probe side is bounded here: a hot block's
    probes are salted by `visitor` into buckets (`lane`) of about `bucket_rows` rows, and the block
    is replicated to each bucket. Blocks with no matching probes aren't shuffled.
    """
    counts_df = materialize(probe_df.groupBy("block").count())
    n_blocks, n_probes = counts_df.agg(count("*"), F.sum("count")).first()
    salt_counts_df = counts_df.selectExpr(
        "block", f"int(ceil(count / {bucket_rows})) AS n_lanes"
    )
    if n_blocks <= _MAX_BROADCAST_BLOCKS:
        salt_counts_df = broadcast(salt_counts_df)
    n_cores = probe_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        max(n_cores, (n_probes or 0) // bucket_rows, n_blocks // 8), MAX_TILE_TASKS
    )

    def group_by_tile(df: DataFrame, salt: Column) -> GroupedData:
        salted_df = (
            df.join(salt_counts_df, "block").withColumn("lane", salt).drop("n_lanes")
        )
        partition_id = expr(f"int(pmod(block + lane * {_BUCKET_STRIDE}L, {n_tasks}))")
        partitioned_df = salted_df.withColumn("task", partition_id).repartitionById(
            n_tasks, "task"
        )
        return partitioned_df.groupBy("task", "block", "lane")

    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_tile(probes: pa.Table, block: pa.Table) -> pa.Table:
        is_empty = len(probes) == 0 or len(block) == 0
        return (
            result_schema.empty_table()
            if is_empty
            else func(probes, block).cast(result_schema)
        )

    probe_salt = pmod(xxhash64("visitor"), "n_lanes").cast("int")
    all_salts = explode(sequence(lit(0), col("n_lanes") - 1))
    tiles = group_by_tile(probe_df, probe_salt).cogroup(
        group_by_tile(blocks_df, all_salts)
    )
    return tiles.applyInArrow(process_tile, schema)
