import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, lit, nullif, row_number

from formlearn.operators.joins import (
    build_key_range_filter,
    lookup_join,
    salted_join,
    visit_blocks,
)
from formlearn.operators.ranking import (
    exact_medians,
    keys_at_ranks,
    top_per_group,
    with_row_number,
    with_exclusive_cumsum,
)
from formlearn.runtime import create_local_df
from tests.support import (
    assert_same_rows,
    column,
    get_physical_plan,
    to_sorted_rows,
    spark_setting,
)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where half the rows share one key, with AQE partition coalescing off."""
    with spark_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        key_expr = "if(id % 2 = 0, 0, id % 50) AS key"
        yield spark.range(3000).selectExpr("id", key_expr, "hash(id) % 9 AS x")


@pytest.mark.parametrize("group", [[], ["key"]])
def test_with_row_number_matches_window_function(skewed, group):
    order_by = [desc("x"), "id"]
    expected_col = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    assert_same_rows(
        with_row_number(skewed, order_by, "no", group),
        skewed.withColumn("no", expected_col),
    )


def test_with_row_number_handles_empty_input(skewed):
    assert with_row_number(skewed.filter("id < 0"), ["id"], "no").count() == 0


def test_top_per_group_limits_rows_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(top_per_group(skewed, ["key"], ["id"], 1000))


def test_keys_at_ranks_handles_long_common_prefixes(spark):
    rng = random.Random(1)
    keys = sorted(
        {f"{rng.choice([0, 7]):08x}{rng.getrandbits(20):08x}" for _ in range(500)}
    )
    ranks = [0, 1, 17, 250, 250, len(keys) - 1]
    df = create_local_df(spark, [(key,) for key in keys], "key string")
    assert keys_at_ranks(df, lambda n: [*ranks, n]) == [
        *(keys[rank] for rank in ranks),
        None,
    ]


def test_medians_are_exact(spark):
    large_ints = [2**31 - 1, 2**31 - 2]
    groups = [
        [1, 2, 3, 5],
        [7],
        [2, 2, 2, 9],
        [1, 1, 4, 4, None],
        large_ints,
        [0, 5, 6],
    ]
    rows = [
        (group_id, value)
        for group_id, values in enumerate([*groups, [None]])
        for value in values
    ]
    medians_df = exact_medians(
        create_local_df(spark, rows, "no int, value int"), ["no"], "value"
    )
    expected = [
        statistics.median(v for v in values if v is not None) for values in groups
    ]
    assert [row[-1] for row in to_sorted_rows(medians_df)] == [*expected, None]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df = skewed.withColumn("key", nullif("key", lit(3)))
    lookup_df = create_local_df(
        spark, [(0, "a"), (0, "b"), (1, "c"), (None, "d")], "key bigint, y string"
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], "id", how), df.join(lookup_df, "key", how)
    )


def test_skewed_block_is_processed_in_bounded_batches(spark, skewed):
    queries_df = skewed.selectExpr("id AS visitor", "key AS block")
    blocks_df = spark.range(300).selectExpr("id % 100 AS block", "id")

    def count_rows(batch: pa.Table, block: pa.Table) -> pa.Table:
        return pa.table({"n_visits": [len(batch)], "n_members": [len(block)]})

    tile_sizes = to_sorted_rows(
        visit_blocks(
            queries_df, blocks_df, count_rows, "n_visits long, n_members long", 100
        )
    )
    assert sum(batch_size for batch_size, _ in tile_sizes) == 3000
    assert max(batch_size for batch_size, _ in tile_sizes) < 150
    assert {block_size for _, block_size in tile_sizes} == {3}


def test_exclusive_cumsum_spans_partitions_of_skewed_group(spark):
    df = spark.range(600).selectExpr(
        "id", "if(id % 4 = 0, id % 3, 9) AS g", "id % 7 AS n"
    )
    with spark_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        actual = to_sorted_rows(with_exclusive_cumsum(df, ["g"], ["id"], "n", "before"))
    assert actual == to_sorted_rows(
        df.selectExpr("*", "sum(n) OVER (PARTITION BY g ORDER BY id) - n")
    )


@pytest.mark.parametrize("max_rows, is_broadcast", [(5, True), (4, False)])
def test_lookup_join_broadcasts_only_within_row_limit(spark, max_rows, is_broadcast):
    df = spark.range(100).selectExpr("id", "least(id, 4) AS key")
    lookup_df = spark.range(5).selectExpr("id AS key", "-id AS value")
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        joined_df = lookup_join(
            df, lookup_df, ["key"], "id", max_broadcast_rows=max_rows
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
        assert to_sorted_rows(joined_df) == to_sorted_rows(df.join(lookup_df, "key"))


def test_key_range_filter_covers_keys_and_skips_wide_gaps(spark):
    keys_df = spark.range(-1000, 1000)
    target_keys_df = keys_df.filter("id IN (-999, -997, 500)")
    assert column(
        keys_df.filter(build_key_range_filter(target_keys_df, "id")), "id", "id"
    ) == [-999, -998, -997, 500]
    assert keys_df.filter(build_key_range_filter(keys_df.limit(0), "id")).count() == 0
