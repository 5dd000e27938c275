import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit, spark_partition_id

from formlearn.llm.components import connected_components
from formlearn.llm.popcount_grid import (
    choose_kept_groups,
    replicate_to_tiles,
    grid_masks,
    segment_counts,
    find_spanning_edges,
)
from formlearn.llm.queries import near_duplicates
from formlearn.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from formlearn.runtime import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_keeps_other_columns,
    collect_sorted_by_id,
    documents,
    read_sample_texts,
    with_clashing_columns,
    words_of,
)
from tests.support import get_physical_plan
from tests.support import spark_setting


def plain_fingerprint(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def brute_force_groups(fingerprints: list[int], max_distance: int) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    groups = np.arange(len(bits))
    while (
        groups != (min_labels := np.where(adjacency, groups, len(bits)).min(axis=1))
    ).any():
        groups = min_labels[min_labels]
    return groups.tolist()


def make_fingerprint_df(spark, fingerprints: list[int], id_col: str):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return create_local_df(spark, enumerate(signed), f"{id_col} long, fingerprint long")


def flip_random_bits(rng: random.Random, bits: int, n: int, among: int = 64) -> int:
    return bits ^ sum(1 << bit for bit in rng.sample(range(among), n))


def test_embedding_hamming_distance_equals_popcount_manhattan_distance(spark):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(50)]
    fingerprints_df = make_fingerprint_df(spark, fingerprints, "id")
    embedded_df = fingerprints_df.select("id", segment_counts(col("fingerprint")))
    codes = [row[1] % 2**64 for row in collect_sorted_by_id(embedded_df)]
    counts = [
        np.bitwise_count([bits >> shift & 3 for shift in range(0, 64, 2)])
        for bits in fingerprints
    ]
    for a, b in itertools.combinations(range(50), 2):
        manhattan = np.abs(counts[a].astype(int) - counts[b]).sum()
        assert manhattan == (codes[a] ^ codes[b]).bit_count()
        assert manhattan <= (fingerprints[a] ^ fingerprints[b]).bit_count()


@pytest.mark.parametrize("n_points", [0, 10**4, 10**6, 10**8, 10**9, 10**10, 10**11])
def test_grid_resolution_scales_with_corpus_size(n_points):
    masks = grid_masks(3, choose_kept_groups(n_points, 3))
    expected_collisions = [
        n_points * (3 / 8) ** ((mask % 2**64).bit_count() / 2) for mask in masks
    ]
    assert np.mean(expected_collisions) < 500 and len(masks) <= 120


@pytest.mark.parametrize("kept_groups", [1, 2, 3, 6])
def test_any_three_bit_flips_leave_at_least_one_grid_unaffected(kept_groups):
    masks = grid_masks(3, kept_groups)
    for flips in itertools.combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in flips) == 0 for mask in masks)


@pytest.mark.parametrize(
    "max_distance, kept_groups, block_rows", [(3, 3, 16), (5, 1, 1024), (3, None, 64)]
)
def test_groups_match_brute_force(spark, max_distance, kept_groups, block_rows):
    rng = random.Random(max_distance)
    bases = [rng.getrandbits(64) for _ in range(150)]
    chain = itertools.accumulate(
        range(60), lambda b, _: flip_random_bits(rng, b, 3), initial=bases[0]
    )
    fingerprints = [
        *bases,
        *(flip_random_bits(rng, base, rng.randint(1, 7)) for base in bases),
        # Swapping bits within segments preserves popcounts, so only the exact Hamming check detects it.
        *((base & 2**64 // 3) << 1 | base >> 1 & 2**64 // 3 for base in bases),
        *(flip_random_bits(rng, bases[1], 5, among=24) for _ in range(300)),
        *[bases[2]] * 400,
        *chain,
    ]
    rng.shuffle(fingerprints)
    fingerprints_df = make_fingerprint_df(spark, fingerprints, "doc_id")
    with spark_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 100):
        rows = collect_sorted_by_id(
            group_fingerprints(fingerprints_df, max_distance, kept_groups, block_rows)
        )
    assert [row.component_id for row in rows] == brute_force_groups(
        fingerprints, max_distance
    )


def test_spanning_edges_avoid_all_pairs_output_for_dense_group(spark):
    points = make_fingerprint_df(spark, [1 << bit for bit in range(64)], "node")
    assert find_spanning_edges(points, 3, kept_groups=1).count() < 4 * 64


def test_skewed_cell_replication_is_spread_across_partitions(spark):
    points = spark.range(60_000).selectExpr(
        "id AS node", "xxhash64(id) AS fingerprint", "7 cell"
    )
    replicated_df = replicate_to_tiles(
        points, create_local_df(spark, [(7, 59)], "cell int, n_blocks int")
    )
    partition_counts = (
        replicated_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(n for _, n in partition_counts) == 60_000 * 59
    assert max(n for _, n in partition_counts) < 60_000 * 59 / 3


def test_deduplication_breaks_id_ties_by_smallest_text(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, ["same row", "SAME ROW"], ids=[4, 4])
    )
    assert [row.text for row in deduplicated_df.collect()] == ["SAME ROW"]


@pytest.mark.parametrize("max_broadcast_ids", [0, 100])
def test_removes_same_duplicates_with_and_without_broadcast(spark, max_broadcast_ids):
    texts = ["a b c", "A B C", "d e f", "d e f", "g h i", "a b c", "j k l"]
    docs = documents(spark, texts, ids=[1, 2, 3, 3, 4, 2, None])
    deduplicated_df = drop_near_duplicates(docs, max_broadcast_ids=max_broadcast_ids)
    assert [row[:2] for row in collect_sorted_by_id(deduplicated_df)] == [
        (1, "a b c"),
        (3, "d e f"),
        (4, "g h i"),
    ]


def test_removes_small_duplicate_set_without_shuffling_text(spark, sample):
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(f"{sample}/documents.parquet")
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    groups = brute_force_groups(
        list(map(plain_fingerprint, read_sample_texts(sample))), 3
    )
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == sorted(
        set(groups)
    )


def test_path_and_star_graphs_form_two_components(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(nodes),
        *((900, leaf) for leaf in range(500, 800)),
        (7, 7),
    ]
    components = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    assert components == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 800), 900], 500
    )


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT + " more", "TWO words"]
    docs = with_clashing_columns(documents(spark, texts))
    docs = docs.union(docs).union(docs.withColumn("doc_id", lit(None)))
    fingerprints = list(map(plain_fingerprint, texts))
    groups = brute_force_groups(fingerprints, 3)
    rows = collect_sorted_by_id(near_duplicate_groups(docs))
    assert rows[::2] == rows[1::2]
    assert [row.fingerprint % 2**64 for row in rows[::2]] == fingerprints
    assert [row.component_id for row in rows[::2]] == groups

    deduplicated_df = drop_near_duplicates(docs)
    assert_keeps_other_columns(deduplicated_df, docs, [])
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        0,
        *range(3, 11),
        12,
    ]
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_match_reference_on_sample(spark, sample):
    fingerprints = list(map(plain_fingerprint, read_sample_texts(sample)))
    expected = zip(
        (f"{bits:016x}" for bits in fingerprints), brute_force_groups(fingerprints, 3)
    )
    assert [
        row[1:] for row in collect_sorted_by_id(near_duplicates(spark, sample))
    ] == list(expected)
