import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from formlearn.llm.mixing import allocate_capped_targets, cyclic_weights, plan_mix
from formlearn.llm.queries import source_mix
from formlearn.llm.quota_tree import assign_blocks_to_shards, compute_shard_allocation
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_keeps_other_columns,
    collect_sorted_by_id,
    documents,
    with_clashing_columns,
    words_of,
)
from tests.support import get_physical_plan


def make_skewed_corpus(spark):
    rng = random.Random(0)
    sources = rng.choices(["big", "mid", "tiny", None], [70, 20, 1, 9], k=600)
    texts = [" ".join(f"w{n}" for n in range(rng.randrange(80))) for _ in sources]
    return documents(spark, texts, sources=sources)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    # Source c is capped at 30 first. Redistributing its excess pushes b over its cap of 450.
    sizes = {"a": 840, "b": 150, "c": 10, "d": 0}
    weights = {"a": 1, "b": 2, "c": 3, "d": 1}
    assert allocate_capped_targets(sizes, weights, 1000, 3) == {
        "a": 520,
        "b": 450,
        "c": 30,
        "d": 0,
    }
    assert allocate_capped_targets(sizes, {"b": 1, "c": 0}, 1000, 3) == {
        "a": 0,
        "b": 450,
        "c": 0,
        "d": 0,
    }


def test_blocks_are_assigned_once_and_shards_are_balanced(spark):
    quotas = [1000, 0, 37, 1, 360]
    assignments = assign_blocks_to_shards(spark, quotas, n_shards=7, seed=3).collect()
    expected = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == expected
    assert set(Counter(row.shard for row in assignments).values()) == {199, 200}


def test_shard_allocation_is_hypergeometric():
    samples = [
        compute_shard_allocation(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(200 * 0.3, abs=0.5)
    assert np.var(samples) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_mix_meets_word_count_targets_exactly(spark):
    docs_df = make_skewed_corpus(spark)
    settings = {
        "weights": cyclic_weights((1, 2, 3)),
        "shard_words": 3000,
        "block_words": 100,
    }
    mix = plan_mix(docs_df, **settings)
    usage_rows = collect_sorted_by_id(mix.usage())
    input_rows = collect_sorted_by_id(docs_df)
    mixed_rows = mix.documents().collect()

    words_by_source = Counter()
    repeat_counts = defaultdict(set)
    for doc, usage in zip(input_rows, usage_rows):
        words_by_source[doc.source] += usage.taken
        if usage.size:
            repeat_counts[doc.source].add(len(usage.shards))
    assert words_by_source == {
        doc.source: round(usage.target) for doc, usage in zip(input_rows, usage_rows)
    }
    assert repeat_counts == {"big": {0, 1}, "mid": {2, 3}, "tiny": {3}, None: {2, 3}}

    words_by_doc = Counter()
    for row in mixed_rows:
        assert input_rows[row.doc_id].text.startswith(row.text)
        words_by_doc[row.doc_id] += len(words_of(row.text))
    assert words_by_doc == Counter({usage.doc_id: usage.taken for usage in usage_rows})
    assert sum(row.text != input_rows[row.doc_id].text for row in mixed_rows) <= 4
    assert [row.shard for row in mixed_rows] == sorted(row.shard for row in mixed_rows)
    assert len({row.source for row in mixed_rows[:30]}) > 1 and mixed_rows[-1].shard > 5
    assert (
        collect_sorted_by_id(
            plan_mix(docs_df.repartition(7, "text"), **settings).usage()
        )
        == usage_rows
    )


def test_targets_and_sampled_word_counts_match_reference_allocation(spark):
    docs_df = make_skewed_corpus(spark)
    input_rows = collect_sorted_by_id(docs_df)
    weights = {"big": 1, "mid": 2, "tiny": 3, None: 2}
    sizes, capped_sources = Counter(), set()
    for doc in input_rows:
        sizes[doc.source] += len(words_of(doc.text))
    for _ in weights:
        remaining_budget = sizes.total() - sum(
            3 * sizes[name] for name in capped_sources
        )
        words_per_weight = remaining_budget / sum(
            weights[name] for name in weights.keys() - capped_sources
        )
        capped_sources |= {
            name
            for name in weights
            if weights[name] * words_per_weight > 3 * sizes[name]
        }
    targets = {
        name: min(weights[name] * words_per_weight, 3 * sizes[name]) for name in weights
    }

    words_by_source = Counter()
    for doc, usage in zip(
        input_rows,
        collect_sorted_by_id(plan_mix(docs_df, weights).usage()),
        strict=True,
    ):
        size, target = len(words_of(doc.text)), targets[doc.source]
        assert usage[1:4] == pytest.approx((size, sizes[doc.source], target))
        full_epochs = round(target) // sizes[doc.source]
        assert full_epochs * size <= usage.taken <= min(full_epochs + 1, 3) * size
        words_by_source[doc.source] += usage.taken
    assert words_by_source == {name: round(target) for name, target in targets.items()}


def test_writes_one_file_per_shard_without_global_sort(spark, tmp_path):
    mix = plan_mix(
        make_skewed_corpus(spark), cyclic_weights([1]), block_words=100, min_shards=5
    )
    assert "rangepartitioning" not in get_physical_plan(mix.documents())
    mix.documents().write.parquet(str(tmp_path / "mix"))
    part_files = sorted((tmp_path / "mix").glob("*.parquet"))
    shards = [
        pq.read_table(part_file)["shard"].unique().to_pylist()
        for part_file in part_files
    ]
    assert shards == [[0], [1], [2], [3], [4]]


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "no id"]
    docs_df = documents(spark, texts, ids=[*range(len(texts) - 1), None])
    docs_df = with_clashing_columns(docs_df.union(docs_df))
    mix = plan_mix(docs_df, {None: 1}, share=2)
    sizes = [len(words_of(text)) for text in ["no id", *texts[:-1]]]
    assert [(row.size, row.taken) for row in collect_sorted_by_id(mix.usage())] == [
        (n, 2 * n) for n in sizes
    ]
    mixed_df = mix.documents(whole=True)
    assert_keeps_other_columns(mixed_df, docs_df, ["shard", "epoch"])
    assert sorted(row.text for row in mixed_df.collect()) == sorted(
        2 * list(filter(words_of, texts))
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    mix = plan_mix(documents(spark, texts), cyclic_weights([1]))
    assert [row.taken for row in mix.usage().collect()] == [0] * len(texts)
    assert mix.documents().collect() == []


def test_report_assigns_weights_in_source_name_order(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    totals_df = (
        source_mix(spark, sample)
        .join(docs_df, "doc_id")
        .groupBy("source")
        .sum("size", "taken")
    )
    _, sizes, sampled_word_counts = zip(*sorted(totals_df.collect()))
    weights = np.resize([1, 2, 3], len(sizes))
    assert sampled_word_counts == pytest.approx(
        weights * sum(sizes) / weights.sum(), abs=0.5
    )
