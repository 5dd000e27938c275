"""Tests for the trigram model and its succinct data structures. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from formlearn.llm.elias_fano import EliasFano, PackedInts
from formlearn.llm.ngram_model import NgramModel, fit_and_score, fit_ngram_model
from formlearn.llm.packets import (
    from_packets,
    build_trie_levels,
    levels_to_paths,
    to_packets,
)
from formlearn.llm.queries import language_model_scores
from formlearn.llm.tries import TrieShards, encode_trie
from formlearn.runtime import get_shared_dir
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_sample_texts,
    with_clashing_columns,
)

HALF_STEP = 0.5 / 256
NUMBERS = st.one_of(st.integers(0, 5), st.integers(0, 5000), st.integers(0, 2**62 - 1))


def _tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


class ReferenceNgramModel:
    """Counter-based reference for the smoothed unigram, bigram and trigram probabilities."""

    def __init__(self, texts: list[str | None], prior: float = 256):
        self.prior = prior
        self.counts = Counter()
        self.as_context = Counter()
        for text in texts:
            for context, word in self._events(text):
                for start in range(len(context) + 1):
                    self.counts[*context[start:], word] += 1
                    self.as_context[context[start:]] += 1
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    @staticmethod
    def _events(text: str | None) -> list[tuple[tuple, bytes]]:
        tokens = (b"", *_tokenize(text))
        return [(tokens[max(0, i - 2) : i], tokens[i]) for i in range(1, len(tokens))]

    def chance(self, context: tuple, word: bytes) -> float:
        count = self.counts[*context, word]
        total = self.as_context[context]
        if not context:
            return (count + 1) / (total + len(self.words) + 1)
        return (count + self.prior * self.chance(context[1:], word)) / (
            total + self.prior
        )

    def check(self, row, text: str | None, tolerance: float = HALF_STEP) -> None:
        tokens = _tokenize(text)
        assert row.n_tokens == len(tokens)
        assert row.n_known == sum((token,) in self.counts for token in tokens)
        base_score = math.fsum(math.log10(self.chance((), token)) for token in tokens)
        assert row.base_score == pytest.approx(base_score, rel=1e-12)
        score = math.fsum(
            math.log10(self.chance(*event)) for event in self._events(text)
        )
        assert row.score == pytest.approx(score, abs=tolerance * len(tokens))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(NUMBERS, min_size=1, max_size=60), st.integers(1, 200), st.lists(NUMBERS)
)
def test_succinct_sequences_round_trip_and_support_lookup(
    values, n_repeats, extra_queries
):
    values = np.sort(values + values[:1] * n_repeats)
    sequence = EliasFano(EliasFano.encode(values))
    indices = np.arange(len(values))
    assert sequence[indices].tolist() == values.tolist()
    queries = [*values.tolist(), *(values + 1).tolist(), *extra_queries]
    expected = [
        values.tolist().index(value) if value in values else -1 for value in queries
    ]
    assert sequence.find(np.array(queries)).tolist() == expected
    assert (
        PackedInts(PackedInts.encode(7 - values))[indices].tolist()
        == (7 - values).tolist()
    )


def test_elias_fano_bits_per_value_stay_near_log_mean_gap():
    values = np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))
    assert 64 * len(EliasFano.encode(values)) / len(values) <= 10 + 5.1


def test_paths_round_trip_through_packets_and_resolve_in_memory_mapped_trie(tmp_path):
    rng = np.random.default_rng(1)
    ngrams, queries = (rng.zipf(1.3, (3, 20_000)) % 2**36 for _ in range(2))
    stored_levels, _ = build_trie_levels(np.zeros(20_000, int), ngrams)
    shards = TrieShards(f"file:{tmp_path}", 1)
    shards.write(
        0, encode_trie(stored_levels, [-level.label for level in stored_levels])
    )
    allocated = pa.total_allocated_bytes()
    trie = shards.open(0)
    assert pa.total_allocated_bytes() == allocated

    query_levels = from_packets(
        to_packets(0, build_trie_levels(queries[0] % 5 * 3, queries)[0])
    )
    assert set(zip(*levels_to_paths(query_levels)[1:])) == set(zip(*queries))
    for depth, nodes in enumerate(trie.find(query_levels), 1):
        index_by_path = {
            path: i
            for i, path in enumerate(zip(*levels_to_paths(stored_levels[:depth])[1:]))
        }
        paths = zip(*levels_to_paths(query_levels[:depth])[1:])
        assert nodes.tolist() == [index_by_path.get(path, -1) for path in paths]
        labels = query_levels[depth - 1].label[nodes >= 0]
        assert np.array_equal(trie.values[depth - 1][nodes[nodes >= 0]], -labels)


@pytest.mark.parametrize("n_bits", [1, 53, 54, 55, 62])
def test_indexes_distinct_labels_below_and_above_bit_packing_limit(n_bits):
    labels = (
        2**n_bits
        - 1
        - np.random.default_rng(3).integers(0, 2, 1000) * 2 ** (n_bits - 1)
    )
    (level,), leaf_indices = build_trie_levels(np.zeros(1000, int), [labels])
    assert level.label.tolist() == sorted(set(labels.tolist()))
    assert np.array_equal(level.label[leaf_indices], labels)


@pytest.mark.parametrize("n_learned", [0, 8])
def test_held_out_texts_are_scored_but_excluded_from_training(spark, n_learned):
    texts = [*EDGE_CASE_TEXTS, "only held out", "only held out", *EDGE_CASE_TEXTS]
    docs = documents(spark, texts)
    held_out = when(col("doc_id") >= n_learned, True)
    model, scores = fit_and_score(with_clashing_columns(docs), held_out, block_bytes=64)
    reference = ReferenceNgramModel(texts[:n_learned])
    assert model.train_tokens == reference.as_context[()]
    for row, text in zip(collect_sorted_by_id(scores), texts, strict=True):
        reference.check(row, text)


def test_language_model_scores_match_reference_fit_on_training_split(spark, sample):
    texts = read_sample_texts(sample)
    rows = collect_sorted_by_id(language_model_scores(spark, sample))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    reference = ReferenceNgramModel(
        [text for text, row in zip(texts, rows, strict=True) if not row.held_out]
    )
    assert {row.train_tokens for row in rows} == {reference.as_context[()]}
    for row, text in zip(rows, texts):
        reference.check(row, text)
    for context in [(b"",), (b"of", b"the"), (b"never", b"seen")]:
        total = math.fsum(
            reference.chance(context, word)
            for word in [*reference.words, b"unknown word"]
        )
        assert total == pytest.approx(1)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_reloaded_model_scores_edge_case_and_long_texts_without_truncation(
    spark, tmp_path
):
    train_texts = [*EDGE_CASE_TEXTS[:7], *EDGE_CASE_TEXTS[-2:], LONG_TEXT]
    path = str(tmp_path / "a model")
    fit_ngram_model(
        with_clashing_columns(documents(spark, train_texts)), path, 2, 10**9
    )
    texts = [*EDGE_CASE_TEXTS, f"one {LONG_TEXT} two"]
    reference = ReferenceNgramModel(train_texts, 2)
    ids = [None, *range(1, 10), 10, 10, 11]
    docs = with_clashing_columns(documents(spark, texts, ids=ids))
    rows = collect_sorted_by_id(NgramModel.load(spark, path).score(docs))
    assert [row.doc_id for row in rows] == ids
    for row, text in zip(rows, texts):
        reference.check(row, text, tolerance=1e-9)
    with pytest.raises(FileExistsError):
        fit_ngram_model(docs, path)
    assert not list(Path(get_shared_dir(spark)).glob("work-*"))


def test_skewed_bigram_is_balanced_across_shards_without_changing_scores(spark):
    rng = random.Random(2)
    texts = [
        " ".join(f"w{rng.randrange(9000)} click here" for _ in range(50))
        for _ in range(150)
    ]
    texts += ["the same text over and over"] * 400
    docs = documents(spark, texts)
    model = fit_ngram_model(
        docs, steps_per_decade=10**9, shard_tokens=1000, block_bytes=900
    )
    sizes = [
        row.n_triples for row in spark.read.parquet(f"{model.path}/sizes").collect()
    ]
    assert len(sizes) > 20 and max(sizes) < 2 * np.mean(sizes)
    reference = ReferenceNgramModel(texts)
    unseen = ["click here click here", "w1 w2 here", "other click here"]
    scored_df = model.score(documents(spark, [*texts, *unseen]), block_bytes=2000)
    for row, text in zip(
        collect_sorted_by_id(scored_df), [*texts, *unseen], strict=True
    ):
        reference.check(row, text, tolerance=1e-9)


def test_empty_corpus_produces_empty_model(spark):
    model = fit_ngram_model(documents(spark, []))
    assert model.train_tokens == 0
    assert collect_sorted_by_id(model.score(documents(spark, ["a b", None]))) == [
        (0, 3, 0, 0, 0, 1),
        (1, 1, 0, 0, 0, 1),
    ]
    assert model.score(documents(spark, [])).collect() == []
