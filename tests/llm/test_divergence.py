"""Tests for the source divergence audit. All texts are synthetic."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from formlearn.llm.divergence import compute_source_divergences, parts_per_billion
from formlearn.llm.queries import source_divergences
from formlearn.llm.queries_sql import SOURCE_DIVERGENCES
from formlearn.llm.stripes import _build_long_text_stripes, build_term_stripes
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, to_sorted_rows


def _terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def _compute_divergences_in_duckdb(docs_df) -> object:
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.toArrow())
        return conn.sql(SOURCE_DIVERGENCES).to_arrow_table()


@pytest.fixture(scope="module")
def odd_corpus(spark):
    """Corpus with source skew, null and empty names, and a source and a language with no terms."""
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS * 25, *generate_fuzz_texts(300, 60), LONG_TEXT]
    langs = rng.choices(["en", None, ""], k=len(texts))
    sources = rng.choices(
        ["hot", "b", "é", "😀", "￮", None, ""], [9, *[1] * 6], k=len(texts)
    )
    sparse_rows = [
        ("12 34", "en", "digits"),
        (None, "xx", "a"),
        ("rare", "xx", "b"),
        ("", "yy", "a"),
    ]
    return documents(spark, *zip(*zip(texts, langs, sources), *sparse_rows))


def test_report_matches_reference_sql(spark, sample):
    expected = _compute_divergences_in_duckdb(
        spark.read.parquet(f"{sample}/documents.parquet")
    )
    assert_same_rows(source_divergences(spark, sample), expected)


@pytest.mark.parametrize(
    "max_held_counts", [2**20, 64], ids=["one spill", "many spills"]
)
def test_edge_cases_match_reference_sql(odd_corpus, max_held_counts):
    result_df = compute_source_divergences(
        with_clashing_columns(odd_corpus), max_held_counts=max_held_counts
    )
    assert_same_rows(result_df, _compute_divergences_in_duckdb(odd_corpus))
    assert to_sorted_rows(result_df.filter("lang IN ('xx', 'yy')")) == [
        ("xx", "a", "pair", "b", 0, 1),
        ("xx", "b", "pair", "a", 0, 1),
    ]


@pytest.mark.parametrize(
    "piece_bytes", [4 << 20, 150], ids=["whole texts", "texts in pieces"]
)
def test_merged_stripes_have_exact_counts(odd_corpus, monkeypatch, piece_bytes):
    monkeypatch.setattr("formlearn.llm.stripes._TEXT_BYTES_AT_ONCE", piece_bytes)
    n_docs, counts = Counter(), defaultdict(Counter)
    for doc in odd_corpus.collect():
        for term, n in Counter(_terms(doc.text)).items():
            n_docs[doc.lang or "", term] += 1
            counts[doc.lang or "", term][doc.source or ""] += n
    stripes = build_term_stripes(odd_corpus, max_held_counts=100).collect()
    assert len(stripes) == len(counts)
    assert {stripe[:2]: stripe.n_docs for stripe in stripes} == n_docs
    assert {
        stripe[:2]: dict(zip(stripe.sources, stripe.counts)) for stripe in stripes
    } == counts


def _count_terms_in_chunks(text: pa.Array) -> dict[str, tuple]:
    stripes = _build_long_text_stripes(
        pa.record_batch({"lang": [""], "source": [""], "text": text})
    )
    return {row["term"]: (row["n_docs"], *row["counts"]) for row in stripes.to_pylist()}


@pytest.mark.parametrize("piece_bytes", [1, 7])
def test_chunking_does_not_split_terms(monkeypatch, piece_bytes):
    monkeypatch.setattr("formlearn.llm.stripes._TEXT_BYTES_AT_ONCE", piece_bytes)
    for text in filter(None, [*EDGE_CASE_TEXTS, *generate_fuzz_texts(40, 60)]):
        expected = {term: (1, n) for term, n in Counter(_terms(text)).items()}
        assert _count_terms_in_chunks(pa.array([text])) == expected


def test_chunked_counting_keeps_peak_memory_below_text_size(monkeypatch):
    monkeypatch.setattr("formlearn.llm.stripes._TEXT_BYTES_AT_ONCE", 1 << 16)
    text = pa.array(["Été, one 1 two one " * 400_000])
    tracemalloc.start()
    try:
        counts, (_, peak_bytes) = (
            _count_terms_in_chunks(text),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert counts == {"Été": (1, 400_000), "one": (1, 800_000), "two": (1, 400_000)}
    assert peak_bytes < text.nbytes / 2


def test_matches_hand_computed_example_with_tied_terms(spark):
    docs_df = documents(
        spark, ["B a", "c, c"], ["en", "en"], ["one", "two"], ids=[1, 1]
    )
    # The smoothed counts of a, b and c are 3, 3, 2 in "one", 2, 2, 4 in "two" and 3, 3, 4 overall.
    assert to_sorted_rows(compute_source_divergences(docs_df, min_documents=1)) == [
        ("en", "one", "pair", "two", 2 * 24_999_999 + 83_333_333, 1),
        ("en", "one", "term", "a", 8_333_333, 1),
        ("en", "one", "term", "b", 8_333_333, 2),
        ("en", "two", "pair", "one", 2 * 24_999_999 + 83_333_333, 1),
        ("en", "two", "term", "c", 11_111_111, 1),
    ]


def test_probabilities_are_exact_for_large_counts():
    counts = [1, 10**10 + 7, 10**15 - 1, 10**15]
    total = 10**15
    assert parts_per_billion(np.array(counts), total).tolist() == [
        1 + 10**9 * n // total for n in counts
    ]


def test_handles_empty_input_and_documents_without_terms(spark):
    assert compute_source_divergences(documents(spark, [])).collect() == []
    assert (
        compute_source_divergences(
            documents(spark, [None, "1"], sources=["a", "b"])
        ).count()
        == 2
    )
