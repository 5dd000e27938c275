"""Tests for periodic run detection. All texts, including the repetitive ones, are synthetic."""

import random
import re

import numpy as np
import pytest

from formlearn.llm import ntt, periodic_runs
from formlearn.llm.periodic_runs import find_periodic_runs, find_runs_in_batch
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


def find_runs_brute_force(
    words: list, min_words: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) runs by checking every period at every position."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.diff(
            word_ids[period:] == word_ids[:-period], prepend=False, append=False
        )
        spans = np.flatnonzero(boundaries).reshape(-1, 2) + [0, period]
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(min_words, 2 * period)
        ].tolist():
            segment = words[start:end]
            if all(segment[shift:] != segment[:-shift] for shift in range(1, period)):
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs_reference(
    words: list[str], runs: list[tuple[int, int, int]], between: str = " "
) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return between.join(word for i, word in enumerate(words) if i not in dropped)


def _generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[int]:
    """Generate nested repeats over a three-word vocabulary, randomly truncated at each level."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 2))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in _generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 5)[: rng.randint(1, 5 * len(unit))]


def _find_run_tuples(words: list[int], min_words: int = 12) -> list[tuple]:
    runs = find_runs_in_batch(
        np.array(words, int), np.zeros(len(words), int), min_words
    )
    return list(map(tuple, runs.T.tolist()))


@pytest.mark.parametrize("size, width", [(1, 1), (1, 2), (4, 11), (16, 64)])
def test_ntt_computes_sums_of_squared_differences(size, width):
    rng = np.random.default_rng(size)
    blocks, windows = (rng.integers(0, 2**31, (n, 3), np.uint64) for n in (size, width))
    shifted = (windows[i : i + size].astype(object) for i in range(width - size + 1))
    expected = np.array(
        [((part - blocks.astype(object)) ** 2).sum(axis=0) for part in shifted]
    )
    for prime, root in ntt._PRIMES_AND_ROOTS:
        assert (
            ntt.squared_differences(blocks, windows, prime, root) == expected % prime
        ).all()


def test_sum_divisible_by_one_prime_is_not_a_match():
    prime, root = ntt._PRIMES_AND_ROOTS[0]
    square_root_of_minus_one = pow(root, (prime - 1) // 4, prime)
    block = np.array([[1], [square_root_of_minus_one]], np.uint64)
    zeros = np.zeros((2, 1), "u8")
    assert ntt.squared_differences(block, zeros, prime, root) == 0
    assert not ntt.find_occurrences(block, zeros).any()


@pytest.mark.parametrize("min_words", [2, 5, 12, 13, 40])
def test_nested_and_overlapping_runs_match_brute_force(min_words):
    rng = random.Random(min_words)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    phase_shifted = [0, 1] * 90 + [0] + [0, 1] * 70
    for words in [
        *fibonacci,
        phase_shifted,
        *(_generate_nested_repeats(rng) for _ in range(150)),
    ]:
        assert _find_run_tuples(words, min_words) == find_runs_brute_force(
            words, min_words
        )


def test_finds_minimum_length_run_for_every_period_and_alignment():
    for period in range(1, 35):
        length = max(12, 2 * period)
        run_words = [i % period for i in range(length)]
        for start in range(17):
            prefix = list(range(100, 100 + start))
            assert _find_run_tuples(prefix + run_words) == [(start, length, period)]
            assert _find_run_tuples(prefix + run_words[:-1]) == []


def test_comparison_count_is_bounded_for_single_repeated_word(monkeypatch):
    match_lengths = []
    original_agreement = periodic_runs._agreement

    def agreement_spy(*args):
        match_lengths.append(original_agreement(*args))
        return match_lengths[-1]

    monkeypatch.setattr(periodic_runs, "_agreement", agreement_spy)
    n = 30_000
    assert _find_run_tuples(([0] * n + [1]) * 2) == [
        (0, n, 1),
        (0, 2 * n + 2, n + 1),
        (n + 1, n, 1),
    ]
    assert sum(map(np.sum, match_lengths)) < 400 * n


def test_finds_and_collapses_runs_per_document(spark):
    rng = random.Random(1)
    repetitive_texts = [
        " \n".join("aAé"[word] for word in _generate_nested_repeats(rng))
        for _ in range(60)
    ]
    texts = [*EDGE_CASE_TEXTS, *["la " * 11] * 9, *repetitive_texts]
    result = find_periodic_runs(documents(spark, texts))
    for row, text in zip(collect_sorted_by_id(result), texts, strict=True):
        assert row.runs == find_runs_brute_force(words_of(text))
        assert row.collapsed_text == collapse_runs_reference(words_of(text), row.runs)


def test_keep_layout_preserves_whitespace_around_collapsed_runs(spark):
    rng = random.Random(2)
    separators = [" ", "\n", "\r\n\t", "\v\f"]
    repetitive_texts = [
        "".join(
            rng.choice(separators) + "aAé"[word]
            for word in _generate_nested_repeats(rng)
        )
        for _ in range(60)
    ]
    indented_text = " Title\n\n" + "    say it again\n" * 5 + "End.\n"
    texts = [
        indented_text,
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *map(str.strip, repetitive_texts),
        LONG_TEXT,
    ]
    rows = collect_sorted_by_id(
        find_periodic_runs(documents(spark, texts), keep_layout=True)
    )
    assert rows[0].collapsed_text == " Title\n\n    say it again\nEnd.\n"
    for row, text in zip(rows, texts, strict=True):
        spaced_words = re.findall(r"\s*\S+|\s+", text or "", re.ASCII)
        assert row.collapsed_text == collapse_runs_reference(
            spaced_words, row.runs, between=""
        )
        assert row.runs or row.collapsed_text == (text or "")


def test_finds_run_with_very_long_period(spark):
    row = find_periodic_runs(
        documents(spark, [f"Start {LONG_TEXT}\n{LONG_TEXT} end"])
    ).first()
    assert row.runs == [(1, 240_000, 120_000)]
    assert row.collapsed_text == f"Start {LONG_TEXT} end"


def test_handles_extra_columns_duplicate_rows_and_empty_input(spark):
    docs = documents(spark, ["no " * 12] * 3, ids=[7, 7, None])
    input_df = with_clashing_columns(docs).selectExpr("*", "1 AS Runs")
    assert_keeps_other_columns(
        find_periodic_runs(input_df), input_df, ["runs", "collapsed_text"]
    )
    assert [row.collapsed_text for row in find_periodic_runs(docs).collect()] == [
        "no"
    ] * 3
    assert find_periodic_runs(docs.limit(0)).count() == 0
    scan_df = spark.range(1).selectExpr("string(id) AS text")
    assert "Exchange" not in get_physical_plan(find_periodic_runs(scan_df))
