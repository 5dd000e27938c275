"""Detect and collapse periodic runs (tandem repeats) in text.

Looping generators and broken scrapers produce such runs, with periods from one word to thousands.
In a run of period q, at least q consecutive words match the words q positions later. So for the
power of two B with 2B - 1 <= q < 4B - 1, some aligned block of B words repeats at distance q.
At each scale B, every block is convolved with the window that follows it, and the exact matches
are used as seeds and extended in both directions.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from formlearn.llm import ntt
from formlearn.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    split_words,
    with_kernel_columns,
)
from formlearn.llm.columns import restore_columns, stash_columns, text_or_empty
from formlearn.operators.matrices import mark_run_starts, iter_slices, to_lists

MIN_RUN_WORDS = 12

_RESULTS = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
)
_VALUES_PER_TRANSFORM = 2**16
_WHITE_SPACE = list(b" \t\n\v\f\r")


class _Seeds(NamedTuple):
    """Blocks of `size` words at `start` that repeat at `distance`, sorted by (start, distance)."""

    start: np.ndarray
    distance: np.ndarray
    size: int


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, keep_layout: bool = False
) -> DataFrame:
    """Add `runs` and `collapsed_text` columns for `text`, in one scan and without a shuffle.

    A run is a maximal span of words with smallest period q and length at least
    max(`min_words`, 2q). `runs` lists all of them, including nested and overlapping ones, sorted
    by `start` (a zero-based word index) and then `period`. `collapsed_text` drops the words after
    each run's first period and joins the rest with single spaces. With `keep_layout`, only the
    dropped words and their leading whitespace are removed, so line breaks are preserved and a text
    without runs is unchanged.

    A null text is treated as "", and a blank text has no runs. Duplicate rows are processed
    individually, and empty input returns no rows. Long texts are searched without splitting, in
    O(n log² n) time and a few hundred bytes per word. The two output columns overwrite existing
    columns of the same name; all other columns pass through.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words.")

    def find_and_collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        words, offsets = split_words(texts)
        text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
        word_ids = words.dictionary_encode().indices.to_numpy()
        start, length, period = find_runs_in_batch(word_ids, text_idx, min_words)

        run_structs = pa.StructArray.from_arrays(
            [start - offsets[text_idx[start]], length, period],
            ["start", "length", "period"],
        )
        drop_bounds = start + period, start + length
        n_starts, n_ends = (
            np.bincount(bound, minlength=len(words) + 1) for bound in drop_bounds
        )
        keep_mask = np.cumsum(n_starts - n_ends)[:-1] == 0
        runs = to_lists(run_structs, np.bincount(text_idx[start], minlength=len(texts)))
        if keep_layout:
            return runs, _collapse_preserving_layout(texts, keep_mask)
        retained_words = to_lists(
            words.filter(keep_mask), np.diff(sizes_to_offsets(keep_mask)[offsets])
        )
        return runs, pc.binary_join(retained_words, pa.scalar(" ", words.type))

    result = with_kernel_columns(
        stash_columns(docs, text=text_or_empty("text")),
        "text",
        find_and_collapse,
        _RESULTS,
    )
    return restore_columns(result, docs, ["runs", "collapsed_text"])


def _collapse_preserving_layout(texts: pa.Array, keep_mask: np.ndarray) -> pa.Array:
    """Remove the words where `keep_mask` is false, along with their leading whitespace."""
    content, bounds = flatten_bytes(texts)
    is_space = np.isin(content, _WHITE_SPACE)
    is_boundary = np.append(is_space, True)
    is_boundary[bounds] = True
    word_ends = 1 + np.flatnonzero(~is_space & is_boundary[1:])
    # A text's first word is always kept, which preserves the whitespace at text boundaries.
    byte_mask = np.repeat(
        np.append(keep_mask, True), np.diff(word_ends, prepend=0, append=len(content))
    )
    return to_binary_array(
        content[byte_mask], sizes_to_offsets(byte_mask)[bounds]
    ).cast(pa.string())


def find_runs_in_batch(
    word_ids: np.ndarray, text_idx: np.ndarray, min_words: int
) -> np.ndarray:
    """Return all runs in concatenated texts as an array with rows `start`, `length`, `period`."""
    codes, max_gap = _encode_words_with_gaps(word_ids, text_idx)
    max_period = np.bincount(text_idx).max(initial=0) // 2
    run_chunks = [np.empty((3, 0), np.int64)]
    size = 1
    min_distance = 1
    while min_distance <= max_period:
        max_distance = 4 * size - 2
        # Skip this scale if even the shortest run repeats a block of the next scale.
        if 2 * max_distance >= min_words:
            # A block can only repeat within `max_distance` if each of its words does.
            starts = size * np.flatnonzero(max_gap <= max_distance)
            seeds = _find_seeds(codes, starts, size, min_distance, max_distance)
            if len(seeds.start):
                spans = _extend_seeds(codes, seeds)
                run_chunks.append(
                    spans[:, spans[1] >= np.maximum(min_words, 2 * spans[2])]
                )
            min_distance = max_distance + 1
        max_gap = np.maximum(max_gap[:-1:2], max_gap[1::2])
        size = 2 * size

    # Deduplicate: multiples of a run's period yield the same span (Fine and Wilf, 1965).
    runs = np.concatenate(run_chunks, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, mark_run_starts(runs[0]) | mark_run_starts(runs[1])] - [
        [1],
        [0],
        [0],
    ]


def _encode_words_with_gaps(
    word_ids: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's code, unique to its text, and the distance to its next occurrence.

    The codes are padded with a sentinel 0 at both ends so that every comparison terminates.
    """
    keys = np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids)))
    positions = keys & 0xFFFFFFFF
    is_new = mark_run_starts(keys >> 32) | mark_run_starts(text_idx[positions])
    codes = np.zeros(len(keys) + 2, np.int32)
    gaps = np.full(len(keys) + 2, np.iinfo(np.int64).max)
    codes[positions + 1] = np.cumsum(is_new)
    repeats = np.flatnonzero(~is_new)
    gaps[positions[repeats - 1] + 1] = positions[repeats] - positions[repeats - 1]
    return codes, gaps


def _find_seeds(
    codes: np.ndarray,
    starts: np.ndarray,
    size: int,
    min_distance: int,
    max_distance: int,
) -> _Seeds:
    """Find repeats of the blocks at `starts`, from `min_distance` to `max_distance` words ahead."""
    block_offsets = np.arange(size)[:, None]
    window_offsets = np.arange(min_distance, max_distance + size)[:, None]
    seed_chunks = [np.empty((2, 0), np.int64)]
    for batch in iter_slices(len(starts), _VALUES_PER_TRANSFORM // len(window_offsets)):
        positions = starts[batch]
        matches = ntt.find_occurrences(
            codes[positions + block_offsets],
            codes.take(positions + window_offsets, mode="clip"),
        )
        block, shift = np.nonzero(matches.T)
        seed_chunks.append([positions[block], min_distance + shift])
    return _Seeds(*np.concatenate(seed_chunks, axis=1), size)


def _extend_seeds(codes: np.ndarray, seeds: _Seeds) -> np.ndarray:
    """Extend the seeds to maximal spans and return their `start`, `length` and `period`.

    Adjacent blocks with the same distance form a chain, and only the chain's ends are extended.
    """
    start, distance, size = seeds
    order = np.lexsort((start, distance))
    is_chain_start = mark_run_starts(distance[order]) | mark_run_starts(
        start[order] - size * np.arange(len(order))
    )

    def extend(
        seed_idx: np.ndarray, boundary: np.ndarray, direction: int
    ) -> np.ndarray:
        pos = (
            boundary
            + direction * _known_match_lengths(codes, seeds, boundary, direction)
        )[seed_idx]
        return pos + direction * _agreement(
            codes, pos, pos + distance[seed_idx], direction, size
        )

    first = order[is_chain_start]
    last = order[np.roll(is_chain_start, -1)]
    begin = extend(first, start - 1, -1) + 1
    end = extend(last, start + size, 1)
    return np.array([begin, end - begin + distance[first], distance[first]])


def _known_match_lengths(
    codes: np.ndarray, seeds: _Seeds, boundary: np.ndarray, direction: int
) -> np.ndarray:
    """Return a lower bound on the match length from `boundary` at each seed's distance.

    A block with closely spaced occurrences is periodic with that spacing. It matches each of them
    for as long as the period holds on both sides, so this is measured once per group. Comparing
    word by word would take quadratic time on a text consisting of a single repeated word.
    """
    start, distance, size = seeds
    is_near_prev = ~mark_run_starts(start) & (np.diff(distance, prepend=0) <= size // 2)
    is_near_next = np.roll(is_near_prev, -1)
    first = np.flatnonzero(is_near_next & ~is_near_prev)
    last = np.flatnonzero(is_near_prev & ~is_near_next)
    spacing = distance[first + 1] - distance[first]
    outermost = distance[last if direction > 0 else first]
    block_extent, repeat_extent = (
        _agreement(codes, pos, pos - direction * spacing, direction, size)
        for pos in (boundary[first], boundary[first] + outermost)
    )
    grouped_seeds = np.flatnonzero(is_near_next | is_near_prev)
    group_idx = np.searchsorted(last, grouped_seeds)
    match_lengths = np.zeros(len(start), np.int64)
    gap_to_outermost = abs(outermost[group_idx] - distance[grouped_seeds])
    match_lengths[grouped_seeds] = np.minimum(
        block_extent[group_idx], repeat_extent[group_idx] + gap_to_outermost
    )
    return match_lengths


def _agreement(
    codes: np.ndarray, one: np.ndarray, other: np.ndarray, direction: int, limit: int
) -> np.ndarray:
    """Count consecutive matching codes from positions `one` and `other`. May stop at `limit`."""
    match_lengths, active, n_compared = (
        np.zeros(len(one), np.int64),
        np.arange(len(one)),
        0,
    )
    while len(active) and n_compared < limit:
        offsets = direction * np.arange(n_compared, 2 * n_compared + 1)
        windows = [
            codes.take(pos[active, None] + offsets, mode="clip") for pos in (one, other)
        ]
        n_equal = np.logical_and.accumulate(windows[0] == windows[1], axis=1).sum(
            axis=1
        )
        match_lengths[active] += n_equal
        active, n_compared = active[n_equal == len(offsets)], n_compared + len(offsets)
    return match_lengths
