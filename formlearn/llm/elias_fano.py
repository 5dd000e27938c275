"""Compressed integer sequences that support lookups without decompression.

Each structure is a single array of 64-bit words, so it can be a view of a memory-mapped file. All
lookups are vectorized over arrays of indices or values.
"""

from collections.abc import Sequence

import numpy as np

from formlearn.llm.batches import sizes_to_offsets
from formlearn.operators.matrices import mark_run_starts

WORD_DTYPE = np.dtype("<u8")

# Lookup table of set-bit positions for each byte value, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).astype(np.uint8)


def join_sections(sections: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate word arrays, prefixed by a header with their count and lengths."""
    return np.concatenate(
        [np.array([len(sections), *map(len, sections)], WORD_DTYPE), *sections]
    )


def split_sections(words: np.ndarray) -> list[np.ndarray]:
    """Split the output of `join_sections` into one view per section."""
    n_sections = int(words[0])
    return np.split(
        words[1 + n_sections :], np.cumsum(words[1:n_sections], dtype=np.int64)
    )


def _read_bits(words: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
    """Read 64 bits starting at each bit offset. `words` must end with a padding word."""
    word_idx = bit_offsets >> 6
    shift = (bit_offsets & 63).view(WORD_DTYPE)
    return words.take(word_idx) >> shift | words[1:].take(word_idx) << 1 << 63 - shift


class PackedInts:
    """Integers bit-packed as deltas from their minimum (frame-of-reference encoding)."""

    def __init__(self, words: np.ndarray):
        self._smallest, self._width = words[:2].view(np.int64).tolist()
        self._words = words[2:]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = values.min() if len(values) else 0
        deltas = (values - min_value).astype(WORD_DTYPE)
        width = int(deltas.max(initial=0)).bit_length()
        bit_offsets = np.arange(len(values)) * width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(WORD_DTYPE)
        run_starts = np.flatnonzero(mark_run_starts(word_idx))
        run_ends = np.append(run_starts, len(values))[1:] - 1
        words = np.zeros(len(values) * width // 64 + 2, WORD_DTYPE)
        words[word_idx[run_starts]] = np.bitwise_or.reduceat(
            deltas << shift, run_starts
        )
        words[word_idx[run_ends] + 1] |= deltas[run_ends] >> 1 >> 63 - shift[run_ends]
        return np.append(np.array([min_value, width], np.int64).view(WORD_DTYPE), words)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        deltas = _read_bits(self._words, places * self._width) & (1 << self._width) - 1
        return deltas.view(np.int64) + self._smallest


class EliasFano:
    """A non-decreasing sequence of n integers below u, encoded in about 4 + log2(u / n) bits each.

    The low bits of each value are bit-packed. The high bits identify its bucket, and a bit vector
    stores a zero for each bucket followed by a one for each value in it. Per-word cumulative counts
    of zeros and ones take two of those four bits and support select queries (the k-th one or zero).
    """

    def __init__(self, words: np.ndarray):
        header, low, self._high, counts = split_sections(words)
        self._low_bits, self._n_buckets = header.tolist()
        self._low = PackedInts(low)
        self._zeros_before, self._ones_before = counts.view("<u4").reshape(2, -1)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        if not 0 < len(values) < 2**30:
            raise ValueError(
                "A sequence must have at least one value and fewer than 2^30."
            )
        low_bits = max(0, int(values[-1] // len(values)).bit_length() - 1)
        n_buckets = int(values[-1] >> low_bits) + 1
        is_set = np.zeros(64 * ((len(values) + n_buckets) // 64 + 2), bool)
        is_set[(values >> low_bits) + np.arange(1, len(values) + 1)] = True
        high = np.packbits(is_set, bitorder="little").view(WORD_DTYPE)
        ones_before = sizes_to_offsets(np.bitwise_count(high))[:-1]
        counts = (
            np.append(64 * np.arange(len(high)) - ones_before, ones_before)
            .astype("<u4")
            .view(WORD_DTYPE)
        )
        low = PackedInts.encode(values & (1 << low_bits) - 1)
        return join_sections(
            [np.array([low_bits, n_buckets], WORD_DTYPE), low, high, counts]
        )

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (
            self._select(places, True) - places - 1 << self._low_bits
            | self._low[places]
        )

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the index of each value's first occurrence, or -1 if it is not found."""
        bucket = np.minimum(values >> self._low_bits, self._n_buckets - 1)
        target_low = values - (bucket << self._low_bits)
        bucket_start = self._select(bucket, False)
        next_bits = _read_bits(self._high, bucket_start + 1)
        size = np.bitwise_count(next_bits & ~(next_bits + 1)).astype(np.int64)
        saturated = np.flatnonzero(size == 64)
        size[saturated] = (
            self._select(bucket[saturated] + 1, False) - bucket_start[saturated] - 1
        )

        index = bucket_start - bucket
        is_occupied = size > 0
        active = np.flatnonzero(size > 1)
        while len(active):
            half = size[active] >> 1
            in_upper_half = self._low[index[active] + half - 1] < target_low[active]
            index[active] += half * in_upper_half
            size[active] = remaining = np.where(
                in_upper_half, size[active] - half, half
            )
            active = active[np.flatnonzero(remaining > 1)]
        return np.where(is_occupied & (self._low[index] == target_low), index, -1)

    def _select(self, ranks: np.ndarray, select_ones: bool) -> np.ndarray:
        """Return the bit vector positions of the ones (or zeros) with the given ranks."""
        prefix_counts = self._ones_before if select_ones else self._zeros_before
        ranks = ranks.astype("<u4")
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = self._high.take(word_idx) if select_ones else ~self._high.take(word_idx)
        local_rank = (ranks - prefix_counts.take(word_idx)).astype(np.uint8)
        bit_offset = np.uint8(0)
        for width in (32, 16, 8):
            lower_popcount = np.bitwise_count(bits & (1 << width) - 1)
            in_upper_half = (local_rank >= lower_popcount).view(np.uint8)
            local_rank -= lower_popcount * in_upper_half
            bits >>= in_upper_half * width
            bit_offset = bit_offset + in_upper_half * width
        return (
            64 * word_idx
            + bit_offset
            + _SET_BIT_POSITIONS.take((bits & 255).view(np.int64) * 8 + local_rank)
        )
