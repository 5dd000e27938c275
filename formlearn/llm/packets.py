"""Compact encoding of sorted integer paths, at about two shuffled bytes per path element.

With one Spark row per n-gram, the data would be many times larger than the corpus. Instead, each
document block sends each shard one packet: a small trie stored per level as delta-encoded varints.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from formlearn.llm.batches import to_binary_array, flatten_bytes, sizes_to_offsets
from formlearn.operators.matrices import mark_run_starts


class TrieLevel(NamedTuple):
    """One level of a trie, sorted by `parent` (an index into the level above), then by `label`."""

    parent: np.ndarray
    label: np.ndarray

    def gaps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each label's delta from its previous sibling, and a mask of first children."""
        is_first = mark_run_starts(self.parent)
        return self.label - np.roll(self.label, 1) * ~is_first, is_first


def build_trie_levels(
    root: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[list[TrieLevel], np.ndarray]:
    """Return the trie of distinct paths from `root` along `columns`, and each path's leaf index."""
    levels, node = [], root
    for labels in columns:
        n_bits = int(labels.max(initial=0)).bit_length()
        keys, node = _unique_with_inverse(node << n_bits | labels)
        levels.append(TrieLevel(keys >> n_bits, keys & (1 << n_bits) - 1))
    return levels, node


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of the non-negative `keys`, and the inverse indices.

    NumPy's sort is several times faster than argsort, so each key's index is packed into its low
    bits whenever both fit in 64 bits.
    """
    n_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + n_bits > 64:
        return np.unique_inverse(keys)
    packed = (keys << n_bits | np.arange(len(keys))).view(np.uint64)
    packed.sort()
    sorted_keys = (packed >> n_bits).view(np.int64)
    inverse = np.empty_like(keys)
    is_new = mark_run_starts(sorted_keys)
    inverse[packed.view(np.int64) & (1 << n_bits) - 1] = np.cumsum(is_new) - 1
    return sorted_keys[np.flatnonzero(is_new)], inverse


def levels_to_paths(levels: Sequence[TrieLevel]) -> list[np.ndarray]:
    """Return each leaf's path: its root, followed by the label at each level."""
    node, *path = levels[-1]
    for level in levels[-2::-1]:
        node, path = level.parent[node], [level.label[node], *path]
    return [node, *path]


def packet_schema(depth: int) -> str:
    return ", ".join(
        ["block long", "shard long", *(f"level_{i} binary" for i in range(depth))]
    )


def to_packets(block: int, levels: Sequence[TrieLevel]) -> pa.RecordBatch:
    """Encode a trie as one `packet_schema` row per root, where each root is a shard id."""
    shards = np.unique(levels[0].parent)
    columns = {"block": np.full(len(shards), block), "shard": shards}
    bounds = np.append(shards, np.iinfo(np.int64).max)
    for i, level in enumerate(levels):
        bounds = np.searchsorted(level.parent, bounds)
        columns[f"level_{i}"] = pack_level(level, bounds)
    return pa.record_batch(columns)


def from_packets(packets: pa.RecordBatch) -> list[TrieLevel]:
    """Decode packets into one trie whose roots are the packets' row indices."""
    names = (name for name in packets.column_names if name.startswith("level_"))
    return [unpack_level(packets[name]) for name in names]


def pack_level(level: TrieLevel, bounds: np.ndarray) -> pa.Array:
    """Encode the nodes as one binary value per range in `bounds`, which must not split siblings."""
    deltas, is_first = level.gaps()
    return pack_varints(deltas << 1 | is_first, bounds)


def unpack_level(packed: pa.Array) -> TrieLevel:
    """Decode the binary values into one concatenated level, renumbering parents from 0."""
    values = unpack_varints(packed)
    is_first = values & 1
    prefix_sums = sizes_to_offsets(values >> 1)
    parent = np.cumsum(is_first) - 1
    return TrieLevel(
        parent,
        prefix_sums[1:] - prefix_sums[np.flatnonzero(is_first.astype(bool))][parent],
    )


def pack_varints(values: np.ndarray, bounds: np.ndarray | Sequence[int]) -> pa.Array:
    """Encode non-negative integers as base-128 varints, one binary value per range in `bounds`."""
    n_bytes = np.ones(len(values), np.uint8)
    for n_bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        n_bytes += values >= 1 << n_bits
    offsets = sizes_to_offsets(n_bytes)
    content = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        content[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = np.flatnonzero(has_more)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    return to_binary_array(content, offsets[bounds]).cast(pa.binary())


def unpack_varints(packed: pa.Array) -> np.ndarray:
    """Decode the varints in all binary values into one flat array."""
    content, _ = flatten_bytes(packed)
    positions = np.flatnonzero(content < 128)
    values = content[positions].astype(np.int64)
    active = np.arange(len(positions))
    while len(active):
        prev_bytes = content[positions - 1]
        remaining = np.flatnonzero(prev_bytes > 127)
        active = active[remaining]
        positions = positions[remaining] - 1
        values[active] = values[active] << 7 | prev_bytes[remaining] & 127
    return values
