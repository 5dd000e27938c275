"""Elias-Fano tries, stored as one file per shard, that tasks memory-map and search in place.

Each level consists of three sequences: the offset of each parent's children, the child labels, and
their values. Labels are offset by the last label of the previous context, which makes the whole
level a single monotonically increasing sequence (Pibiri and Venturini, 2017).
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, pmod, when, xxhash64

from formlearn.llm.batches import Batches, bounded_slices, sizes_to_offsets
from formlearn.llm.elias_fano import (
    WORD_DTYPE,
    EliasFano,
    PackedInts,
    join_sections,
    split_sections,
)
from formlearn.llm.packets import TrieLevel
from formlearn.operators.matrices import mark_run_starts
from formlearn.sources.files import resolve_arrow_path

_PACKED_BYTES_PER_BATCH = 2**17
# Skew threshold: packets over this multiple of the average size are salted with their block ID.
_HEAVY_SHARE = 8


def encode_trie(
    levels: Sequence[TrieLevel], values: Sequence[np.ndarray]
) -> np.ndarray:
    """Serialize a trie with the single root 0 and per-level integer `values` to machine words."""
    sections, n_parents = [], 1
    for level, level_values in zip(levels, values, strict=True):
        gaps, is_first = level.gaps()
        pointers = sizes_to_offsets(np.bincount(level.parent, minlength=n_parents))
        labels = sizes_to_offsets(gaps + is_first)
        sections += [
            EliasFano.encode(pointers),
            EliasFano.encode(labels),
            PackedInts.encode(level_values),
        ]
        n_parents = len(level.label)
    return join_sections(sections)


class Trie:
    """Reader for `encode_trie` output. Index `values[depth]` with the nodes returned by `find`."""

    def __init__(self, words: np.ndarray):
        sections = split_sections(words)
        self._pointers = [EliasFano(section) for section in sections[::3]]
        self._labels = [EliasFano(section) for section in sections[1::3]]
        self.values = [PackedInts(section) for section in sections[2::3]]

    def find(self, query_levels: Sequence[TrieLevel]) -> list[np.ndarray]:
        """Return, per level, the node index of each path in the query tree, or -1 if not found."""
        nodes = [np.zeros(query_levels[0].parent.max(initial=0) + 1, np.int64)]
        for (parent, label), pointers, labels in zip(
            query_levels, self._pointers, self._labels
        ):
            is_found = nodes[-1] >= 0
            contexts = nodes[-1][is_found]
            base = labels[pointers[contexts]]
            end = pointers[contexts + 1]
            active = np.flatnonzero(is_found[parent])
            context = sizes_to_offsets(is_found)[parent[active]]
            position = labels.find(base[context] + label[active] + 1)
            nodes.append(np.full(len(label), -1))
            nodes[-1][active] = np.where(
                (position > 0) & (position <= end[context]), position - 1, -1
            )
        return nodes[1:]


@dataclass(frozen=True)
class TrieShards:
    """Trie shards, numbered from 0, in a `folder` accessible to all executors. Never broadcast."""

    folder: str
    n_shards: int

    def write(self, shard: int, words: np.ndarray) -> None:
        """Write a shard atomically. Task retries are idempotent, as they write the same bytes."""
        fs, folder = resolve_arrow_path(self.folder)
        temp_path = f"{folder}/{uuid.uuid4().hex}._COPYING_"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(pa.py_buffer(words))
        fs.move(temp_path, f"{folder}/{shard:08d}.trie")

    def open(self, shard: int) -> Trie:
        """Open a shard, memory-mapping a local file or reading an object store file in full."""
        fs, path = resolve_arrow_path(f"{self.folder}/{shard:08d}.trie")
        open_file = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        with open_file(path) as stream:
            return Trie(np.frombuffer(stream.read_buffer(), WORD_DTYPE))

    def consult(
        self,
        packets: DataFrame,
        lookup_fn: Callable[[Trie, pa.RecordBatch], pa.RecordBatch],
        schema: str,
        n_blocks: int,
        block_bytes: int,
    ) -> DataFrame:
        """Repartition packets by shard and apply `lookup_fn` to them in small batches.

        `block_bytes` is the approximate total size of the last level across a block's packets. Any
        task can open any shard, so the partition key is salted to spread a shard over several tasks
        when there are few shards or the shard is hot.
        """

        def process_partition(batches: Batches) -> Batches:
            trie = current_shard = None
            for batch in batches:
                shards = batch["shard"].to_numpy()
                for start, stop in pairwise(
                    [*np.flatnonzero(mark_run_starts(shards)), len(batch)]
                ):
                    if current_shard != shards[start]:
                        trie = self.open(shards[start])
                        current_shard = shards[start]
                    shard_batch = batch[start:stop]
                    for chunk in bounded_slices(
                        shard_batch.columns[-1], _PACKED_BYTES_PER_BATCH
                    ):
                        yield lookup_fn(trie, shard_batch[chunk])

        n_tasks = max(
            packets.sparkSession.sparkContext.defaultParallelism, n_blocks // 3
        )
        is_oversized = (
            length(packets.columns[-1])
            > 256 + _HEAVY_SHARE * block_bytes / self.n_shards
        )
        default_salt = pmod(xxhash64("block"), lit(1 + 4 * n_tasks // self.n_shards))
        salt = when(is_oversized, col("block")).otherwise(default_salt)
        partitioned = packets.repartition(n_tasks, col("shard"), salt)
        return partitioned.sortWithinPartitions("shard").mapInArrow(
            process_partition, schema
        )
