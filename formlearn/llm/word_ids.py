"""Encode texts as word IDs using a sharded vocabulary that need not fit on a single machine.

Texts are grouped into blocks, each with its own list of distinct words. Only those lists are
aggregated and looked up, so very frequent words cause no skew. Words are keyed by a 62-bit hash.
IDs are assigned in descending frequency order, which keeps them compact and lets a small table map
every ID to its count.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    inline,
    monotonically_increasing_id,
)

from formlearn.llm.batches import Batches, rebatch, split_words
from formlearn.llm.columns import text_or_empty
from formlearn.llm.packets import (
    TrieLevel,
    from_packets,
    pack_varints,
    packet_schema,
    to_packets,
    unpack_varints,
)
from formlearn.llm.tables import stored
from formlearn.llm.tries import TrieShards, Trie, encode_trie
from formlearn.operators.matrices import places_in_runs, mark_run_starts, to_lists
from formlearn.sources import files

# ID of the end-of-text token, which also serves as the context before a text's first word.
END = 0


class Frequencies(NamedTuple):
    """Run-length encoded counts: IDs in the run starting at `first_ids[k]` occur `counts[k]` times.

    The last ID is reserved for unknown words. N tokens can have at most √(2N) distinct
    counts, which bounds the size of this table.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @property
    def n_distinct(self) -> int:
        return int(np.diff(self.first_ids) @ (self.counts[:-1] > 0))

    @property
    def n_tokens(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    @property
    def unknown_id(self) -> int:
        return int(self.first_ids[-1])

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]


def tokenize_into_blocks(
    docs: DataFrame, held_out: Column, block_bytes: int
) -> DataFrame:
    """Tokenize into one row per `block` of whole texts. Store the result to keep block IDs stable.

    `words` holds the block's distinct word hashes, sorted by descending `counts`. `tokens` packs
    each word's 1-based index into that list, with `END` after each text. ASCII letters are
    lowercased. The `held_out` texts are excluded from the counts and follow the `n_learned` training
    tokens.
    """

    def build_blocks(batches: Batches) -> Batches:
        for batch in rebatch(batches, "text", block_bytes):
            batch, n_train_docs = (
                batch.sort_by("held_out"),
                batch["held_out"].false_count,
            )
            words, offsets = split_words(pc.ascii_lower(batch["text"]))
            words = words.cast(pa.binary()).dictionary_encode()
            unique_words = words.dictionary.to_numpy(False)
            codes = words.indices.to_numpy()
            hashes = (
                np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64) >> 2
            )
            counts = np.bincount(codes[: offsets[n_train_docs]], minlength=len(hashes))
            order = np.argsort(-counts)
            tokens = np.insert((np.argsort(order) + 1)[codes], offsets[1:], END)
            yield pa.record_batch(
                {
                    "doc_ids": to_lists(batch["doc_id"], [len(batch)]),
                    "words": to_lists(hashes.view(np.int64)[order], [len(order)]),
                    "counts": to_lists(counts[order], [len(order)]),
                    "tokens": pack_varints(tokens, [0, len(tokens)]),
                    "n_learned": [offsets[n_train_docs] + n_train_docs],
                }
            )
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        col("doc_id").cast("long"),
        text_or_empty("text").alias("text"),
        held_out.eqNullSafe(True).alias("held_out"),
    )
    array_fields = "doc_ids array<long>, words array<long>, counts array<long>"
    blocks = texts.mapInArrow(
        build_blocks, f"{array_fields}, tokens binary, n_learned long"
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def iter_blocks(batches: Batches) -> Batches:
    """Yield each block as a single-row batch."""
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


@dataclass(frozen=True)
class Vocabulary:
    """A sharded vocabulary. `shards` holds single-level tries that map word hashes to IDs."""

    shards: TrieShards
    frequencies: Frequencies

    def encode(self, blocks: DataFrame, n_blocks: int, block_bytes: int) -> DataFrame:
        """Map the `tokens` of stored blocks to vocabulary IDs and drop the per-block word lists."""
        n_shards = self.shards.n_shards
        unknown_id = self.frequencies.unknown_id

        def build_sorted_query(block: pa.RecordBatch) -> tuple[np.ndarray, TrieLevel]:
            words = block["words"].flatten().to_numpy()
            order = np.argsort(words)
            return order, TrieLevel(
                *np.divmod(words[order], _hashes_per_shard(n_shards))
            )

        def build_requests(batches: Batches) -> Batches:
            for block in iter_blocks(batches):
                yield to_packets(
                    block["block"][0].as_py(), build_sorted_query(block)[1:]
                )

        def lookup_ids(trie: Trie, packets: pa.RecordBatch) -> pa.RecordBatch:
            (query,) = from_packets(packets)
            (node,) = trie.find([query])
            ids = np.where(node < 0, unknown_id, trie.values[0][np.maximum(node, 0)])
            offsets = np.searchsorted(query.parent, np.arange(len(packets) + 1))
            return packets.drop_columns("level_0").append_column(
                "ids", pack_varints(ids, offsets)
            )

        def remap_tokens(block_table: pa.Table, responses: pa.Table) -> pa.Table:
            (block,) = block_table.combine_chunks().to_batches()
            order, _ = build_sorted_query(block)
            ids = np.full(len(order) + 1, END)
            ids[order + 1] = unpack_varints(
                responses.sort_by("shard")["ids"].combine_chunks()
            )
            tokens = ids[unpack_varints(block["tokens"])]
            packed = pack_varints(tokens, [0, len(tokens)])
            return block_table.select(["block", "doc_ids", "n_learned"]).append_column(
                "tokens", packed
            )

        requests = blocks.select("block", "words").mapInArrow(
            build_requests, packet_schema(1)
        )
        response_schema = "block long, shard long, ids binary"
        responses = self.shards.consult(
            requests, lookup_ids, response_schema, n_blocks, block_bytes // 4
        )
        n_tasks = max(
            blocks.sparkSession.sparkContext.defaultParallelism, n_blocks // 4
        )
        partitioned = (
            df.repartition(n_tasks, "block")
            for df in (blocks.drop("counts"), responses)
        )
        cogrouped = (
            next(partitioned)
            .groupBy("block")
            .cogroup(next(partitioned).groupBy("block"))
        )
        schema = "block long, doc_ids array<long>, n_learned long, tokens binary"
        return cogrouped.applyInArrow(remap_tokens, schema)


def _hashes_per_shard(n_shards: int) -> int:
    return -(-(2**62) // n_shards)


def fit_vocabulary(
    blocks: DataFrame, folder: str, work_folder: str, words_per_shard: int
) -> Vocabulary:
    """Assign IDs to the words of stored blocks and write the trie shards to the new `folder`.

    Intermediate counts are stored in `work_folder`. Frequency ties are broken by hash.
    """
    spark = blocks.sparkSession
    block_counts = blocks.select(inline(arrays_zip("words", "counts"))).toDF(
        "word", "n"
    )
    train_counts = (
        block_counts.filter("n > 0").groupBy("word").agg(F.sum("n").alias("n"))
    )
    word_counts = stored(train_counts, f"{work_folder}/counts")
    histogram = (
        word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    counts, sizes = (column.to_numpy() for column in histogram.columns)
    n_docs = (blocks.agg(F.sum("n_learned")).first()[0] or 0) - counts @ sizes
    frequencies = Frequencies(np.cumsum([0, 1, *sizes]), np.array([n_docs, *counts, 0]))
    shards = TrieShards(
        files.ensure_folder(spark, folder),
        1 + frequencies.n_distinct // words_per_shard,
    )
    shard_width = _hashes_per_shard(shards.n_shards)
    histogram_bc = spark.sparkContext.broadcast((counts, sizes))

    def write_shard(key: tuple, words: pa.Table, offset_table: pa.Table) -> pa.Table:
        words = words.sort_by([("n", "descending"), ("word", "ascending")])
        hashes = words["word"].to_numpy()
        n = words["n"].to_numpy()
        all_counts, all_sizes = histogram_bc.value
        base_ids = np.cumsum([1, *all_sizes])[np.searchsorted(-all_counts, -n)]
        offsets = (
            offset_table.sort_by([("n", "descending")])["before"].drop_null().to_numpy()
        )
        ids = (
            base_ids
            + offsets[np.cumsum(mark_run_starts(n)) - 1]
            + places_in_runs(mark_run_starts(n))
        )
        order = np.argsort(hashes)
        level = TrieLevel(np.zeros_like(order), hashes[order] % shard_width)
        shards.write(key[0].as_py(), encode_trie([level], [ids[order]]))
        return pa.table({"n_words": [len(words)]})

    sharded = word_counts.withColumn("shard", expr(f"word div {shard_width}"))
    # Each window partition holds at most one row per shard.
    offset = F.sum("count").over(Window.partitionBy("n").orderBy("shard")) - col(
        "count"
    )
    shard_offsets = (
        sharded.groupBy("shard", "n")
        .count()
        .select("shard", "n", offset.alias("before"))
    )
    all_shards = spark.range(shards.n_shards).toDF("shard")
    shard_offsets = all_shards.unionByName(shard_offsets, allowMissingColumns=True)
    cogrouped = sharded.groupBy("shard").cogroup(shard_offsets.groupBy("shard"))
    stored(
        cogrouped.applyInArrow(write_shard, "n_words long"),
        f"{work_folder}/word-shards",
    )
    return Vocabulary(shards, frequencies)
