"""Score texts with a word trigram model that retains every n-gram of its training corpus.

Each order is smoothed towards the next lower order with a Dirichlet prior of weight s (MacKay and
Peto, 1995). Unigrams use add-one smoothing:

    p(w) = (c(w) + 1) / (N + V + 1)
    p(w | v) = (c(v w) + s p(w)) / (c(v) + s)
    p(w | u v) = (c(u v w) + s p(w | v)) / (c(u v) + s)

The trigram denominator is applied one token early, at the bigram "u v" (Heafield et al., 2012).
A text's total score is unchanged, and each token needs only the single trie path v, w, u, so the
trie can be split into shards that are built and queried independently. Each node stores the
quantised log score of a token whose path ends there. Query n-grams are shuffled to the shards;
the model itself is never shuffled.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from formlearn.llm.batches import Batches, cache_per_worker, rebatch
from formlearn.llm.packets import (
    TrieLevel,
    from_packets,
    build_trie_levels,
    pack_level,
    pack_varints,
    packet_schema,
    levels_to_paths,
    to_packets,
    unpack_level,
    unpack_varints,
)
from formlearn.llm.tables import stored, working_folder
from formlearn.llm.tries import TrieShards, Trie, encode_trie
from formlearn.llm.word_ids import (
    END,
    Frequencies,
    Vocabulary,
    tokenize_into_blocks,
    fit_vocabulary,
    iter_blocks,
)
from formlearn.operators.matrices import with_columns
from formlearn.runtime import scratch_path
from formlearn.sources import files

PRIOR = 256.0
STEPS_PER_DECADE = 256
SHARD_TOKENS = 2**20
BLOCK_BYTES = 6 << 20

_MAX_HOT_BIGRAMS = 2**20
# Odd multipliers for hash-partitioning a path's three ids across the shards.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_SUMMARY_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double"


@dataclass(frozen=True)
class _ModelMetadata:
    """Lightweight model state that is available to every task.

    N-grams are sharded by context id. To limit skew, the first `n_hot` contexts are also sharded
    by the next word, and `hot_pairs` (with counts in `hot_counts`) by the third word as well.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    n_hot: int
    hot_pairs: np.ndarray
    hot_counts: np.ndarray
    n_shards: int
    prior: float
    steps_per_decade: int

    @cached_property
    def frequencies(self) -> Frequencies:
        return Frequencies(self.first_ids, self.counts)

    @cached_property
    def smoothed_total(self) -> int:
        return self.frequencies.n_tokens + self.frequencies.n_distinct + 1

    def tree_of(self, tokens: np.ndarray) -> tuple[list[TrieLevel], np.ndarray]:
        """Return a block's n-gram trie, rooted at shard ids, and each token's leaf index."""
        v, w = np.roll(tokens, 1), tokens
        u = np.where(v == END, END, np.roll(tokens, 2))
        shard_keys = (v, w * (v < self.n_hot), u * (self.count_if_hot(v, w) > 0))
        hashes = sum(
            ids.view(np.uint64) * factor
            for ids, factor in zip(shard_keys, _HASH_MULTIPLIERS)
        )
        return build_trie_levels(
            ((hashes >> 32) * self.n_shards >> 32).view(np.int64), [v, w, u]
        )

    def count_if_hot(self, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return each bigram's count if it is hot, otherwise 0."""
        counts = np.zeros(len(v), np.int64)
        candidates = np.flatnonzero(np.maximum(v, w) < self.n_hot)
        if len(self.hot_pairs):
            keys = v[candidates] * self.n_hot + w[candidates]
            positions = np.searchsorted(self.hot_pairs[:-1], keys)
            counts[candidates] = self.hot_counts[positions] * (
                self.hot_pairs[positions] == keys
            )
        return counts

    def steps(
        self,
        n_v: np.ndarray,
        n_w: np.ndarray,
        n_vw: np.ndarray,
        n_uvw: np.ndarray,
        w: np.ndarray,
    ) -> np.ndarray:
        """Compute each token's log10 probability from n-gram counts, in quantisation steps."""
        bigram_prob = (n_vw + self.prior / self.smoothed_total * (n_w + 1)) / (
            n_v + self.prior
        )
        adjusted_prob = (n_uvw + self.prior * bigram_prob) / (
            n_vw * (w != END) + self.prior
        )
        return np.rint(np.log10(adjusted_prob) * self.steps_per_decade).astype(np.int64)


@dataclass(frozen=True)
class NgramModel:
    """A trigram model stored under `path`. Create one with `fit_ngram_model` or `load`."""

    path: str
    n_word_shards: int
    outline: _ModelMetadata

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        manifest = json.loads(files.read_text(spark, f"{path}/model.json"))
        fields = (
            np.array(v, np.int64) if isinstance(v, list) else v
            for v in manifest["outline"]
        )
        return cls(
            files.ensure_folder(spark, path),
            manifest["n_word_shards"],
            _ModelMetadata(*fields),
        )

    @property
    def train_tokens(self) -> int:
        return self.outline.frequencies.n_tokens

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per row.

        A text's tokens are its words plus an end token. `score` sums their quantised log10
        probabilities, and `base_score` is the exact unigram log10 probability. `n_known` counts
        the tokens seen in training. A null or blank text has only the end token. Duplicate rows
        and rows with null ids are scored individually, other columns are ignored, and empty input
        returns no rows. A text longer than `block_bytes` is scored without splitting, using about
        30 times its size in memory.
        """
        vocabulary = Vocabulary(
            TrieShards(f"{self.path}/words", self.n_word_shards),
            self.outline.frequencies,
        )
        with working_folder(docs.sparkSession) as work_dir:
            with working_folder(docs.sparkSession) as staging_dir:
                blocks = stored(
                    tokenize_into_blocks(docs, lit(False), block_bytes),
                    f"{staging_dir}/blocks",
                )
                encoded = vocabulary.encode(blocks, blocks.count(), block_bytes)
                encoded = stored(encoded, f"{work_dir}/ids")
            return self.score_blocks(encoded, block_bytes)

    def score_blocks(self, encoded: DataFrame, block_bytes: int) -> DataFrame:
        """Like `score`, but for materialised blocks encoded with this model's vocabulary.

        Each block is first scored from the metadata alone, then corrected by shard lookups.
        """
        n_blocks = encoded.count()
        get_metadata = cache_per_worker(
            encoded.sparkSession, _ModelMetadata, *_fields(self.outline)
        )

        def build_requests(batches: Batches) -> Batches:
            for block in iter_blocks(batches):
                tokens = unpack_varints(block["tokens"])
                levels, leaf = get_metadata().tree_of(tokens)
                leaf_doc_keys = np.sort(
                    leaf << 32 | np.cumsum(np.roll(tokens, 1) == END) - 1
                )
                doc_level = TrieLevel(leaf_doc_keys >> 32, leaf_doc_keys & 0xFFFFFFFF)
                yield to_packets(block["block"][0].as_py(), [*levels, doc_level])

        def look_up_corrections(trie: Trie, packets: pa.RecordBatch) -> pa.RecordBatch:
            return _compute_score_corrections(get_metadata(), trie, packets)

        def summarize(batches: Batches) -> Batches:
            return (
                _summarize_block(get_metadata(), block)
                for block in iter_blocks(batches)
            )

        def apply_corrections(summary: pa.Table, corrections: pa.Table) -> pa.Table:
            summary = summary.sort_by("place")
            zigzag_deltas = unpack_varints(corrections["steps"].combine_chunks())
            doc_idx = unpack_level(corrections["places"].combine_chunks()).label
            deltas = np.bincount(
                doc_idx, zigzag_deltas >> 1 ^ -(zigzag_deltas & 1), len(summary)
            )
            score = (
                summary["steps"].to_numpy() + deltas
            ) / get_metadata().steps_per_decade
            return with_columns(
                summary.drop_columns(["block", "place", "steps"]), score=score
            )

        requests = encoded.drop("doc_ids").mapInArrow(build_requests, packet_schema(4))
        corrections = TrieShards(f"{self.path}/ngrams", self.outline.n_shards).consult(
            requests,
            look_up_corrections,
            "block long, places binary, steps binary",
            n_blocks,
            block_bytes // 3,
        )
        summaries = encoded.mapInArrow(
            summarize, f"{_SUMMARY_SCHEMA}, block long, place long, steps long"
        )
        cogrouped = summaries.groupBy("block").cogroup(corrections.groupBy("block"))
        scored = stored(
            cogrouped.applyInArrow(
                apply_corrections, f"{_SUMMARY_SCHEMA}, score double"
            )
        )
        return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _summarize_block(metadata: _ModelMetadata, block: pa.RecordBatch) -> pa.RecordBatch:
    w = unpack_varints(block["tokens"])
    v, n_w = np.roll(w, 1), metadata.frequencies.of(w)
    starts = np.flatnonzero(v == END)
    steps = metadata.steps(np.roll(n_w, 1), n_w, metadata.count_if_hot(v, w), 0, w)
    return pa.record_batch(
        {
            "doc_id": block["doc_ids"].flatten(),
            "n_tokens": np.diff(starts, append=len(w)),
            "n_known": np.add.reduceat(n_w > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((n_w + 1) / metadata.smoothed_total), starts
            ),
            "block": np.full(len(starts), block["block"][0].as_py()),
            "place": np.arange(len(starts)),
            "steps": np.add.reduceat(steps, starts),
        }
    )


def _compute_score_corrections(
    metadata: _ModelMetadata, trie: Trie, packets: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the trie scores minus the `_summarize_block` estimates, per packet and document."""
    contexts, bigrams, trigrams, docs = from_packets(packets)
    _, bigram_nodes, trigram_nodes = trie.find([contexts, bigrams, trigrams])

    matched = np.flatnonzero(bigram_nodes >= 0)
    context = bigrams.parent[matched]
    w = bigrams.label[matched]
    n_v = metadata.frequencies.of(contexts.label)[context]
    n_w = metadata.frequencies.of(w)
    estimates, bigram_scores = np.zeros((2, len(bigram_nodes)), np.int64)
    estimates[matched] = metadata.steps(
        n_v, n_w, metadata.count_if_hot(contexts.label[context], w), 0, w
    )
    bigram_scores[matched] = trie.values[1][bigram_nodes[matched]]
    scores = bigram_scores[trigrams.parent]
    matched = np.flatnonzero(trigram_nodes >= 0)
    scores[matched] = trie.values[2][trigram_nodes[matched]]

    packet_idx = contexts.parent[bigrams.parent][trigrams.parent][docs.parent]
    (packet_docs,), group_idx = build_trie_levels(packet_idx, [docs.label])
    deltas = np.bincount(
        group_idx, (scores - estimates[trigrams.parent])[docs.parent]
    ).astype(np.int64)
    bounds = np.searchsorted(packet_docs.parent, np.arange(len(packets) + 1))
    doc_indices = pack_level(packet_docs, bounds)
    steps = pack_varints(deltas << 1 ^ deltas >> 63, bounds)
    return with_columns(packets.select(["block"]), places=doc_indices, steps=steps)


def fit_ngram_model(
    docs: DataFrame,
    path: str | None = None,
    prior: float = PRIOR,
    steps_per_decade: int = STEPS_PER_DECADE,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> NgramModel:
    """Fit and save a model of all unigrams, bigrams and trigrams in `docs` (`doc_id`, `text`).

    `path` must not exist and defaults to a location in the shared folder. Texts are split on ASCII
    whitespace, with A to Z lower-cased. N-grams are not pruned, so the model grows with the
    corpus, by about four bytes per n-gram. A text's first word is conditioned only on the
    preceding end token. A null or blank text has only the end token, duplicate rows are counted
    again, and other columns are ignored. Empty input produces an empty model that scores every
    text 0. `shard_tokens` and `block_bytes` bound per-task memory and do not affect scores.
    """
    settings = prior, steps_per_decade, shard_tokens, block_bytes
    with _fit_and_encode(docs, lit(False), path, *settings) as (model, _):
        return model


def fit_and_score(
    docs: DataFrame,
    held_out: Column,
    path: str | None = None,
    prior: float = PRIOR,
    steps_per_decade: int = STEPS_PER_DECADE,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[NgramModel, DataFrame]:
    """Fit a model on the rows that aren't `held_out` and return it with scores for all rows.

    Equivalent to `fit_ngram_model` followed by `score`, but reads, tokenizes and encodes the texts
    only once. A null `held_out` is treated as false.
    """
    settings = prior, steps_per_decade, shard_tokens, block_bytes
    with _fit_and_encode(docs, held_out, path, *settings) as (model, encoded):
        return model, model.score_blocks(encoded, block_bytes)


@contextmanager
def _fit_and_encode(
    docs: DataFrame,
    held_out: Column,
    path: str | None,
    prior: float,
    steps_per_decade: int,
    shard_tokens: int,
    block_bytes: int,
) -> Iterator[tuple[NgramModel, DataFrame]]:
    """Yield the saved model and all texts as token id blocks. The blocks are deleted on exit."""
    spark = docs.sparkSession
    if prior <= 0 or steps_per_decade < 1:
        raise ValueError("The prior and the steps per decade must be positive.")
    if path and files.exists(spark, path):
        raise FileExistsError(f"{path} exists already.")
    path = files.ensure_folder(spark, path or scratch_path(spark, "ngram-model"))
    with working_folder(spark) as work_dir:
        with working_folder(spark) as staging_dir:
            blocks = stored(
                tokenize_into_blocks(docs, held_out, block_bytes),
                f"{staging_dir}/blocks",
            )
            vocabulary = fit_vocabulary(
                blocks, f"{path}/words", staging_dir, shard_tokens // 4
            )
            encoded = stored(
                vocabulary.encode(blocks, blocks.count(), block_bytes),
                f"{work_dir}/ids",
            )
        train_blocks = encoded.filter("n_learned > 0").drop("doc_ids")
        frequencies = vocabulary.frequencies
        hot_contexts = _find_hot_contexts(train_blocks, frequencies, shard_tokens // 8)
        n_shards = 1 + frequencies.n_tokens // shard_tokens
        metadata = _ModelMetadata(
            *frequencies, *hot_contexts, n_shards, prior, steps_per_decade
        )
        shards = TrieShards(files.ensure_folder(spark, f"{path}/ngrams"), n_shards)
        stored(
            _write_shards(train_blocks, metadata, shards, shard_tokens), f"{path}/sizes"
        )

        # Write the manifest last so that a partially written model can't be loaded.
        manifest = {
            "n_word_shards": vocabulary.shards.n_shards,
            "outline": _fields(metadata),
        }
        files.write_text(
            spark, f"{path}/model.json", json.dumps(manifest, default=np.ndarray.tolist)
        )
        yield NgramModel(path, vocabulary.shards.n_shards, metadata), encoded


def _iter_training_tokens(blocks: Batches) -> Iterator[np.ndarray]:
    for block in iter_blocks(blocks):
        yield unpack_varints(block["tokens"])[: block["n_learned"][0].as_py()]


def _fields(metadata: _ModelMetadata) -> list:
    return [getattr(metadata, name) for name in metadata.__dataclass_fields__]


def _find_hot_contexts(
    encoded: DataFrame, frequencies: Frequencies, threshold: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the number of hot ids, the hot bigrams and their counts (hot: count > `threshold`)."""
    threshold = max(threshold, frequencies.n_tokens // _MAX_HOT_BIGRAMS)
    n_hot = int(frequencies.first_ids[1:][frequencies.counts[1:] <= threshold][0])

    def count_bigrams(batches: Batches) -> Batches:
        for w in _iter_training_tokens(batches):
            both_hot = np.flatnonzero(np.maximum(np.roll(w, 1), w) < n_hot)
            yield pa.record_batch(
                [*np.unique_counts(w[both_hot - 1] * n_hot + w[both_hot])],
                ["pair", "n"],
            )

    counts = (
        encoded.mapInArrow(count_bigrams, "pair long, n long")
        .groupBy("pair")
        .agg(expr("sum(n) n"))
    )
    hot_bigrams = counts.filter(col("n") > threshold).toArrow().sort_by("pair")
    return n_hot, *(column.to_numpy() for column in hot_bigrams.columns)


def _write_shards(
    encoded: DataFrame, metadata: _ModelMetadata, shards: TrieShards, shard_tokens: int
) -> DataFrame:
    """Return size statistics per shard. Evaluating a row writes its trie as a side effect."""
    get_metadata = cache_per_worker(
        encoded.sparkSession, _ModelMetadata, *_fields(metadata)
    )

    def count_trigrams(batches: Batches) -> Batches:
        for tokens in _iter_training_tokens(batches):
            levels, leaf = get_metadata().tree_of(tokens)
            counts = np.bincount(leaf)
            yield to_packets(0, [*levels, TrieLevel(np.arange(len(counts)), counts)])

    def write_shard(key: tuple, batches: Batches) -> Batches:
        levels, n_uvw = _merge_packets(batches, shard_tokens)
        encoded_trie = encode_trie(
            levels, _compute_node_values(get_metadata(), *levels, n_uvw)
        )
        shards.write(key[0].as_py(), encoded_trie)
        sizes = [key[0].as_py(), len(levels[1].label), len(n_uvw), encoded_trie.nbytes]
        yield pa.record_batch(
            [[n] for n in sizes], ["shard", "n_pairs", "n_triples", "n_bytes"]
        )

    empty_levels = [f"binary('') AS level_{i}" for i in range(4)]
    empty_packets = encoded.sparkSession.range(shards.n_shards).selectExpr(
        "0L", "id", *empty_levels
    )
    packets = encoded.mapInArrow(count_trigrams, packet_schema(4)).union(empty_packets)
    n_tasks = max(
        encoded.sparkSession.sparkContext.defaultParallelism, shards.n_shards // 3
    )
    assigned_packets = packets.withColumn("task", expr(f"int(shard % {n_tasks})"))
    grouped = assigned_packets.repartitionById(n_tasks, "task").groupBy("shard", "task")
    return grouped.applyInArrow(
        write_shard, "shard long, n_pairs long, n_triples long, n_bytes long"
    )


def _merge_packets(
    packets: Batches, shard_tokens: int
) -> tuple[list[TrieLevel], np.ndarray]:
    """Merge a shard's packets into a trie with leaf counts, summing duplicates incrementally."""

    def aggregate(chunks: list[list[np.ndarray]]) -> tuple[list[TrieLevel], np.ndarray]:
        *path, counts = map(np.concatenate, zip(*chunks))
        chunks.clear()
        levels, leaf = build_trie_levels(np.zeros_like(counts), path)
        return levels, np.bincount(leaf, counts).astype(np.int64)

    buffer, capacity = [], 3 * shard_tokens // 2
    for batch in rebatch(packets, "level_3", shard_tokens // 8):
        buffer.append(levels_to_paths(from_packets(batch))[1:])
        if sum(len(chunk[0]) for chunk in buffer) > capacity:
            levels, counts = aggregate(buffer)
            buffer.append([*levels_to_paths(levels)[1:], counts])
            capacity = max(capacity, 3 * len(counts) // 2)
    return aggregate(buffer)


def _compute_node_values(
    metadata: _ModelMetadata,
    contexts: TrieLevel,
    bigrams: TrieLevel,
    trigrams: TrieLevel,
    n_uvw: np.ndarray,
) -> list[np.ndarray]:
    v = contexts.label[bigrams.parent]
    w = bigrams.label
    n_v = metadata.frequencies.of(contexts.label)[bigrams.parent]
    n_w = metadata.frequencies.of(w)
    n_vw = np.maximum(np.bincount(trigrams.parent, n_uvw), metadata.count_if_hot(v, w))
    parent = trigrams.parent
    # A text's first word has only one token of context.
    n_uvw = n_uvw * (v != END)[parent]
    trigram_scores = metadata.steps(
        n_v[parent], n_w[parent], n_vw[parent], n_uvw, w[parent]
    )
    return [np.empty(0, np.int64), metadata.steps(n_v, n_w, n_vw, 0, w), trigram_scores]
