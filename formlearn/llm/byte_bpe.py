"""Byte-level BPE using longest-match search with backtracking instead of iterative pair merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded on
its own, yields the same two tokens. The encoder therefore picks the longest token compatible with
the previous one and backtracks when there is none. It backtracks from each position at most once,
so the running time is linear in word length, even for very long words.
"""

import base64
import math
from collections.abc import Callable
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formlearn.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    cache_per_worker,
    with_kernel_columns,
)
from formlearn.llm.columns import restore_columns, stash_columns, text_or_empty
from formlearn.llm.pieces import PieceCache
from formlearn.operators.matrices import to_lists

# Pre-tokenization pattern for the rank files. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BYTES_PER_BATCH = 5 << 20
_MAX_CACHED_PAIRS = 500_000
_NO_TOKEN = -1


class ByteBpe:
    """Tokenizer for one rank file. Bytes are stored as Latin-1 strings for Aho-Corasick search."""

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {
            base64.b64decode(raw).decode("latin-1"): int(rank) for raw, rank in entries
        }
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._spellings = {
            _NO_TOKEN: "",
            **{rank: raw for raw, rank in self._ranks.items()},
        }
        self._n_ids = max(self._spellings) + 1
        raw_tokens = (self._spellings.get(token) for token in range(self._n_ids))
        self._bytes = pa.array(
            [raw and raw.encode("latin-1") for raw in raw_tokens], pa.large_binary()
        )

        self._automaton = ahocorasick.Automaton()
        self._next_shorter = {}
        for raw, rank in self._ranks.items():
            self._automaton.add_word(raw, (rank, len(raw) - 1))
            prefixes = (raw[:size] for size in range(len(raw) - 1, 0, -1))
            prefix_ranks = (
                self._ranks[prefix] for prefix in prefixes if prefix in self._ranks
            )
            self._next_shorter[rank] = next(prefix_ranks, _NO_TOKEN)
        self._automaton.make_automaton()

        self._compatible: dict[int, bool] = {}
        # This regex engine uses the same Unicode version as tiktoken, so letter classes match.
        pattern = tokenizers.Regex(SPLIT_PATTERN)
        self._splitter = tokenizers.pre_tokenizers.Split(pattern, "isolated")
        self._cache = PieceCache(lambda pieces: list(map(self.encode_text, pieces)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token ids and per-text offsets."""
        return self._cache.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to bytes, or null if it contains an out-of-vocabulary id."""
        token_bytes = self._bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= self._n_ids))
        )
        unknown_indices = np.flatnonzero(token_bytes.is_null())
        data, byte_offsets = flatten_bytes(token_bytes.fill_null(b""))
        is_valid = np.diff(np.searchsorted(unknown_indices, offsets)) == 0
        return pc.if_else(is_valid, to_binary_array(data, byte_offsets[offsets]), None)

    def encode_text(self, text: str) -> list[int]:
        ids = []
        for match, _ in self._splitter.pre_tokenize_str(text):
            word = match.encode().decode("latin-1")
            ids += [self._ranks[word]] if word in self._ranks else self._backtrack(word)
        return ids

    def _backtrack(self, word: str) -> list[int]:
        longest_match = [_NO_TOKEN] * (len(word) + 1)
        # Matches are ordered by end index, so the last match for each start index is the longest.
        for match_end, (token, end_offset) in self._automaton.iter(word):
            longest_match[match_end - end_offset] = token
        is_dead_end = bytearray(len(word) + 1)
        tokens = [_NO_TOKEN]
        position = 0
        token = longest_match[0]
        while position < len(word):
            if token == _NO_TOKEN:
                is_dead_end[position] = True
                last_token = tokens.pop()
                position -= len(self._spellings[last_token])
                token = self._next_shorter[last_token]
                continue
            end = position + len(self._spellings[token])
            if not is_dead_end[end] and self._may_follow(tokens[-1], token):
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = self._next_shorter[token]
        return tokens[1:]

    def _may_follow(self, left: int, right: int) -> bool:
        pair_key = left * self._n_ids + right
        is_compatible = self._compatible.get(pair_key)
        if is_compatible is None:
            if len(self._compatible) >= _MAX_CACHED_PAIRS:
                self._compatible.clear()
            parts = [
                self._spellings[token] for token in (left, right) if token != _NO_TOKEN
            ]
            is_compatible = self._compatible[pair_key] = (
                self._merged("".join(parts)) == parts
            )
        return is_compatible

    def _merged(self, raw: str) -> list[str]:
        """Apply naive BPE merging. This is quadratic, but the input is at most two tokens long."""
        parts = list(raw)
        while len(parts) > 1:
            ranks = [self._ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            index = ranks.index(min(ranks))
            if ranks[index] == math.inf:
                break
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts


def encode(
    docs: DataFrame, rank_file: str, text_col: str = "text", verify: bool = False
) -> DataFrame:
    """Tokenize each full text with a `.tiktoken` file and add an `ids` column, without a shuffle.

    No special tokens are used. With `verify`, the job fails unless the ids decode to the original
    text. Null is treated as an empty string, which produces no ids. Duplicate rows are kept, empty
    input produces empty output, and an existing `ids` column is overwritten.
    """
    get_tokenizer = _broadcast_vocabulary(docs.sparkSession, rank_file)

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = get_tokenizer().encode(texts)
        if verify and not get_tokenizer().decode(ids, offsets).equals(
            texts.cast(pa.large_binary())
        ):
            raise ValueError(
                "Some ids don't decode to their text; the rank file is inconsistent."
            )
        return [to_lists(ids.astype(np.int32), np.diff(offsets))]

    input_df = stash_columns(docs, text=text_or_empty(text_col))
    encoded_df = with_kernel_columns(
        input_df, "text", encode_batch, "ids array<int>", _BYTES_PER_BATCH
    )
    return restore_columns(encoded_df, docs, ["ids"])


def decode(df: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """Decode each array of ids into a binary `decoded` column, which may not be valid UTF-8.

    A null array is treated as empty. An array with a null or unknown id decodes to null. Duplicate
    rows are kept, empty input produces empty output, and any existing `decoded` is overwritten.
    """
    get_tokenizer = _broadcast_vocabulary(df.sparkSession, rank_file)

    def decode_batch(id_lists: pa.Array) -> list:
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return [
            get_tokenizer().decode(id_lists.flatten().fill_null(-1).to_numpy(), offsets)
        ]

    input_df = stash_columns(df, ids=col(ids_col).cast("array<long>"))
    return restore_columns(
        with_kernel_columns(input_df, "ids", decode_batch, "decoded binary"),
        df,
        ["decoded"],
    )


def round_trip(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Encode and decode in one pass, adding `n_tokens`, `packed_ids` and `decoded`.

    `packed_ids` stores the ids as little-endian unsigned 32-bit integers, the training format.
    Null is treated as an empty string. Duplicate rows are kept, empty input produces empty output,
    and existing columns with the same names are overwritten. Long texts in any script are encoded
    in chunks without affecting the result.
    """
    get_tokenizer = _broadcast_vocabulary(docs.sparkSession, rank_file)

    def round_trip_batch(texts: pa.Array) -> list:
        ids, offsets = get_tokenizer().encode(texts)
        return [
            np.diff(offsets),
            to_binary_array(ids, offsets),
            get_tokenizer().decode(ids, offsets),
        ]

    schema = "n_tokens long, packed_ids binary, decoded binary"
    input_df = stash_columns(docs, text=text_or_empty(text_col))
    result_df = with_kernel_columns(
        input_df, "text", round_trip_batch, schema, _BYTES_PER_BATCH
    )
    return restore_columns(result_df, docs, ["n_tokens", "packed_ids", "decoded"])


def _broadcast_vocabulary(spark: SparkSession, rank_file: str) -> Callable[[], ByteBpe]:
    return cache_per_worker(spark, ByteBpe, Path(rank_file).read_bytes())
