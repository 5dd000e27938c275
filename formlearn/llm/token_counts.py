"""Exact token counts for documents of any length, using overlapping chunks.

A tokenizer needs around a hundred bytes of memory for each byte that it encodes in one call, so a
long document is encoded in overlapping chunks. Tokens near a chunk's edges are unreliable, so
token offsets are used to find where adjacent chunks realign.

Why splicing is safe: the tokenizer splits words from left to right, looks only a few characters
ahead, and encodes each word independently. The left chunk's word boundaries are therefore correct,
except near its end. If the right chunk starts a word at one of those boundaries, its remaining
tokens match those of a single pass over the whole text.
"""

from bisect import bisect
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from formlearn.llm.batches import with_kernel_columns
from formlearn.llm.columns import restore_columns, stash_columns, text_or_empty
from formlearn.llm.pieces import BATCH_BYTES
from formlearn.llm.vocabularies import Tokenizer, broadcast_tokenizer

# Characters of lookahead needed to end a word, e.g. for "'ll" or a space before a special token.
_LOOKAHEAD = 4


class ChunkedTokenCount(NamedTuple):
    n_tokens: int
    n_chunks: int
    n_widenings: int


class _Chunk:
    """The tokenization of `text[start:end]`."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int):
        self.start, self.end = start, min(end, len(text))
        self.ids, self._start_of, self._opens_word = tokenizer.locate(text[start:end])

    def words(self, start: int, end: int) -> dict[tuple[int, ...], int]:
        """Return the words between two character offsets in the full text.

        The result maps each word's `(start, end, *token_ids)` to the index of its first token.
        """

        def get_offset(token_index: int) -> int:
            return self.start + self._start_of(token_index)

        indices = range(1, len(self.ids))
        in_range = indices[
            bisect(indices, start, key=get_offset) : bisect(
                indices, end, key=get_offset
            )
        ]
        word_spans = pairwise(filter(self._opens_word, in_range))
        return {
            (get_offset(a), get_offset(b), *self.ids[a:b]): a for a, b in word_spans
        }


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Add `n_bytes`, `n_tokens`, `n_chunks` and `n_widenings` to every row, without a shuffle.

    `n_tokens` matches what the library behind `tokenizer_file` returns for the whole text without
    adding special tokens, regardless of the chunk settings. A text of at most `chunk_chars` is a
    single chunk. Null is treated as empty text, which has no tokens. Duplicate rows are preserved,
    empty input returns no rows, and existing columns with the same names are overwritten.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("The overlap must be positive and shorter than a chunk.")
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def count_batch(texts: pa.Array) -> list:
        is_long = pc.utf8_length(texts).to_numpy() > chunk_chars
        counts = np.tile(ChunkedTokenCount(0, 1, 0), (len(texts), 1))
        counts[~is_long, 0] = np.diff(get_tokenizer().encode(texts.filter(~is_long))[1])
        for row in np.flatnonzero(is_long):
            counts[row] = count_tokens_chunked(
                get_tokenizer(), texts[row].as_py(), chunk_chars, overlap_chars
            )
        return [pc.binary_length(texts).to_numpy(), *counts.T]

    schema = "n_bytes long, n_tokens long, n_chunks int, n_widenings int"
    stashed = stash_columns(docs, text=text_or_empty(text))
    with_counts = with_kernel_columns(stashed, "text", count_batch, schema, BATCH_BYTES)
    return restore_columns(with_counts, docs, ["n_bytes", *ChunkedTokenCount._fields])


def count_tokens_chunked(
    tokenizer: Tokenizer, text: str, chunk_chars: int, min_overlap: int
) -> ChunkedTokenCount:
    """Count a text's tokens in chunks, doubling each overlap until both chunks agree on a word."""
    left = _Chunk(tokenizer, text, 0, chunk_chars)
    # `n_tokens` covers the text before offset `splice_char`, which is token `splice_token` of `left`.
    splice_char = splice_token = n_tokens = n_widenings = 0
    n_chunks, overlap = 1, min_overlap
    while left.end < len(text):
        right_end = left.end + chunk_chars - min_overlap
        right = _Chunk(tokenizer, text, max(splice_char, left.end - overlap), right_end)
        stable_range = right.start, left.end - tokenizer.longest_special - _LOOKAHEAD
        left_words = left.words(*stable_range)
        right_words = right.words(*stable_range)
        shared_word = min(left_words.keys() & right_words.keys(), default=None)
        if shared_word is None:
            left = _Chunk(tokenizer, text, left.start, left.end + overlap)
            overlap *= 2
            n_widenings += 1
            continue
        n_tokens += left_words[shared_word] - splice_token
        splice_char = shared_word[0]
        splice_token = right_words[shared_word]
        left, overlap = right, min_overlap
        n_chunks += 1
    return ChunkedTokenCount(
        n_tokens + len(left.ids) - splice_token, n_chunks, n_widenings
    )
