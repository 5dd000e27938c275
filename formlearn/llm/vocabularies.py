"""Wrappers for public tokenizer files, read once on the driver and loaded in each worker."""

import codecs
import itertools
import json
import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from formlearn.llm.batches import sizes_to_offsets, cache_per_worker
from formlearn.llm.pieces import GAPS, TOKEN_ID_DTYPE, MARKS, PieceCache

# Normalizer and pre-tokenizer steps for BPE with end-of-word markers, as found in tokenizer files.
_WORD_END_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The corresponding steps for plain byte-level BPE.
_BYTE_LEVEL_STEPS = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
]

# Both variants treat a piece of Latin-1 letters as one word that needs at most case normalization.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level models map printable bytes to themselves and the rest to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


class TokensWithOffsets(NamedTuple):
    """A text's token IDs, with each token's starting character offset and whether it starts a word.

    Words are the spans that the tokenizer encodes independently.
    """

    ids: list[int]
    start_of: Callable[[int], int]
    opens_word: Callable[[int], bool]


class JsonTokenizer:
    """Wraps a `tokenizers` `.json` file. Encodes without padding, truncating or adding special tokens."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_padding()
        self._library.no_truncation()
        special_tokens = self._library.get_added_tokens_decoder().values()
        self.longest_special = max(
            (len(token.content) for token in special_tokens), default=0
        )
        self._cache = (
            PieceCache(self._pieces)
            if _supports_piece_cache(json.loads(content))
            else None
        )

    def _pieces(self, pieces: list[str]) -> list[list[int]]:
        """Encode pieces. Plain words go directly to the model, which cuts runtime by two thirds."""
        is_plain = list(map(_PLAIN_WORD.fullmatch, pieces))
        other_ids = iter(
            self._each([piece for piece, plain in zip(pieces, is_plain) if not plain])
        )
        joined = "\0".join(itertools.compress(pieces, is_plain))
        if self._library.normalizer is not None:
            joined = joined.lower().replace(" ", "")
        byte_level_text, _ = codecs.charmap_decode(
            joined.encode(), "strict", _BYTE_TO_UNICODE
        )
        word_tokens = map(
            self._library.model.tokenize, byte_level_text.split(_BYTE_TO_UNICODE[0])
        )
        plain_ids = ([token.id for token in tokens] for tokens in word_tokens)
        return [next(plain_ids if plain else other_ids) for plain in is_plain]

    def _each(self, texts: list[str]) -> list[list[int]]:
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat array of token IDs and each text's offset into it."""
        if self._cache:
            return self._cache.encode(texts)
        return _flatten_ids([self._each([text])[0] for text in texts.to_pylist()])

    def locate(self, text: str) -> TokensWithOffsets:
        encoding = self._library.encode(text, add_special_tokens=False)
        return TokensWithOffsets(
            encoding.ids,
            lambda index: encoding.token_to_chars(index)[0],
            lambda index: encoding.token_to_word(index)
            != encoding.token_to_word(index - 1),
        )


class SentencePieceTokenizer:
    """Wraps a SentencePiece `.model` file with the same interface as `JsonTokenizer`."""

    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._pieces = self._library.id_to_piece(
            list(range(self._library.get_piece_size()))
        )
        self.longest_special = max(map(len, self._pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_ids([self._library.encode(text) for text in texts.to_pylist()])

    def locate(self, text: str) -> TokensWithOffsets:
        encoding = self._library.encode(text, return_type="offset_mapping")
        ids, pieces = encoding["ids"], self._pieces
        return TokensWithOffsets(
            ids,
            lambda index: encoding["offsets"][index][0],
            lambda index: pieces[ids[index]][0] == "▁" != pieces[ids[index - 1]][-1],
        )


Tokenizer = JsonTokenizer | SentencePieceTokenizer


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], Tokenizer]:
    """Broadcast a tokenizer file so that workers do not need access to `path`."""
    tokenizer_cls = SentencePieceTokenizer if path.endswith(".model") else JsonTokenizer
    return cache_per_worker(spark, tokenizer_cls, Path(path).read_bytes())


def _supports_piece_cache(config: dict) -> bool:
    """Return whether the tokenizer is known to encode `PieceCache` pieces independently."""
    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := config.get(stage):
            steps += step.get(sequence_key, [step])
    has_boundary_sensitive_token = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or not set(token["content"]).isdisjoint(GAPS + MARKS)
        for token in config.get("added_tokens", [])
    )
    return (
        steps in (_BYTE_LEVEL_STEPS, _WORD_END_STEPS)
        and not has_boundary_sensitive_token
    )


def _flatten_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids = np.fromiter(itertools.chain.from_iterable(encoded), TOKEN_ID_DTYPE)
    return ids, sizes_to_offsets(list(map(len, encoded)))
