"""Tests for multilingual pre-tokenization. All texts, including the fuzzed ones, are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from formlearn.llm import pieces
from formlearn.llm.batches import flatten_bytes
from formlearn.llm.vocabularies import JsonTokenizer, tokenizer_path
from tests.llm.test_byte_bpe import (
    encode_with_reference,
    encode_with_byte_bpe,
    read_rank_file,
)

RNG = random.Random(0)
LINES = [
    "".join(RNG.choices("日本語の文章とテキスト", k=20)) + "。" for _ in range(200)
]
CHARACTERS = "日のテー、。！，？.'s  \n\n\x85\xa0\u2003\u3000\u180e\u3099٣«ж한😀"


@pytest.mark.parametrize("joint", ["\n", ""], ids=["lines", "one line"])
def test_splits_large_japanese_text_into_short_pieces(joint):
    content, starts = flatten_bytes(pa.array([joint.join(LINES * 320)]))
    assert len(content) > 4_000_000
    assert np.diff(pieces._find_piece_starts(content, starts)).max() <= 64


def test_splitting_preserves_token_ids():
    fuzz_texts = ["".join(RNG.choices(CHARACTERS, k=12)) for _ in range(6000)]
    texts = ["\n".join(LINES * 3), "".join(LINES), *fuzz_texts]
    ranks = read_rank_file("byte_bpe_multi_50k.tiktoken")
    assert encode_with_byte_bpe(ranks, texts) == encode_with_reference(ranks, texts)
    for path in map(tokenizer_path, ["word_bpe_49k.json", "byte_bpe_50k.json"]):
        ids, offsets = JsonTokenizer(Path(path).read_bytes()).encode(pa.array(texts))
        expected = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
        assert [encoded.tolist() for encoded in np.split(ids, offsets[1:-1])] == [
            encoded.ids for encoded in expected
        ]
