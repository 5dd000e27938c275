import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from formlearn.llm.pieces import PieceCache
from formlearn.llm.queries import token_lengths
from formlearn.llm.token_counts import count_tokens, count_tokens_chunked
from formlearn.llm.vocabularies import (
    JsonTokenizer,
    SentencePieceTokenizer,
    tokenizer_path,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_keeps_other_columns,
    collect_sorted_by_id,
    documents,
    generate_fuzz_texts,
    read_sample_texts,
    with_clashing_columns,
)
from tests.support import get_physical_plan

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def load_test_tokenizer(name: str):
    tokenizer_cls = SentencePieceTokenizer if name == PIECES else JsonTokenizer
    return tokenizer_cls(Path(tokenizer_path(name)).read_bytes())


def encode_with_reference(name: str, texts: list[str | None]) -> list[list[int]]:
    texts = [text or "" for text in texts]
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode(texts)
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return [reference.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_ENDS, PIECES])
def test_cached_encoding_matches_reference_tokenizer(name):
    code_point_texts = [
        f"a {chr(code)}b{chr(code)} {chr(code)}." for code in range(0x900)
    ]
    texts = [*EDGE_CASE_TEXTS[1:], *code_point_texts, *generate_fuzz_texts(3000, 30)]
    tokenizer = load_test_tokenizer(name)
    for _ in range(2):
        ids, offsets = tokenizer.encode(pa.array(["skipped", *texts])[1:])
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == encode_with_reference(name, texts)


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding():
    config = json.loads(Path(tokenizer_path(BYTE_LEVEL)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two.\nThree"
    ids, _ = JsonTokenizer(json.dumps(config).encode()).encode(pa.array([text]))
    assert (
        ids.tolist()
        == tokenizers.Tokenizer.from_str(json.dumps(config)).encode(text).ids
    )


def test_cache_eviction_preserves_token_ids():
    cache = PieceCache(
        lambda pieces: [list(piece.encode()) for piece in pieces], max_bytes=500
    )
    for seed in range(20):
        texts = generate_fuzz_texts(30, 20, seed)
        assert (
            bytes(cache.encode(pa.array(texts))[0].tolist()) == "".join(texts).encode()
        )


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_ENDS, PIECES])
@pytest.mark.parametrize("chunk, overlap", [(7, 1), (48, 24), (200, 60)])
def test_chunking_preserves_token_counts(name, chunk, overlap):
    tokenizer = load_test_tokenizer(name)
    texts = [*EDGE_CASE_TEXTS[1:], *generate_fuzz_texts(80, 400)]
    counts = [count_tokens_chunked(tokenizer, text, chunk, overlap) for text in texts]
    assert [count.n_tokens for count in counts] == list(
        map(len, encode_with_reference(name, texts))
    )
    assert max(count.n_chunks for count in counts) > 2


def test_overlap_widens_only_when_no_boundary_is_found():
    tokenizer = load_test_tokenizer(BYTE_LEVEL)
    prose = "plain words " * 100
    assert count_tokens_chunked(tokenizer, prose, 200, 60).n_widenings == 0
    widened = count_tokens_chunked(tokenizer, prose + "z" * 50_000 + prose, 200, 60)
    assert 0 < widened.n_widenings < 15


def test_counts_tokens_for_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    docs = with_clashing_columns(documents(spark, texts))
    counts_df = count_tokens(docs, tokenizer_path(BYTE_LEVEL))
    assert_keeps_other_columns(
        counts_df, docs, ["n_bytes", "n_tokens", "n_chunks", "n_widenings"]
    )
    rows = collect_sorted_by_id(counts_df)
    assert [row.n_tokens for row in rows] == list(
        map(len, encode_with_reference(BYTE_LEVEL, texts))
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert rows[-1].n_chunks > 40
    assert (
        count_tokens(documents(spark, []), tokenizer_path(BYTE_LEVEL)).collect() == []
    )


def test_filter_on_token_count_evaluates_udf_once(spark):
    counts_df = count_tokens(documents(spark, ["a b"]), tokenizer_path(BYTE_LEVEL))
    assert (
        get_physical_plan(counts_df.filter("n_tokens > 1")).count(") ArrowEvalPython")
        == 1
    )


def test_token_lengths_match_reference_on_sample(spark, sample):
    expected = list(
        map(len, encode_with_reference(BYTE_LEVEL, read_sample_texts(sample)))
    )
    rows = collect_sorted_by_id(token_lengths(spark, sample))
    assert [(row.n_tokens, row.over_limit) for row in rows] == [
        (n, n > 1024) for n in expected
    ]
