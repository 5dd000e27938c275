import base64
import hashlib
import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from formlearn.llm import byte_bpe
from formlearn.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from formlearn.llm.queries import RANK_FILE, bpe_round_trip
from formlearn.llm.vocabularies import tokenizer_path
from formlearn.runtime import create_local_df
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


def read_rank_file(name: str = RANK_FILE) -> bytes:
    return Path(tokenizer_path(name)).read_bytes()


def encode_with_reference(rank_file: bytes, texts: list[str | None]) -> list[list[int]]:
    entries = (line.split() for line in rank_file.splitlines())
    ranks = {base64.b64decode(token_b64): int(rank) for token_b64, rank in entries}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [encoding.encode_ordinary(text or "") for text in texts]


def encode_with_byte_bpe(rank_file: bytes, texts: list[str]) -> list[list[int]]:
    ids, offsets = ByteBpe(rank_file).encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_backtracking_encoder_matches_tiktoken(name):
    texts = [*EDGE_CASE_TEXTS[1:], *generate_fuzz_texts(4000, 40)]
    assert encode_with_byte_bpe(read_rank_file(name), texts) == encode_with_reference(
        read_rank_file(name), texts
    )


def test_unicode_pretokenization_matches_tiktoken():
    code_points = itertools.chain(range(0xD800), range(0xE000, 0x34000))
    texts = [
        "".join(f"{chr(code)}'s " for code in batch)
        for batch in itertools.batched(code_points, 64)
    ]
    assert encode_with_byte_bpe(read_rank_file(), texts) == encode_with_reference(
        read_rank_file(), texts
    )


@pytest.mark.parametrize("seed", range(10))
def test_arbitrary_rank_order_matches_tiktoken(seed):
    """Random ranks yield tokens unreachable by merging and tokens ranked ahead of their parts."""
    rng = random.Random(seed)
    multibyte_tokens = {
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    }
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(sorted(multibyte_tokens), len(multibyte_tokens)),
    ]
    rank_file = b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    texts = ["".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(500)]
    assert encode_with_byte_bpe(rank_file, texts) == encode_with_reference(
        rank_file, texts
    )


def test_long_word_encodes_in_linear_time(monkeypatch):
    tokenizer = ByteBpe(read_rank_file())
    call_counter = itertools.count()
    original_may_follow = tokenizer._may_follow

    def may_follow_spy(left_id: int, right_id: int) -> bool:
        next(call_counter)
        return original_may_follow(left_id, right_id)

    monkeypatch.setattr(tokenizer, "_may_follow", may_follow_spy)
    word = "".join(random.Random(1).choices("aeinrst", k=100_000))
    assert [tokenizer.encode_text(word)] == encode_with_reference(
        read_rank_file(), [word]
    )
    assert next(call_counter) < 3 * len(word)


def test_round_trip_preserves_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    path = tokenizer_path(RANK_FILE)
    docs_df = with_clashing_columns(documents(spark, texts))
    decoded_df = byte_bpe.decode(byte_bpe.encode(docs_df, path, verify=True), path)
    assert_keeps_other_columns(decoded_df, docs_df, ["ids", "decoded"])
    rows = collect_sorted_by_id(decoded_df)
    assert [row.ids for row in rows] == encode_with_reference(read_rank_file(), texts)
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]
    assert byte_bpe.round_trip(documents(spark, []), path).collect() == []


def test_invalid_utf8_is_replaced_before_encoding(spark):
    docs_df = spark.sql("SELECT CAST(X'61C320FF' AS STRING) AS text")
    decoded = byte_bpe.round_trip(docs_df, tokenizer_path(RANK_FILE)).first().decoded
    assert decoded.decode() == "a\ufffd \ufffd"


def test_unknown_ids_decode_to_null(spark):
    id_lists = [None, [], [64, 127], [64, 50_256], [None], [-1], [65]]
    ids_df = create_local_df(spark, enumerate(id_lists), "doc_id int, ids array<int>")
    decoded = [
        row.decoded
        for row in collect_sorted_by_id(
            byte_bpe.decode(ids_df, tokenizer_path(RANK_FILE))
        )
    ]
    assert decoded == [b"", b"", b"a\xc3", None, None, None, b"b"]


def test_report_matches_reference_token_counts_and_hashes(spark, sample):
    texts = read_sample_texts(sample)
    expected = [
        (
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (np.array(ids, "<u4"), text.encode())
            ),
        )
        for text, ids in zip(texts, encode_with_reference(read_rank_file(), texts))
    ]
    assert [
        row[1:] for row in collect_sorted_by_id(bpe_round_trip(spark, sample))
    ] == expected


def test_round_trip_handles_nulls_duplicates_and_column_name_collisions(spark):
    docs_df = with_clashing_columns(
        documents(spark, [None, "", "a b", "a b"], ids=[1, 2, 3, 3])
    )
    result_df = byte_bpe.round_trip(docs_df, tokenizer_path(RANK_FILE))
    assert_keeps_other_columns(
        result_df, docs_df, ["n_tokens", "packed_ids", "decoded"]
    )
    expected = [(0, b""), (0, b""), (2, b"a b"), (2, b"a b")]
    assert [
        (row.n_tokens, row.decoded) for row in collect_sorted_by_id(result_df)
    ] == expected
