"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from formlearn.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "it's we'll 'tis I'M  don't.\n\n\n  Next,line.\r\n",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ straße a\u00a0 b\u0085 c\u2003 d\x1c e\x00f",
    "日本語のテキスト。 😀🧿 👩\u200d👩\u200d👧 ٣٤٥ 12,345.67",
    "a  <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|>",
    "x" * 3000 + " " * 700 + "ab" * 900 + "!" * 500,
    "same row",
    "same row",
]
LONG_TEXT = " ".join(
    f"Wörter{n % 9973} und mehr{'.' * (n % 7 == 0)}" for n in range(40_000)
)

_FRAGMENTS = [
    *"ab ’'.,\n\t\r1é×ßZ日😀\u00a0\u0301",
    "  ",
    "'ll",
    "the",
    " Ing",
    "<|endoftext|>",
]
# Names that the operators use for output and intermediate columns.
_CLASHING_NAMES = (
    "_0",
    "a.b",
    "block",
    "cell",
    "context",
    "count",
    "digest",
    "epoch",
    "fingerprint",
    "Host",
    "ids",
    "kept",
    "key",
    "label",
    "length",
    "lines",
    "n_tokens",
    "offset",
    "position",
    "SCORE",
    "size",
    "words",
)


def generate_fuzz_texts(n: int, max_fragments: int, seed: int = 0) -> list[str]:
    """Generate random strings from fragments that exercise tokenizer rules."""
    rng = random.Random(seed)
    sizes = (rng.randrange(max_fragments) for _ in range(n))
    return ["".join(rng.choices(_FRAGMENTS, k=size)) for size in sizes]


def read_sample_texts(folder: str) -> list[str]:
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts, langs=None, sources=None, ids=None
) -> DataFrame:
    """Create a documents DataFrame with three partitions. Ids start at 0 by default."""
    n_docs = len(texts)
    lengths = [len(text or "") for text in texts]
    rows = zip(
        ids or range(n_docs),
        texts,
        langs or [None] * n_docs,
        sources or [None] * n_docs,
        lengths,
    )
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in _CLASHING_NAMES))


def assert_keeps_other_columns(
    result_df: DataFrame, input_df: DataFrame, output_cols: list[str]
) -> None:
    """Assert that `output_cols` come last and other `with_clashing_columns` columns are intact."""
    passthrough_cols = [
        name for name in input_df.columns if name.lower() not in output_cols
    ]
    assert result_df.columns == [*passthrough_cols, *output_cols]
    row = result_df.first()
    assert {row[name] for name in passthrough_cols if name in _CLASHING_NAMES} == {
        "mine"
    }


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0]))
