"""Term statistics as stripes: one row per language and term, holding its per-source counts.

Each partition pre-aggregates its documents into stripes and flushes them to the shuffle when the
buffer is full. A term therefore costs one row per flush, regardless of its frequency or of skew
across sources.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from formlearn.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    rebatch,
    split_words,
)
from formlearn.llm.columns import text_or_empty
from formlearn.operators.matrices import to_lists

STRIPE_SCHEMA = (
    "lang string, term string, n_docs long, sources array<string>, counts array<long>"
)
# Maximum number of counts a task buffers before flushing to the shuffle.
MAX_HELD_COUNTS = 2**20

_TEXT_BYTES_AT_ONCE = 4 << 20
# Byte lookup table that lowercases ASCII letters and maps all other ASCII characters to spaces.
_TERM_BYTES = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 32
        for byte in range(256)
    ],
    np.uint8,
)
_TERM_END = re.compile(rb"[^A-Za-z\x80-\xFF]|\Z")


class _Coded(NamedTuple):
    """Dictionary-encoded values: `codes` are indices into the distinct `names`."""

    codes: np.ndarray
    names: pa.Array

    @classmethod
    def of(cls, values: pa.Array) -> "_Coded":
        encoded = values.dictionary_encode()
        return cls(encoded.indices.to_numpy().astype(np.int64), encoded.dictionary)

    def at(self, indices: np.ndarray) -> "_Coded":
        return _Coded(self.codes[indices], self.names)


def build_term_stripes(
    docs: DataFrame, min_documents: int = 1, max_held_counts: int = MAX_HELD_COUNTS
) -> DataFrame:
    """Build `STRIPE_SCHEMA` rows for terms found in at least `min_documents` texts of a `lang`.

    A term is a run of ASCII letters and non-ASCII characters, with ASCII letters lowercased.
    `counts` holds its frequency in each of `sources`, which are unordered. Nulls are treated as "".
    """

    def aggregate_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in rebatch(
            batches, "text", min(_TEXT_BYTES_AT_ONCE, 4 * max_held_counts)
        ):
            is_long = pc.binary_length(batch["text"]).to_numpy() > _TEXT_BYTES_AT_ONCE
            buffer += [
                _build_long_text_stripes(batch.slice(row, 1))
                for row in np.flatnonzero(is_long)
            ]
            if not is_long.all():
                buffer.append(_build_batch_stripes(batch.filter(~is_long)))
            if sum(map(_count_stripe_entries, buffer)) > max_held_counts:
                buffer = [_merged(buffer)]
                if 2 * _count_stripe_entries(buffer[0]) > max_held_counts:
                    yield buffer.pop()
        if buffer:
            yield _merged(buffer)
        pa.default_memory_pool().release_unused()

    def merge_partition(batches: Batches) -> Batches:
        # Input is sorted by key, so only the last stripe of a batch can continue into the next.
        pending = []
        is_frequent = pc.field("n_docs") >= min_documents
        for batch in rebatch(batches, "counts", max_held_counts // 4):
            stripes = _merged(
                [*(stripe.cast(batch.schema) for stripe in pending), batch]
            )
            yield from pa.table(stripes[:-1]).filter(is_frequent).to_batches()
            pending = [stripes[-1:]]
        for stripe in pending:
            yield from pa.table(stripe).filter(is_frequent).to_batches()

    filled = docs.select(
        *(text_or_empty(name).alias(name) for name in ("lang", "source", "text"))
    )
    partial_stripes = filled.mapInArrow(aggregate_partition, STRIPE_SCHEMA).repartition(
        "lang", "term"
    )
    return partial_stripes.sortWithinPartitions("term", "lang").mapInArrow(
        merge_partition, STRIPE_SCHEMA
    )


def _count_stripe_entries(stripes: pa.RecordBatch) -> int:
    return len(stripes["counts"].values)


def _build_batch_stripes(docs: pa.RecordBatch) -> pa.RecordBatch:
    text_bytes, byte_offsets = flatten_bytes(docs["text"])
    words, word_offsets = split_words(
        to_binary_array(_TERM_BYTES[text_bytes], byte_offsets).view(pa.large_string())
    )
    terms = _Coded.of(words)
    term_doc_keys = terms.codes * len(docs) + np.repeat(
        np.arange(len(docs)), np.diff(word_offsets)
    )
    distinct_keys, counts = np.unique_counts(term_doc_keys)
    term_codes, doc_indices = np.divmod(distinct_keys, len(docs))
    langs, sources = (
        _Coded.of(docs[name]).at(doc_indices) for name in ("lang", "source")
    )
    parents = np.arange(len(doc_indices))
    return _merge_stripes(
        langs,
        _Coded(term_codes, terms.names),
        np.ones_like(parents),
        parents,
        sources,
        counts,
    )


def _build_long_text_stripes(doc: pa.RecordBatch) -> pa.RecordBatch:
    """Run `_build_batch_stripes` on one document in chunks, so memory scales with distinct terms."""
    text_bytes, _ = flatten_bytes(doc["text"])
    metadata = doc.drop_columns("text")
    buffer = []
    start = 0
    while start < len(text_bytes):
        stop = _TERM_END.search(text_bytes.data, start + _TEXT_BYTES_AT_ONCE).start()
        chunk = to_binary_array(text_bytes, np.array([start, stop]))
        buffer.append(_build_batch_stripes(metadata.append_column("text", chunk)))
        if sum(map(len, buffer)) > 2 * len(buffer[0]):
            buffer = [_merged(buffer)]
        start = stop
    stripes = _merged(buffer)
    # All chunks belong to the same document, so every term has a document frequency of 1.
    ones = pa.array(np.ones(len(stripes), np.int64))
    return stripes.set_column(stripes.schema.get_field_index("n_docs"), "n_docs", ones)


def _merged(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    stripes = pa.concat_batches(batches)
    return _merge_stripes(
        _Coded.of(stripes["lang"]),
        _Coded.of(stripes["term"]),
        stripes["n_docs"].to_numpy(),
        pc.list_parent_indices(stripes["counts"]).to_numpy(),
        _Coded.of(stripes["sources"].flatten()),
        stripes["counts"].flatten().to_numpy(),
    )


def _merge_stripes(
    langs: _Coded,
    terms: _Coded,
    n_docs: np.ndarray,
    parents: np.ndarray,
    sources: _Coded,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Sum partial stripes by key, in first-seen order. `parents` maps each count to its stripe."""
    keys = _Coded.of(pa.array(terms.codes * len(langs.names) + langs.codes))
    term_codes, lang_codes = np.divmod(keys.names.to_numpy(), len(langs.names))
    entry_keys, entry_indices = np.unique_inverse(
        keys.codes[parents] * len(sources.names) + sources.codes
    )
    stripe_indices, source_codes = np.divmod(entry_keys, len(sources.names))
    sizes = np.bincount(stripe_indices, minlength=len(term_codes))
    return pa.record_batch(
        {
            "lang": langs.names.take(lang_codes).cast(pa.string()),
            "term": terms.names.take(term_codes).cast(pa.string()),
            "n_docs": _totals(keys.codes, n_docs, len(term_codes)),
            "sources": to_lists(
                sources.names.take(source_codes).cast(pa.string()), sizes
            ),
            "counts": to_lists(_totals(entry_indices, counts, len(entry_keys)), sizes),
        }
    )


def _totals(group_indices: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    totals = np.zeros(n_groups, np.int64)
    np.add.at(totals, group_indices, values)
    return totals
