"""Near-duplicate document detection with SimHash.

Texts are read once and reduced to fingerprints. Documents with equal fingerprints collapse into
one node, so a large group of duplicates costs no more than one document. `popcount_grid` finds
the edges between nodes, and `components` computes the connected components.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from formlearn.llm.batches import with_kernel_columns
from formlearn.llm.columns import (
    stashed_column_name,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from formlearn.llm.components import connected_components
from formlearn.llm.popcount_grid import find_spanning_edges
from formlearn.operators.joins import MAX_BROADCAST_ROWS, lookup_join, salted_join
from formlearn.operators.ranking import first_per_group
from formlearn.runtime import materialize

_SEED = 42
# Small enough that the per-bit counts of a batch fit in uint16.
_SHINGLES_PER_BATCH = 32_768


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and words are split on ASCII whitespace. A text with fewer than `shingle_words`
    words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(width))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, _SHINGLES_PER_BATCH):
        hash_batch = np.fromiter(itertools.islice(hashes, _SHINGLES_PER_BATCH), "<u8")
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    kept_groups: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs` (`doc_id`, `text`).

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in a document's connected component. Null texts and texts with no words have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows with a null id
    are dropped, other columns are ignored, and empty input returns no rows. Long texts are hashed
    in full, using about 10 times their size in memory. `kept_groups` affects only performance; see
    `find_spanning_edges`.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text")
    ).dropna()
    fingerprints = materialize(
        with_kernel_columns(
            texts, "text", compute_fingerprints, "fingerprint long"
        ).drop("text")
    )
    return group_fingerprints(fingerprints, max_distance, kept_groups)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    kept_groups: int | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of non-null `doc_id` and `fingerprint`."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        find_spanning_edges(nodes, max_distance, kept_groups, block_rows)
    )
    component_lookup = nodes.join(components.hint("merge"), "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    labeled_docs = salted_join(
        fingerprints, component_lookup.hint("merge"), ["fingerprint"], "doc_id"
    )
    return labeled_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    kept_groups: int | None = None,
    max_broadcast_ids: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the `near_duplicate_groups`.

    Ties on id are broken by the smallest text. If at most `max_broadcast_ids` ids are dropped or
    duplicated, only the texts of duplicated ids are shuffled.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance, kept_groups)
    id_stats = groups.groupBy("doc_id").agg(
        expr("bool_or(doc_id = component_id) AS is_first"), count("*").alias("n_rows")
    )
    duplicate_ids = materialize(
        id_stats.filter("NOT is_first OR n_rows > 1").drop("n_rows")
    )

    stashed = stash_columns(docs, doc_id=col("doc_id").cast("long")).filter(
        "doc_id IS NOT NULL"
    )
    text_col = stashed_column_name(docs, "text")
    flagged = lookup_join(
        stashed, duplicate_ids, ["doc_id"], text_col, "left", max_broadcast_ids
    )
    deduplicated = flagged.filter("is_first IS NULL")
    if not duplicate_ids.filter("is_first").isEmpty():
        deduplicated = deduplicated.unionByName(
            first_per_group(flagged.filter("is_first"), ["doc_id"], [text_col])
        )
    return restore_columns(deduplicated, docs)
