"""Measure term distribution divergence between a language's sources, and the terms driving it.

Probabilities are integer parts per billion. The divergence is the triangular discrimination, the
sum of (p - q)^2 / (p + q). Integer arithmetic makes all results independent of summation order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from formlearn.llm.batches import Batches, sizes_to_offsets
from formlearn.llm.columns import text_or_empty
from formlearn.llm.stripes import MAX_HELD_COUNTS, build_term_stripes
from formlearn.llm.tables import stored
from formlearn.operators.joins import lookup_join
from formlearn.operators.ranking import top_per_group
from formlearn.runtime import materialize

_PARTIAL_SCHEMA = "lang string, source string, part string, item string, value long"
_GROUP_COLUMNS = ["lang", "source", "part"]


def compute_source_divergences(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    pseudo_count: int = 2,
    max_held_counts: int = MAX_HELD_COUNTS,
) -> DataFrame:
    """Return `lang, source, part, item, value, rank` rows for every source of every language.

    A language's vocabulary is the V terms found in at least `min_documents` of its texts. For a
    source with N occurrences of those terms, a term's smoothed probability is
    p = 1 + floor(10^9 (count + a) / (N + aV)), where a is `pseudo_count`. The same formula applies
    to the language as a whole.

    - For part "pair", `item` is another source of the language and `value` is their divergence.
    - For part "term", `item` is one of the top `top_terms` terms that occur in the source and are
      overrepresented relative to its language. `value` is the term's contribution to the
      divergence from the language.

    Ranks start at 1 and follow descending value, with ties broken by item in ascending UTF-8 order.
    A null `text`, `lang` or `source` is treated as "". Sources without terms are still compared,
    duplicate rows are counted each time, other columns are ignored, and empty input returns no
    rows. A very long text is processed in chunks but counts as one document. `max_held_counts`
    limits memory per task and does not affect the result.
    """
    stripes = stored(build_term_stripes(docs, min_documents, max_held_counts))

    def process_bucket(batches: Batches) -> Batches:
        yield from _compute_bucket_divergences(
            pa.concat_batches(list(batches)), top_terms, pseudo_count
        )

    buckets = _bucket_stripes(stripes, _totals(docs, stripes), max_held_counts // 2)
    partial = stored(
        buckets.groupBy("lang", "bucket").applyInArrow(process_bucket, _PARTIAL_SCHEMA)
    )

    rank_order = [desc("value"), "item"]
    terms = top_per_group(
        partial.filter("part = 'term'"), _GROUP_COLUMNS, rank_order, top_terms
    )
    pairs = (
        partial.filter("part = 'pair'")
        .groupBy(*_GROUP_COLUMNS, "item")
        .agg(expr("sum(value) value"))
    )
    # Each window partition has at most one row per source of the language.
    rank = row_number().over(Window.partitionBy(*_GROUP_COLUMNS).orderBy(*rank_order))
    return pairs.withColumn("rank", rank).unionByName(terms)


def _totals(docs: DataFrame, stripes: DataFrame) -> DataFrame:
    """Return one stripe per language, summed over its vocabulary, with `n_terms` and `n_counts`."""
    doc_sources = docs.select(
        *(text_or_empty(name).alias(name) for name in ("lang", "source"))
    )
    cells = stripes.selectExpr(
        "lang", "posexplode(arrays_zip(sources, counts))"
    ).selectExpr(
        "lang", "col.sources AS source", "col.counts AS n", "int(pos = 0) AS n_terms"
    )
    per_source = (
        cells.unionByName(doc_sources.selectExpr("*", "0L AS n", "0 AS n_terms"))
        .groupBy("lang", "source")
        .agg(
            *map(expr, ["sum(n) n", "sum(n_terms) n_terms", "count_if(n > 0) n_counts"])
        )
    )
    per_lang = per_source.groupBy("lang").agg(
        collect_list(struct("source", "n")).alias("cells"),
        *map(expr, ["sum(n_terms) n_terms", "sum(n_counts) n_counts"]),
    )
    stripe_columns = {"sources": col("cells.source"), "counts": col("cells.n")}
    return materialize(per_lang.withColumns(stripe_columns).drop("cells"))


def _bucket_stripes(
    stripes: DataFrame, totals: DataFrame, counts_per_bucket: int
) -> DataFrame:
    """Hash-partition each language's stripes into buckets and replicate its totals to each one.

    A language that would fit in one bucket is still spread across the shuffle partitions, as long
    as each bucket holds several times more counts than the source pairs it outputs.
    """
    n_partitions = int(stripes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parallelism_sql = (
        f"least({n_partitions}, n_counts div (4L * size(sources) * size(sources)))"
    )
    n_buckets = expr(
        f"greatest(1 + n_counts div {counts_per_bucket}, {parallelism_sql})"
    )
    lang_stats = totals.withColumn("n_buckets", n_buckets)
    joined = lookup_join(
        stripes, lang_stats.select("lang", "n_buckets"), ["lang"], "term"
    )
    bucketed_stripes = joined.withColumn("bucket", pmod(xxhash64("term"), "n_buckets"))
    replicated_totals = lang_stats.withColumn(
        "bucket", expr("explode(sequence(0L, n_buckets - 1))")
    )
    combined = bucketed_stripes.unionByName(replicated_totals, allowMissingColumns=True)
    return combined.select("lang", "bucket", "term", "sources", "counts", "n_terms")


def parts_per_billion(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """Return 1 + floor(10^9 * counts / totals), using long division to avoid overflow."""
    quotient, remainder = 0, counts
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, np.maximum(totals, 1))
        quotient = 1000 * quotient + digits
    return 1 + quotient


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compute_bucket_divergences(
    bucket: pa.RecordBatch, top_terms: int, pseudo_count: int
) -> Batches:
    """Yield each source's top terms and partial pairwise divergences for one bucket.

    To avoid a dense term-by-source matrix, each pair's sum assumes that every term is absent from
    the other source, and is corrected for the counts present in the stripes.
    """
    totals = bucket.filter(bucket["term"].is_null())
    stripes = bucket.filter(bucket["term"].is_valid()).sort_by("term")
    sources = totals["sources"].flatten()
    source_sizes = totals["counts"].flatten().to_numpy()
    smoothing_mass = pseudo_count * totals["n_terms"][0].as_py()

    counts = stripes["counts"].flatten().to_numpy()
    term_totals = np.diff(
        sizes_to_offsets(counts)[stripes["counts"].offsets.to_numpy()]
    )
    p_lang = parts_per_billion(
        term_totals + pseudo_count, source_sizes.sum() + smoothing_mass
    )
    source_ids = pc.index_in(stripes["sources"].flatten(), sources).to_numpy()
    order = np.argsort(source_ids, kind="stable")
    source_ids = source_ids[order]
    term_ids = pc.list_parent_indices(stripes["counts"]).to_numpy()[order]
    offsets = np.searchsorted(source_ids, np.arange(len(sources) + 1))
    p_present = parts_per_billion(
        counts[order] + pseudo_count, source_sizes[source_ids] + smoothing_mass
    )
    p_absent = parts_per_billion(
        np.full(len(sources), pseudo_count), source_sizes + smoothing_mass
    )

    def build_batch(
        source_id: int, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.RecordBatch:
        group_key = (
            totals["lang"][0],
            sources[source_id],
            pa.scalar(part, sources.type),
        )
        columns = [pa.repeat(value, len(items)) for value in group_key]
        return pa.record_batch(
            [*columns, items, values], [*_GROUP_COLUMNS, "item", "value"]
        )

    for source_id in range(len(sources)):
        source_terms, p = (
            values[offsets[source_id] : offsets[source_id + 1]]
            for values in (term_ids, p_present)
        )
        scores = _triangular_discrimination(p, p_lang[source_terms])
        overrepresented = np.flatnonzero(p > p_lang[source_terms])
        top_indices = overrepresented[
            np.argsort(-scores[overrepresented], kind="stable")[:top_terms]
        ]
        yield build_batch(
            source_id,
            "term",
            stripes["term"].take(source_terms[top_indices]),
            scores[top_indices],
        )

        p_by_term = np.full(len(stripes), p_absent[source_id])
        p_by_term[source_terms] = p
        p_by_cell = p_by_term[term_ids]
        corrections = _triangular_discrimination(
            p_by_cell, p_present
        ) - _triangular_discrimination(p_by_cell, p_absent[source_ids])
        divergences = np.diff(sizes_to_offsets(corrections)[offsets])
        for probability, n_terms in zip(*np.unique_counts(p_by_term)):
            divergences += n_terms * _triangular_discrimination(probability, p_absent)
        is_other = np.arange(len(sources)) != source_id
        yield build_batch(
            source_id, "pair", sources.filter(is_other), divergences[is_other]
        )
