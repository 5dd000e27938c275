"""Exact top-k maximum inner product search over integer vectors sorted by norm.

Candidates are ranked by descending norm and split into blocks. Each query is first scored against
a seed set of the largest-norm candidates, which gives a lower bound on its k-th best score. It is
then routed only to blocks whose maximum norm could reach that bound. Each task searches one block
for a bounded batch of queries with `pruned_scan`, and returns at most k rows per query.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    concat,
    count,
    desc,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    size,
    sqrt,
    transform,
    when,
)

from formlearn.llm.pruned_scan import BOUND_TOLERANCE, PrunedScan, Vectors
from formlearn.operators.joins import visit_blocks
from formlearn.operators.matrices import to_matrix, with_columns
from formlearn.operators.ranking import first_per_group, top_per_group, with_row_number
from formlearn.runtime import materialize

_MATCHES_SCHEMA = "query_id long, vec_id long, score long"
_SEED_ROWS = 4096
_MAX_LANDMARKS = 100_000


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component to `floor(scale * x)`; non-finite components become null."""

    def to_integer(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return transform(vector, to_integer)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_same_id: bool = True,
    head_energy: float = 0.85,
    block_values: int = 1 << 22,
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and `score` for each query's top `k` candidates.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties are broken
    by the smaller id, and a query with fewer than `k` candidates returns them all. Rows with a null
    id, vector or component are dropped. Rows are deduplicated by id, keeping the vector that sorts
    first. Vectors are zero-padded to the same dimension, and empty input returns no rows. An error
    is raised if a score that has to be computed overflows 64 bits.

    `head_energy` and `block_values` affect only performance. Partial inner products use the top
    singular vectors that capture `head_energy` of the total squared norm, and a block holds up to
    `block_values` components.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = materialize(_prepare_vectors(queries))
    # Identical vectors tie, so only their k + 1 smallest ids can ever be returned.
    pruned_candidates = top_per_group(
        _prepare_vectors(candidates), ["vector"], ["vec_id"], k + 1, "copy"
    )
    candidates = materialize(pruned_candidates.drop("copy"))
    _, query_width, max_query_norm = _compute_vector_stats(queries)
    n_candidates, candidate_width, max_candidate_norm = _compute_vector_stats(
        candidates
    )

    width = max(query_width, candidate_width, 1)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    max_batch_rows = max(1, block_values // width)
    block_rows = min(max_batch_rows, max(_SEED_ROWS, -(-n_candidates // n_cores)))
    numbered = with_row_number(candidates, [desc("length"), "vec_id"], "position")
    blocks = numbered.withColumn("block", expr(f"(position - 1) div {block_rows}"))
    max_norm = max(max_query_norm, max_candidate_norm)
    queries, blocks = (
        _pad_and_downcast(df, width, max_norm) for df in (queries, blocks)
    )
    head_basis = _top_singular_vectors(blocks, width, head_energy)

    def build_scan(block: pa.Table) -> PrunedScan:
        return PrunedScan(
            _vectors(block.sort_by("position"), width), head_basis, k, skip_same_id
        )

    def search_block(query_batch: pa.Table, block: pa.Table) -> pa.Table:
        query_vectors = _vectors(query_batch, width)
        top_matches, _ = build_scan(block).search(
            query_vectors, query_batch["floor"].to_numpy()
        )
        columns = [
            query_vectors.ids[top_matches.rows],
            top_matches.ids,
            top_matches.scores,
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    # Sample the maximum norm of every `stride`-th block to bound how many blocks a query must scan.
    stride = n_candidates // block_rows // _MAX_LANDMARKS + 1
    boundary_rows = blocks.filter((col("position") - 1) % (block_rows * stride) == 0)
    boundary_norms = np.sort(
        boundary_rows.select("length").toArrow()["length"].to_numpy()
    )
    seeds = blocks.filter(col("position") <= min(_SEED_ROWS, max_batch_rows)).toArrow()
    pruning_broadcast = queries.sparkSession.sparkContext.broadcast(
        (seeds, boundary_norms)
    )

    def add_search_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scan = build_scan(pruning_broadcast.value[0])
        sorted_norms = pruning_broadcast.value[1]
        for batch in batches:
            _, lower_bounds = scan.search(
                _vectors(batch, width), np.full(len(batch), -np.inf)
            )
            min_norms = (
                lower_bounds
                * (1 - BOUND_TOLERANCE)
                / np.maximum(batch["length"].to_numpy(), 1)
            )
            n_blocks = (
                len(sorted_norms) - np.searchsorted(sorted_norms, min_norms)
            ) * stride
            yield with_columns(batch, floor=lower_bounds, reach=n_blocks).filter(
                n_blocks > 0
            )

    bounded_queries = queries.mapInArrow(
        add_search_bounds, f"{queries.schema.toDDL()}, floor double, reach long"
    )
    query_block_pairs = materialize(bounded_queries).selectExpr(
        "vec_id",
        "vec_id AS visitor",
        "vector",
        "floor",
        "explode(sequence(0, reach - 1)) AS block",
    )
    matches = visit_blocks(
        query_block_pairs, blocks, search_block, _MATCHES_SCHEMA, max_batch_rows
    )
    ranked = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_df = typed_df.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return first_per_group(valid_df, ["vec_id"], ["vector"]).withColumn(
        "length", sqrt(squared_norm)
    )


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum norm."""
    n_rows, max_width, max_norm = df.agg(
        count("*"), F.max(size("vector")), F.max("length")
    ).first()
    return n_rows, max_width or 0, max_norm or 0.0


def _pad_and_downcast(df: DataFrame, width: int, max_value: float) -> DataFrame:
    """Zero-pad vectors to `width` and cast to the narrowest integer type that holds `max_value`."""
    bits_by_type = {"byte": 7, "short": 15, "int": 31}
    element_type = next(
        (name for name, bits in bits_by_type.items() if max_value < 2**bits - 1), "long"
    )
    padding = array_repeat(lit(0).cast("long"), width - size("vector"))
    return df.withColumn(
        "vector", concat("vector", padding).cast(f"array<{element_type}>")
    )


def _vectors(batch: pa.Table | pa.RecordBatch, width: int) -> Vectors:
    return Vectors(batch["vec_id"].to_numpy(), to_matrix(batch["vector"], width))


def _top_singular_vectors(df: DataFrame, width: int, energy: float) -> np.ndarray:
    """Return the fewest right singular vectors that capture `energy` of the total squared norm.

    Each column of the result is one singular vector.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            values = to_matrix(batch["vector"], width).astype(np.float64)
            gram += values.T @ values
        flat_indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "value": gram.ravel()[flat_indices]}
        )

    partial_grams = df.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    gram_entries = (
        partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    lower_triangle = np.bincount(
        gram_entries["cell"].to_numpy(), gram_entries["value"].to_numpy(), width * width
    )
    # The Gram matrix's eigenvectors are the right singular vectors, in ascending eigenvalue order.
    eigenvalues, eigenvectors = np.linalg.eigh(
        lower_triangle.reshape(width, width), "L"
    )
    n_dropped = np.searchsorted(
        np.cumsum(eigenvalues), (1 - energy) * eigenvalues.sum()
    )
    return eigenvectors[:, n_dropped:]
