"""Store a corpus as a single stream of token ids in `doc_id` order, in range-coded blocks.

Each block is a row in a Parquet table, so Spark's commit protocol handles task retries on any file
system. The row also holds the ids and lengths of the block's documents, and its position in the
stream as a part number and an offset within that part. Each task writes one part. The compression
model resets for every block, so a range of documents can be read without decoding the rest.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from formlearn.llm import range_coder
from formlearn.llm.batches import bounded_slices, to_binary_array, sizes_to_offsets
from formlearn.llm.columns import text_or_empty
from formlearn.llm.pieces import BATCH_BYTES
from formlearn.llm.vocabularies import Tokenizer, broadcast_tokenizer
from formlearn.operators.joins import broadcast_if_small
from formlearn.operators.matrices import to_lists

BLOCK_SCHEMA = (
    "part int, offset long, n_tokens long, first_id long, last_id long, doc_ids array<long>, "
    "lengths array<long>, block binary"
)

# Blocks are large and already compressed, so Parquet should not buffer them, re-encode them or
# collect statistics on them.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled#block": "false",
}

DocumentBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = 1 << 22,
    docs_per_part: int = 1 << 19,
) -> None:
    """Tokenize each row's `text`, append `end_id`, and write the token ids to a new directory.

    A block holds whole documents and is flushed once it reaches `block_tokens`. A null or empty
    text is encoded as just `end_id`. Null `doc_id` values sort first, and rows with duplicate ids
    are all written, ordered by text. Other columns are ignored, and empty input produces no blocks.
    There is one part per shuffle partition or per `docs_per_part` documents, whichever gives more.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for doc_ids, lengths, token_ids in _blocks(
            _encode_batches(batches, get_tokenizer(), end_id), block_tokens
        ):
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "offset": [offset],
                    "n_tokens": [len(token_ids)],
                    "first_id": pa.repeat(pc.min(doc_ids), 1),
                    "last_id": pa.repeat(pc.max(doc_ids), 1),
                    "doc_ids": to_lists(doc_ids, [len(doc_ids)]),
                    "lengths": to_lists(lengths, [len(lengths)]),
                    "block": [range_coder.compress(token_ids)],
                }
            )
            offset += len(token_ids)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    sorted_docs = _repartition_by_id_range(texts, docs_per_part).sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_docs.mapInArrow(encode_partition, BLOCK_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_tokens(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per stored document: `doc_id`, `start`, `n_tokens` and `packed_ids`.

    `start` is the document's token offset in the whole stream. `packed_ids` holds its token ids,
    including the end id, as little-endian unsigned 32-bit integers. A corrupt block fails the job.
    If `id_range` is given, only documents with a `doc_id` in that inclusive range are read.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    part_sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # The unpartitioned window is safe because there is only one row per part.
    preceding_tokens = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_starts = broadcast_if_small(
        part_sizes.select("part", preceding_tokens.alias("part_start"))
    )
    if id_range:
        blocks = blocks.filter(
            (col("last_id") >= id_range[0]) & (col("first_id") <= id_range[1])
        )
    blocks_with_start = blocks.join(part_starts, "part").selectExpr(
        "part_start + offset AS start", "doc_ids", "lengths", "block"
    )
    docs = blocks_with_start.mapInArrow(
        _decode_batches, "doc_id long, start long, n_tokens long, packed_ids binary"
    )
    return docs.filter(col("doc_id").between(*id_range)) if id_range else docs


def _repartition_by_id_range(docs: DataFrame, docs_per_part: int) -> DataFrame:
    """Range-partition by `doc_id`; `repartitionByRange` would read all texts just to sample ids."""
    min_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_parts = max(min_parts, math.ceil(docs.count() / docs_per_part))
    keyed = docs.withColumn(
        "key", coalesce(col("doc_id").cast("double"), lit(-math.inf))
    )
    probabilities = [part / n_parts for part in range(1, n_parts)] or [1.0]
    boundaries = sorted(
        set(keyed.approxQuantile("key", probabilities, 0.05 / n_parts))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="key", outputCol="part"
    )
    partitioned = bucketizer.transform(keyed).repartitionById(
        len(boundaries) + 1, col("part").cast("int")
    )
    return partitioned.select(*docs.columns)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, end_id: int
) -> Iterator[DocumentBatch]:
    for batch in batches:
        for row_slice in bounded_slices(batch["text"], BATCH_BYTES):
            token_ids, offsets = tokenizer.encode(batch["text"][row_slice])
            yield batch["doc_id"][row_slice], np.diff(offsets) + 1, np.insert(
                token_ids, offsets[1:], end_id
            )


def _blocks(
    batches: Iterable[DocumentBatch], block_tokens: int
) -> Iterator[DocumentBatch]:
    """Regroup documents into blocks of at least `block_tokens` tokens; the last may be smaller."""
    doc_ids = pa.array([], pa.int64())
    lengths = np.empty(0, np.int64)
    token_ids = np.empty(0, np.uint32)
    for batch_doc_ids, batch_lengths, batch_token_ids in batches:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        lengths = np.append(lengths, batch_lengths)
        token_ids = np.append(token_ids, batch_token_ids)
        while len(token_ids) >= block_tokens:
            offsets = sizes_to_offsets(lengths)
            n_docs = int(np.searchsorted(offsets, block_tokens))
            yield doc_ids[:n_docs], lengths[:n_docs], token_ids[: offsets[n_docs]]
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            token_ids = token_ids[offsets[n_docs] :]
    if len(doc_ids):
        yield doc_ids, lengths, token_ids


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            token_ids = range_coder.decompress(block.as_py())
            offsets = sizes_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(token_ids):
                raise range_coder.CorruptBlockError(
                    "A token block doesn't match its documents."
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "packed_ids": to_binary_array(token_ids, offsets).cast(pa.binary()),
                }
            )
