"""Utilities for running NumPy kernels over a column in size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
Built = TypeVar("Built")
Kernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]]


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter for tasks that computes and caches `factory(*args)` once per Python worker.

    `args` are broadcast, so they must be bounded in size and use only built-in or NumPy types.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


def with_kernel_columns(
    df: DataFrame, column: str, kernel: Kernel, schema: str, batch_size: int = 1 << 20
) -> DataFrame:
    """Apply `kernel` to a string or array column and append the output columns in `schema`.

    Only the input column is serialized to Python. Each kernel call receives about `batch_size`
    bytes or elements, or a single value if it exceeds that limit.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(batch, batch_size):
                results = zip(kernel(batch[row_slice]), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            # Workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    # Wrap the UDF in a generator so a downstream filter can't make Spark evaluate it twice.
    return df.select("*", inline(array(compute(column))))


def bounded_slices(values: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of strings or lists, each within `max_size` or a single value."""
    offsets = sizes_to_offsets(_sizes(values))
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch(batches: Batches, column: str, batch_size: int) -> Batches:
    """Regroup rows into batches with about `batch_size` bytes or elements in `column`."""
    buffer, size = [], 0
    for batch in batches:
        for row_slice in bounded_slices(batch[column], batch_size // 8):
            buffer.append(batch[row_slice])
            size += int(_sizes(buffer[-1][column]).sum())
            if size >= batch_size:
                yield pa.concat_batches(buffer)
                buffer, size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _sizes(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy() + 1


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts on ASCII whitespace and return flattened words and per-text offsets."""
    lists = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(lists.values).to_numpy() > 0
    return (
        lists.values.filter(is_word),
        sizes_to_offsets(is_word)[lists.offsets.to_numpy()],
    )


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of `data` delimited by `offsets`."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the lowercased, newline-terminated texts."""
    lowercased = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer("\n".join([*lowercased, ""]).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets([len(text) + 1 for text in lowercased])


def is_letter(code_points: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the code points that are letters in any script."""
    characters = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    return np.strings.isalpha(characters).take(code_points)
