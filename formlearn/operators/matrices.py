"""Helpers for converting feature vectors between Arrow and NumPy inside tasks."""

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

Rows = TypeVar("Rows", pa.RecordBatch, pa.Table)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix. Null elements become NaN."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )


def to_lists(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into a column of consecutive lists with the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column. Inverse of `to_matrix`."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def pack_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each slice between `bounds` to binary, which Spark shuffles as opaque bytes."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_runs(packed: pa.Array | pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    """Deserialize the output of `pack_runs` into one flat array."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to one binary value."""
    return pack_runs(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(
    packed: pa.Array | pa.ChunkedArray, dtype: DTypeLike, width: int
) -> np.ndarray:
    """Deserialize the output of `pack_rows` into a matrix."""
    return unpack_runs(packed, dtype).reshape(len(packed), width)


def pack_sparse(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of doubles as a bitmap of non-zero positions followed by their values."""
    is_set = matrix != 0
    bitmaps = np.packbits(
        np.pad(is_set, ((0, 0), (0, -matrix.shape[1] % 64))), axis=1
    ).view(float)
    keep_mask = np.hstack([np.ones(bitmaps.shape, bool), is_set])
    offsets = np.append(0, np.cumsum(8 * keep_mask.sum(axis=1))).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.hstack([bitmaps, matrix])[keep_mask]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def unpack_sparse(packed: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Deserialize the output of `pack_sparse` into a dense matrix."""
    words = unpack_runs(packed, float)
    sizes = pc.binary_length(packed).to_numpy() // 8
    bitmap_indices = (np.cumsum(sizes) - sizes)[:, None] + np.arange(-(-width // 64))
    is_set = np.unpackbits(
        words[bitmap_indices].view(np.uint8), axis=1, count=width
    ).view(bool)
    matrix = np.zeros((len(packed), width))
    matrix[is_set] = np.delete(words, bitmap_indices)
    return matrix


def with_columns(table: Rows, **columns: pa.Array | np.ndarray) -> Rows:
    """Return the record batch or table with `columns` appended."""
    for name, values in columns.items():
        column = values if isinstance(values, pa.Array) else pa.array(values)
        table = table.append_column(name, column)
    return table


def iter_slices(n_rows: int, size: int) -> Iterator[slice]:
    """Iterate over consecutive slices of at most `size` rows, with `size` clamped to at least 1."""
    size = max(1, size)
    return (slice(start, min(start + size, n_rows)) for start in range(0, n_rows, size))


def mark_run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal keys."""
    return np.append(True, sorted_keys[1:] != sorted_keys[:-1])[: len(sorted_keys)]


def places_in_runs(is_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    indices = np.arange(len(is_start))
    return indices - np.maximum.accumulate(np.where(is_start, indices, 0))
