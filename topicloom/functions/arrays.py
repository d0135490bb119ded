"""Conversions between Arrow list columns and NumPy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of doubles in a working array that fits in a CPU core's cache.
CACHE_CELLS = 2**16


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert an Arrow list column to a float64 matrix.

    Raises ``ValueError`` unless all vectors are non-null, non-empty, finite and of equal length
    (``width``, if given).
    """
    if len(vectors) == 0:
        return np.empty((0, width or 0))
    widths = pc.unique(pc.list_value_length(vectors)).to_pylist()
    if len(widths) > 1 or not widths[0] or width not in (None, widths[0]):
        expected = "one width" if width is None else f"width {width}"
        raise ValueError(f"expected vectors of {expected}, found widths {widths}")
    values = np.asarray(
        pc.list_flatten(vectors).to_numpy(zero_copy_only=False), dtype=float
    )
    if not np.isfinite(values).all():
        raise ValueError("vectors must hold finite numbers only")
    return values.reshape(len(vectors), -1)


def to_lists(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to Arrow, with the first axis as rows and other axes as nested lists."""
    if values.ndim == 1:
        return pa.array(values)
    num_rows, list_length = values.shape[:2]
    offsets = np.arange(num_rows + 1, dtype=np.int32) * list_length
    elements = to_lists(values.reshape(num_rows * list_length, *values.shape[2:]))
    return pa.ListArray.from_arrays(offsets, elements)


def iter_row_chunks(matrix: np.ndarray, cells_per_row: int) -> Iterator[np.ndarray]:
    """Yield row chunks whose working arrays fit in cache. An empty matrix yields one empty chunk."""
    chunk_size = 64 * max(1, CACHE_CELLS // (64 * cells_per_row))
    for start in range(0, max(len(matrix), 1), chunk_size):
        yield matrix[start : start + chunk_size]


def group_values_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    """Group values by key, preserving input order within each group."""
    order = np.argsort(keys, kind="stable")
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], group_starts[1:])))
