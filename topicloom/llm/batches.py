"""Arrow helpers for processing text in batches of bounded size."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task's intermediate arrays take about twenty times the size of the text slice being processed.
MAX_SLICE_BYTES = 6 * 2**20


class DictionaryEncodedTexts(NamedTuple):
    """Dictionary-encoded string sequences: text i is ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    def expand(self, entry_lists: pa.Array) -> pa.Array:
        """Given one list per dictionary entry, return the concatenated list for each text."""
        gathered = entry_lists.take(self.index)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self.bounds), gathered.values
        )


def count_values_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count 32-bit values per segment, returning parallel arrays of segment, value and count."""
    segment_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    packed_keys, counts = np.unique(segment_ids << 32 | values, return_counts=True)
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. A larger item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, using ``MAX_SLICE_BYTES`` as the size limit."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), MAX_SLICE_BYTES)


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by ``text`` size, using ``MAX_SLICE_BYTES`` as the limit."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their offsets in that buffer."""
    texts = texts.cast(pa.string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_texts_at(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> DictionaryEncodedTexts:
    """Split texts from ``to_utf8_buffer`` at ``split_points`` and dictionary-encode the chunks."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = _build_variable_width_array(
        pa.string(), boundaries, data
    ).dictionary_encode()
    return DictionaryEncodedTexts(
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of token ids into a binary value of little-endian uint32s."""
    return _build_variable_width_array(pa.binary(), 4 * offsets, ids.astype("<u4"))


def _build_variable_width_array(
    data_type: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
