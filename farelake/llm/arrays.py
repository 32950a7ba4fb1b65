"""Helpers for the NumPy and Arrow code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TextChunk:
    """A slice of a text column as one contiguous UTF-8 buffer. Text i is ``data[offsets[i] : offsets[i + 1]]``."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        return cls(slice(0, len(texts)), *binary_parts(texts))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == 32) | (self.data - np.uint8(9) < 5)

    def is_letter(self) -> np.ndarray:
        """Return a mask of the bytes that are ASCII letters."""
        return (self.data | 32) - np.uint8(ord("a")) < 26

    def cut(self, split_mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split the texts before each marked byte. Return the parts and the index of each text's first part."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(self.data, boundaries), np.searchsorted(
            boundaries, self.offsets
        )

    def words(self) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split the texts on whitespace. Return the words and the index of each text's first word."""
        in_word = ~self.is_space()
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = binary_array(self.data[in_word], lengths_to_offsets(ends - starts))
        return words.dictionary_encode(), np.searchsorted(starts, self.offsets)


def iter_chunks(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int
) -> Iterator[TextChunk]:
    """Yield chunks of whole texts, up to ``max_bytes`` each. A longer text gets its own chunk; nulls count as empty."""
    data, offsets = binary_parts(texts)
    for rows in iter_bounded_slices(offsets, max_bytes):
        chunk_offsets = offsets[rows.start : rows.stop + 1]
        yield TextChunk(
            rows,
            data[chunk_offsets[0] : chunk_offsets[-1]],
            chunk_offsets - chunk_offsets[0],
        )


def iter_bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of segments with a total length up to ``limit``. A longer segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def binary_parts(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary column. Nulls count as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_parts(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list column. Nulls count as empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(is_run_start, True))


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs of length two or more."""
    return ~(is_run_start & np.append(is_run_start, True)[1:])


def union_of_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of a byte matrix."""
    padded = np.zeros((len(matrix), -(-matrix.shape[1] // 8) * 8), np.uint8)
    padded[:, : matrix.shape[1]] = matrix
    return combine_hashes(padded.view(np.uint64).T)


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine 64-bit columns into one hash per row. The result depends on column order."""
    hashes = np.uint64(1)
    for column in columns:
        hashes = (hashes ^ column) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes
