"""Flat-array utilities for text batches, so that each NumPy call in a task processes thousands of texts.

The elements of all texts are concatenated. ``bounds`` holds each text's start offset, followed by the total length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
SPANS_TYPE = "array<struct<start: int, end: int>>"


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices with a total size of at most ``limit``. An oversized element gets its own slice."""
    bounds, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each text or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values of each text."""
    return np.diff(counts_to_offsets(values)[bounds])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every ``width``-element window that fits within one text, and the per-text window offsets."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), counts_to_offsets(counts)


def run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the boundaries of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the elements covered by any interval. Intervals may overlap."""
    max_ends = np.zeros(size, np.int32)
    np.maximum.at(max_ends, starts, ends.astype(np.int32))
    return np.maximum.accumulate(max_ends, out=max_ends) > np.arange(
        size, dtype=np.int32
    )


def span_mask(spans: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the elements covered by their text's spans (``SPANS_TYPE``)."""
    offsets = np.repeat(bounds[:-1], lengths(spans))
    starts, ends = (field.to_numpy() + offsets for field in spans.flatten().flatten())
    return interval_mask(starts, ends, bounds[-1])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Intervals:
    """Intervals of elements, grouped by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, mask: np.ndarray, bounds: np.ndarray) -> Self:
        """Build intervals from the maximal runs of true values in ``mask``. Runs never cross text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return cls(
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            np.searchsorted(starts, bounds),
        )

    def as_spans(self, text_starts: np.ndarray) -> pa.Array:
        """Return one list of spans (``SPANS_TYPE``) per text, relative to the start of that text."""
        offsets = text_starts[segment_ids(self.bounds)]
        return to_list_array(
            to_struct_array(
                start=np.int32(self.starts - offsets), end=np.int32(self.ends - offsets)
            ),
            self.bounds,
        )


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts stored as a flat byte buffer with offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def as_column(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract one binary value per byte range."""
        return TextBatch(
            self.data[concat_ranges(starts, ends - starts)],
            counts_to_offsets(ends - starts),
        ).as_column()

    def without(self, ranges: Intervals) -> pa.Array:
        """Return the texts with the given byte ranges removed. Ranges must be sorted and non-overlapping."""
        endpoints = np.column_stack([ranges.starts, ranges.ends]).ravel()
        keep_mask = np.repeat(
            np.arange(len(endpoints) + 1) % 2 == 0,
            np.diff(endpoints, prepend=0, append=len(self.data)),
        )
        return TextBatch(
            self.data[keep_mask],
            self.bounds - counts_to_offsets(ranges.ends - ranges.starts)[ranges.bounds],
        ).as_column()
