"""Batches of texts as flat numpy buffers, for the work that happens inside a task."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries end to end, and the offsets between them.

    Nulls are empty.
    """
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of `data` between successive `offsets` as binaries, without copying them."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Zero, then the running total of `lengths`."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each position, the number of the stretch between `offsets` in which it lies."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the first range, then all of the second, and so on."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before it."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """The maximal stretches of equal neighbours."""
    edges = [*np.flatnonzero(changes(values)).tolist(), len(values)]
    return [slice(start, end) for start, end in pairwise(edges)]


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Stretches of rows whose sizes add up to less than `limit` plus that of their last row."""
    return find_equal_runs(lengths_to_offsets(sizes)[:-1] // limit)


def split_texts_by_bytes(texts: pa.Array, limit: int) -> list[slice]:
    """`portions` of texts by their bytes."""
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal spans that half-open spans cover, ascending. Spans that touch are merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]
