"""Executor-side steps of `repeated_passages`: anchor (minimizer) selection and radix sorting."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from highstreet.llm.buffers import changes, find_segment_indices, concat_ranges

_DIGIT_BYTES = 8
# Windows per tile during anchor selection. Keeps arrays in the CPU cache and bounds run length.
_TILE_SIZE = 1 << 15
# 2**64 divided by the golden ratio, the standard odd multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Spans of consecutive windows that share an anchor, each within a single text.

    `places` counts the occurrences of the anchor in each run.
    """

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    places: np.ndarray


def split_into_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int, seed: int
) -> Runs:
    """Split the texts delimited by `offsets` into runs, with each window in exactly one run."""
    num_windows = len(data) - window + 1
    if num_windows < 1:
        return Runs(*np.empty((len(Runs._fields), 0), np.int64))
    change_points, anchors = [], []
    for tile_start in range(0, num_windows, _TILE_SIZE):
        tile_changes, hashes = _find_anchors(
            data[tile_start : tile_start + _TILE_SIZE + window - 1],
            window,
            anchor_bytes,
            seed,
        )
        change_points.append(tile_start + tile_changes)
        anchors.append(hashes)
    change_points = np.concatenate(change_points)

    start_limits = offsets[1:] - window + 1
    starts = np.sort(np.append(change_points, offsets[offsets < num_windows]))
    starts = starts[
        changes(starts) & (starts < start_limits[find_segment_indices(offsets, starts)])
    ]
    text_indices = find_segment_indices(offsets, starts)
    anchors = np.concatenate(anchors)[find_segment_indices(change_points, starts)]
    # In periodic text the anchor changes position but not value, so the run continues.
    run_offsets = np.flatnonzero(
        changes(anchors) | changes(text_indices) | changes(starts // _TILE_SIZE)
    )
    anchor_counts = np.diff(run_offsets, append=len(starts))
    starts = starts[run_offsets]
    text_indices = text_indices[run_offsets]
    ends = np.minimum(np.append(starts, num_windows)[1:], start_limits[text_indices])
    return Runs(
        text_indices,
        starts,
        ends - starts + window - 1,
        anchors[run_offsets],
        anchor_counts,
    )


def find_duplicate_windows(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes whose first `window` bytes are duplicated within their bucket.

    Uses MSD radix sort: each pass reads the next digit of the suffixes that are still tied, sorts
    the groups in which it differs, and drops singleton groups. Also returns a mask marking the
    earliest suffix of each group.
    """
    digits = _read_digits(data)
    is_group_start = changes(buckets)
    suffixes, is_group_start = _filter_tied_suffixes(suffixes, is_group_start)
    for depth in range(0, window, _DIGIT_BYTES):
        digit = _leading_bytes(digits[depth:].take(suffixes), window - depth)
        mismatches = np.flatnonzero(changes(digit) & ~is_group_start)
        if len(mismatches):
            group_offsets = np.append(
                np.flatnonzero(is_group_start), len(is_group_start)
            )
            groups = find_segment_indices(group_offsets, mismatches)
            groups = groups[changes(groups)]
            sizes = group_offsets[groups + 1] - group_offsets[groups]
            indices_to_sort = concat_ranges(group_offsets[groups], sizes)
            order = indices_to_sort[
                np.lexsort((digit[indices_to_sort], np.repeat(groups, sizes)))
            ]
            suffixes[indices_to_sort] = suffixes[order]
            is_group_start[indices_to_sort] |= changes(digit[order])
            suffixes, is_group_start = _filter_tied_suffixes(suffixes, is_group_start)
    return suffixes, is_group_start


def _filter_tied_suffixes(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_tied = ~(is_group_start & np.roll(is_group_start, -1))
    return suffixes[is_tied], is_group_start[is_tied]


def _find_anchors(
    data: np.ndarray, window: int, anchor_bytes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the anchor position changes, and each new anchor's hash."""
    hashes = _leading_bytes(_read_digits(data), anchor_bytes) + np.uint64(seed)
    hashes = _mix_hash(
        _widen_windows(
            hashes, _DIGIT_BYTES, anchor_bytes, lambda a, b: _mix_hash(a) + b
        )
    )
    hashes = hashes[: len(data) - anchor_bytes + 1]
    # Pack positions into the low bits so the minimum breaks ties leftmost and carries its position.
    position_mask = np.uint32((1 << (_TILE_SIZE + window).bit_length()) - 1)
    packed_keys = (hashes >> 32).astype(np.uint32) & ~position_mask | np.arange(
        len(hashes), dtype="u4"
    )
    positions = (
        _widen_windows(packed_keys, 1, window - anchor_bytes + 1, np.minimum)
        & position_mask
    )
    change_points = np.flatnonzero(changes(positions))
    return change_points, hashes[positions[change_points]].view(np.int64)


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _read_digits(data: np.ndarray) -> np.ndarray:
    """Read a big-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.append(data, np.zeros(_DIGIT_BYTES, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def _leading_bytes(digits: np.ndarray, size: int) -> np.ndarray:
    return digits if size >= _DIGIT_BYTES else digits >> 8 * (_DIGIT_BYTES - size)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 29) * _HASH_MULTIPLIER
