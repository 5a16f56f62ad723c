"""Rank/select bit vectors and Elias-Fano sequences with vectorized lookups."""

from __future__ import annotations

import struct
from typing import BinaryIO, Self

import numpy as np

from highstreet.llm.buffers import lengths_to_offsets, find_segment_indices

_ONE = np.uint64(1)
# Header fields: value count, low bits per value, and number of 64-bit words in the high parts.
_SEQUENCE_HEADER = struct.Struct("<IBI")


class BitVector:
    """A vector of fewer than 2**32 bits, packed into 64-bit `words` with prefix popcounts."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self._ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(
            np.uint32
        )
        self.ones = int(self._ones_before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        """Build a bit vector from a boolean array."""
        return cls(_pack_bits(bits))

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (self.words[positions >> 6] & _bit_mask(positions & 63)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        word_ranks = np.bitwise_count(
            self.words[word_indices] & (_bit_mask(positions & 63) - _ONE)
        )
        return self._ones_before[word_indices].astype(np.int64) + word_ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each zero-based rank."""
        positions = (
            find_segment_indices(self._ones_before, ranks.astype(np.uint32)) << 6
        )
        for step in (32, 16, 8, 4, 2, 1):
            positions += step * (self.rank(positions + step) <= ranks)
        return positions


class EliasFano:
    """A compressed sequence of n sorted values up to u, using about ``2 + log2(u / n)`` bits each.

    The low bits are packed contiguously. The high part of the i-th value is the number of zeros
    before the i-th set bit of a bit vector, so a single `select` recovers it.
    """

    def __init__(self, low_bits: int, lows: np.ndarray, highs: BitVector) -> None:
        self._low_bits = low_bits
        self._lows = lows
        self._highs = highs

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode a non-decreasing sequence of non-negative values."""
        values, count = values.astype(np.uint64), len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        lows = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(count, 8),
            axis=1,
            bitorder="little",
        )[:, :low_bits]
        highs = np.zeros((max_value >> low_bits) + count, bool)
        highs[(values >> low_bits).astype(np.int64) + np.arange(count)] = True
        return cls(low_bits, _pack_bits(lows.ravel()), BitVector.of(highs))

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        """Deserialize a sequence in the format produced by `to_bytes`."""
        count, low_bits, high_words = _SEQUENCE_HEADER.unpack(
            stream.read(_SEQUENCE_HEADER.size)
        )
        lows = np.frombuffer(stream.read(8 * _word_count(count * low_bits)), "<u8")
        return cls(
            low_bits, lows, BitVector(np.frombuffer(stream.read(8 * high_words), "<u8"))
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, low parts and high parts in little-endian byte order."""
        header = _SEQUENCE_HEADER.pack(
            len(self), self._low_bits, len(self._highs.words)
        )
        return header + self._lows.tobytes() + self._highs.words.tobytes()

    def __len__(self) -> int:
        return self._highs.ones

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high = (self._highs.select(indices) - indices).astype(np.uint64)
        word_indices, shift = np.divmod(indices * self._low_bits, 64)
        shift = shift.astype(np.uint64)
        next_words = self._lows.take(word_indices + 1, mode="clip")
        low = self._lows[word_indices] >> shift | next_words << (63 - shift) << _ONE
        return high << self._low_bits | low & ((1 << self._low_bits) - 1)


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return _ONE << positions.astype(np.uint64)


def _word_count(num_bits: int) -> int:
    """Return the number of words needed, allowing a rank query one position past the last bit."""
    return num_bits // 64 + 1


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 8 * _word_count(len(bits)) - len(packed))).view("<u8")
