"""The FM-index that a task builds over the word numbers of one shard of documents.

See Ferragina and Manzini, "Opportunistic data structures with applications", 2000.
"""

from __future__ import annotations

import numpy as np

from highstreet.llm.buffers import changes
from highstreet.llm.succinct import BitVector


class WaveletTree:
    """Ranks of symbols, from one bit vector per bit of a symbol.

    The nodes of a level lie side by side with all left children first (the matrix layout), and
    levels branch on the lowest bit first. The leaves then stand in symbol order, so a descent from
    position i ends at the number of smaller symbols plus the symbol's rank before i.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[BitVector, int]] = []
        for bit in range(int(symbols.max()).bit_length()):
            goes_right = (symbols & (1 << bit)) != 0
            vector = BitVector.of(goes_right)
            self._levels.append((vector, len(symbols) - vector.ones))
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Descend from each position to the leaf of its symbol, by default the one stored there."""
        for bit, (vector, zeros) in enumerate(self._levels):
            goes_right = (
                vector.get(positions) if symbols is None else symbols >> bit & 1
            )
            ones = vector.rank(positions)
            positions = np.where(goes_right, zeros + ones, positions - ones)
        return positions


class FMIndex:
    """An index of non-negative symbols, the last of which occurs nowhere else.

    It holds their Burrows-Wheeler transform as a wavelet tree, and the place in the text of the
    suffixes that start at a multiple of `sample_every`.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 16) -> None:
        suffixes = suffix_array(symbols)
        sampled = suffixes % sample_every == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector.of(sampled)
        self._samples = suffixes[sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase of `symbols`: the first sorted suffix that begins so, and their number.

        All phrases are extended backwards together, and each drops out when nothing matches. A
        negative symbol is one that the text lacks.
        """
        bounds = np.tile([[0], [self._size]], len(starts))
        alive = np.arange(len(starts))
        for taken in range(1, int(lengths.max(initial=0)) + 1):
            symbol = symbols[starts[alive] + lengths[alive] - taken]
            bounds[:, alive] = self._preceding.sorted_rank(bounds[:, alive], symbol) * (
                symbol >= 0
            )
            alive = alive[
                (bounds[0, alive] < bounds[1, alive]) & (lengths[alive] > taken)
            ]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where sorted suffixes start: each walks back through the text until it meets a sample."""
        places = np.empty(len(rows), np.int64)
        walking = np.arange(len(rows))
        steps = 0
        while len(rows):
            known = self._sampled.get(rows)
            places[walking[known]] = (
                self._samples[self._sampled.rank(rows[known])] + steps
            )
            walking = walking[~known]
            rows = self._preceding.sorted_rank(rows[~known])
            steps += 1
        return places


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of the sorted suffixes, by prefix doubling over the suffixes still tied."""
    size = len(symbols)
    width = max(int(symbols.max()).bit_length(), 1)
    depth = 63 // width
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys << width | padded[offset : offset + size]
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        by_key = np.argsort(keys)
        suffixes = suffixes[by_key]
        opens = changes(keys[by_key])
        order[rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(rows * opens)
        tied = np.flatnonzero(~(opens & np.roll(opens, -1)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth *= 2
    return order
