"""A priority queue of positions with small integer priorities."""

from itertools import pairwise

import numpy as np

_WORD_BITS = 64


class RankQueue:
    """A bucket queue with one bucket per rank, indexed by hierarchical 64-bit occupancy bitmaps.

    A set bit marks a non-empty bucket at the lowest level, and a nonzero child word at any other
    level. Finding the lowest rank takes one find-first-set per level: three for up to 262,144
    ranks, regardless of how many positions are queued.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        n_bits = n_ranks
        while not self._levels or n_bits > 1:
            n_bits = -(-n_bits // _WORD_BITS)
            self._levels.append([0] * n_bits)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all of its positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit
