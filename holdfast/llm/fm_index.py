"""An FM-index over a sequence of integer symbols. All methods are vectorized over arrays of queries."""

from __future__ import annotations

import numpy as np

from holdfast.llm.batches import lengths_to_offsets

SAMPLE_EVERY = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied in each iteration.
    """
    size = len(symbols)
    rank = lengths_to_offsets(np.bincount(symbols))[symbols]
    order = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank.take(suffixes + prefix_length, mode="clip")
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_indices]
        is_group_start = np.diff(keys[sort_indices], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        prefix_length *= 2
    return order


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, with all left children before all right children.

    Levels run from the least to the most significant bit, so the leaves are in symbol order. A traversal from the
    root therefore yields the symbol's rank plus the number of smaller symbols, which is the FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_bit_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_bit_set))
            symbols = np.concatenate(
                (symbols.compress(~is_bit_set), symbols.compress(is_bit_set))
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. Defaults to the symbol at that position."""
        for bit, level in enumerate(self._levels):
            is_bit_set = level.get(positions) if symbols is None else symbols >> bit & 1
            ones = level.rank(positions)
            positions = np.where(is_bit_set, level.zeros + ones, positions - ones)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of ``symbols`` stored in a wavelet tree, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = SAMPLE_EVERY):
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_every == 0
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase ``symbols[start : start + length]``.

        Uses backward search, starting from each phrase's last symbol. Negative symbols never match.
        """
        rows = np.repeat([[0], [self._size]], len(starts), axis=1)
        active = np.flatnonzero(lengths)
        matched_length = 0
        while len(active):
            matched_length += 1
            query_symbols = symbols[starts[active] + lengths[active] - matched_length]
            rows[:, active] = self._transform.sorted_rank(
                rows[:, active], query_symbols
            ) * (query_symbols >= 0)
            active = active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > matched_length)
            ]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
