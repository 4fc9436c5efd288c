"""An FM-index over the word ids of one shard (Ferragina and Manzini, 2000).

Searches are vectorised across all queries for a shard, with one array operation per step.
"""

from __future__ import annotations

import numpy as np

from roadworthy.llm.arrays import sizes_to_offsets, run_start_mask

SAMPLE_INTERVAL = 8


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (the matrix layout of Claude and Navarro).

    It branches on the least significant bit first, so its leaves are sorted. A traversal therefore
    ends at the count of all smaller symbols plus the symbol's rank, as backward search requires.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for level in range(alphabet_size.bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position.

        If ``symbols`` is omitted, use the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            is_set = (
                bits.get(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ranks = bits.rank(positions)
            positions = np.where(is_set, bits.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """A phrase search index over a sequence of integer symbols from 1 to ``alphabet_size``."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        symbols = np.append(symbols, 0).astype(np.min_scalar_type(alphabet_size))
        suffix_array = build_suffix_array(symbols, alphabet_size)
        is_sampled = suffix_array % SAMPLE_INTERVAL == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1], alphabet_size)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for each phrase ``symbols[end - length:end]``.

        Return the half-open range of suffix array rows that start with each phrase.
        """
        ranges = np.tile([[0], [self._size]], len(ends))
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            low, high = self._preceding.sorted_rank(
                ranges[:, active], symbols[ends[active] - step]
            )
            ranges[:, active] = low, high
            active = active[(low < high) & (lengths[active] > step)]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by stepping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled.get(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
        return positions


def build_suffix_array(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``symbols`` must end in a unique zero sentinel.

    The first round compares as many symbols as fit in a machine word. Each later round doubles
    the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bits_per_symbol = alphabet_size.bit_length()
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        suffix_array[rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(rows * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
