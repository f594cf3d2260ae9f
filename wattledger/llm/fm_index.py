"""An FM-index over the word ids of one shard. All operations are vectorised over many patterns.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (FOCS 2000), and for the
layout of the wavelet tree Claude, Navarro and Ordóñez, "The Wavelet Matrix" (Information Systems 2015).
"""

import numpy as np

from wattledger.llm.arrays import is_run_start, sizes_to_offsets, has_equal_neighbour


class BitVector:
    """A bit vector packed into 64-bit words, with a cumulative popcount per word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = popcounts.cumsum() - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self._words.view(np.int64)[positions >> 6] >> (positions & 63) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = ~(-1 << (positions & 63))
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask.view(np.uint64)
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, with all left children before all right children."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            goes_right = symbols & (1 << bit) != 0
            self._levels.append((bit, BitVector(goes_right)))
            symbols = np.concatenate(
                (symbols.compress(~goes_right), symbols.compress(goes_right))
            )
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank, the number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in self._levels:
            goes_right = level.at(positions)
            symbols |= goes_right << bit
            positions = _child_positions(level, positions, goes_right)
        return symbols, positions - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in self._levels:
            positions = _child_positions(level, positions, symbols >> bit & 1)
        return positions


class FmIndex:
    """An index for pattern search in a symbol sequence that ends with a unique 0 sentinel.

    Stores the Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array holding only the
    positions that are multiples of `sample_interval`.
    """

    def __init__(self, symbols: np.ndarray, sample_interval: int = 16):
        suffixes = suffix_array(symbols)
        counts = np.bincount(symbols)
        self._smaller = sizes_to_offsets(counts)
        self._preceding = WaveletTree(symbols[suffixes - 1], len(counts))
        is_sampled = suffixes % sample_interval == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, patterns: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the suffix array range of each `patterns[start:end]` by backward search. Patterns must be non-empty."""
        active, positions = np.arange(len(ends)), ends - 1
        lo = self._smaller[patterns[positions]]
        hi = self._smaller[patterns[positions] + 1]
        while (
            can_extend := (lo[active] < hi[active]) & (positions > starts[active])
        ).any():
            active = active[can_extend]
            positions = positions[can_extend] - 1
            symbols = patterns[positions]
            for bounds in (lo, hi):
                bounds[active] = self._smaller[symbols] + self._preceding.rank(
                    symbols, bounds[active]
                )
        return lo, hi

    def locate(self, ranks: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix rank, following the LF mapping back to a sampled position."""
        positions = np.empty(len(ranks), np.int64)
        pending = np.arange(len(ranks))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.at(ranks) == 1
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(ranks[is_sampled])] + steps
            )
            symbols, symbol_ranks = self._preceding.read(ranks[~is_sampled])
            ranks = self._smaller[symbols] + symbol_ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:]
    result = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        result[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(slots * is_run_start(keys))
        is_tied = has_equal_neighbour(keys)
        slots = slots.compress(is_tied)
        suffixes = suffixes.compress(is_tied)
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return result


def _child_positions(
    level: BitVector, positions: np.ndarray, goes_right: np.ndarray
) -> np.ndarray:
    ones = level.rank(positions)
    return np.where(goes_right, level.zeros + ones, positions - ones)
