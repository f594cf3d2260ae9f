"""Split byte or word sequences into super-k-mers: runs of consecutive windows that share a minimiser.

A window's minimiser is the lowest hash among its substrings of a fixed length. It depends only on the window's
content, so identical windows get the same key regardless of position. See Roberts et al., "Reducing Storage
Requirements for Biological Sequence Comparison" (Bioinformatics 2004).
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

HOT_KEY_SLOTS = 2**24

_WINDOW_BATCH_SIZE = 2**15
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIXER = np.uint64(0xBF58476D1CE4E5B9)


class SuperKmers(NamedTuple):
    """Parallel arrays of each super-k-mer's sequence index, start and end offsets in that sequence, and key."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


class RollingHash:
    """Hashes all fixed-length substrings of an array of up to `size` tokens using a single prefix sum."""

    def __init__(self, size: int):
        self._powers = np.full(size, _HASH_BASE, np.uint64).cumprod()
        self._inverses = np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod()

    def of(self, tokens: np.ndarray, length: int) -> np.ndarray:
        """Return the hash of every substring of `length` tokens, indexed by start position."""
        prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * self._powers[: len(tokens)], out=prefix_sums[1:])
        hashes = prefix_sums[length:] - prefix_sums[:-length]
        hashes *= self._inverses[: len(hashes)]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _HASH_MIXER
        return hashes.view(np.int64)


@dataclass(frozen=True)
class Minimisers:
    """A minimiser scheme that assigns a key to each window of `window` tokens.

    The default key is the minimiser for the first of `lengths`. A short phrase that occurs in many different
    windows would create a hot key, so those windows fall back to the minimiser for the next length. If
    the last length equals the window size, only identical windows can still share a key.

    Attributes:
        crowded: The sorted hash slots of the hot keys, one array for each of the first few lengths.
    """

    window: int
    lengths: tuple[int, ...]
    crowded: tuple[np.ndarray, ...] = ()

    def avoiding(self, slots: np.ndarray) -> "Minimisers":
        """Return a copy in which keys of the longest active length fall back to the next length if in `slots`."""
        return replace(self, crowded=(*self.crowded, np.sort(slots).astype(np.int32)))

    def cut(self, tokens: np.ndarray, bounds: np.ndarray) -> SuperKmers:
        """Split concatenated sequences into super-k-mers. Every window within a sequence belongs to exactly one."""
        num_windows = len(tokens) - self.window + 1
        if num_windows <= 0:
            return SuperKmers(*np.empty((4, 0), np.int64))
        window_stops = np.maximum(bounds[1:] - self.window + 1, bounds[:-1])
        is_boundary = np.zeros(len(tokens) + 1, bool)
        is_boundary[bounds] = is_boundary[window_stops] = True
        hasher = RollingHash(min(num_windows, _WINDOW_BATCH_SIZE) + self.window)
        keys = []
        for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
            batch_end = min(batch_start + _WINDOW_BATCH_SIZE, num_windows)
            batch_keys, changes = self._keys(
                hasher, tokens[batch_start : batch_end + self.window], 0
            )
            is_boundary[batch_start + 1 : batch_start + len(batch_keys)] |= changes
            keys.append(batch_keys[np.flatnonzero(is_boundary[batch_start:batch_end])])
        starts = np.flatnonzero(is_boundary[:num_windows])
        ends = np.append(starts[1:], num_windows) + self.window - 1
        seq_indices = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = starts < window_stops[seq_indices]
        runs = (
            seq_indices,
            starts - bounds[seq_indices],
            ends - bounds[seq_indices],
            np.concatenate(keys),
        )
        return SuperKmers(*(values[in_bounds] for values in runs))

    def _keys(
        self, hasher: RollingHash, tokens: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's key and whether the minimiser changes in the next window, even to an equal substring."""
        hashes = hasher.of(tokens, self.lengths[level])
        keys = _sliding_minimum(hashes, self.window - self.lengths[level] + 1)
        changes = (keys[1:] != keys[:-1]) | (hashes[: len(keys) - 1] == keys[:-1])
        if level == len(self.crowded):
            return keys, changes
        run_starts = np.flatnonzero(np.append(True, changes))
        slots = (keys[run_starts] % HOT_KEY_SLOTS).astype(np.int32)
        hot_slots = self.crowded[level]
        is_hot = hot_slots.take(np.searchsorted(hot_slots, slots), mode="clip") == slots
        if not is_hot.any():
            return keys, changes
        use_fallback = np.repeat(is_hot, np.diff(run_starts, append=len(keys)))
        fallback_keys, fallback_changes = self._keys(hasher, tokens, level + 1)
        return np.where(use_fallback, fallback_keys, keys), changes | (
            use_fallback[1:] & fallback_changes
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
