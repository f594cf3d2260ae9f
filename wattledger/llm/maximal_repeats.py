"""Find maximal repeats in a set of byte strings using the LCP interval tree of an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (Journal of Discrete
Algorithms 2004). The longest common prefix (LCP) of an interval of sorted suffixes cannot be extended to the
right. It is a maximal repeat if it is also left-diverse: the suffixes are not all preceded by the same byte.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wattledger.llm.arrays import (
    batch_by_size,
    sizes_to_offsets,
    expand_ranges,
    has_equal_neighbour,
    run_lengths,
)
from wattledger.llm.minimisers import RollingHash
from wattledger.llm.texts import Texts

_DIVERSE = -1
_SUFFIX_BATCH_SIZE = 2**15


class EnhancedSuffixArray(NamedTuple):
    """Sorted suffixes, each identified by its string index (`owners`) and its offset in that string.

    Attributes:
        common: The LCP array: the length of the prefix each suffix shares with the previous one.
        preceding: The byte before each suffix, or `_DIVERSE` at the start of a string.
    """

    owners: np.ndarray
    offsets: np.ndarray
    common: np.ndarray
    preceding: np.ndarray


class Occurrences(NamedTuple):
    """All occurrences of a batch of maximal repeats, sorted by `groups`, the zero-based index of the repeat."""

    groups: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_maximal_repeats(strings: Texts, min_length: int) -> Iterator[Occurrences]:
    """Yield the maximal repeats of at least `min_length` bytes in bounded batches. Intended for short strings."""
    for string_idx, positions in _candidate_suffixes(strings, min_length):
        esa = build_enhanced_suffix_array(strings, string_idx, positions)
        lengths, lo, hi = find_left_diverse_intervals(esa, min_length)
        groups, ranks = expand_ranges(lo, hi - lo)
        yield Occurrences(
            groups,
            esa.owners[ranks],
            esa.offsets[ranks],
            esa.offsets[ranks] + lengths[groups],
        )


def build_enhanced_suffix_array(
    strings: Texts, string_idx: np.ndarray, positions: np.ndarray
) -> EnhancedSuffixArray:
    """Sort the suffixes starting at `positions` in `strings.data`. Each suffix stops at the end of its own string."""
    lengths = strings.bounds[string_idx + 1] - positions
    width = int(lengths.max()) + 1
    suffixes = sliding_window_view(
        np.append(strings.data, np.zeros(width, np.uint8)), width
    )[positions]
    suffixes *= np.arange(width) < lengths[:, None]
    order = np.lexsort((lengths, suffixes.view(f"S{width}").ravel()))
    string_idx = string_idx[order]
    positions = positions[order]
    lengths = lengths[order]
    suffixes = suffixes[order]
    is_mismatch = suffixes[1:] != suffixes[:-1]
    is_mismatch[:, -1] = True
    lcp = np.append(
        0, np.minimum(is_mismatch.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    )
    offsets = positions - strings.bounds[string_idx]
    preceding = np.where(
        offsets > 0, strings.data[positions - 1].astype(np.int16), _DIVERSE
    )
    return EnhancedSuffixArray(string_idx, offsets, lcp, preceding)


def find_left_diverse_intervals(
    esa: EnhancedSuffixArray, min_length: int
) -> np.ndarray:
    """Traverse the LCP interval tree bottom-up and return the lengths and half-open rank ranges of maximal repeats.

    The stack holds the open intervals, each with the byte that precedes all its suffixes so far, or `_DIVERSE`.
    """
    lcp_with_next = np.append(esa.common[1:] * (esa.common[1:] >= min_length), 0)
    intervals, stack = [], []
    length, start, left_byte = 0, 0, _DIVERSE
    for rank, (lcp, child_left_byte) in enumerate(
        zip(lcp_with_next.tolist(), esa.preceding.tolist())
    ):
        child_start = rank
        while lcp < length:
            if left_byte != child_left_byte:
                left_byte = _DIVERSE
            if left_byte == _DIVERSE:
                intervals.append((length, start, rank + 1))
            child_start, child_left_byte = start, left_byte
            length, start, left_byte = stack.pop()
        if lcp > length:
            stack.append((length, start, left_byte))
            length = lcp
            start = child_start
            left_byte = child_left_byte
        elif left_byte != child_left_byte:
            left_byte = _DIVERSE
    return np.array(intervals, np.int64).reshape(-1, 3).T


def _candidate_suffixes(
    strings: Texts, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of suffixes whose first `min_length` bytes have the same hash as another suffix's.

    Suffixes with equal hashes stay together, so no repeat of at least `min_length` bytes is split across batches.
    """
    string_idx, positions = expand_ranges(
        strings.bounds[:-1], np.maximum(np.diff(strings.bounds) - min_length + 1, 0)
    )
    hashes = RollingHash(len(strings.data)).of(strings.data, min_length)[positions]
    order = np.argsort(hashes)
    order = order[has_equal_neighbour(hashes[order])]
    sizes = run_lengths(hashes[order])
    bounds = sizes_to_offsets(sizes)
    for block in batch_by_size(sizes, _SUFFIX_BATCH_SIZE):
        batch_idx = order[bounds[block.start] : bounds[block.stop]]
        yield string_idx[batch_idx], positions[batch_idx]
