"""Text batches stored as one contiguous byte array, for vectorized word splitting and span removal."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute

from wattledger.llm.arrays import batch_by_size, sizes_to_offsets

# Lookup tables marking which byte values can be part of a word. Non-ASCII bytes always can.
NON_WHITESPACE_MASK = bytes(not bytes([code]).isspace() for code in range(256))
ALPHANUMERIC_MASK = bytes(code >= 128 or bytes([code]).isalnum() for code in range(256))

CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class Texts:
    """A batch of concatenated texts, where text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a batch from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary column."""
        return _build_binary_array(self.data, self.bounds).cast(pa.binary())

    def only(self, indices: np.ndarray) -> pa.Array:
        """Return a binary column with the texts at `indices` and nulls in all other positions."""
        return compute.if_else(
            np.isin(np.arange(len(self)), indices), self.to_arrow(), None
        )

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return copies of the given byte ranges of `data`. The ranges may overlap."""
        # The requested ranges are at the odd indices of the array; the values in between are never read.
        offsets = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [len(self.data)])
        )
        return _build_binary_array(self.data, offsets).take(
            np.arange(1, len(offsets) - 1, 2)
        )

    def words(self, word_byte_mask: bytes = NON_WHITESPACE_MASK) -> "Words":
        """Split each text into words, defined as maximal runs of the bytes allowed by `word_byte_mask`."""
        in_word = np.frombuffer(
            b"\0" + self.data.tobytes().translate(word_byte_mask) + b"\0", bool
        )
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))

    def without(
        self, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Texts":
        """Return the texts with the given byte spans removed. Spans must be sorted and non-overlapping."""
        byte_ranges = np.column_stack((starts, ends)) + self.bounds[text_idx, None]
        segment_lengths = np.diff(byte_ranges.ravel(), prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        removed_counts = np.bincount(text_idx, ends - starts, len(self)).astype(
            np.int64
        )
        return Texts(
            self.data[keep_mask], self.bounds - sizes_to_offsets(removed_counts)
        )


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts.

    Word `j` is `texts.data[starts[j]:ends[j]]`, and text `i` contains words `bounds[i]:bounds[i + 1]`.
    """

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their IDs and the vocabulary."""
        encoded = self.texts.slices(self.starts, self.ends).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def single_spaced(self) -> "Words":
        """Normalize separators so that each word is followed by exactly one space."""
        padded = Texts(np.append(self.texts.data, np.uint8(0)), self.texts.bounds)
        spaced = Texts.of(padded.slices(self.starts, self.ends + 1))
        data = spaced.data.copy()
        ends = spaced.bounds[1:] - 1
        data[ends] = ord(" ")
        return Words(
            Texts(data, spaced.bounds[self.bounds]),
            spaced.bounds[:-1],
            ends,
            self.bounds,
        )

    def without(
        self, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Texts:
        """Return the texts with the given merged word spans removed, preserving the separators around each span."""
        first_word = self.bounds[text_idx]
        first_byte = self.texts.bounds[text_idx]
        return self.texts.without(
            text_idx,
            self.starts[first_word + starts] - first_byte,
            self.ends[first_word + ends - 1] - first_byte,
        )


def iter_chunks(
    column: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield `(row_slice, texts)` chunks of at most `max_bytes` to bound task memory. Texts are never split."""
    for row_slice in batch_by_size(
        compute.binary_length(column).fill_null(0).to_numpy(), max_bytes
    ):
        yield row_slice, Texts.of(column[row_slice])


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
