"""Vectorized NumPy indexing helpers for processing batches of rows on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range IDs and indices, with one entry per index in each range."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def batch_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes total at most `max_size`. An oversized item gets its own batch."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous one. The first element is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_lengths(values: np.ndarray) -> np.ndarray:
    """Return the length of each run of equal values."""
    return np.diff(np.flatnonzero(is_run_start(values)), append=len(values))


def has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal the previous or next one."""
    run_start_mask = is_run_start(values)
    return ~(run_start_mask & np.roll(run_start_mask, -1))


def merge_spans(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row, and return them sorted by row ID and start."""
    high_bits = row_ids.astype(np.int64) << 32
    starts = np.sort(high_bits + starts)
    ends = np.sort(high_bits + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def to_list_array(row_ids: np.ndarray, values: pa.Array, num_rows: int) -> pa.ListArray:
    """Group values into an Arrow array with one list per row. The values must be sorted by row ID."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32), values
    )


def spans_to_arrow(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Convert spans to an Arrow array with one list of `(start, end)` per row. The spans must be sorted by row ID."""
    fields = [starts.astype(np.int32), ends.astype(np.int32)]
    return to_list_array(
        row_ids, pa.StructArray.from_arrays(fields, ["start", "end"]), num_rows
    )


def spans_from_arrow(
    span_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten Arrow lists of spans into arrays of row IDs, starts and ends. Null lists are treated as empty."""
    spans = span_lists.flatten()
    row_ids = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_ids, spans.field("start").to_numpy(), spans.field("end").to_numpy()
