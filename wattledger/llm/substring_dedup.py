"""Word-level exact substring deduplication across documents, using super-k-mer partitioning.

Consecutive windows that share a minimiser are shuffled to that minimiser's bucket as one packed string, so each
word is shuffled about three times instead of once per window containing it. Identical windows land in the same
bucket, where they are sorted by their words. Hashes are used only for bucketing, never to test for a match.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from xxhash import xxh64_intdigest

from wattledger.llm.arrays import (
    is_run_start,
    sizes_to_offsets,
    expand_ranges,
    merge_spans,
    spans_from_arrow,
    spans_to_arrow,
)
from wattledger.llm.fragments import (
    MAX_BUCKET_SIZE,
    FragmentRouter,
    fit_router,
    spans_to_locations,
    docs_to_passages,
    with_spans,
)
from wattledger.llm.frames import (
    SPANS_TYPE,
    total_span_length,
    text_bytes,
    with_derived_columns,
)
from wattledger.llm.minimisers import Minimisers, SuperKmers
from wattledger.llm.texts import Texts, iter_chunks


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Remove every run of `window` words that also occurs in the original text of a document with a lower ID.

    Words are split on ASCII whitespace and compared without normalization. Adds `n_words`, `n_removed`,
    `spans` (merged, end-exclusive ranges of word indices) and `clean_text`.

    Repeats within a document are kept. Rows with the same ID are not deduplicated against each other, so duplicate
    rows get identical results. Rows with a null ID are excluded from matching and left unchanged. Null text has no
    words and stays null. Memory per task is proportional to the longest text and to `max_bucket_size`.
    """
    passages = docs_to_passages(docs)
    minimiser_lengths = sorted({-(-window // 10), -(-window * 7 // 10), window})
    router = fit_router(
        passages,
        _split_into_word_runs,
        Minimisers(window, tuple(minimiser_lengths)),
        max_bucket_size,
    )
    annotated_df, spans_col = with_spans(
        docs,
        router.repeated_places(
            passages, ["doc_id"], partial(_find_duplicate_windows, router)
        ),
    )
    remove_udf = arrow_udf(
        _remove_words, f"n_words long, spans {SPANS_TYPE}, remainder binary"
    )
    return with_derived_columns(
        annotated_df, remove_udf(text_bytes(), spans_col), _result_columns
    ).drop(spans_col)


def assign_window_ids(
    word_ids: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Assign dense, zero-based IDs to the windows at `starts`. Two windows share an ID only if their words match.

    Identical windows always share an ID. Each pass packs as many ranks from the previous pass as fit in 63 bits
    and sorts the packed keys, extending the prefix length until it covers the window.
    """
    ranks, prefix_len = word_ids.astype(np.int64), 1
    while True:
        bits_per_rank = max(int(ranks.max()).bit_length(), 1)
        next_prefix_len = min(63 // bits_per_rank * prefix_len, window)
        keys = np.zeros(len(word_ids) - next_prefix_len + 1, np.int64)
        for offset in (
            *range(0, next_prefix_len - prefix_len, prefix_len),
            next_prefix_len - prefix_len,
        ):
            keys = keys << bits_per_rank | ranks[offset : offset + len(keys)]
        if next_prefix_len == window:
            return np.unique(keys[starts], return_inverse=True)[1]
        ranks = np.unique(keys, return_inverse=True)[1]
        prefix_len = next_prefix_len


def _split_into_word_runs(
    texts: Texts, minimisers: Minimisers
) -> tuple[SuperKmers, Callable[[np.ndarray], pa.Array]]:
    words = texts.words().single_spaced()
    word_ids, vocabulary = words.numbered()
    hashes = np.fromiter(
        map(xxh64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
    )
    runs = minimisers.cut(hashes[word_ids], words.bounds)
    word_starts = words.bounds[runs.owners] + runs.starts
    word_ends = words.bounds[runs.owners] + runs.ends
    keep_mask = ~_repeats_previous_run(runs, word_ids, word_starts, minimisers.window)
    collapsed_runs = SuperKmers(
        runs.owners[keep_mask],
        runs.starts[keep_mask],
        runs.ends[np.roll(keep_mask, -1)],
        runs.keys[keep_mask],
    )
    byte_starts = words.starts[word_starts[keep_mask]]
    byte_ends = words.ends[word_ends[keep_mask] - 1]
    return collapsed_runs, lambda indices: words.texts.slices(
        byte_starts[indices], byte_ends[indices]
    )


def _repeats_previous_run(
    runs: SuperKmers, word_ids: np.ndarray, word_starts: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the super-k-mers that have the same words as their predecessor, as in periodic text.

    Only the first of these consecutive duplicates is shuffled, with its span extended to the end of the last.
    """
    sizes = runs.ends - runs.starts
    is_repeat = ~(
        is_run_start(runs.owners) | is_run_start(runs.keys) | is_run_start(sizes)
    )
    for size in np.unique(sizes[is_repeat]):
        run_idx = np.flatnonzero(is_repeat & (sizes == size))
        period = size - window + 1
        cum_mismatches = sizes_to_offsets(word_ids[period:] != word_ids[:-period])
        is_repeat[run_idx] = (
            cum_mismatches[word_starts[run_idx] - period]
            == cum_mismatches[word_starts[run_idx] - period + size]
        )
    return is_repeat


def _find_duplicate_windows(
    router: FragmentRouter, fragments: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the locations of windows that also occur in a fragment with a lower `doc_id`."""
    window = router.minimisers.window
    encoded = fragments["content"].dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    doc_ids = fragments["doc_id"].to_numpy()
    words = Texts.of(router.packer.unpack(encoded.dictionary)).words()
    window_counts = words.counts - window + 1
    text_idx, starts = expand_ranges(words.bounds[:-1], window_counts)
    window_ids = assign_window_ids(words.numbered()[0], starts, window)
    # Exact duplicates were resolved upstream, so all rows with the same content have the same doc_id.
    doc_id_by_content = np.empty(len(window_counts), np.int64)
    doc_id_by_content[content_ids] = doc_ids
    min_doc_ids = np.full(len(window_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, window_ids, doc_id_by_content[text_idx])
    is_duplicate = doc_id_by_content[text_idx] > min_doc_ids[window_ids]
    offsets = (starts - words.bounds[text_idx])[is_duplicate]
    spans = spans_to_arrow(
        *merge_spans(text_idx[is_duplicate], offsets, offsets + window),
        len(window_counts),
    )
    repeat_counts = (
        fragments["end"].to_numpy() - fragments["start"].to_numpy() - window + 1
    ) // window_counts[content_ids]
    row_idx, repeat_idx = expand_ranges(
        np.zeros(len(repeat_counts), np.int64), repeat_counts
    )
    expanded_idx, starts, ends = spans_from_arrow(spans.take(content_ids[row_idx]))
    shifts = (repeat_idx * window_counts[content_ids[row_idx]])[expanded_idx]
    return spans_to_locations(
        fragments, *merge_spans(row_idx[expanded_idx], starts + shifts, ends + shifts)
    )


def _remove_words(column: pa.Array, places: pa.Array) -> pa.Array:
    results = []
    for row_slice, texts in iter_chunks(column):
        words = texts.words()
        spans = merge_spans(*spans_from_arrow(places[row_slice]))
        fields = {
            "n_words": words.counts,
            "spans": spans_to_arrow(*spans, len(texts)),
            "remainder": words.without(*spans).only(spans[0]),
        }
        results.append(pa.record_batch(fields).to_struct_array())
    return pa.concat_arrays(results)


def _result_columns(found: Column) -> dict[str, Column]:
    return {
        "n_words": found["n_words"],
        "n_removed": total_span_length(found["spans"]),
        "spans": found["spans"],
        "clean_text": coalesce(found["remainder"].cast("string"), "text"),
    }
