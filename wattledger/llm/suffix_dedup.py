"""Byte-level exact substring deduplication across a corpus, using enhanced suffix arrays.

A global suffix array would not fit on one machine, and is not needed. Suffixes with a common prefix of `min_bytes`
share a minimiser, so every LCP interval of that depth falls in one minimiser bucket, which builds its own array.

1. Shuffle only the fragment keys. A fragment whose key is unique cannot contain a repeat.
2. Shuffle the remaining candidate fragments, usually a small fraction of the text, to their buckets.
3. Traverse each bucket's LCP interval tree to find the maximal repeats and all their occurrences.

Fragments end where the minimiser changes, so a long repeat is reported as a series of overlapping groups.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    length,
    size,
    struct,
    when,
)

from wattledger.llm.arrays import (
    is_run_start,
    has_equal_neighbour,
    merge_spans,
    spans_from_arrow,
    spans_to_arrow,
)
from wattledger.llm.fragments import (
    MAX_BUCKET_SIZE,
    FragmentRouter,
    cluster_by_key,
    fit_router,
    sort_for_determinism,
    spans_to_locations,
    text_key_columns,
    iter_complete_buckets,
    docs_to_passages,
    with_spans,
)
from wattledger.llm.frames import (
    SPANS_TYPE,
    total_span_length,
    text_bytes,
    with_derived_columns,
)
from wattledger.llm.maximal_repeats import find_maximal_repeats
from wattledger.llm.minimisers import Minimisers, SuperKmers
from wattledger.llm.texts import Texts, iter_chunks
from wattledger.operators.joins import lookup_join
from wattledger.sources.scratch import Saved

MIN_BYTES = 100

_KEY_SCHEMA = "key long, doc_id long, start int, size int, is_certain boolean"
_KEY_CHUNK_BYTES = 2**23


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Remove all but the first occurrence of every substring of at least `min_bytes` in the original texts.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Occurrences are ordered by ID,
    then start offset, so repeats within a text are also removed, including overlapping ones. Adds `n_bytes`,
    `n_removed`, `spans` (merged, end-exclusive byte ranges) and `kept_bytes`, which is binary because a span may
    split a multibyte character.

    Occurrences with the same ID and offset are not deduplicated against each other, so duplicate rows get identical
    results. Rows with a null ID are excluded from matching and left unchanged. Null text is treated as empty.
    Memory per task is proportional to the longest text and to `max_bucket_size`.
    """
    router = _build_router(docs, min_bytes, max_bucket_size)
    locations = router.repeated_places(
        _find_candidate_passages(docs, router),
        ["doc_id", "start"],
        partial(_find_duplicate_occurrences, router),
    )
    annotated_df, spans_col = with_spans(docs, locations)
    remove_udf = arrow_udf(_remove_bytes, f"spans {SPANS_TYPE}, remainder binary")
    return with_derived_columns(
        annotated_df,
        remove_udf(when(size(spans_col) > 0, text_bytes()), spans_col),
        _result_columns,
    ).drop(spans_col)


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat, with `repeat` (its bytes), `doc_id`, `start` and `end`.

    Each group lists every occurrence of its bytes in the corpus, and every repeated substring of length `min_bytes`
    is contained in a group. Rows with a null ID are ignored, and duplicate rows are counted once.
    """
    router = _build_router(docs, min_bytes, max_bucket_size)
    fragments = Saved(router.fragments(_find_candidate_passages(docs, router))).rows
    location = struct("doc_id", "text_hash", "start", "end")
    # Keep each fragment's first and last occurrence, so that a fully duplicated one is still a repeat in its bucket.
    first_and_last = array_distinct(array(F.min(location), F.max(location)))
    representatives = fragments.groupBy("key", "content").agg(
        first_and_last.alias("at")
    )
    repeats = cluster_by_key(
        representatives.select(inline("at"), "key", "content")
    ).mapInArrow(
        partial(_find_repeats_by_content, router),
        "content binary, offset long, repeat binary",
    )
    occurrences = lookup_join(fragments, repeats.distinct(), ["content"], "inner")
    start = col("start") + col("offset")
    return occurrences.select(
        "repeat",
        "doc_id",
        start.alias("start"),
        (start + length("repeat")).alias("end"),
    ).distinct()


def _build_router(
    docs: DataFrame, min_bytes: int, max_bucket_size: int
) -> FragmentRouter:
    minimiser_lengths = sorted({-(-min_bytes // 3), -(-min_bytes * 5 // 6), min_bytes})
    return fit_router(
        docs_to_passages(docs),
        cut_bytes,
        Minimisers(min_bytes, tuple(minimiser_lengths)),
        max_bucket_size,
    )


def cut_bytes(
    texts: Texts, minimisers: Minimisers
) -> tuple[SuperKmers, Callable[[np.ndarray], pa.Array]]:
    runs = minimisers.cut(texts.data, texts.bounds)
    starts = texts.bounds[runs.owners] + runs.starts
    ends = texts.bounds[runs.owners] + runs.ends
    return runs, lambda indices: texts.slices(starts[indices], ends[indices])


def _find_candidate_passages(docs: DataFrame, router: FragmentRouter) -> DataFrame:
    """Return the passages made up of fragments whose key occurs more than once in the corpus."""
    keys_df = sort_for_determinism(docs_to_passages(docs)).mapInArrow(
        partial(_compute_fragment_keys, router.minimisers), _KEY_SCHEMA
    )
    is_shared = count("*").over(Window.partitionBy("key")) > 1
    candidates_df = keys_df.withColumn("is_shared", is_shared).filter(
        "size > 0 AND (is_certain OR is_shared)"
    )
    window_range = struct("start", (col("start") + col("size")).alias("end"))
    windows_by_doc = candidates_df.groupBy("doc_id").agg(
        collect_set(window_range).alias("windows")
    )
    # Use an outer join, matching the join that applies the result, so that Spark shuffles the text once for both.
    joined_df = docs.select("doc_id", "text").join(
        windows_by_doc.hint("shuffle_hash"), "doc_id", "left"
    )
    texts_df = joined_df.select(
        *text_key_columns(),
        when(isnotnull("windows"), text_bytes()).alias("text"),
        "windows",
    )
    schema = "doc_id long, text_hash int, start int, text binary"
    return texts_df.mapInArrow(
        partial(_extract_passages, router.minimisers.window), schema
    )


def _compute_fragment_keys(
    minimisers: Minimisers, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each fragment's key and window range, pre-aggregated so that a chunk emits each key only once.

    A key that is duplicated within the chunk is emitted with a single empty range. Its fragments are already
    known to be candidates, so their ranges are merged and emitted under synthetic keys with `is_certain` set.
    """
    for batch in batches:
        for row_slice, texts in iter_chunks(batch["text"], _KEY_CHUNK_BYTES):
            doc_ids = batch["doc_id"][row_slice].to_numpy()
            text_idx, starts, ends, keys = minimisers.cut(texts.data, texts.bounds)
            stops = ends - minimisers.window + 1
            order = np.argsort(keys)
            is_duplicate = np.empty(len(keys), bool)
            is_duplicate[order] = has_equal_neighbour(keys[order])
            yield _build_key_batch(
                keys[~is_duplicate],
                doc_ids[text_idx[~is_duplicate]],
                starts[~is_duplicate],
                stops[~is_duplicate],
                False,
            )
            duplicate_keys = np.unique(keys[is_duplicate])
            yield _build_key_batch(
                duplicate_keys, *np.zeros((3, len(duplicate_keys)), np.int64), False
            )
            text_idx, starts, stops = merge_spans(
                text_idx[is_duplicate], starts[is_duplicate], stops[is_duplicate]
            )
            yield _build_key_batch(
                (doc_ids[text_idx] << 20) + starts,
                doc_ids[text_idx],
                starts,
                stops,
                True,
            )


def _build_key_batch(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    is_certain: bool,
) -> pa.RecordBatch:
    range_cols = {
        "start": starts.astype(np.int32),
        "size": (stops - starts).astype(np.int32),
    }
    return pa.record_batch(
        {
            "key": keys,
            "doc_id": doc_ids,
            **range_cols,
            "is_certain": np.full(len(keys), is_certain),
        }
    )


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes covered by each merged range of candidate windows.

    Ranges are clamped to the end of the text, because they may come from another text with the same ID.
    """
    for batch in batches:
        texts = Texts.of(batch["text"])
        text_idx, starts, stops = merge_spans(*spans_from_arrow(batch["windows"]))
        byte_ranges = np.minimum(
            texts.bounds[text_idx] + [starts, stops + window - 1],
            texts.bounds[text_idx + 1],
        )
        key_cols = {
            name: batch[name].take(text_idx) for name in ("doc_id", "text_hash")
        }
        passages = texts.slices(*byte_ranges).cast(pa.binary())
        yield pa.record_batch(
            key_cols | {"start": starts.astype(np.int32), "text": passages}
        )


def _find_duplicate_occurrences(
    router: FragmentRouter, fragments: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the locations of all but the first occurrence of each maximal repeat."""
    doc_ids = fragments["doc_id"].to_numpy()
    offsets = fragments["start"].to_numpy()
    spans = np.empty((3, 0), np.int64)
    for group_ids, text_idx, starts, ends in find_maximal_repeats(
        _unpack_contents(router, fragments), router.minimisers.window
    ):
        locations = np.stack((offsets[text_idx] + starts, doc_ids[text_idx]))
        first_idx = np.lexsort((*locations, group_ids))[is_run_start(group_ids)][
            group_ids
        ]
        is_duplicate = (locations != locations[:, first_idx]).any(axis=0)
        spans = merge_spans(
            *np.hstack((spans, np.stack((text_idx, starts, ends))[:, is_duplicate]))
        )
    return spans_to_locations(fragments, *spans)


def _find_repeats_by_content(
    router: FragmentRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fragments in (
        batch for buckets, _ in iter_complete_buckets(batches, ()) for batch in buckets
    ):
        texts = _unpack_contents(router, fragments)
        for _, text_idx, starts, ends in find_maximal_repeats(
            texts, router.minimisers.window
        ):
            repeats = texts.slices(
                texts.bounds[text_idx] + starts, texts.bounds[text_idx] + ends
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "content": fragments["content"].take(text_idx),
                    "offset": starts,
                    "repeat": repeats,
                }
            )


def _unpack_contents(router: FragmentRouter, fragments: pa.RecordBatch) -> Texts:
    return Texts.of(router.packer.unpack(fragments["content"]))


def _remove_bytes(column: pa.Array, places: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    spans = merge_spans(*spans_from_arrow(places))
    fields = {
        "spans": spans_to_arrow(*spans, len(texts)),
        "remainder": texts.without(*spans).only(spans[0]),
    }
    return pa.record_batch(fields).to_struct_array()


def _result_columns(found: Column) -> dict[str, Column]:
    return {
        "n_bytes": length(text_bytes()).cast("long"),
        "n_removed": total_span_length(found["spans"]),
        "spans": found["spans"],
        "kept_bytes": coalesce(found["remainder"], text_bytes()),
    }
