"""Benchmark decontamination: detect and remove test set passages from training documents.

Each task splits its documents into shards, builds an FM-index over each shard's words, and looks up all
benchmark n-grams in it. The corpus is never shuffled. The benchmark is measured and broadcast in blocks of
a configured size, and each block costs one pass over the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    array_union,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from wattledger.llm.arrays import (
    expand_ranges,
    to_list_array,
    merge_spans,
    spans_from_arrow,
    spans_to_arrow,
)
from wattledger.llm.fm_index import FmIndex
from wattledger.llm.frames import (
    SPANS_TYPE,
    total_span_length,
    text_bytes,
    with_derived_columns,
)
from wattledger.llm.texts import ALPHANUMERIC_MASK, Texts, Words, iter_chunks
from wattledger.sources.scratch import Saved

# Shard symbols: 0 terminates the shard, 2 follows each document, and words start at 3.
# 1 marks out-of-vocabulary words and never occurs in a shard.
_ABSENT, _BREAK, _FIRST_WORD = 1, 2, 3

Pairs = tuple[np.ndarray, np.ndarray]
"""Distinct, sorted integer pairs, stored as parallel arrays of left and right values."""


@dataclass(frozen=True)
class Phrases:
    """The n-grams of a set of benchmark items, stored as word ranges that use about as much memory as the text.

    Consecutive n-grams are grouped into runs short enough that all n-grams in a run share half their words.
    A single failed search for that shared part prunes the whole run.

    Attributes:
        words: The concatenated words of all items, as indices into `vocabulary`.
        items: The item each run belongs to, as an index into `item_ids`.
        starts: The offset in `words` of each run's first n-gram. Each subsequent n-gram starts one word later.
        counts: The number of n-grams in each run.
        sizes: The n-gram length of each run, in words.
    """

    vocabulary: pa.Array
    words: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "Phrases":
        """Extract every n-gram of `window` words from each item. A shorter item becomes a single n-gram."""
        words = (
            Texts.of(items["text"].combine_chunks()).lower().words(ALPHANUMERIC_MASK)
        )
        word_ids, vocabulary = words.numbered()
        ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        max_run = window // 2 + 1
        item_idx, run_idx = expand_ranges(
            np.zeros(len(ngram_counts), np.int64), -(-ngram_counts // max_run)
        )
        starts = words.bounds[item_idx] + run_idx * max_run
        counts = np.minimum(ngram_counts[item_idx] - run_idx * max_run, max_run)
        columns = np.array(
            [item_idx, starts, counts, np.minimum(words.counts, window)[item_idx]],
            np.int32,
        )
        return cls(vocabulary, word_ids, items["item_id"].combine_chunks(), *columns)

    def found_in(
        self, index: FmIndex, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the run and suffix array range of each n-gram found in a shard, given its index and vocabulary."""
        shard_word_ids = compute.index_in(self.vocabulary, vocabulary).fill_null(
            _ABSENT - _FIRST_WORD
        )
        symbols = (shard_word_ids.to_numpy() + _FIRST_WORD)[self.words]
        lo, hi = index.search(
            symbols, self.starts + self.counts - 1, self.starts + self.sizes
        )
        run_idx, starts = expand_ranges(self.starts, self.counts * (lo < hi))
        lo, hi = index.search(symbols, starts, starts + self.sizes[run_idx])
        is_match = lo < hi
        return run_idx[is_match], lo[is_match], hi[is_match]


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2**22,
    block_bytes: int = 2**25,
) -> DataFrame:
    """Flag and remove the words covered by a match of a benchmark n-gram.

    `benchmark` has columns `item_id` and `text`. An n-gram is `window` consecutive words of an item, or the
    whole item if it is shorter. Words are runs of ASCII letters, digits and non-ASCII characters, and only
    A to Z are lowercased for comparison. Adds these columns:

    - `n_words` and `n_hit`: the document's word count, and the number of words covered by a match.
    - `spans`: the matched words as merged, half-open `(start, end)` ranges of word indices.
    - `item_ids`: the distinct ids of the matching items, as sorted strings.
    - `clean_text`: the text with the spans removed.

    Each row's result depends only on its text, so ids may be null or duplicated. A null text has no words and
    stays null; a text larger than a shard gets its own shard. Items without words match nothing, duplicate
    items count once, and an item with a null id still matches but is omitted from `item_ids`.
    """
    result_df = docs.withColumns(
        {"spans": array().cast(SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    checkpoint = None
    for phrases, is_last in _iter_phrase_blocks(benchmark, window, block_bytes):
        phrases_broadcast = docs.sparkSession.sparkContext.broadcast(vars(phrases))
        result_df = with_derived_columns(
            result_df,
            _build_search_column(phrases_broadcast, shard_bytes),
            _derive_result_columns,
        )
        if not is_last:
            prev_checkpoint = checkpoint
            checkpoint = Saved(result_df.withColumn("clean_text", lit("")))
            result_df = checkpoint.rows
            phrases_broadcast.destroy()
            if prev_checkpoint:
                prev_checkpoint.release()
    return result_df


def _iter_phrase_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[tuple[Phrases, bool]]:
    """Hash-partition the benchmark into blocks of about `block_bytes`, yielding `(phrases, is_last)` for each."""
    distinct_df = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    items = Saved(
        distinct_df,
        bytes=F.sum(length("text") + coalesce(octet_length("item_id"), lit(0))),
    )
    num_blocks = math.ceil((items.figures["bytes"] or 1) / block_bytes)
    for block in range(num_blocks):
        block_df = items.rows.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        )
        yield Phrases.of(block_df.toArrow(), window), block == num_blocks - 1
    items.release()


def _build_search_column(phrases_broadcast: Broadcast, shard_bytes: int) -> Column:
    @arrow_udf(
        f"n_words long, spans {SPANS_TYPE}, item_ids array<string>, remainder binary"
    )
    def search(text_array: pa.Array, spans: pa.Array) -> pa.Array:
        phrases = Phrases(**phrases_broadcast.value)
        shards = iter_chunks(text_array, shard_bytes)
        return pa.concat_arrays(
            [_search_shard(texts, phrases, spans[rows]) for rows, texts in shards]
        )

    return search(text_bytes(), "spans")


def _derive_result_columns(found: Column) -> dict[str, Column]:
    return {
        "spans": found["spans"],
        "item_ids": array_sort(
            array_compact(array_union("item_ids", found["item_ids"]))
        ),
        "n_words": found["n_words"],
        "n_hit": total_span_length(found["spans"]),
        "clean_text": coalesce(found["remainder"].cast("string"), "text"),
    }


def _search_shard(
    texts: Texts, phrases: Phrases, previous_spans: pa.Array
) -> pa.StructArray:
    """Return the match results for each text. `remainder` is set only for texts that had words removed."""
    words = texts.lower().words(ALPHANUMERIC_MASK)
    occurrences, item_ids = _find_occurrences(words, phrases)
    spans = merge_spans(
        *map(np.concatenate, zip(occurrences, spans_from_arrow(previous_spans)))
    )
    fields = {
        "n_words": words.counts,
        "spans": spans_to_arrow(*spans, len(texts)),
        "item_ids": item_ids,
        "remainder": replace(words, texts=texts).without(*spans).only(spans[0]),
    }
    return pa.record_batch(fields).to_struct_array()


def _find_occurrences(
    words: Words, phrases: Phrases
) -> tuple[tuple[np.ndarray, ...], pa.ListArray]:
    """Return the text index and word range of each match, and the matching item ids for each text."""
    word_ids, vocabulary = words.numbered()
    index = FmIndex(
        np.append(
            np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _BREAK), np.int32(0)
        )
    )
    run_idx, lo, hi = phrases.found_in(index, vocabulary)
    sizes = phrases.sizes[run_idx]
    # N-grams with the same length and suffix array range are identical, so locate each only once across all items.
    _, unique_idx, inverse_idx = np.unique(
        lo << 32 | sizes, return_index=True, return_inverse=True
    )
    phrase_idx, ranks = expand_ranges(lo[unique_idx], (hi - lo)[unique_idx])
    positions = index.locate(ranks)
    text_starts = words.bounds + np.arange(len(words.bounds))
    text_idx = np.searchsorted(text_starts, positions, "right") - 1
    starts = positions - text_starts[text_idx]
    matched_texts, matched_items = _join_texts_to_items(
        _distinct_pairs(text_idx, phrase_idx),
        _distinct_pairs(inverse_idx, phrases.items[run_idx]),
    )
    item_ids = to_list_array(
        matched_texts, phrases.item_ids.take(matched_items), len(words.texts)
    )
    return (text_idx, starts, starts + sizes[unique_idx[phrase_idx]]), item_ids


def _join_texts_to_items(phrases_by_text: Pairs, items_by_phrase: Pairs) -> Pairs:
    (text_idx, left_keys), (right_keys, item_idx) = phrases_by_text, items_by_phrase
    lo, hi = (
        np.searchsorted(right_keys, left_keys, side) for side in ("left", "right")
    )
    left_rows, right_rows = expand_ranges(lo, hi - lo)
    return _distinct_pairs(text_idx[left_rows], item_idx[right_rows])


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> Pairs:
    pairs = np.unique(left << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF
