"""Test the FM-index and benchmark decontamination against brute-force reference implementations."""

import pickle
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_edge_case_docs,
    make_docs_df,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
)
from wattledger.llm.decontamination import Phrases, decontaminate
from wattledger.llm.fm_index import FmIndex, WaveletTree, suffix_array

SYMBOLS = st.lists(st.integers(1, 3), max_size=200).map(
    lambda symbols: [*symbols, 3, 0]
)


def make_benchmark_df(spark, items):
    return make_docs_df(spark, items, ("item_id", "text"))


def extract_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_contamination(text, items):
    words = extract_normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = extract_normalized_words(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(map(str, item_ids - {None})))


@settings(deadline=None, database=None)
@given(SYMBOLS, st.integers(1, 5))
def test_suffix_array_matches_naive_sort(symbols, repeats):
    symbols = symbols[:-1] * repeats + [0]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@settings(deadline=None, database=None)
@given(SYMBOLS)
def test_wavelet_tree_read_and_rank(symbols):
    tree = WaveletTree(np.array(symbols), 4)
    positions = np.arange(len(symbols) + 1)
    assert tree.read(positions[:-1])[0].tolist() == symbols
    assert tree.rank(np.full(len(positions), 2), positions).tolist() == [
        symbols[:pos].count(2) for pos in positions
    ]


@settings(deadline=None, database=None)
@given(SYMBOLS, st.lists(st.integers(1, 3), min_size=1, max_size=4), st.integers(1, 20))
def test_fm_index_locates_all_occurrences(symbols, pattern, sample_interval):
    index = FmIndex(np.array(symbols), sample_interval)
    (lo,), (hi,) = index.search(
        np.array([1, *pattern, 2]), np.array([1]), np.array([1 + len(pattern)])
    )
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(lo, hi))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 3000, "block_bytes": 700}])
def test_matches_reference_regardless_of_shard_and_block_size(either_spark, sizes):
    docs = generate_edge_case_docs()
    rng = random.Random(2)
    excerpts = [text[40:190].upper() for _, text in rng.sample(docs[:40], 12)]
    items = [*enumerate(excerpts, 5), (5, excerpts[0]), (30, "ha"), (31, "one, two!")]
    items += [(32, None), (33, "?!"), (None, "ka lo")]
    docs_df = with_conflicting_columns(
        make_docs_df(either_spark, docs), "spans", "item_ids", "n_hit"
    )
    rows = decontaminate(
        docs_df,
        with_conflicting_columns(make_benchmark_df(either_spark, items)),
        **sizes,
    ).collect()
    expected = Counter(
        (doc_id, *reference_contamination(text, items)) for doc_id, text in docs
    )
    assert (
        Counter(
            (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in rows
        )
        == expected
    )
    assert all(
        len(extract_normalized_words(row.clean_text)) == row.n_words - row.n_hit
        for row in rows
    )
    assert all(row.clean_text == row.text for row in rows if not row.n_hit)
    assert_conflicting_columns_preserved(rows)


def test_overlapping_matches_merge_and_do_not_span_documents(spark):
    docs_df = make_docs_df(
        spark, [(1, "Keep: A b, c-D. Keep"), (2, "x a b"), (3, "c d x")]
    )
    docs_df = docs_df.coalesce(1).sortWithinPartitions("doc_id")
    rows = decontaminate(
        docs_df, make_benchmark_df(spark, [(10, "a b c"), (9, "b c d e")]), window=3
    ).collect()
    assert [(row.spans, row.item_ids, row.clean_text) for row in rows] == [
        ([(1, 5)], ["10", "9"], "Keep: . Keep"),
        ([], [], "x a b"),
        ([], [], "c d x"),
    ]


@pytest.mark.parametrize("window", [1, 2, 5, 10])
def test_matches_every_full_ngram_but_not_shorter_ones(spark, window):
    words = [f"w{i}" for i in range(29)]
    ngrams = [
        words[start : start + size]
        for size in (window, window - 1)
        for start in range(len(words) - size + 1)
    ]
    docs_df = make_docs_df(
        spark, [(len(ngram), " ".join(["x", *ngram, "y"])) for ngram in ngrams]
    )
    rows = decontaminate(
        docs_df, make_benchmark_df(spark, [(1, " ".join(words))]), window, shard_bytes=1
    ).collect()
    assert {(row.doc_id, row.n_hit) for row in rows} == {
        (window, window),
        (window - 1, 0),
    }


def test_shared_ngram_reports_all_item_ids(spark):
    prefix = "which of the following is the best answer to this"
    items = [(item_id, f"{prefix} question{item_id}") for item_id in range(300)]
    result_df = decontaminate(
        make_docs_df(spark, [(1, f"{prefix}. " * 500), (2, prefix[6:])]),
        make_benchmark_df(spark, items),
    )
    assert sorted((row.n_hit, len(row.item_ids)) for row in result_df.collect()) == [
        (0, 0),
        (5000, 300),
    ]


def test_serialized_phrases_size_is_close_to_input_size():
    texts = [generate_text(random.Random(seed), 200) for seed in range(500)]
    items = pa.table({"item_id": list(map(str, range(500))), "text": texts})
    assert len(pickle.dumps(vars(Phrases.of(items, 10)))) < 1.5 * items.nbytes


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(
            make_docs_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    rows = decontaminate(
        make_docs_df(spark, [(1, "a"), (2, None)]), make_benchmark_df(spark, [])
    ).collect()
    assert sorted((row.n_words, row.n_hit, row.clean_text) for row in rows) == [
        (0, 0, None),
        (1, 0, "a"),
    ]
