"""Test substring deduplication against a brute-force index of all word windows."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_edge_case_docs,
    make_docs_df,
    split_words,
    with_conflicting_columns,
)
from wattledger.llm.substring_dedup import remove_repeated_passages, assign_window_ids


def reference_substring_dedup(docs, window_size):
    def extract_windows(doc_id, words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
            if doc_id is not None
        ]

    min_doc_ids = {}
    for doc_id, text in docs:
        for window in extract_windows(doc_id, split_words(text)):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in docs:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, window in enumerate(extract_windows(doc_id, words))
            if min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            pos
            for start in duplicate_starts
            for pos in range(start, start + window_size)
        }
        yield doc_id, len(words), len(removed_positions), tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def summarize_rows(rows):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.clean_text)))
        for row in rows
    )


@pytest.mark.parametrize("window", [1, 2, 7, 50])
def test_windows_share_an_id_iff_equal(window):
    words = np.tile(np.random.default_rng(0).integers(0, 3, 90) << 25, 3)
    words[100] = 1
    starts = np.arange(len(words) - window + 1)
    pairs = set(
        zip(
            assign_window_ids(words, starts, window),
            (tuple(words[start : start + window]) for start in starts),
        )
    )
    assert (
        len(pairs)
        == len({window_id for window_id, _ in pairs})
        == len({content for _, content in pairs})
    )


def test_dedup_matches_brute_force(either_spark):
    docs = generate_edge_case_docs()
    rows = remove_repeated_passages(
        with_conflicting_columns(make_docs_df(either_spark, docs), "spans", "n_words")
    ).collect()
    assert summarize_rows(rows) == Counter(reference_substring_dedup(docs, 50))
    assert all(row.clean_text == row.text for row in rows if not row.n_removed)
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(("window", "max_bucket"), [(11, 16_384), (11, 3), (1, 3)])
def test_skewed_buckets_do_not_affect_results(strained_spark, window, max_bucket):
    rng = random.Random(window)
    docs = [
        (i % 35, " ".join(rng.choices("ab", k=rng.randint(0, 90)))) for i in range(40)
    ]
    rows = remove_repeated_passages(
        make_docs_df(strained_spark, docs), window, max_bucket
    ).collect()
    assert summarize_rows(rows) == Counter(reference_substring_dedup(docs, window))


def test_removes_exactly_the_shared_windows_from_periodic_texts(spark):
    rng = random.Random(0)
    cycles = [
        rng.choices("abc", k=period) for period in (1, 2, 3, 5, 9, 14) for _ in range(2)
    ]
    periodic_runs = [
        (cycle * 60)[rng.randint(0, 9) :][:size]
        for size in (15, 16, 60, 61)
        for cycle in cycles
    ]
    docs = [
        (doc_id, " ".join(["start", *words, "end"] * (doc_id % 2 + 1)))
        for doc_id, words in enumerate(periodic_runs)
    ]
    assert summarize_rows(
        remove_repeated_passages(make_docs_df(spark, docs), 15).collect()
    ) == Counter(reference_substring_dedup(docs, 15))


def test_removes_duplicates_only_from_later_documents(spark):
    docs = [
        (1, "a b c a b c"),
        (2, "x\na  b\tc y"),
        (3, "A b c"),
        (4, "z " * 300_000),
        (5, "z z z z"),
    ]
    rows = sorted(remove_repeated_passages(make_docs_df(spark, docs), 3).collect())
    assert [row.spans for row in rows] == [[], [(1, 4)], [], [], [(0, 4)]]
    assert rows[1].clean_text == "x\n y"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []
