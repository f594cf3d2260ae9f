"""Test maximal repeats and byte-level deduplication against a brute-force index of all substrings."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_edge_case_docs,
    make_docs_df,
    with_conflicting_columns,
)
from wattledger.llm.maximal_repeats import find_maximal_repeats
from wattledger.llm.suffix_dedup import remove_repeated_bytes, find_repeat_groups
from wattledger.llm.texts import Texts


def index_window_positions(docs, window_size):
    positions = defaultdict(set)
    for doc_id, text in docs:
        data = (text or "").encode() if doc_id is not None else b""
        for start in range(len(data) - window_size + 1):
            positions[data[start : start + window_size]].add((doc_id, start))
    return positions


def reference_suffix_dedup(docs, window_size):
    first_occurrences = {
        window: min(positions)
        for window, positions in index_window_positions(docs, window_size).items()
    }
    for doc_id, text in docs:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if doc_id is not None and first_occurrences[
                data[start : start + window_size]
            ] < (doc_id, start):
                removed_mask[start : start + window_size] = b"\1" * window_size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removed_mask), (b"\0" + removed_mask).count(
            b"\0\1"
        ), kept_bytes


def summarize_rows(rows):
    return Counter(
        (row.doc_id, row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept_bytes))
        for row in rows
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab\0", max_size=14), min_size=1, max_size=4), st.integers(1, 4)
)
def test_finds_exactly_the_left_and_right_maximal_repeats(strings, min_length):
    expected = set()
    for size in range(min_length, 15):
        for positions in index_window_positions(enumerate(strings), size).values():
            left_contexts = {
                strings[doc_id][:start][-1:] or doc_id for doc_id, start in positions
            }
            right_contexts = {
                strings[doc_id][start + size :][:1] or doc_id
                for doc_id, start in positions
            }
            if len(left_contexts) > 1 and len(right_contexts) > 1:
                expected.add(
                    frozenset(
                        (doc_id, start, start + size) for doc_id, start in positions
                    )
                )
    actual = defaultdict(set)
    for batch_index, occurrences in enumerate(
        find_maximal_repeats(Texts.of(pa.array(strings)), min_length)
    ):
        for group_id, *span in zip(*occurrences):
            actual[batch_index, group_id].add(tuple(span))
    assert Counter(map(frozenset, actual.values())) == Counter(expected)


def test_dedup_matches_brute_force(either_spark):
    docs = generate_edge_case_docs()
    rows = remove_repeated_bytes(
        with_conflicting_columns(make_docs_df(either_spark, docs), "spans", "n_bytes")
    ).collect()
    assert summarize_rows(rows) == Counter(reference_suffix_dedup(docs, 100))
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(("size", "max_bucket"), [(12, 16_384), (12, 3), (1, 3)])
def test_skewed_buckets_do_not_affect_results(strained_spark, size, max_bucket):
    rng = random.Random(size)
    docs = [
        (i % 35, "".join(rng.choices("ab", k=rng.randint(0, 120)))) for i in range(40)
    ]
    rows = remove_repeated_bytes(
        make_docs_df(strained_spark, docs), size, max_bucket
    ).collect()
    assert summarize_rows(rows) == Counter(reference_suffix_dedup(docs, size))


def test_removes_self_overlapping_repeats(spark):
    rows = remove_repeated_bytes(
        make_docs_df(spark, [(1, "abababab!"), (2, "xbabay"), (3, "z" * 1_500_000)]), 4
    ).collect()
    assert sorted((row.doc_id, row.spans, row.kept_bytes) for row in rows) == [
        (1, [(2, 8)], b"ab!"),
        (2, [(1, 5)], b"xy"),
        (3, [(1, 1_500_000)], b"z"),
    ]


def test_groups_list_all_occurrences_and_cover_all_repeats(spark):
    docs = generate_edge_case_docs()
    window_positions = index_window_positions(docs, 100)
    groups = defaultdict(set)
    covered = set()
    for repeat, doc_id, start, end in find_repeat_groups(
        make_docs_df(spark, docs)
    ).collect():
        groups[bytes(repeat)].add((doc_id, start))
        covered.update((doc_id, pos) for pos in range(start, end - 99))
    assert covered == {
        pos
        for positions in window_positions.values()
        if len(positions) > 1
        for pos in positions
    }
    encoded_docs = [(doc_id, text.encode()) for doc_id, text in docs if text]
    for repeat, positions in groups.items():
        candidates = [
            (doc_id, offset, data)
            for doc_id, offset in window_positions[repeat[:100]]
            for other_id, data in encoded_docs
            if other_id == doc_id
        ]
        assert positions == {
            (doc_id, offset)
            for doc_id, offset, data in candidates
            if data.startswith(repeat, offset)
        }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_docs_df(spark, [])).collect() == []
    assert find_repeat_groups(make_docs_df(spark, [])).collect() == []
