"""Test the array helpers against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wattledger.llm.arrays import batch_by_size, merge_spans
from wattledger.llm.frames import bounded_sample
from wattledger.llm.texts import Texts, iter_chunks

TEXTS = st.lists(st.none() | st.text("aB é\n\x0b\x1c\0", max_size=12), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_do_not_cross_text_boundaries(texts):
    words = (
        Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words().single_spaced()
    )
    expected = [
        b"".join(word + b" " for word in (text or "").encode().split())
        for text in texts
    ]
    assert words.texts.to_arrow().to_pylist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5)), max_size=12
    )
)
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    doc_ids, starts, sizes = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_spans(doc_ids, starts, starts + sizes)))
    covered = {
        (doc_id, pos)
        for doc_id, start, size in spans
        for pos in range(start, start + size)
    }
    assert [
        (doc_id, pos) for doc_id, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert not any((doc_id, end) in covered for doc_id, _, end in merged)


def test_slices_support_overlapping_and_unsorted_ranges():
    texts = Texts.of(pa.array(["abc", "def"]))
    assert texts.slices(np.array([4, 0, 1, 2]), np.array([6, 3, 5, 2])).to_pylist() == [
        b"ef",
        b"abc",
        b"bcde",
        b"",
    ]


def test_oversized_item_gets_its_own_batch():
    assert list(batch_by_size(np.array([2, 2, 9, 0, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert [
        len(texts.data)
        for _, texts in iter_chunks(pa.array(["ab", None, "cdefg", "h"]), 3)
    ] == [2, 5, 1]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(5000, numPartitions=num_partitions), 40).collect()
        for num_partitions in (1, 7)
    ]
    assert len(samples[0]) == 40 and samples[0] == samples[1]
    assert bounded_sample(spark.range(30), 40).count() == 30
