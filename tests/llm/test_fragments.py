"""Test that super-k-mers cover each window exactly once and that key skew is bounded."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import make_docs_df, generate_text
from wattledger.llm.arrays import sizes_to_offsets
from wattledger.llm.fragments import (
    Packer,
    FragmentRouter,
    fit_router,
    docs_to_passages,
)
from wattledger.llm.minimisers import HOT_KEY_SLOTS, Minimisers
from wattledger.llm.suffix_dedup import cut_bytes
from wattledger.sources.scratch import Saved


@pytest.mark.parametrize("crowded_levels", [0, 1, 2])
def test_windows_are_covered_once_and_equal_windows_share_key(crowded_levels):
    offsets = sizes_to_offsets(np.array([0, 11, 12, 40_000, 3, 0, 30_000, 13, 5]))
    symbols = np.random.default_rng(0).integers(0, 2, offsets[-1], np.uint8)
    minimisers = Minimisers(12, (4, 8, 12))
    for _ in range(crowded_levels):
        minimisers = minimisers.avoiding(
            np.unique(minimisers.cut(symbols, offsets).keys)[::2] % HOT_KEY_SLOTS
        )
    window_starts, key_by_kmer = [], {}
    for doc_index, start, end, key in zip(*minimisers.cut(symbols, offsets)):
        positions = range(offsets[doc_index] + start, offsets[doc_index] + end - 11)
        kmers = {symbols[pos : pos + 12].tobytes() for pos in positions}
        assert len(kmers) == len(positions) and all(
            key_by_kmer.setdefault(kmer, key) == key for kmer in kmers
        )
        window_starts += positions
    assert window_starts == [
        pos for lo, hi in zip(offsets, offsets[1:]) for pos in range(lo, hi - 11)
    ]


@pytest.mark.parametrize("examples", [0, 3, 500])
def test_pack_unpack_round_trip(examples):
    rng = random.Random(0)
    packer = Packer.fitted_to(
        [generate_text(rng, 60).encode() for _ in range(examples)]
    )
    payloads = pa.array(
        [b"", b"\0\xff", generate_text(rng, 60).encode(), None, b"\0\xff"]
    )
    assert packer.unpack(packer.pack(payloads)) == payloads


def test_router_limits_key_skew_from_common_phrases_and_duplicates(spark):
    rng = random.Random(0)
    phrase = generate_text(rng, 30)[:70]
    duplicate_text = generate_text(rng, 60)
    texts = [
        generate_text(rng, 20) + phrase + generate_text(rng, 20) for _ in range(600)
    ] + [duplicate_text] * 600
    passages_df = docs_to_passages(
        make_docs_df(spark, [*enumerate(texts), *[(-1, generate_text(rng, 60))] * 100])
    )

    def get_largest_bucket_size(bucket_limit):
        router = fit_router(
            passages_df, cut_bytes, Minimisers(100, (34, 84, 100)), bucket_limit
        )
        return max(
            Counter(
                row.key for row in router.fragments(passages_df, ["doc_id"]).collect()
            ).values()
        )

    assert get_largest_bucket_size(100_000) > 300
    assert get_largest_bucket_size(20) <= 30


def test_task_output_is_independent_of_input_order(strained_spark):
    passages_df = docs_to_passages(
        make_docs_df(strained_spark, [(i, "ab" * 3000) for i in range(40)])
    ).coalesce(1)
    router = FragmentRouter(cut_bytes, Minimisers(100, (34,)), Packer())
    sorted_dfs = [
        passages_df.sortWithinPartitions("doc_id", ascending=ascending)
        for ascending in (True, False)
    ]
    asc_rows, desc_rows = (
        router.fragments(Saved(df).rows, ["doc_id", "start"]).collect()
        for df in sorted_dfs
    )
    assert asc_rows == desc_rows
