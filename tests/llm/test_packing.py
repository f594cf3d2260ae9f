"""Test tokenization against the underlying tokenizer, and packing against a reference best-fit and by round trip."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_edge_case_docs,
    make_docs_df,
    with_conflicting_columns,
)
from wattledger.llm.packing import OpenBins, assemble_sequences, pack_pieces
from wattledger.llm.queries import TOKENIZER
from wattledger.llm.texts import Texts
from wattledger.llm.tokenizing import (
    CachingEncoder,
    tokenize_documents,
    get_tokenizer_path,
)


def reference_best_fit(sizes, capacity, max_open_bins):
    """Yield each item's offset under best-fit bin packing, tracking the open bins' loads in a list."""
    loads = []
    for size in sizes:
        candidates = [load for load in loads if load + size <= capacity]
        if candidates or len(loads) == max_open_bins:
            loads.remove(max(candidates or loads))
        offset = max(candidates, default=0)
        if offset + size < capacity:
            loads.append(offset + size)
        yield offset


def reference_chunks(docs, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def sequence_lengths(packed_rows, capacity):
    """Return the token count of each sequence, asserting that its chunks are contiguous from 0 and fit `capacity`."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return lengths


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(name):
    rng = random.Random(0)
    path = get_tokenizer_path(name)
    parts = [
        *"  \n\t\x1c\x85\xa0\u2003\u3000a7é.<'\0🙂",
        " ",
        "'s",
        "the",
        "\n\n",
        "<|endoftext|>",
    ]
    encoder = CachingEncoder(Path(path).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(path)
    for _ in range(20):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(200)]
        ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_open_bins_matches_reference_best_fit(sizes, max_open_bins):
    bins = OpenBins(12, max_open_bins)
    assert [bins.place(size)[1] for size in sizes] == list(
        reference_best_fit(sizes, 12, max_open_bins)
    )


def test_fullest_bin_is_closed_first():
    bins = OpenBins(10, 2)
    assert [bins.place(size) for size in (6, 8, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
    ]


def test_documents_round_trip_through_packed_sequences(either_spark):
    docs = [
        *generate_edge_case_docs(),
        (700, " the" * 255),
        (701, " the" * 256),
        (702, " the" * 511),
    ]
    chunks_df = tokenize_documents(
        with_conflicting_columns(make_docs_df(either_spark, docs), "length", "ids"),
        get_tokenizer_path(TOKENIZER),
        0,
        256,
    )
    packed_df = pack_pieces(chunks_df, 256, open_bins=16, stream_pieces=100)
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sequence_lengths(rows, 256) == {
        sequence_id: row.length for sequence_id, row in sequences.items()
    }
    restored = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]),
        )
        for row in rows
    ]
    assert Counter(restored) == Counter(reference_chunks(docs, 256))


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    lengths = np.random.default_rng(0).lognormal(6, 1, 20_000).astype(int) % 2048 + 1
    chunks_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(lengths)), "length": lengths})
    )
    first, second = (
        sorted(pack_pieces(chunks_df.repartition(num_partitions)).collect())
        for num_partitions in (1, 5)
    )
    assert first == second
    assert len(sequence_lengths(first, 2048)) <= 1.005 * math.ceil(lengths.sum() / 2048)


def test_heavily_duplicated_row_does_not_skew_partitions(strained_spark):
    lengths = [
        *np.random.default_rng(0).integers(1, 1000, 16_000).tolist(),
        *[1100] * 8000,
    ]
    chunks_df = strained_spark.createDataFrame(
        pa.table({"doc_id": [*range(16_000), *[None] * 8000], "length": lengths})
    )
    packed_df = pack_pieces(
        chunks_df.withColumn("_metadata", lit("own")), stream_pieces=3000
    )
    rows = packed_df.withColumn("task", spark_partition_id()).collect()
    assert Counter((row.length, row["_metadata"]) for row in rows) == Counter(
        (length, "own") for length in lengths
    )
    assert max(Counter(row.task for row in rows).values()) <= 3300
    assert len(sequence_lengths(rows, 2048)) <= 1.03 * sum(lengths) / 2048


def test_invalid_lengths_get_null_sequence_id_and_offset(spark):
    chunks_df = spark.createDataFrame([[None], [0], [11], [5], [5]], "length long")
    rows = pack_pieces(with_conflicting_columns(chunks_df, "offset"), 10).collect()
    assert Counter((row.sequence_id, row.offset) for row in rows) == {
        (None, None): 3,
        (0, 0): 1,
        (0, 5): 1,
    }
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(
                tokenize_documents(
                    make_docs_df(spark, []), get_tokenizer_path(TOKENIZER), 0
                )
            )
        ).collect()
        == []
    )
