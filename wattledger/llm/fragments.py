"""Co-locate text fragments that may contain identical windows, for the two exact deduplication operators.

A fragment is a super-k-mer: a row with a `key`, a `content` and a location, which is the range from
`start` to `end` in the text identified by `doc_id` and `text_hash`. This module handles two kinds of skew.

- Many copies of one fragment: before and after the shuffle, all but the earliest are marked as duplicates
  and passed on as locations only. Even if a fragment is in a third of all documents, each batch sends it once.
- Many distinct fragments with one key: these hot keys are detected up front, and their windows get longer minimisers.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, struct, transform

from wattledger.llm.arrays import (
    is_run_start,
    batch_by_size,
    sizes_to_offsets,
    merge_spans,
    run_lengths,
)
from wattledger.llm.frames import (
    SPANS_TYPE,
    bounded_sample,
    unique_column_name,
    text_bytes,
)
from wattledger.llm.minimisers import HOT_KEY_SLOTS, Minimisers, SuperKmers
from wattledger.llm.texts import Texts, iter_chunks
from wattledger.sources.scratch import Saved

MAX_BUCKET_SIZE = 16_384

LOCATION_SCHEMA = "doc_id long, text_hash int, start int, end int"
LOCATION_COLUMNS = ["doc_id", "text_hash", "start", "end"]
FRAGMENT_SCHEMA = f"{LOCATION_SCHEMA}, key long, content binary"

FragmentSplitter = Callable[
    [Texts, Minimisers], tuple[SuperKmers, Callable[[np.ndarray], pa.Array]]
]
"""Returns the super-k-mers of a batch of texts, and a function that maps super-k-mer indices to their contents."""

_FRAGMENT_BATCH_SIZE = 2**15
_SAMPLES_PER_FULL_BUCKET = 64
_DICTIONARY_BYTES = 2**19
_DICTIONARY_EXAMPLES = 10_000
_COMPRESSION_LEVEL = 5


@dataclass(frozen=True)
class Packer:
    """Compresses fragments individually. They are too short to compress well without a shared dictionary."""

    dictionary: bytes = b""

    @classmethod
    def fitted_to(cls, samples: list[bytes]) -> "Packer":
        """Train a packer on sample fragments. Falls back to no dictionary if there are too few samples."""
        try:
            return cls(
                zstandard.train_dictionary(
                    _DICTIONARY_BYTES, samples, k=1000, d=6
                ).as_bytes()
            )
        except zstandard.ZstdError:
            return cls()

    def pack(self, contents: pa.Array) -> pa.Array:
        """Compress each value. Equal inputs give equal outputs, and nulls are preserved."""
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        return _map_distinct_values(
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL, dictionary, write_dict_id=False
            ).compress,
            contents,
        )

    def unpack(self, compressed: pa.Array) -> pa.Array:
        """Decompress values produced by `pack`."""
        return _map_distinct_values(
            zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(self.dictionary)
            ).decompress,
            compressed,
        )


@dataclass(frozen=True)
class FragmentRouter:
    """Splits passages into compressed fragments. Passages have columns `doc_id`, `text_hash`, `start` and `text`."""

    cut: FragmentSplitter
    minimisers: Minimisers
    packer: Packer

    def fragments(self, passages: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
        """Return the compressed fragments. Within a batch, duplicates that sort later by `order_by` get null content."""

        def deduplicate_and_compress(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(self._cut_batches(batches)):
                originals, duplicates = deduplicate_fragments(batch, order_by)
                yield originals.drop_columns("content").append_column(
                    "content", self.packer.pack(originals["content"])
                )
                location_keys = compute.add(
                    compute.shift_left(duplicates["doc_id"], 20), duplicates["start"]
                )
                yield duplicates.append_column("key", location_keys).append_column(
                    "content", pa.nulls(len(duplicates), pa.binary())
                )

        return sort_for_determinism(passages).mapInArrow(
            deduplicate_and_compress, FRAGMENT_SCHEMA
        )

    def repeated_places(
        self,
        passages: DataFrame,
        order_by: Sequence[str],
        find_repeats: Callable[[pa.RecordBatch], pa.RecordBatch],
    ) -> DataFrame:
        """Return the locations of duplicate fragments, plus those that `find_repeats` finds in the rest.

        `find_repeats` always receives complete buckets.
        """

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for buckets, duplicate_locations in iter_complete_buckets(
                batches, order_by
            ):
                yield duplicate_locations
                yield from map(find_repeats, buckets)

        return cluster_by_key(self.fragments(passages, order_by)).mapInArrow(
            process_partition, LOCATION_SCHEMA
        )

    def draw(self, passages: DataFrame, fraction: float) -> DataFrame:
        """Sample a random fraction of the fragments, returning their keys and uncompressed contents."""
        return passages.mapInArrow(
            lambda batches: self._cut_batches(batches, fraction), FRAGMENT_SCHEMA
        ).select("key", "content")

    def _cut_batches(
        self, batches: Iterator[pa.RecordBatch], fraction: float = 1
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                super_kmers, get_contents = self.cut(texts, self.minimisers)
                sampled_idx = np.flatnonzero(
                    rng.random(len(super_kmers.keys)) < fraction
                )
                for idx in np.array_split(
                    sampled_idx, len(sampled_idx) // _FRAGMENT_BATCH_SIZE + 1
                ):
                    locations = spans_to_locations(
                        batch[rows],
                        super_kmers.owners[idx],
                        super_kmers.starts[idx],
                        super_kmers.ends[idx],
                    )
                    keyed = locations.append_column(
                        "key", pa.array(super_kmers.keys[idx])
                    )
                    yield keyed.append_column(
                        "content", get_contents(idx).cast(pa.binary())
                    )


def fit_router(
    passages: DataFrame,
    splitter: FragmentSplitter,
    minimisers: Minimisers,
    max_bucket_size: int,
) -> FragmentRouter:
    """Fit a router so that no key has much more than `max_bucket_size` distinct fragments.

    A pass over all texts samples a small fraction of their fragments to estimate bucket sizes. It is repeated
    with the next minimiser length while hot keys remain. Sampling affects only how work is distributed,
    never what is removed. At most `HOT_KEY_SLOTS` integers are collected to the driver.
    """
    fraction = min(_SAMPLES_PER_FULL_BUCKET / max_bucket_size, 1)
    packer = Packer()
    for _ in minimisers.lengths[1:]:
        sample = Saved(
            FragmentRouter(splitter, minimisers, packer)
            .draw(passages, fraction)
            .distinct()
        )
        if not minimisers.crowded:
            packer = Packer.fitted_to(
                bounded_sample(sample.rows, _DICTIONARY_EXAMPLES)
                .toArrow()["content"]
                .to_pylist()
            )
        hot_keys_df = (
            sample.rows.groupBy("key")
            .count()
            .filter(col("count") > max_bucket_size * fraction)
        )
        hot_slots = (
            hot_keys_df.select(pmod("key", lit(HOT_KEY_SLOTS)).cast("int"))
            .distinct()
            .toArrow()[0]
            .to_numpy()
        )
        sample.release()
        if not len(hot_slots):
            break
        minimisers = minimisers.avoiding(hot_slots)
    return FragmentRouter(splitter, minimisers, packer)


def docs_to_passages(docs: DataFrame) -> DataFrame:
    """Convert each document with a non-null id into a single passage."""
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    return docs_with_id.select(
        *text_key_columns(), lit(0).alias("start"), text_bytes().alias("text")
    )


def sort_for_determinism(passages: DataFrame) -> DataFrame:
    """Sort passages within each partition, for a step that aggregates per batch before a shuffle.

    In such a step, a row's target partition depends on the rest of its batch. A task retried after executor
    loss must therefore see the same batches, or rows would be lost between the two attempts.
    """
    return passages.sortWithinPartitions("doc_id", "text_hash", "start")


def text_key_columns() -> list[Column]:
    """Return `doc_id` and a `text_hash` that distinguishes different texts with the same id."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_bytes()).alias("text_hash"),
    ]


def with_spans(docs: DataFrame, locations: DataFrame) -> tuple[DataFrame, str]:
    """Add a column listing each document's locations as unmerged spans. Return the DataFrame and the column name."""
    spans_name = unique_column_name(docs, "places")
    locations_by_doc = locations.groupBy("doc_id").agg(
        collect_set(struct("text_hash", "start", "end")).alias(spans_name)
    )
    hash_name = unique_column_name(docs, "text_hash")
    text_hash = text_key_columns()[1]
    joined_df = docs.join(
        locations_by_doc.hint("shuffle_hash"), "doc_id", "left"
    ).withColumn(hash_name, text_hash)
    matching_locations = F.filter(
        spans_name, lambda location: location["text_hash"] == col(hash_name)
    )
    spans = transform(
        matching_locations, lambda location: location.dropFields("text_hash")
    ).cast(SPANS_TYPE)
    return joined_df.withColumn(spans_name, spans).drop(hash_name), spans_name


def cluster_by_key(fragments: DataFrame) -> DataFrame:
    """Repartition and sort by key so that each bucket (the fragments sharing a key) is contiguous."""
    return fragments.repartition("key").sortWithinPartitions("key")


def iter_complete_buckets(
    batches: Iterator[pa.RecordBatch], order_by: Sequence[str]
) -> Iterator[tuple[list[pa.RecordBatch], pa.RecordBatch]]:
    """For each batch of key-sorted fragments, yield the completed buckets and the locations of duplicates.

    Only the last bucket is carried over to the next batch, after deduplication. Single-fragment buckets are skipped,
    since a fragment's windows are all distinct: the minimiser is at a different offset in each.
    """
    carryover = []
    for batch in batches:
        is_location_only = batch["content"].is_null()
        originals, duplicates = deduplicate_fragments(
            pa.concat_batches(
                [*carryover, batch.filter(compute.invert(is_location_only))]
            ),
            order_by,
        )
        last_bucket_start = (
            len(originals) - run_lengths(originals["key"].to_numpy())[-1:].sum()
        )
        carryover = [originals[last_bucket_start:]]
        yield _batch_multi_fragment_buckets(
            originals[:last_bucket_start]
        ), pa.concat_batches(
            [duplicates, _select_locations(batch.filter(is_location_only))]
        )
    for last_bucket in carryover:
        yield _batch_multi_fragment_buckets(last_bucket), _select_locations(
            last_bucket[:0]
        )


def deduplicate_fragments(
    fragments: pa.RecordBatch, order_by: Sequence[str]
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the earliest fragments per content by `order_by`, including ties, and the merged locations of the rest.

    A fragment that recurs at the same location, because of a duplicate input row, is returned only once.
    """
    content_ids = fragments["content"].dictionary_encode().indices.to_numpy()
    columns = {
        name: fragments[name].to_numpy() for name in (*order_by, *LOCATION_COLUMNS)
    }
    order = np.lexsort([*reversed(columns.values()), content_ids])
    earliest_idx = order[is_run_start(content_ids[order])][content_ids]
    is_duplicate, is_distinct_row = np.zeros((2, len(fragments)), bool)
    for name in order_by:
        is_duplicate |= columns[name] != columns[name][earliest_idx]
    for values in (content_ids, *columns.values()):
        is_distinct_row[order] |= is_run_start(values[order])
    return fragments.filter(is_distinct_row & ~is_duplicate), merge_locations(
        _select_locations(fragments).filter(is_distinct_row & is_duplicate)
    )


def spans_to_locations(
    batch: pa.RecordBatch, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert spans relative to each row's `start` into absolute locations in that row's document."""
    offsets = batch["start"].to_numpy()[row_idx]
    key_columns = [batch[name].take(row_idx) for name in ("doc_id", "text_hash")]
    return pa.record_batch(
        [
            *key_columns,
            *((offsets + bound).astype(np.int32) for bound in (starts, ends)),
        ],
        LOCATION_COLUMNS,
    )


def merge_locations(locations: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping locations within each run of consecutive rows from the same text."""
    doc_ids, text_hashes, starts, ends = (
        locations[name].to_numpy() for name in LOCATION_COLUMNS
    )
    first_rows = np.maximum.accumulate(
        np.arange(len(locations)) * (is_run_start(doc_ids) | is_run_start(text_hashes))
    )
    rows, starts, ends = merge_spans(first_rows, starts, ends)
    columns = [
        doc_ids[rows],
        text_hashes[rows],
        starts.astype(np.int32),
        ends.astype(np.int32),
    ]
    return pa.record_batch(columns, LOCATION_COLUMNS)


def _select_locations(fragments: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        [fragments[name] for name in LOCATION_COLUMNS], LOCATION_COLUMNS
    )


def _batch_multi_fragment_buckets(fragments: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Group the buckets with multiple fragments into small batches. A large bucket is never split."""
    sizes = run_lengths(fragments["key"].to_numpy())
    candidates, sizes = fragments.filter(np.repeat(sizes > 1, sizes)), sizes[sizes > 1]
    bounds = sizes_to_offsets(sizes)
    return [
        candidates[bounds[block.start] : bounds[block.stop]]
        for block in batch_by_size(sizes, MAX_BUCKET_SIZE // 4)
    ]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches so that more duplicates are caught before the shuffle."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _FRAGMENT_BATCH_SIZE:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _map_distinct_values(func: Callable[[bytes], bytes], values: pa.Array) -> pa.Array:
    encoded = values.dictionary_encode()
    distinct_values = encoded.dictionary.to_numpy(zero_copy_only=False)
    return pa.array([func(value) for value in distinct_values], pa.binary()).take(
        encoded.indices
    )
