"""Pack document pieces into training sequences using bounded-space online best-fit bin packing.

See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (Algorithmica 2001).
Pieces are hash-partitioned into streams of roughly equal size, and each stream is packed independently. Stream
assignment and ordering depend only on the materialised rows, so task retries are deterministic.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    pmod,
    shiftright,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wattledger.functions.columns import column
from wattledger.llm.tokenizing import SEQUENCE_TOKENS
from wattledger.operators.salting import HotKeys
from wattledger.session import SHUFFLE_PARTITIONS
from wattledger.sources.scratch import Saved

_PLACEMENT_SCHEMA = "sequence_id long, offset long"
_SEQUENCE_BITS = 36


class OpenBins:
    """Tracks at most `limit` open bins. Bit `n` of the bitset is set when some bin has exactly `n` units free."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._by_free_space: dict[int, list[int]] = {}
        self._open = self._made = 0

    def place(self, size: int) -> tuple[int, int]:
        """Add an item to the best-fit bin and return the bin ID and the item's offset.

        If no bin has room, open a new one, first closing the fullest bin if the limit has been reached.
        """
        if fit_mask := self._bitset >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._bitset))
            bin_id, free_space = self._made, self._capacity
            self._made += 1
        if free_space > size:
            self._put(bin_id, free_space - size)
        return bin_id, self._capacity - free_space

    def _put(self, bin_id: int, free_space: int) -> None:
        self._by_free_space.setdefault(free_space, []).append(bin_id)
        self._bitset |= 1 << free_space
        self._open += 1

    def _take(self, free_space: int) -> int:
        bin_ids = self._by_free_space[free_space]
        if len(bin_ids) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bin_ids.pop()


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = 2048,
    stream_pieces: int = 16_384,
) -> DataFrame:
    """Pack rows by `length`, adding `sequence_id` and `offset`. Offsets in a sequence start at 0 and leave no gaps.

    Each stream is processed in waves of about `open_bins` pieces, longest first, so that bins holding long pieces
    are still open for short ones. Ties are broken by row hash. Duplicate rows are packed individually. Rows
    whose length is null or outside 1 to `capacity` get a null `sequence_id` and `offset`. The result is
    independent of input partitioning, unless a row has so many duplicates that it must be salted.
    """
    placement_schema = StructType.fromDDL(_PLACEMENT_SCHEMA)
    saved = Saved(pieces_df.drop(*placement_schema.names))
    saved_df = saved.rows
    num_rows = max(saved.figures["rows"], 1)
    num_streams = math.ceil(num_rows / stream_pieces)
    waves_per_stream = math.ceil(num_rows / num_streams / open_bins)
    assigned_df = _with_distribution_hash(
        saved_df, num_streams * waves_per_stream
    ).withColumns(
        {
            "stream": pmod("hash", lit(num_streams)),
            "wave": pmod("hash", lit(num_streams * waves_per_stream)),
        }
    )
    num_partitions = min(num_streams, SHUFFLE_PARTITIONS.of(saved_df.sparkSession))
    partitioned_df = assigned_df.repartitionById(
        num_partitions, col("stream").cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "stream", "wave", desc("row.length"), "hash"
    )
    packed_df = sorted_df.mapInArrow(
        partial(_pack_batches, capacity, open_bins),
        StructType([assigned_df.schema["row"], *placement_schema]),
    )
    return packed_df.select("row.*", *placement_schema.names)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, concatenated `ids`, and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    by_sequence = packed_df.filter(col("sequence_id").isNotNull()).groupBy(
        "sequence_id"
    )
    return by_sequence.agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    ).select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _with_distribution_hash(saved_df: DataFrame, total_waves: int) -> DataFrame:
    """Return each `row` with the `hash` that determines its stream and wave.

    Duplicates that would skew a task are salted round-robin across waves by their row index in the saved files.
    Each round starts at a hashed offset, so that evenly spaced duplicates do not concentrate in a few waves.
    """
    row_hash = xxhash64(
        *(column(name) for name, dtype in saved_df.dtypes if "map<" not in dtype)
    )
    metadata = saved_df.metadataColumn("_metadata")
    file_part = substring_index(metadata["file_name"], "-", 2).alias("part")
    row_index = metadata["row_index"].alias("place")
    hashed_df = saved_df.select(
        struct("*").alias("row"), row_hash.alias("hash"), file_part, row_index
    )
    round_offset = shiftright(
        xxhash64("hash", "part", floor(col("place") / total_waves)), 1
    )
    salted_hash = when(
        HotKeys.find(hashed_df, ["hash"]).is_hot, round_offset + col("place")
    )
    return hashed_df.select("row", coalesce(salted_hash, "hash").alias("hash"))


def _pack_batches(
    capacity: int, open_bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_stream, bins = None, None
    for batch in batches:
        streams = batch["stream"].to_numpy()
        lengths = batch["row"].field("length").fill_null(0).to_numpy()
        is_valid = (lengths >= 1) & (lengths <= capacity)
        placements = np.zeros((2, len(batch)), np.int64)
        for row in np.flatnonzero(is_valid):
            if streams[row] != current_stream:
                current_stream = streams[row]
                bins = OpenBins(capacity, open_bins)
            placements[:, row] = bins.place(int(lengths[row]))
        sequence_ids = pa.array(
            streams << _SEQUENCE_BITS | placements[0], mask=~is_valid
        )
        offsets = pa.array(placements[1], mask=~is_valid)
        yield pa.record_batch(
            {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
        )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
