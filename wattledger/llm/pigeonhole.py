"""Find near-duplicate 64-bit fingerprints by Hamming distance, using the generalised pigeonhole principle.

See Qin et al., "GPH: Similarity Search in Hamming Space" (ICDE 2018). Split the bits into m partitions
and assign thresholds that sum to d - m + 1, where -1 skips a partition. Two fingerprints within distance d
are then within the threshold in at least one partition. This holds for any such allocation, so each
fingerprint uses its cheapest one. Cost estimates affect only performance, never the result.

Each pair only needs to be found from one side: the fingerprint with the higher bucket in the first partition.
In that partition, a fingerprint therefore never probes a bucket above its own.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    when,
    xxhash64,
)

from wattledger.llm.arrays import batch_by_size, expand_ranges
from wattledger.operators.joins import lookup_join
from wattledger.session import SHUFFLE_PARTITIONS

FINGERPRINT_BITS = 64
TILE_ROWS = 4096

_HISTOGRAM_BITS = 11
_PAIR_BATCH_SIZE = 2**20
# Shuffling and sorting one probe costs about as much as comparing this many candidates within a task.
_PROBE_COST = 128


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with histograms for estimating how many fingerprints are near a given value.

    Attributes:
        rings: For each chunk of `bits`, the fraction of all fingerprints, indexed by Hamming distance and chunk value.
        is_first: Whether to skip buckets above a fingerprint's own, which halves the probes on average.
    """

    bits: list[int]
    rings: list[np.ndarray]
    is_first: bool = False

    @property
    def others(self) -> np.uint64:
        """Mask of the bits outside this partition. ORing it with a fingerprint gives that fingerprint's home bucket."""
        return np.uint64(2**FINGERPRINT_BITS - 1 - sum(1 << bit for bit in self.bits))

    def costs(self, fingerprints: np.ndarray, total: int) -> np.ndarray:
        """Estimate probe plus candidate cost by threshold (from -1) and fingerprint, assuming independent chunks."""
        pmf, *chunk_pmfs = (
            hist[:, _extract_bits(fingerprints, bits)]
            for hist, bits in zip(self.rings, _chunk_bits(self.bits))
        )
        distances = range(len(pmf))
        for chunk_pmf in chunk_pmfs:
            pmf = np.array(
                [
                    (pmf[: distance + 1] * chunk_pmf[distance::-1]).sum(axis=0)
                    for distance in distances
                ]
            )
        probe_counts = np.array(
            [[float(math.comb(len(self.bits), distance))] for distance in distances]
        )
        cost_by_distance = _PROBE_COST * probe_counts + total * pmf
        if self.is_first:
            cost_by_distance[1:] /= 2
        return np.vstack((np.zeros(len(fingerprints)), cost_by_distance.cumsum(axis=0)))

    def buckets(
        self, fingerprints: np.ndarray, distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of the buckets at exactly this Hamming distance and their source fingerprints."""
        home_buckets = fingerprints[:, None] | self.others
        flip_masks = [
            sum(1 << bit for bit in flipped_bits)
            for flipped_bits in combinations(self.bits, distance)
        ]
        buckets = home_buckets ^ np.array(flip_masks, np.uint64)
        keep_mask = (buckets <= home_buckets) | (not self.is_first)
        return buckets[keep_mask], fingerprints.repeat(keep_mask.sum(axis=1))


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges `(left, right)` with the same connected components as all pairs within `max_distance`.

    The input must have distinct longs in `fingerprint`. It is scanned several times, so it should be materialised.
    Each task reduces its verified pairs to a spanning forest, so a dense cluster never emits all its pairs.
    """
    fingerprints_df = fingerprints_df.select("fingerprint")
    total = fingerprints_df.count()
    partitions = _plan_partitions(fingerprints_df, total, max_distance)
    # Each fingerprint expands into many rows, so use more partitions than the input size would suggest.
    repartitioned_df = fingerprints_df.repartition(
        SHUFFLE_PARTITIONS.of(fingerprints_df.sparkSession), "fingerprint"
    )
    postings_df = repartitioned_df.mapInArrow(
        partial(_generate_postings, partitions, total),
        "bucket long, home long, is_probe boolean, fingerprint long",
    )
    tiled_df = _tile_skewed_buckets(
        postings_df,
        _find_hot_buckets(fingerprints_df, partitions, tile_rows),
        tile_rows,
    )
    # Sort into a total order so that a retried task produces the same spanning forests.
    sorted_df = tiled_df.repartition("tile").sortWithinPartitions(
        "tile", "is_probe", "fingerprint"
    )
    return sorted_df.mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "left long, right long"
    )


def group_correlated_bits(covariance: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits into `num_groups` groups, greedily adding the bit most correlated with the current group."""
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))
    np.fill_diagonal(abs_correlation, 0)
    unassigned = list(range(len(covariance)))
    groups = []
    for size in map(len, np.array_split(unassigned, num_groups)):
        group = []
        for _ in range(size):
            scores = abs_correlation[np.ix_(unassigned, group or unassigned)].sum(
                axis=1
            )
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> list[np.ndarray]:
    """Return the minimum-cost thresholds by partition and fingerprint, using dynamic programming.

    A threshold t uses t + 1 units of a budget of d + 1, all of which must be allocated. `min_cost[k]` is the
    minimum cost of allocating k units to the partitions processed so far.
    """
    min_cost, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_cost[units::-1] for units in range(len(min_cost))
        ]
        min_cost = np.array([option.min(axis=0) for option in options])
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
    remaining, allocated = np.full(min_cost.shape[1], len(min_cost) - 1), []
    for backpointer in reversed(backpointers):
        allocated.append(backpointer[remaining, np.arange(len(remaining))])
        remaining = remaining - allocated[-1]
    return [units - 1 for units in (remaining, *reversed(allocated))]


def _plan_partitions(
    fingerprints_df: DataFrame, total: int, max_distance: int
) -> list[BitPartition]:
    """Use the fewest bit partitions that need one bit flip each, or one more if its buckets are cheap to verify."""
    min_groups = max_distance // 2 + 1
    num_groups = (
        min_groups + 1
        if total <= _PROBE_COST * 2 ** (FINGERPRINT_BITS // (min_groups + 1))
        else min_groups
    )
    joint_probs = _aggregate_counts(
        fingerprints_df, _bit_cooccurrence_counts, (FINGERPRINT_BITS, FINGERPRINT_BITS)
    ) / max(total, 1)
    groups = group_correlated_bits(
        joint_probs - np.outer(np.diag(joint_probs), np.diag(joint_probs)), num_groups
    )
    chunks = [chunk for group in groups for chunk in _chunk_bits(group)]

    def count_values(values: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(_extract_bits(values, chunk), minlength=2**_HISTOGRAM_BITS)
                for chunk in chunks
            ]
        )

    frequencies = iter(
        _aggregate_counts(
            fingerprints_df, count_values, (len(chunks), 2**_HISTOGRAM_BITS)
        )
        / max(total, 1)
    )
    return [
        BitPartition(
            group,
            [
                _distance_histograms(next(frequencies), max_distance)
                for _ in _chunk_bits(group)
            ],
            is_first=index == 0,
        )
        for index, group in enumerate(groups)
    ]


def _aggregate_counts(
    fingerprints_df: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the fixed-shape count matrices that `count_fn` returns over all fingerprints."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(_fingerprints_as_uint64(batch)) for batch in batches),
            np.zeros(shape, np.int64),
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = np.zeros(shape)
    partial_counts_df = fingerprints_df.mapInArrow(
        aggregate_partition, "cell long, count long"
    )
    for cell, total in partial_counts_df.groupBy("cell").sum("count").collect():
        totals.flat[cell] = total
    return totals


def _bit_cooccurrence_counts(values: np.ndarray) -> np.ndarray:
    bits = (
        values[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64) & np.uint64(1)
    ).astype(float)
    return (bits.T @ bits).astype(np.int64)


def _chunk_bits(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + _HISTOGRAM_BITS]
        for start in range(0, len(bits), _HISTOGRAM_BITS)
    ]


def _extract_bits(values: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum(
        (values.view(np.int64) >> bit & 1) << position
        for position, bit in enumerate(bits)
    )


def _distance_histograms(frequencies: np.ndarray, max_distance: int) -> np.ndarray:
    histograms = np.zeros((max_distance + 1, len(frequencies)))
    histograms[0] = frequencies
    for bit in range(_HISTOGRAM_BITS):
        histograms[1:] += histograms[:-1, np.arange(len(frequencies)) ^ (1 << bit)]
    return histograms


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _generate_postings(
    partitions: list[BitPartition], total: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each fingerprint in its home bucket of every bit partition, and probe the buckets within its thresholds."""

    def build_postings(
        partition: BitPartition, values: np.ndarray, distance: int, is_probe: bool
    ) -> pa.RecordBatch:
        buckets, fingerprints = partition.buckets(values, distance)
        buckets, home_buckets, fingerprints = (
            arr.view(np.int64)
            for arr in (buckets, fingerprints | partition.others, fingerprints)
        )
        columns = [buckets, home_buckets, np.full(len(buckets), is_probe), fingerprints]
        return pa.record_batch(columns, ["bucket", "home", "is_probe", "fingerprint"])

    for values in map(_fingerprints_as_uint64, batches):
        allocation = allocate_thresholds(
            [partition.costs(values, total) for partition in partitions]
        )
        for partition, thresholds in zip(partitions, allocation):
            yield build_postings(partition, values, 0, False)
            for distance in range(thresholds.max() + 1):
                yield build_postings(
                    partition, values[thresholds >= distance], distance, True
                )


def _find_hot_buckets(
    fingerprints_df: DataFrame, partitions: list[BitPartition], tile_rows: int
) -> DataFrame:
    """Return home buckets large enough to cause skew, either directly or by probing neighbouring buckets."""
    home_buckets = [
        col("fingerprint").bitwiseOR(int(partition.others.view(np.int64)))
        for partition in partitions
    ]
    bucket_sizes_df = (
        fingerprints_df.select(explode(array(*home_buckets)).alias("home"))
        .groupBy("home")
        .count()
    )
    return bucket_sizes_df.filter(
        col("count") > tile_rows / len(partitions[0].bits)
    ).select("home")


def _tile_skewed_buckets(
    postings_df: DataFrame, hot_buckets_df: DataFrame, tile_rows: int
) -> DataFrame:
    """Split skewed buckets into a grid of tiles, so that each probe-entry pair occurs in exactly one tile.

    Only postings from hot home buckets are shuffled for counting. All other home buckets within one bit of a
    bucket together add roughly one tile's worth of rows to it.
    """
    is_probe = col("is_probe")
    slice_counts = [
        greatest(ceil(count_if(condition) / tile_rows), lit(1)).alias(name)
        for name, condition in (("entry_slices", ~is_probe), ("probe_slices", is_probe))
    ]
    grid_sizes_df = (
        lookup_join(postings_df, hot_buckets_df, ["home"], "left_semi")
        .groupBy("bucket")
        .agg(*slice_counts)
    )
    joined_df = lookup_join(
        postings_df,
        grid_sizes_df.filter("entry_slices > 1 OR probe_slices > 1"),
        ["bucket"],
    ).fillna(1)
    salted_df = joined_df.withColumns(
        {
            "own": expr(
                "pmod(xxhash64(fingerprint), IF(is_probe, probe_slices, entry_slices))"
            ),
            "other": expr(
                "explode(sequence(0L, IF(is_probe, entry_slices, probe_slices) - 1))"
            ),
        }
    )
    tile = when(is_probe, xxhash64("bucket", "own", "other")).otherwise(
        xxhash64("bucket", "other", "own")
    )
    return salted_df.select(tile.alias("tile"), "is_probe", "fingerprint")


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare probes with their tile's entries, which sort first. Only the last tile's entries carry across batches."""
    entry_tiles, entries = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        tiles, values = batch["tile"].to_numpy(), _fingerprints_as_uint64(batch)
        is_probe, carry_mask = (
            batch["is_probe"].to_numpy(zero_copy_only=False),
            entry_tiles == tiles[0],
        )
        entry_tiles = np.concatenate((entry_tiles[carry_mask], tiles[~is_probe]))
        entries = np.concatenate((entries[carry_mask], values[~is_probe]))
        starts, stops = (
            np.searchsorted(entry_tiles, tiles[is_probe], side)
            for side in ("left", "right")
        )
        probes = values[is_probe]
        candidate_counts = stops - starts
        for block in batch_by_size(candidate_counts, _PAIR_BATCH_SIZE):
            probe_indices, entry_indices = expand_ranges(
                starts[block], candidate_counts[block]
            )
            left = probes[block][probe_indices]
            right = entries[entry_indices]
            is_match = (np.bitwise_count(left ^ right) <= max_distance) & (
                left != right
            )
            yield _spanning_forest(
                left[is_match].view(np.int64), right[is_match].view(np.int64)
            )


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    endpoints = endpoints.reshape(2, len(left))
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"left": nodes[is_leaf], "right": nodes[roots[is_leaf]]})
