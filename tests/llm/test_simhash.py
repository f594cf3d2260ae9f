"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparison import plan_of
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_edge_case_docs,
    make_docs_df,
    lower_ascii,
    split_words,
    with_conflicting_columns,
)
from wattledger.llm.pigeonhole import (
    BitPartition,
    allocate_thresholds,
    group_correlated_bits,
    find_near_duplicate_edges,
)
from wattledger.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def reference_components(fingerprints, max_distance):
    return find_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_clusters(docs):
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    components = reference_components({fingerprint for _, fingerprint in rows}, 3)
    min_doc_ids = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in sorted(
            (r for r in rows if r[0] is not None), reverse=True
        )
    }
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in rows
    ]


def test_groups_match_brute_force(either_spark):
    docs = generate_edge_case_docs()
    rows = find_near_duplicate_groups(
        with_conflicting_columns(
            make_docs_df(either_spark, docs), "fingerprint", "component_id"
        )
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in rows
    ) == Counter(reference_clusters(docs))
    assert len({row.fingerprint for row in rows}) > len(
        {row.component_id for row in rows}
    )


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(3, 4096), (3, 25), (0, 25), (1, 25), (6, 200)]
)
def test_sparse_edges_yield_same_components_as_brute_force(
    strained_spark, spark, distance, tile_rows
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)]
    sparse_clusters = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for centre in centres
        for n in range(6)
    ]
    dense_cluster = [centres[0] ^ rng.getrandbits(9) << 20 for _ in range(300)]
    fingerprints = {
        value - 2**63 for value in (*sparse_clusters, *dense_cluster, 0, 2**64 - 1)
    }
    session = strained_spark if distance == 1 else spark
    fingerprints_df = session.createDataFrame(
        [[value] for value in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, distance, tile_rows).collect()
    assert find_components(fingerprints, edges) == reference_components(
        fingerprints, distance
    )
    assert tile_rows < 4096 or len(edges) < 3 * len(fingerprints)


@pytest.mark.parametrize("probe_cost", [128, 0])
def test_finds_isolated_pairs_in_either_direction_with_two_or_three_bit_partitions(
    spark, monkeypatch, probe_cost
):
    monkeypatch.setattr("wattledger.llm.pigeonhole._PROBE_COST", probe_cost)
    rng = random.Random(0)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), count))
        for count in (1, 2, 3, 4) * 500
    ]
    pairs = [
        (value - 2**63, (value ^ mask) - 2**63)
        for mask in flip_masks
        for value in [rng.getrandbits(64)]
    ]
    fingerprints_df = spark.createDataFrame(
        [[value] for pair in pairs for value in pair], "fingerprint long"
    )
    expected = {frozenset(pair) for pair in pairs if hamming_distance(*pair) <= 3}
    assert (
        set(map(frozenset, find_near_duplicate_edges(fingerprints_df, 3).collect()))
        == expected
    )


def test_first_bit_partition_probes_only_lower_buckets():
    fingerprints = np.array([0b0110], np.uint64)
    probed_buckets = [
        BitPartition([0, 1, 2, 3], [], is_first).buckets(fingerprints, 1)[0] % 16
        for is_first in (False, True)
    ]
    assert list(map(sorted, probed_buckets)) == [
        [0b0010, 0b0100, 0b0111, 0b1110],
        [0b0010, 0b0100],
    ]


def test_thresholds_minimize_cost_under_sum_constraint():
    costs = list(np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1))
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row, actual in enumerate(zip(*allocate_thresholds(costs))):
        total_costs = {
            allocation: sum(
                cost[threshold + 1, row] for cost, threshold in zip(costs, allocation)
            )
            for allocation in valid_allocations
        }
        assert actual == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = (rng.random((2000, 3)) < 0.5)[:, np.arange(12) % 3] ^ (
        rng.random((2000, 12)) < 0.1
    )
    groups = group_correlated_bits(np.cov(bits.T), 3)
    assert sorted(map(sorted, groups)) == [[0, 3, 6, 9], [1, 4, 7, 10], [2, 5, 8, 11]]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = generate_edge_case_docs()
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(make_docs_df(spark, docs))
    ).collect()
    min_doc_ids = {
        fingerprint: min_doc_id
        for _, fingerprint, min_doc_id in reference_clusters(docs)
    }
    components = reference_components(min_doc_ids, 3)
    expected = {
        (components[fingerprint], min_doc_id)
        for fingerprint, min_doc_id in min_doc_ids.items()
    }
    assert Counter(
        (components[reference_fingerprint(row.text)], row.doc_id)
        for row in deduplicated_rows
    ) == Counter(expected)
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_drop_near_duplicates_shuffles_text_once(spark, small_archive):
    plan_nodes = plan_of(
        drop_near_duplicates(spark.read.parquet(f"{small_archive}/documents.parquet"))
    ).split("\n\n")
    assert (
        len(
            [
                node
                for node in plan_nodes
                if "hashpartitioning" in node and "first#" in node
            ]
        )
        == 1
    )
    assert not [
        node for node in plan_nodes if "hashpartitioning" in node and "text#" in node
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).collect() == []
