"""Near-duplicate document detection using SimHash fingerprints.

Grouping scans the text once and does not shuffle it. Fingerprints are deduplicated before the similarity
search, so a group of exact duplicates costs no more than a single document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count, isnull, struct
from xxhash import xxh64_intdigest

from wattledger.llm.arrays import expand_ranges
from wattledger.llm.frames import row_key, unique_column_name, text_bytes
from wattledger.llm.pigeonhole import TILE_ROWS, find_near_duplicate_edges
from wattledger.llm.texts import Texts, iter_chunks
from wattledger.operators.components import connected_components
from wattledger.operators.joins import lookup_join, skew_safe_join
from wattledger.sources.scratch import Saved

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the text's SimHash as a long, by bitwise majority vote over the XXH64 hashes of its shingles.

    Shingles are ASCII-lowercased word n-grams joined by spaces, including duplicates. A text with fewer than
    `shingle_size` words forms a single shingle. Ties resolve to 0, and null or blank text has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts, shingle_size)
                    for _, texts in iter_chunks(column)
                ]
            )
        )

    return simhash(text_bytes())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `fingerprint` and `component_id` for each input row.

    Two fingerprints are connected if their Hamming distance is at most `max_distance`, and `component_id` is
    the lowest ID in the connected component. Null and blank texts have fingerprint 0 and are matched like any
    other. Long texts are not truncated. Each row is fingerprinted from its own text, so duplicate rows get
    identical results. A row with a null ID still connects other rows, and its `component_id` is null only if
    every ID in its component is null.
    """
    return _assign_components(docs, shingle_size, max_distance, tile_rows).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep only the row with the lowest ID in each group from `find_near_duplicate_groups`.

    Null IDs sort last, and ties on ID are broken by text hash. Among rows with the same ID and text, an
    arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "key")
    sort_key = struct(isnull("doc_id"), "key")
    canonical_keys = (
        _assign_components(docs, shingle_size, max_distance, TILE_ROWS)
        .groupBy("root")
        .agg(F.min(sort_key)["key"].alias(key_col))
    )
    # Deduplicate and join on the same key so that the text is shuffled only once.
    deduped_df = docs.withColumn(key_col, row_key(text_bytes())).dropDuplicates(
        [key_col]
    )
    return deduped_df.join(
        canonical_keys.hint("shuffle_hash"), key_col, "left_semi"
    ).drop(key_col)


def _assign_components(
    docs: DataFrame, shingle_size: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's ID, `key`, fingerprint and component. `root` is the component's lowest fingerprint."""
    key = row_key(text_bytes()).alias("key")
    fingerprint_col = fingerprint(shingle_size).alias("fingerprint")
    hashed_df = Saved(docs.select("doc_id", key, fingerprint_col)).rows
    nodes = Saved(
        hashed_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("copies")
        )
    ).rows
    edges = find_near_duplicate_edges(nodes, max_distance, tile_rows)
    roots = connected_components(edges, "left", "right").withColumnRenamed(
        "node", "fingerprint"
    )
    labeled_nodes = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = labeled_nodes.groupBy("root").agg(
        F.min("first").alias("component_id"), F.sum("copies").alias("size")
    )
    duplicate_nodes = skew_safe_join(
        labeled_nodes, components.filter("size > 1"), ["root"], "inner"
    )
    joined_df = lookup_join(
        hashed_df,
        duplicate_nodes.select("fingerprint", "root", "component_id"),
        ["fingerprint"],
    )
    return joined_df.withColumns(
        {
            "root": coalesce("root", "fingerprint"),
            "component_id": coalesce("component_id", "doc_id"),
        }
    )


def _compute_fingerprints(texts: Texts, shingle_size: int) -> np.ndarray:
    words = texts.lower().words().single_spaced()
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    text_idx, first_words = expand_ranges(words.bounds[:-1], shingle_counts)
    last_words = np.minimum(first_words + shingle_size, words.bounds[text_idx + 1]) - 1
    data = words.texts.data.tobytes()
    shingle_spans = zip(
        words.starts[first_words].tolist(), words.ends[last_words].tolist()
    )
    hashes = np.array(
        [xxh64_intdigest(data[start:end], _SEED) for start, end in shingle_spans], "<u8"
    )
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
    ).view("<i8")
