"""Weighted SimHash document fingerprints and near-duplicate search using permuted block tables.

See Charikar (2002) for the fingerprint and Manku, Jain and Das Sarma (2007) for the tables.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import ColumnOrName, as_column
from sparehouse.llm.groups import build_tiles
from sparehouse.llm.simhash import (
    FINGERPRINT_BITS,
    bit_masks,
    find_component_representatives,
    majority_bits,
    shingle_hashes,
)
from sparehouse.sources.scratch import stage_to_parquet

SHINGLE_WORDS = 2
MAX_HAMMING_DISTANCE = 3

# Performance tuning only; these do not affect results.
TILE_ROWS = 256
MAX_TABLES = 128


def weighted_simhash(text: ColumnOrName, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash of the full text, independent of the corpus. Null and empty texts hash to 0.

    Each shingle of ``shingle_size`` words contributes to every bit with the sublinear term frequency weight
    1 + floor(log2(occurrences)), so that a frequently repeated phrase does not dominate the fingerprint.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("").cast(pa.large_binary())
        shingle_counts = (
            np.unique(shingle_hashes(text.as_py(), shingle_size), return_counts=True)
            for text in texts
        )
        return pa.array(
            [
                majority_bits(hashes, np.frexp(counts)[1])
                for hashes, counts in shingle_counts
            ],
            pa.int64(),
        )

    return fingerprint(text)


def hamming_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Count the bits that differ between two fingerprints."""
    return F.bit_count(as_column(left).bitwiseXOR(as_column(right)))


def hamming_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_similar_pairs(
    fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    num_blocks: int | None = None,
) -> DataFrame:
    """Return each distinct ``fingerprint`` pair ``a`` < ``b`` within the Hamming radius, with its ``distance``.

    Fingerprints are split into ``num_blocks`` bit blocks, and a matching pair differs in at most ``radius`` of them.
    One table is built for each way to exclude that many blocks, keyed by the remaining blocks. By default, keys are
    long enough to separate unrelated fingerprints. Skewed keys are compared in tiles.
    """
    distinct_fingerprints = stage_to_parquet(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    num_blocks = num_blocks or _choose_block_count(
        distinct_fingerprints.count(), radius
    )
    if not 0 <= radius < num_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"A radius of {radius} bits cannot be searched with {num_blocks} blocks"
        )
    masks = F.lit(
        [
            sum(key_blocks)
            for key_blocks in combinations(bit_masks(num_blocks), num_blocks - radius)
        ]
    )
    entries = distinct_fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    )
    entries = entries.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    tiles = stage_to_parquet(
        build_tiles(entries, ["mask", "key"], "fingerprint", TILE_ROWS).filter(
            "tiles > 1 OR size(members) > 1"
        )
    )

    def should_emit_pair(a: Column, b: Column) -> Column:
        first_matching_mask = F.get(
            F.filter(masks, lambda mask: a.bitwiseXOR(b).bitwiseAND(mask) == 0), 0
        )
        return (
            (a < b)
            & (hamming_distance(a, b) <= radius)
            & (first_matching_mask == F.col("mask"))
        )

    def build_pairs(a: Column) -> Column:
        return F.transform(
            F.filter("others", lambda b: should_emit_pair(a, b)),
            lambda b: F.struct(a.alias("a"), b.alias("b")),
        )

    tile_index = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    replicated_tiles = tiles.select(
        "mask", "key", tile_index, F.col("members").alias("others")
    )
    pairs = tiles.join(replicated_tiles, ["mask", "key", "tile"]).select(
        F.inline(F.flatten(F.transform("members", build_pairs)))
    )
    return pairs.withColumn("distance", hamming_distance("a", "b"))


def cluster_by_fingerprint(
    documents: DataFrame, radius: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Cluster rows with ``doc_id`` and ``fingerprint`` columns, adding ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows within the Hamming radius, including duplicates, and ``class_id`` is the minimum
    ``doc_id`` in the connected component. Both are null for a null fingerprint. Identical fingerprints are counted
    rather than expanded into pairs.
    """
    fingerprinted_docs = documents.select("doc_id", "fingerprint").filter(
        "fingerprint IS NOT NULL"
    )
    fingerprint_counts = stage_to_parquet(
        fingerprinted_docs.groupBy("fingerprint").count()
    )
    edges = stage_to_parquet(
        find_similar_pairs(fingerprint_counts, radius).select("a", "b")
    )
    symmetric_edges = edges.union(edges.select("b", "a")).toDF("fingerprint", "other")
    neighbour_counts = (
        symmetric_edges.join(fingerprint_counts.toDF("other", "count"), "other")
        .select(*fingerprint_counts.columns)
        .union(fingerprint_counts)
    )
    degrees = neighbour_counts.groupBy("fingerprint").agg(
        (F.sum("count") - 1).alias("n_links")
    )
    components = find_component_representatives(fingerprinted_docs, edges).select(
        "fingerprint", F.col("leader.doc_id").alias("class_id")
    )
    base_docs = documents.drop("class_id", "n_links")
    cluster_lookup = stage_to_parquet(components.join(degrees, "fingerprint"))
    return base_docs.join(cluster_lookup, "fingerprint", "left").select(
        base_docs["*"], "class_id", "n_links"
    )


def _choose_block_count(num_fingerprints: int, radius: int) -> int:
    num_blocks = radius + 1
    while (
        2 ** (FINGERPRINT_BITS * (num_blocks - radius) / num_blocks)
        < 4 * num_fingerprints
        and comb(num_blocks + 1, radius) <= MAX_TABLES
    ):
        num_blocks += 1
    return num_blocks
