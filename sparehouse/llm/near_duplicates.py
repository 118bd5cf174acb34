"""Near-duplicate removal by exact, tiled comparison of SimHash fingerprints.

Flipping a bit changes a fingerprint's popcount by one, so pairs of tiles whose popcounts differ by more than
the Hamming radius cannot contain a match and are pruned. The same bound applies to the sum of per-segment
popcount differences. Larger corpora are therefore partitioned on more segments, which keeps the cost far below
an all-pairs comparison: about a third of the pairs with one segment, 1 in 3,000 with eight. The matches do not
depend on the number of segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.functions.columns import ColumnOrName
from sparehouse.llm.groups import join_tiles, build_tiles
from sparehouse.llm.simhash import (
    FINGERPRINT_BITS,
    bit_masks,
    find_component_representatives,
    majority_bits,
    shingle_hashes,
)
from sparehouse.llm.texts import wrap_with_document_key, text_or_empty
from sparehouse.sources.scratch import stage_to_parquet

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# Performance tuning only. More segments help while cells stay within these row and neighbour limits.
TILE_ROWS = 512
MIN_CELL_ROWS = 128
MAX_NEIGHBOUR_CELLS = 1024


def simhash_fingerprint(
    text: ColumnOrName, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingle hashes, counting duplicates.

    A text without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        hashes_by_text = (shingle_hashes(text.as_py(), shingle_words) for text in texts)
        return pa.array(
            [majority_bits(hashes, np.ones(len(hashes))) for hashes in hashes_by_text],
            pa.int64(),
        )

    return fingerprint(text_or_empty(text).cast("binary"))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within Hamming distance ``radius`` share an edge, and ``component_id`` is the smallest id in the
    connected component. It is null only if all ids in the component are null. Null and empty texts have
    fingerprint 0 and are matched like any other text. Other columns are ignored.
    """
    grouped = _with_representatives(documents, shingle_words, radius)
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns."""
    is_representative = F.col("doc_id").eqNullSafe(F.col("leader.doc_id")) & (
        F.col("fingerprint") == F.col("leader.fingerprint")
    )
    representatives = _with_representatives(documents, shingle_words, radius).filter(
        is_representative
    )
    retained_keys = stage_to_parquet(
        representatives.groupBy("fingerprint")
        .agg(F.min("document").alias("document"))
        .drop("fingerprint")
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    deduplicated = (
        wrap_with_document_key(documents)
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return deduplicated.join(retained_keys, "document", "left_semi").select("row.*")


def find_edges_by_tile(
    fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    num_segments: int | None = None,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all ``fingerprint`` pairs within the radius.

    Each pair of tiles emits at most one row per fingerprint, regardless of edge density.
    """
    distinct = stage_to_parquet(fingerprints.select("fingerprint").dropna().distinct())
    num_segments = num_segments or _choose_segment_count(distinct.count(), radius)
    popcounts = (
        F.bit_count(F.col("fingerprint").bitwiseAND(mask)).cast("long")
        for mask in bit_masks(num_segments)
    )
    cell_id = sum(
        popcount * place_value
        for popcount, place_value in zip(popcounts, _cell_place_values(num_segments))
    )
    tiles = stage_to_parquet(
        build_tiles(
            distinct.withColumn("cell", cell_id), ["cell"], "fingerprint", TILE_ROWS
        )
    )

    offsets = F.explode(F.lit(_neighbour_cell_offsets(num_segments, radius))).alias(
        "step"
    )
    probe_tiles = tiles.select("*", offsets).withColumn(
        "cell", F.col("cell") + F.col("step")
    )
    pairs = join_tiles(probe_tiles, tiles, ["cell"]).filter(
        "left.step > 0 OR left.tile <= right.tile"
    )
    pairs = pairs.select(
        F.col("left.members").alias("a"), F.col("right.members").alias("b")
    )
    return pairs.mapInArrow(partial(_compare_tiles, radius=radius), "a long, b long")


def _with_representatives(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    fingerprint = simhash_fingerprint("row.text", shingle_words).alias("fingerprint")
    fingerprints = stage_to_parquet(
        wrap_with_document_key(documents).select("document", "row.doc_id", fingerprint)
    )
    return fingerprints.join(
        find_component_representatives(
            fingerprints, find_edges_by_tile(fingerprints, radius)
        ),
        "fingerprint",
    )


def _cell_place_values(num_segments: int) -> list[int]:
    """Return the place values used to encode per-segment popcounts as the digits of a cell id."""
    return [
        (-(-FINGERPRINT_BITS // num_segments) + 1) ** index
        for index in range(num_segments)
    ]


def _neighbour_cell_offsets(num_segments: int, radius: int) -> list[int]:
    """Return the non-negative cell id offsets reachable with at most ``radius`` bit flips."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * place_value
            for offset in offsets
            for place_value in _cell_place_values(num_segments)
            for sign in (-1, 1)
        }
    return sorted(offset for offset in offsets if offset >= 0)


def _choose_segment_count(num_fingerprints: int, radius: int) -> int:
    for num_segments in range(2, 17):
        bits = FINGERPRINT_BITS // num_segments
        collision_prob = (comb(2 * bits, bits) / 4**bits) ** num_segments
        if (
            num_fingerprints * collision_prob < MIN_CELL_ROWS
            or len(_neighbour_cell_offsets(num_segments, radius)) > MAX_NEIGHBOUR_CELLS
        ):
            return num_segments - 1
    return num_segments


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for left_tile, right_tile in zip(batch["a"], batch["b"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            within_radius = (
                np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
            )
            if within_radius.any():
                left_indices, right_indices = np.nonzero(within_radius)
                edges.append(
                    _spanning_edges(
                        np.stack([left[left_indices], right[right_indices]])
                    )
                )
        if edges:
            yield pa.record_batch(list(np.hstack(edges)), names=["a", "b"])


def _spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce edges to a spanning forest that connects each fingerprint to the smallest one in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        roots = roots[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
