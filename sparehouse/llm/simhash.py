"""SimHash utilities shared by document fingerprinting and near-duplicate removal."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import ColumnOrName
from sparehouse.operators.graph import connected_components
from sparehouse.sources.scratch import stage_to_parquet

FINGERPRINT_BITS = 64
HASH_SEED = 42

_VOTE_BATCH_SIZE = 1 << 15


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of ``shingle_size`` words, ASCII-lowercased and joined by single spaces.

    A shorter text yields one shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_size, len(words))))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )


def majority_bits(hashes: np.ndarray, weights: np.ndarray) -> int:
    """Compute a signed 64-bit SimHash by weighted majority vote on each bit. Ties leave the bit unset."""
    votes = np.zeros(FINGERPRINT_BITS)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        batch = slice(start, start + _VOTE_BATCH_SIZE)
        bits = np.unpackbits(hashes[batch].view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        votes += weights[batch].astype(float) @ bits
    return int(np.packbits(2 * votes > weights.sum(), bitorder="little").view("<i8")[0])


def bit_masks(num_bands: int) -> list[int]:
    """Return signed 64-bit masks that split a fingerprint into ``num_bands`` contiguous bands of near-equal width."""
    bounds = [FINGERPRINT_BITS * index // num_bands for index in range(num_bands + 1)]
    return [
        ((1 << high) % (1 << FINGERPRINT_BITS)) - (1 << low)
        for low, high in zip(bounds, bounds[1:])
    ]


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.format_string("%016x", fingerprint)


def find_component_representatives(documents: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each document ``fingerprint`` to the representative (``leader``) of its connected component.

    The representative is a struct holding the smallest ``doc_id`` (nulls last) and that document's ``fingerprint``.
    """
    candidate = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint")
    min_doc_ids = documents.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    members = min_doc_ids.join(
        connected_components(edges).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    members = stage_to_parquet(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = stage_to_parquet(
        members.groupBy("component").agg(F.min(candidate).alias("leader"))
    )
    return stage_to_parquet(
        members.join(representatives, "component").select("fingerprint", "leader")
    )
