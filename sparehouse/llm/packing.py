"""Bin packing of document pieces into training sequences: dominance reduction, then best-fit decreasing.

Pieces of equal length are interchangeable, so packing for the whole corpus is planned from a length histogram of at
most ``capacity`` entries, as patterns shared by many sequences. Spark then numbers the pieces and joins each to its
slot. Unlike packing each partition independently, this wastes no space at partition boundaries.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparehouse.llm.groups import number_rows_by_group
from sparehouse.sources.scratch import stage_to_parquet

_SLOTS_SCHEMA = pa.schema(
    dict.fromkeys(
        "length first stop per_sequence first_sequence first_offset".split(), "int64"
    )
)


class PackingPattern(NamedTuple):
    """A sequence layout, as ``runs`` of (length, piece count), and the number of ``sequences`` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to each row of ``doc_id``, ``piece`` and ``length``, keeping other columns.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Duplicate rows are placed separately.
    Rows without tokens get nulls, and a piece longer than ``capacity`` raises ``ValueError``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = F.greatest(F.col("length").cast("long"), F.lit(0)).alias("length")
    rows = stage_to_parquet(
        pieces.select("doc_id", "piece", length, F.struct("*").alias("row")),
        compression="zstd",
    )
    counts = np.zeros(capacity + 2, np.int64)
    for size, count in (
        rows.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    ):
        counts[size] = count
    if counts[-1]:
        raise ValueError(
            f"{counts[-1]} pieces are longer than a sequence of {capacity} tokens"
        )

    slots = pa.Table.from_pylist(
        [dict(zip(_SLOTS_SCHEMA.names, slot)) for slot in _plan_slots(counts[:-1])],
        _SLOTS_SCHEMA,
    )
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(slots).withColumnRenamed(
            "length", "slot_length"
        )
    )
    numbered = number_rows_by_group(rows, "length", ["doc_id", "piece"], "number")
    return numbered.join(
        slots,
        F.expr("length = slot_length AND first <= number AND number < stop"),
        "left",
    ).select(
        "row.*",
        F.expr("first_sequence + (number - first) div per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (number - first) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Apply dominance reduction (Martello and Toth, 1990) and return the fixed patterns and remaining counts.

    Each pattern is a set of up to three pieces that appears in some optimal packing. ``counts`` is the histogram of
    piece lengths from 0 to the capacity. Removing pieces only removes alternatives, so a dominant set is repeated
    as many times as the remaining counts allow.
    """
    remaining = np.concatenate([[0], counts[1:]])
    patterns, previous_count = [], -1
    while previous_count < len(patterns):
        previous_count = len(patterns)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[length]
                and (partners := _dominant_partners(length, remaining)) is not None
            ):
                runs = tuple(Counter([length, *partners]).items())
                patterns.append(
                    PackingPattern(
                        runs,
                        int(
                            min(
                                remaining[size] // num_pieces
                                for size, num_pieces in runs
                            )
                        ),
                    )
                )
                for size, num_pieces in runs:
                    remaining[size] -= num_pieces * patterns[-1].sequences
    return patterns, remaining


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Place each piece, longest first, in the fullest sequence that fits it. Identical placements are batched."""
    capacity = len(counts) - 1
    bins = [(capacity, PackingPattern((), int(counts.sum())))]
    for length in range(capacity, 0, -1):
        remaining = int(counts[length])
        while remaining:
            free_space, (runs, num_sequences) = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    PackingPattern((*runs, (length, per_sequence)), num_filled),
                ),
            )
            if num_filled < num_sequences:
                insort(
                    bins, (free_space, PackingPattern(runs, num_sequences - num_filled))
                )
            remaining -= per_sequence * num_filled
    return [pattern for _, pattern in bins if pattern.runs]


def _dominant_partners(length: int, counts: np.ndarray) -> list[int] | None:
    """Return the lengths of a dominant set of pieces to pack with this one, or None if no such set is found.

    A set is dominant if any other feasible set could be packed into the slots its pieces occupy.
    """
    free_space = len(counts) - 1 - length
    available_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available_counts, 3))
    if not len(candidates):
        return []
    longest = int(candidates[-1])
    if longest == free_space:
        return [longest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # At most two more pieces fit. For each candidate, find the longest earlier candidate that fits alongside it.
    partner_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (
        (candidates + candidates[partner_indices])[partner_indices >= 0] <= longest
    ).all():
        return [longest]
    longer_candidates = candidates[candidates > candidates[partner_indices[-1]]]
    if partner_indices[-1] >= 0 and (
        len(longer_candidates) < 2 or longer_candidates[:2].sum() > free_space
    ):
        return [longest, int(candidates[partner_indices[-1]])]
    return None


def _plan_slots(counts: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece numbers assigned to each run of each pattern, with pieces numbered in length order.

    Each length adds at most a few patterns, so the capacity bounds the number of slots regardless of corpus size.
    """
    fixed_patterns, remaining = reduce_by_dominance(counts)
    next_piece = (np.cumsum(counts) - counts).tolist()
    first_sequence = 0
    for runs, num_sequences in fixed_patterns + best_fit_decreasing(remaining):
        offset = 0
        for length, num_pieces in runs:
            yield length, next_piece[length], next_piece[
                length
            ] + num_pieces * num_sequences, num_pieces, first_sequence, offset
            next_piece[length] += num_pieces * num_sequences
            offset += num_pieces * length
        first_sequence += num_sequences
