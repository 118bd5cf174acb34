"""Sharded counting and lookup of integer keys in tables too large for a single task.

Keys are stored as matrix columns, and tables are hash-partitioned on the last two key fields. Each block of
documents sends each distinct key only once, so even the most frequent key does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparehouse.llm.packets import (
    merged,
    build_packets,
    stable_argsort,
    hash_to_buckets,
    unpack,
)

# Converts one row of a blocks table to a matrix.
BlockReader = Callable[[pa.StructScalar], np.ndarray]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize keys in sorted order. Return the first index of each distinct key and the inverse indices."""
    codes = keys[0]
    for field in keys[1:]:
        radix = int(field.max(initial=0)) + 1
        if int(codes.max(initial=0)) * radix * len(codes) >= 2**62:
            codes = distinct(codes[None])[1]
        codes = codes * radix + field
    order = stable_argsort(codes)
    codes = codes[order]
    is_first = np.ones(len(order), bool)
    inverse = np.empty_like(order)
    is_first[1:] = codes[1:] != codes[:-1]
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def reduce_by_shard(
    blocks: DataFrame,
    read_records: BlockReader,
    width: int,
    reducer: Callable[[int, np.ndarray], Iterable[np.ndarray]],
    column_names: Sequence[str],
    num_shards: int,
) -> DataFrame:
    """Shard the blocks' records by their first ``width`` fields and reduce each shard to the named columns."""

    def partition_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            _prepend_shard_ids(read_records(block), width, num_shards)
            for block in _iter_rows(batches)
        )

    def reduce_shard(group_key: tuple[pa.Scalar, ...], packets: pa.Table) -> pa.Table:
        records = np.hstack([unpack(packet)[1:] for packet in packets["packet"]])
        return pa.table(
            list(reducer(group_key[0].as_py(), records)), names=list(column_names)
        )

    schema = ", ".join(f"{name} long" for name in column_names)
    return (
        build_packets(blocks, partition_records, num_shards)
        .groupBy("address")
        .applyInArrow(reduce_shard, schema)
    )


def sharded_lookup(
    table: DataFrame,
    width: int,
    blocks: DataFrame,
    read_keys: BlockReader,
    num_shards: int,
) -> DataFrame:
    """Look up each block's keys in ``table`` and return packets addressed by ``block``. See ``read_lookup_results``.

    The first ``width`` columns of the table form its key. All of its columns must be 64 bits wide.
    """

    def partition_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        matrices = (
            np.stack([column.to_numpy().view(np.int64) for column in batch.columns])
            for batch in batches
        )
        return (
            _prepend_shard_ids(records, width, num_shards)
            for records in merged(matrices)
        )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for block in _iter_rows(batches):
            keys = read_keys(block)
            yield np.vstack(
                [
                    _assign_shards(keys, num_shards),
                    np.full(keys.shape[1], block["block"].as_py()),
                    keys,
                ]
            )

    entries_df = build_packets(table, partition_entries, num_shards)
    requests_df = build_packets(blocks, build_requests, num_shards)
    combined_df = entries_df.withColumn("asks", F.lit(False)).union(
        requests_df.withColumn("asks", F.lit(True))
    )
    probe = partial(_probe_shards, width=width, values=len(table.columns) - width)
    partitioned_df = combined_df.repartition("address").sortWithinPartitions(
        "address", "asks"
    )
    return build_packets(
        partitioned_df, lambda batches: merged(probe(batches)), num_shards
    )


def read_lookup_results(
    keys: np.ndarray, packets: Iterable[pa.BinaryScalar], num_shards: int
) -> np.ndarray:
    """Return the values for a block's keys in input order, with zeros for keys missing from the table."""
    results = np.hstack([unpack(packet)[1:] for packet in packets])
    # Each shard returns results in request order, so the keys do not need to be shuffled back.
    indices = np.empty(keys.shape[1], np.int64)
    indices[stable_argsort(_assign_shards(keys, num_shards))] = stable_argsort(
        results[0]
    )
    return results[1:].take(indices, axis=1)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return hash_to_buckets(keys[-2:], num_shards)


def _prepend_shard_ids(records: np.ndarray, width: int, num_shards: int) -> np.ndarray:
    return np.vstack([_assign_shards(records[:width], num_shards), records])


def _probe_shards(
    batches: Iterator[pa.RecordBatch], width: int, values: int
) -> Iterator[np.ndarray]:
    """Index each shard's entries, which must arrive first, then probe the index with its streamed lookup requests."""
    for _, shard_rows in groupby(
        _iter_rows(batches), key=lambda row: row["address"].as_py()
    ):
        index = None
        for is_request, rows in groupby(
            shard_rows, key=lambda row: row["asks"].as_py()
        ):
            matrices = (unpack(row["packet"]) for row in rows)
            if not is_request:
                index = _KeyIndex(np.hstack(list(matrices))[1:], width)
                continue
            for requests in merged(matrices):
                results = (
                    index.find(requests[2:])
                    if index
                    else np.zeros((values, requests.shape[1]), np.int64)
                )
                yield np.vstack([requests[1], requests[0], results])


class _KeyIndex:
    """Exact-match index on composite keys. Each level assigns ids to key prefixes one field longer than the last."""

    def __init__(self, entries: np.ndarray, width: int) -> None:
        self._radix = int(entries[1:width].max(initial=0)) + 2
        self._levels, prefix_ids = [], None
        for field in entries[:width]:
            codes = self._extended(prefix_ids, field)
            first_indices, prefix_ids = distinct(codes[None])
            self._levels.append(codes[first_indices])
        self._values = np.pad(
            entries[width:].take(first_indices, axis=1), ((0, 0), (0, 1))
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        prefix_ids = None
        for level, field in zip(self._levels, keys):
            codes = self._extended(prefix_ids, field)
            indices = np.searchsorted(level, codes)
            prefix_ids = np.where(
                level.take(indices, mode="clip") == codes, indices, -1
            )
        return self._values.take(prefix_ids, axis=1)

    def _extended(self, prefix_ids: np.ndarray | None, field: np.ndarray) -> np.ndarray:
        return (
            field
            if prefix_ids is None
            else prefix_ids * self._radix + np.minimum(field, self._radix - 1)
        )
