"""Batched shuffling of small integer records, with thousands of records per Spark row.

Shuffling a row costs about twenty bytes and a microsecond, several times the cost of an n-gram of word ids itself.
Records are therefore stored as the columns of a matrix whose first row holds the destination address, and records
with the same destination are shuffled as one compressed ``packet``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of packets per matrix. With more destinations, records are shuffled in multiple stages.
FAN_OUT = 512
MAX_BATCH_RECORDS = 1 << 20

RecordProducer = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]


def pack(records: np.ndarray) -> bytes:
    """Serialize records with frame-of-reference encoding and zstd compression.

    The header holds the matrix shape and each field's minimum and byte width. Deltas from the minimum follow,
    split into byte planes.
    """
    min_values = records.min(axis=1)
    deltas = np.ascontiguousarray(records - min_values[:, None], "<i8").view("<u8")
    widths = [
        (int(max_delta).bit_length() + 7) // 8 for max_delta in deltas.max(axis=1)
    ]
    planes = [
        field.view(np.uint8).reshape(-1, 8).T[:width].tobytes()
        for field, width in zip(deltas, widths)
    ]
    return zstandard.compress(
        b"".join(
            [np.array([*records.shape, *min_values, *widths], "<i8").tobytes(), *planes]
        ),
        1,
    )


def unpack(packet: pa.BinaryScalar) -> np.ndarray:
    raw = zstandard.decompress(packet.as_buffer())
    num_fields, num_records = np.frombuffer(raw, "<i8", 2).tolist()
    min_values, widths = np.frombuffer(raw, "<i8", 2 * num_fields, 16).reshape(2, -1)
    planes = iter(
        np.frombuffer(raw, np.uint8, offset=16 * (num_fields + 1)).reshape(
            -1, num_records
        )
    )
    deltas = np.zeros((num_fields, num_records, 8), np.uint8)
    for field, width in enumerate(widths):
        for byte in range(width):
            deltas[field, :, byte] = next(planes)
    return deltas.view("<i8")[:, :, 0] + min_values[:, None]


def hash_to_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each column of ``keys`` to a bucket using multiplicative hashing."""
    hashes = np.zeros(keys.shape[1], np.uint64)
    for field in keys:
        hashes = (hashes ^ (hashes >> 29) ^ field.view(np.uint64)) * np.uint64(
            0x9E3779B97F4A7C15
        )
    return ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort, using a much faster plain sort when the indices fit in the keys' unused bits."""
    index_bits = len(keys).bit_length()
    if keys.min(initial=0) < 0 or keys.max(initial=0) >> (63 - index_bits):
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def merged(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive matrices into batches large enough to split into packets efficiently."""
    buffer, num_records = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        num_records += matrix.shape[1]
        if num_records >= MAX_BATCH_RECORDS:
            yield np.hstack(buffer)
            buffer, num_records = [], 0
    if num_records:
        yield np.hstack(buffer)


def build_packets(
    rows: DataFrame, sender: RecordProducer, num_destinations: int
) -> DataFrame:
    """Pack the records that ``sender`` produces from ``rows`` into rows of destination ``address`` and ``packet``.

    ``num_destinations`` is the approximate number of addresses. Records from the same matrix with the same address
    stay together and in order.
    """
    total_fan_out = FAN_OUT
    while total_fan_out < num_destinations:
        packets = rows.mapInArrow(
            partial(_partition_into_packets, sender=sender, relays=total_fan_out),
            "address long, packet binary",
        )
        rows = packets.repartition(
            "address", F.crc32("packet") % -(-num_destinations // total_fan_out)
        )
        rows = rows.sortWithinPartitions("address")
        sender = _merge_relay_packets
        total_fan_out = total_fan_out * FAN_OUT
    return rows.mapInArrow(
        partial(_partition_into_packets, sender=sender), "address long, packet binary"
    )


def _merge_relay_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return merged(unpack(packet) for batch in batches for packet in batch["packet"])


def _partition_into_packets(
    batches: Iterator[pa.RecordBatch], sender: RecordProducer, relays: int | None = None
) -> Iterator[pa.RecordBatch]:
    for records in sender(batches):
        addresses = hash_to_buckets(records[:1], relays) if relays else records[0]
        order = stable_argsort(addresses)
        starts = np.flatnonzero(np.diff(addresses[order], prepend=-1))
        packets = [
            pack(part)
            for part in np.split(records.take(order, axis=1), starts, axis=1)[1:]
        ]
        yield pa.record_batch(
            {
                "address": addresses[order[starts]],
                "packet": pa.array(packets, pa.binary()),
            }
        )
