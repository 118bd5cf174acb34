"""Streaming file sources and helpers for processing micro-batches with ``foreachBatch``.

On restart, Spark replays the batch that was in progress. Every write in this package is either
idempotent or records its batch ID in the commit, so no data is lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparehouse.schemas import Table
from sparehouse.sources.files import escape_glob
from sparehouse.sources.scratch import staging_scope
from sparehouse.sources.stored import VersionedTable

# Approximate input size of each micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 << 30

# Use RocksDB because state that never expires must be stored on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_state_settings_lock = Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch whose ``rows`` can be read repeatedly until the batch completes."""

    number: int
    rows: DataFrame

    def is_new_to(self, table: VersionedTable) -> bool:
        """Return False if this is a replay of a batch already committed to the table."""
        return table.note().get("batch", -1) < self.number

    def append_once(self, table: VersionedTable, df: DataFrame) -> None:
        if self.is_new_to(table):
            table.append(df, batch=self.number)


def read_file_stream(
    spark: SparkSession, table: Table, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream rows from Parquet files arriving under a directory or glob pattern."""
    return (
        spark.readStream.schema(table.ddl)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def read_path_stream(
    spark: SparkSession, pattern: str, max_files: int = 1000
) -> DataFrame:
    """Stream the ``path`` of each file arriving under a directory or glob pattern, up to ``max_files`` per batch."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return spark.readStream.load(
        pattern, "binaryFile", schema, maxFilesPerTrigger=max_files
    ).select("path")


def read_commit_stream(table: VersionedTable) -> DataFrame:
    """Stream each committed ``version`` number of a versioned table, with the table path as ``source``."""
    commits = read_path_stream(
        table.spark, f"{escape_glob(table.path)}/_versions/*.json"
    )
    version = F.regexp_extract("path", r"(\d+)\.json$", 1).cast("bigint")
    return commits.select(F.lit(table.path).alias("source"), version.alias("version"))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream of order events by event ID. State never expires, so late events are not dropped."""
    return events.dropDuplicates(["event_id"])


def start_micro_batches(
    stream: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    table: VersionedTable,
    interval: str | None = None,
    output_mode: str = "append",
    stage: bool = True,
) -> StreamingQuery:
    """Call ``batch_handler`` for each micro-batch, triggering every ``interval`` or with ``availableNow`` if unset.

    The checkpoint is stored under the directory of ``table``, the query's target table.

    With ``stage``, each batch is first written to Parquet. Stateful operators then run only once, and joins in
    ``batch_handler`` run as batch queries, where Spark can split skewed keys. Streams with neither can skip staging.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(spark) as staging_dir:
            if stage:
                batch_df.write.parquet(f"{staging_dir}/rows")
                batch_df = spark.read.schema(batch_df.schema).parquet(
                    f"{staging_dir}/rows"
                )
            batch_handler(MicroBatch(batch_id, batch_df))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _apply_state_defaults(spark):
        return writer.start(checkpointLocation=f"{table.path}/_stream")


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs so that a new query inherits them."""
    with _state_settings_lock:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
