"""Staging and checkpointing of intermediate results on shared storage, where they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sparehouse.sources.files import TemporaryFolder

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session, whose tasks all see one disk, may leave that setting out.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or _create_local_temp_folder())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch folder."""
    return f"{get_scratch_folder(spark)}/{prefix}-{uuid4().hex}"


def eager_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly to avoid recomputing it downstream. Partitioning is preserved."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(
    df: DataFrame, compression: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to the scratch folder, and read it back.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size statistics.
    Prefer it for wide rows and for join inputs: Spark broadcasts the result if it is small, and can
    otherwise apply skew join optimization, which is unavailable when joining directly to an aggregate.
    """
    return write_and_reload(
        df, new_staging_path(df.sparkSession), compression, partition_by
    )


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path that is removed with the active ``staging_scope``, or else with the scratch folder."""
    return f"{_staging_folder.get() or get_scratch_folder(spark)}/staged-{uuid4().hex}"


def write_and_reload(
    df: DataFrame,
    path: str,
    compression: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet to a new folder, and read it back."""
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[str]:
    """Use a temporary folder for all ``stage_to_parquet`` calls inside the block, and delete it on exit.

    DataFrames built inside the block must be saved or shown before it ends. Versioned tables are not affected.
    """
    with TemporaryFolder(spark, get_scratch_folder(spark)) as folder:
        token = _staging_folder.set(folder)
        try:
            yield folder
        finally:
            _staging_folder.reset(token)


def _create_local_temp_folder() -> str:
    """Create a local temporary folder that is deleted when the process exits."""
    folder = tempfile.mkdtemp(prefix="sparehouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
