"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place deletes the old rows before the new ones exist, so an interrupted
job loses data and a table cannot be the input of its own update. Instead, each write goes to a new
folder, and a small numbered manifest then lists the folders that make up the table::

    sales_mart/_data/write=3f2a.../order_month=2026-05-01/part-....parquet
    sales_mart/_versions/0000000002.json

Readers use the latest manifest, so they never see a partial write. Reading the table folder directly
finds no files, rather than mixing all versions. A table supports one writer at a time. Nothing is
deleted here; ``unused_folders`` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sparehouse.functions.periods import Day
from sparehouse.schemas import DELETED_COLUMN
from sparehouse.sources import views
from sparehouse.sources.files import Folder

logger = logging.getLogger(__name__)

# Spark's name for the partition of rows whose partition column is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. ``note`` is commit metadata identifying the run or batch that wrote it."""

    column_types: dict[str, str]
    folders: list[str]
    partition_by: str | None = None
    note: dict[str, object] = field(default_factory=dict)


class VersionedTable:
    """A versioned Parquet table, optionally partitioned by one date column that is recorded in the manifest."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._data = f"{path}/_data"
        self._versions = Folder(spark, f"{path}/_versions")

    @property
    def partition_by(self) -> str | None:
        return self._partition_by or (
            self.current().partition_by if self.exists() else None
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._versions.has(_version_filename(1))

    def current(self) -> TableVersion:
        """Return the latest committed version."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self._version(self._next_number() - 1)

    def note(self) -> dict[str, object]:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        return self.current().note if self.exists() else {}

    def read(self) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later writes. Supports partition pruning."""
        return self._read(self.current())

    def read_partitions(self, values: Collection[Day]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        version = self.current()
        suffixes = self._partition_names(values)
        return self._read(
            replace(
                version,
                folders=[
                    folder for folder in version.folders if folder.endswith(suffixes)
                ],
            )
        )

    def read_or(self, default_df: DataFrame) -> DataFrame:
        """Read the current version, or return ``default_df`` if the table does not exist yet."""
        return self.read() if self.exists() else default_df

    def changes(self, from_version: int, to_version: int) -> tuple[DataFrame, bool]:
        """Return the rows appended between two versions, and a flag indicating a full refresh.

        If any rows were rewritten in between, or ``from_version`` is 0, returns all rows of ``to_version`` and True.
        """
        old_folders = set(self._version(from_version).folders) if from_version else None
        version = self._version(to_version)
        if old_folders is None or not old_folders.issubset(version.folders):
            return self._read(version), True
        return (
            self._read(
                replace(
                    version,
                    folders=[
                        name for name in version.folders if name not in old_folders
                    ],
                )
            ),
            False,
        )

    def stage(self, df: DataFrame) -> TableVersion:
        """Write ``df`` as an uncommitted version, invisible to readers until it is passed to ``commit``."""
        write_dir = f"write={uuid4().hex}"
        column = self.partition_by
        # Ignore the recorded partition column if the new schema lacks it, e.g. when a load replaces a ledger.
        column = column if column in df.columns else self._partition_by
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        (df.hint("rebalance", column) if column else df).write.parquet(
            f"{self._data}/{write_dir}", partitionBy=column
        )
        return TableVersion(
            dict(df.dtypes),
            self._partition_folders(write_dir) if column else [write_dir],
            column,
        )

    def commit(self, version: TableVersion, **note: object) -> None:
        """Commit ``version`` as the current version and refresh the table's catalog views."""
        version_number = self._next_number()
        self._versions.create_text(
            _version_filename(version_number),
            json.dumps(asdict(replace(version, note=note))),
        )
        logger.info("Stored version %d of %s", version_number, self.path)
        view_registry = Folder(self.spark, f"{self.path}/_views")
        for view in view_registry.names():
            if views.get_view_source(self.spark, view) == self._versions.uri():
                self.show_as(view, json.loads(view_registry.read_text(view)))

    def show_as(self, view: str, columns: Sequence[str]) -> None:
        """Register ``columns`` of the non-deleted rows as the catalog view ``DATABASE.NAME``, refreshed on commit."""
        view_registry = Folder(self.spark, f"{self.path}/_views")
        version = self.current()
        if not view_registry.has(view):
            view_registry.create_text(view, json.dumps(list(columns)))
        column_types = {name: version.column_types[name] for name in columns}
        active_filter = (
            f"NOT {DELETED_COLUMN}"
            if DELETED_COLUMN in version.column_types
            else "true"
        )
        query = views.build_files_query(
            Folder(self.spark, self._data).uri(),
            version.folders,
            column_types,
            active_filter,
        )
        views.replace_view(self.spark, view, query, source=self._versions.uri())

    def overwrite(self, df: DataFrame, **note: object) -> None:
        """Replace all rows. ``df`` may be derived from this table."""
        self.commit(self.stage(df), **note)

    def append(self, df: DataFrame, **note: object) -> None:
        """Append ``df`` without rewriting existing files. Its columns and types must match the table's."""
        self.replace_partitions(df, [], **note)

    def replace_partitions(
        self, df: DataFrame, values: Collection[Day], **note: object
    ) -> None:
        """Drop the partitions in ``values`` and append ``df``. Other files are left unchanged."""
        base_version = (
            self.current()
            if self.exists()
            else TableVersion(dict(df.dtypes), [], self._partition_by)
        )
        if base_version.column_types != dict(df.dtypes):
            raise ValueError(
                f"{self.path} has the columns {base_version.column_types}, not {dict(df.dtypes)}"
            )
        dropped_suffixes = self._partition_names(values)
        retained_folders = [
            folder
            for folder in base_version.folders
            if not folder.endswith(dropped_suffixes)
        ]
        self.commit(
            replace(base_version, folders=retained_folders + self.stage(df).folders),
            **note,
        )

    def compact(self) -> None:
        """Compact the small files left by repeated appends, preserving the rows and commit metadata."""
        self.overwrite(self.read(), **self.note())

    def unused_folders(self) -> list[str]:
        """List folders left by superseded or interrupted writes. Call only when no write is in progress."""
        active_folders = set(self.current().folders)
        write_dirs = Folder(self.spark, self._data).names()
        all_folders = (
            folder
            for write_dir in write_dirs
            for folder in self._partition_folders(write_dir) or [write_dir]
        )
        return [
            f"{self._data}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _version(self, version_number: int) -> TableVersion:
        return TableVersion(
            **json.loads(self._versions.read_text(_version_filename(version_number)))
        )

    def _next_number(self) -> int:
        """Find the next version number by exponential search.

        Versions are consecutive from 1, so this takes few lookups even for a streaming table with many commits.
        """

        def is_unused(version_number: int) -> bool:
            return not self._versions.has(_version_filename(version_number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
        )

    def _partition_names(self, values: Collection[Day]) -> tuple[str, ...]:
        column = self.partition_by
        return tuple(f"/{column}={value or _NULL_PARTITION}" for value in values)

    def _partition_folders(self, write_dir: str) -> list[str]:
        names = Folder(self.spark, f"{self._data}/{write_dir}").names()
        return [f"{write_dir}/{name}" for name in names if "=" in name]

    def _read(self, version: TableVersion) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in version.column_types.items()
        )
        reader = self.spark.read.schema(f"{schema}, write string").option(
            "basePath", self._data
        )
        return reader.parquet(
            *(f"{self._data}/{folder}" for folder in version.folders)
        ).select(*version.column_types)


def _version_filename(version_number: int) -> str:
    return f"{version_number:010d}.json"
