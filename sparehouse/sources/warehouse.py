"""Typed access to the tables in a warehouse folder."""

from __future__ import annotations

import re
from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from sparehouse import schemas
from sparehouse.schemas import Table
from sparehouse.session import run_concurrently
from sparehouse.sources.files import Folder
from sparehouse.sources.scratch import new_scratch_path
from sparehouse.sources.stored import VersionedTable
from sparehouse.sources.views import create_database


def _table_property(table: Table) -> property:
    return property(lambda self: self.read(table), doc=f"The ``{table.name}`` table.")


class Warehouse:
    """A folder that holds each table as plain ``NAME.parquet`` or as the versioned table ``NAME``.

    Jobs write versioned tables, so the output folder of a load is a valid input for any report, and a job
    with the same input and output folder updates the warehouse in place. If ``base`` is set, reads fall
    back to it for tables that have not been written here yet.
    """

    locations = _table_property(schemas.LOCATIONS)
    suppliers = _table_property(schemas.SUPPLIERS)
    customers = _table_property(schemas.CUSTOMERS)
    skus = _table_property(schemas.SKUS)
    sales = _table_property(schemas.SALES)
    returns = _table_property(schemas.RETURNS)
    snapshots = _table_property(schemas.SNAPSHOTS)
    csv_lines = _table_property(schemas.CSV_LINES)
    order_events = _table_property(schemas.ORDER_EVENTS)
    return_requests = _table_property(schemas.RETURN_REQUESTS)
    stock_counts = _table_property(schemas.STOCK_COUNTS)
    offers = _table_property(schemas.OFFERS)

    def __init__(
        self, spark: SparkSession, path: str, base: Warehouse | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.base = base

    @classmethod
    def for_output(
        cls, spark: SparkSession, path: str | None, base: Warehouse | None = None
    ) -> Warehouse:
        """Return a job's output warehouse at ``path``, defaulting to a new scratch folder on shared storage."""
        return cls(spark, path or new_scratch_path(spark, "output"), base)

    def stored(self, name: str, partition_by: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{name}", partition_by)

    def read(self, table: Table) -> DataFrame:
        """Read a table's declared columns. A versioned table takes precedence over plain Parquet of the same name."""
        versioned_table = self.stored(table.name)
        if versioned_table.exists():
            return get_active_rows(versioned_table.read(), table)
        return (
            self.base.read(table)
            if self.base
            else self.spark.read.schema(table.ddl).parquet(self._plain(table))
        )

    def read_all(
        self, tables: Iterable[Table] = schemas.WAREHOUSE_TABLES
    ) -> dict[Table, DataFrame]:
        return {table: self.read(table) for table in tables}

    def fingerprint(self, tables: Iterable[Table] = schemas.WAREHOUSE_TABLES) -> str:
        """Return a short hash that changes whenever any of the tables is written to. Reads only metadata."""

        def get_table_state(table: Table) -> object:
            versioned_table = self.stored(table.name)
            if versioned_table.exists():
                return versioned_table.current().folders
            return (
                self.base.fingerprint([table])
                if self.base
                else Folder(self.spark, self._plain(table)).stamp()
            )

        return sha256(
            repr([get_table_state(table) for table in tables]).encode()
        ).hexdigest()[:16]

    def create_views(self) -> None:
        """Register the current snapshot of each of the seven tables as a temporary view of the same name."""
        for table, df in self.read_all().items():
            df.createOrReplaceTempView(table.name)

    def register(self, database: str | None = None) -> str:
        """Register the seven versioned tables as views in a Spark catalog database, and return its name.

        The database is created if missing and is named after the folder by default. The views reflect later commits.
        """
        database = database or re.sub(
            r"\W", "_", self.path.rstrip("/").rpartition("/")[2], flags=re.ASCII
        ).lstrip("_")
        create_database(
            self.spark, database, Folder(self.spark, f"{self.path}/_catalog").uri()
        )

        def register_view(table: Table) -> None:
            self.stored(table.name).show_as(f"{database}.{table.name}", table.columns)

        run_concurrently(self.spark, register_view, schemas.WAREHOUSE_TABLES)
        return database

    def _plain(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"


def get_active_rows(df: DataFrame, table: Table) -> DataFrame:
    """Filter out soft-deleted rows and select the table's declared columns."""
    if schemas.DELETED_COLUMN in df.columns:
        df = df.filter(~df[schemas.DELETED_COLUMN])
    return df.select(*table.columns)
