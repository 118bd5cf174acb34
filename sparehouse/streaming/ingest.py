"""Streaming ingestion of sales data from CSV files or raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparehouse.functions.exact import to_money_or_zero
from sparehouse.operators.records import get_invalid_records, get_valid_records
from sparehouse.schemas import CSV_LINES, SALES
from sparehouse.session import run_concurrently
from sparehouse.sources.csv_files import read_lines
from sparehouse.sources.files import escape_glob
from sparehouse.sources.stored import VersionedTable
from sparehouse.sources.warehouse import Warehouse
from sparehouse.streaming.batches import (
    MicroBatch,
    read_path_stream,
    start_micro_batches,
)


class SalesIngest:
    """Appends valid sales records to a typed table and invalid records to a quarantine table, exactly once."""

    def __init__(self, output: Warehouse) -> None:
        self.spark = output.spark
        self.sales = output.stored("ingested_sales")
        self.quarantine = output.stored("ingested_sales_quarantine")

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Ingest a stream with the ``schemas.CSV_LINES`` schema."""
        sales_lines = lines.filter(F.col("table_name") == SALES.name)
        return start_micro_batches(
            sales_lines, self._store, self.sales, interval, stage=False
        )

    def start_on_files(
        self, pattern: str, interval: str | None = None
    ) -> StreamingQuery:
        """Ingest CSV files arriving under a directory or glob pattern. Files must be written atomically."""

        def ingest_files(batch: MicroBatch) -> None:
            paths = [escape_glob(path) for (path,) in batch.rows.collect()]
            self._store(
                MicroBatch(batch.number, read_lines(self.spark, {SALES: paths}))
            )

        return start_micro_batches(
            read_path_stream(self.spark, pattern),
            ingest_files,
            self.sales,
            interval,
            stage=False,
        )

    def result(self) -> DataFrame:
        """Return per-file ingestion statistics: loaded and rejected row counts, revenue and order date range."""
        empty_lines = self.spark.createDataFrame([], CSV_LINES.ddl)
        sales, quarantine = (
            table.read_or(empty_df)
            for table, empty_df in self._sorted_out(empty_lines).items()
        )
        return (
            sales.unionByName(quarantine, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.count_if(F.isnull("reason")).alias("rows_loaded"),
                F.count("reason").alias("rows_rejected"),
                to_money_or_zero(F.sum("revenue")).alias("revenue"),
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date"),
            )
        )

    def _sorted_out(self, lines: DataFrame) -> dict[VersionedTable, DataFrame]:
        return {
            self.sales: get_valid_records(
                lines, SALES, origin=["file_name", "line_no"]
            ),
            self.quarantine: get_invalid_records(lines, [SALES]),
        }

    def _store(self, batch: MicroBatch) -> None:
        records = self._sorted_out(batch.rows)
        run_concurrently(
            self.spark, lambda table: batch.append_once(table, records[table]), records
        )
