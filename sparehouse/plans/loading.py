"""Full-table jobs: load CSV into a warehouse, copy between warehouses, and export to CSV.

The target warehouse is a directory of stored tables, created on the first write. Its tables are also
registered in the Spark catalog under ``database``, which defaults to the directory name.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparehouse.functions.columns import case_when
from sparehouse.functions.periods import month_start
from sparehouse.operators import keys, profiles, quality, records
from sparehouse.operators.regions import remap_region
from sparehouse.operators.rows import create_lookup_df, union_all
from sparehouse.schemas import (
    CSV_LINES,
    LOAD_TIERS,
    LOCATIONS,
    SALES,
    WAREHOUSE_TABLES,
    Table,
)
from sparehouse.session import run_concurrently
from sparehouse.sources import csv_files
from sparehouse.sources.files import Folder
from sparehouse.sources.scratch import stage_to_parquet
from sparehouse.sources.stored import TableVersion
from sparehouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The column summed for each table's control total, used to verify that a copy is complete.
CONTROL_COLUMNS = {
    "location_master": "population",
    "supplier_master": "min_order_qty",
    "customer_master": "credit_limit",
    "sku_master": "unit_cost",
    "sales_history": "revenue",
    "return_history": "return_value",
    "inventory_snapshot": "inventory_value",
}

# Number of record ID hash buckets used to prefilter rejected records. This bounds the broadcast size.
_MAX_VIOLATION_HASHES = 1 << 23


class DeliveryRejected(Exception):
    """Raised when a strict refresh rejects records. The warehouse tables are left unchanged."""


def full_refresh(
    lines: DataFrame,
    target: Warehouse,
    strict: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the seven tables with a delivery's accepted records and return record counts by outcome.

    Invalid records, duplicates of an earlier key, and orphans whose parent was not loaded are written to
    the ``quarantine`` table. With ``strict``, any such record raises ``DeliveryRejected`` and aborts the
    load. States are remapped to their regions during the load.

    All seven tables are validated and staged before any is committed, and parent tables are committed
    first. Each commit is atomic, and rerunning after an interruption completes the refresh.
    """
    accepted_dfs, rejected = _validate_and_split(lines)
    accepted_dfs[LOCATIONS] = remap_region(accepted_dfs[LOCATIONS])
    output_dfs = {"quarantine": rejected} | {
        table.name: accepted_dfs[table] for table in WAREHOUSE_TABLES
    }
    staged_versions = run_concurrently(
        target.spark,
        lambda name: target.stored(name).stage(output_dfs[name]),
        output_dfs,
    )

    quarantine_table = target.stored("quarantine")
    quarantine_table.commit(staged_versions.pop("quarantine"))
    if strict and (rejected_count := quarantine_table.read().count()):
        raise DeliveryRejected(
            f"{rejected_count} records were rejected; see {quarantine_table.path}"
        )
    for name, version in staged_versions.items():
        target.stored(name).commit(version)
    target.register(database)
    return _build_load_audit(target, quarantine_table.read())


def _validate_and_split(lines: DataFrame) -> tuple[dict[Table, DataFrame], DataFrame]:
    """Return the accepted rows for each table, and the rejected records with their rejection reasons.

    The input is read and validated once. An accepted record's raw text is shuffled only if its hash collides
    with that of a rejected record.
    """
    classified = stage_to_parquet(
        records.classify_records(lines), partition_by="table_name"
    )
    violations = stage_to_parquet(records.find_key_violations(classified))
    valid = classified.filter("reason IS NULL").select(*CSV_LINES.columns)

    def get_accepted_records(table: Table) -> DataFrame:
        return (
            records.parse_records(valid, table)
            .join(violations, "record_id", "left_anti")
            .drop("record_id")
        )

    id_hash = F.pmod(F.xxhash64("record_id"), _MAX_VIOLATION_HASHES).alias("hash")
    candidates = valid.select("*", id_hash).join(
        F.broadcast(violations.select(id_hash).distinct()), "hash", "left_semi"
    )
    invalid = classified.filter("reason IS NOT NULL").select(
        *CSV_LINES.columns, "reason"
    )
    accepted_dfs = run_concurrently(
        lines.sparkSession, get_accepted_records, WAREHOUSE_TABLES
    )
    return accepted_dfs, invalid.unionByName(
        candidates.drop("hash").join(violations, "record_id")
    )


def _build_load_audit(target: Warehouse, quarantined: DataFrame) -> DataFrame:
    reason = F.col("reason")
    outcomes = ("invalid", "repeated", "orphaned", "loaded")
    violation_cases = [
        (reason == records.DUPLICATE_KEY, "repeated"),
        (reason.startswith(records.ORPHANED), "orphaned"),
    ]
    rejected = quarantined.select(
        "table_name", case_when(violation_cases, "invalid").alias("outcome")
    )
    loaded_dfs = (
        df.select(_table_name_column(table), F.lit("loaded").alias("outcome"))
        for table, df in target.read_all().items()
    )
    return (
        create_lookup_df(
            target.spark,
            ["table_name", "expected"],
            quality.EXPECTED_ROW_COUNTS.items(),
        )
        .unionByName(union_all([rejected, *loaded_dfs]), allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.count("outcome").alias("records_read"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(f"rows_{outcome}")
                for outcome in outcomes
            ),
            F.max("expected").alias("expected"),
        )
    )


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse in ``output_dir`` from the raw CSV lines and return the load audit."""
    return full_refresh(
        Warehouse(spark, data_dir).csv_lines,
        Warehouse.for_output(spark, output_dir),
        strict,
        database,
    )


def csv_folder_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse in ``output_dir`` from CSV files named after the tables and return the load audit.

    A table with no input files ends up empty. With ``strict``, ``FileNotFoundError`` is raised instead.
    """
    paths = csv_files.find_delivery_files(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    file_counts = {
        table: len(csv_files.read_text_files(spark, table_paths).inputFiles())
        for table, table_paths in paths.items()
    }
    if strict and (
        missing := [table.name for table, count in file_counts.items() if not count]
    ):
        raise FileNotFoundError(f"{data_dir} has no file for {', '.join(missing)}")
    audit = full_refresh(csv_files.read_lines(spark, paths), target, strict, database)
    totals = union_all(
        df.agg(
            _table_name_column(table),
            F.lit(file_counts[table]).cast("bigint").alias("files"),
            _control_total(table),
        )
        for table, df in target.read_all().items()
    )
    return audit.join(totals, "table_name").select(
        "table_name", "files", *audit.columns[1:], "control_total"
    )


def csv_load_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid sales records as typed rows and write invalid ones to ``sales_history_quarantine``."""
    return load_valid_records(
        Warehouse(spark, data_dir).csv_lines,
        SALES,
        Warehouse.for_output(spark, output_dir),
    )


def load_valid_records(lines: DataFrame, table: Table, output: Warehouse) -> DataFrame:
    """Return a table's valid records as typed rows and overwrite ``NAME_quarantine`` with the invalid ones."""
    output.stored(f"{table.name}_quarantine").overwrite(
        records.get_invalid_records(lines, [table])
    )
    return records.get_valid_records(lines, table)


def csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every table except locations to ``NAME_csv``, then read the files back and profile each column."""
    data = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)

    def export_and_profile(table: Table) -> DataFrame:
        return quality.profile_text_columns(
            _export_table(data, output, table).read()
        ).select(_table_name_column(table), "*")

    tables = (table for table in WAREHOUSE_TABLES if table is not LOCATIONS)
    return union_all(run_concurrently(spark, export_and_profile, tables).values())


def warehouse_restore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the warehouse in ``output_dir`` with the seven ``NAME_csv`` exports and return per-table metrics.

    Unlike a delivery, an export is trusted: multiline fields are allowed, and keys and widths are not validated.
    """
    target = Warehouse.for_output(spark, output_dir)

    def stage_table(table: Table) -> TableVersion:
        return target.stored(table.name).stage(
            csv_files.CsvExport(spark, f"{data_dir}/{table.name}_csv").load(table)
        )

    for table, version in run_concurrently(
        spark, stage_table, WAREHOUSE_TABLES
    ).items():
        target.stored(table.name).commit(version)
    target.register(database)
    return union_all(
        df.agg(
            _table_name_column(table),
            *profiles.content_metrics(table),
            _control_total(table),
        )
        for table, df in target.read_all().items()
    )


def warehouse_restore_from_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Verify a backup: export all seven tables to ``output_dir``, restore them there, and return per-table metrics.

    The keys of any rows that differ after the round trip are written to ``restore_differences``.
    """
    data = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)
    source_dfs = data.read_all()
    run_concurrently(spark, partial(_export_table, data, output), WAREHOUSE_TABLES)
    metrics = warehouse_restore(spark, output.path, output.path, database)

    def find_mismatches(table: Table) -> DataFrame:
        formatted_dfs = (
            csv_files.format_for_export(df, table.flags)
            for df in (source_dfs[table], output.read(table))
        )
        return quality.find_mismatched_rows(*formatted_dfs, table.key).select(
            _table_name_column(table), "*"
        )

    output.stored("restore_differences").overwrite(
        union_all(map(find_mismatches, WAREHOUSE_TABLES))
    )
    return metrics


def _export_table(
    data: Warehouse, output: Warehouse, table: Table
) -> csv_files.CsvExport:
    return csv_files.csv_export(
        _repartition_if_small(data.read(table)),
        f"{output.path}/{table.name}_csv",
        table.flags,
    )


def _repartition_if_small(df: DataFrame) -> DataFrame:
    """Rebalance a scan of a few highly compressed files before expensive per-row work. Large tables are unchanged."""
    has_few_partitions = (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )
    return df.hint("rebalance") if has_few_partitions else df


def _table_name_column(table: Table) -> Column:
    return F.lit(table.name).alias("table_name")


def _control_total(table: Table) -> Column:
    return quality.control_total(CONTROL_COLUMNS[table.name])


def csv_reload_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sales, reload the files with validation, and count the lines that match the source per order month.

    This checks whether another warehouse could ingest the export. For example, it would reject a line whose
    text exceeds the declared width or contains a line break.
    """
    sales = Warehouse(spark, data_dir).sales
    output = Warehouse.for_output(spark, output_dir)
    export = csv_files.csv_export(sales, f"{output.path}/{SALES.name}_csv")
    reloaded = load_valid_records(
        csv_files.read_lines(spark, {SALES: export.path}), SALES, output
    )
    return quality.compare_copy(
        sales, reloaded, by=month_start("order_date").alias("order_month")
    )


def publish(tables: quality.Tables, target: Warehouse, release: str) -> None:
    """Copy the seven tables into a warehouse, parent tables first, skipping those already at this release.

    Each table's commit metadata records the release and attempt that wrote it. Progress is tracked in that
    metadata, so it is always consistent with the data, and partial writes are never visible.
    """
    attempts_dir = Folder(target.spark, f"{target.path}/_attempts/{release}")
    attempt = len(attempts_dir.names()) + 1
    attempts_dir.create_text(f"{attempt:06d}", "")

    def publish_table(table: Table) -> None:
        target_table = target.stored(table.name)
        if target_table.note().get("release") == release:
            logger.info("%s already has release %s", target_table.path, release)
        else:
            target_table.overwrite(
                tables[table].select(*table.columns), release=release, attempt=attempt
            )

    for tier in LOAD_TIERS:
        run_concurrently(target.spark, publish_table, tier)


def warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the warehouse to ``output_dir``, or resume an interrupted attempt, and audit the published copy.

    ``release`` defaults to a fingerprint of the source tables, so any change to them starts a new release.
    """
    data = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    publish(data.read_all(), target, release or data.fingerprint())
    target.register(database)
    return union_all(
        df.agg(
            _table_name_column(table),
            F.lit(target.stored(table.name).note()["attempt"]).alias("attempt"),
            F.count("*").alias("row_count"),
            F.count_distinct(table.key).alias("distinct_keys"),
            _control_total(table),
        )
        for table, df in target.read_all().items()
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a sequential surrogate key to each sales line, ordered by SKU, order date and existing key."""
    sort_columns = ["sku_id", "order_date", "transaction_id"]
    lines = Warehouse(spark, data_dir).sales.select(*sort_columns)
    return keys.assign_ids(lines, sort_columns, "TXN", 8).select(
        "transaction_id", "new_id"
    )
