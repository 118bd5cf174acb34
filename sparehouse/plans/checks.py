"""Data quality jobs that validate source files or warehouse tables without modifying them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparehouse.defaults import AS_OF
from sparehouse.operators import (
    audits,
    duplicates,
    profiles,
    quality,
    records,
    regions,
    stock,
)
from sparehouse.operators.rows import union_all
from sparehouse.schemas import LINKED_TABLES
from sparehouse.sources.scratch import stage_to_parquet
from sparehouse.sources.warehouse import Warehouse


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each warehouse table's row count with its expected count."""
    return quality.row_count_audit(Warehouse(spark, data_dir).read_all())


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the source files for missing and duplicate primary keys."""
    return quality.primary_key_check(
        records.extract_delivered_keys(Warehouse(spark, data_dir).csv_lines)
    )


def stored_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse tables for missing and duplicate primary keys."""
    return quality.primary_key_check(
        quality.extract_stored_keys(Warehouse(spark, data_dir).read_all())
    )


def column_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the source files for values that violate a column's type, width or NOT NULL constraint."""
    return quality.column_contract_check(Warehouse(spark, data_dir).csv_lines)


def stored_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse tables for missing required values and values that exceed the declared width."""
    tables = Warehouse(spark, data_dir).read_all()
    return union_all(
        quality.stored_column_check(df, table) for table, df in tables.items()
    )


def warehouse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every warehouse column: nulls, distinct values, range and most frequent value."""
    return profiles.profile_columns(Warehouse(spark, data_dir).read_all())


def foreign_key_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count orphan rows for each of the seven foreign keys and write the rows to ``foreign_key_orphans``."""
    tables = Warehouse(spark, data_dir).read_all(LINKED_TABLES)
    missing_parents = stage_to_parquet(quality.find_missing_parents(tables))
    orphans_table = Warehouse.for_output(spark, output_dir).stored(
        "foreign_key_orphans"
    )
    orphans_table.overwrite(quality.foreign_key_orphans(tables, missing_parents))
    return quality.foreign_key_check(tables, missing_parents)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row that violates a foreign key, with the unmatched key value."""
    tables = Warehouse(spark, data_dir).read_all(LINKED_TABLES)
    return quality.foreign_key_orphans(
        tables, stage_to_parquet(quality.find_missing_parents(tables))
    )


def region_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the states per region in the location table."""
    return regions.region_state_counts(Warehouse(spark, data_dir).locations)


def region_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose region does not match their state's region."""
    warehouse = Warehouse(spark, data_dir)
    return regions.region_consistency_check(warehouse.customers, warehouse.locations)


def sales_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines that violate a billing or shipping rule."""
    return audits.sales_line_audit(Warehouse(spark, data_dir).sales)


def returns_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booked returns that are inconsistent with the original sale or exceed its shipped quantity."""
    warehouse = Warehouse(spark, data_dir)
    return audits.returns_reconciliation(warehouse.returns, warehouse.sales)


def snapshot_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Check each SKU's weekly stock snapshots for gaps, duplicates and inconsistencies."""
    warehouse = Warehouse(spark, data_dir)
    return audits.snapshot_audit(warehouse.snapshots, warehouse.skus, as_of)


def stock_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each SKU's stock between consecutive snapshots, reporting implied receipts and unexplained losses."""
    warehouse = Warehouse(spark, data_dir)
    return stock.stock_flow_reconciliation(
        warehouse.snapshots, warehouse.sales, warehouse.returns, warehouse.skus
    )


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines and flag whether each was returned as a duplicate."""
    warehouse = Warehouse(spark, data_dir)
    return duplicates.duplicate_order_lines(warehouse.sales, warehouse.returns)


def revenue_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lines and revenue included in each revenue report, with exclusions by reason."""
    warehouse = Warehouse(spark, data_dir)
    return audits.revenue_tie_out(
        warehouse.sales, warehouse.skus, warehouse.customers, warehouse.locations
    )


def days_on_hand_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs whose reported days on hand differ from the sales-derived value by more than a factor of two."""
    warehouse = Warehouse(spark, data_dir)
    return audits.days_on_hand_check(
        stock.inventory_turns(warehouse.sales, warehouse.skus, warehouse.snapshots)
    )
