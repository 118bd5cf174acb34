"""Per-SKU and per-customer aggregates of the fact tables.

Reports pre-aggregate each fact table to one row per key before joining. Most of the aggregation is
map-side, so a hot SKU or customer does not skew the shuffle, and joining two facts on the same key
cannot fan out. Spark prunes the measures that a report does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.defaults import OVERALL_LABEL
from sparehouse.functions.columns import parse_boolean, sum_columns
from sparehouse.functions.exact import to_money


def sales_by_sku(sales: DataFrame) -> DataFrame:
    """Sum ``revenue``, ``units_ordered`` and ``units_shipped`` for each SKU with sales.

    The aggregation is idempotent, including column types, so its result can be passed in place of ``sales``.
    """
    revenue = to_money(F.sum("revenue")).alias("revenue")
    return sales.groupBy("sku_id").agg(
        revenue, *sum_columns("units_ordered", "units_shipped")
    )


def revenue_by(sales: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Aggregate ``lines`` and ``revenue`` by the given keys."""
    return sales.groupBy(*group_keys).agg(
        F.count("*").alias("lines"), *sum_columns("revenue")
    )


def returns_by(returns: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Aggregate ``return_lines``, ``units_returned``, ``return_value`` and ``handling_cost`` by the given keys."""
    return returns.groupBy(*group_keys).agg(
        F.count("*").alias("return_lines"),
        *sum_columns("units_returned", "return_value"),
        to_money(F.sum("handling_cost")).alias("handling_cost"),
    )


def stock_by_sku(snapshots: DataFrame) -> DataFrame:
    """Return per-SKU sums and counts of the snapshot measures, for computing exact averages."""
    return snapshots.groupBy("sku_id").agg(
        F.sum("inventory_value").alias("value_sum"),
        F.count("inventory_value").alias("value_count"),
        F.sum("days_on_hand").alias("days_sum"),
        F.count("days_on_hand").alias("days_count"),
        F.sum("units_on_hand").alias("units_sum"),
        F.count("units_on_hand").alias("units_count"),
    )


def stockouts_by_sku(snapshots: DataFrame) -> DataFrame:
    """Count ``snapshots``, ``stockouts`` and parseable stockout flags (``known_flags``) per SKU."""
    is_stockout = parse_boolean("stockout_flag")
    return snapshots.groupBy("sku_id").agg(
        F.count("*").alias("snapshots"),
        F.count_if(is_stockout).alias("stockouts"),
        F.count(is_stockout).alias("known_flags"),
    )


def category_rollup(sku_totals: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by ``category`` with a grand total. ``is_total`` distinguishes the total row from a null category."""
    return (
        sku_totals.rollup("category")
        .agg((F.grouping("category") == 1).alias("is_total"), *aggregates)
        .withColumn(
            "category",
            F.when(F.col("is_total"), OVERALL_LABEL).otherwise(F.col("category")),
        )
    )
