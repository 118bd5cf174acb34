"""Merge incoming product and customer files into the master tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import parse_boolean, only_if
from sparehouse.schemas import SKUS

# Columns supplied by the product file. The remaining master columns are populated by downstream analyses.
SKU_ATTRIBUTES = (
    "category",
    "unit_cost",
    "list_price",
    "gross_margin_pct",
    "fitment_breadth",
    "supplier_count",
    "is_private_label",
)

# A change to any of these columns creates a new SCD Type 2 version of the customer.
TRACKED_CUSTOMER_COLUMNS = (
    "primary_state",
    "region",
    "account_manager",
    "credit_terms",
    "credit_limit",
)


def normalized_sku_attributes() -> list[Column]:
    """Return the ``SKU_ATTRIBUTES`` columns, with flags parsed as booleans."""
    return [
        parse_boolean(name).alias(name) if name in SKUS.flags else F.col(name)
        for name in SKU_ATTRIBUTES
    ]


def upsert_skus(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (one row per SKU) into the SKU master and add an ``outcome`` column.

    The outcome is ``inserted``, ``updated``, ``unchanged`` or ``absent`` (not in the file). No rows are deleted.
    Flags are compared as booleans, so a formatting difference does not count as a change.
    """
    old_df, new_df = (
        df.withColumn("meaning", F.struct(*normalized_sku_attributes()))
        for df in (master, updates)
    )
    outcome = (
        F.when(F.isnull("old.meaning"), "inserted")
        .when(F.isnull("new.meaning"), "absent")
        .when(F.equal_null("old.meaning", "new.meaning"), "unchanged")
        .otherwise("updated")
    )

    def merge_column(name: str) -> Column:
        old_value = F.col(f"old.{name}")
        if name not in SKU_ATTRIBUTES:
            return old_value
        return (
            F.when(F.col("outcome").isin("inserted", "updated"), F.col(f"new.{name}"))
            .otherwise(old_value)
            .alias(name)
        )

    return (
        old_df.alias("old")
        .join(new_df.alias("new"), "sku_id", "full")
        .withColumn("outcome", outcome)
        .select("sku_id", *map(merge_column, SKUS.columns[1:]), "outcome")
    )


def init_customer_history(customers: DataFrame) -> DataFrame:
    """Create the initial history, with one current version per customer and an unbounded validity period."""
    return customers.select(
        "customer_id",
        F.lit(1).alias("version"),
        *TRACKED_CUSTOMER_COLUMNS,
        F.lit(None).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def merge_customer_history(
    history: DataFrame, updates: DataFrame, effective_date: date
) -> DataFrame:
    """Merge ``updates`` (one row per customer) into a Type 2 slowly changing dimension.

    If a tracked column changes, the current version is closed on ``effective_date`` (exclusive) and a new
    one is opened. New customers start at version 1, and customers absent from ``updates`` are unchanged.
    """
    tracked_attributes = F.struct(*TRACKED_CUSTOMER_COLUMNS)
    has_changed = F.isnotnull("new_terms") & ~F.equal_null("new_terms", "terms")
    current_version = F.struct(
        "version",
        "terms",
        "valid_from",
        F.when(has_changed, effective_date).alias("valid_to"),
    )
    next_version = F.struct(
        (F.zeroifnull("version") + 1).alias("version"),
        only_if(has_changed, "new_terms").alias("terms"),
        F.lit(effective_date).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    return (
        history.filter("is_current")
        .select(
            "customer_id", "version", "valid_from", tracked_attributes.alias("terms")
        )
        .join(
            updates.select("customer_id", tracked_attributes.alias("new_terms")),
            "customer_id",
            "full",
        )
        .select("customer_id", F.inline(F.array(current_version, next_version)))
        .filter("terms IS NOT NULL")
        .select(
            "customer_id",
            "version",
            "terms.*",
            "valid_from",
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )
        .unionByName(history.filter("NOT is_current"))
    )
