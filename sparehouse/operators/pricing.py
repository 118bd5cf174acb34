"""List price and order line price calculations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import positive_or_null
from sparehouse.functions.exact import HUNDREDTH, to_money, ratio


def discounted_price() -> Column:
    """Apply ``discount_pct`` to ``list_price``, rounding to cents before any multiplication by quantity."""
    return (F.col("list_price") * (100 - F.col("discount_pct")) * HUNDREDTH).cast(
        "decimal(12,2)"
    )


def price_order_lines(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Compute ``unit_price`` and the ``revenue`` from shipped units. Both are null if a line cannot be priced."""
    return (
        lines.join(skus.select("sku_id", "list_price"), "sku_id", "left")
        .select(*lines.columns, "list_price")
        .withColumn("unit_price", discounted_price())
        .withColumn("revenue", to_money(F.col("units_shipped") * F.col("unit_price")))
        .drop("list_price")
    )


def list_price_from_margin(skus: DataFrame) -> DataFrame:
    """Compute the list price that meets each SKU's target margin, or null if the target is 100% or more."""
    target_price = ratio(
        F.col("unit_cost") * 100,
        positive_or_null(100 - F.col("gross_margin_pct")),
        scale=2,
    )
    return skus.select(
        "sku_id",
        target_price.alias("list_price"),
        F.col("list_price").alias("current_list_price"),
        (target_price - F.col("list_price"))
        .cast("decimal(18,2)")
        .alias("price_change"),
    )
