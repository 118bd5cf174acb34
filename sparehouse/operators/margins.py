"""Margins after cost of goods sold (COGS), returns and inventory carrying costs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparehouse.defaults import CARRYING_PCT
from sparehouse.functions.columns import positive_or_null, sum_columns
from sparehouse.functions.exact import (
    Percent,
    as_decimal,
    to_money,
    to_money_or_zero,
    percent,
    ratio,
)
from sparehouse.functions.periods import Period, month_start
from sparehouse.operators.totals import returns_by, sales_by_sku, stock_by_sku


def margin_discount_cube(
    sales: DataFrame, skus: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build a cube of margin and unit-weighted discount by category, customer type and channel.

    ``level`` is the grouping ID, with bits 4, 2 and 1 set when the respective dimension is rolled up. It
    distinguishes subtotals from null values. Lines are pre-aggregated before the SKU join and again before
    the cube, so they go through only one join and are not expanded into eight grouping sets.
    """
    dimensions = ("category", "customer_type", "order_channel")
    cogs = F.col("units") * F.col("unit_cost")
    base_aggregates = (
        sales.filter("revenue IS NOT NULL AND units_shipped > 0")
        .join(customers.select("customer_id", "customer_type"), "customer_id", "left")
        .groupBy("sku_id", "customer_type", "order_channel")
        .agg(
            F.count("*").alias("lines"),
            F.sum("revenue").alias("revenue"),
            F.sum("units_shipped").alias("units"),
            F.sum(F.col("units_shipped") * F.zeroifnull("discount_pct")).alias(
                "discount"
            ),
        )
        .join(
            skus.filter("unit_cost IS NOT NULL").select(
                "sku_id", "category", "unit_cost"
            ),
            "sku_id",
        )
        .groupBy(*dimensions)
        .agg(
            *sum_columns("lines", "revenue", "units", "discount"),
            to_money(F.sum(cogs)).alias("cogs"),
        )
    )
    margin = F.col("revenue") - F.col("cogs")
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *sum_columns("lines", "revenue", "cogs", "units", "discount"),
        )
        .select(
            "level",
            *dimensions,
            "lines",
            to_money("revenue").alias("revenue"),
            to_money(margin).alias("gross_margin"),
            percent(margin, "revenue", precision=22).alias("margin_pct"),
            ratio("discount", "units", scale=2).alias("avg_discount_pct"),
        )
    )


def sku_net_contribution(
    sales: DataFrame,
    returns: DataFrame,
    snapshots: DataFrame,
    skus: DataFrame,
    as_of: date,
    carrying_pct: Percent = CARRYING_PCT,
) -> DataFrame:
    """Compute each SKU's trailing 52-week revenue net of COGS, returns and inventory carrying cost.

    ``gmroi`` (gross margin return on investment) is gross margin divided by average inventory value.
    """
    trailing_year = Period.weeks_until(as_of)
    stock_value_sum = F.col("value_sum")
    snapshot_count = F.col("value_count")
    carrying_cost = ratio(
        stock_value_sum * as_decimal(carrying_pct),
        snapshot_count * 100,
        scale=2,
        precision=22,
    )
    amounts = {
        "revenue": to_money_or_zero("revenue"),
        "cogs": to_money(F.zeroifnull("units_shipped") * F.col("unit_cost")),
        "return_cost": to_money(
            F.zeroifnull("return_value") + F.zeroifnull("handling_cost")
        ),
        "carrying_cost": to_money_or_zero(carrying_cost),
    }
    margin = F.col("revenue") - F.col("cogs")
    return (
        skus.join(
            sales_by_sku(sales.filter(trailing_year.contains("order_date"))),
            "sku_id",
            "left",
        )
        .join(
            returns_by(returns.filter(trailing_year.contains("return_date")), "sku_id"),
            "sku_id",
            "left",
        )
        .join(
            stock_by_sku(snapshots.filter(trailing_year.contains("week_ending"))),
            "sku_id",
            "left",
        )
        .withColumns(amounts)
        .select(
            "sku_id",
            *amounts,
            to_money(margin - F.col("return_cost") - F.col("carrying_cost")).alias(
                "net_contribution"
            ),
            ratio(
                margin * snapshot_count,
                positive_or_null(stock_value_sum),
                scale=4,
                precision=22,
            ).alias("gmroi"),
        )
    )


def sales_mart(
    sales: DataFrame,
    returns: DataFrame,
    skus: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Return one row per sales line, enriched with product, customer, region, cost and return totals."""
    return (
        sales.join(skus.select("sku_id", "category", "unit_cost"), "sku_id", "left")
        .join(customers.select("customer_id", "customer_type"), "customer_id", "left")
        .join(returns_by(returns, "transaction_id"), "transaction_id", "left")
        .join(locations.select("state_code", "region"), "state_code", "left")
        .select(
            "transaction_id",
            month_start("order_date").alias("order_month"),
            "sku_id",
            "category",
            "customer_id",
            "customer_type",
            "region",
            "revenue",
            to_money(F.col("units_shipped") * F.col("unit_cost")).alias("cogs"),
            F.zeroifnull("return_lines").alias("return_lines"),
            F.zeroifnull("units_returned").alias("units_returned"),
            to_money_or_zero("return_value").alias("return_value"),
            to_money(F.col("revenue") - F.zeroifnull("return_value")).alias(
                "net_revenue"
            ),
        )
    )
