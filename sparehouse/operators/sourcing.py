"""Sourcing analytics: lead times, purchase proposals, supplier exposure and supplier performance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import only_if, sum_columns
from sparehouse.functions.exact import HUNDREDTH, to_money, to_money_or_zero, percent
from sparehouse.functions.periods import Period
from sparehouse.operators.stock import get_latest_snapshot, stock_position
from sparehouse.operators.totals import returns_by, sales_by_sku, stockouts_by_sku

# Matches a parseable tariff rate: a plain percentage such as 7, 12.5 or 12.5%.
_TARIFF_PATTERN = r"\A([0-9]{1,3}(?:\.[0-9]{1,4})?)%?\z"


def shortest_lead_times(offers: DataFrame) -> DataFrame:
    """Return the minimum non-negative ``lead_time_days`` per offered SKU across all suppliers."""
    return (
        offers.filter("lead_time_days >= 0")
        .groupBy("sku_id")
        .agg(F.min("lead_time_days").alias("lead_time_days"))
    )


def select_fastest_offers(offers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Select each SKU's fastest known supplier, with its terms and a ``sole_source`` flag. Ties are broken by id."""
    return (
        offers.filter("lead_time_days >= 0")
        .join(suppliers.select("supplier_id", "min_order_qty"), "supplier_id")
        .groupBy("sku_id")
        .agg(
            F.min(F.struct("lead_time_days", "supplier_id", "min_order_qty")).alias(
                "best"
            ),
            (F.min("supplier_id") == F.max("supplier_id")).alias("sole_source"),
        )
        .select("sku_id", "best.*", "sole_source")
    )


def purchase_proposal(
    snapshots: DataFrame, offers: DataFrame, suppliers: DataFrame, skus: DataFrame
) -> DataFrame:
    """Propose a purchase order for each SKU whose stock on hand plus on order is at or below its reorder point.

    Each order uses the fastest supplier and respects its minimum order quantity. SKUs with no offer
    are kept with a null supplier, because they still need to be sourced.
    """
    quantity = F.greatest(F.lit(1), "reorder_qty", "min_order_qty")
    return (
        get_latest_snapshot(
            snapshots,
            ["units_on_hand", "reorder_point", "reorder_qty"],
            optional=["units_on_order"],
        )
        .withColumn("stock_position", stock_position())
        .filter("stock_position <= reorder_point")
        .join(skus.select("sku_id", "unit_cost"), "sku_id")
        .join(select_fastest_offers(offers, suppliers), "sku_id", "left")
        .select(
            "sku_id",
            "stock_position",
            "supplier_id",
            "lead_time_days",
            quantity.alias("order_qty"),
            to_money(quantity * F.col("unit_cost")).alias("order_value"),
            F.date_add("week_ending", "lead_time_days").alias("expected_date"),
        )
    )


def supplier_exposure(
    suppliers: DataFrame,
    offers: DataFrame,
    skus: DataFrame,
    sales: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute 52-week revenue, COGS and tariff cost per supplier, attributing each SKU to its fastest supplier.

    ``tariff_cost`` is null if the supplier's ``tariff_exposure`` is not a plain percentage.
    """
    supplier_totals = (
        select_fastest_offers(offers, suppliers)
        .join(skus.select("sku_id", "unit_cost"), "sku_id")
        .join(
            sales_by_sku(
                sales.filter(Period.weeks_until(as_of).contains("order_date"))
            ),
            "sku_id",
            "left",
        )
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("skus"),
            F.sum("revenue").alias("revenue"),
            F.sum(only_if(F.col("sole_source"), "revenue")).alias(
                "sole_source_revenue"
            ),
            F.sum(F.col("units_shipped") * F.col("unit_cost")).alias("cogs"),
        )
    )
    tariff_pct = F.regexp_extract("tariff_exposure", _TARIFF_PATTERN, 1).try_cast(
        "decimal(7,4)"
    )
    return suppliers.join(supplier_totals, "supplier_id", "left").select(
        "supplier_id",
        "country_of_origin",
        F.zeroifnull("skus").alias("skus"),
        *(
            to_money_or_zero(name).alias(name)
            for name in ("revenue", "sole_source_revenue", "cogs")
        ),
        to_money(to_money_or_zero("cogs") * tariff_pct * HUNDREDTH).alias(
            "tariff_cost"
        ),
    )


def supplier_scorecard(
    suppliers: DataFrame,
    offers: DataFrame,
    skus: DataFrame,
    sales: DataFrame,
    returns: DataFrame,
    snapshots: DataFrame,
    as_of: date,
) -> DataFrame:
    """Report each supplier's ratings and 52-week fill, return and stockout rates for the SKUs it supplies fastest."""
    trailing_year = Period.weeks_until(as_of)
    supplier_totals = (
        select_fastest_offers(offers, suppliers)
        .join(skus.select("sku_id"), "sku_id")
        .join(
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
            stockouts_by_sku(snapshots.filter(trailing_year.contains("week_ending"))),
            "sku_id",
            "left",
        )
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("skus"),
            *sum_columns(
                "units_ordered",
                "units_shipped",
                "units_returned",
                "stockouts",
                "known_flags",
            ),
        )
    )
    return suppliers.join(supplier_totals, "supplier_id", "left").select(
        "supplier_id",
        "quality_score",
        "on_time_delivery_pct",
        F.zeroifnull("skus").alias("skus"),
        percent("units_shipped", "units_ordered").alias("fill_rate_pct"),
        percent(F.zeroifnull("units_returned"), "units_shipped").alias(
            "return_rate_pct"
        ),
        percent("stockouts", "known_flags").alias("stockout_pct"),
    )
