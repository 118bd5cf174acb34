"""Revenue concentration (Pareto) analysis by SKU and customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.defaults import ACCOUNT_CUTOFFS, PARETO_CUTOFF, TOP_ACCOUNTS
from sparehouse.functions.columns import case_when
from sparehouse.functions.exact import (
    Cutoffs,
    Percent,
    as_decimal,
    compare_percent,
    to_money,
    percent,
)
from sparehouse.operators.ranking import add_running_totals
from sparehouse.operators.totals import revenue_by, sales_by_sku


def rank_by_revenue(
    totals: DataFrame, key: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_rank``, ``running_revenue`` and ``overall_revenue``, ranking by descending revenue, then key."""
    order_by = [F.desc_nulls_last("revenue"), key]
    return add_running_totals(
        totals, order_by, {"rank": F.lit(1), "revenue": "revenue"}, group_by
    )


def share_tier(cutoffs: Sequence[Percent], labels: Sequence[str]) -> Column:
    """Return the label of the first cutoff at or above a ranked row's cumulative share, or else the last label.

    The share includes the current row, so the row that crosses a cutoff falls in the next tier.
    """
    if list(cutoffs) != sorted(cutoffs):
        raise ValueError(f"Cutoffs must be in rising order, not {cutoffs}.")
    conditions = (
        compare_percent("running_revenue", "overall_revenue", cutoff) <= 0
        for cutoff in cutoffs
    )
    return case_when(zip(conditions, labels[:-1], strict=True), otherwise=labels[-1])


def sku_pareto(
    sales: DataFrame, skus: DataFrame, cutoff: Percent = PARETO_CUTOFF
) -> DataFrame:
    """Rank SKUs with sales by revenue and label those that make up the top ``cutoff`` percent of it."""
    sku_sales = (
        sales_by_sku(sales)
        .join(skus, "sku_id")
        .select("sku_id", "category", "revenue", "units_shipped")
    )
    segments = (
        f"A - Vital few (top {cutoff}%)",
        f"B - Trivial many (bottom {100 - as_decimal(cutoff)}%)",
    )
    return (
        rank_by_revenue(sku_sales, "sku_id")
        .select(
            F.col("running_rank").alias("revenue_rank"),
            "sku_id",
            "category",
            F.col("units_shipped").alias("total_units"),
            F.col("revenue").alias("total_revenue"),
            percent("revenue", "overall_revenue", scale=4).alias("pct_of_total"),
            percent("running_revenue", "overall_revenue").alias("cumulative_pct"),
            share_tier([cutoff], segments).alias("pareto_segment"),
        )
        .orderBy("revenue_rank")
    )


def customer_concentration(
    sales: DataFrame, customers: DataFrame, cutoffs: Cutoffs = ACCOUNT_CUTOFFS
) -> DataFrame:
    """Rank customers with sales by revenue and segment them into key, mid and long-tail accounts.

    ``order_count`` needs no distinct count, since ``transaction_id`` is the primary key of the sales lines.
    """
    customer_dim = customers.select(
        "customer_id", "customer_name", "customer_type", "region"
    )
    tiers = (
        f"Tier 1 - Key accounts (first {cutoffs[0]}% of revenue)",
        "Tier 2 - Mid accounts",
        "Tier 3 - Long tail",
    )
    return (
        rank_by_revenue(
            revenue_by(sales, "customer_id").join(customer_dim, "customer_id"),
            "customer_id",
        )
        .select(
            F.col("running_rank").alias("revenue_rank"),
            *customer_dim.columns,
            F.col("lines").alias("order_count"),
            F.col("revenue").alias("total_revenue"),
            percent("revenue", "overall_revenue", scale=4).alias("pct_of_total"),
            percent("running_revenue", "overall_revenue", scale=4).alias(
                "cumulative_pct"
            ),
            share_tier(cutoffs, tiers).alias("concentration_tier"),
        )
        .orderBy("revenue_rank")
    )


def top_customer_share(
    sales: DataFrame, customers: DataFrame, n: int = TOP_ACCOUNTS
) -> DataFrame:
    """Return one row with the revenue of the top ``n`` accounts and their share of all accounts' revenue."""
    accounts = revenue_by(sales, "customer_id").join(
        customers, "customer_id", "left_semi"
    )
    top_accounts = accounts.orderBy(F.desc_nulls_last("revenue"), "customer_id").limit(
        n
    )
    return (
        top_accounts.select(F.col("revenue").alias("top_revenue"))
        .unionByName(accounts.select("revenue"), allowMissingColumns=True)
        .agg(
            F.lit(n).alias("top_n"),
            to_money(F.sum("top_revenue")).alias("top_revenue"),
            to_money(F.sum("revenue")).alias("total_revenue"),
        )
        .withColumn("cumulative_pct", percent("top_revenue", "total_revenue", scale=4))
    )
