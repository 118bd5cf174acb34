"""Revenue by month and category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.functions.columns import only_if, positive_or_null, sum_columns
from sparehouse.functions.exact import to_money, to_money_or_zero, percent, ratio
from sparehouse.functions.periods import Period, month_start, calendar_months_between
from sparehouse.operators.rows import union_all
from sparehouse.operators.totals import returns_by, revenue_by


def monthly_revenue(sales: DataFrame, skus: DataFrame) -> DataFrame:
    """Aggregate ``lines`` and ``revenue`` by order month and category, excluding undated lines and unknown SKUs."""
    return (
        _revenue_by_sku_month(sales)
        .join(skus.select("sku_id", "category"), "sku_id")
        .groupBy("month_start", "category")
        .agg(
            F.sum("lines").alias("lines"),
            to_money_or_zero(F.sum("revenue")).alias("revenue"),
        )
    )


def restate_revenue(
    baseline: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Build a before-and-after summary from the ``monthly_revenue`` of the baseline, removed and added lines."""

    def apply_signs(monthly: DataFrame, before_sign: int, after_sign: int) -> DataFrame:
        lines, revenue = F.col("lines"), F.col("revenue")
        counts = {
            "lines_before": before_sign * lines,
            "lines_after": after_sign * lines,
        }
        return monthly.withColumns(
            counts
            | {
                "revenue_before": before_sign * revenue,
                "revenue_after": after_sign * revenue,
            }
        )

    return (
        union_all(
            [
                apply_signs(baseline, 1, 1),
                apply_signs(removed, 0, -1),
                apply_signs(added, 0, 1),
            ]
        )
        .groupBy("month_start", "category")
        .agg(
            *sum_columns(
                "lines_before", "lines_after", "revenue_before", "revenue_after"
            )
        )
        .withColumns(
            {name: to_money(name) for name in ("revenue_before", "revenue_after")}
        )
        .withColumn(
            "revenue_change", to_money(F.col("revenue_after") - F.col("revenue_before"))
        )
    )


def get_restatement_baseline(summary: DataFrame) -> DataFrame:
    """Recover the ``baseline`` input from a ``restate_revenue`` summary."""
    baseline_exprs = ["lines_before AS lines", "revenue_before AS revenue"]
    return summary.filter("lines_before > 0").selectExpr(
        "month_start", "category", *baseline_exprs
    )


def revenue_trend_yoy(sales: DataFrame, skus: DataFrame) -> DataFrame:
    """Compare each non-null category's monthly revenue with the same month a year earlier.

    The calendar runs from the first to the last order month without gaps, so a lag of twelve rows is
    always twelve months. The percentage is null unless prior-year revenue is positive.
    """
    category_window = Window.partitionBy("category").orderBy("month_start")
    calendar = (
        skus.filter("category IS NOT NULL")
        .select("category")
        .distinct()
        .withColumn("months", _build_month_calendar(sales).scalar())
        .select("category", F.explode("months").alias("month_start"))
    )
    return (
        calendar.join(monthly_revenue(sales, skus), ["category", "month_start"], "left")
        .select(
            "category",
            "month_start",
            F.year("month_start").alias("sales_year"),
            F.month("month_start").alias("sales_month"),
            to_money_or_zero("revenue").alias("revenue"),
        )
        .withColumn("revenue_prior_year", F.lag("revenue", 12).over(category_window))
        .withColumn(
            "yoy_change", to_money(F.col("revenue") - F.col("revenue_prior_year"))
        )
        .withColumn(
            "yoy_pct", percent("yoy_change", positive_or_null("revenue_prior_year"))
        )
        .orderBy("category", "month_start")
    )


def net_revenue_monthly(
    sales: DataFrame, returns: DataFrame, skus: DataFrame
) -> DataFrame:
    """Compute monthly revenue per category net of the returns booked in that month, with a year-to-date total."""
    dated_returns = returns.filter("return_date IS NOT NULL")
    monthly_returns = returns_by(
        dated_returns, "sku_id", month_start("return_date").alias("month_start")
    )
    ytd_window = Window.partitionBy("category", F.year("month_start")).orderBy(
        "month_start"
    )
    return (
        _revenue_by_sku_month(sales)
        .unionByName(monthly_returns, allowMissingColumns=True)
        .join(skus.select("sku_id", "category"), "sku_id")
        .groupBy("category", "month_start")
        .agg(
            to_money_or_zero(F.sum("revenue")).alias("gross_revenue"),
            to_money_or_zero(F.sum("return_value")).alias("return_value"),
            to_money_or_zero(F.sum("handling_cost")).alias("handling_cost"),
        )
        .withColumn(
            "net_revenue", to_money(F.col("gross_revenue") - F.col("return_value"))
        )
        .withColumn("net_revenue_ytd", to_money(F.sum("net_revenue").over(ytd_window)))
    )


def price_volume_bridge(sales: DataFrame, skus: DataFrame, as_of: date) -> DataFrame:
    """Split each category's change in revenue between two 52-week years into four effects.

    A SKU sold in both years has a volume effect (its change in units at the prior average price)
    and a price effect (the remainder). Other SKUs are new or lost. The effects reconcile to the cent.
    """
    current_year = Period.weeks_until(as_of)
    is_current = current_year.contains("order_date")
    per_sku = (
        sales.filter(
            Period(current_year.previous().first, as_of).contains("order_date")
        )
        .filter("units_shipped > 0 AND revenue IS NOT NULL")
        .groupBy("sku_id")
        .agg(
            F.sum(only_if(~is_current, "revenue")).alias("old_revenue"),
            F.sum(only_if(is_current, "revenue")).alias("new_revenue"),
            F.sum(only_if(~is_current, "units_shipped")).alias("old_units"),
            F.sum(only_if(is_current, "units_shipped")).alias("new_units"),
        )
    )
    prior_revenue = F.col("old_revenue")
    current_revenue = F.col("new_revenue")
    volume_effect = ratio(
        (F.col("new_units") - F.col("old_units")) * prior_revenue,
        "old_units",
        scale=2,
        precision=22,
    )
    effects = {
        "prior_revenue": prior_revenue,
        "volume_effect": volume_effect,
        "price_effect": current_revenue - prior_revenue - volume_effect,
        "new_sku_effect": only_if(prior_revenue.isNull(), current_revenue),
        "lost_sku_effect": only_if(current_revenue.isNull(), -prior_revenue),
        "current_revenue": current_revenue,
    }
    return (
        per_sku.join(skus.select("sku_id", "category"), "sku_id")
        .groupBy("category")
        .agg(
            *(
                to_money_or_zero(F.sum(amount)).alias(name)
                for name, amount in effects.items()
            )
        )
    )


def _revenue_by_sku_month(sales: DataFrame) -> DataFrame:
    return revenue_by(
        sales.filter("order_date IS NOT NULL"),
        "sku_id",
        month_start("order_date").alias("month_start"),
    )


def _build_month_calendar(sales: DataFrame) -> DataFrame:
    """Return one row with an array of all month starts from the first order to the last. Reads only ``order_date``."""
    month_offsets = F.sequence(F.lit(0), calendar_months_between("last", "first"))
    date_range = sales.agg(
        month_start(F.min("order_date")).alias("first"),
        F.max("order_date").alias("last"),
    )
    return date_range.select(
        F.transform(month_offsets, lambda offset: F.add_months("first", offset))
    )
