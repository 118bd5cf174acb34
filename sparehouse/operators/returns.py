"""Returns processing and reporting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.functions.columns import case_when, is_true, only_if, sum_columns
from sparehouse.functions.exact import to_money, to_money_or_zero, percent
from sparehouse.functions.periods import month_start
from sparehouse.operators.totals import category_rollup, returns_by, sales_by_sku
from sparehouse.schemas import RETURNS

# Return reasons for which goods are restocked directly, and those for which they must pass inspection first.
RESTOCKED_REASONS = ("Overstock", "Duplicate Order")
INSPECTED_REASONS = ("Wrong Part",)

# Days after shipping within which a customer may return goods.
RETURN_WINDOW_DAYS = 30

NOT_SHIPPED = "no shipped line"

# A smaller reserve is floating-point noise and is reported as zero.
_EPSILON = 1e-6


def value_returns(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Convert return requests for shipped lines into rows for the returns table.

    Returned units are clamped between one and the units shipped, and valued at the sale price.
    Resubmitted requests are deduplicated.
    """
    reason = F.col("return_reason")
    restockable = reason.isin(*RESTOCKED_REASONS) | (
        reason.isin(*INSPECTED_REASONS) & F.col("passed_inspection")
    )
    units = only_if(
        F.isnotnull("requested_units"),
        F.greatest(F.lit(1), F.least("units_shipped", "requested_units")),
    )
    return (
        requests.drop("remark")
        .distinct()
        .join(sales.filter("units_shipped > 0"), "transaction_id")
        .select(
            "return_id",
            "transaction_id",
            "sku_id",
            "customer_id",
            F.date_add("ship_date", "lag_days").alias("return_date"),
            units.alias("units_returned"),
            reason,
            to_money(units * F.col("unit_price")).alias("return_value"),
            is_true(restockable).alias("restockable"),
            to_money(units * F.col("unit_handling_cost")).alias("handling_cost"),
        )
    )


def cast_to_returns_schema(valued_returns: DataFrame) -> DataFrame:
    """Cast the output of ``value_returns`` to the returns schema. ``reason`` names the first column that fails."""
    with_int_flag = valued_returns.withColumn(
        "restockable", F.col("restockable").cast("int")
    )
    typed_cols = {
        field.name: F.col(field.name).try_cast(field.type) for field in RETURNS.fields
    }
    reason = case_when(
        (F.isnotnull(name) & value.isNull(), f"{name}: type")
        for name, value in typed_cols.items()
    )
    return with_int_flag.select(
        *(value.alias(name) for name, value in typed_cols.items()),
        reason.alias("reason"),
    )


def mark_returned(
    lines: DataFrame, returns: DataFrame, flag_col: str = "returned"
) -> DataFrame:
    """Add a boolean column indicating whether any row in ``returns`` references the sales line."""
    returned_ids = (
        returns.select("transaction_id").distinct().withColumn(flag_col, F.lit(True))
    )
    return lines.join(returned_ids, "transaction_id", "left").withColumn(
        flag_col, is_true(flag_col)
    )


def filter_returns_in_window(
    returns: DataFrame, sales: DataFrame, window_days: int = RETURN_WINDOW_DAYS
) -> DataFrame:
    """Filter to returns made within the return window of a shipped line, and add that line's details."""
    return (
        returns.select("return_id", "transaction_id", "return_date", "return_value")
        .join(sales.filter("units_shipped > 0"), "transaction_id")
        .select(
            "return_id",
            "transaction_id",
            "sku_id",
            "customer_id",
            "order_channel",
            F.datediff("return_date", "ship_date").alias("days_to_return"),
            "return_value",
        )
        .filter(F.col("days_to_return").between(0, window_days))
    )


def return_rate_by_category(
    sales: DataFrame, returns: DataFrame, skus: DataFrame
) -> DataFrame:
    """Compute return rates by value and by units, per category and overall, highest first.

    A return is attributed to its own SKU, regardless of the sale it references.
    """
    totals = category_rollup(
        skus.join(sales_by_sku(sales), "sku_id", "left").join(
            returns_by(returns, "sku_id"), "sku_id", "left"
        ),
        to_money_or_zero(F.sum("revenue")).alias("revenue"),
        to_money_or_zero(F.sum("return_value")).alias("return_value"),
        F.zeroifnull(F.sum("units_shipped")).alias("units_sold"),
        F.zeroifnull(F.sum("units_returned")).alias("units_returned"),
        to_money_or_zero(F.sum("handling_cost")).alias("total_handling_cost"),
    )
    return totals.select(
        "category",
        "is_total",
        "revenue",
        "return_value",
        percent("return_value", "revenue").alias("return_rate_value_pct"),
        "units_sold",
        "units_returned",
        percent("units_returned", "units_sold").alias("return_rate_unit_pct"),
        "total_handling_cost",
    ).orderBy("is_total", F.desc_nulls_last("return_rate_value_pct"), "category")


def return_reasons(returns: DataFrame) -> DataFrame:
    """Aggregate lines, units, value and handling cost by return reason, largest value first.

    Reasons are free text and may have high cardinality, so the total uses a scalar subquery instead of a window.
    """
    total_value = returns.agg(F.sum("return_value")).scalar()
    return (
        returns_by(returns, "return_reason")
        .select(
            "return_reason",
            "return_lines",
            "units_returned",
            "return_value",
            percent("return_value", total_value).alias("pct_of_return_value"),
            "handling_cost",
        )
        .orderBy(F.desc_nulls_last("return_value"), "return_reason")
    )


def returns_reserve(
    sales: DataFrame, returns: DataFrame, skus: DataFrame, cutoff: date
) -> DataFrame:
    """Estimate the value of returns after ``cutoff`` per category and ship month, alongside actual returns.

    A category's return rate for day N after shipping is the value returned on day N divided by the revenue at least
    N days old. A line's ``reserve`` is its revenue times the sum of the rates for all days beyond its age at the cutoff.
    Lines are aggregated by category and day first, so the date range bounds the size of each window partition.
    """
    lines = sales.filter("units_shipped > 0 AND revenue > 0").filter(
        F.col("ship_date") <= cutoff
    )
    shipped = lines.groupBy("sku_id", "ship_date").agg(*sum_columns("revenue"))
    is_known = F.col("return_date") <= cutoff
    lag_days = F.datediff("return_date", "ship_date")
    returns_by_lag = (
        returns.select("transaction_id", "return_date", "return_value")
        .join(lines, "transaction_id")
        .filter(lag_days >= 0)
        .groupBy("sku_id", "ship_date", lag_days.alias("days"))
        .agg(
            F.sum(only_if(is_known, "return_value")).alias("returned_to_date"),
            F.sum(only_if(~is_known, "return_value")).alias("returned_later"),
        )
    )
    amount_cols = ["revenue", "returned_to_date", "returned_later"]
    age_window = Window.partitionBy("category").orderBy(F.desc("days"))
    rate = F.try_divide(
        F.col("returned_to_date").cast("double"),
        F.sum("revenue").over(age_window).cast("double"),
    )
    remaining_rate = F.sum("rate").over(
        age_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    reserve = F.sum(F.col("revenue") * F.col("to_come"))
    return (
        shipped.withColumn("days", F.datediff(F.lit(cutoff), "ship_date"))
        .unionByName(returns_by_lag, allowMissingColumns=True)
        .join(skus.select("sku_id", "category"), "sku_id")
        .groupBy("category", month_start("ship_date").alias("ship_month"), "days")
        .agg(*sum_columns(*amount_cols))
        .withColumn("rate", rate)
        .withColumn("to_come", remaining_rate)
        .groupBy("category", "ship_month")
        .agg(
            *(to_money_or_zero(F.sum(name)).alias(name) for name in amount_cols),
            F.when(F.abs(reserve) > _EPSILON, reserve).otherwise(0.0).alias("reserve"),
        )
    )
