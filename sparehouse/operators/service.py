"""Order fulfillment metrics: fill rate, shipping lag and short shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.defaults import FILL_TARGET_PCT
from sparehouse.functions.columns import only_if, positive_or_null, sum_columns
from sparehouse.functions.exact import (
    Percent,
    compare_percent,
    to_money_or_zero,
    percent,
)
from sparehouse.functions.periods import month_start
from sparehouse.operators.stock import get_stock_readings
from sparehouse.operators.totals import category_rollup, sales_by_sku


def with_fill_rate(
    totals: DataFrame, guardrail: Percent = FILL_TARGET_PCT
) -> DataFrame:
    """Add ``fill_rate_pct`` and ``guardrail_status`` from aggregated ``units_shipped`` and ``units_ordered``.

    The status uses the unrounded rate, so a rate shown as 97.00 can be below 97. A null rate is reported as OK.
    """
    is_below_guardrail = (
        compare_percent("units_shipped", "units_ordered", guardrail) < 0
    )
    return totals.withColumns(
        {
            "fill_rate_pct": percent("units_shipped", "units_ordered"),
            "guardrail_status": F.when(
                is_below_guardrail, f"BELOW {guardrail}% guardrail"
            ).otherwise("OK"),
        }
    )


def fill_rate_by_sku(
    sales: DataFrame, skus: DataFrame, guardrail: Percent = FILL_TARGET_PCT
) -> DataFrame:
    """Compute the fill rate (units shipped / units ordered) of each SKU with sales, lowest first."""
    totals = (
        sales_by_sku(sales)
        .join(skus, "sku_id")
        .select("sku_id", "category", "units_ordered", "units_shipped")
    )
    return with_fill_rate(totals, guardrail).orderBy("fill_rate_pct", "sku_id")


def fill_rate_by_category(
    sales: DataFrame, skus: DataFrame, guardrail: Percent = FILL_TARGET_PCT
) -> DataFrame:
    """Compute the fill rate of each category with sales, lowest first, followed by the overall rate."""
    totals = category_rollup(
        sales_by_sku(sales).join(skus, "sku_id"),
        *sum_columns("units_ordered", "units_shipped"),
    )
    return with_fill_rate(totals, guardrail).orderBy(
        "is_total", "fill_rate_pct", "category"
    )


def ship_lag_service(sales: DataFrame, on_time_days: int = 3) -> DataFrame:
    """Compute shipping lag percentiles and the on-time in-full (OTIF) rate per order month and channel.

    The percentiles are exact. They are derived from cumulative line counts per lag in days, which
    avoids collecting a group's lines into a list.
    """
    group_keys = ("month_start", "order_channel")
    lag = F.col("lag")
    has_shipped = F.expr("units_shipped > 0 AND ship_date >= order_date")
    lag_histogram = (
        sales.filter("order_date IS NOT NULL AND units_ordered > 0")
        .withColumn("month_start", month_start("order_date"))
        .groupBy(
            *group_keys,
            only_if(has_shipped, F.datediff("ship_date", "order_date")).alias("lag"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.expr("units_shipped >= units_ordered")).alias("complete"),
        )
        .withColumn("shipped", F.zeroifnull(only_if(lag.isNotNull(), "lines")))
        .withColumn(
            "shipped_by_now",
            F.sum("shipped").over(Window.partitionBy(*group_keys).orderBy(lag)),
        )
        .withColumn(
            "all_shipped", F.sum("shipped").over(Window.partitionBy(*group_keys))
        )
    )

    def lag_percentile(pct: int) -> Column:
        return F.min(
            only_if(100 * F.col("shipped_by_now") >= pct * F.col("all_shipped"), lag)
        )

    return (
        lag_histogram.groupBy(*group_keys)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("shipped").alias("shipped_lines"),
            lag_percentile(50).alias("median_lag_days"),
            lag_percentile(95).alias("p95_lag_days"),
            F.zeroifnull(F.sum(only_if(lag <= on_time_days, "complete"))).alias(
                "otif_lines"
            ),
        )
        .withColumn("otif_pct", percent("otif_lines", "lines"))
    )


def short_shipments_by_stock(
    sales: DataFrame, snapshots: DataFrame, skus: DataFrame, max_age_days: int = 14
) -> DataFrame:
    """Aggregate shortfalls and lost revenue by category and the last stock state recorded before each order.

    The as-of join is implemented as a union and a window: orders and readings are each reduced to
    one row per SKU and day, then the latest reading is forward-filled within each SKU.
    """
    units = F.col("units_on_hand")
    state = (
        F.when(units <= 0, "out")
        .when(units <= F.col("reorder_point"), "low")
        .otherwise("ok")
    )
    readings = get_stock_readings(snapshots, "reorder_point").select(
        "sku_id",
        F.col("week_ending").alias("day"),
        F.struct("week_ending", state.alias("state")).alias("reading"),
    )
    # Orders sort before a reading on the same day, so a reading only applies from the next day.
    sku_window = Window.partitionBy("sku_id").orderBy("day", F.isnotnull("reading"))
    last_reading = F.last("reading", ignorenulls=True).over(
        sku_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_fresh = F.datediff("day", "last_reading.week_ending") <= max_age_days
    return (
        _daily_shortfalls(sales, after=snapshots.agg(F.min("week_ending")).scalar())
        .unionByName(readings, allowMissingColumns=True)
        .withColumn("last_reading", last_reading)
        .filter("reading IS NULL")
        .join(skus.select("sku_id", "category"), "sku_id")
        .groupBy(
            "category",
            F.when(is_fresh, F.col("last_reading.state"))
            .otherwise("unknown")
            .alias("stock_state"),
        )
        .agg(
            *sum_columns(
                "lines", "short_lines", "units_ordered", "units_short", "lost_revenue"
            )
        )
        .withColumn("lost_revenue", to_money_or_zero("lost_revenue"))
    )


def _daily_shortfalls(sales: DataFrame, after: Column) -> DataFrame:
    """Aggregate line counts and shortfalls per SKU and ``day``.

    Sales history usually starts years before the first snapshot date, ``after``. Orders on or before that
    date cannot match a reading, so they are collapsed into one row per SKU with a null ``day``.
    """
    shortfall = F.col("shortfall")
    return (
        sales.filter(
            "order_date IS NOT NULL AND units_ordered > 0 AND units_shipped >= 0"
        )
        .withColumn("day", only_if(F.col("order_date") > after, "order_date"))
        .withColumn(
            "shortfall",
            positive_or_null(F.col("units_ordered") - F.col("units_shipped")),
        )
        .groupBy("sku_id", "day")
        .agg(
            F.count("*").alias("lines"),
            F.count(shortfall).alias("short_lines"),
            F.sum("units_ordered").alias("units_ordered"),
            F.sum(F.zeroifnull(shortfall)).alias("units_short"),
            F.sum(shortfall * F.col("unit_price")).alias("lost_revenue"),
        )
    )
