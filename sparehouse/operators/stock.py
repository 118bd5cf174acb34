"""Inventory turnover, stockout and excess stock metrics from the weekly stock snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.defaults import CARRYING_PCT
from sparehouse.functions.columns import parse_boolean, is_true, only_if, sum_columns
from sparehouse.functions.exact import (
    HUNDREDTH,
    Percent,
    as_decimal,
    to_money,
    to_money_or_zero,
    percent,
    ratio,
)
from sparehouse.functions.periods import Period, last_saturday
from sparehouse.operators.rows import get_latest_records, union_all
from sparehouse.operators.totals import sales_by_sku, stock_by_sku, stockouts_by_sku


def get_stock_readings(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one ``units_on_hand`` reading per SKU and date, deduplicated by keeping the highest snapshot id."""
    valid_snapshots = snapshots.filter(
        "week_ending IS NOT NULL AND units_on_hand IS NOT NULL"
    )
    projected = valid_snapshots.select(
        "sku_id", "week_ending", "snapshot_id", "units_on_hand", *extra_columns
    )
    return get_latest_records(
        projected, ["sku_id", "week_ending"], ["snapshot_id"]
    ).drop("snapshot_id")


def get_latest_snapshot(
    snapshots: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Return the given columns of each SKU's latest snapshot whose date and ``required`` columns are non-null."""
    projected = snapshots.select(
        "sku_id", "week_ending", "snapshot_id", *required, *optional
    )
    valid_snapshots = projected.dropna(subset=["week_ending", *required])
    return get_latest_records(
        valid_snapshots, ["sku_id"], ["week_ending", "snapshot_id"]
    ).drop("snapshot_id")


def stock_position() -> Column:
    """Return an expression for a snapshot's units on hand plus units on order."""
    return F.col("units_on_hand").cast("bigint") + F.zeroifnull("units_on_order")


def inventory_turns(
    sales: DataFrame, skus: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute annual cost of goods sold (COGS), inventory turns and days on hand per SKU, highest turns first.

    COGS is annualized over the full range of order dates. The calculated days on hand are returned
    alongside the average reported in the snapshots, as a cross-check.
    """
    span_days = sales.agg(
        F.datediff(F.max("order_date"), F.min("order_date")) + 1
    ).scalar()
    total_cogs = F.zeroifnull(F.col("units_shipped") * F.col("unit_cost"))
    annual_cogs = F.col("annual_cogs")
    avg_value = F.col("avg_inventory_value")
    return (
        skus.join(sales_by_sku(sales), "sku_id", "left")
        .join(stock_by_sku(snapshots), "sku_id", "left")
        .withColumn(
            "annual_cogs", ratio(total_cogs * 365, span_days, scale=2, precision=22)
        )
        .withColumn(
            "avg_inventory_value",
            ratio("value_sum", "value_count", scale=6, precision=22),
        )
        .select(
            "sku_id",
            "category",
            annual_cogs,
            avg_value,
            ratio(annual_cogs, avg_value, scale=2, precision=22).alias(
                "inventory_turns"
            ),
            ratio(365 * avg_value, annual_cogs, scale=1, precision=22).alias(
                "days_on_hand_calc"
            ),
            ratio("days_sum", "days_count", scale=1).alias("days_on_hand_reported"),
        )
        .orderBy(F.desc_nulls_last("inventory_turns"), "sku_id")
    )


def stock_value_trend(
    snapshots: DataFrame,
    skus: DataFrame,
    as_of: date,
    weeks: int = 52,
    carrying_pct: Percent = CARRYING_PCT,
) -> DataFrame:
    """Compute inventory value and weekly carrying cost per category for each week ending on a Saturday.

    Snapshots are deduplicated per SKU and week. ``value_change`` is null if the previous week has no data.
    """
    period = Period.weeks_until(last_saturday(as_of), weeks)
    value = F.col("inventory_value")
    previous_week_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("week_ending"))
        .rangeBetween(-7, -7)
    )
    return (
        get_stock_readings(
            snapshots.filter(period.ends_week("week_ending")), "inventory_value"
        )
        .join(skus.select("sku_id", "category"), "sku_id")
        .groupBy("category", "week_ending")
        .agg(
            F.count("*").alias("skus"),
            F.count_if(F.col("units_on_hand") <= 0).alias("skus_without_stock"),
            to_money_or_zero(F.sum(value)).alias("inventory_value"),
        )
        .withColumn(
            "value_change", to_money(value - F.max(value).over(previous_week_window))
        )
        .withColumn(
            "carrying_cost",
            ratio(
                value * as_decimal(carrying_pct), F.lit(100 * 52), scale=2, precision=22
            ),
        )
        .orderBy("category", "week_ending")
    )


def stockout_frequency(
    snapshots: DataFrame, skus: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute the stockout rate (over parseable flags only) and the fill rate of each SKU with snapshots."""
    return (
        skus.join(stockouts_by_sku(snapshots), "sku_id")
        .join(sales_by_sku(sales), "sku_id", "left")
        .select(
            "sku_id",
            "category",
            "snapshots",
            "stockouts",
            (F.col("snapshots") - F.col("known_flags")).alias("unknown_flags"),
            percent("stockouts", "known_flags").alias("stockout_pct"),
            percent("units_shipped", "units_ordered").alias("fill_rate_pct"),
        )
    )


def stockout_episodes(snapshots: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Group consecutive zero-stock readings into episodes (gaps and islands), each with its next in-stock date.

    A gap longer than ``max_gap_days`` ends an episode. Each SKU's readings (at most one per day) are ordered
    newest first, so a single sort both numbers the episodes and backfills their recovery dates.
    """
    week = F.col("week_ending")
    units = F.col("units_on_hand")
    window = Window.partitionBy("sku_id").orderBy(week.desc())
    next_week = F.lag(week).over(window)
    next_units = F.lag(units).over(window)
    continues = (next_units == 0) & (F.datediff(next_week, week) <= max_gap_days)
    return (
        get_stock_readings(snapshots)
        .withColumns(
            {
                "is_last": ~is_true(continues),
                "next_stocked": F.min(only_if(units > 0, week)).over(window),
            }
        )
        .filter(units == 0)
        .withColumn("episode", F.count_if("is_last").over(window))
        .groupBy("sku_id", "episode")
        .agg(
            F.min(week).alias("first_week"),
            F.max(week).alias("last_week"),
            F.count("*").alias("weeks"),
            F.min("next_stocked").alias("recovered_week"),
        )
        .drop("episode")
    )


def excess_dead_stock(
    snapshots: DataFrame,
    sales: DataFrame,
    skus: DataFrame,
    as_of: date,
    dead_after_weeks: int = 26,
    carrying_pct: Percent = CARRYING_PCT,
) -> DataFrame:
    """Find dead stock (no recent sales) and excess stock (above a year's sales) per SKU, with annual carrying cost."""
    latest_stock = get_latest_snapshot(
        snapshots.filter(F.col("week_ending") <= as_of), ["units_on_hand"]
    )
    in_trailing_year = Period.weeks_until(as_of).contains("order_date")
    sku_sales = (
        sales.filter((F.col("units_shipped") > 0) & (F.col("order_date") <= as_of))
        .groupBy("sku_id")
        .agg(
            F.max("order_date").alias("last_sale_date"),
            F.sum(only_if(in_trailing_year, "units_shipped")).alias("annual_units"),
        )
    )
    has_recent_sale = Period.weeks_until(as_of, dead_after_weeks).contains(
        "last_sale_date"
    )
    return (
        skus.join(latest_stock, "sku_id")
        .join(sku_sales, "sku_id", "left")
        .withColumn(
            "excess_units",
            F.col("units_on_hand")
            - F.zeroifnull(only_if(has_recent_sale, "annual_units")),
        )
        .filter("excess_units > 0")
        .select(
            "sku_id",
            F.when(has_recent_sale, "excess").otherwise("dead").alias("status"),
            "units_on_hand",
            "last_sale_date",
            F.zeroifnull("annual_units").alias("annual_units"),
            "excess_units",
            to_money(F.col("excess_units") * F.col("unit_cost")).alias("excess_value"),
        )
        .withColumn(
            "carrying_cost",
            to_money(F.col("excess_value") * (as_decimal(carrying_pct) * HUNDREDTH)),
        )
    )


def stock_flow_reconciliation(
    snapshots: DataFrame, sales: DataFrame, returns: DataFrame, skus: DataFrame
) -> DataFrame:
    """Reconcile the change between each SKU's consecutive stock readings against shipments and restocked returns.

    A positive residual is an implied receipt and a negative one is an unexplained loss. Movements are unioned with
    the readings and aggregated per SKU and day before windowing, which limits hot SKUs to one row per day and
    avoids a range join.
    """

    def to_events(
        df: DataFrame,
        date_col: str,
        shipped: str = "0",
        restocked: str = "0",
        counted: str = "NULL",
    ) -> DataFrame:
        quantity_exprs = [
            f"{shipped} AS shipped",
            f"{restocked} AS restocked",
            f"int({counted}) AS closing_units",
        ]
        return df.filter(F.isnotnull(date_col)).selectExpr(
            "sku_id", f"{date_col} AS week_ending", *quantity_exprs
        )

    restockable = returns.filter(parse_boolean("restockable"))
    events = [
        to_events(
            sales.filter("units_shipped > 0"), "ship_date", shipped="units_shipped"
        ),
        to_events(
            restockable.filter("units_returned > 0"),
            "return_date",
            restocked="units_returned",
        ),
        to_events(
            get_stock_readings(snapshots), "week_ending", counted="units_on_hand"
        ),
    ]
    window = Window.partitionBy("sku_id").orderBy("week_ending")
    residual = (
        F.col("closing_units").cast("bigint")
        - F.col("opening_units")
        + F.expr("units_shipped - units_restocked")
    )
    return (
        union_all(events)
        .groupBy("sku_id", "week_ending")
        .agg(
            *sum_columns("shipped", "restocked"),
            F.max("closing_units").alias("closing_units"),
        )
        .withColumns(
            {name: F.sum(name).over(window) for name in ("shipped", "restocked")}
        )
        .filter("closing_units IS NOT NULL")
        .select(
            "sku_id",
            "week_ending",
            F.lag("week_ending").over(window).alias("opening_date"),
            F.lag("closing_units").over(window).alias("opening_units"),
            *(
                (F.col(name) - F.lag(name).over(window)).alias(f"units_{name}")
                for name in ("shipped", "restocked")
            ),
            "closing_units",
        )
        .filter("opening_date IS NOT NULL")
        .withColumns(
            {
                "implied_receipts": F.greatest(residual, F.lit(0)),
                "unexplained_loss": F.greatest(-residual, F.lit(0)),
            }
        )
        .join(skus.select("sku_id", "unit_cost"), "sku_id")
        .withColumn(
            "loss_value",
            (F.col("unexplained_loss") * F.col("unit_cost")).cast("decimal(28,2)"),
        )
        .drop("unit_cost")
    )
