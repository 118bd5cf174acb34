"""Compute reorder policies, apply them to shelf counts and backtest them on historical orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.defaults import ASSUMED_DEMAND_CV, FILL_TARGET_PCT, SERVICE_Z
from sparehouse.functions.columns import is_true, only_if
from sparehouse.functions.exact import Percent, as_decimal, to_money, sample_stddev
from sparehouse.functions.periods import Period
from sparehouse.operators.demand import (
    compute_demand_moments,
    build_demand_series,
    fill_missing_weeks,
    units_by_week,
    aggregate_weekly_orders,
)
from sparehouse.operators.rows import get_latest_records
from sparehouse.operators.stock import get_latest_snapshot, stock_position

# A shelf count is valid only if it is dated and non-negative.
VALID_COUNT_CONDITION = "week_ending IS NOT NULL AND units_on_hand >= 0"


def reorder_policy(
    demand: DataFrame,
    lead_times: DataFrame,
    z: float = SERVICE_Z,
    cv: float = ASSUMED_DEMAND_CV,
    cover_days: int = 28,
) -> DataFrame:
    """Compute each SKU's reorder point and quantity from its ``avg_daily_demand`` and ``lead_time_days``.

    The reorder point is lead-time demand plus ``z`` standard deviations, taking the daily deviation as ``cv``
    times daily demand; it is null without a lead time. The quantity covers ``cover_days``. Both are
    computed in doubles, and ``ceil`` is sensitive to rounding error, so the order of operations matters.
    """
    daily_demand = F.col("avg_daily_demand")
    lead_days = F.col("lead_time_days")
    safety_stock = z * (daily_demand * cv) * F.sqrt(lead_days)
    return demand.join(lead_times, "sku_id", "left").select(
        "sku_id",
        daily_demand,
        lead_days,
        F.ceil(daily_demand * lead_days + safety_stock).alias("reorder_point"),
        F.greatest(F.ceil(daily_demand * cover_days), F.lit(1)).alias("reorder_qty"),
    )


def get_current_policy(snapshots: DataFrame) -> DataFrame:
    """Return the latest ``reorder_point`` and ``reorder_qty`` that planners recorded for each SKU."""
    return get_latest_snapshot(snapshots, ["reorder_point", "reorder_qty"]).drop(
        "week_ending"
    )


def get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest valid shelf count for each SKU and week."""
    return get_latest_records(
        counts.filter(VALID_COUNT_CONDITION),
        ["sku_id", "week_ending"],
        ["counted_at", "count_id"],
    )


def inventory_position(
    on_hand: DataFrame, policy: DataFrame, skus: DataFrame
) -> DataFrame:
    """Compute order quantity, days of cover, inventory value and a stockout flag for each counted SKU and week.

    ``policy`` has one row per SKU with ``avg_daily_demand``, ``reorder_point`` and ``reorder_qty``.
    Weeks are evaluated independently; orders from earlier weeks are not carried forward.
    """
    units = F.col("units_on_hand")
    tenths_of_days = F.floor(units / F.col("avg_daily_demand") * 10 + 0.5)
    sku_policy = skus.select("sku_id", "unit_cost").join(policy, "sku_id", "left")
    return on_hand.join(sku_policy, "sku_id").select(
        "sku_id",
        "week_ending",
        units,
        F.when(units <= F.col("reorder_point"), F.col("reorder_qty"))
        .otherwise(0)
        .alias("units_on_order"),
        "reorder_point",
        "reorder_qty",
        (tenths_of_days * Decimal("0.1")).cast("decimal(18,1)").alias("days_on_hand"),
        to_money(units * F.col("unit_cost")).alias("inventory_value"),
        (units == 0).alias("stockout_flag"),
    )


def reorder_alerts(on_hand: DataFrame, reorder_points: DataFrame) -> DataFrame:
    """Return the weeks in which a SKU's stock is at or below its reorder point but was not at the previous count."""
    units = F.col("units_on_hand")
    reorder_point = F.col("reorder_point")
    sku_window = Window.partitionBy("sku_id").orderBy("week_ending")
    return (
        on_hand.join(reorder_points.select("sku_id", reorder_point), "sku_id")
        .select(
            "sku_id",
            "week_ending",
            units,
            reorder_point,
            F.lag(units).over(sku_window).alias("previous_units"),
        )
        .filter(
            (units <= reorder_point)
            & ~is_true(F.col("previous_units") <= reorder_point)
        )
    )


def stockout_outlook(
    forecast: DataFrame,
    snapshots: DataFrame,
    lead_times: DataFrame,
    as_of: date,
    max_age_days: int = 14,
) -> DataFrame:
    """Return SKUs whose known stock plus open orders is at least one unit below forecast, with the stockout week.

    ``forecast`` has ``forecast_units`` per SKU and ``week_ending`` after ``as_of``. The ``status`` is ``stock unknown``
    without a snapshot, ``stock outdated`` if ``snapshot_date`` is stale, and ``runs out`` otherwise. Unknown or
    outdated stock is treated as zero until it is counted. A shortage is ``avoidable`` if a purchase placed on ``as_of``
    arrives before the stockout week starts; without a lead time it is not.
    """
    latest = get_latest_snapshot(
        snapshots.filter(F.col("week_ending") <= as_of),
        ["units_on_hand"],
        ["units_on_order"],
    )
    stock = latest.select(
        "sku_id",
        F.col("week_ending").alias("snapshot_date"),
        stock_position().alias("stock_position"),
    )
    is_current = F.datediff(F.lit(as_of), "snapshot_date") <= max_age_days
    status = (
        F.when(is_current, "runs out")
        .when(~is_current, "stock outdated")
        .otherwise("stock unknown")
    )
    cumulative_demand = F.sum("forecast_units").over(
        Window.partitionBy("sku_id").orderBy("week_ending")
    )
    days_left = F.datediff("runs_out_week", F.lit(as_of)) - 7
    return (
        forecast.join(stock, "sku_id", "left")
        .withColumn(
            "short",
            cumulative_demand
            - F.greatest(only_if(is_current, "stock_position"), F.lit(0)),
        )
        .filter("short >= 1")
        .groupBy("sku_id", status.alias("status"), "snapshot_date", "stock_position")
        .agg(
            F.min("week_ending").alias("runs_out_week"),
            F.floor(F.max("short")).alias("units_short"),
        )
        .join(lead_times, "sku_id", "left")
        .withColumn("avoidable", is_true(F.col("lead_time_days") <= days_left))
    )


def measured_safety_stock(
    sales: DataFrame,
    skus: DataFrame,
    lead_times: DataFrame,
    as_of: date,
    z: float = SERVICE_Z,
    cv: float = ASSUMED_DEMAND_CV,
) -> DataFrame:
    """Compute each sourced SKU's safety stock from both the measured and the assumed daily standard deviation."""
    year = Period.weeks_until(as_of)
    daily_demand = build_demand_series(
        sales.filter("units_shipped > 0"), "units_shipped", year, step_days=1
    )
    mean = F.col("units") / year.days
    stddev = sample_stddev("units", "squares", year.days)
    return compute_demand_moments(
        daily_demand, lead_times.join(skus, "sku_id", "left_semi")
    ).select(
        "sku_id",
        "lead_time_days",
        mean.alias("mean_daily"),
        stddev.alias("stddev_daily"),
        (z * stddev * F.sqrt("lead_time_days")).alias("measured_safety_stock"),
        (z * cv * mean * F.sqrt("lead_time_days")).alias("assumed_safety_stock"),
    )


def reorder_policy_backtest(
    sales: DataFrame,
    policy: DataFrame,
    as_of: date,
    weeks: int = 52,
    fill_target: Percent = FILL_TARGET_PCT,
    keep: Sequence[str] = ("sku_id",),
) -> DataFrame:
    """Backtest each SKU's policy against its actual weekly orders and check whether it meets the fill rate target.

    ``policy`` has ``reorder_point``, a positive ``reorder_qty`` and ``lead_time_days`` per SKU. Stock starts at
    reorder point plus quantity. Each week receives due purchases, fills demand from stock (unmet demand is lost),
    then orders the smallest multiple of ``reorder_qty`` that raises the inventory position above the reorder point.
    The policy columns named in ``keep`` are passed through to the output.
    """
    sku_demand = (
        aggregate_weekly_orders(sales, Period.weeks_until(as_of, weeks))
        .groupBy("sku_id")
        .agg(F.sum("units").alias("units"), units_by_week().alias("by_week"))
    )
    # Cap the lead time at the backtest length: a purchase taking that long or longer never arrives within it.
    lead_weeks = F.least(
        F.greatest(F.ceil(F.col("lead_time_days") / 7), F.lit(1)), F.lit(weeks)
    ).cast("int")
    initial_stock = F.col("reorder_point").cast("bigint") + F.col("reorder_qty")
    zero = F.lit(0).cast("bigint")
    initial_state = _build_inventory_state(
        initial_stock, initial_stock, F.array_repeat(zero, lead_weeks), zero, F.lit(0)
    )
    units_demanded = F.zeroifnull("units")
    final_state = F.col("closing")
    return (
        policy.join(sku_demand, "sku_id", "left")
        .withColumn(
            "closing",
            F.aggregate(
                fill_missing_weeks(F.col("by_week"), weeks),
                initial_state,
                _simulate_week,
            ),
        )
        .select(
            *keep,
            units_demanded.alias("units_demanded"),
            final_state.filled.alias("units_filled"),
            final_state.purchases.alias("purchases"),
            final_state.stock.alias("ending_stock"),
            (
                100 * final_state.filled >= units_demanded * as_decimal(fill_target)
            ).alias("meets_target"),
        )
    )


def _build_inventory_state(
    stock: Column, position: Column, due: Column, filled: Column, purchases: Column
) -> Column:
    """Build the struct that holds a SKU's inventory state between backtest weeks.

    ``due`` holds open purchase quantities by arrival week, earliest first, and ``position`` is the stock
    plus all open purchases. ``filled`` and ``purchases`` are running totals.
    """
    return F.struct(
        stock.alias("stock"),
        position.alias("position"),
        due.alias("due"),
        filled.alias("filled"),
        purchases.alias("purchases"),
    )


def _simulate_week(shelf: Column, demand: Column) -> Column:
    reorder_qty = F.col("reorder_qty")
    available = shelf.stock + shelf.due[0]
    filled = F.least(available, demand)
    deficit = F.col("reorder_point") - (shelf.position - filled)
    purchase_qty = F.when(
        deficit >= 0, deficit - deficit % reorder_qty + reorder_qty
    ).otherwise(0)
    return _build_inventory_state(
        stock=available - filled,
        position=shelf.position - filled + purchase_qty,
        due=F.concat(F.slice(shelf.due, 2, F.size(shelf.due)), F.array(purchase_qty)),
        filled=shelf.filled + filled,
        purchases=shelf.purchases + (deficit >= 0).cast("int"),
    )
