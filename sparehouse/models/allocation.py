"""Optimise reorder points to meet an overall fill rate at minimum carrying cost.

A uniform service level is inefficient: a cheap fast mover prevents far more lost sales per unit of
inventory investment than an expensive slow mover. At the optimum, the marginal cost of preventing a
lost unit is equal across SKUs, so the problem reduces to finding that shadow price.

Each SKU follows the lost-sales reorder-point model of Hadley and Whitin (1963). Lead-time demand is
modelled as logistic, which has a heavier tail than the normal distribution and gives each SKU's
optimal reorder point in closed form. Actual demand is lumpier still, so the shadow price is then raised
until a backtest on historical orders also meets the target.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from math import pi

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.defaults import CARRYING_PCT, FILL_TARGET_PCT
from sparehouse.functions.columns import only_if, positive_or_null
from sparehouse.functions.exact import Percent, sample_stddev
from sparehouse.functions.periods import Period
from sparehouse.operators.demand import compute_demand_moments, aggregate_weekly_orders
from sparehouse.operators.replenishment import reorder_policy_backtest
from sparehouse.sources.scratch import eager_checkpoint

logger = logging.getLogger(__name__)

# Adds ``units_filled`` to allocation inputs that have a ``reorder_point`` column.
FillEstimator = Callable[[DataFrame], DataFrame]

# Default order size, in weeks of demand, for SKUs without a current reorder quantity.
COVER_WEEKS = 4

# Search grids for the log shadow price, refined on each pass over the SKUs. A backtest costs more to run than
# the analytical model, so it evaluates fewer candidates, expressed as offsets from the model's solution.
_LOG_PRICES = np.linspace(-40, 60, 65)
_SURCHARGES = np.array([0, 0.1, 0.3, 1, 4, 16, 128])
_SEARCH_PASSES = 3


def build_allocation_inputs(
    sales: DataFrame,
    skus: DataFrame,
    lead_times: DataFrame,
    current_policy: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build per-SKU allocation inputs from 52 weeks of orders and the current reorder policy.

    ``lead_demand`` and ``lead_scale`` are the mean and logistic scale of lead-time demand. A missing
    lead time or cost is imputed with the mean, and the row is flagged as ``estimated``.
    """
    year = Period.weeks_until(as_of)
    cost = positive_or_null("unit_cost").cast("double")
    default_cost = skus.agg(
        F.coalesce(F.avg(positive_or_null("unit_cost")), F.lit(1))
    ).scalar()
    default_lead_time = lead_times.agg(
        F.zeroifnull(F.ceil(F.avg("lead_time_days"))).cast("int")
    ).scalar()
    weekly_mean = F.col("units") / year.weeks
    weekly_stddev = sample_stddev("units", "squares", year.weeks)
    # Inventory is reviewed weekly, so on average an order is placed half a week after the reorder point is crossed.
    protection_weeks = F.col("lead_time_days") / 7 + 0.5
    default_quantity = F.greatest(F.ceil(COVER_WEEKS * weekly_mean), F.lit(1))
    return (
        compute_demand_moments(aggregate_weekly_orders(sales, year), skus)
        .join(lead_times, "sku_id", "left")
        .join(current_policy, "sku_id", "left")
        .withColumn("estimated", F.isnull("lead_time_days") | cost.isNull())
        .withColumn("lead_time_days", F.coalesce("lead_time_days", default_lead_time))
        .select(
            "sku_id",
            F.col("units").alias("annual_units"),
            "lead_time_days",
            F.coalesce(cost, default_cost).alias("unit_cost"),
            "estimated",
            F.coalesce(positive_or_null("reorder_qty"), default_quantity).alias(
                "reorder_qty"
            ),
            F.col("reorder_point").alias("standing_point"),
            (weekly_mean * protection_weeks).alias("lead_demand"),
            (weekly_stddev * F.sqrt(3 * protection_weeks) / pi).alias("lead_scale"),
        )
    )


def make_fill_simulator(sales: DataFrame, as_of: date) -> FillEstimator:
    """Return an estimator that computes units filled by backtesting on the 52 weeks of orders up to ``as_of``."""
    return lambda policy: reorder_policy_backtest(
        sales, policy, as_of, keep=policy.columns
    )


def service_level_allocation(
    inputs: DataFrame,
    replay: FillEstimator | None = None,
    target_pct: Percent = FILL_TARGET_PCT,
    carrying_pct: Percent = CARRYING_PCT,
) -> DataFrame:
    """Compute each SKU's ``reorder_point``, expected fill rate and annual carrying cost.

    ``inputs`` comes from ``build_allocation_inputs``. The fill rate, weighted by ``annual_units``, must meet the
    target in both the model and the optional ``replay`` backtest. If no shadow price achieves this, the highest
    candidate reorder points are returned and ``target_met`` is false. The current reorder point is evaluated with
    the same model for comparison. SKUs without demand get a reorder point of 0 and a null fill rate.
    """
    if not 0 < target_pct < 100:
        raise ValueError(
            "The fill target must lie between 0 and 100 percent, both excluded."
        )
    inputs = eager_checkpoint(inputs)
    target = float(target_pct) / 100
    log_price = _search_min_log_price(inputs, _expected_fill, target, _LOG_PRICES)
    if replay and log_price is not None:
        log_price = _search_min_log_price(
            inputs, replay, target, log_price + _SURCHARGES
        )
    if not (target_met := log_price is not None):
        logger.warning("No reorder points reach a fill rate of %s%%", target_pct)
        log_price = float(_LOG_PRICES[-1])

    def carrying_cost(point: Column) -> Column:
        average_stock = (
            F.col("reorder_qty") / 2
            + point
            - F.col("lead_demand")
            + _expected_shortage_per_cycle(point)
        )
        return average_stock * F.col("unit_cost") * (float(carrying_pct) / 100)

    optimal_point = F.col("reorder_point")
    current_point = F.col("standing_point")
    return inputs.withColumn(
        "reorder_point", _optimal_reorder_point(F.lit(log_price))
    ).select(
        "sku_id",
        "annual_units",
        "lead_time_days",
        "reorder_qty",
        optimal_point,
        _fill_rate(optimal_point).alias("expected_fill_rate"),
        carrying_cost(optimal_point).alias("carrying_cost"),
        current_point,
        _fill_rate(current_point).alias("standing_fill_rate"),
        carrying_cost(current_point).alias("standing_carrying_cost"),
        "estimated",
        F.lit(target_met).alias("target_met"),
    )


def _optimal_reorder_point(log_price: Column) -> Column:
    """Return the reorder point at which the marginal cost of preventing a lost unit equals the shadow price."""
    mean = F.col("lead_demand")
    scale = F.col("lead_scale")
    log_odds = log_price + F.ln(
        F.col("annual_units") / (F.col("unit_cost") * F.col("reorder_qty"))
    )
    reorder_point = F.when(scale > 0, F.rint(mean + scale * log_odds)).otherwise(
        F.ceil(mean)
    )
    return F.greatest(reorder_point.cast("bigint"), F.lit(0))


def _expected_shortage_per_cycle(reorder_point: Column) -> Column:
    """Return expected demand in excess of the reorder point, in a form that avoids overflow in the exponential."""
    shortfall = F.col("lead_demand") - reorder_point
    scale = positive_or_null("lead_scale")
    return (shortfall + F.abs(shortfall)) / 2 + F.zeroifnull(
        scale * F.log1p(F.exp(-F.abs(shortfall) / scale))
    )


def _fill_rate(reorder_point: Column) -> Column:
    rate = F.greatest(
        1 - _expected_shortage_per_cycle(reorder_point) / F.col("reorder_qty"),
        F.lit(0.0),
    )
    return only_if((F.col("annual_units") > 0) & reorder_point.isNotNull(), rate)


def _expected_fill(policy: DataFrame) -> DataFrame:
    return policy.withColumn(
        "units_filled", F.col("annual_units") * _fill_rate(F.col("reorder_point"))
    )


def _search_min_log_price(
    inputs: DataFrame, estimator: FillEstimator, target: float, grid: Sequence[float]
) -> float | None:
    """Refine an ascending grid to find the lowest log price that meets the overall fill rate target, if any."""
    best_log_price = None
    for _ in range(_SEARCH_PASSES):
        log_prices = list(map(float, grid))
        candidates = inputs.filter("annual_units > 0").withColumn(
            "log_price", F.explode(F.lit(log_prices))
        )
        estimates = estimator(
            candidates.withColumn(
                "reorder_point", _optimal_reorder_point(F.col("log_price"))
            )
        )
        fill_rates = dict(
            estimates.groupBy("log_price")
            .agg(F.sum("units_filled") / F.sum("annual_units"))
            .collect()
        )
        best_idx = next(
            (
                i
                for i, log_price in enumerate(log_prices)
                if fill_rates.get(log_price, 1) >= target
            ),
            None,
        )
        if best_idx is None:
            break
        best_log_price = log_prices[best_idx]
        if best_idx == 0:
            break
        grid = np.linspace(log_prices[best_idx - 1], best_log_price, len(log_prices))
    return best_log_price
