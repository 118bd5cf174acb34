"""Estimate the association between discount and order quantity. The estimates are not causal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import only_if, sum_columns
from sparehouse.operators.rows import null_safe_join
from sparehouse.sources.scratch import stage_to_parquet

# Upper bound on the absolute slope, given 32-bit quantities and discounts with four decimal places.
_MAX_SLOPE = 1e6

# Step size limit: enough to double the slope, plus this much change in log fitted quantity across the discount
# range. This stops a skewed category from overshooting so far that it takes dozens of iterations to recover.
_MAX_TILT = 4

# The solver has converged once a step is this small, typically on the fifth iteration.
_CONVERGENCE_TOLERANCE = 1e-12
_MAX_ITERATIONS = 200


def discount_response(
    sales: DataFrame, skus: DataFrame, min_lines: int = 30
) -> DataFrame:
    """Fit a log-link Poisson regression of ordered units on discount for each category.

    ``base_units`` is the expected quantity at zero discount and ``lift_per_10_points`` is the multiplier per
    ten percentage points. Both are null with fewer than ``min_lines`` lines or a single distinct discount.

    At the maximum likelihood estimate, fitted and observed units have the same mean discount. The fitted
    mean increases with the slope, so bracketed root finding applies. Each iteration runs one aggregation over
    the line counts per category and discount, covering all categories that have not yet converged.
    """
    totals = stage_to_parquet(_aggregate_by_discount(sales, skus))
    discount = F.col("discount")
    slope = F.col("slope")
    can_fit = (F.col("lines") >= min_lines) & (F.col("lowest") < F.col("highest"))
    weighted_discounts = F.sum(F.col("cell_units") * F.col("discount_pct")).cast(
        "double"
    )
    category_stats = totals.groupBy("category").agg(
        F.sum("cell_lines").alias("lines"),
        F.sum("cell_units").alias("units"),
        (weighted_discounts / F.sum("cell_units")).alias("mean_discount"),
        F.min(discount).alias("lowest"),
        F.max(discount).alias("highest"),
    )
    initial = dict(
        slope=only_if(can_fit, F.lit(0.0)),
        low=-_MAX_SLOPE,
        high=_MAX_SLOPE,
        mass=1.0,
        done=~can_fit,
    )
    state = stage_to_parquet(
        category_stats.withColumns(
            {name: F.lit(value) for name, value in initial.items()}
        )
    )
    for _ in range(_MAX_ITERATIONS):
        if (unconverged := state.filter("NOT done")).isEmpty():
            break
        state = stage_to_parquet(
            state.filter("done").unionByName(
                _newton_bisection_step(unconverged, totals)
            )
        )
    return state.select(
        "category",
        "lines",
        (F.col("units") / F.col("mass") * F.exp(-slope * _peak_discount())).alias(
            "base_units"
        ),
        F.exp(10 * slope).alias("lift_per_10_points"),
    )


def _aggregate_by_discount(sales: DataFrame, skus: DataFrame) -> DataFrame:
    """Aggregate lines and units per category and discount. These are sufficient statistics for the likelihood."""
    return (
        sales.filter("units_ordered >= 1 AND discount_pct >= 0 AND discount_pct <= 100")
        .groupBy("sku_id", "discount_pct")
        .agg(
            F.count("*").alias("cell_lines"), F.sum("units_ordered").alias("cell_units")
        )
        .join(skus.select("sku_id", "category"), "sku_id")
        .groupBy("category", "discount_pct")
        .agg(*sum_columns("cell_lines", "cell_units"))
        .withColumn("discount", F.col("discount_pct").cast("double"))
    )


def _peak_discount() -> Column:
    """Return the discount with the largest fitted quantity. Subtracting it keeps exponents <= 0, avoiding overflow."""
    return F.when(F.col("slope") > 0, F.col("highest")).otherwise(F.col("lowest"))


def _newton_bisection_step(state: DataFrame, totals: DataFrame) -> DataFrame:
    """Update ``slope`` with a Newton step, falling back to bisection if it would leave [``low``, ``high``].

    ``mass`` is the category's total fitted units, relative to those of one line at the peak discount.
    """
    slope = F.col("slope")
    dev = F.col("discount") - F.col("mean_discount")
    weight = F.col("cell_lines") * F.exp(slope * (F.col("discount") - _peak_discount()))
    moments = (
        null_safe_join(totals, state, ["category"])
        .groupBy(*state.drop("mass").columns)
        .agg(
            F.sum(weight).alias("mass"),
            F.sum(weight * dev).alias("first"),
            F.sum(weight * dev * dev).alias("second"),
        )
    )
    error = F.col("first") / F.col("mass")
    low = F.when(error < 0, slope).otherwise(F.col("low"))
    high = F.when(error > 0, slope).otherwise(F.col("high"))
    newton_slope = slope - F.try_divide(
        error, F.col("second") / F.col("mass") - error * error
    )
    max_step = F.abs(slope) + _MAX_TILT / (F.col("highest") - F.col("lowest"))
    candidate = F.when(newton_slope.between(low, high), newton_slope).otherwise(
        (low + high) / 2
    )
    next_slope = F.least(F.greatest(candidate, slope - max_step), slope + max_step)
    converged = F.abs(next_slope - slope) <= _CONVERGENCE_TOLERANCE * (1 + F.abs(slope))
    updates = {
        "slope": F.when(converged, slope).otherwise(next_slope),
        "low": low,
        "high": high,
        "done": converged,
    }
    return moments.withColumns(updates).select(*state.columns)
