"""Linear trend and annual seasonality of demand per category."""

from __future__ import annotations

from datetime import date
from math import pi

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.functions.columns import sum_columns
from sparehouse.functions.periods import Period
from sparehouse.operators.demand import (
    fill_missing_weeks,
    units_by_week,
    aggregate_weekly_orders,
)

COEFFICIENTS = ("intercept", "trend", "sin_coef", "cos_coef")

_RADIANS_PER_WEEK = 2 * pi / 52

# Smaller results are floating-point noise and are reported as zero.
_ZERO_TOLERANCE = 1e-9


def annual_seasonality(week: Column) -> Column:
    """Evaluate the seasonal component for a week from the ``sin_coef`` and ``cos_coef`` columns."""
    angle = _RADIANS_PER_WEEK * week
    return F.col("sin_coef") * F.sin(angle) + F.col("cos_coef") * F.cos(angle)


def coefficient_weights(week: Column, weeks: int) -> dict[str, Column]:
    """Return a week's least-squares weight for each of the ``COEFFICIENTS`` in a series of length ``weeks``.

    All series share one design matrix, so its pseudo-inverse is constant and each coefficient is a weighted sum.
    """
    steps = np.arange(weeks)
    angles = _RADIANS_PER_WEEK * steps
    angle = _RADIANS_PER_WEEK * week
    pseudo_inverse = np.linalg.pinv(
        np.column_stack([np.ones(weeks), steps, np.sin(angles), np.cos(angles)])
    )
    terms = [F.lit(1.0), week, F.sin(angle), F.cos(angle)]
    rows = zip(COEFFICIENTS, (pseudo_inverse @ pseudo_inverse.T).tolist(), strict=True)
    return {
        name: sum(factor * term for factor, term in zip(row, terms, strict=True))
        for name, row in rows
    }


def fit_curves(weekly_demand: DataFrame, weeks: int) -> DataFrame:
    """Fit a linear trend plus annual seasonality to each category's weekly ``units`` by least squares.

    ``week`` is zero-based, and missing weeks are treated as zero demand.
    """
    # Center on the mean so that rounding error on a large baseline does not mask a small seasonal amplitude.
    week = F.col("week")
    units = F.col("units")
    mean = F.col("mean")
    coefficients = {
        name: F.sum((units - mean) * weight).over(Window.partitionBy("category"))
        for name, weight in coefficient_weights(week, weeks).items()
    }
    coefficients["intercept"] += mean
    residual = (
        units - F.col("intercept") - F.col("trend") * week - annual_seasonality(week)
    )
    return (
        weekly_demand.groupBy("category", "week")
        .agg(*sum_columns("units"))
        .groupBy("category")
        .agg((F.sum(units) / weeks).alias("mean"), units_by_week().alias("by_week"))
        .select(
            "category",
            mean,
            F.posexplode(fill_missing_weeks(F.col("by_week"), weeks)).alias(
                "week", "units"
            ),
        )
        .withColumns(coefficients)
        .groupBy("category", *COEFFICIENTS)
        .agg(F.sqrt(F.avg(residual * residual)).alias("rmse"))
        .withColumn("amplitude", F.hypot("sin_coef", "cos_coef"))
        .select("category", *map(_snap_to_zero, (*COEFFICIENTS, "amplitude", "rmse")))
    )


def seasonal_curve_fit(
    sales: DataFrame, skus: DataFrame, as_of: date, weeks: int = 156
) -> DataFrame:
    """Fit the trend and annual seasonality of weekly ordered units for each category with demand."""
    weekly_demand = aggregate_weekly_orders(sales, Period.weeks_until(as_of, weeks))
    return fit_curves(
        weekly_demand.join(skus.select("sku_id", "category"), "sku_id"), weeks
    )


def _snap_to_zero(name: str) -> Column:
    return F.when(F.abs(name) > _ZERO_TOLERANCE, F.col(name)).otherwise(0.0).alias(name)
