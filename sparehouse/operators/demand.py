"""Demand time series per SKU: level, variability and outliers.

Series are sparse: a period without sales has no row, and the formulas account for the implicit zeros.
After aggregation, the number of periods bounds the size of each SKU's window partition or array.
"""

from __future__ import annotations

from datetime import date, timedelta
from math import pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.functions.columns import ColumnOrName, positive_or_null
from sparehouse.functions.exact import sample_stddev, variance_numerator, square
from sparehouse.functions.periods import Period, last_saturday
from sparehouse.operators.totals import sales_by_sku

# The standard seasonal curve: (amplitude, phase offset as an ISO week) for each annual sine component.
SEASONAL_COMPONENTS = ((0.18, 10), (0.10, 36))


def build_demand_series(
    sales: DataFrame, measure: ColumnOrName, period: Period, step_days: int = 7
) -> DataFrame:
    """Sum ``measure`` as ``units`` per ``sku_id`` and zero-based time ``step`` within the period."""
    return (
        sales.filter(period.contains("order_date") & F.isnotnull(measure))
        .groupBy("sku_id", period.index("order_date", step_days).alias("step"))
        .agg(F.sum(measure).alias("units"))
    )


def aggregate_weekly_orders(sales: DataFrame, period: Period) -> DataFrame:
    """Sum ordered ``units`` per ``sku_id`` and zero-based ``week``, excluding non-positive quantities (corrections)."""
    return build_demand_series(
        sales.filter("units_ordered > 0"), "units_ordered", period
    ).withColumnRenamed("step", "week")


def compute_demand_moments(series: DataFrame, skus: DataFrame) -> DataFrame:
    """Add the sum (``units``) and sum of squares (``squares``) of each SKU's series to every row of ``skus``."""
    moments = series.groupBy("sku_id").agg(
        F.sum("units").alias("units"), F.sum(square("units")).alias("squares")
    )
    return skus.join(moments, "sku_id", "left").fillna(0, ["units", "squares"])


def units_by_week() -> Column:
    """Aggregate a weekly series into a map from ``week`` to ``units``."""
    return F.map_from_entries(F.collect_list(F.struct("week", "units")))


def fill_missing_weeks(weekly_units: Column, weeks: int) -> Column:
    """Convert a nullable ``units_by_week`` map to a dense array, filling missing weeks with zero."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(weeks - 1)),
        lambda week: F.zeroifnull(weekly_units[week]),
    )


def trailing_demand(
    sales: DataFrame,
    skus: DataFrame,
    as_of: date,
    weeks: int = 52,
    fallback: float = 0.05,
) -> DataFrame:
    """Compute each SKU's average daily shipped units for planning.

    By the planners' convention the window includes both endpoints, so it is one day longer than the
    divisor. ``fallback`` replaces a non-positive rate, which keeps days of cover finite.
    """
    period = Period(as_of - timedelta(weeks=weeks), as_of)
    return skus.join(
        sales_by_sku(sales.filter(period.contains("order_date"))), "sku_id", "left"
    ).select(
        "sku_id",
        F.zeroifnull("units_shipped").alias("units_shipped"),
        F.coalesce(
            positive_or_null("units_shipped") / (7 * weeks), F.lit(fallback)
        ).alias("avg_daily_demand"),
    )


def seasonal_index(iso_week: Column) -> Column:
    """Return a week's demand relative to the annual average on the standard curve, rounded to six decimals."""
    components = (
        amplitude * F.sin(2 * pi * (iso_week - phase) / 52)
        for amplitude, phase in SEASONAL_COMPONENTS
    )
    return F.round(sum(components, start=F.lit(1.0)), 6)


def sku_week_calendar(skus: DataFrame, end: date, weeks: int = 52) -> DataFrame:
    """Build a row per SKU for each of the last ``weeks`` Saturdays up to ``end``, with ISO week and seasonal index.

    The calendar is computed once as a single array and then exploded for each SKU.
    """
    saturday = Period.weeks_until(last_saturday(end), weeks).week_ending(
        F.col("id").cast("int")
    )
    calendar = (
        skus.sparkSession.range(weeks, numPartitions=1)
        .select(saturday.alias("week_ending"), F.weekofyear(saturday).alias("iso_week"))
        .withColumn("seasonal_index", seasonal_index(F.col("iso_week")))
        .agg(F.sort_array(F.collect_list(F.struct("*"))))
    )
    return skus.withColumn("weeks", calendar.scalar()).select(
        "sku_id", F.inline("weeks")
    )


def demand_spikes(
    sales: DataFrame,
    skus: DataFrame,
    as_of: date,
    weeks: int = 156,
    baseline_weeks: int = 13,
    z_threshold: int = 3,
    min_units: int = 10,
) -> DataFrame:
    """Find weeks with demand more than ``z_threshold`` standard deviations above the preceding weeks' mean.

    The comparison uses squared integers, so a week exactly at the threshold is never a spike. Exact
    squares are expensive, so they are computed only for weeks with at least ``min_units`` units.
    """
    period = Period.weeks_until(as_of, weeks)
    baseline_window = (
        Window.partitionBy("sku_id").orderBy("week").rangeBetween(-baseline_weeks, -1)
    )
    total = F.aggregate(
        "baseline", F.lit(0).cast("bigint"), lambda acc, units: acc + units
    )
    sum_of_squares = F.aggregate(
        "baseline", square(F.lit(0)), lambda acc, units: acc + square(units)
    )
    scaled_deviation = baseline_weeks * F.col("units") - F.col("total")
    squared_threshold = (
        z_threshold**2
        * baseline_weeks
        * variance_numerator("total", "squares", baseline_weeks)
    )
    return (
        aggregate_weekly_orders(sales, period)
        .join(skus, "sku_id", "left_semi")
        .withColumn("baseline", F.collect_list("units").over(baseline_window))
        .filter((F.col("week") >= baseline_weeks) & (F.col("units") >= min_units))
        .withColumns({"total": total, "squares": sum_of_squares})
        .filter(
            (scaled_deviation > 0)
            & ((baseline_weeks - 1) * square(scaled_deviation) > squared_threshold)
        )
        .select(
            "sku_id",
            period.week_ending("week").alias("week_ending"),
            "units",
            (F.col("total") / baseline_weeks).alias("baseline_mean"),
            sample_stddev("total", "squares", baseline_weeks).alias("baseline_stddev"),
        )
    )


def intermittent_demand_rate(
    sales: DataFrame, skus: DataFrame, as_of: date, weeks: int = 156, alpha: float = 0.1
) -> DataFrame:
    """Estimate weekly demand per SKU with Croston's method: smoothed demand size divided by smoothed interval.

    Unlike a moving average, the estimate does not decay during a slow mover's zero-demand weeks.
    """

    def build_state(size: Column, interval: Column, week: Column) -> Column:
        return F.struct(
            size.cast("double").alias("size"),
            interval.cast("double").alias("gap"),
            week.alias("week"),
        )

    def update_state(state: Column, demand: Column) -> Column:
        size = (1 - alpha) * state.size + alpha * demand.units
        interval = (1 - alpha) * state.gap + alpha * (demand.week - state.week)
        return build_state(size, interval, demand.week)

    first = F.col("demands")[0]
    rest = F.slice("demands", 2, weeks)
    estimates = (
        aggregate_weekly_orders(sales, Period.weeks_until(as_of, weeks))
        .groupBy("sku_id")
        .agg(F.sort_array(F.collect_list(F.struct("week", "units"))).alias("demands"))
        .select(
            "sku_id",
            F.size("demands").alias("demand_weeks"),
            F.aggregate(
                rest, build_state(first.units, first.week + 1, first.week), update_state
            ).alias("final"),
        )
    )
    final_state = F.col("final")
    return skus.join(estimates, "sku_id", "left").select(
        "sku_id",
        F.zeroifnull("demand_weeks").alias("demand_weeks"),
        final_state.size.alias("smoothed_size"),
        final_state.gap.alias("smoothed_interval"),
        F.zeroifnull(final_state.size / final_state.gap).alias("weekly_rate"),
    )
