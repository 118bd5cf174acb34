"""Weekly demand forecasts for every SKU.

Most SKUs have demand too sparse for an individual model, so parameters are pooled. Seasonality is
fitted per category. Each SKU's deseasonalised level is measured over several lookback windows and decays
when the SKU has gone without orders for much longer than usual. A single regression over all SKUs, trained
on rolling forecast origins across the last year, determines the weight of each window.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.functions.columns import only_if, positive_or_null, sum_columns
from sparehouse.functions.periods import Period
from sparehouse.models.linear import LinearModel, fit_blend
from sparehouse.models.seasonality import coefficient_weights, annual_seasonality
from sparehouse.operators.demand import aggregate_weekly_orders
from sparehouse.operators.rows import null_safe_join
from sparehouse.operators.totals import sales_by_sku
from sparehouse.sources.scratch import eager_checkpoint, stage_to_parquet

YEAR_WEEKS = 52
HORIZON_WEEKS = 8
TRAINING_ORIGINS = 6
LEVELS = {f"level_{span}": span for span in (4, 13, 52)}

# Prior odds that a SKU was discontinued after its latest order, before observing any inactivity.
RETIREMENT_ODDS = 0.002

# Above roughly this many units a week, the standard deviation of demand scales with the level, not its square root.
BESTSELLER_UNITS = 100

# A week of the year is a recurring peak, with its own seasonal index, if category demand reaches this multiple
# of its median in most years, and in at least two.
PEAK_FACTOR = 2

# For robustness, weekly demand is capped at this multiple of its baseline, e.g. when a backlog is booked on a
# single date. Recurring peaks use their own index as the baseline.
OUTLIER_FACTOR = 3

# Ridge penalty that shrinks the blend towards the 52-week level alone. It only matters with very few SKUs.
RIDGE = 10.0


@dataclass(frozen=True)
class Forecast:
    """``forecast_units`` per SKU and week, with the fitted level ``blend`` and per-category seasonal indices."""

    rows: DataFrame
    blend: LinearModel
    seasons: DataFrame


def forecast_demand(
    sales: DataFrame,
    skus: DataFrame,
    origin: date,
    outlier_factor: float = OUTLIER_FACTOR,
) -> Forecast:
    """Forecast each SKU's ordered units for the eight weeks after ``origin``, using all orders up to that date.

    An infinite ``outlier_factor`` disables outlier capping and gives a plain least-squares fit.
    """
    # Pad short histories to two years so that seasonality can be separated from trend.
    (days,) = (
        sales.filter("units_ordered > 0")
        .agg(F.datediff(F.lit(origin), F.min("order_date")))
        .first()
    )
    weeks = max((days or 0) // 7 + 1, 2 * YEAR_WEEKS)
    week = (
        (weeks - 1 - F.floor(F.datediff(F.lit(origin), "order_date") / 7))
        .cast("int")
        .alias("week")
    )
    orders = sales.filter("units_ordered > 0").filter(F.col("order_date") <= origin)
    catalogue = skus.select("sku_id", "category")
    weekly = orders.groupBy("sku_id", week).agg(F.sum("units_ordered").alias("units"))
    weekly = eager_checkpoint(weekly.repartition("sku_id").join(catalogue, "sku_id"))

    category_weeks = stage_to_parquet(
        _fit_category_seasonality(weekly, weeks, outlier_factor)
    )
    levels = eager_checkpoint(
        _levels(null_safe_join(weekly, category_weeks, ["category", "week"]), weeks)
    )
    blend = _fit_level_blend(levels.filter(F.col("origin") < weeks))
    week_ending = F.date_add(F.lit(origin), 7 * (F.col("week") - weeks + 1)).alias(
        "week_ending"
    )
    seasonality = category_weeks.filter(F.col("week") >= weeks).select(
        "category", week_ending, "season_index"
    )
    horizon = catalogue.withColumn(
        "week", F.explode(F.sequence(F.lit(weeks), F.lit(weeks + HORIZON_WEEKS - 1)))
    )
    predictions = (
        null_safe_join(
            horizon.select(*catalogue.columns, week_ending),
            seasonality,
            ["category", "week_ending"],
            "left",
        )
        .join(levels.filter(F.col("origin") == weeks), "sku_id", "left")
        .withColumn(
            "forecast_units",
            F.zeroifnull(positive_or_null(blend.prediction() * F.col("season_index"))),
        )
        .select("sku_id", "week_ending", "forecast_units")
    )
    return Forecast(predictions, blend, seasonality)


def join_actuals(forecast: DataFrame, sales: DataFrame, origin: date) -> DataFrame:
    """Add actual ordered units per week, and the weekly mean of the year up to ``origin`` as a baseline."""
    year = Period.weeks_until(origin)
    horizon = Period.weeks_until(origin + timedelta(weeks=HORIZON_WEEKS), HORIZON_WEEKS)
    actuals = aggregate_weekly_orders(sales, horizon).withColumn(
        "week_ending", horizon.week_ending("week")
    )
    last_year_sales = sales_by_sku(
        sales.filter("units_ordered > 0").filter(year.contains("order_date"))
    )
    return (
        forecast.join(last_year_sales, "sku_id", "left")
        .join(actuals, ["sku_id", "week_ending"], "left")
        .select(
            "sku_id",
            "week_ending",
            F.zeroifnull("units").alias("actual_units"),
            (F.zeroifnull("units_ordered") / year.weeks).alias("baseline_units"),
            "forecast_units",
        )
    )


def _fit_category_seasonality(
    weekly: DataFrame, weeks: int, outlier_factor: float
) -> DataFrame:
    """Compute ``season_index`` and a robust ``weight`` per category and week, from ``first_week`` to a year ahead.

    The index follows an annual harmonic, except at recurring peaks, which use their demand relative to the median.
    Weeks before a category's first order are treated as average, since zeros would be mistaken for a low season.
    """
    week, units = F.col("week"), F.col("units")
    by_category = Window.partitionBy("category")
    by_week_of_year = Window.partitionBy("category", week % YEAR_WEEKS)
    totals = weekly.groupBy("category", "week").agg(*sum_columns("units"))
    calendar = totals.groupBy("category").agg(F.min(week).alias("first_week"))
    calendar = calendar.withColumn(
        "week", F.explode(F.sequence("first_week", F.lit(weeks + YEAR_WEEKS - 1)))
    )

    demand_ratio = only_if(
        week < weeks, F.zeroifnull(units) / F.median(units).over(by_category)
    )
    sorted_ratios = F.sort_array(
        F.collect_list("height").over(by_week_of_year), asc=False
    )
    recurring_ratio = F.get(
        "heights", F.greatest(F.floor(F.size("heights") / 2), F.lit(1)).cast("int")
    )
    baseline = F.coalesce("peak", F.lit(1.0))
    weight = F.least(
        F.lit(1.0), F.try_divide(outlier_factor * baseline, F.col("height"))
    )
    adjusted_ratio = F.col("height") * F.col("weight") / baseline
    deviation = adjusted_ratio / F.avg(adjusted_ratio).over(by_category) - 1
    coef_weights = coefficient_weights(week, weeks)
    coefs = {
        name: F.sum(F.col("deviation") * coef_weights[name]).over(by_category)
        for name in ("sin_coef", "cos_coef")
    }
    return (
        null_safe_join(calendar, totals, ["category", "week"], "left")
        .withColumn("height", demand_ratio)
        .withColumn("heights", sorted_ratios)
        .withColumn("peak", only_if(recurring_ratio >= PEAK_FACTOR, recurring_ratio))
        .withColumn("weight", weight)
        .withColumn("deviation", deviation)
        .withColumns(coefs)
        .withColumn("season_index", F.coalesce("peak", F.exp(annual_seasonality(week))))
        .select("category", week, "first_week", "weight", "season_index")
    )


def _levels(weekly: DataFrame, weeks: int) -> DataFrame:
    """Compute trailing ``LEVELS`` and the horizon's ``outcome`` for each SKU and ``origin`` week with prior sales."""
    origins = [weeks - HORIZON_WEEKS * step for step in range(TRAINING_ORIGINS + 1)]
    lag = F.col("origin") - F.col("week")

    def weekly_mean(min_lag: int, max_lag: int) -> Column:
        observed_weeks = (
            F.least(F.lit(max_lag), F.col("origin") - F.min("first_week")) - min_lag + 1
        )
        return F.zeroifnull(
            F.sum(only_if(lag.between(min_lag, max_lag), "units"))
        ) / positive_or_null(observed_weeks)

    # Probability that an active SKU has no sales since its last order, given its historical share of selling weeks.
    sale_frequency = F.col("selling_weeks") / (
        F.col("first_age") - F.col("last_age") + HORIZON_WEEKS
    )
    no_sales_prob = F.pow(1 - sale_frequency, F.col("last_age") - 1)
    active_prob = no_sales_prob / (no_sales_prob + RETIREMENT_ODDS)
    return (
        weekly.withColumn(
            "units", F.col("units") * F.col("weight") / F.col("season_index")
        )
        .withColumn("origin", F.explode(F.lit(origins)))
        .groupBy("sku_id", "origin")
        .agg(
            *(weekly_mean(1, span).alias(name) for name, span in LEVELS.items()),
            weekly_mean(1 - HORIZON_WEEKS, 0).alias("outcome"),
            F.count(positive_or_null(lag)).alias("selling_weeks"),
            F.max(positive_or_null(lag)).alias("first_age"),
            F.min(positive_or_null(lag)).alias("last_age"),
        )
        .filter("selling_weeks > 0")
        .select(
            "sku_id",
            "origin",
            "outcome",
            *((active_prob * F.col(name)).alias(name) for name in LEVELS),
        )
    )


def _fit_level_blend(train_df: DataFrame) -> LinearModel:
    """Fit the level blend with inverse-variance weights so that high-volume SKUs do not dominate."""
    level = F.col("level_52")
    variance = 1 + level + level * level / BESTSELLER_UNITS
    prior = dict.fromkeys(LEVELS, 0.0) | {"level_52": 1.0}
    return fit_blend(
        train_df.filter(level > 0), prior, "outcome", weight=1 / variance, ridge=RIDGE
    )
