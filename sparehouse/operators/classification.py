"""SKU classification for inventory planning: ABC by revenue and XYZ by demand variability."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.defaults import ABC_CUTOFFS
from sparehouse.functions.columns import case_when, only_if, positive_or_null
from sparehouse.functions.exact import (
    Cutoffs,
    as_decimal,
    to_money,
    to_money_or_zero,
    percent,
    sample_stddev,
    variance_numerator,
    square,
)
from sparehouse.functions.periods import Period
from sparehouse.operators.concentration import rank_by_revenue, share_tier
from sparehouse.operators.demand import compute_demand_moments, build_demand_series
from sparehouse.operators.rows import create_lookup_df
from sparehouse.operators.totals import sales_by_sku

ABC_ORDER = ("category", "rank_in_category")

# Variability is measured over periods of this many days; weekly figures make nearly every SKU erratic.
XYZ_PERIOD_DAYS = 28


def abc_classes(
    sales: DataFrame, skus: DataFrame, cutoffs: Cutoffs = ABC_CUTOFFS
) -> DataFrame:
    """Classify each SKU as A, B or C by its cumulative share of category revenue.

    Unsold SKUs have revenue 0. The share includes the SKU itself, so a category's only SKU is C, as
    is every SKU in a category without revenue.
    """
    sku_revenue = skus.join(sales_by_sku(sales), "sku_id", "left").select(
        "sku_id", "category", to_money_or_zero("revenue").alias("revenue")
    )
    return rank_by_revenue(sku_revenue, "sku_id", ["category"]).select(
        "sku_id",
        "category",
        F.col("revenue").alias("total_revenue"),
        F.col("running_rank").alias("rank_in_category"),
        percent("running_revenue", "overall_revenue", scale=4).alias(
            "cumulative_pct_in_category"
        ),
        share_tier(cutoffs, "ABC").alias("abc_class"),
    )


def abc_classification(
    sales: DataFrame, skus: DataFrame, cutoffs: Cutoffs = ABC_CUTOFFS
) -> DataFrame:
    """Return ``abc_classes`` sorted by category and rank for reporting."""
    return abc_classes(sales, skus, cutoffs).orderBy(*ABC_ORDER)


def abc_distribution(classified_skus: DataFrame) -> DataFrame:
    """Compute each class's share of its category's SKUs and revenue from the output of ``abc_classes``."""
    category_window = Window.partitionBy("category")
    return (
        classified_skus.groupBy("category", "abc_class")
        .agg(
            F.count("*").alias("sku_count"),
            to_money(F.sum("total_revenue")).alias("class_revenue"),
        )
        .select(
            "category",
            "abc_class",
            "sku_count",
            percent("sku_count", F.sum("sku_count").over(category_window)).alias(
                "pct_of_skus"
            ),
            "class_revenue",
            percent(
                "class_revenue", F.sum("class_revenue").over(category_window)
            ).alias("pct_of_category_revenue"),
        )
        .orderBy("category", "abc_class")
    )


def abc_migration(
    sales: DataFrame, skus: DataFrame, as_of: date, cutoffs: Cutoffs = ABC_CUTOFFS
) -> DataFrame:
    """Count SKUs per category and ABC class transition between two consecutive 52-week years."""
    current_year = Period.weeks_until(as_of)
    years = {"prior": current_year.previous(), "current": current_year}
    yearly_revenue = (
        sales.filter(Period(years["prior"].first, as_of).contains("order_date"))
        .groupBy("sku_id")
        .agg(
            *(
                F.sum(only_if(period.contains("order_date"), "revenue")).alias(year)
                for year, period in years.items()
            )
        )
    )
    # Both years are ranked in one pass, as separate groups.
    sku_years = (
        skus.join(yearly_revenue, "sku_id", "left")
        .unpivot(["sku_id", "category"], list(years), "year", "revenue")
        .withColumn("revenue", to_money_or_zero("revenue"))
    )
    ranked = rank_by_revenue(sku_years, "sku_id", ["year", "category"]).withColumn(
        "class", share_tier(cutoffs, "ABC")
    )

    def pivot_year(year: str, column: str) -> Column:
        return F.max(only_if(F.col("year") == year, column)).alias(f"{year}_{column}")

    return (
        ranked.groupBy("sku_id", "category")
        .agg(
            *(
                pivot_year(year, column)
                for year, column in product(years, ("class", "revenue"))
            )
        )
        .groupBy("category", "prior_class", "current_class")
        .agg(
            F.count("*").alias("sku_count"),
            to_money(F.sum("prior_revenue")).alias("prior_revenue"),
            to_money(F.sum("current_revenue")).alias("current_revenue"),
        )
    )


def xyz_classification(
    sales: DataFrame,
    skus: DataFrame,
    as_of: date,
    cutoffs: tuple[float, float] = (0.5, 1.0),
) -> DataFrame:
    """Classify each SKU as X (stable), Y (variable) or Z (erratic) over thirteen four-week periods.

    ``cutoffs`` are the maximum coefficients of variation for X and Y. The comparison uses exact squared
    values, so a SKU exactly at a cutoff gets the more stable class. SKUs without positive demand are Z.
    """
    year = Period.weeks_until(as_of)
    num_periods = year.days // XYZ_PERIOD_DAYS
    mean = F.col("units") / num_periods
    stddev = sample_stddev("units", "squares", num_periods)

    def cv_at_most(cutoff: float) -> Column:
        threshold = square("units") * ((num_periods - 1) * as_decimal(cutoff) ** 2)
        return (F.col("units") > 0) & (
            num_periods * variance_numerator("units", "squares", num_periods)
            <= threshold
        )

    return compute_demand_moments(
        build_demand_series(sales, "units_ordered", year, XYZ_PERIOD_DAYS), skus
    ).select(
        "sku_id",
        mean.alias("mean_demand"),
        stddev.alias("stddev_demand"),
        (stddev / positive_or_null(mean)).alias("cv"),
        case_when(
            zip(map(cv_at_most, cutoffs), "XY", strict=True), otherwise="Z"
        ).alias("xyz_class"),
    )


def abc_xyz_matrix(classified_skus: DataFrame) -> DataFrame:
    """Count SKUs and sum ``revenue`` for all nine combinations of ``abc_class`` and ``xyz_class``."""
    keys = ["abc_class", "xyz_class"]
    global_window = Window.partitionBy()
    totals = classified_skus.groupBy(*keys).agg(
        F.count("*").alias("sku_count"), F.sum("revenue").alias("revenue")
    )
    return (
        create_lookup_df(classified_skus.sparkSession, keys, product("ABC", "XYZ"))
        .join(totals, keys, "left")
        .withColumns(
            {
                "sku_count": F.zeroifnull("sku_count"),
                "revenue": to_money_or_zero("revenue"),
            }
        )
        .withColumn(
            "pct_of_revenue", percent("revenue", F.sum("revenue").over(global_window))
        )
        .orderBy(*keys)
    )
