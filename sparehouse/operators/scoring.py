"""Composite score and tier recommendation per SKU, based on its percentile ranks within its category."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import case_when, only_if, positive_or_null
from sparehouse.functions.exact import to_money_or_zero
from sparehouse.functions.periods import Period
from sparehouse.operators.ranking import count_below
from sparehouse.operators.rows import null_safe_join
from sparehouse.operators.totals import sales_by_sku, stock_by_sku
from sparehouse.sources.scratch import eager_checkpoint

# Weight of each metric: the points, out of 100, awarded to the top SKU in a category.
SCORE_WEIGHTS = {"revenue": 50, "unit_turns": 30, "fill_rate": 20}

# Minimum percentile among a category's distinct scores for each tier, highest tier first.
TIER_THRESHOLDS = {"Grow": 80, "Maintain": 40, "Review": 10}
LOWEST_TIER = "Exit"


def sku_composite_tier(
    sales: DataFrame,
    skus: DataFrame,
    snapshots: DataFrame,
    as_of: date,
    weights: Mapping[str, int] = SCORE_WEIGHTS,
) -> DataFrame:
    """Score every SKU from 0 to 100 and recommend whether to grow, maintain, review or exit it.

    The score is a weighted sum of the SKU's percentiles in revenue, stock turnover and fill rate over 52 weeks.
    Percentiles keep one bestseller from compressing all other scores. A null metric ranks
    lowest, tied values earn equal points, and tied scores share a tier.
    """
    metrics = eager_checkpoint(_compute_sku_metrics(sales, skus, snapshots, as_of))
    scored = eager_checkpoint(
        metrics.join(_compute_composite_scores(metrics, weights), "sku_id")
    )
    tier_cases = (
        (F.col("composite_score") >= F.col(tier), tier) for tier in TIER_THRESHOLDS
    )
    return null_safe_join(
        scored, eager_checkpoint(_compute_tier_cutoffs(scored)), ["category"]
    ).select(
        *scored.columns,
        case_when(tier_cases, otherwise=LOWEST_TIER).alias("tier_recommendation"),
    )


def _compute_sku_metrics(
    sales: DataFrame, skus: DataFrame, snapshots: DataFrame, as_of: date
) -> DataFrame:
    units_shipped = F.zeroifnull("units_shipped").cast("double")
    return (
        skus.join(
            sales_by_sku(
                sales.filter(Period.weeks_until(as_of).contains("order_date"))
            ),
            "sku_id",
            "left",
        )
        .join(stock_by_sku(snapshots), "sku_id", "left")
        .select(
            "sku_id",
            "category",
            to_money_or_zero("revenue").alias("revenue"),
            (units_shipped / positive_or_null("units_ordered")).alias("fill_rate"),
            (
                units_shipped * F.col("units_count") / positive_or_null("units_sum")
            ).alias("unit_turns"),
        )
    )


def _compute_composite_scores(
    metrics: DataFrame, weights: Mapping[str, int]
) -> DataFrame:
    """Compute each SKU's ``composite_score``.

    Many SKUs share a value, such as zero revenue or a perfect fill rate. Each distinct value is ranked
    once, and Spark can split skewed partitions when the percentiles are joined back.
    """
    unpivoted = metrics.unpivot(
        ["sku_id", "category"], list(weights), "measure", "value"
    )
    percent_ranks = eager_checkpoint(
        _compute_percent_ranks(unpivoted, "value", ["category", "measure"])
    )
    weighted_scores = (
        weight * F.max(only_if(F.col("measure") == name, "percentile"))
        for name, weight in weights.items()
    )
    return (
        null_safe_join(unpivoted, percent_ranks, ["category", "measure", "value"])
        .groupBy("sku_id")
        .agg(sum(weighted_scores).alias("composite_score"))
    )


def _compute_tier_cutoffs(scored: DataFrame) -> DataFrame:
    """Return one row per category, with a minimum score column named after each tier in ``TIER_THRESHOLDS``."""
    percent_ranks = _compute_percent_ranks(
        scored.select("category", "composite_score").distinct(),
        "composite_score",
        ["category"],
    )
    return percent_ranks.groupBy("category").agg(
        *(
            F.min(
                only_if(100 * F.col("percentile") >= threshold, "composite_score")
            ).alias(tier)
            for tier, threshold in TIER_THRESHOLDS.items()
        )
    )


def _compute_percent_ranks(
    df: DataFrame, value_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Compute the percent rank (0 to 1) of each distinct value within its group, or 0.5 for a single-row group."""
    percent_rank = F.col("below") / positive_or_null(F.col("population") - 1)
    return count_below(df, value_col, group_by).select(
        *group_by, value_col, F.ifnull(percent_rank, F.lit(0.5)).alias("percentile")
    )
