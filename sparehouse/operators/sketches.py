"""Approximate aggregations using mergeable sketches, for metrics that need a large shuffle to compute exactly.

Scanning a large table takes hundreds of thousands of tasks, which produce too many sketches for one task
to merge. Sketches are therefore merged in two stages: within each batch of tasks, then across batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.defaults import ABC_CUTOFFS
from sparehouse.functions.columns import only_if, sum_columns
from sparehouse.functions.exact import (
    HUNDREDTH,
    Cutoffs,
    Percent,
    as_decimal,
    compare_percent,
    to_money,
)
from sparehouse.functions.periods import month_start
from sparehouse.operators.rows import null_safe_join
from sparehouse.operators.totals import sales_by_sku
from sparehouse.schemas import SALES
from sparehouse.sources.scratch import stage_to_parquet

# Grouping sets of the category and month cube, indexed by Spark's ``grouping_id``.
_BUYER_LEVELS = ["category_month", "category", "month", "overall"]

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# These settings affect performance only, not the error bounds.
TASKS_PER_BATCH = 500
HISTOGRAM_BINS = 4096


def approx_distinct_buyers(
    sales: DataFrame, skus: DataFrame, precision_bits: int = 13
) -> DataFrame:
    """Estimate distinct buyers per category and month, with subtotals and a grand total.

    Builds one HyperLogLog sketch per category and month, and unions them for the totals. The
    relative standard error is about 1.04 / sqrt(2 ** ``precision_bits``), or 1.1% by default.
    """
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), precision_bits)
    return (
        sales.filter("order_date IS NOT NULL AND units_shipped > 0")
        .join(skus.select("sku_id", "category"), "sku_id")
        .groupBy(
            "category", month_start("order_date").alias("month_start"), _task_batch()
        )
        .agg(F.count("*").alias("lines"), sketch.alias("sketch"))
        .cube("category", "month_start")
        .agg(
            F.lit(_BUYER_LEVELS)[F.grouping_id().cast("int")].alias("level"),
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
        .select("level", "category", "month_start", "lines", "buyers")
    )


def approx_line_value_quantiles(
    sales: DataFrame, skus: DataFrame, sketch_size: int = 4096
) -> DataFrame:
    """Estimate p50, p90 and p99 of line revenue per category and channel using KLL sketches.

    Each quantile is an observed value, with a normalized rank standard error of about 1 / ``sketch_size``.
    Results are exact for groups with fewer than ``sketch_size`` lines.
    """
    cents = (F.col("revenue") * 100).cast("bigint")
    merged = F.kll_merge_agg_bigint("sketch", sketch_size)
    quantiles = (
        (F.kll_sketch_get_quantile_bigint(merged, F.lit(rank)) * HUNDREDTH)
        .cast(SALES.type_of("revenue"))
        .alias(name)
        for name, rank in _QUANTILES.items()
    )
    return (
        sales.filter("revenue IS NOT NULL")
        .join(skus.select("sku_id", "category"), "sku_id")
        .groupBy("category", "order_channel", _task_batch())
        .agg(
            F.count("*").alias("lines"),
            F.kll_sketch_agg_bigint(cents, sketch_size).alias("sketch"),
        )
        .groupBy("category", "order_channel")
        .agg(*sum_columns("lines"), *quantiles)
    )


def approx_abc_cutoffs(
    sales: DataFrame,
    skus: DataFrame,
    cutoffs: Cutoffs = ABC_CUTOFFS,
    tolerance_pct: Percent = 0.5,
) -> DataFrame:
    """Estimate the SKU revenues at which each category's cumulative share crosses the A and B cutoffs.

    Avoids sorting SKUs by summing revenue into a log-scale histogram. Only the bin containing a cutoff is refined,
    until it holds one distinct value or at most ``tolerance_pct`` of category revenue. One pass is usually enough.
    """
    revenues = stage_to_parquet(
        sales_by_sku(sales)
        .filter("revenue > 0")
        .join(skus, "sku_id")
        .select("category", "revenue")
    )
    targets = F.explode(
        F.create_map(
            *(
                F.lit(item)
                for pair in zip("ab", map(as_decimal, cutoffs))
                for item in pair
            )
        )
    )
    ranges = (
        revenues.groupBy("category")
        .agg(
            F.count("*").alias("skus"),
            to_money(F.sum("revenue")).alias("category_revenue"),
            *_revenue_range_aggregates(),
        )
        .select("*", to_money(F.lit(0)).alias("above"), targets.alias("tier", "share"))
    )
    needs_split = (F.col("low") < F.col("high")) & (
        compare_percent("inside", "category_revenue", tolerance_pct) > 0
    )
    ranges = stage_to_parquet(ranges)
    while not (pending_ranges := ranges.filter(needs_split)).isEmpty():
        ranges = stage_to_parquet(
            ranges.filter(~needs_split).unionByName(
                _find_threshold_bins(revenues, pending_ranges)
            )
        )
    cutoff_columns = (
        F.max(only_if(F.col("tier") == tier, "high")).alias(f"{tier}_cutoff")
        for tier in "ab"
    )
    return ranges.groupBy("category", "skus", "category_revenue").agg(*cutoff_columns)


def _revenue_range_aggregates() -> list[Column]:
    aggregates = {"low": F.min, "high": F.max, "inside": F.sum}
    return [
        to_money(aggregate("revenue")).alias(name)
        for name, aggregate in aggregates.items()
    ]


def _find_threshold_bins(revenues: DataFrame, ranges: DataFrame) -> DataFrame:
    """Narrow each revenue range to the histogram bin where the cumulative share reaches ``share``.

    The ``above`` column holds the total revenue of the SKUs ranked above the range.
    """

    def log_offset(column: str) -> Column:
        return F.log1p((F.col(column) - F.col("low")).cast("double") / F.col("low"))

    bin_desc_window = Window.partitionBy("category", "tier").orderBy(F.desc("bin"))
    target = F.col("category_revenue") * F.col("share")
    return (
        null_safe_join(revenues, ranges, ["category"])
        .filter("revenue BETWEEN low AND high")
        .withColumn(
            "bin", F.floor(HISTOGRAM_BINS * log_offset("revenue") / log_offset("high"))
        )
        .groupBy(*ranges.drop("low", "high", "inside").columns, "bin")
        .agg(*_revenue_range_aggregates())
        .withColumn(
            "above",
            to_money(
                F.col("above") + F.sum("inside").over(bin_desc_window) - F.col("inside")
            ),
        )
        .filter(
            (100 * F.col("above") <= target)
            & (target <= 100 * (F.col("above") + F.col("inside")))
        )
        .withColumn("place", F.row_number().over(bin_desc_window))
        .filter("place = 1")
        .select(*ranges.columns)
    )


def approx_heavy_hitters(sales: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find SKUs and customers on at least 1 / ``one_in`` of sales lines, in one pass without shuffling by id.

    Uses a frequent-items sketch with 10 * ``one_in`` counters. It never undercounts, so there are no
    false negatives, and it overcounts by less than half the threshold.
    """
    id_columns = {"sku": "sku_id", "customer": "customer_id"}
    num_counters = F.lit(10 * one_in)

    def build_sketch(dimension: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", F.col(id_columns[dimension]), num_counters
        ).alias(dimension)

    def estimate_top_k(dimension: str) -> Column:
        merged = F.call_function("approx_top_k_combine", F.col(dimension), num_counters)
        return F.call_function(
            "approx_top_k_estimate", merged, F.lit(2 * one_in)
        ).alias(dimension)

    return (
        sales.groupBy(_task_batch())
        .agg(F.count("*").alias("lines"), *map(build_sketch, id_columns))
        # Spark cannot combine zero sketches. Unlike a global aggregate, grouping by a constant skips empty input.
        .groupBy(F.lit("all"))
        .agg(F.sum("lines").alias("total_lines"), *map(estimate_top_k, id_columns))
        .unpivot("total_lines", list(id_columns), "dimension", "top")
        .select(
            "dimension", F.inline("top").alias("id", "estimated_lines"), "total_lines"
        )
        .filter(F.col("estimated_lines") * one_in >= F.col("total_lines"))
    )


def _task_batch() -> Column:
    return F.floor(F.spark_partition_id() / TASKS_PER_BATCH).alias("task_batch")
