"""Classify SKUs as stable, moderate or erratic by the variability of their weekly order counts."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import case_when
from sparehouse.functions.exact import ratio, variance_numerator, square
from sparehouse.functions.periods import Period
from sparehouse.operators.demand import compute_demand_moments, build_demand_series
from sparehouse.operators.ranking import add_running_totals
from sparehouse.sources.scratch import eager_checkpoint

WEEKS = 52

# Clustering runs on bins that are narrow in both rank and value. With 52 weekly counts,
# ln(1 + dispersion) is below 4, so there are at most twice this many bins.
BINS = 1000


def demand_archetypes(
    sales: DataFrame, skus: DataFrame, as_of: date, min_lines: int = 26
) -> DataFrame:
    """Cluster SKUs with at least ``min_lines`` order lines in 52 weeks into X, Y and Z, from stable to erratic.

    ``dispersion`` is the variance in excess of Poisson variance, divided by the squared mean. Clusters
    minimise the squared distances of ln(1 + dispersion) to their ``centre``. In one dimension this reduces
    to choosing two split points, so all pairs of bin boundaries are evaluated, which avoids local optima.
    """
    lines = F.col("units")
    excess_variance = WEEKS * (
        variance_numerator(lines, "squares", WEEKS) - (WEEKS - 1) * lines
    )
    dispersion = F.greatest(
        ratio(excess_variance, (WEEKS - 1) * square(lines), scale=6), F.lit(0)
    )
    sku_stats = eager_checkpoint(
        compute_demand_moments(
            build_demand_series(sales, F.lit(1), Period.weeks_until(as_of, WEEKS)), skus
        )
        .filter(lines >= min_lines)
        .select(
            "sku_id",
            (lines / WEEKS).alias("mean_lines"),
            dispersion.cast("double").alias("dispersion"),
        )
    )
    upper_bounds, centroids = _fit_clusters(sku_stats)
    conditions = [F.col("dispersion") <= bound for bound in upper_bounds]
    return sku_stats.withColumns(
        {
            "archetype": case_when(zip(conditions, "XYZ", strict=False)).cast("string"),
            "centre": case_when(zip(conditions, centroids, strict=True)).cast("double"),
        }
    )


def _fit_clusters(sku_stats: DataFrame) -> tuple[list[float], list[float]]:
    """Return each cluster's maximum dispersion and centroid, ascending. Only the bins are collected to the driver."""
    log_dispersion = F.log1p("dispersion")
    scaled_rank = F.col("running_rank") / F.col("overall_rank")
    scaled_value = log_dispersion / 4
    bins = sorted(
        add_running_totals(
            sku_stats.groupBy("dispersion").count(), ["dispersion"], {"rank": F.lit(1)}
        )
        .groupBy(F.floor(BINS * scaled_rank), F.floor(BINS * scaled_value))
        .agg(
            F.max("dispersion").alias("largest"),
            F.sum("count").alias("skus"),
            F.sum(F.col("count") * log_dispersion).alias("total"),
        )
        .select("largest", "skus", "total")
        .collect()
    )
    if not bins:
        return [], []
    upper_bounds, sku_counts, totals = np.array(bins, dtype=float).T
    starts = [0, *_find_optimal_splits(sku_counts, totals)]
    centroids = np.add.reduceat(totals, starts) / np.add.reduceat(sku_counts, starts)
    return np.maximum.reduceat(upper_bounds, starts).tolist(), centroids.tolist()


def _find_optimal_splits(counts: np.ndarray, totals: np.ndarray) -> list[int]:
    """Return the start indices of clusters 2 and 3. Maximising sum(total^2 / count) minimises the squared error."""
    num_bins = len(counts)
    if num_bins < 3:
        return list(range(1, num_bins))
    cum_counts, cum_totals = (
        np.concatenate([[0], np.cumsum(values)]) for values in (counts, totals)
    )
    lower_splits, upper_splits = (
        indices + 1 for indices in np.triu_indices(num_bins - 1, k=1)
    )
    scores = sum(
        (cum_totals[end] - cum_totals[start]) ** 2
        / (cum_counts[end] - cum_counts[start])
        for start, end in pairwise([0, lower_splits, upper_splits, num_bins])
    )
    best_idx = scores.argmax()
    return [lower_splits[best_idx], upper_splits[best_idx]]
