"""Tests for descriptive models, scores and stock allocation against brute-force references."""

from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from sparehouse.defaults import AS_OF
from sparehouse.models import allocation, archetypes, discounts
from sparehouse.operators.replenishment import reorder_policy_backtest
from sparehouse.operators.rows import create_lookup_df
from sparehouse.plans.catalog import JOBS
from sparehouse.schemas import SALES, SKUS
from tests.support import make_df, run_sql, to_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_weekly_series(data_dir, key, measure, start_date, num_weeks):
    sql = f"""
        SELECT {key}, floor((order_date - DATE '{start_date}') / 7)::INTEGER AS week, sum({measure})::DOUBLE
        FROM sales_history JOIN sku_master USING (sku_id)
        WHERE {measure} > 0 AND week BETWEEN 0 AND {num_weeks - 1} GROUP BY ALL"""
    series = defaultdict(lambda: np.zeros(num_weeks))
    for name, week, total in to_tuples(run_sql(data_dir, sql)):
        series[name][week] = total
    return series


def test_discount_response_for_steep_and_flat_categories(spark):
    lines = [("K1", 10, 1_000_000), ("K1", 20, 1), ("K2", 10, 3), ("K2", 10, 5)] * 15
    sales = make_df(spark, SALES, "sku_id discount_pct units_ordered", *lines)
    skus = make_df(spark, SKUS, "sku_id category", ("K1", "steep"), ("K2", "flat"))
    flat, steep = discounts.discount_response(sales, skus).orderBy("category").collect()
    assert flat == ("flat", 30, None, None)
    assert (steep.base_units, steep.lift_per_10_points) == pytest.approx(
        (1e12, 1e-6), rel=1e-9
    )


def test_discount_response_converges_on_skewed_categories(spark):
    rng = np.random.default_rng(8)
    categories = {}
    for i in range(200):
        levels = rng.choice(101, size=rng.integers(2, 6), replace=False)
        counts = 10 ** rng.integers(0, 3, size=len(levels))
        categories[f"K{i}"] = (
            levels.repeat(counts),
            (5 ** rng.integers(0, 5, size=len(levels))).repeat(counts),
        )
    lines = [
        (name, *line)
        for name, columns in categories.items()
        for line in np.transpose(columns).tolist()
    ]
    sales = make_df(spark, SALES, "sku_id discount_pct units_ordered", *lines)
    skus = make_df(
        spark, SKUS, "sku_id category", *((name, name) for name in categories)
    )
    fits = discounts.discount_response(sales, skus, min_lines=2).collect()
    assert len(fits) == len(categories)
    for fit in fits:
        discount, units = categories[fit.category]
        expected = fit.base_units * fit.lift_per_10_points ** (discount / 10)
        assert [expected.sum(), expected @ discount] == pytest.approx(
            [units.sum(), units @ discount], rel=1e-9
        )


def test_archetype_clustering_is_near_optimal_with_more_values_than_bins(spark):
    lines_expr = "explode(sequence(1, 26 + int(pmod(hash(id), 150)))) AS line"
    date_expr = f"DATE '{AS_OF}' - int(pmod(hash(id, line), 7 + pmod(hash(id, 0), 357))) AS order_date"
    sales = (
        spark.range(6000)
        .selectExpr("id", lines_expr)
        .selectExpr("id AS sku_id", date_expr)
    )
    result = archetypes.demand_archetypes(
        sales, spark.range(6000).toDF("sku_id"), AS_OF
    ).toPandas()
    values = np.sort(np.log1p(result.dispersion))
    assert len(set(values)) > 4 * archetypes.BINS

    cumsum = np.concatenate([[0], np.cumsum(values)])
    n = len(values)
    scores = []
    for cut1 in range(1, n - 1):
        cut2 = np.arange(cut1 + 1, n)
        tail_scores = (cumsum[cut2] - cumsum[cut1]) ** 2 / (cut2 - cut1) + (
            cumsum[n] - cumsum[cut2]
        ) ** 2 / (n - cut2)
        scores.append(cumsum[cut1] ** 2 / cut1 + tail_scores.max())
    assert ((np.log1p(result.dispersion) - result.centre) ** 2).sum() <= 1.001 * (
        values @ values - max(scores)
    )


def test_composite_score_and_tier_are_monotonic_in_measures(
    spark, cluster_like, data_dir
):
    sql = """
        SELECT sku_id, coalesce(sum(revenue), 0),
            if(sum(units_ordered) > 0, coalesce(sum(units_shipped), 0) / sum(units_ordered), NULL),
            if(held > 0, coalesce(sum(units_shipped), 0) / held, NULL)
        FROM sku_master
        LEFT JOIN (FROM sales_history WHERE order_date BETWEEN '2025-06-01' AND '2026-05-30') USING (sku_id)
        LEFT JOIN (SELECT sku_id, avg(units_on_hand) AS held FROM inventory_snapshot GROUP BY ALL) USING (sku_id)
        GROUP BY sku_id, held"""
    measures = {sku: values for sku, *values in to_tuples(run_sql(data_dir, sql))}
    categories = defaultdict(list)
    for row in JOBS["sku_composite_tier"](spark, data_dir).collect():
        values = [row.revenue, row.fill_rate, row.unit_turns]
        assert values == pytest.approx(measures.pop(row.sku_id))
        assert 0 <= row.composite_score <= 100
        tier = ["Exit", "Review", "Maintain", "Grow"].index(row.tier_recommendation)
        categories[row.category].append(
            ([-np.inf if v is None else v for v in values], row.composite_score, tier)
        )
    assert not measures

    for skus in categories.values():
        for (values, score, tier), (
            other_values,
            other_score,
            other_tier,
        ) in permutations(skus, 2):
            assert score >= other_score or not all(
                np.greater_equal(values, other_values)
            )
            assert score > other_score or not all(np.greater(values, other_values))
            assert tier >= other_tier or score < other_score
        assert (
            len({score for _, score, _ in skus}) < 10
            or len({tier for _, _, tier in skus}) == 4
        )


def test_allocation_cost_is_close_to_brute_force_optimum(spark):
    columns = [
        "sku_id",
        "annual_units",
        "unit_cost",
        "reorder_qty",
        "lead_demand",
        "lead_scale",
    ]
    skus = [
        ("cheap", 900, 2.0, 70, 50.0, 9.0),
        ("middling", 500, 15.0, 40, 30.0, 7.0),
        ("dear", 300, 90.0, 25, 20.0, 4.0),
    ]
    inputs = create_lookup_df(spark, columns, skus).selectExpr(
        "*", "7 AS lead_time_days", "0 AS standing_point", "false AS estimated"
    )
    plan = allocation.service_level_allocation(inputs).toPandas()

    cost = units_filled = 0
    for (_, units, unit_cost, quantity, mean, scale), points in zip(
        skus, np.ogrid[:150, :120, :80], strict=True
    ):
        shortage = scale * np.logaddexp(0, (mean - points) / scale)
        cost = cost + 0.25 * unit_cost * (quantity / 2 + points - mean + shortage)
        units_filled = units_filled + units * np.maximum(1 - shortage / quantity, 0)
    assert plan.carrying_cost.sum() == pytest.approx(
        cost[units_filled >= 0.97 * 1700].min(), rel=0.02
    )
    assert list(plan.sort_values("expected_fill_rate").sku_id) == [
        "dear",
        "middling",
        "cheap",
    ]


def test_allocation_reports_unreachable_target(spark):
    columns = "sku_id annual_units unit_cost reorder_qty lead_demand lead_scale lead_time_days standing_point estimated"
    inputs = create_lookup_df(
        spark, columns.split(), [("K1", 900, 2.0, 70, 50.0, 9.0, 7, 0, False)]
    )
    plan = allocation.service_level_allocation(
        inputs, replay=lambda policy: policy.selectExpr("*", "1 AS units_filled")
    )
    assert not plan.first().target_met
