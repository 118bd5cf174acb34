"""Estimates stay within their error bounds, measured against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from sparehouse.operators import sketches
from sparehouse.plans.catalog import JOBS
from tests.support import run_sql, to_tuples


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def small_task_batches(monkeypatch):
    """Lower the batch size so that a test's few tasks span multiple batches, as they would on a large table."""
    monkeypatch.setattr(sketches, "TASKS_PER_BATCH", 2)


def index_by_key(rows, width):
    return {tuple(row[:width]): tuple(row[width:]) for row in rows}


def test_distinct_buyers(spark, data_dir):
    sql = """
        SELECT ['category_month', 'category', 'month', 'overall'][grouping(category, month) + 1], category, month,
            count(*), count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM sales_history)
        JOIN sku_master USING (sku_id)
        WHERE month IS NOT NULL AND units_shipped > 0
        GROUP BY CUBE (category, month) HAVING count(*) > 0"""
    exact = index_by_key(to_tuples(run_sql(data_dir, sql)), 3)
    estimated = index_by_key(
        JOBS["approx_distinct_buyers"](spark, data_dir).collect(), 3
    )
    assert estimated.keys() == exact.keys()
    for key, (line_count, buyer_count) in exact.items():
        assert estimated[key] == (line_count, pytest.approx(buyer_count, rel=0.05))


def test_line_value_quantiles(spark, data_dir):
    sql = """
        SELECT category, order_channel, list(revenue ORDER BY revenue)
        FROM sales_history JOIN sku_master USING (sku_id) WHERE revenue IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(to_tuples(run_sql(data_dir, sql)), 2)
    estimated = index_by_key(
        JOBS["approx_line_value_quantiles"](spark, data_dir).collect(), 2
    )
    assert estimated.keys() == exact.keys()
    for key, (values,) in exact.items():
        line_count, *quantiles = estimated[key]
        assert line_count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.002) * line_count + 1
                and upper_rank >= (probability - 0.002) * line_count - 1
            )


def test_sketches_of_one_large_group_are_merged_across_tasks(spark):
    sales = spark.range(1_000_000, numPartitions=7).selectExpr(
        "'K1' AS sku_id",
        "string(id % 200000) AS customer_id",
        "DATE '2026-01-05' AS order_date",
        "'Web' AS order_channel",
        "1 AS units_shipped",
        "CAST(id AS decimal(12,2)) AS revenue",
    )
    skus = spark.sql("SELECT 'K1' AS sku_id, 'Brakes' AS category")
    quantiles = (
        sketches.approx_line_value_quantiles(sales, skus)
        .select("p50", "p90", "p99")
        .first()
    )
    assert list(quantiles) == pytest.approx([500_000, 900_000, 990_000], abs=2000)
    buyers = (
        sketches.approx_distinct_buyers(sales, skus).select("lines", "buyers").collect()
    )
    assert buyers == [(1_000_000, pytest.approx(200_000, rel=0.05))] * 4


def assert_cutoffs_hold(row, revenues):
    total = sum(revenues)
    assert (row.skus, row.category_revenue) == (len(revenues), total)
    for share_pct, cutoff in ((80, row.a_cutoff), (95, row.b_cutoff)):
        assert (
            100 * sum(value for value in revenues if value > cutoff)
            <= share_pct * total
        )
        assert (
            200 * sum(value for value in revenues if value >= cutoff)
            >= (2 * share_pct - 1) * total
        )


def test_abc_cutoffs(spark, data_dir):
    sql = """
        SELECT category, list(sold) FROM (SELECT sku_id, sum(revenue) AS sold FROM sales_history GROUP BY ALL)
        JOIN sku_master USING (sku_id) WHERE sold > 0 GROUP BY ALL"""
    exact = dict(to_tuples(run_sql(data_dir, sql)))
    estimated = JOBS["approx_abc_cutoffs"](spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        assert_cutoffs_hold(row, exact[row.category])


@pytest.mark.parametrize(
    "revenue",
    [
        "1000 + id / 100",
        "1e9 / (id + 1)",
        "if(id = 0, 0.01, 1e9 + id)",
        "if(id = 0, 2e5, 1 + id % 2)",
    ],
)
def test_abc_cutoffs_of_a_large_category(spark, revenue):
    df = spark.range(50_000).selectExpr(
        "id AS sku_id",
        "'one' AS category",
        f"CAST({revenue} AS decimal(12,2)) AS revenue",
    )
    sales = df.selectExpr(
        "sku_id", "revenue", "1 AS units_ordered", "1 AS units_shipped"
    )
    estimate = sketches.approx_abc_cutoffs(sales, df.drop("revenue")).first()
    assert_cutoffs_hold(estimate, df.toArrow()["revenue"].to_pylist())


def assert_heavy_hitters_hold(estimated, exact, total):
    heavy_hitters = index_by_key(estimated.collect(), 2)
    assert {
        key for key, (line_count,) in exact.items() if line_count * 1000 >= total
    } <= heavy_hitters.keys()
    for key, (line_count, total_lines) in heavy_hitters.items():
        assert total_lines == total
        assert exact[key][0] * 2000 >= total >= abs(line_count - exact[key][0]) * 2000


def test_heavy_hitters(spark, data_dir):
    sql = "SELECT unnest(['sku', 'customer']) AS kind, unnest([sku_id, customer_id]) AS id FROM sales_history"
    exact = index_by_key(
        to_tuples(run_sql(data_dir, f"SELECT *, count(*) FROM ({sql}) GROUP BY ALL")), 2
    )
    total = sum(line_count for (line_count,) in exact.values()) // 2
    assert_heavy_hitters_hold(
        JOBS["approx_heavy_hitters"](spark, data_dir), exact, total
    )


def test_heavy_hitters_with_more_distinct_ids_than_counters(spark, cluster_like):
    # 300 SKUs are exactly at the threshold and 300 customers just under half of it; all other ids occur once.
    sales = spark.range(400_000, numPartitions=5).selectExpr(
        "string(if(id % 1000 < 300, id % 1000, id + 1000)) AS sku_id",
        "string(if(id % 2020 < 300, id % 2020, id + 3000)) AS customer_id",
    )
    exact = {("sku", str(i)): (400,) for i in range(300)}
    assert_heavy_hitters_hold(sketches.approx_heavy_hitters(sales), exact, 400_000)
