"""Tests for the standard reports' scans and physical plans, and for reconciliation of their totals."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from sparehouse.defaults import AS_OF
from sparehouse.models.return_risk import fit_return_risk
from sparehouse.operators.margins import sales_mart
from sparehouse.operators.pricing import price_order_lines
from sparehouse.operators.records import classify_records, find_key_violations
from sparehouse.plans.catalog import JOBS
from sparehouse.plans.suite import CONTROL_COLUMNS
from sparehouse.session import override_settings
from sparehouse.sources.scratch import stage_to_parquet
from sparehouse.sources.warehouse import Warehouse

# Lower the AQE thresholds so the hot keys in awkward_dir count as skewed. Skew join optimization is not
# forced, so it applies only where Spark would use it by default.
SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_sales_scans(plan):
    return [
        node
        for node in plan.split("\n\n")
        if re.search(r"Location: .*sales_history", node)
    ]


@pytest.mark.parametrize("report", CONTROL_COLUMNS)
def test_report_plan_has_no_python_udfs_or_cross_joins(
    spark, cluster_like, small_dir, plan_of, report
):
    plan = plan_of(JOBS[report](spark, small_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("fill_rate_by_category", {"sku_id", "units_ordered", "units_shipped"}),
        ("regional_penetration", {"state_code", "revenue"}),
        ("return_rate_by_category", {"sku_id", "units_shipped", "revenue"}),
        ("trailing_demand", {"sku_id", "order_date", "units_shipped"}),
    ],
)
def test_sales_are_scanned_once_with_column_pruning(
    spark, small_dir, plan_of, job, columns
):
    (scan,) = find_sales_scans(plan_of(JOBS[job](spark, small_dir)))
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])) == columns


@pytest.mark.parametrize(
    "job",
    [
        "trailing_demand",
        "xyz_classification",
        "sku_net_contribution",
        "supplier_scorecard",
    ],
)
def test_date_filter_is_pushed_down_to_scan(spark, small_dir, plan_of, job):
    (scan,) = find_sales_scans(plan_of(JOBS[job](spark, small_dir)))
    assert (
        "GreaterThanOrEqual(order_date" in scan and "LessThanOrEqual(order_date" in scan
    )


@pytest.mark.parametrize(
    "job",
    [
        "approx_distinct_buyers",
        "approx_line_value_quantiles",
        "margin_discount_cube",
        "snapshot_audit",
        "value_returns",
    ],
)
def test_skew_join_optimization_applies_to_row_level_joins(
    spark, cluster_like, awkward_dir, plan_of, job
):
    with override_settings(spark, SKEW_JOIN_CONF):
        result = JOBS[job](spark, awkward_dir)
        result.collect()
    assert "skew=true" in plan_of(result)


@pytest.mark.parametrize(
    "joined",
    [
        lambda data: sales_mart(
            data.sales, data.returns, data.skus, data.customers, data.locations
        ),
        lambda data: price_order_lines(data.sales, data.skus),
        lambda data: fit_return_risk(
            data.sales, data.returns, data.skus, data.customers, AS_OF
        ).score(data.sales),
    ],
    ids=["mart", "prices", "return_risk"],
)
def test_skew_join_optimization_applies_to_materialized_outputs(
    spark, cluster_like, awkward_dir, plan_of, joined
):
    result = joined(Warehouse(spark, awkward_dir))
    with override_settings(spark, SKEW_JOIN_CONF):
        result.collect()
    assert "skew=true" in plan_of(result)


def test_key_validation_uses_skew_join_and_prunes_line_text(
    spark, cluster_like, plan_of
):
    lines = spark.range(2, 3000, numPartitions=6).selectExpr(
        "id AS record_id",
        "'sales_history' AS table_name",
        "'sales.csv' AS file_name",
        "int(id) AS line_no",
        "concat('T', if(id % 3 = 0, 0, id), ',,,K1,C1,TX,,,,,,') AS line_text",
    )
    violations = find_key_violations(stage_to_parquet(classify_records(lines)))
    with override_settings(spark, SKEW_JOIN_CONF):
        assert Counter(row.reason for row in violations.collect()) == {
            "repeated key": 998,
            "orphaned: fk_sales_sku": 2000,
        }
    assert "skew=true" in plan_of(violations) and "line_text" not in "".join(
        re.findall("ReadSchema.*", plan_of(violations))
    )


def test_month_filter_prunes_sales_mart_partitions(spark, small_dir, plan_of):
    may_sales = JOBS["sales_mart_build"](spark, small_dir).where(
        F.col("order_month") == date(2026, 5, 1)
    )
    assert re.search(
        r"PartitionFilters: .*order_month#\d+ = 2026-05-01", plan_of(may_sales)
    )


def test_revenue_tie_out_matches_report_totals(spark, awkward_dir):
    counted_df = JOBS["revenue_tie_out"](spark, awkward_dir).where(
        "outcome = 'counted'"
    )
    totals = dict(counted_df.select("report", "revenue").collect())
    assert len(totals) == 4
    for report, revenue in (
        totals | {"abc_classification": totals["sku_pareto"]}
    ).items():
        assert JOBS[report](spark, awkward_dir).agg(
            F.sum(CONTROL_COLUMNS[report])
        ).first() == (revenue,)
