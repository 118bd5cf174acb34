"""Predictive models: accuracy on held-out months, no data leakage, and valid output on edge-case data."""

import re
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparehouse.defaults import AS_OF
from sparehouse.models import churn, forecast
from sparehouse.sources.warehouse import Warehouse
from tests.support import to_tuples, copy_with_replaced_table

CUTOFF = date(2025, 11, 29)


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def to_indexed_pandas(table, *key_columns):
    return table.to_pandas().set_index(list(key_columns)).sort_index()


def copy_with_filtered_table(data_dir, target_dir, table_name, condition):
    """Copy a data directory, filtering one table by a SQL condition."""
    return copy_with_replaced_table(
        data_dir, target_dir, table_name, f"FROM {table_name} WHERE {condition}"
    )


def skew_order_dates(backlog_date):
    """Return a SQL expression that moves about a third of the orders to one date, simulating a backlog load."""
    return f"if(pmod(hash(transaction_id), 3) = 0, DATE '{backlog_date}', order_date)"


def test_churn_is_robust_to_single_day_order_spike(spark, large_dir):
    warehouse = Warehouse(spark, large_dir)
    sales = warehouse.sales.withColumn(
        "order_date", F.expr(skew_order_dates("2025-01-20"))
    )
    features = churn.build_customer_features(
        sales, warehouse.customers, [*churn.training_dates(CUTOFF), CUTOFF]
    )
    scored = churn.score_churn(
        features, churn.fit_churn(features, CUTOFF), CUTOFF
    ).toPandas()
    recency_auc = roc_auc(scored.recency_days, scored.churned)
    assert roc_auc(scored.churn_probability, scored.churned) > recency_auc
    assert scored.churn_probability.mean() == pytest.approx(
        scored.churned.mean(), abs=0.05
    )


@pytest.mark.parametrize(
    "order_date",
    [
        skew_order_dates("2026-03-20"),
        "if(order_date >= '2025-04-01', order_date, NULL)",
    ],
    ids=["backlog", "one_year_on_record"],
)
def test_forecast_is_robust_to_distorted_history(spark, large_dir, order_date):
    warehouse = Warehouse(spark, large_dir)
    origin = AS_OF - timedelta(weeks=8)
    sales = warehouse.sales.withColumn("order_date", F.expr(order_date))
    backtest = forecast.join_actuals(
        forecast.forecast_demand(sales, warehouse.skus, origin).rows, sales, origin
    ).toPandas()
    errors = (
        backtest[["forecast_units", "baseline_units"]]
        .sub(backtest.actual_units, axis="index")
        .abs()
        .sum()
    )
    assert errors.forecast_units < 1.05 * errors.baseline_units
    assert backtest.forecast_units.sum() == pytest.approx(
        backtest.actual_units.sum(), rel=0.2
    )


def test_forecast_keeps_seasonal_peak_confirmed_only_by_oldest_weeks(spark):
    def forecast_with_peaks(*weeks_ago):
        sales = spark.range(3 * 52 * 5).selectExpr(
            "string(id % 5) AS sku_id",
            f"DATE '{AS_OF}' - int(7 * (id DIV 5)) AS order_date",
            f"if(id DIV 5 IN {(*weeks_ago, -1)}, 50, 10) AS units_ordered",
        )
        skus = sales.selectExpr("sku_id", "'Wipers' AS category").distinct()
        forecast_df = (
            forecast.forecast_demand(sales, skus, AS_OF)
            .rows.where("sku_id = '0'")
            .orderBy("week_ending")
        )
        return [row.forecast_units for row in forecast_df.collect()]

    assert forecast_with_peaks(49, 153) == pytest.approx(
        [10, 10, 50, 10, 10, 10, 10, 10], rel=0.05
    )
    assert forecast_with_peaks(49) == pytest.approx([10] * 8, rel=0.1)
