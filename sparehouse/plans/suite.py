"""Run the eleven standard reports as a single resumable job."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparehouse.operators import (
    classification,
    concentration,
    regions,
    returns,
    revenue,
    service,
    stock,
)
from sparehouse.operators.quality import control_total
from sparehouse.operators.rows import union_all
from sparehouse.operators.totals import sales_by_sku
from sparehouse.schemas import LINKED_TABLES
from sparehouse.session import run_concurrently
from sparehouse.sources.scratch import stage_to_parquet
from sparehouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The column summed for each report's control total in the manifest.
CONTROL_COLUMNS = {
    "revenue_trend_yoy": "revenue",
    "sku_pareto": "total_revenue",
    "customer_concentration": "total_revenue",
    "regional_penetration": "actual_revenue",
    "abc_classification": "total_revenue",
    "abc_distribution": "class_revenue",
    "inventory_turns": "annual_cogs",
    "fill_rate_by_sku": "units_shipped",
    "fill_rate_by_category": "units_shipped",
    "return_rate_by_category": "return_value",
    "return_reasons": "return_value",
}


def report_suite_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: str | None = None,
) -> DataFrame:
    """Write each of the eleven reports to its own table, then a ``manifest`` of row counts and control totals.

    Reports already written for this ``release`` are skipped, so an interrupted run resumes where it left
    off. ``release`` defaults to a fingerprint of the source tables: any change starts a new release, so all
    reports in a manifest describe the same data.
    """
    data = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)
    release = release or data.fingerprint(LINKED_TABLES)
    pending = [
        name
        for name in CONTROL_COLUMNS
        if output.stored(name).note().get("release") != release
    ]
    logger.info(
        "Release %s lacks %d of its %d reports",
        release,
        len(pending),
        len(CONTROL_COLUMNS),
    )
    if pending:
        report_builders = _get_report_builders(data, output)

        def write_report(name: str) -> None:
            output.stored(name).overwrite(report_builders[name](), release=release)

        # abc_distribution depends on the stored abc_classification; the other ten reports are independent.
        run_concurrently(
            spark,
            write_report,
            (name for name in pending if name != "abc_distribution"),
        )
        if "abc_distribution" in pending:
            write_report("abc_distribution")

    manifest_table = output.stored("manifest")
    manifest_table.overwrite(
        union_all(
            _build_manifest_row(output, name) for name in CONTROL_COLUMNS
        ).coalesce(1),
        release=release,
    )
    return manifest_table.read()


def _get_report_builders(
    data: Warehouse, output: Warehouse
) -> dict[str, Callable[[], DataFrame]]:
    sales, skus = data.sales, data.skus
    # Five reports only need per-SKU sales totals, so materialize those once to share a single scan.
    sku_totals = stage_to_parquet(sales_by_sku(sales))
    return {
        "revenue_trend_yoy": lambda: revenue.revenue_trend_yoy(sales, skus),
        "sku_pareto": lambda: concentration.sku_pareto(sku_totals, skus),
        "customer_concentration": lambda: concentration.customer_concentration(
            sales, data.customers
        ),
        "regional_penetration": lambda: regions.regional_penetration(
            sales, data.locations
        ),
        "abc_classification": lambda: classification.abc_classification(
            sku_totals, skus
        ),
        "abc_distribution": lambda: classification.abc_distribution(
            output.stored("abc_classification").read()
        ),
        "inventory_turns": lambda: stock.inventory_turns(sales, skus, data.snapshots),
        "fill_rate_by_sku": lambda: service.fill_rate_by_sku(sku_totals, skus),
        "fill_rate_by_category": lambda: service.fill_rate_by_category(
            sku_totals, skus
        ),
        "return_rate_by_category": lambda: returns.return_rate_by_category(
            sku_totals, data.returns, skus
        ),
        "return_reasons": lambda: returns.return_reasons(data.returns),
    }


def _build_manifest_row(output: Warehouse, report_name: str) -> DataFrame:
    df = output.stored(report_name).read()
    return df.agg(
        F.lit(report_name).alias("report"),
        F.count("*").alias("row_count"),
        control_total(CONTROL_COLUMNS[report_name]),
    )
