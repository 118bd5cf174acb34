"""Jobs for SKU classification, inventory, service levels and replenishment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparehouse.defaults import ABC_CUTOFFS, AS_OF, FILL_TARGET_PCT
from sparehouse.functions.exact import Cutoffs, Percent
from sparehouse.operators import (
    classification,
    demand,
    replenishment,
    scoring,
    service,
    sketches,
    sourcing,
    stock,
)
from sparehouse.operators.keys import assign_ids
from sparehouse.schemas import SKUS, SNAPSHOTS
from sparehouse.sources.csv_files import csv_export
from sparehouse.sources.merge import update_columns
from sparehouse.sources.warehouse import Warehouse


def abc_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = ABC_CUTOFFS,
) -> DataFrame:
    """Assign each SKU an ABC class within its category and write the result to ``sku_tiering``."""
    data = Warehouse(spark, data_dir)
    tiering_table = Warehouse.for_output(spark, output_dir).stored("sku_tiering")
    tiering_table.overwrite(classification.abc_classes(data.sales, data.skus, cutoffs))
    return tiering_table.read().orderBy(*classification.ABC_ORDER)


def abc_distribution(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = ABC_CUTOFFS
) -> DataFrame:
    """Compute each ABC class's share of its category's SKUs and revenue."""
    data = Warehouse(spark, data_dir)
    return classification.abc_distribution(
        classification.abc_classes(data.sales, data.skus, cutoffs)
    )


def abc_migration(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count the SKUs that moved between ABC classes year over year."""
    data = Warehouse(spark, data_dir)
    return classification.abc_migration(data.sales, data.skus, as_of)


def approx_abc_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the SKU revenue cutoffs for classes A and B in each category."""
    data = Warehouse(spark, data_dir)
    return sketches.approx_abc_cutoffs(data.sales, data.skus)


def xyz_classification(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Assign each SKU an XYZ class based on demand variability."""
    data = Warehouse(spark, data_dir)
    return classification.xyz_classification(data.sales, data.skus, as_of)


def abc_xyz_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write ABC and XYZ classes to the SKU master and aggregate the stored rows into the 3x3 matrix."""
    data = Warehouse(spark, data_dir)
    abc = classification.abc_classes(data.sales, data.skus)
    xyz = classification.xyz_classification(data.sales, data.skus, as_of)
    master_table = Warehouse.for_output(spark, output_dir).stored(SKUS.name)
    updated_skus = update_columns(
        master_table,
        data.skus,
        abc.join(xyz, "sku_id").select("sku_id", "abc_class", "xyz_class"),
    )
    revenue = abc.select("sku_id", F.col("total_revenue").alias("revenue"))
    return classification.abc_xyz_matrix(updated_skus.join(revenue, "sku_id"))


def sku_composite_tier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute each SKU's composite score and tier recommendation and write them to the SKU master."""
    data = Warehouse(spark, data_dir)
    tiers = scoring.sku_composite_tier(data.sales, data.skus, data.snapshots, as_of)
    score = F.col("composite_score").cast(SKUS.type_of("composite_score"))
    updates = tiers.select("sku_id", score, "tier_recommendation")
    update_columns(
        Warehouse.for_output(spark, output_dir).stored(SKUS.name), data.skus, updates
    )
    return tiers


def inventory_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual COGS, inventory turns and days on hand per SKU."""
    data = Warehouse(spark, data_dir)
    return stock.inventory_turns(data.sales, data.skus, data.snapshots)


def stock_value_trend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute weekly inventory value per category, with its change and carrying cost."""
    data = Warehouse(spark, data_dir)
    return stock.stock_value_trend(data.snapshots, data.skus, as_of)


def stockout_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of flagged stockouts and the fill rate per SKU."""
    data = Warehouse(spark, data_dir)
    return stock.stockout_frequency(data.snapshots, data.skus, data.sales)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout episodes with their start, duration and recovery."""
    return stock.stockout_episodes(Warehouse(spark, data_dir).snapshots)


def excess_dead_stock(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Identify dead stock and stock exceeding a year's demand, with carrying costs."""
    data = Warehouse(spark, data_dir)
    return stock.excess_dead_stock(data.snapshots, data.sales, data.skus, as_of)


def fill_rate_by_sku(
    spark: SparkSession, data_dir: str, guardrail: Percent = FILL_TARGET_PCT
) -> DataFrame:
    """Compare each sold SKU's fill rate with the guardrail, lowest fill rate first."""
    data = Warehouse(spark, data_dir)
    return service.fill_rate_by_sku(data.sales, data.skus, guardrail)


def fill_rate_by_category(
    spark: SparkSession, data_dir: str, guardrail: Percent = FILL_TARGET_PCT
) -> DataFrame:
    """Compare the fill rate with the guardrail, per category and overall."""
    data = Warehouse(spark, data_dir)
    return service.fill_rate_by_category(data.sales, data.skus, guardrail)


def ship_lag_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days to ship and on-time, in-full (OTIF) line metrics per month and channel."""
    return service.ship_lag_service(Warehouse(spark, data_dir).sales)


def short_shipments_by_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate short shipments and lost revenue by the stock level recorded before each order."""
    data = Warehouse(spark, data_dir)
    return service.short_shipments_by_stock(data.sales, data.snapshots, data.skus)


def trailing_demand(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute average daily units shipped per SKU over the trailing 52 weeks."""
    data = Warehouse(spark, data_dir)
    return demand.trailing_demand(data.sales, data.skus, as_of)


def sku_week_calendar(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return one row per SKU for each of the last 52 Saturdays, with its seasonal index."""
    return demand.sku_week_calendar(Warehouse(spark, data_dir).skus, as_of)


def demand_spikes(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Detect weeks in which a SKU's orders spiked above its recent baseline."""
    data = Warehouse(spark, data_dir)
    return demand.demand_spikes(data.sales, data.skus, as_of)


def intermittent_demand_rate(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate weekly demand per SKU using a method suited to intermittent demand."""
    data = Warehouse(spark, data_dir)
    return demand.intermittent_demand_rate(data.sales, data.skus, as_of)


def reorder_policy(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each SKU's reorder point and quantity from its trailing demand and shortest lead time."""
    lead_times = sourcing.shortest_lead_times(Warehouse(spark, data_dir).offers)
    return replenishment.reorder_policy(
        trailing_demand(spark, data_dir, as_of), lead_times
    )


def measured_safety_stock(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute safety stock from measured daily variability and compare it with the current formula."""
    data = Warehouse(spark, data_dir)
    return replenishment.measured_safety_stock(
        data.sales, data.skus, sourcing.shortest_lead_times(data.offers), as_of
    )


def inventory_position(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Derive orders, days of cover and inventory value from stock counts under the current policy."""
    data = Warehouse(spark, data_dir)
    current_policy = replenishment.get_current_policy(data.snapshots)
    policy = trailing_demand(spark, data_dir, as_of).join(
        current_policy, "sku_id", "left"
    )
    return replenishment.inventory_position(
        replenishment.get_latest_counts(data.stock_counts), policy, data.skus
    )


def weekly_snapshot_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build snapshot rows from stock counts and a recomputed policy, and export the ``weekly_snapshot`` CSV."""
    data = Warehouse(spark, data_dir)
    policy = reorder_policy(spark, data_dir, as_of)
    positions = replenishment.inventory_position(
        replenishment.get_latest_counts(data.stock_counts), policy, data.skus
    )
    snapshot = assign_ids(
        positions, ["sku_id", "week_ending"], "SNP", 7, column=SNAPSHOTS.key
    ).select(*SNAPSHOTS.columns)
    csv_export(
        snapshot, f"{Warehouse.for_output(spark, output_dir).path}/weekly_snapshot"
    )
    return snapshot


def reorder_policy_backtest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest each SKU's current policy on last year's orders against the fill rate target."""
    data = Warehouse(spark, data_dir)
    valid_snapshots = data.snapshots.filter("reorder_point >= 0 AND reorder_qty >= 1")
    policy = (
        replenishment.get_current_policy(valid_snapshots)
        .join(sourcing.shortest_lead_times(data.offers), "sku_id")
        .join(data.skus.select("sku_id"), "sku_id")
    )
    return replenishment.reorder_policy_backtest(data.sales, policy, as_of)


def purchase_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs due for reorder, with supplier, quantity and cost."""
    data = Warehouse(spark, data_dir)
    return sourcing.purchase_proposal(
        data.snapshots, data.offers, data.suppliers, data.skus
    )


def supplier_exposure(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute revenue, cost and duty exposure per supplier, including the single-sourced portion."""
    data = Warehouse(spark, data_dir)
    return sourcing.supplier_exposure(
        data.suppliers, data.offers, data.skus, data.sales, as_of
    )


def supplier_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each supplier's ratings with the fill, return and stockout rates of its SKUs."""
    data = Warehouse(spark, data_dir)
    return sourcing.supplier_scorecard(
        data.suppliers,
        data.offers,
        data.skus,
        data.sales,
        data.returns,
        data.snapshots,
        as_of,
    )
