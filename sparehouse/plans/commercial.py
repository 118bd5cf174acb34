"""Jobs for revenue, customer, regional, pricing and returns analytics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparehouse.defaults import (
    ACCOUNT_CUTOFFS,
    AS_OF,
    PARETO_CUTOFF,
    SAMPLE_RATE,
    SAMPLE_SEED,
    TOP_ACCOUNTS,
)
from sparehouse.functions.exact import Cutoffs, Percent
from sparehouse.operators import (
    baskets,
    concentration,
    customers,
    duplicates,
    feeds,
    keys,
    margins,
    pricing,
    regions,
    returns,
    revenue,
    sketches,
)
from sparehouse.schemas import CUSTOMERS, LOCATIONS
from sparehouse.sources.merge import update_columns, update_master_columns
from sparehouse.sources.scratch import eager_checkpoint
from sparehouse.sources.warehouse import Warehouse


def revenue_trend_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category, with the year-over-year change."""
    warehouse = Warehouse(spark, data_dir)
    return revenue.revenue_trend_yoy(warehouse.sales, warehouse.skus)


def net_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue net of returns per category, with a year-to-date total."""
    warehouse = Warehouse(spark, data_dir)
    return revenue.net_revenue_monthly(
        warehouse.sales, warehouse.returns, warehouse.skus
    )


def price_volume_bridge(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Decompose each category's year-over-year revenue change into price, volume, new SKU and lost SKU effects."""
    warehouse = Warehouse(spark, data_dir)
    return revenue.price_volume_bridge(warehouse.sales, warehouse.skus, as_of)


def margin_discount_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin and discount depth by category, customer type and channel, with all subtotals."""
    warehouse = Warehouse(spark, data_dir)
    return margins.margin_discount_cube(
        warehouse.sales, warehouse.skus, warehouse.customers
    )


def sku_net_contribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each SKU's trailing-year contribution, net of COGS, returns and carrying cost."""
    warehouse = Warehouse(spark, data_dir)
    return margins.sku_net_contribution(
        warehouse.sales, warehouse.returns, warehouse.snapshots, warehouse.skus, as_of
    )


def sku_pareto(
    spark: SparkSession, data_dir: str, cutoff: Percent = PARETO_CUTOFF
) -> DataFrame:
    """Rank SKUs with sales by revenue and split them at the Pareto cutoff."""
    warehouse = Warehouse(spark, data_dir)
    return concentration.sku_pareto(warehouse.sales, warehouse.skus, cutoff)


def customer_concentration(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = ACCOUNT_CUTOFFS
) -> DataFrame:
    """Rank customers by revenue and assign tiers by cumulative revenue share."""
    warehouse = Warehouse(spark, data_dir)
    return concentration.customer_concentration(
        warehouse.sales, warehouse.customers, cutoffs
    )


def top_customer_share(
    spark: SparkSession, data_dir: str, top_n: int = TOP_ACCOUNTS
) -> DataFrame:
    """Compute the revenue share of the ``top_n`` largest accounts (ten by default)."""
    warehouse = Warehouse(spark, data_dir)
    return concentration.top_customer_share(warehouse.sales, warehouse.customers, top_n)


def regional_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by revenue per 1,000 registered vehicles."""
    warehouse = Warehouse(spark, data_dir)
    return regions.regional_penetration(warehouse.sales, warehouse.locations)


def state_penetration_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compare actual with expected revenue per state and write the result to the location master.

    Values that overflow the master's columns are stored as null and listed in ``location_master_misfits``.
    """
    warehouse = Warehouse(spark, data_dir)
    penetration = eager_checkpoint(
        regions.state_penetration_index(warehouse.sales, warehouse.locations, as_of)
    )
    update_master_columns(
        Warehouse.for_output(spark, output_dir),
        LOCATIONS,
        warehouse.locations,
        penetration,
    )
    return penetration


def assign_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer's primary state to its sales region."""
    return regions.assign_region(Warehouse(spark, data_dir).customers)


def rfm_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores and write each customer's segment to the customer master."""
    warehouse = Warehouse(spark, data_dir)
    scores = eager_checkpoint(
        customers.rfm_segments(warehouse.sales, warehouse.customers, as_of)
    )
    customer_master = Warehouse.for_output(spark, output_dir).stored(CUSTOMERS.name)
    update_columns(
        customer_master,
        warehouse.customers,
        scores.select("customer_id", "rfm_segment"),
    )
    return scores


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first purchase."""
    warehouse = Warehouse(spark, data_dir)
    return customers.customer_cohort_retention(warehouse.sales, warehouse.customers)


def credit_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines where the account's rolling 30-day purchases exceed its credit limit."""
    warehouse = Warehouse(spark, data_dir)
    return customers.credit_limit_breaches(warehouse.sales, warehouse.customers)


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate accounts that are spelling variants of the same company, with their combined revenue."""
    warehouse = Warehouse(spark, data_dir)
    return duplicates.customer_duplicate_groups(warehouse.customers, warehouse.sales)


def sku_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of SKUs that are frequently ordered together, with confidence and lift."""
    return baskets.sku_pair_affinity(Warehouse(spark, data_dir).sales)


def sku_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs into families: the connected components of frequently co-ordered pairs."""
    warehouse = Warehouse(spark, data_dir)
    return baskets.sku_families(warehouse.sales, warehouse.skus)


def price_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discounted price and revenue of each order event, excluding cancellations."""
    warehouse = Warehouse(spark, data_dir)
    return feeds.price_events(warehouse.order_events, warehouse.skus)


def list_price_from_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the list price that meets each SKU's target margin, alongside the current list price."""
    return pricing.list_price_from_margin(Warehouse(spark, data_dir).skus)


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates by value and by units, per category and overall."""
    warehouse = Warehouse(spark, data_dir)
    return returns.return_rate_by_category(
        warehouse.sales, warehouse.returns, warehouse.skus
    )


def return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines, units, value and handling cost by return reason."""
    return returns.return_reasons(Warehouse(spark, data_dir).returns)


def returns_reserve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the value of future returns on shipped goods, per category and ship month."""
    warehouse = Warehouse(spark, data_dir)
    return returns.returns_reserve(
        warehouse.sales, warehouse.returns, warehouse.skus, as_of
    )


def value_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert return requests into return records with their monetary value."""
    warehouse = Warehouse(spark, data_dir)
    return returns.value_returns(warehouse.return_requests, warehouse.sales)


def sample_shipped_lines(
    spark: SparkSession,
    data_dir: str,
    rate: float = SAMPLE_RATE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Draw a deterministic sample of shipped lines, sized as an exact fraction of all lines (5% by default)."""
    columns = (
        "transaction_id",
        "order_date",
        "ship_date",
        "sku_id",
        "customer_id",
        "units_shipped",
        "unit_price",
    )
    return keys.sample_shipped_lines(
        Warehouse(spark, data_dir).sales.select(*columns), rate, seed
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and month, with totals."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.approx_distinct_buyers(warehouse.sales, warehouse.skus)


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line revenue per category and channel."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.approx_line_value_quantiles(warehouse.sales, warehouse.skus)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs and customers that appear on at least 0.1% of sales lines, with estimated counts."""
    return sketches.approx_heavy_hitters(Warehouse(spark, data_dir).sales)
