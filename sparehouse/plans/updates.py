"""Jobs that update stored tables. Each is safe to interrupt and rerun.

A table that does not yet exist in ``output_dir`` is initialized from the one in ``data_dir``. Pass the
same directory for both to update a warehouse in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from sparehouse.defaults import AS_OF
from sparehouse.functions.periods import in_months
from sparehouse.operators import feeds, margins, masters, regions, returns, revenue
from sparehouse.operators.rows import get_latest_records
from sparehouse.plans.loading import load_valid_records
from sparehouse.schemas import (
    CUSTOMERS,
    DELETED_COLUMN,
    LOCATIONS,
    RETURNS,
    SALES,
    SKUS,
    Table,
)
from sparehouse.sources.merge import (
    insert_if_absent,
    replace_changed_partitions,
    replace_rows,
)
from sparehouse.sources.scratch import eager_checkpoint, stage_to_parquet
from sparehouse.sources.warehouse import Warehouse


def region_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remap states to regions in the stored location table and return each state's old and new region.

    Also writes the number of states per region to ``region_state_counts``.
    """
    output = Warehouse.for_output(spark, output_dir)
    table = output.stored(LOCATIONS.name)
    before = table.read_or(Warehouse(spark, data_dir).locations)
    table.overwrite(regions.remap_region(before))
    after = table.read()
    output.stored("region_state_counts").overwrite(regions.region_state_counts(after))
    return regions.region_changes(before, after)


def merge_order_events(
    events: DataFrame, sales: DataFrame, skus: DataFrame, output: Warehouse
) -> DataFrame:
    """Merge events into the stored ``sales_history``, initialized from ``sales``, and return its active lines.

    The first merge partitions the table by order month. Later merges rewrite only the affected partitions,
    in a single commit. Events with a missing key are deduplicated and written to ``order_feed_quarantine``.
    """
    ledger_table = output.stored(SALES.name, partition_by="order_month")
    if DELETED_COLUMN not in (existing := ledger_table.read_or(sales)).columns:
        ledger_table.overwrite(feeds.init_ledger(existing))
    invalid_events = (
        feeds.validate_events(events).filter("reason IS NOT NULL").distinct()
    )
    insert_if_absent(
        output.stored("order_feed_quarantine"), invalid_events, ["event_id"]
    )

    changes = stage_to_parquet(
        feeds.compute_ledger_changes(
            ledger_table.read(),
            stage_to_parquet(feeds.get_latest_valid_events(events)),
            skus,
        )
    )
    affected_partitions = changes.select("order_month").union(
        changes.filter("replaces IS NOT NULL").select("replaces.order_month")
    )
    replace_rows(
        ledger_table,
        changes.select("transaction_id"),
        changes.drop("replaces"),
        affected_partitions,
    )
    return feeds.get_active_lines(ledger_table.read())


def sales_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the order feed's inserts, updates and cancellations into the stored sales table and return the result."""
    data = Warehouse(spark, data_dir)
    return merge_order_events(
        data.order_events,
        data.sales,
        data.skus,
        Warehouse.for_output(spark, output_dir),
    )


def returns_booking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Value the return requests, insert them into the stored returns table once per ID, and return that table.

    Unbooked requests are written to ``open_return_requests`` with a ``reason``: an amount overflows its column, or
    no shipped line matches. Unmatched requests are booked by a later run if the line ships. Sales stored in
    ``output_dir``, for example by ``sales_feed_upsert``, take precedence over those in ``data_dir``.
    """
    data = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir, base=data)
    history_table = output.stored(RETURNS.name)
    requests = data.return_requests
    if not history_table.exists():
        history_table.overwrite(data.returns)
    valued_returns = stage_to_parquet(
        returns.cast_to_returns_schema(returns.value_returns(requests, output.sales))
    )
    insert_if_absent(
        history_table,
        valued_returns.filter("reason IS NULL").drop("reason"),
        [RETURNS.key],
    )

    unbooked = requests.join(history_table.read(), RETURNS.key, "left_anti").distinct()
    unbooked_with_reason = unbooked.join(
        valued_returns.select(RETURNS.key, "reason"), RETURNS.key, "left"
    )
    output.stored("open_return_requests").overwrite(
        unbooked_with_reason.fillna(returns.NOT_SHIPPED, "reason")
    )
    return history_table.read()


def monthly_revenue_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly revenue per category before and after the order feed and write it to ``monthly_revenue``.

    The baseline is recomputed only if the sales or SKU table was written to since the last run. The feed is then
    applied as a delta, and only month partitions whose values change are rewritten. To see a feed's impact, run
    this before ``sales_feed_upsert`` merges it in place.
    """
    data = Warehouse(spark, data_dir)
    fingerprint = data.fingerprint([SALES, SKUS])
    sales = data.sales
    skus = data.skus
    summary_table = Warehouse.for_output(spark, output_dir).stored(
        "monthly_revenue", partition_by="month_start"
    )
    baseline = revenue.monthly_revenue(sales, skus)
    if not summary_table.exists():
        summary_table.overwrite(
            revenue.restate_revenue(baseline, baseline.limit(0), baseline.limit(0)),
            source=fingerprint,
        )
    if summary_table.note().get("source") == fingerprint:
        baseline = revenue.get_restatement_baseline(summary_table.read())

    latest_events = stage_to_parquet(feeds.get_latest_valid_events(data.order_events))
    removed_lines = sales.join(latest_events, "transaction_id", "left_semi")
    added_lines = feeds.add_sales_amounts(
        latest_events.filter(latest_events.event_type != feeds.CANCEL), skus
    )
    restated = revenue.restate_revenue(
        baseline,
        revenue.monthly_revenue(removed_lines, skus),
        revenue.monthly_revenue(added_lines, skus),
    )
    replace_changed_partitions(
        summary_table, stage_to_parquet(restated), source=fingerprint
    )
    return summary_table.read()


def sales_mart_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[date | None] = (),
) -> DataFrame:
    """Build ``sales_mart`` with one denormalized row per sales line, partitioned by order month.

    Pass month start dates in ``months`` to rebuild only those partitions; a ``None`` entry selects undated lines.
    """
    if any(month and month.day != 1 for month in months):
        raise ValueError(
            f"Months are given by their first days, not as {[str(month) for month in months]}."
        )
    data = Warehouse(spark, data_dir)
    mart_table = Warehouse.for_output(spark, output_dir).stored(
        "sales_mart", partition_by="order_month"
    )
    sales = data.sales.filter(in_months("order_date", months)) if months else data.sales
    enriched_sales = margins.sales_mart(
        sales, data.returns, data.skus, data.customers, data.locations
    )
    if months:
        mart_table.replace_partitions(enriched_sales, months)
    else:
        mart_table.overwrite(enriched_sales)
    return mart_table.read()


def sku_master_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming product file into the stored SKU master and return each SKU's outcome."""
    data = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)
    master_table = output.stored(SKUS.name)
    merged = eager_checkpoint(
        masters.upsert_skus(
            master_table.read_or(data.skus), _load_latest_records(data, SKUS, output)
        )
    )
    if (
        not master_table.exists()
        or not merged.filter("outcome IN ('inserted', 'updated')").isEmpty()
    ):
        master_table.overwrite(merged.drop("outcome"))
    return merged.select("sku_id", *masters.normalized_sku_attributes(), "outcome")


def customer_master_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Merge the incoming customer file into ``customer_history``, effective the day after ``as_of``."""
    data = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)
    history_table = output.stored("customer_history")
    existing = history_table.read_or(masters.init_customer_history(data.customers))
    incoming = _load_latest_records(data, CUSTOMERS, output)
    history_table.overwrite(
        masters.merge_customer_history(existing, incoming, as_of + timedelta(days=1))
    )
    return history_table.read()


def _load_latest_records(data: Warehouse, table: Table, output: Warehouse) -> DataFrame:
    """Return the latest valid record for each key and write invalid records to ``NAME_quarantine``."""
    return get_latest_records(
        load_valid_records(data.csv_lines, table, output), [table.key], ["record_id"]
    )
