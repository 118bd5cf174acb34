"""Validate and aggregate order events, and merge them into the sales table.

Each event contains a full order line. Events may be duplicated, late or out of order, so only the
latest event for each line is applied, ordered by event time and then event ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import case_when, is_true, only_if, sum_columns
from sparehouse.functions.exact import to_money_or_zero
from sparehouse.functions.periods import month_start, utc_day
from sparehouse.operators.pricing import discounted_price, price_order_lines
from sparehouse.operators.rows import get_latest_records
from sparehouse.schemas import DELETED_COLUMN, SALES

EVENT_ORDER = ("event_time", "event_id")
CANCEL = "cancel"


def validate_events(events: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming the first missing foreign key, or null if the event is valid."""
    missing_key_reason = case_when(
        (F.isnull(key.column), f"{key.column}: not_null") for key in SALES.foreign_keys
    )
    return events.withColumn(
        "reason", only_if(F.col("event_type") != CANCEL, missing_key_reason)
    )


def get_latest_valid_events(events: DataFrame) -> DataFrame:
    """Return the latest valid event for each transaction."""
    valid_events = (
        validate_events(events)
        .filter("reason IS NULL")
        .drop("reason", "received_at", "remark")
    )
    return get_latest_records(valid_events, ["transaction_id"], EVENT_ORDER)


def price_events(events: DataFrame, skus: DataFrame) -> DataFrame:
    """Compute price and revenue for each event after dropping cancellations and duplicates."""
    lines = events.filter(F.col("event_type") != CANCEL)
    deduplicated = lines.select(
        "event_id", "transaction_id", "sku_id", "units_shipped", "discount_pct"
    ).distinct()
    return price_order_lines(deduplicated, skus)


def add_sales_amounts(events: DataFrame, skus: DataFrame) -> DataFrame:
    """Add ``unit_price`` and ``revenue``, cast to the sales schema types. Amounts that overflow become null."""
    price = F.col("unit_price").try_cast(SALES.type_of("unit_price"))
    revenue = (F.col("units_shipped") * price).try_cast(SALES.type_of("revenue"))
    return price_order_lines(events, skus).withColumns(
        {"unit_price": price, "revenue": revenue}
    )


def init_ledger(sales: DataFrame) -> DataFrame:
    """Add metadata columns to sales lines so that event merges are idempotent and order-independent.

    Each ledger row records the last event applied to it and whether the line existed ``originally``.
    Cancelled lines are kept as tombstones so that an older, late-arriving event cannot restore them.
    """
    return sales.withColumns(
        {
            DELETED_COLUMN: F.lit(False),
            "originally": F.lit(True),
            "event_time": F.lit(None).cast("timestamp"),
            "event_id": F.lit(None).cast("bigint"),
            "order_month": month_start("order_date"),
        }
    )


def compute_ledger_changes(
    ledger: DataFrame, latest_events: DataFrame, skus: DataFrame
) -> DataFrame:
    """Build the ledger rows to upsert, skipping events that are no newer than the last one applied to their line.

    ``replaces`` holds the metadata of the superseded row, if any.
    """
    replaces = F.col("replaces")
    existing_rows = ledger.join(latest_events, "transaction_id", "left_semi").select(
        "transaction_id",
        F.struct(
            F.struct(*EVENT_ORDER).alias("event"), "originally", "order_month"
        ).alias("replaces"),
    )
    # Nulls sort first within a struct, so any event counts as newer for a line with no applied event.
    newer_events = latest_events.join(existing_rows, "transaction_id", "left").filter(
        ~is_true(F.struct(*EVENT_ORDER) <= replaces.event)
    )
    derived_columns = {
        DELETED_COLUMN: F.col("event_type") == CANCEL,
        "originally": is_true(replaces.originally),
        "order_month": month_start("order_date"),
    }
    return (
        add_sales_amounts(newer_events, skus)
        .withColumns(derived_columns)
        .select(*ledger.columns, replaces)
    )


def get_active_lines(ledger: DataFrame) -> DataFrame:
    """Return the ledger's non-deleted sales lines, each with an ``outcome`` of kept, updated or inserted."""
    outcome = (
        F.when(F.isnull("event_id"), "kept")
        .when(F.col("originally"), "updated")
        .otherwise("inserted")
    )
    return ledger.filter(~F.col(DELETED_COLUMN)).select(
        *SALES.columns, outcome.alias("outcome")
    )


def build_order_book(events: DataFrame) -> DataFrame:
    """Compute the current state of each order line from a batch or stream of deduplicated events."""
    line_columns = (
        "order_date",
        "sku_id",
        "customer_id",
        "units_ordered",
        "units_shipped",
    )
    last_event = F.col("last")
    return (
        events.groupBy("transaction_id")
        .agg(
            F.max(F.struct(*EVENT_ORDER, "event_type", *line_columns)).alias("last"),
            F.min("event_time").alias("first_event_time"),
            F.count("*").alias("events"),
        )
        .select(
            "transaction_id",
            last_event.event_id.alias("last_event_id"),
            last_event.event_time.alias("last_event_time"),
            "first_event_time",
            "events",
            (last_event.event_type == CANCEL).alias("cancelled"),
            *(last_event[column].alias(column) for column in line_columns),
        )
    )


def daily_bookings(add_events: DataFrame, skus: DataFrame) -> DataFrame:
    """Aggregate new order lines by UTC day and category, valuing ordered units at the discounted price."""
    price = discounted_price()
    priced_lines = F.zeroifnull(only_if(price.isNotNull(), "lines_with_units"))
    return (
        add_events.groupBy(
            "sku_id", "discount_pct", utc_day("event_time").alias("booking_date")
        )
        .agg(
            F.count("*").alias("lines"),
            F.count("units_ordered").alias("lines_with_units"),
            *sum_columns("units_ordered"),
        )
        .join(skus.select("sku_id", "category", "list_price"), "sku_id", "left")
        .groupBy("booking_date", "category")
        .agg(
            F.sum("lines").alias("lines"),
            F.zeroifnull(F.sum("units_ordered")).alias("units_ordered"),
            to_money_or_zero(F.sum(F.col("units_ordered") * price)).alias(
                "booked_revenue"
            ),
            F.sum(F.col("lines") - priced_lines).alias("unpriced_lines"),
        )
    )


def sliding_window_units(
    add_events: DataFrame, skus: DataFrame, window_days: int = 7
) -> DataFrame:
    """Sum ordered and shipped units of new lines by category, over windows that slide by one UTC day.

    Events are pre-aggregated so that only daily totals are exploded into windows.
    """
    unit_sums = sum_columns("units_ordered", "units_shipped")
    return (
        add_events.filter("units_ordered > 0 AND units_shipped IS NOT NULL")
        .groupBy("sku_id", utc_day("event_time").alias("day"))
        .agg(*unit_sums)
        .join(skus.select("sku_id", "category"), "sku_id")
        .groupBy("category", "day")
        .agg(*unit_sums)
        .withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .groupBy("category", F.date_sub("day", "age").alias("window_start"))
        .agg(*unit_sums)
    )
