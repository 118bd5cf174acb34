"""Streaming jobs. Each processes the available files under ``NAME.parquet`` and returns the results stored so far.

Rerunning a job with the same ``output_dir`` processes only files that arrived since the last run. With a trigger
``interval``, such as ``"1 minute"``, the job keeps running instead, and consumers read its table from ``output_dir``.
Late events are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparehouse.schemas import (
    CSV_LINES,
    ORDER_EVENTS,
    RETURNS,
    SALES,
    STOCK_COUNTS,
    Table,
)
from sparehouse.sources.warehouse import Warehouse
from sparehouse.streaming.batches import read_file_stream
from sparehouse.streaming.ingest import SalesIngest
from sparehouse.streaming.orders import DailyBookings, FillRateGuardrail, OrderBook
from sparehouse.streaming.returns import ReturnMatcher
from sparehouse.streaming.stock import ReorderAlerts


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest incoming sales lines, quarantine rejected records, and summarize the stored rows per file."""
    ingest = SalesIngest(Warehouse.for_output(spark, output_dir))
    ingest.start(
        _read_feed_stream(spark, data_dir, CSV_LINES), interval
    ).awaitTermination()
    return ingest.result()


def stream_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest sales CSV files as they arrive in a directory and summarize the stored rows per file."""
    ingest = SalesIngest(Warehouse.for_output(spark, output_dir))
    ingest.start_on_files(f"{data_dir}/{SALES.name}*", interval).awaitTermination()
    return ingest.result()


def stream_order_book(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the current state of each order line in the feed."""
    order_book = OrderBook(Warehouse.for_output(spark, output_dir))
    order_book.start(
        _read_feed_stream(spark, data_dir, ORDER_EVENTS), interval
    ).awaitTermination()
    return order_book.result()


def stream_daily_bookings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate booked revenue from new order lines by day and category."""
    bookings = DailyBookings(
        Warehouse.for_output(spark, output_dir), Warehouse(spark, data_dir).skus
    )
    bookings.start(
        _read_feed_stream(spark, data_dir, ORDER_EVENTS), interval
    ).awaitTermination()
    return bookings.result()


def stream_fill_rate_guardrail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compare each category's fill rate on new order lines with the guardrail over a one-week sliding window."""
    guardrail = FillRateGuardrail(
        Warehouse.for_output(spark, output_dir), Warehouse(spark, data_dir).skus
    )
    guardrail.start(
        _read_feed_stream(spark, data_dir, ORDER_EVENTS), interval
    ).awaitTermination()
    return guardrail.result()


def stream_returns_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the sales and returns streams to match returns made within 30 days of shipping.

    Either input may also be a stored table, or become one later; the stream then follows its commits.
    """
    matcher = ReturnMatcher(Warehouse.for_output(spark, output_dir))
    sales, returns = (
        _read_parquet_stream(spark, data_dir, table) for table in (SALES, RETURNS)
    )
    matcher.start(
        sales, returns, interval, stored_in=Warehouse(spark, data_dir)
    ).awaitTermination()
    return matcher.result()


def stream_reorder_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert each time a SKU's stock count falls to its reorder point."""
    alerts = ReorderAlerts(
        Warehouse.for_output(spark, output_dir), Warehouse(spark, data_dir).snapshots
    )
    alerts.start(
        _read_feed_stream(spark, data_dir, STOCK_COUNTS), interval
    ).awaitTermination()
    return alerts.result()


def _read_feed_stream(spark: SparkSession, data_dir: str, feed: Table) -> DataFrame:
    if Warehouse(spark, data_dir).stored(feed.name).exists():
        raise ValueError(
            f"{feed.name} in {data_dir} is a stored table, but a feed must arrive as plain files"
        )
    return _read_parquet_stream(spark, data_dir, feed)


def _read_parquet_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    # Braces turn the path into a glob pattern, so it can match either a single file or a directory.
    return read_file_stream(spark, table, f"{data_dir}/{{{table.name}.parquet}}")
