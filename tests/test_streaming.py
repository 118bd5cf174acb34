"""Each stream's final output matches its batch result, regardless of input arrival pattern or restarts."""

from datetime import UTC, datetime

import pytest

from sparehouse.plans.catalog import JOBS
from sparehouse.schemas import (
    CSV_LINES,
    ORDER_EVENTS,
    RETURN_REQUESTS,
    RETURNS,
    SALES,
    SNAPSHOTS,
    STOCK_COUNTS,
)
from sparehouse.streaming.batches import read_file_stream
from sparehouse.streaming.orders import OrderBook
from tests.support import append_parquet_file, collect_as_text, make_rows, write_tables

STREAMED_TABLES = {
    "stream_csv_ingest": [CSV_LINES],
    "stream_order_book": [ORDER_EVENTS],
    "stream_daily_bookings": [ORDER_EVENTS],
    "stream_fill_rate_guardrail": [ORDER_EVENTS],
    "stream_returns_match": [SALES, RETURNS],
    "stream_reorder_alerts": [STOCK_COUNTS],
}


def test_running_stream_counts_arbitrarily_late_events(spark, tmp_path, output):
    def append_events(*events):
        rows = [
            (event_id, datetime(year, 6, 1, tzinfo=UTC), "add", "T1")
            for event_id, year in events
        ]
        append_parquet_file(
            tmp_path,
            ORDER_EVENTS,
            make_rows("event_id event_time event_type transaction_id", *rows),
        )

    append_events((1, 2026))
    order_book = OrderBook(output)
    query = order_book.start(
        read_file_stream(spark, ORDER_EVENTS, str(tmp_path / "order_feed.parquet")),
        "200 milliseconds",
    )
    try:
        query.processAllAvailable()
        append_events((1, 2026), (2, 2020))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_as_text(
        order_book.result(), "transaction_id", "last_event_id", "events"
    ) == ["T1 1 2"]


def test_returns_match_reflects_in_place_warehouse_updates(spark, tmp_path, output):
    def run_returns_match(data_dir, output_dir=None):
        return sorted(
            collect_as_text(
                JOBS["stream_returns_match"](spark, data_dir, output_dir), "return_id"
            )
        )

    def book_return(*request):
        append_parquet_file(
            warehouse_dir,
            RETURN_REQUESTS,
            make_rows("return_id transaction_id lag_days", request),
        )
        JOBS["returns_booking"](spark, warehouse_dir, warehouse_dir)

    sales = make_rows(
        "transaction_id ship_date units_shipped",
        ("T1", "2026-01-05", 1),
        ("T2", "2026-02-05", 1),
    )
    returns = make_rows(
        "return_id transaction_id return_date", ("R1", "T1", "2026-01-08")
    )
    warehouse_dir = write_tables(tmp_path / "data", {SALES: sales, RETURNS: returns})
    assert run_returns_match(warehouse_dir, warehouse_dir) == ["R1"]
    book_return("R2", "T2", 3)
    assert run_returns_match(warehouse_dir, warehouse_dir) == ["R1", "R2"]
    book_return("R3", "T2", 30)
    assert run_returns_match(warehouse_dir, warehouse_dir) == ["R1", "R2", "R3"]

    cancellation = (1, datetime(2026, 6, 1, tzinfo=UTC), "cancel", "T1")
    append_parquet_file(
        warehouse_dir,
        ORDER_EVENTS,
        make_rows("event_id event_time event_type transaction_id", cancellation),
    )
    JOBS["sales_feed_upsert"](spark, warehouse_dir, warehouse_dir)
    assert run_returns_match(warehouse_dir, warehouse_dir) == ["R2", "R3"]
    JOBS["warehouse_publish"](spark, warehouse_dir, output.path)
    assert run_returns_match(output.path) == ["R2", "R3"]


def test_new_counts_update_later_alerts_without_rewriting_earlier_partitions(
    spark, tmp_path, output
):
    def append_counts_and_get_alerts(*counts):
        rows = [
            (count_id, "K1", week, units, datetime(2026, 9, count_id, tzinfo=UTC))
            for count_id, week, units in counts
        ]
        append_parquet_file(
            tmp_path,
            STOCK_COUNTS,
            make_rows("count_id sku_id week_ending units_on_hand counted_at", *rows),
        )
        alerts = JOBS["stream_reorder_alerts"](spark, str(tmp_path), output.path)
        return collect_as_text(
            alerts.orderBy("week_ending"), "week_ending", "previous_units"
        )

    append_parquet_file(
        tmp_path,
        SNAPSHOTS,
        make_rows("sku_id week_ending reorder_point", ("K1", "2026-05-30", 5)),
    )
    assert append_counts_and_get_alerts((1, "2026-06-06", 9), (2, "2026-06-13", 5)) == [
        "2026-06-13 9"
    ]
    june_folders = output.stored("reorder_alerts").current().folders
    still_low_then_restocked = [
        (3, "2026-07-04", 4),
        (4, "2026-07-11", 8),
        (5, "2026-08-01", 2),
    ]
    assert append_counts_and_get_alerts(*still_low_then_restocked) == [
        "2026-06-13 9",
        "2026-08-01 8",
    ]
    assert append_counts_and_get_alerts((6, "2026-07-11", 3)) == ["2026-06-13 9"]
    assert output.stored("reorder_alerts").current().folders == june_folders


def test_incoming_csv_files_are_ingested_exactly_once(spark, tmp_path, output):
    # Synthetic records, one of which is malformed.
    records_by_file = {
        "sales_history 1.csv": "T1,2026-01-05,,K1,C1,TX,,,,,20,Web\nT2,never,,K1,C1,TX,,,,,5,Web",
        "sales_history_[2].csv": "T3,2026-02-01,,K1,C1,TX,,,,,7.50,Web",
    }
    landing_dir = tmp_path / "arriving"
    landing_dir.mkdir()
    (landing_dir / "sku_master.csv").write_text("header\nK1\n")
    assert JOBS["stream_csv_folder"](spark, str(landing_dir), output.path).isEmpty()
    for file_name, records in records_by_file.items():
        (landing_dir / file_name).write_text(f"header\n{records}\n")
        summary = JOBS["stream_csv_folder"](spark, str(landing_dir), output.path)
    assert collect_as_text(
        summary.orderBy("file_name"), "rows_loaded", "rows_rejected", "revenue"
    ) == ["1 1 20.00", "1 0 7.50"]
    assert collect_as_text(
        output.stored("ingested_sales_quarantine").read(), "line_no", "reason"
    ) == ["3 order_date: type"]
