"""Streaming materialized views of order events. Results are independent of arrival order and batch boundaries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparehouse.defaults import FILL_TARGET_PCT
from sparehouse.functions.exact import Percent
from sparehouse.functions.periods import utc_day
from sparehouse.operators.feeds import (
    daily_bookings,
    build_order_book,
    sliding_window_units,
)
from sparehouse.operators.service import with_fill_rate
from sparehouse.sources.merge import replace_rows
from sparehouse.sources.stored import VersionedTable
from sparehouse.sources.warehouse import Warehouse
from sparehouse.streaming.batches import (
    MicroBatch,
    deduplicate_events,
    start_micro_batches,
)


class OrderBook:
    """Maintains a table with one row per order line, holding its current state.

    Rows are partitioned by the week of their first event. Most events affect recent lines, so a batch
    reads and rewrites only a few partitions.
    """

    def __init__(self, output: Warehouse) -> None:
        self.table = output.stored("order_book", partition_by="opened_week")

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Consume a stream with the ``schemas.ORDER_EVENTS`` schema."""
        order_book = build_order_book(
            deduplicate_events(events.drop("remark", "received_at"))
        )
        updates = order_book.withColumn(
            "opened_week", F.trunc(utc_day("first_event_time"), "week")
        )
        return start_micro_batches(
            updates, self._upsert, self.table, interval, output_mode="update"
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("opened_week")

    def _upsert(self, batch: MicroBatch) -> None:
        keys = batch.rows.select("transaction_id")
        # A late event can only move a line to an earlier week, so partitions before the batch's minimum can be pruned.
        earliest_week = batch.rows.agg(F.min("opened_week")).scalar()
        recent_df = self.table.read_or(batch.rows.limit(0)).filter(
            F.col("opened_week") >= earliest_week
        )
        stale_df = recent_df.join(keys, "transaction_id", "left_semi")
        replace_rows(
            self.table, keys, batch.rows, touched=batch.rows.unionByName(stale_df)
        )


class _NewLineSummary(ABC):
    """Maintains an aggregate table of ``add`` events. Later changes and cancellations are ignored."""

    def __init__(self, table: VersionedTable) -> None:
        self.table = table

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Consume a stream with the ``schemas.ORDER_EVENTS`` schema."""
        add_events = events.filter("event_type = 'add'").select(
            "event_id",
            "event_time",
            "sku_id",
            "units_ordered",
            "units_shipped",
            "discount_pct",
        )
        return start_micro_batches(
            deduplicate_events(add_events), self._add, self.table, interval
        )

    def result(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _summary_with(self, add_events: DataFrame) -> DataFrame:
        """Return the full summary, updated to include ``add_events``."""

    def _add(self, batch: MicroBatch) -> None:
        if batch.is_new_to(self.table):
            self.table.overwrite(self._summary_with(batch.rows), batch=batch.number)

    def _stored_plus(
        self, increment_df: DataFrame, group_keys: Sequence[str]
    ) -> DataFrame:
        if not self.table.exists():
            return increment_df
        totals = (
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in increment_df.dtypes
            if name not in group_keys
        )
        return (
            self.table.read()
            .select(*increment_df.columns)
            .union(increment_df)
            .groupBy(*group_keys)
            .agg(*totals)
        )


class DailyBookings(_NewLineSummary):
    """Maintains booked order lines, units and revenue per UTC day and category."""

    def __init__(self, output: Warehouse, skus: DataFrame) -> None:
        super().__init__(output.stored("daily_bookings"))
        self.skus = skus

    def _summary_with(self, add_events: DataFrame) -> DataFrame:
        return self._stored_plus(
            daily_bookings(add_events, self.skus), ["booking_date", "category"]
        )


class FillRateGuardrail(_NewLineSummary):
    """Maintains the fill rate of new order lines and its status per category and seven-day sliding window."""

    def __init__(
        self, output: Warehouse, skus: DataFrame, guardrail: Percent = FILL_TARGET_PCT
    ) -> None:
        super().__init__(output.stored("fill_rate_windows"))
        self.skus = skus
        self.guardrail = guardrail

    def _summary_with(self, add_events: DataFrame) -> DataFrame:
        units = self._stored_plus(
            sliding_window_units(add_events, self.skus), ["category", "window_start"]
        )
        return with_fill_rate(units, self.guardrail)
