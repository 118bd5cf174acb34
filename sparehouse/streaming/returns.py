"""Incremental join of the returns stream to the sales stream."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparehouse.functions.periods import month_start
from sparehouse.operators.returns import RETURN_WINDOW_DAYS, filter_returns_in_window
from sparehouse.schemas import RETURNS, SALES, Table
from sparehouse.session import run_concurrently
from sparehouse.sources.merge import collect_distinct_dates
from sparehouse.sources.stored import VersionedTable
from sparehouse.sources.warehouse import Warehouse, get_active_rows
from sparehouse.streaming.batches import (
    MicroBatch,
    read_commit_stream,
    start_micro_batches,
)

_SALE_COLUMNS = (
    "transaction_id",
    "sku_id",
    "customer_id",
    "order_channel",
    "ship_date",
    "units_shipped",
)
_RETURN_COLUMNS = ("transaction_id", "return_id", "return_date", "return_value")


@dataclass(frozen=True)
class _BatchInput:
    """Batch input for one join side: incremental ``rows`` or a full snapshot. ``version`` is 0 for plain files."""

    rows: DataFrame
    replaces_all: bool
    version: int


@dataclass(frozen=True)
class _JoinSide:
    """One join side (sales or returns) and its state table ``seen``, partitioned by the month of the ``day`` column."""

    table: Table
    columns: tuple[str, ...]
    day: str
    seen: VersionedTable

    def dated(self, df: DataFrame) -> DataFrame:
        return df.filter(F.isnotnull(self.day)).select(
            *self.columns, month_start(self.day).alias("month")
        )

    def arrival(self, batch: MicroBatch, stored_in: Warehouse | None) -> _BatchInput:
        """Return this side's input for the batch. A versioned table takes precedence over plain files.

        The batch pins the version to read, so a replay gets the same rows.
        """
        last_version = self.seen.note().get("source_version", 0)
        if stored_in and (source := stored_in.stored(self.table.name)).exists():
            (batch_version,) = (
                batch.rows.filter(F.col("source") == source.path)
                .agg(F.zeroifnull(F.max("version")))
                .first()
            )
            if batch_version > last_version:
                changes_df, replaces_all = source.changes(last_version, batch_version)
                return _BatchInput(
                    self.dated(get_active_rows(changes_df, self.table)),
                    replaces_all,
                    batch_version,
                )
        return _BatchInput(
            self.dated(batch.rows.limit(0) if last_version else batch.rows),
            not self.seen.exists(),
            last_version,
        )

    def all_rows(self, batch_input: _BatchInput) -> DataFrame:
        return (
            batch_input.rows
            if batch_input.replaces_all
            else batch_input.rows.unionByName(self.seen.read())
        )

    def within_reach(
        self, incoming_df: DataFrame, date_col: str, days: int
    ) -> DataFrame:
        """Read the state partitions covering up to ``days`` after each incoming date (before it, if negative)."""
        offsets_df = (
            incoming_df.select(date_col)
            .distinct()
            .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(days))))
        )
        return self.seen.read_partitions(
            collect_distinct_dates(
                offsets_df, month_start(F.date_add(date_col, "shift"))
            )
        )

    def remember(self, batch: MicroBatch, batch_input: _BatchInput) -> None:
        if batch.is_new_to(self.seen):
            write = (
                self.seen.overwrite if batch_input.replaces_all else self.seen.append
            )
            write(
                batch_input.rows, batch=batch.number, source_version=batch_input.version
            )


class ReturnMatcher:
    """Matches returns to sales within the return window, appending each match once both sides have arrived.

    Either side can arrive arbitrarily late, so state can never be evicted. A stream-stream join
    would hold every sale in its state store and could not split a skewed key (a sale with many returns).
    Instead, state is stored as Parquet partitioned by month, and a batch reads only the partitions it can match.
    """

    def __init__(
        self, output: Warehouse, window_days: int = RETURN_WINDOW_DAYS
    ) -> None:
        monthly_table = partial(output.stored, partition_by="month")
        self.matches = output.stored("return_matches")
        self.window_days = window_days
        self._sales = _JoinSide(
            SALES, _SALE_COLUMNS, "ship_date", monthly_table("return_matches_sales")
        )
        self._returns = _JoinSide(
            RETURNS,
            _RETURN_COLUMNS,
            "return_date",
            monthly_table("return_matches_returns"),
        )

    def start(
        self,
        sales: DataFrame,
        returns: DataFrame,
        interval: str | None = None,
        stored_in: Warehouse | None = None,
    ) -> StreamingQuery:
        """Consume streams with the ``schemas.SALES`` and ``schemas.RETURNS`` schemas.

        Once either input exists as a versioned table in ``stored_in``, its commits replace that stream. Append-only
        commits are processed incrementally. A commit that rewrites rows triggers a full recompute of all matches.
        """
        stream = self._sales.dated(sales).unionByName(
            self._returns.dated(returns), allowMissingColumns=True
        )
        for table in (SALES, RETURNS) if stored_in else ():
            stream = stream.unionByName(
                read_commit_stream(stored_in.stored(table.name)),
                allowMissingColumns=True,
            )
        return start_micro_batches(
            stream, partial(self._match, stored_in), self.matches, interval
        )

    def result(self) -> DataFrame:
        return self.matches.read()

    def _match(self, stored_in: Warehouse | None, batch: MicroBatch) -> None:
        inputs = {
            side: side.arrival(batch, stored_in)
            for side in (self._sales, self._returns)
        }
        sales, returns = inputs.values()
        # Commit matches first, so the state tables never contain this batch while its matches are computed.
        if batch.is_new_to(self.matches) and (
            sales.replaces_all or returns.replaces_all
        ):
            matches_df = filter_returns_in_window(
                self._returns.all_rows(returns),
                self._sales.all_rows(sales),
                self.window_days,
            )
            self.matches.overwrite(matches_df, batch=batch.number)
        elif batch.is_new_to(self.matches):
            self.matches.append(
                self._completed_pairs(sales.rows, returns.rows), batch=batch.number
            )
        run_concurrently(
            self.matches.spark, lambda side: side.remember(batch, inputs[side]), inputs
        )

    def _completed_pairs(self, sales: DataFrame, returns: DataFrame) -> DataFrame:
        """Join new returns to all sales so far, and earlier returns to new sales."""
        earlier_sales = self._sales.within_reach(
            returns, "return_date", -self.window_days
        )
        earlier_returns = self._returns.within_reach(
            sales, "ship_date", self.window_days
        )
        new_return_matches = filter_returns_in_window(
            returns, sales.unionByName(earlier_sales), self.window_days
        )
        return new_return_matches.union(
            filter_returns_in_window(earlier_returns, sales, self.window_days)
        )
