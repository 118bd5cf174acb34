"""Reorder alerts from a stream of stock counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparehouse.functions.periods import month_start
from sparehouse.operators.replenishment import (
    VALID_COUNT_CONDITION,
    get_latest_counts,
    reorder_alerts,
)
from sparehouse.operators.rows import get_latest_records
from sparehouse.operators.stock import get_latest_snapshot
from sparehouse.sources.merge import collect_distinct_dates, replace_rows
from sparehouse.sources.scratch import stage_to_parquet
from sparehouse.sources.warehouse import Warehouse
from sparehouse.streaming.batches import MicroBatch, start_micro_batches


class ReorderAlerts:
    """Maintains one alert for each time a SKU's stock count drops to its reorder point.

    A recount or late count can affect any week for a SKU, as well as the following week. The latest count
    per week is therefore persisted and used to recompute alerts for the SKUs in each batch. Partitions before
    the batch's earliest month are left unchanged and contribute only each SKU's latest count.
    """

    def __init__(self, output: Warehouse, snapshots: DataFrame) -> None:
        self.alerts = output.stored("reorder_alerts", partition_by="month")
        self.counts = output.stored("final_counts", partition_by="month")
        self.reorder_points = stage_to_parquet(
            get_latest_snapshot(snapshots, ["reorder_point"])
        )

    def start(self, counts: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Consume a stream with the ``schemas.STOCK_COUNTS`` schema."""
        return start_micro_batches(
            _add_month_partition(counts.filter(VALID_COUNT_CONDITION)),
            self._revise,
            self.alerts,
            interval,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("month")

    def _revise(self, batch: MicroBatch) -> None:
        months = collect_distinct_dates(batch.rows, "month")
        existing_counts = (
            self.counts.read_partitions(months)
            if self.counts.exists()
            else batch.rows.limit(0)
        )
        self.counts.replace_partitions(
            get_latest_counts(batch.rows.unionByName(existing_counts)), months
        )

        skus = batch.rows.select("sku_id").distinct()
        history = self.counts.read().join(skus, "sku_id", "left_semi")
        is_affected = F.col("month") >= F.array_min(F.lit(months).cast("array<date>"))
        counts = history.filter(is_affected).unionByName(
            get_latest_records(
                history.filter(~is_affected), ["sku_id"], ["week_ending"]
            )
        )
        alerts = _add_month_partition(
            reorder_alerts(counts, self.reorder_points)
        ).filter(is_affected)
        replace_rows(self.alerts, skus, alerts, touched=history.filter(is_affected))


def _add_month_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_start("week_ending"))
