"""Row numbers and running totals that avoid sorting a whole table or large group in a single task.

A window function processes each window partition in one task. This module instead range-partitions
rows by the sort order into slices. Each slice is summed independently and then offset by the totals
of the preceding slices. Range boundaries are sampled, so the slices are checkpointed to keep the
partitioning stable across downstream stages and retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.functions.columns import ColumnOrName
from sparehouse.operators.rows import create_lookup_df
from sparehouse.sources.scratch import eager_checkpoint, stage_to_parquet

# A group is hot (skewed) if it has more than MIN_HOT_ROWS rows and more than 1 / MAX_HOT_GROUPS of all
# rows, which caps the number of hot groups. These thresholds affect only performance, not results.
MIN_HOT_ROWS = 10_000
MAX_HOT_GROUPS = 100_000

# ``monotonically_increasing_id`` stores the per-partition row number in the lower 33 bits, below the partition ID.
_ROW_BITS = 33

_SLICE_KEYS = ["_group", "_slice"]
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, ColumnOrName],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``overall_<name>`` for each measure, within each group.

    The running total includes the current row and treats nulls as 0. The measure ``lit(1)`` gives the
    row's rank and the group size. ``order_by`` must be unique within each group, which also allows
    long runs of tied values to be split across partitions.
    """
    group_key = F.struct(*group_by) if group_by else F.lit(0)
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    sliced_df = eager_checkpoint(
        partitioned_df.withColumns(
            {"_group": group_key, "_slice": F.spark_partition_id()}
        )
    )

    totals = {name: F.sum(F.zeroifnull(measure)) for name, measure in measures.items()}
    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy(*order_by)
    local_totals = {}
    for name, total in totals.items():
        local_totals[f"running_{name}"] = total.over(
            slice_window.rowsBetween(*_CUMULATIVE_FRAME)
        )
        local_totals[f"overall_{name}"] = total.over(
            slice_window.rowsBetween(*_UNBOUNDED_FRAME)
        )

    num_partitions = sliced_df.rdd.getNumPartitions()
    if num_partitions <= 1:
        # AQE coalesced the data into one partition. An explicit coalesce(1) lets the planner skip further shuffles.
        return sliced_df.coalesce(1).withColumns(local_totals).drop(*_SLICE_KEYS)

    global_totals = {}
    for name in totals:
        global_totals[f"running_{name}"] = F.zeroifnull(f"_before_{name}") + F.col(
            f"running_{name}"
        )
        global_totals[f"overall_{name}"] = F.coalesce(f"_all_{name}", f"overall_{name}")
    return (
        sliced_df.repartitionById(num_partitions, "_slice")
        .withColumns(local_totals)
        .join(
            F.broadcast(_compute_slice_offsets(sliced_df, totals)), _SLICE_KEYS, "left"
        )
        .withColumns(global_totals)
        .select(*df.columns, *global_totals)
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, totals: Mapping[str, Column]
) -> DataFrame:
    """Compute the sum of preceding slices and the group total for each slice of a multi-slice group.

    Only the first and last groups in a slice can cross its boundaries, so the result has at most two
    rows per slice, regardless of the number of groups.
    """
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(*_UNBOUNDED_FRAME)
    return (
        sliced_df.groupBy(*_SLICE_KEYS)
        .agg(*(total.alias(name) for name, total in totals.items()))
        .select(
            *_SLICE_KEYS,
            F.count("*").over(full_window).alias("_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in totals
            ),
            *(F.sum(name).over(full_window).alias(f"_all_{name}") for name in totals),
        )
        .filter("_slices > 1")
    )


def add_running_sum(
    df: DataFrame, order_by: Sequence[ColumnOrName], value: str, group_sizes: DataFrame
) -> DataFrame:
    """Add ``running_<value>`` per group, for high-cardinality keys where most groups are small.

    ``group_sizes`` contains the grouping columns, which must be non-null, and each group's row ``count``.
    Regular groups use a standard window function. Only hot groups go through ``add_running_totals``.
    """
    group_by = [name for name in group_sizes.columns if name != "count"]
    cumulative_window = (
        Window.partitionBy(*group_by).orderBy(*order_by).rowsBetween(*_CUMULATIVE_FRAME)
    )
    running_sum = {
        f"running_{value}": F.sum(F.zeroifnull(value)).over(cumulative_window)
    }

    total_rows = group_sizes.agg(F.sum("count")).scalar()
    is_hot = (F.col("count") > MIN_HOT_ROWS) & (
        F.col("count") * MAX_HOT_GROUPS > total_rows
    )
    hot_keys = eager_checkpoint(group_sizes.filter(is_hot).select(*group_by))
    if hot_keys.isEmpty():
        return df.withColumns(running_sum)

    # Staging also stops the window from reusing an upstream join's partitioning, which would prevent skew splitting.
    df = stage_to_parquet(df)
    regular_df = df.join(F.broadcast(hot_keys), group_by, "left_anti").withColumns(
        running_sum
    )
    hot_df = add_running_totals(
        df.join(F.broadcast(hot_keys), group_by, "left_semi"),
        order_by,
        {value: value},
        group_by,
    )
    return regular_df.select(*df.columns, *running_sum).union(
        hot_df.select(*df.columns, *running_sum)
    )


def add_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], column: str = "position"
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given order. Rows are shuffled once."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced_df = eager_checkpoint(
        sorted_df.withColumn("_row", F.monotonically_increasing_id())
    )
    sliced_df = sliced_df.withColumn("_slice", F.shiftright("_row", _ROW_BITS))

    # Collect only one count per slice to the driver, then broadcast each slice's starting offset.
    slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            slice_sizes.get(slice_id, 0)
            for slice_id in range(max(slice_sizes, default=0))
        ),
        initial=0,
    )
    offsets_df = create_lookup_df(
        df.sparkSession, ["_slice", "_start"], enumerate(offsets)
    )
    row_index = F.col("_start") + F.col("_row").bitwiseAND(2**_ROW_BITS - 1)
    return (
        sliced_df.join(F.broadcast(offsets_df), "_slice")
        .withColumn(column, row_index)
        .drop("_slice", "_start", "_row")
    )


def count_below(df: DataFrame, value: str, group_by: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct value, with ``below`` counting the rows with a smaller value.

    ``population`` is the number of rows in the group. Nulls sort first.
    """
    value_counts = df.groupBy(*group_by, value).agg(F.count("*").alias("tied"))
    return add_running_totals(value_counts, [value], {"tied": "tied"}, group_by).select(
        *group_by,
        value,
        (F.col("running_tied") - F.col("tied")).alias("below"),
        F.col("overall_tied").alias("population"),
    )
