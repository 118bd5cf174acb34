"""Row-level merge operations on versioned tables. Each is idempotent and applied in a single commit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import ColumnOrName, as_column
from sparehouse.schemas import Table
from sparehouse.sources.scratch import stage_to_parquet
from sparehouse.sources.stored import VersionedTable
from sparehouse.sources.warehouse import Warehouse


def replace_rows(
    table: VersionedTable,
    keys_df: DataFrame,
    df: DataFrame,
    touched: DataFrame | None = None,
) -> None:
    """Delete the rows of a partitioned table that match ``keys_df``, and insert ``df``.

    Only affected partitions are rewritten. Finding them scans the key columns of the whole table and
    evaluates ``keys_df`` and ``df`` a second time. To avoid this, list them in the partition column of
    ``touched``, which must include every partition in ``df``; no other partition is then read.
    """
    if not table.exists():
        table.overwrite(df)
        return
    column = table.partition_by
    if touched is None:
        touched = (
            table.read()
            .join(keys_df, keys_df.columns, "left_semi")
            .select(column)
            .union(df.select(column))
        )
    if partitions := collect_distinct_dates(touched, column):
        retained_df = table.read_partitions(partitions).join(
            keys_df, keys_df.columns, "left_anti"
        )
        table.replace_partitions(df.unionByName(retained_df), partitions)


def insert_if_absent(
    table: VersionedTable, df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Insert the rows whose key is not already in the table."""
    if table.exists():
        df = df.join(table.read(), list(key_columns), "left_anti").select(*df.columns)
    table.append(df)


def update_columns(
    table: VersionedTable, source_df: DataFrame, values: DataFrame
) -> DataFrame:
    """Update a subset of a master table's columns and return the committed table.

    The first column of ``values`` is the join key. The others are the columns to update, which become
    null for keys missing from ``values``. Rows of ``source_df`` with new keys are inserted first.
    """
    key, *value_columns = values.columns
    master_df = (
        table.read().unionByName(source_df.join(table.read(), key, "left_anti"))
        if table.exists()
        else source_df
    )
    table.overwrite(
        master_df.drop(*value_columns)
        .join(values, key, "left")
        .select(*master_df.columns),
        **table.note(),
    )
    return table.read()


def update_master_columns(
    output: Warehouse, table: Table, source_df: DataFrame, values: DataFrame
) -> DataFrame:
    """Apply ``update_columns`` to a warehouse table, casting ``values`` to its declared types.

    A value that fails the cast is stored as null and recorded with its key and column in the table ``NAME_misfits``.
    """
    values, value_columns = stage_to_parquet(values), values.columns[1:]
    casts = {name: F.col(name).try_cast(table.type_of(name)) for name in value_columns}
    failed_casts = [
        F.when(value.isNull(), F.col(name).cast("string")).alias(name)
        for name, value in casts.items()
    ]
    cast_errors_df = values.unpivot(
        table.key, failed_casts, "column_name", "value"
    ).filter("value IS NOT NULL")
    output.stored(f"{table.name}_misfits").overwrite(cast_errors_df)
    return update_columns(
        output.stored(table.name), source_df, values.withColumns(casts)
    )


def replace_changed_partitions(
    table: VersionedTable, df: DataFrame, **note: object
) -> None:
    """Update a partitioned table to match ``df``, rewriting only the partitions that differ."""
    current_df = table.read()
    column = table.partition_by
    changed_dates = collect_distinct_dates(
        current_df.exceptAll(df).union(df.exceptAll(current_df)), column
    )
    if changed_dates or note != table.note():
        is_changed = F.col(column).cast("string").isin(changed_dates) | (
            F.isnull(column) & F.lit(None in changed_dates)
        )
        table.replace_partitions(df.filter(is_changed), changed_dates, **note)


def collect_distinct_dates(
    df: DataFrame, date_column: ColumnOrName
) -> list[str | None]:
    """Collect the distinct values of a date column as strings. The date range bounds the result size."""
    dates_df = df.select(as_column(date_column).alias("day")).distinct()
    return [
        date_str
        for (date_str,) in dates_df.select(F.col("day").cast("string")).collect()
    ]
