"""Column profiling for typed tables."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import case_when, has_line_break, only_if
from sparehouse.operators.quality import Tables
from sparehouse.operators.rows import create_lookup_df, union_all
from sparehouse.schemas import Field, Table

# Each task holds all the distinct values it counts. This setting affects only speed and memory use, not results.
KEYS_PER_TASK = 500_000


def content_metrics(table: Table) -> list[Column]:
    """Return reconciliation aggregates: ``row_count``, ``null_values``, ``text_chars`` and ``multiline_rows``."""
    string_columns = [field.name for field in table.fields if field.type == "string"]
    return [
        F.count("*").alias("row_count"),
        sum(F.count_if(F.isnull(name)) for name in table.columns).alias("null_values"),
        F.zeroifnull(F.sum(F.length(F.concat_ws("", *string_columns)))).alias(
            "text_chars"
        ),
        F.count_if(has_line_break(string_columns)).alias("multiline_rows"),
    ]


def profile_columns(tables: Tables) -> DataFrame:
    """Compute the row count, null count, distinct count, minimum, maximum and mode of every column.

    Each column is read once, and values are pre-aggregated before the shuffle, so a constant column does not
    create a hot key. Numbers and dates are encoded as integers and formatted as strings only at the end.

    Primary keys gain nothing from pre-aggregation and compress so well that Spark would assign many millions to
    one task. They are therefore repartitioned before counting, with a partition count that scales with the row count.
    """
    columns = [(table, field) for table in tables for field in table.fields]

    def unpivot_fields(table: Table, fields: Sequence[Field]) -> DataFrame:
        struct_exprs = (
            f"struct({columns.index((table, field))} AS number, {_sort_key_sql(field)})"
            for field in fields
        )
        return tables[table].selectExpr(f"inline(array({', '.join(struct_exprs)}))")

    keys_df = union_all(unpivot_fields(table, table.fields[:1]) for table in tables)
    non_key_dfs = [
        unpivot_fields(table, table.fields[1:]) for table in tables if table.fields[1:]
    ]
    total_rows = union_all(df.select() for df in tables.values()).count()
    num_partitions = max(
        keys_df.sparkSession.sparkContext.defaultParallelism,
        ceil(total_rows / KEYS_PER_TASK),
    )
    unpivoted_dfs = [
        keys_df.repartition(num_partitions, "number", "whole", "text"),
        *non_key_dfs,
    ]

    is_not_null = F.isnotnull("whole") | F.isnotnull("text")
    count = F.col("count")
    value = only_if(is_not_null, F.struct("whole", "text"))
    summaries = (
        union_all(df.groupBy("number", "whole", "text").count() for df in unpivoted_dfs)
        .groupBy("number")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(only_if(~is_not_null, count)).alias("null_count"),
            F.count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.min(only_if(is_not_null, F.struct(-count, "whole", "text"))).alias(
                "top_value"
            ),
            F.max(only_if(is_not_null, count)).alias("top_count"),
        )
    )

    def format_column(name: str) -> Column:
        sql_types = sorted({field.type for _, field in columns})
        return case_when(
            (F.col("type") == sql_type, _format_value(F.col(name), sql_type))
            for sql_type in sql_types
        ).alias(name)

    metadata_rows = (
        (index, table.name, field.name, field.type)
        for index, (table, field) in enumerate(columns)
    )
    metadata_df = create_lookup_df(
        summaries.sparkSession,
        ["number", "table_name", "column_name", "type"],
        metadata_rows,
    )
    output_columns = (
        format_column(name) if name.endswith("_value") else name
        for name in summaries.columns[1:]
    )
    return (
        metadata_df.join(summaries, "number", "left")
        .select("table_name", "column_name", *output_columns)
        .fillna(0)
    )


def _decimal_scale(sql_type: str) -> int:
    return int(sql_type.removesuffix(")").partition(",")[2] or 0)


def _sort_key_sql(field: Field) -> str:
    """Build SQL that encodes a field as a bigint (``whole``) or a string (``text``), preserving sort order."""
    if field.type == "string":
        return f"bigint(NULL) AS whole, {field.name} AS text"
    integer_expr = (
        f"unix_date({field.name})"
        if field.type == "date"
        else f"{field.name} * {10 ** _decimal_scale(field.type)}"
    )
    return f"bigint({integer_expr}) AS whole, string(NULL) AS text"


def _format_value(value: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return value.text
    if sql_type == "date":
        return F.date_from_unix_date(value.whole.try_cast("int")).cast("string")
    return (
        (value.whole * Decimal(1).scaleb(-_decimal_scale(sql_type)))
        .try_cast(sql_type)
        .cast("string")
    )
