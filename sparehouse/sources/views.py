"""Spark catalog views over a list of Parquet folders. Views are replaced atomically."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from sparehouse.sources.files import escape_glob


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {_quote_literal(location)}"
    )


def build_files_query(
    base_path: str,
    folders: Sequence[str],
    column_types: Mapping[str, str],
    condition: str,
) -> str:
    """Build a SQL query that selects the rows matching ``condition`` from ``folders`` under ``base_path``."""
    if not folders:
        null_columns = (
            f"CAST(NULL AS {sql_type}) AS {quote_identifier(name)}"
            for name, sql_type in column_types.items()
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    file_glob = f"{escape_glob(base_path)}/{{{','.join(folders)}}}/*.parquet"
    return f"SELECT {', '.join(map(quote_identifier, column_types))} FROM parquet.{quote_identifier(file_glob)} WHERE {condition}"


def replace_view(spark: SparkSession, view: str, query: str, source: str) -> None:
    quoted_name = ".".join(map(quote_identifier, view.split(".")))
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_name} COMMENT {_quote_literal(source)} AS {query}"
    )


def get_view_source(spark: SparkSession, view: str) -> str | None:
    """Return the source recorded in the view's comment, or None if the view is not in this session's catalog."""
    return (
        spark.catalog.getTable(view).description
        if spark.catalog.tableExists(view)
        else None
    )


def quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
