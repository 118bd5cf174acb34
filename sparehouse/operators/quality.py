"""Key, type and row count checks. Parquet does not enforce constraints, so each check queries for violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import only_if
from sparehouse.operators.records import MALFORMED, validate_records
from sparehouse.operators.rows import create_lookup_df, union_all
from sparehouse.schemas import WAREHOUSE_TABLES, Table

Tables = Mapping[Table, DataFrame]

# Row counts of a typical load, reported alongside the actual counts for manual review.
EXPECTED_ROW_COUNTS = {
    "location_master": 51,
    "supplier_master": 45,
    "customer_master": 200,
    "sku_master": 500,
    "sales_history": 750_000,
    "return_history": 37_500,
    "inventory_snapshot": 26_000,
}


def row_count_audit(
    tables: Tables, expected: Mapping[str, int] = EXPECTED_ROW_COUNTS
) -> DataFrame:
    """Report each table's ``rows_loaded`` and ``expected`` row count, without a pass/fail status."""
    return union_all(
        df.agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("rows_loaded"),
            F.lit(expected.get(table.name)).cast("bigint").alias("expected"),
        )
        for table, df in tables.items()
    )


def control_total(column: str) -> Column:
    """Sum a column as ``control_total``, used to reconcile a copy with its source."""
    return F.zeroifnull(F.sum(column)).cast("decimal(28,2)").alias("control_total")


def extract_stored_keys(tables: Tables) -> DataFrame:
    """Return the ``table_name`` and primary ``key`` of every row in the typed tables."""
    return union_all(
        df.select(F.lit(table.name).alias("table_name"), F.col(table.key).alias("key"))
        for table, df in tables.items()
    )


def primary_key_check(keys: DataFrame) -> DataFrame:
    """Count null and duplicate primary keys in each of the seven warehouse tables.

    ``keys`` is the output of ``records.extract_delivered_keys`` or ``extract_stored_keys``.
    ``duplicate_keys`` counts keys that occur more than once, and ``surplus_rows`` counts their extra occurrences.
    """
    occurrences = F.col("count")
    is_duplicate = F.isnotnull("key") & (occurrences > 1)
    key_stats = (
        keys.groupBy("table_name", "key")
        .count()
        .groupBy("table_name")
        .agg(
            F.sum(occurrences).alias("n_rows"),
            F.sum(only_if(F.isnull("key"), occurrences)).alias("null_keys"),
            F.count_if(is_duplicate).alias("duplicate_keys"),
            F.sum(only_if(is_duplicate, occurrences - 1)).alias("surplus_rows"),
        )
    )
    table_names = create_lookup_df(
        keys.sparkSession, ["table_name"], ([table.name] for table in WAREHOUSE_TABLES)
    )
    return table_names.join(key_stats, "table_name", "left").fillna(0)


def column_contract_check(lines: DataFrame) -> DataFrame:
    """Count ``not_null``, ``max_length`` and ``type`` violations per column in the incoming records.

    Returns one row per rule, even if it has no violations. Malformed records are counted once, under column ``*``.
    """
    violation_counts = (
        validate_records(lines)
        # With ``explode``, Spark would validate each record a second time to filter out empty arrays early.
        .select("table_name", F.explode_outer("faults").alias("fault"))
        .groupBy("table_name", "fault")
        .agg(F.count("*").alias("violations"))
    )
    rules = [(table.name, "*", MALFORMED, MALFORMED) for table in WAREHOUSE_TABLES]
    rules += [
        (table.name, field.name, rule, f"{field.name}: {rule}")
        for table in WAREHOUSE_TABLES
        for field in table.fields
        for rule in field.rules
    ]
    rules_df = create_lookup_df(
        lines.sparkSession, ["table_name", "column_name", "rule", "fault"], rules
    )
    return (
        rules_df.join(violation_counts, ["table_name", "fault"], "left")
        .drop("fault")
        .fillna(0)
    )


def stored_column_check(df: DataFrame, table: Table) -> DataFrame:
    """Count ``not_null`` and ``max_length`` violations in a typed table, since the file format enforces neither."""
    violation_conditions = {
        (field.name, "not_null"): F.isnull(field.name)
        for field in table.fields
        if field.required
    }
    violation_conditions |= {
        (field.name, "max_length"): F.length(field.name) > field.width
        for field in table.fields
        if field.width
    }
    counts = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.count_if(condition).alias("violations"),
        )
        for (column, rule), condition in violation_conditions.items()
    )
    return df.agg(F.array(*counts).alias("counts")).select(
        F.lit(table.name).alias("table_name"), F.inline("counts")
    )


def find_missing_parents(tables: Tables) -> DataFrame:
    """Find foreign key values with no parent row, and count ``orphan_rows`` per ``constraint_name`` and ``missing_key``.

    Child rows are aggregated by key first, so only distinct values are joined to the parent table.
    """
    return union_all(
        df.filter(F.isnotnull(key.column))
        .groupBy(key.column)
        .agg(F.count("*").alias("orphan_rows"))
        .join(tables[key.parent], key.column, "left_anti")
        .select(
            F.lit(key.name).alias("constraint_name"),
            F.col(key.column).alias("missing_key"),
            "orphan_rows",
        )
        for table, df in tables.items()
        for key in table.foreign_keys
    )


def foreign_key_check(tables: Tables, missing_parents: DataFrame) -> DataFrame:
    """Count child rows, orphan rows and distinct orphan keys for each foreign key.

    ``missing_parents`` is the output of ``find_missing_parents``.
    """
    child_counts = union_all(
        df.agg(F.count("*").alias("child_rows")).select(
            F.explode(F.lit([key.name for key in table.foreign_keys])).alias(
                "constraint_name"
            ),
            "child_rows",
        )
        for table, df in tables.items()
        if table.foreign_keys
    )
    orphan_counts = missing_parents.groupBy("constraint_name").agg(
        F.sum("orphan_rows").alias("orphan_rows"), F.count("*").alias("orphan_keys")
    )
    return child_counts.join(orphan_counts, "constraint_name", "left").fillna(0)


def foreign_key_orphans(tables: Tables, missing_parents: DataFrame) -> DataFrame:
    """Return one row per foreign key violation, with the orphan's ``row_key`` and the ``missing_key`` it references.

    ``missing_parents`` is the output of ``find_missing_parents`` and is usually small. Staging it gives Spark
    the size estimate it needs to broadcast it and avoid shuffling the child tables.
    """
    references = union_all(
        df.unpivot(
            F.col(table.key).alias("row_key"),
            [F.col(key.column).alias(key.name) for key in table.foreign_keys],
            "constraint_name",
            "missing_key",
        )
        for table, df in tables.items()
        if table.foreign_keys
    )
    orphans = references.join(
        missing_parents, ["constraint_name", "missing_key"], "left_semi"
    )
    return orphans.select("constraint_name", "row_key", "missing_key")


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return ``position``, ``row_count``, ``empty_fields`` and ``total_chars`` for each string column."""
    row_count = F.count("*")
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            row_count.alias("row_count"),
            (row_count - F.count_if(df[name] != "")).alias("empty_fields"),
            F.zeroifnull(F.sum(F.length(df[name]))).alias("total_chars"),
        )
        for position, name in enumerate(df.columns, start=1)
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def compare_copy(source_df: DataFrame, target_df: DataFrame, by: Column) -> DataFrame:
    """Reconcile a copy with its source, counting ``intact``, ``missing`` and ``unexpected`` rows per group.

    A modified row counts as both missing and unexpected. Empty strings are treated as null because CSV
    cannot distinguish them. Row hashes are shuffled instead of full rows.
    """
    row_counts = _count_row_occurrences(source_df, target_df, by)
    group_column = row_counts.columns[0]
    matched_count = F.least("originals", "copies")
    return row_counts.groupBy(group_column).agg(
        F.sum(matched_count).alias("intact"),
        F.sum(F.col("originals") - matched_count).alias("missing"),
        F.sum(F.col("copies") - matched_count).alias("unexpected"),
    )


def find_mismatched_rows(
    source_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return the ``row_key`` of each row whose source (``originals``) and target (``copies``) counts differ."""
    row_counts = _count_row_occurrences(
        source_df, target_df, F.nullif(key, F.lit("")).alias("row_key")
    )
    return row_counts.filter("originals <> copies").drop("digest")


def _count_row_occurrences(
    source_df: DataFrame, target_df: DataFrame, by: Column
) -> DataFrame:
    values = (
        F.nullif(name, F.lit("")).alias(name) if dtype == "string" else name
        for name, dtype in source_df.dtypes
    )
    digest = F.unhex(F.md5(F.to_json(F.struct(*values)))).alias("digest")
    combined_df = source_df.select(by, digest, F.lit(False).alias("copied")).union(
        target_df.select(by, digest, F.lit(True))
    )
    counts = [
        F.count_if(~F.col("copied")).alias("originals"),
        F.count_if("copied").alias("copies"),
    ]
    return combined_df.groupBy(combined_df.columns[0], "digest").agg(*counts)
