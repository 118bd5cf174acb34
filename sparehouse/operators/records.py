"""Parse and validate the lines of delivered CSV files into typed records.

The input has the columns of ``schemas.CSV_LINES``: one row per line, with its table, file and line number.
A record is a line that is neither the header nor blank. It is malformed if its quoting is broken or it
has the wrong number of fields, and valid if it is well-formed and no field violates a column
constraint. Records are validated independently, so only the key checks shuffle, and they shuffle only keys.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import case_when
from sparehouse.functions.csv_fields import (
    field_text,
    field_value,
    passes_fast_validation,
    split_fields,
    try_cast_text,
)
from sparehouse.operators.rows import union_all
from sparehouse.schemas import CSV_LINES, LOAD_TIERS, WAREHOUSE_TABLES, Table
from sparehouse.sources.scratch import stage_to_parquet

MALFORMED = "malformed"
DUPLICATE_KEY = "repeated key"
ORPHANED = "orphaned"


def get_valid_records(
    lines: DataFrame, table: Table, origin: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return one table's valid records: the ``origin`` columns of the line, then the table's typed columns.

    Key constraints are not checked here; see ``find_key_violations``.
    """
    return parse_records(
        validate_records(lines, [table]).filter(F.size("faults") == 0), table, origin
    )


def parse_records(
    valid_lines: DataFrame, table: Table, origin: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Parse already validated lines into the same columns as ``get_valid_records``."""
    fields = F.col("fields")
    typed_cols = (
        field_value(F.get(fields, i), field.type).alias(field.name)
        for i, field in enumerate(table.fields)
    )
    return (
        _filter_records(valid_lines, [table])
        .withColumn("fields", split_fields(F.col("record")))
        .select(*origin, *typed_cols)
    )


def get_invalid_records(
    lines: DataFrame, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return the raw invalid records, each with its first validation error as ``reason``."""
    invalid = validate_records(lines, tables).filter(F.size("faults") > 0)
    return invalid.select(*CSV_LINES.columns, F.get("faults", 0).alias("reason"))


def validate_records(
    lines: DataFrame, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return the records of the given tables, with their validation errors in column order as ``faults``.

    An error is either ``malformed``, which is reported alone, or a column and its rule, as in ``order_date: type``.
    Only the few records that fail fast validation are checked field by field.
    """
    table_name = F.col("table_name")
    record = F.col("record")
    fields = split_fields(record)
    column_specs = _declared_columns(tables)[table_name]
    types = sorted(
        {field.type for table in tables for field in table.fields} - {"string"}
    )

    def validate_field(raw: Column, spec: Column) -> Column:
        text = field_text(raw)
        type_mismatch = case_when(
            (
                (spec["type"] == dtype, try_cast_text(text, dtype).isNull())
                for dtype in types
            ),
            False,
        )
        violated_rule = (
            F.when(text.isNull(), F.when(spec["required"], "not_null"))
            .when(F.length(text) > spec["width"], "max_length")
            .when(type_mismatch, "type")
        )
        return F.concat(spec["name"], F.lit(": "), violated_rule)

    errors = (
        F.when(
            case_when(
                (table_name == table.name, passes_fast_validation(record, table))
                for table in tables
            ),
            F.array(),
        )
        .when(
            F.size(fields) == F.size(column_specs),
            F.array_compact(F.zip_with(fields, column_specs, validate_field)),
        )
        .otherwise(F.array(F.lit(MALFORMED)))
    )
    return _filter_records(lines, tables).withColumn("faults", errors)


def extract_delivered_keys(lines: DataFrame) -> DataFrame:
    """Return the ``table_name`` and ``key`` of every well-formed record."""
    expected_field_count = case_when(
        (F.col("table_name") == table.name, len(table.fields))
        for table in WAREHOUSE_TABLES
    )
    return (
        _filter_records(lines, WAREHOUSE_TABLES)
        # A generator's output is never inlined into the filter, so each record is split only once.
        .withColumn("fields", F.explode(F.array(split_fields(F.col("record")))))
        .filter(F.size("fields") == expected_field_count)
        .select("table_name", field_text(F.get("fields", 0)).alias("key"))
    )


def classify_records(lines: DataFrame) -> DataFrame:
    """Return each record with its rejection ``reason`` (null if valid) and its ``keys``.

    ``keys`` holds the primary key value followed by the foreign key values.
    """

    def build_key_array(table: Table) -> Column:
        key_cols = [table.key, *(key.column for key in table.foreign_keys)]
        return F.array(
            *(
                field_text(F.get("fields", table.columns.index(name)))
                for name in key_cols
            )
        )

    keys = case_when(
        (F.col("table_name") == table.name, build_key_array(table))
        for table in WAREHOUSE_TABLES
    )
    validated = validate_records(lines).withColumn(
        "fields", split_fields(F.col("record"))
    )
    return validated.select(
        *CSV_LINES.columns, F.get("faults", 0).alias("reason"), keys.alias("keys")
    )


def find_key_violations(classified: DataFrame) -> DataFrame:
    """Return ``record_id`` and ``reason`` for valid records that duplicate an earlier key or else lack a loaded parent.

    One aggregation finds both duplicate and missing keys, so each key is partially aggregated before the shuffle.
    Only these keys, usually few enough to broadcast, are joined back to the records.
    """
    key_cols = ["table_name", "key"]
    valid = classified.filter("reason IS NULL").select(
        "record_id", "table_name", F.get("keys", 0).alias("key"), "keys"
    )
    child_tables = [table for table in WAREHOUSE_TABLES if table.foreign_keys]
    all_keys = valid.select(*key_cols, "record_id").union(
        _explode_foreign_keys(valid, child_tables).select(
            "parent", "value", F.lit(None)
        )
    )
    key_counts = all_keys.groupBy(*key_cols).agg(
        F.min("record_id").alias("first"), F.count("record_id").alias("copies")
    )
    violating_keys = stage_to_parquet(key_counts.filter("copies <> 1"))
    flagged = valid.join(violating_keys.filter("copies > 1"), key_cols, "left")
    deduplicated = flagged.filter("first IS NULL OR first = record_id")

    # Orphans are not loaded, so their own keys count as missing in later tiers.
    orphans = []
    for tier in LOAD_TIERS[1:]:
        missing_keys = union_all(
            keys.select(*key_cols)
            for keys in [violating_keys.filter("copies = 0"), *orphans]
        )
        orphans.append(
            _explode_foreign_keys(deduplicated, tier).join(
                missing_keys.toDF("parent", "value"), ["parent", "value"]
            )
        )

    reason = F.concat(F.lit(f"{ORPHANED}: "), F.min_by("foreign_key", "place")).alias(
        "reason"
    )
    duplicates = flagged.filter("first < record_id").select(
        "record_id", F.lit(DUPLICATE_KEY)
    )
    return union_all(orphans).groupBy("record_id").agg(reason).union(duplicates)


def _explode_foreign_keys(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Explode these tables' records to one row per ``foreign_key``, with its ``place``, ``parent`` and ``value``."""

    def build_foreign_key_array(table: Table) -> Column:
        struct_exprs = (
            f"struct('{key.name}' foreign_key, {i} place, '{key.parent.name}' parent, get(keys, {i}) value)"
            for i, key in enumerate(table.foreign_keys, start=1)
        )
        return F.array(*map(F.expr, struct_exprs))

    table_name = F.col("table_name")
    foreign_keys = case_when(
        (table_name == table.name, build_foreign_key_array(table)) for table in tables
    )
    return records.filter(table_name.isin([table.name for table in tables])).select(
        "record_id", table_name, "key", F.inline(foreign_keys)
    )


def _filter_records(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Filter to the records of the given tables and add ``record``, the text without a trailing carriage return."""
    text = F.col("line_text")
    table_names = [table.name for table in tables]
    is_record = (
        F.col("table_name").isin(table_names)
        & (F.col("line_no") > 1)
        & ~text.isin("", "\r")
    )
    record = F.when(
        text.endswith("\r"), F.substring(text, 1, F.length(text) - 1)
    ).otherwise(text)
    return lines.filter(is_record).withColumn("record", record)


def _declared_columns(tables: Sequence[Table]) -> Column:
    """Build a constant map from each table's name to its column definitions."""
    schemas_json = json.dumps(
        {table.name: list(map(asdict, table.fields)) for table in tables}
    )
    return F.from_json(
        F.lit(schemas_json),
        "map<string,array<struct<name:string,type:string,width:int,required:boolean>>>",
    )
