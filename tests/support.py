"""Helpers for building small test tables and comparing job results with their SQL definitions."""

import math
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparehouse import schemas
from sparehouse.plans import load_sql_definitions
from sparehouse.sources.stored import VersionedTable

ALL_TABLES = (
    *schemas.WAREHOUSE_TABLES,
    schemas.CSV_LINES,
    schemas.ORDER_EVENTS,
    schemas.RETURN_REQUESTS,
    schemas.STOCK_COUNTS,
    schemas.OFFERS,
)
SQL_DEFINITIONS = load_sql_definitions()

# Spark normally broadcasts small inputs and coalesces them into one partition. These settings force the
# query plans that large inputs would get.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _to_arrow_array(field, values):
    if field.type.startswith("decimal"):
        precision, scale = map(
            int, field.type.removeprefix("decimal(").removesuffix(")").split(",")
        )
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(decimals, pa.decimal128(precision, scale))
    if field.type == "date":
        values = [
            date.fromisoformat(value) if isinstance(value, str) else value
            for value in values
        ]
    return pa.array(values, _ARROW_TYPES[field.type])


def make_rows(columns, *values):
    """Build row dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_arrow_table(table, rows):
    """Build an Arrow table with the declared schema. Missing columns are null; dates and decimals may be strings."""
    return pa.table(
        {
            field.name: _to_arrow_array(field, [row.get(field.name) for row in rows])
            for field in table.fields
        }
    )


def make_df(spark, table, columns, *values):
    return spark.createDataFrame(make_arrow_table(table, make_rows(columns, *values)))


def append_parquet_file(data_dir, table, rows):
    """Write the rows to a new Parquet part file in the table's directory."""
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, rows_by_table):
    """Write every table as two Parquet files and return the data directory. Omitted tables are written empty."""
    for table in ALL_TABLES:
        rows = rows_by_table.get(table, [])
        append_parquet_file(data_dir, table, rows[: len(rows) // 2])
        append_parquet_file(data_dir, table, rows[len(rows) // 2 :])
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        for table in ALL_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            db.execute(
                f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return db.sql(sql).to_arrow_table()


def copy_with_replaced_table(data_dir, target_dir, table_name, replacement):
    """Mirror a data directory with symlinks, replacing one table with an Arrow table or the result of SQL over the original."""
    target_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        path = target_dir / f"{table.name}.parquet"
        if table.name == table_name:
            pq.write_table(
                (
                    run_sql(data_dir, replacement)
                    if isinstance(replacement, str)
                    else replacement
                ),
                path,
            )
        else:
            path.symlink_to(Path(data_dir) / path.name)
    return str(target_dir)


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_as_text(df, *columns):
    """Collect the given columns (all by default) as one space-separated string per row, preserving row order."""
    return [
        " ".join(map(str, row)) for row in df.select(*(columns or df.columns)).collect()
    ]


def _sorted_tuples(table):
    key_indices = [
        index for index, field in enumerate(table.schema) if field.type != pa.float64()
    ]
    return sorted(
        to_tuples(table),
        key=lambda row: [(row[index] is not None, row[index]) for index in key_indices],
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected, ordered=False):
    """Assert that two Arrow tables have the same columns, types and rows. Only doubles are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    to_rows = to_tuples if ordered else _sorted_tuples
    for actual_row, expected_row in zip(
        to_rows(actual), to_rows(expected), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df, job_name, data_dir):
    """Assert that a job's result matches its SQL definition, including row order if the SQL ends with ORDER BY."""
    ordered = SQL_DEFINITIONS[job_name].splitlines()[-1].startswith("ORDER BY")
    assert_same_rows(
        result_df.toArrow(), run_sql(data_dir, SQL_DEFINITIONS[job_name]), ordered
    )


@contextmanager
def fail_before_commit(table_name):
    """Make the job inside the block fail just before it commits the given table."""
    original_commit = VersionedTable.commit

    def commit_or_fail(table, version, **metadata):
        if table.path.endswith(table_name):
            raise InterruptedError
        original_commit(table, version, **metadata)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "commit", commit_or_fail)
        yield
