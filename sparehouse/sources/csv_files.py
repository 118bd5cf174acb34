"""Line-by-line ingestion of CSV deliveries, and CSV export of tables."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from sparehouse.functions.columns import parse_boolean, has_line_break
from sparehouse.operators.ranking import add_running_totals
from sparehouse.operators.records import get_invalid_records, get_valid_records
from sparehouse.operators.rows import union_all
from sparehouse.schemas import RETURNS, WAREHOUSE_TABLES, Table
from sparehouse.sources.files import Folder, escape_glob
from sparehouse.sources.scratch import stage_to_parquet

# File or folder name prefixes for each table. Returns also arrive under their short name.
FILE_PREFIXES = {table: (table.name,) for table in WAREHOUSE_TABLES} | {
    RETURNS: (RETURNS.name, "returns")
}

# RFC 4180 quoting. Whitespace is preserved, and nulls and empty strings are written as empty fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so limit the size of exported files.
_RECORDS_PER_FILE = 2_000_000


def find_delivery_files(spark: SparkSession, folder: str) -> dict[Table, list[str]]:
    """Return each table's file and folder paths in ``folder``, such as ``sales_history_0003.csv``."""
    if not (delivery := Folder(spark, folder)).exists():
        raise FileNotFoundError(f"There is no delivery at {folder}")
    names = delivery.names()
    return {
        table: [
            escape_glob(f"{folder}/{name}")
            for name in names
            if name.startswith(prefixes)
        ]
        for table, prefixes in FILE_PREFIXES.items()
    }


def read_text_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def read_lines(
    spark: SparkSession, paths: Mapping[Table, str | list[str]]
) -> DataFrame:
    """Read each table's files as ``schemas.CSV_LINES`` rows, with record IDs in file name order.

    Large files are read in parallel blocks. Each task numbers its own lines, and offsets derived from
    the per-block line counts convert those numbers to file positions, which avoids sorting the lines.
    """
    lines_df = stage_to_parquet(
        union_all(
            read_text_files(spark, path).select(
                F.lit(table.name).alias("table_name"),
                F.url_decode(
                    F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
                ).alias("file_name"),
                F.col("_metadata.file_block_start").alias("block_start"),
                F.monotonically_increasing_id().alias("number"),
                F.col("value").alias("line_text"),
            )
            for table, path in paths.items()
        )
    )
    block_keys = ["table_name", "file_name", "block_start"]
    blocks_df = lines_df.groupBy(*block_keys).agg(
        F.count("*").alias("size"), F.max("number").alias("last")
    )
    running_line_count = F.sum("size").over(
        Window.partitionBy("table_name", "file_name").orderBy("block_start")
    )
    offsets_df = add_running_totals(blocks_df, block_keys, {"size": "size"}).select(
        *block_keys,
        (F.col("running_size") - F.col("last")).alias("to_record_id"),
        (running_line_count - F.col("last")).alias("to_line_no"),
    )
    return lines_df.join(stage_to_parquet(offsets_df), block_keys).select(
        (F.col("number") + F.col("to_record_id")).alias("record_id"),
        "table_name",
        "file_name",
        (F.col("number") + F.col("to_line_no")).cast("int").alias("line_no"),
        "line_text",
    )


def csv_load(
    spark: SparkSession, path: str | list[str], table: Table
) -> tuple[DataFrame, DataFrame]:
    """Load a warehouse table's CSV files. Return typed valid rows, and invalid records with file, line and reason."""
    lines_df = read_lines(spark, {table: path})
    return get_valid_records(lines_df, table), get_invalid_records(lines_df, [table])


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files, each with a header, to a folder that does not exist yet."""
    df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE).csv(path, **_CSV_OPTIONS)


class CsvExport:
    """A folder of CSV files that exposes only the latest completed export to downstream tools.

    Each export is staged in the sibling ``_exports`` folder and then swapped with the previous one. Like old
    versions of a ``VersionedTable``, the previous export is kept until a retention job removes it.
    """

    _LAYOUT = "_layout.json"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the export with a DataFrame of strings. Fails if the folder is non-empty and is not an export."""
        if self._folder.names() and not self._folder.has(self._LAYOUT):
            raise FileExistsError(f"{self.path} holds other files than an export")
        parent, _, name = self._folder.uri().rpartition("/")
        staging, backup = (
            Folder(self.spark, f"{parent}/_exports/{name}-{uuid4().hex}")
            for _ in range(2)
        )
        metrics = Observation()
        write_csv(
            df.observe(metrics, F.count_if(has_line_break(df.columns)).alias("broken")),
            staging.path,
        )
        staging.create_text(
            self._LAYOUT,
            json.dumps({"columns": df.columns, "multiline": metrics.get["broken"] > 0}),
        )

        if self._folder.exists():
            self._folder.rename(backup.path)
        try:
            staging.rename(self.path)
        except BaseException:
            if backup.exists():
                backup.rename(self.path)
            raise

    def read(self) -> DataFrame:
        """Read all columns as raw strings. Files can be split across tasks unless multiline parsing is needed."""
        return self._fields(self._layout()["columns"])

    def load(self, table: Table) -> DataFrame:
        """Read the export with the table's declared schema. A mismatched header or invalid value raises an error."""
        return self._fields(table.columns).select(
            *(F.col(field.name).cast(field.type) for field in table.fields)
        )

    def _layout(self) -> dict:
        return json.loads(self._folder.read_text(self._LAYOUT))

    def _fields(self, columns: list[str]) -> DataFrame:
        multiline = (
            not self._folder.has(self._LAYOUT)
            or self._layout()["multiline"]
            or len(columns) == 1
        )
        reader = self.spark.read.schema(
            ", ".join(f"`{name}` string" for name in columns)
        )
        options = {
            "multiLine": multiline,
            "mode": "FAILFAST",
            "enforceSchema": False,
            **_CSV_OPTIONS,
        }
        return reader.csv(escape_glob(self.path), **options)


def format_for_export(df: DataFrame, flags: Collection[str] = ()) -> DataFrame:
    """Cast all columns to strings for export. Booleans and the string columns in ``flags`` become 1 or 0.

    Dates are written as yyyy-MM-dd and decimals with their full scale.
    """

    def format_column(name: str, sql_type: str) -> Column:
        value = parse_boolean(df[name]) if name in flags else df[name]
        if name in flags or sql_type == "boolean":
            value = value.cast("int")
        return value.cast("string").alias(name)

    return df.select(*(format_column(name, sql_type) for name, sql_type in df.dtypes))


def csv_export(df: DataFrame, path: str, flags: Collection[str] = ()) -> CsvExport:
    """Format ``df`` with ``format_for_export`` and write it to ``path``, replacing any previous export."""
    export = CsvExport(df.sparkSession, path)
    export.overwrite(format_for_export(df, flags))
    return export
