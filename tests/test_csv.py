"""Tests for CSV reading and writing. All names and malformed lines are synthetic test data."""

import csv
import random
import re
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sparehouse.functions.csv_fields import (
    field_text,
    passes_fast_validation,
    split_fields,
    try_cast_text,
)
from sparehouse.operators.records import validate_records
from sparehouse.schemas import CSV_LINES, SKUS, SUPPLIERS, Field, Table
from sparehouse.session import override_settings
from sparehouse.sources.csv_files import csv_export, csv_load, read_lines
from tests.support import collect_as_text, make_df


def parse_csv_line(line):
    """Parse a delivery CSV line with a reference state machine. Return None if the quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted":
            fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += char if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else [field or None for field in fields]


def is_iso_date(text):
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def read_exported_records(export):
    files = []
    for path in Path(export.path).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            files.append(list(csv.reader(csv_file, strict=True)))
    return {tuple(records[0]) for records in files}, sorted(
        record for records in files for record in records[1:]
    )


def test_split_fields_matches_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a,"\\', repeat=length)
    ]
    fields = F.transform(split_fields(F.col("line")), field_text)
    parsed_df = spark.createDataFrame(
        [(line,) for line in lines], "line string"
    ).select("line", fields)
    assert dict(parsed_df.collect()) == {line: parse_csv_line(line) for line in lines}


def test_try_cast_text_enforces_format_and_range(spark):
    cases = {
        "int": {
            "-007": "-7",
            "2147483647": "2147483647",
            "2147483648": None,
            "+1": None,
            " 1": None,
            "1.0": None,
        },
        "decimal(4,2)": {
            "-1.005": "-1.01",
            "99.994": "99.99",
            "99.995": None,
            "1.": None,
            ".5": None,
            "1e1": None,
        },
        "decimal(10,2)": {
            "0." + "4" * 3000: "0.44",
            "0" * 3000 + "1": "1.00",
            "9" * 3000: None,
        },
        "date": {
            "2024-02-29": "2024-02-29",
            "2023-02-29": None,
            "0000-01-01": None,
            "2024-1-5": None,
        },
    }
    for sql_type, expected in cases.items():
        cast_df = spark.range(1).select(
            *(try_cast_text(F.lit(text), sql_type).cast("string") for text in expected)
        )
        assert list(cast_df.first()) == list(expected.values())


NUMBER_STRINGS = [
    sign + digit * digits + fraction
    for sign, digit, digits, fraction in product(
        ["", "-", "+"], "129", range(21), ["", ".", ".99", ".994", ".995"]
    )
]
DATE_STRINGS = [
    f"{year:04d}-{month:02d}-{day:02d}"
    for year, month, day in product([0, 4, 1900, 2024], range(14), range(33))
]
CSV_STRINGS = [
    "".join(chars)
    for length in range(5)
    for chars in product('a,"\U0001f527', repeat=length)
]


@pytest.mark.parametrize(
    ("field", "texts", "is_allowed"),
    [
        (
            Field("value", "int"),
            NUMBER_STRINGS,
            lambda text: re.fullmatch(r"-?\d+", text) and abs(int(text)) < 2**31,
        ),
        (
            Field("value", "bigint"),
            NUMBER_STRINGS,
            lambda text: re.fullmatch(r"-?\d+", text) and abs(int(text)) < 2**63,
        ),
        (
            Field("value", "decimal(5,2)"),
            NUMBER_STRINGS,
            lambda text: re.fullmatch(r"-?\d+(\.\d+)?", text)
            and abs(Decimal(text)) < Decimal("999.995"),
        ),
        (Field("value", "date"), DATE_STRINGS, is_iso_date),
        (
            Field("value", "string", 3, required=True),
            CSV_STRINGS,
            lambda text: len(text) <= 3,
        ),
    ],
    ids=["int", "bigint", "decimal", "date", "text"],
)
def test_fast_path_does_not_change_validation_results(spark, field, texts, is_allowed):
    table = Table("sample", (Field("key", "string", 1), field))
    validity = {
        text: bool(is_allowed(text) if text else not field.required) for text in texts
    }
    expected = {
        'k,"' + text.replace('"', '""') + '"': is_valid
        for text, is_valid in validity.items()
    }
    expected |= {
        f"k,{text}": is_valid
        for text, is_valid in validity.items()
        if not set(text) & set(',"')
    }
    lines = make_df(
        spark,
        CSV_LINES,
        "table_name line_no line_text",
        *((table.name, 2, line) for line in expected),
    )
    fast_path = passes_fast_validation(F.col("record"), table)
    results = (
        validate_records(lines, [table])
        .select("record", F.size("faults") == 0, fast_path)
        .collect()
    )
    assert {record: is_valid for record, is_valid, _ in results} == expected
    assert any(used_fast_path for _, _, used_fast_path in results)


def test_csv_load_rejects_invalid_lines_with_reasons(spark, tmp_path):
    lines = [
        "the header is skipped, whatever it says",
        'S1,"Nuts, ""Bolts"" \\",NULL,3,9.00005,,,\r',
        "",
        'S2,5" pipe,,,,,,',
        "S3,too,few",
        ",nameless,,,,,,",
        "S4,,,soon,,,,",
        f"S5,{'x' * 121},,,,,,",
    ]
    (tmp_path / "suppliers.csv").write_bytes("\n".join(lines).encode())
    loaded, rejected = csv_load(spark, str(tmp_path), SUPPLIERS)
    assert collect_as_text(loaded) == [
        '2 S1 Nuts, "Bolts" \\ NULL 3 9.0001 None None None'
    ]
    assert collect_as_text(rejected.orderBy("line_no"), "line_no", "reason") == [
        *("4 malformed", "5 malformed", "6 supplier_id: not_null"),
        *("7 lead_time_days: type", "8 supplier_name: max_length"),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, 1001))
        )
    with override_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = read_lines(spark, {SKUS: str(tmp_path)}).orderBy("record_id").collect()
    assert [line.record_id for line in lines] == list(range(1, 2001))
    assert [(line.line_no, line.line_text) for line in lines] == [
        (line_no, f"{name} {line_no}") for name in "ab" for line_no in range(1, 1001)
    ]


@pytest.mark.parametrize("line_breaks", ["\n\r", ""])
def test_export_round_trips_arbitrary_text(spark, tmp_path, line_breaks):
    rng = random.Random(5)
    alphabet = [
        '"',
        ",",
        "\\",
        *line_breaks,
        " ",
        "\t",
        "#",
        "a",
        "'",
        "é",
        "\U0001f527",
        "\ufeff",
        "\u2028",
        "\0",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(1, 6))) for _ in range(6000)]
    pairs = sorted(
        [first, second] for first, second in zip(texts[::2], texts[1::2], strict=True)
    )
    export = csv_export(
        spark.createDataFrame(pairs, "a string, b string"), str(tmp_path)
    )
    assert read_exported_records(export) == ({("a", "b")}, pairs)
    assert sorted(map(list, export.read().collect())) == pairs


def test_export_overwrites_previous_export_and_writes_flags_as_digits(spark, tmp_path):
    columns = "sku_id category gross_margin_pct is_private_label"
    skus = make_df(
        spark, SKUS, columns, ("K1", "", 0, "TRUE"), ("K2", None, "1.5", "maybe")
    ).select(*columns.split())
    csv_export(spark.range(5), str(tmp_path))
    export = csv_export(
        skus.selectExpr("*", "sku_id = 'K2' AS second"),
        str(tmp_path),
        flags=["is_private_label"],
    )
    assert read_exported_records(export)[1] == [
        ["K1", "", "0.0000", "1", "0"],
        ["K2", "", "1.5000", "", "1"],
    ]


def test_readers_see_only_last_successful_export(spark, tmp_path):
    export_dir = str(tmp_path / "suppliers")
    for supplier_id in ("S1", "S2"):
        csv_export(
            suppliers := make_df(spark, SUPPLIERS, "supplier_id", (supplier_id,)),
            export_dir,
        )
    with pytest.raises(SparkRuntimeException):
        failing_df = spark.range(1).selectExpr(
            "string(raise_error('stop')) AS supplier_id"
        )
        csv_export(
            suppliers.unionByName(failing_df, allowMissingColumns=True), export_dir
        )
    assert collect_as_text(spark.read.csv(export_dir, header=True), "supplier_id") == [
        "S2"
    ]
    assert collect_as_text(
        csv_load(spark, export_dir, SUPPLIERS)[0], "supplier_id"
    ) == ["S2"]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        csv_export(spark.range(1), str(tmp_path))
