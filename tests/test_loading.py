"""End-to-end tests for refresh, publish and report jobs, including interruptions and reruns."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sparehouse.operators.quality import (
    compare_copy,
    find_mismatched_rows,
    stored_column_check,
)
from sparehouse.plans import loading, suite
from sparehouse.plans.catalog import JOBS
from sparehouse.schemas import CUSTOMERS, LOAD_TIERS, LOCATIONS, SALES, WAREHOUSE_TABLES
from sparehouse.sources.csv_files import CsvExport
from sparehouse.sources.warehouse import Warehouse
from tests.support import (
    SQL_DEFINITIONS,
    collect_as_text,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_rows,
    run_sql,
    fail_before_commit,
    to_tuples,
    write_tables,
)

# A synthetic delivery with one valid record per table.
DELIVERY_FILES = {
    "location_master.csv": "TX,Texas,West,,1000,2000,,,,",
    "supplier_master.csv": "S1,,,,,,,",
    "customer_master.csv": "C1,,,TX,,,,,,,",
    "sku_master.csv": "K1,Brakes,4,10,,,,1,,,,",
    "sales_history_0.csv": "T1,2026-01-05,2026-01-06,K1,C1,TX,2,2,10,0,20,Web",
    "returns [final].csv": "R1,T1,K1,C1,2026-01-20,1,Overstock,10,1,2",
    "inventory_snapshot.csv": "N1,2026-01-03,K1,5,0,2,4,9.5,20,0",
}


def write_delivery(delivery_dir, files):
    delivery_dir.mkdir()
    for name, records in files.items():
        (delivery_dir / name).write_text(f"header\n{records}\n")
    return str(delivery_dir)


def test_csv_refresh_overwrites_tables_unless_strict_validation_fails(
    spark, tmp_path, output
):
    valid_dir = write_delivery(tmp_path / "clean", DELIVERY_FILES)
    assert (
        collect_as_text(
            loading.csv_folder_refresh(spark, valid_dir, output.path, strict=True),
            "rows_loaded",
        )
        == ["1"] * 7
    )
    assert collect_as_text(JOBS["regional_penetration"](spark, output.path)) == [
        "Southwest 20.00 1000 2000 100.0000 20.00 1"
    ]

    sales = "T1,,,K9,C1,TX,,,,,,\nT1,,,K1,C1,TX,,,,,,\nT2,never,,K1,C1,TX,,,,,,\nT2,,,K1,C1,TX,,,,,7,"
    invalid_dir = write_delivery(
        tmp_path / "faulty", DELIVERY_FILES | {"sales_history_0.csv": sales}
    )
    with pytest.raises(loading.DeliveryRejected, match="4 records"):
        loading.csv_folder_refresh(spark, invalid_dir, output.path, strict=True)
    assert collect_as_text(output.sales, "transaction_id", "revenue") == ["T1 20.00"]
    assert collect_as_text(
        output.stored("quarantine").read().orderBy("record_id"),
        "table_name",
        "line_no",
        "reason",
    ) == [
        "return_history 2 orphaned: fk_returns_txn",
        "sales_history 2 orphaned: fk_sales_sku",
        "sales_history 3 repeated key",
        "sales_history 4 order_date: type",
    ]

    loading.csv_folder_refresh(spark, invalid_dir, output.path, database="refreshed")
    output.create_views()
    for view in ("sales_history", "refreshed.sales_history"):
        assert collect_as_text(
            spark.sql(f"SELECT transaction_id, revenue FROM {view}")
        ) == ["T2 7.00"]
    assert output.returns.isEmpty()


def test_missing_table_raises_in_strict_mode_and_loads_empty_otherwise(
    spark, tmp_path, output
):
    partial_dir = write_delivery(
        tmp_path / "partial",
        {name: text for name, text in DELIVERY_FILES.items() if "sku" not in name},
    )
    with pytest.raises(FileNotFoundError, match="sku_master"):
        loading.csv_folder_refresh(spark, partial_dir, output.path, strict=True)
    audit = loading.csv_folder_refresh(spark, partial_dir, output.path).filter(
        "table_name RLIKE 'location|sales|sku'"
    )
    assert sorted(collect_as_text(audit)) == [
        "location_master 1 1 0 0 0 1 51 2000.00",
        "sales_history 1 1 0 0 1 0 750000 0.00",
        "sku_master 0 0 0 0 0 0 500 0.00",
    ]


def test_restore_from_export_is_lossless_and_overwrites_existing_warehouse(
    spark, small_dir, tmp_path, output
):
    # The names are synthetic test data.
    names = ["two\nlines", ' "quoted", \\ \r', "NULL", "x" * 200, None]
    accounts = [(f"C{i}", name, "-0.5") for i, name in enumerate(names)]
    customers = make_rows("customer_id customer_name credit_limit", *accounts)
    data_dir = write_tables(tmp_path / "data", {CUSTOMERS: customers})
    for source in (small_dir, data_dir):
        loading.warehouse_restore_from_export(spark, source, output.path)
        assert output.stored("restore_differences").read().isEmpty()
    assert_same_rows(
        output.customers.toArrow(), Warehouse(spark, data_dir).customers.toArrow()
    )
    assert output.sales.isEmpty()


def test_sales_round_trip_through_csv(spark, awkward_dir):
    sql = """
        SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS intact,
            0::BIGINT AS missing, 0::BIGINT AS unexpected
        FROM sales_history GROUP BY ALL"""
    assert_same_rows(
        loading.csv_reload_check(spark, awkward_dir).toArrow(),
        run_sql(awkward_dir, sql),
    )


def test_reload_check_counts_quarantined_rows_as_missing(spark, tmp_path, output):
    channels = ['"Web", mostly', "two\nlines", "x" * 31]
    lines = [
        (f"T{i}", "2026-01-05", "K1", "C1", "TX", channel)
        for i, channel in enumerate(channels)
    ]
    sales = make_rows(
        "transaction_id order_date sku_id customer_id state_code order_channel", *lines
    )
    result = loading.csv_reload_check(
        spark, write_tables(tmp_path / "data", {SALES: sales}), output.path
    )
    assert collect_as_text(result) == ["2026-01-01 1 2 0"]
    reasons = collect_as_text(
        output.stored("sales_history_quarantine").read(), "reason"
    )
    assert sorted(reasons) == ["malformed", "malformed", "order_channel: max_length"]


def test_copy_comparison_detects_changed_and_duplicate_rows(spark):
    original = make_df(
        spark,
        SALES,
        "transaction_id sku_id customer_id",
        ("T1", "K1", None),
        ("T2", "", "C1"),
    )
    copy = make_df(
        spark,
        SALES,
        "transaction_id sku_id customer_id",
        ("T1", None, "K1"),
        *[("T2", None, "C1")] * 2,
    )
    comparison = compare_copy(original, copy, by=F.col("transaction_id")).orderBy(
        "transaction_id"
    )
    assert collect_as_text(comparison) == ["T1 0 1 1", "T2 1 0 1"]
    assert sorted(
        collect_as_text(find_mismatched_rows(original, copy, "transaction_id"))
    ) == ["T1 0 1", "T1 1 0", "T2 1 2"]


def test_max_length_check_counts_code_points(spark):
    states = make_df(
        spark,
        LOCATIONS,
        "state_code",
        ("TX",),
        ("\U0001f527" * 2,),
        ("TX ",),
        ("Texas",),
        (None,),
    )
    violations = (
        stored_column_check(states, LOCATIONS)
        .filter("violations > 0")
        .drop("table_name")
    )
    assert collect_as_text(violations) == [
        "state_code not_null 1",
        "state_code max_length 2",
    ]


def test_publish_resumes_without_rewriting_committed_tables(spark, awkward_dir, output):
    source = Warehouse(spark, awkward_dir)
    tables = source.read_all()
    failing_df = tables[SALES].filter("assert_true(transaction_id <> 'T0700') IS NULL")
    with pytest.raises(SparkRuntimeException):
        loading.publish(tables | {SALES: failing_df}, output, source.fingerprint())
    committed_versions = {
        table: output.stored(table.name).current() for table in LOAD_TIERS[0]
    }
    assert not output.stored(SALES.name).exists()

    audit = loading.warehouse_publish(spark, awkward_dir, output.path)
    assert collect_as_text(audit, "attempt") == list("1111222")
    assert committed_versions == {
        table: output.stored(table.name).current() for table in committed_versions
    }
    for table in WAREHOUSE_TABLES:
        assert_same_rows(output.read(table).toArrow(), tables[table].toArrow())


@pytest.mark.parametrize("release", ["next", None])
def test_new_release_overwrites_published_release(
    spark, small_dir, empty_dir, output, release
):
    loading.warehouse_publish(spark, small_dir, output.path)
    audit = loading.warehouse_publish(spark, empty_dir, output.path, release=release)
    assert (
        collect_as_text(audit, "attempt", "row_count", "distinct_keys", "control_total")
        == ["1 0 0 0.00"] * 7
    )


def test_interrupted_report_run_resumes_and_writes_manifest_last(
    spark, awkward_dir, output
):
    with fail_before_commit("inventory_turns"):
        suite.report_suite_run(spark, awkward_dir, output.path)
    assert not output.stored("manifest").exists()
    committed_version = output.stored("sku_pareto").current()

    manifest_df = suite.report_suite_run(spark, awkward_dir, output.path)
    manifest = {report: tuple(rest) for report, *rest in manifest_df.collect()}
    assert output.stored("sku_pareto").current() == committed_version
    assert len(manifest) == 11
    for report, column in suite.CONTROL_COLUMNS.items():
        assert_same_rows(
            output.stored(report).read().toArrow(),
            run_sql(awkward_dir, SQL_DEFINITIONS[report]),
        )
        totals = run_sql(
            awkward_dir,
            f"SELECT count(*), sum({column}) FROM ({SQL_DEFINITIONS[report]})",
        )
        assert [manifest[report]] == to_tuples(totals)


def test_manifest_includes_empty_reports(spark, empty_dir):
    assert (
        collect_as_text(
            suite.report_suite_run(spark, empty_dir), "row_count", "control_total"
        )
        == ["0 0.00"] * 11
    )


def test_abc_classification_rerun_overwrites_table(
    spark, small_dir, awkward_dir, output
):
    JOBS["abc_classification"](spark, small_dir, output.path)
    assert_matches_sql(
        JOBS["abc_classification"](spark, awkward_dir, output.path),
        "abc_classification",
        awkward_dir,
    )


def test_snapshot_export_is_idempotent_and_writes_flags_as_digits(
    spark, awkward_dir, output
):
    for _ in range(2):
        JOBS["weekly_snapshot_build"](spark, awkward_dir, output.path)
    exported_df = CsvExport(spark, f"{output.path}/weekly_snapshot").read()
    sql = f"SELECT * REPLACE (stockout_flag::INTEGER AS stockout_flag) FROM ({SQL_DEFINITIONS['weekly_snapshot_build']})"
    assert_same_rows(
        exported_df.toArrow(),
        run_sql(awkward_dir, f"SELECT COLUMNS(*)::VARCHAR FROM ({sql})"),
    )
