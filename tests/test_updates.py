"""Jobs that update stored tables: resulting table state and idempotency on rerun."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest

from sparehouse.operators import masters
from sparehouse.plans import routines, updates
from sparehouse.plans.catalog import JOBS
from sparehouse.schemas import (
    CUSTOMERS,
    LOCATIONS,
    ORDER_EVENTS,
    RETURN_REQUESTS,
    SALES,
    SKUS,
    WAREHOUSE_TABLES,
)
from sparehouse.sources.warehouse import Warehouse
from tests.support import (
    SQL_DEFINITIONS,
    append_parquet_file,
    collect_as_text,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_rows,
    run_sql,
    fail_before_commit,
    copy_with_replaced_table,
    write_tables,
)


def test_merging_overlapping_feed_batches_matches_full_upsert(
    spark, awkward_dir, output
):
    warehouse = Warehouse(spark, awkward_dir)
    for batch_filter in ("event_type = 'cancel' OR event_id > 150", "event_id < 160"):
        merged_df = updates.merge_order_events(
            warehouse.order_events.where(batch_filter),
            warehouse.sales,
            warehouse.skus,
            output,
        )
    assert_matches_sql(merged_df, "sales_feed_upsert", awkward_dir)

    version_before_rerun = output.stored(SALES.name).current()
    updates.sales_feed_upsert(spark, awkward_dir, output.path)
    assert output.stored(SALES.name).current() == version_before_rerun
    null_key_events = warehouse.order_events.where(
        "event_type <> 'cancel' AND concat(sku_id, customer_id, state_code) IS NULL"
    )
    quarantined_ids = collect_as_text(
        output.stored("order_feed_quarantine").read(), "event_id"
    )
    assert quarantined_ids and sorted(quarantined_ids) == sorted(
        set(collect_as_text(null_key_events, "event_id"))
    )


def test_warehouse_reads_reflect_in_place_feed_merge(spark, awkward_dir, output):
    warehouse = Warehouse(spark, awkward_dir)
    output.stored(SALES.name).overwrite(warehouse.sales)
    updates.merge_order_events(
        warehouse.order_events, output.sales, warehouse.skus, output
    )
    assert_same_rows(
        output.sales.toArrow(),
        run_sql(awkward_dir, SQL_DEFINITIONS["sales_feed_upsert"]).drop_columns(
            "outcome"
        ),
    )


def test_each_return_request_is_booked_once_or_stays_open(spark, awkward_dir, output):
    for _ in range(2):
        booked_df = updates.returns_booking(spark, awkward_dir, output.path)
    assert_matches_sql(booked_df, "returns_booking", awkward_dir)
    requested_ids = set(
        collect_as_text(Warehouse(spark, awkward_dir).return_requests, "return_id")
    )
    open_ids = collect_as_text(
        output.stored("open_return_requests").read(), "return_id"
    )
    assert open_ids and sorted(open_ids) == sorted(
        requested_ids - set(collect_as_text(booked_df, "return_id"))
    )


def test_return_request_with_amount_overflow_stays_open_with_reason(
    spark, tmp_path, output
):
    sales = make_rows(
        "transaction_id units_shipped unit_price", ("T1", 1000, 99_999_999)
    )
    requests = make_rows(
        "return_id transaction_id requested_units",
        ("R1", "T1", 1),
        ("R2", "T1", 1000),
        ("R3", "T9", 1),
    )
    data_dir = write_tables(
        tmp_path / "data", {SALES: sales, RETURN_REQUESTS: requests}
    )
    assert collect_as_text(
        updates.returns_booking(spark, data_dir, output.path), "return_id"
    ) == ["R1"]
    open_requests = output.stored("open_return_requests").read()
    assert sorted(collect_as_text(open_requests, "return_id", "reason")) == [
        "R2 return_value: type",
        "R3 no shipped line",
    ]


def test_restatement_reflects_feeds_and_reloads_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    def make_sale(*line):
        return make_rows("transaction_id order_date sku_id revenue", line)

    def append_event_and_restate(event_id, units):
        event = {
            "event_id": event_id,
            "event_time": datetime(2026, 6, event_id, tzinfo=UTC),
            "event_type": "add",
        }
        columns = "transaction_id order_date sku_id customer_id state_code units_shipped discount_pct"
        (line,) = make_rows(
            columns, (f"N{event_id}", "2026-05-20", "K1", "C1", "TX", units, 0)
        )
        append_parquet_file(warehouse_dir, ORDER_EVENTS, [event | line])
        summary = updates.monthly_revenue_restatement(
            spark, warehouse_dir, warehouse_dir
        ).orderBy("month_start")
        return collect_as_text(summary, "revenue_before", "revenue_after")

    sales = make_sale("T1", "2026-01-05", "K1", 1) + make_sale(
        "T2", "2026-05-05", "K1", 10
    )
    warehouse_dir = write_tables(
        tmp_path, {SALES: sales, SKUS: make_rows("sku_id list_price", ("K1", 100))}
    )
    revenue_table = Warehouse(spark, warehouse_dir).stored("monthly_revenue")
    assert append_event_and_restate(1, units=1) == ["1.00 1.00", "10.00 110.00"]
    first_version = revenue_table.current()
    assert (
        append_event_and_restate(1, units=1) == ["1.00 1.00", "10.00 110.00"]
        and revenue_table.current() == first_version
    )

    append_parquet_file(warehouse_dir, SALES, make_sale("T3", "2026-03-05", "K1", 5))
    updates.sales_feed_upsert(spark, warehouse_dir, warehouse_dir)
    assert append_event_and_restate(2, units=2) == [
        "1.00 1.00",
        "5.00 5.00",
        "110.00 310.00",
    ]
    assert [
        name[-10:]
        for name in revenue_table.current().folders
        if name in first_version.folders
    ] == ["2026-01-01"]


def test_sales_mart_rebuilds_only_selected_months(spark, tmp_path, output):
    def write_sales(folder, revenue):
        lines = [
            ("T1", "2026-01-31", revenue),
            ("T2", "2026-02-01", revenue),
            ("T3", None, revenue),
        ]
        return write_tables(
            tmp_path / folder,
            {SALES: make_rows("transaction_id order_date revenue", *lines)},
        )

    updates.sales_mart_build(spark, write_sales("old", 1), output.path)
    mart = updates.sales_mart_build(
        spark, write_sales("new", 2), output.path, months=[date(2026, 2, 1), None]
    )
    assert collect_as_text(
        mart.orderBy("transaction_id"), "order_month", "revenue"
    ) == [*("2026-01-01 1.00", "2026-02-01 2.00", "None 2.00")]


def test_sku_upsert_preserves_abc_classes_and_is_idempotent(spark, awkward_dir, output):
    updates.sku_master_upsert(spark, awkward_dir, output.path)
    classified_dfs = [
        df.where("abc_class IS NOT NULL")
        for df in (output.skus, Warehouse(spark, awkward_dir).skus)
    ]
    assert_same_rows(
        *(df.select("sku_id", "abc_class").toArrow() for df in classified_dfs)
    )
    assert not output.stored("sku_master_quarantine").read().isEmpty()

    version_before_rerun = output.stored(SKUS.name).current()
    outcomes = collect_as_text(
        updates.sku_master_upsert(spark, awkward_dir, output.path), "outcome"
    )
    assert set(outcomes) <= {"unchanged", "absent"}
    assert output.stored(SKUS.name).current() == version_before_rerun


def test_customer_history_adds_one_version_per_change(spark):
    def make_customer(state):
        return make_df(spark, CUSTOMERS, "customer_id primary_state", ("C1", state))

    history = masters.init_customer_history(make_customer("TX"))
    for month, state in enumerate([None, None, "TX"], start=1):
        history = masters.merge_customer_history(
            history, make_customer(state), date(2026, month, 1)
        )
    assert collect_as_text(
        history.orderBy("version"),
        "version",
        "primary_state",
        "valid_from",
        "valid_to",
        "is_current",
    ) == [
        "1 TX None 2026-01-01 False",
        "2 None 2026-01-01 2026-03-01 False",
        "3 TX 2026-03-01 None True",
    ]


def test_region_repair_is_idempotent(spark, small_dir, output):
    assert "True" in collect_as_text(
        updates.region_repair(spark, small_dir, output.path), "changed"
    )
    repaired = output.locations.toArrow()
    assert "True" not in collect_as_text(
        updates.region_repair(spark, small_dir, output.path), "changed"
    )
    assert_same_rows(output.locations.toArrow(), repaired)
    counts = output.stored("region_state_counts").read().collect()
    assert dict(counts) == Counter(repaired["region"].to_pylist())


@pytest.mark.parametrize(
    ("job", "table", "filled"),
    [
        ("abc_xyz_matrix", SKUS, ["abc_class", "xyz_class"]),
        ("sku_composite_tier", SKUS, ["composite_score", "tier_recommendation"]),
        ("rfm_segments", CUSTOMERS, ["rfm_segment"]),
        (
            "state_penetration_index",
            LOCATIONS,
            ["actual_revenue_ly", "expected_revenue", "penetration_pct"],
        ),
    ],
)
def test_analysis_updates_only_its_own_columns_in_existing_and_new_rows(
    spark, small_dir, tmp_path, output, job, table, filled
):
    JOBS[job](
        spark,
        copy_with_replaced_table(
            small_dir, tmp_path / "half", table.name, f"FROM {table.name} LIMIT 50%"
        ),
        output.path,
    )
    fresh_output = Warehouse(spark, str(tmp_path / "fresh"))
    assert_same_rows(
        *(
            JOBS[job](spark, small_dir, warehouse.path).toArrow()
            for warehouse in (output, fresh_output)
        )
    )
    assert_same_rows(output.read(table).toArrow(), fresh_output.read(table).toArrow())

    stored_df = output.read(table)
    source_df = Warehouse(spark, small_dir).read(table)
    assert (
        stored_df.dtypes == source_df.dtypes
        and stored_df.dropna(subset=filled).count() > source_df.count() / 3
    )
    assert_same_rows(
        stored_df.drop(*filled).toArrow(), source_df.drop(*filled).toArrow()
    )


def test_value_overflowing_master_column_is_returned_and_reported_but_not_stored(
    spark, tmp_path, output
):
    states = make_rows(
        "state_code registered_vehicles penetration_pct", ("TX", 1, 5), ("CA", 99, 5)
    )
    sales = make_rows("state_code order_date revenue", ("TX", "2026-01-05", 100))
    data_dir = write_tables(tmp_path / "data", {LOCATIONS: states, SALES: sales})
    assert "TX 100.00 1.00 10000.0000" in collect_as_text(
        JOBS["state_penetration_index"](spark, data_dir, output.path)
    )
    assert sorted(
        collect_as_text(output.locations, "expected_revenue", "penetration_pct")
    ) == ["1.00 None", "99.00 0.0000"]
    assert collect_as_text(output.stored("location_master_misfits").read()) == [
        "TX penetration_pct 10000.0000"
    ]


def test_database_reflects_each_update_and_restart_creates_no_duplicates(
    spark, awkward_dir, tmp_path, output
):
    with fail_before_commit("open_return_requests"):
        routines.live_database_update(spark, awkward_dir, output.path, database="live")
    audit = routines.live_database_update(
        spark, awkward_dir, output.path, database="live"
    ).toPandas()
    audit_by_stage = audit.set_index(["stage", "table_name"]).sort_index()
    changed_tables = [
        list(audit_by_stage.loc[stage].compare(audit_by_stage.loc[stage - 1]).index)
        for stage in (3, 4, 5)
    ]
    assert len(audit_by_stage) == 35 and changed_tables == [
        ["sku_master"],
        ["sales_history"],
        ["return_history"],
    ]

    repriced_dir = copy_with_replaced_table(
        awkward_dir,
        tmp_path / "repriced",
        SKUS.name,
        SQL_DEFINITIONS["sku_master_upsert"],
    )
    merged_dir = copy_with_replaced_table(
        repriced_dir,
        tmp_path / "merged",
        SALES.name,
        SQL_DEFINITIONS["sales_feed_upsert"],
    )
    output.register("live")
    expected_sales = run_sql(merged_dir, "SELECT * EXCLUDE outcome FROM sales_history")
    assert_same_rows(spark.table("live.sales_history").toArrow(), expected_sales)
    assert_matches_sql(
        spark.table("live.return_history"), "returns_booking", merged_dir
    )
    for table in WAREHOUSE_TABLES:
        assert spark.table(f"live.{table.name}").dtypes == [
            (field.name, field.type) for field in table.fields
        ]
