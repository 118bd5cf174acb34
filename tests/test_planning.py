"""Tests for demand, reorder policy, pricing and region rules against hand-calculated results."""

from datetime import date

import pytest

from sparehouse.defaults import AS_OF
from sparehouse.operators import (
    classification,
    demand,
    pricing,
    regions,
    replenishment,
    returns,
)
from sparehouse.operators.rows import create_lookup_df
from sparehouse.schemas import (
    LOCATIONS,
    RETURN_REQUESTS,
    SALES,
    SKUS,
    SNAPSHOTS,
    STOCK_COUNTS,
)
from tests.support import collect_as_text, make_df


def make_weekly_sales(spark, start_date, units_by_week, step_days=7):
    start = date.fromisoformat(start_date).toordinal()
    lines = [
        ("K1", date.fromordinal(start + step_days * week), units)
        for week, units in enumerate(units_by_week)
    ]
    return make_df(spark, SALES, "sku_id order_date units_ordered", *lines)


@pytest.fixture(scope="module")
def skus(spark):
    return make_df(spark, SKUS, "sku_id unit_cost list_price", ("K1", "2.50", "19.99"))


def test_trailing_demand_window_bounds_are_inclusive(spark, skus):
    lines = [
        ("K1", "2025-05-30", 1),
        ("K1", "2025-05-31", 2),
        ("K1", "2026-05-30", 4),
        ("K1", "2026-05-31", 8),
    ]
    sales = make_df(spark, SALES, "sku_id order_date units_shipped", *lines)
    assert demand.trailing_demand(sales, skus, AS_OF).first() == ("K1", 6, 6 / 364)
    assert demand.trailing_demand(sales, skus, date(2020, 1, 1)).first() == (
        "K1",
        0,
        0.05,
    )


def test_reorder_policy_uses_double_arithmetic(spark):
    demand_rates = create_lookup_df(
        spark,
        ["sku_id", "avg_daily_demand"],
        [("A", 1.0), ("B", 0.05), ("C", 377 / 364)],
    )
    lead_times = create_lookup_df(
        spark, ["sku_id", "lead_time_days"], [("A", 16), ("B", 9)]
    )
    policy = replenishment.reorder_policy(demand_rates, lead_times).orderBy("sku_id")
    assert collect_as_text(policy, "reorder_point", "reorder_qty") == [
        "21 28",
        "1 2",
        "None 30",
    ]


def test_stock_exactly_at_the_reorder_point_triggers_an_order(spark, skus):
    counts = make_df(
        spark, STOCK_COUNTS, "sku_id units_on_hand", ("K1", 0), ("K1", 5), ("K1", 6)
    )
    policy = create_lookup_df(
        spark,
        ["sku_id", "avg_daily_demand", "reorder_point", "reorder_qty"],
        [("K1", 4.0, 5, 9)],
    )
    position = replenishment.inventory_position(counts, policy, skus).orderBy(
        "units_on_hand"
    )
    assert collect_as_text(
        position, "units_on_order", "days_on_hand", "inventory_value", "stockout_flag"
    ) == [
        "9 0.0 0.00 True",
        "9 1.3 12.50 False",
        "0 1.5 15.00 False",
    ]


def test_backtest_counts_lost_sales_during_lead_time(spark):
    # Opening stock is 5. Week 1 sells 4 and orders 3. Week 2 sells the last unit. Week 3 receives
    # 3, sells 2 and orders 3 more, which are still on order in week 4.
    sales = make_weekly_sales(spark, "2026-05-03", [4, 6, 2, 0])
    policy = create_lookup_df(
        spark,
        ["sku_id", "reorder_point", "reorder_qty", "lead_time_days"],
        [("K1", 2, 3, 8)],
    )
    assert collect_as_text(
        replenishment.reorder_policy_backtest(sales, policy, AS_OF, weeks=4)
    ) == ["K1 12 7 2 1 False"]


def test_stockout_is_avoidable_if_order_arrives_before_stockout_week(spark):
    forecast_rows = [
        (sku, date(2026, 6, day), 2.5) for sku in "ABCDEF" for day in (6, 13, 20)
    ]
    forecast = create_lookup_df(
        spark, ["sku_id", "week_ending", "forecast_units"], forecast_rows
    )
    snapshots = make_df(
        spark,
        SNAPSHOTS,
        "sku_id week_ending units_on_hand units_on_order",
        *[
            ("A", AS_OF, 1, 3),
            ("B", AS_OF, 4, None),
            ("C", AS_OF, -2, 0),
            ("D", AS_OF, 7, 0),
        ],
        *[
            ("A", "2026-06-06", 99, 0),
            ("B", "2026-05-23", 99, 0),
            ("E", None, 0, 0),
            ("E", AS_OF, None, 0),
        ],
        ("F", "2026-05-09", 99, 0),
    )
    lead_times = create_lookup_df(
        spark, ["sku_id", "lead_time_days"], [("A", 7), ("B", 8)]
    )
    assert collect_as_text(
        replenishment.stockout_outlook(forecast, snapshots, lead_times, AS_OF).orderBy(
            "sku_id"
        )
    ) == [
        "A runs out 2026-05-30 4 2026-06-13 3 7 True",
        "B runs out 2026-05-30 4 2026-06-13 3 8 False",
        "C runs out 2026-05-30 -2 2026-06-06 7 None False",
        "E stock unknown None None 2026-06-06 7 None False",
        "F stock outdated 2026-05-09 99 2026-06-06 7 None False",
    ]


def test_xyz_stable_threshold_is_inclusive(spark, skus):
    sales = make_weekly_sales(spark, "2025-06-01", [1, 3] * 6 + [2], step_days=28)
    assert classification.xyz_classification(sales, skus, AS_OF).first() == (
        "K1",
        2.0,
        1.0,
        0.5,
        "X",
    )


@pytest.mark.parametrize(
    ("units", "spikes"), [(13, []), (14, ["K1 2023-09-09 14 10.0 1.0"])]
)
def test_spike_must_exceed_three_standard_deviations(spark, skus, units, spikes):
    sales = make_weekly_sales(spark, "2023-06-04", [9, 11] * 6 + [10, units])
    assert collect_as_text(demand.demand_spikes(sales, skus, AS_OF)) == spikes


def test_calendar_ends_on_the_last_complete_week(skus):
    calendar = demand.sku_week_calendar(skus, date(2027, 1, 12), weeks=2).orderBy(
        "week_ending"
    )
    assert collect_as_text(calendar) == [
        "K1 2027-01-02 53 0.929164",
        "K1 2027-01-09 1 0.929164",
    ]


def test_unit_price_is_rounded_before_computing_revenue(spark, skus):
    lines = make_df(
        spark, SALES, "sku_id units_shipped discount_pct", ("K1", 3, 15)
    ).drop("unit_price", "revenue")
    assert collect_as_text(
        pricing.price_order_lines(lines, skus), "unit_price", "revenue"
    ) == ["16.99 50.97"]


def test_list_price_requires_margin_below_100_percent(spark):
    skus = make_df(
        spark,
        SKUS,
        "sku_id unit_cost gross_margin_pct list_price",
        ("A", 30, 40, 45),
        ("B", 30, 100, 45),
    )
    assert collect_as_text(pricing.list_price_from_margin(skus)) == [
        "A 50.00 45.00 5.00",
        "B None 45.00 None",
    ]


def test_return_is_capped_at_the_shipped_units(spark):
    lines = [("T1", "2026-01-30", 2, 7), ("T2", None, 0, 7)]
    sales = make_df(
        spark, SALES, "transaction_id ship_date units_shipped unit_price", *lines
    )
    requests = make_df(
        spark,
        RETURN_REQUESTS,
        "return_id transaction_id requested_units return_reason lag_days unit_handling_cost passed_inspection",
        ("R1", "T1", 3, "Wrong Part", 3, "1.50", True),
        ("R2", "T2", 3, "Overstock", 3, "1.50", True),
    )
    valued_returns = returns.value_returns(requests, sales).drop(
        "sku_id", "customer_id"
    )
    assert collect_as_text(valued_returns) == [
        "R1 T1 2026-02-02 2 Wrong Part 14.00 True 3.00"
    ]


def test_remap_region_preserves_unmapped_states_and_other_columns(spark):
    locations = make_df(
        spark,
        LOCATIONS,
        "state_code region population",
        ("TX", "West", 1),
        ("XA", "West", 2),
    )
    remapped = regions.remap_region(locations)
    assert remapped.columns == locations.columns
    assert collect_as_text(remapped, "state_code", "region", "population") == [
        "TX Southwest 1",
        "XA West 2",
    ]


def test_state_cannot_be_in_two_regions(spark):
    with pytest.raises(ValueError, match="TX"):
        regions.remap_region(
            make_df(spark, LOCATIONS, "state_code", ("TX",)),
            {"South": ["TX"], "West": ["TX"]},
        )
