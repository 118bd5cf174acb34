"""Check the standard reports against hand-calculated results for a warehouse with five sales."""

from types import SimpleNamespace

import pytest

from sparehouse.operators import (
    classification,
    concentration,
    regions,
    returns,
    revenue,
    service,
    stock,
)
from sparehouse.schemas import CUSTOMERS, LOCATIONS, RETURNS, SALES, SKUS, SNAPSHOTS
from tests.support import collect_as_text, make_df


@pytest.fixture(scope="module")
def shop(spark):
    return SimpleNamespace(
        skus=make_df(
            spark,
            SKUS,
            "sku_id category unit_cost",
            *[
                ("K1", "Brakes", 10),
                ("K2", "Brakes", 5),
                ("K3", "Brakes", 2),
                ("K4", "Brakes", 1),
            ],
            *[("K5", "Filters", 4), ("K6", "Wipers", 3)],
        ),
        locations=make_df(
            spark,
            LOCATIONS,
            "state_code region registered_vehicles population",
            ("E1", "East", 2000, 3000),
            ("E2", "East", 2000, 1000),
            ("W1", "West", 1000, 2000),
            ("P1", "Plains", 500, 700),
        ),
        customers=make_df(
            spark, CUSTOMERS, "customer_id", ("C1",), ("C2",), ("C3",), ("C4",)
        ),
        sales=make_df(
            spark,
            SALES,
            "transaction_id order_date sku_id customer_id state_code units_ordered units_shipped revenue",
            ("T1", "2023-01-01", "K1", "C1", "E1", 17, 17, 340),
            ("T2", "2024-01-15", "K1", "C2", "E1", 15, 15, 300),
            ("T3", "2023-03-10", "K2", "C1", "E1", 13, 12, 120),
            ("T4", "2024-02-04", "K3", "C1", "E1", 10, 10, 40),
            ("T5", "2023-02-20", "K5", "C3", "W1", 25, 25, 200),
        ),
        returns=make_df(
            spark,
            RETURNS,
            "sku_id units_returned return_reason return_value handling_cost",
            ("K1", 2, "Defective", 40, 6),
            ("K5", 1, "Overstock", 8, 2),
            ("K2", 1, "Defective", 10, "1.50"),
        ),
        snapshots=make_df(
            spark,
            SNAPSHOTS,
            "sku_id inventory_value days_on_hand",
            *[("K1", 100, 20), ("K1", 50, 10), ("K2", 0, 0), ("K4", 8, 160)],
        ),
    )


def test_revenue_trend_fills_missing_months_and_computes_yoy(shop):
    trend = revenue.revenue_trend_yoy(shop.sales, shop.skus)
    rows = collect_as_text(
        trend,
        "category",
        "month_start",
        "revenue",
        "revenue_prior_year",
        "yoy_change",
        "yoy_pct",
    )
    assert len(rows) == 3 * 14
    assert rows[11:14] == [
        "Brakes 2023-12-01 0.00 None None None",
        "Brakes 2024-01-01 300.00 340.00 -40.00 -11.76",
        "Brakes 2024-02-01 40.00 0.00 40.00 None",
    ]
    assert "Filters 2024-02-01 0.00 200.00 -200.00 -100.00" in rows


def test_sku_that_crosses_the_pareto_cutoff_is_in_the_lower_segment(shop):
    assert collect_as_text(
        concentration.sku_pareto(shop.sales, shop.skus),
        "sku_id",
        "cumulative_pct",
        "pareto_segment",
    ) == [
        "K1 64.00 A - Vital few (top 80%)",
        "K5 84.00 B - Trivial many (bottom 20%)",
        "K2 96.00 B - Trivial many (bottom 20%)",
        "K3 100.00 B - Trivial many (bottom 20%)",
    ]


def test_pareto_labels_reflect_custom_cutoff(shop):
    segments = collect_as_text(
        concentration.sku_pareto(shop.sales, shop.skus, cutoff=84), "pareto_segment"
    )
    assert (
        segments
        == ["A - Vital few (top 84%)"] * 2 + ["B - Trivial many (bottom 16%)"] * 2
    )


def test_customers_exactly_on_a_cutoff_are_in_the_higher_tier(shop):
    ranked_df = concentration.customer_concentration(shop.sales, shop.customers)
    assert collect_as_text(
        ranked_df, "customer_id", "order_count", "cumulative_pct", "concentration_tier"
    ) == [
        "C1 3 50.0000 Tier 1 - Key accounts (first 50% of revenue)",
        "C2 1 80.0000 Tier 2 - Mid accounts",
        "C3 1 100.0000 Tier 3 - Long tail",
    ]


def test_top_customer_share(shop):
    assert collect_as_text(
        concentration.top_customer_share(shop.sales, shop.customers, n=2)
    ) == ["2 800.00 1000.00 80.0000"]


def test_market_size_counts_each_state_once(shop):
    assert collect_as_text(
        regions.regional_penetration(shop.sales, shop.locations)
    ) == [
        "East 800.00 4000 4000 80.0000 200.00 1",
        "West 200.00 1000 2000 20.0000 200.00 1",
    ]


def test_abc_classification_and_distribution(shop):
    abc = classification.abc_classification(shop.sales, shop.skus)
    assert collect_as_text(
        abc, "sku_id", "cumulative_pct_in_category", "abc_class"
    ) == [
        *(
            "K1 80.0000 A",
            "K2 95.0000 B",
            "K3 100.0000 C",
            "K4 100.0000 C",
            "K5 100.0000 C",
            "K6 None C",
        )
    ]
    assert collect_as_text(classification.abc_distribution(abc)) == [
        "Brakes A 1 25.00 640.00 80.00",
        "Brakes B 1 25.00 120.00 15.00",
        "Brakes C 2 50.00 40.00 5.00",
        "Filters C 1 100.00 200.00 100.00",
        "Wipers C 1 100.00 0.00 None",
    ]


def test_one_cent_over_the_cutoff_is_class_b(spark, shop):
    sales = make_df(
        spark, SALES, "sku_id revenue", ("K1", "800000000.01"), ("K2", "199999999.99")
    )
    abc = classification.abc_classification(sales, shop.skus)
    assert (
        collect_as_text(abc, "cumulative_pct_in_category", "abc_class")[0]
        == "80.0000 B"
    )


def test_inventory_turns_are_annualized_from_400_day_span(shop):
    assert collect_as_text(
        stock.inventory_turns(shop.sales, shop.skus, shop.snapshots).drop("category")
    ) == [
        "K1 292.00 75.000000 3.89 93.8 15.0",
        "K4 0.00 8.000000 0.00 None 160.0",
        "K2 54.75 0.000000 None 0.0 0.0",
        "K3 18.25 None None None None",
        "K5 91.25 None None None None",
        "K6 0.00 None None None None",
    ]


def test_guardrail_uses_the_unrounded_fill_rate(spark, shop):
    lines = [("K1", 97, 100), ("K2", 24249, 25000), ("K3", 0, 0)]
    sales = make_df(spark, SALES, "sku_id units_shipped units_ordered", *lines)
    assert collect_as_text(
        service.fill_rate_by_sku(sales, shop.skus),
        "sku_id",
        "fill_rate_pct",
        "guardrail_status",
    ) == [*("K3 None OK", "K1 97.00 OK", "K2 97.00 BELOW 97% guardrail")]


def test_fill_rate_by_category_ends_with_the_overall_row(shop):
    assert collect_as_text(
        service.fill_rate_by_category(shop.sales, shop.skus, guardrail=98.5)
    ) == [
        "Brakes False 55 54 98.18 BELOW 98.5% guardrail",
        "Filters False 25 25 100.00 OK",
        "** OVERALL ** True 80 79 98.75 OK",
    ]


def test_return_rates_avoid_join_fan_out(shop):
    rates = returns.return_rate_by_category(shop.sales, shop.returns, shop.skus)
    assert collect_as_text(
        rates,
        "category",
        "return_rate_value_pct",
        "return_rate_unit_pct",
        "total_handling_cost",
    ) == [
        *(
            "Brakes 6.25 5.56 7.50",
            "Filters 4.00 4.00 2.00",
            "Wipers None None 0.00",
            "** OVERALL ** 5.80 5.06 9.50",
        )
    ]


def test_return_reasons(shop):
    assert collect_as_text(returns.return_reasons(shop.returns)) == [
        "Defective 2 3 50.00 86.21 7.50",
        "Overstock 1 1 8.00 13.79 2.00",
    ]
