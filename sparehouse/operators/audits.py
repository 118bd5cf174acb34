"""Data quality checks for the business rules that the reports assume.

Each rule is a SQL predicate that is true for an invalid row, so a comparison with null is never a violation.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import case_when, parse_boolean, only_if, sum_columns
from sparehouse.functions.exact import to_money_or_zero
from sparehouse.functions.periods import Period, last_saturday
from sparehouse.operators.ranking import add_running_sum
from sparehouse.operators.returns import RETURN_WINDOW_DAYS
from sparehouse.operators.rows import find_rule_violations, union_all
from sparehouse.operators.totals import revenue_by

SALES_LINE_RULES = {
    "missing_value": (
        "order_date IS NULL OR units_ordered IS NULL OR units_shipped IS NULL OR unit_price IS NULL OR revenue IS NULL"
    ),
    "revenue_mismatch": "revenue <> units_shipped * unit_price",
    "over_shipped": "units_shipped > units_ordered",
    "bad_quantity": "units_ordered < 1 OR units_shipped < 0",
    "shipped_before_order": "ship_date < order_date",
    "discount_out_of_range": "discount_pct NOT BETWEEN 0 AND 100",
}

RETURN_RULES = {
    "no_sale": "sold_sku IS NULL",
    "sku_mismatch": "sku_id <> sold_sku",
    "customer_mismatch": "customer_id <> sold_to",
    "before_shipping": "return_date < ship_date",
    f"after_{RETURN_WINDOW_DAYS}_days": f"datediff(return_date, ship_date) > {RETURN_WINDOW_DAYS}",
    "value_mismatch": "return_value <> units_returned * unit_price",
    "over_returned": "running_units_returned > units_shipped",
}


def sales_line_audit(
    sales: DataFrame, rules: Mapping[str, str] = SALES_LINE_RULES
) -> DataFrame:
    """Return one row per sales line and violated billing or shipping rule."""
    return find_rule_violations(sales, rules).select(
        "transaction_id", "rule", "revenue"
    )


def returns_reconciliation(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Reconcile returns against their sales, producing one row per return and violated rule.

    Returned units are accumulated per sale in date order, so a return is ``over_returned`` only if
    its running total exceeds the shipped units.
    """
    order_by = [F.asc_nulls_last("return_date"), "return_id"]
    cumulative_returns = add_running_sum(
        returns.drop("return_reason", "restockable", "handling_cost"),
        order_by,
        "units_returned",
        group_sizes=returns.groupBy("transaction_id").count(),
    )
    renamed_sales = sales.withColumnsRenamed(
        {"sku_id": "sold_sku", "customer_id": "sold_to"}
    )
    joined = cumulative_returns.join(renamed_sales, "transaction_id", "left")
    return find_rule_violations(joined, RETURN_RULES).select(
        "return_id", "rule", "transaction_id", "return_value"
    )


def snapshot_audit(
    snapshots: DataFrame, skus: DataFrame, as_of: date, weeks: int = 52
) -> DataFrame:
    """Count missing weeks, duplicate weeks and inconsistent rows in each SKU's inventory snapshots."""
    period = Period.weeks_until(last_saturday(as_of), weeks)
    units = F.col("units_on_hand")
    week = F.col("cell.week")
    # Use a struct key: grouping by sku_id directly would reuse the join's partitioning and prevent skew splitting.
    group_key = F.struct(
        "sku_id", only_if(period.ends_week("week_ending"), "week_ending").alias("week")
    )
    sku_counts = (
        snapshots.join(skus.select("sku_id", "unit_cost"), "sku_id")
        .groupBy(group_key.alias("cell"))
        .agg(
            F.count("*").alias("copies"),
            F.count_if(parse_boolean("stockout_flag") != (units == 0)).alias(
                "flag_conflicts"
            ),
            F.count_if(F.col("inventory_value") != units * F.col("unit_cost")).alias(
                "value_conflicts"
            ),
        )
        .groupBy("cell.sku_id")
        .agg(
            F.sum("copies").alias("snapshots"),
            (weeks - F.count(week)).alias("missing_weeks"),
            F.count(only_if(F.col("copies") > 1, week)).alias("repeated_weeks"),
            F.sum(only_if(week.isNull(), "copies")).alias("off_calendar"),
            *sum_columns("flag_conflicts", "value_conflicts"),
        )
    )
    return (
        skus.select("sku_id")
        .join(sku_counts, "sku_id", "left")
        .fillna({"missing_weeks": weeks})
        .fillna(0)
    )


def revenue_tie_out(
    sales: DataFrame, skus: DataFrame, customers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Reconcile the revenue reports' totals by summarizing the lines that each includes and excludes.

    ``outcome`` is ``counted`` or the first matching exclusion reason, so each report's rows sum to
    total sales. The ABC and return-rate reports include the same lines as ``sku_pareto``.
    """
    known = F.lit(True).alias("known")
    by_sku = revenue_by(sales, "sku_id", F.isnull("order_date").alias("undated")).join(
        skus.select("sku_id", "category", known), "sku_id", "left"
    )
    by_customer = revenue_by(sales, "customer_id").join(
        customers.select("customer_id", known), "customer_id", "left"
    )
    by_state = revenue_by(sales, "state_code").join(
        locations.select("*", known), "state_code", "left"
    )
    reports = {
        "revenue_trend_yoy": (
            by_sku,
            {
                "unknown_sku": "known IS NULL",
                "no_category": "category IS NULL",
                "no_order_date": "undated",
            },
        ),
        "sku_pareto": (by_sku, {"unknown_sku": "known IS NULL"}),
        "customer_concentration": (by_customer, {"unknown_customer": "known IS NULL"}),
        "regional_penetration": (
            by_state,
            {"unknown_state": "known IS NULL", "no_region": "region IS NULL"},
        ),
    }

    def label_outcomes(report: str) -> DataFrame:
        totals, exclusions = reports[report]
        outcome = case_when(
            ((F.expr(condition), reason) for reason, condition in exclusions.items()),
            "counted",
        )
        return totals.select(
            F.lit(report).alias("report"), outcome.alias("outcome"), "lines", "revenue"
        )

    return (
        union_all(map(label_outcomes, reports))
        .groupBy("report", "outcome")
        .agg(*sum_columns("lines"), to_money_or_zero(F.sum("revenue")).alias("revenue"))
        .orderBy("report", "outcome")
    )


def days_on_hand_check(turns: DataFrame, factor: int = 2) -> DataFrame:
    """Flag SKUs in ``inventory_turns`` where one days-on-hand value exceeds ``factor`` times the other.

    One is calculated from sales and the other is the planners' estimate, so a discrepancy suggests a stale estimate.
    """
    calculated = F.col("days_on_hand_calc")
    reported = F.col("days_on_hand_reported")
    finding = F.when(calculated > factor * reported, "understated").when(
        reported > factor * calculated, "overstated"
    )
    compared = turns.select(
        "sku_id", "category", calculated, reported, finding.alias("finding")
    )
    return compared.filter("finding IS NOT NULL").orderBy("sku_id")
