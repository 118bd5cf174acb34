"""Customer segments, cohorts and credit exposure."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.functions.columns import case_when, only_if, positive_or_null
from sparehouse.functions.exact import to_money, to_money_or_zero, percent
from sparehouse.functions.periods import month_start, calendar_months_between
from sparehouse.operators.ranking import count_below, add_running_sum
from sparehouse.operators.totals import revenue_by
from sparehouse.sources.scratch import eager_checkpoint, stage_to_parquet


def rfm_segments(sales: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency (order days) and monetary value.

    A score is the customer's quintile, based on the number of buyers who rank strictly lower, so tied
    customers get the same score. The segment concatenates the three scores, such as ``541``.
    """
    order_stats = (
        revenue_by(
            sales.filter(F.col("order_date") <= as_of), "customer_id", "order_date"
        )
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("days"),
            F.sum("revenue").alias("spent"),
        )
    )
    rfm_values = eager_checkpoint(
        customers.join(order_stats, "customer_id", "left").select(
            "customer_id",
            F.datediff(F.lit(as_of), "last_order").alias("recency_days"),
            F.zeroifnull("days").alias("frequency"),
            to_money_or_zero("spent").alias("monetary"),
        )
    )
    has_orders = F.col("frequency") > 0
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    scores = _build_quintile_scores(rfm_values.filter(has_orders), metrics)
    scored = rfm_values.withColumns(
        {name: only_if(has_orders, score) for name, score in scores.items()}
    )
    return scored.withColumn(
        "rfm_segment", F.concat(*(F.col(name).cast("string") for name in scores))
    )


def _build_quintile_scores(
    df: DataFrame, metrics: Mapping[str, Column]
) -> dict[str, Column]:
    """Build a quintile score expression for each metric of ``df``, where higher values are better.

    Each score is defined by its minimum value. Only these cutoffs (at most five per metric) are
    collected to the driver, which avoids joining ranks back to the many tied rows.
    """
    metric_values = df.unpivot(
        [], [metric.alias(name) for name, metric in metrics.items()], "merit", "value"
    )
    cutoffs = (
        count_below(metric_values, "value", ["merit"])
        .groupBy(
            "merit",
            (1 + F.floor(5 * F.col("below") / F.col("population"))).alias("score"),
        )
        .agg(F.min("value").alias("value"))
        .collect()
    )
    cutoffs.sort(key=lambda row: -row.score)
    return {
        name: case_when(
            (metric >= row.value, row.score) for row in cutoffs if row.merit == name
        ).cast("int")
        for name, metric in metrics.items()
    }


def customer_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each cohort, starting from its first-purchase month."""
    activity = eager_checkpoint(
        revenue_by(
            sales.filter("order_date IS NOT NULL"),
            "customer_id",
            month_start("order_date").alias("month"),
        )
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .join(customers.select("customer_id"), "customer_id")
        .groupBy(
            "cohort_month",
            calendar_months_between("month", "cohort_month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    last_month = activity.agg(
        F.max(F.add_months("cohort_month", "months_since"))
    ).scalar()
    month_spine = (
        activity.filter("months_since = 0")
        .withColumn("age", calendar_months_between(last_month, "cohort_month"))
        .select(
            "cohort_month",
            F.explode(F.sequence(F.lit(0), "age")).alias("months_since"),
            F.col("active_customers").alias("cohort_size"),
        )
    )
    return (
        month_spine.join(activity, ["cohort_month", "months_since"], "left")
        .withColumns(
            {
                "active_customers": F.zeroifnull("active_customers"),
                "revenue": to_money_or_zero("revenue"),
            }
        )
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )


def credit_limit_breaches(
    sales: DataFrame, customers: DataFrame, window_days: int = 30
) -> DataFrame:
    """Find sales lines after which an account's purchases over the last ``window_days`` days exceed its credit limit.

    The sliding window runs over daily totals, so it sees at most one row per account and day. Lines are
    then sorted only for days that could exceed the limit, and high-volume days are split across tasks.
    """
    day_keys = ["customer_id", "order_date"]
    dated_sales = sales.filter("order_date IS NOT NULL").select(
        "transaction_id", *day_keys, "revenue"
    )
    window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(1 - window_days, 0)
    )
    days_at_risk = stage_to_parquet(
        dated_sales.groupBy(*day_keys)
        .agg(
            F.count("*").alias("count"),
            to_money_or_zero(F.sum("revenue")).alias("net"),
            to_money_or_zero(F.sum(positive_or_null("revenue"))).alias("charges"),
        )
        .join(customers.select("customer_id", "credit_limit"), "customer_id")
        .withColumn("opening", to_money(F.sum("net").over(window) - F.col("net")))
        .filter("opening + charges > credit_limit")
        .drop("net", "charges")
    )
    lines = dated_sales.join(days_at_risk.drop("count"), day_keys)
    exposure = to_money(F.col("opening") + F.col("running_revenue"))
    return (
        add_running_sum(
            lines,
            ["transaction_id"],
            "revenue",
            group_sizes=days_at_risk.select(*day_keys, "count"),
        )
        .select("transaction_id", *day_keys, exposure.alias("exposure"), "credit_limit")
        .filter("exposure > credit_limit")
        .withColumn("excess", to_money(F.col("exposure") - F.col("credit_limit")))
    )
