"""Predict the probability that an active customer places no order in the next 26 weeks.

A customer is active on a date if they ordered in the 52 weeks up to it. To avoid leakage, the model is
trained only on snapshots whose labels were fully observed by the cutoff date.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import only_if
from sparehouse.models.linear import LinearModel, fit_logistic

QUARTER, HORIZON, YEAR = (timedelta(weeks=weeks) for weeks in (13, 26, 52))
TRAINING_QUARTERS = 3

FEATURES = {
    "silence": "ln(1 + recency_days)",
    "long_silence": "recency_days / 364",
    # Expected number of orders since the last one, given the customer's historical order frequency.
    "missed_orders": "ln(1 + recency_days * order_days / (tenure_days - recency_days + 60))",
    "quarter_activity": "ln(1 + days_in_quarter)",
    "year_activity": "ln(days_in_year)",
    "lifetime_activity": "ln(order_days)",
    "tenure": "ln(30 + tenure_days)",
}


def training_dates(cutoff: date, quarters: int = TRAINING_QUARTERS) -> list[date]:
    """Return the latest snapshot dates, a quarter apart, whose labels are fully observed by ``cutoff``."""
    return [cutoff - HORIZON - lag * QUARTER for lag in range(quarters)]


def build_customer_features(
    sales: DataFrame, customers: DataFrame, dates: Iterable[date]
) -> DataFrame:
    """Build one feature row per ``as_of`` date and active customer, in a single scan of ``sales``.

    Features use only orders up to that date. The ``churned`` label covers the following 26 weeks.
    """
    age_days = F.datediff("as_of", "order_date")
    return (
        sales.filter("order_date IS NOT NULL")
        .select("customer_id", "order_date")
        .distinct()
        # Rows are now unique per customer and day. Repartition first to avoid shuffling the exploded rows.
        .repartition("customer_id")
        .withColumn("as_of", F.explode(F.lit(sorted(set(dates)))))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(only_if(age_days >= 0, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.count_if(age_days >= 0).alias("order_days"),
            F.count_if(age_days.between(0, QUARTER.days - 1)).alias("days_in_quarter"),
            F.count_if(age_days.between(0, YEAR.days - 1)).alias("days_in_year"),
            (F.count_if(age_days.between(-HORIZON.days, -1)) == 0).alias("churned"),
        )
        .filter("days_in_year > 0")
        .join(customers.select("customer_id"), "customer_id")
        .withColumns({name: F.expr(formula) for name, formula in FEATURES.items()})
        .select("customer_id", "as_of", "recency_days", "churned", *FEATURES)
    )


def fit_churn(
    snapshots: DataFrame, cutoff: date, quarters: int = TRAINING_QUARTERS
) -> LinearModel:
    """Fit on the snapshots at ``training_dates(cutoff, quarters)``, which orders after the cutoff cannot affect.

    Each date gets a fixed effect, so that events affecting all customers at once, such as a campaign,
    are not attributed to customer features. The returned model uses the intercept of the latest date.
    """
    dates = training_dates(cutoff, quarters)
    as_of = F.col("as_of")
    dummies = {
        f"offset_{day:%Y%m%d}": (as_of == day).cast("double")
        for day in dates
        if day != max(dates)
    }
    model = fit_logistic(
        snapshots.filter(as_of.isin(dates)).withColumns(dummies),
        [*FEATURES, *dummies],
        "churned",
    )
    return LinearModel(
        model.intercept,
        {name: weight for name, weight in model.weights.items() if name in FEATURES},
    )


def score_churn(snapshots: DataFrame, model: LinearModel, as_of: date) -> DataFrame:
    """Return ``churn_probability``, recency and the churn label for customers active on ``as_of``."""
    return snapshots.filter(F.col("as_of") == as_of).select(
        "customer_id",
        "recency_days",
        "churned",
        model.probability().alias("churn_probability"),
    )
