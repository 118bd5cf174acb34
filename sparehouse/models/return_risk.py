"""Predict the probability that a shipped order line is returned.

SKU and customer IDs have high cardinality, so they are target-encoded with historical return rates.
To avoid target leakage, the rates come from older lines and the weights are fitted on newer ones. Lines
from the last weeks before the cutoff are excluded from training, since their returns may still arrive.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import only_if
from sparehouse.functions.periods import Period
from sparehouse.models.linear import LinearModel, fit_logistic
from sparehouse.operators.returns import mark_returned
from sparehouse.operators.rows import null_safe_join
from sparehouse.session import run_concurrently
from sparehouse.sources.scratch import eager_checkpoint, stage_to_parquet
from sparehouse.sources.warehouse import Warehouse

RETURN_MATURITY_PERIOD = timedelta(days=45)
TRAINING_WEEKS = 26

# Pseudo-count of returns that smooths each rate towards the overall rate, stabilising small samples.
PRIOR_RETURNS = 4

# Number of compatible vehicle models assumed for a SKU with unknown fitment.
TYPICAL_FITMENT = 50

# Maps each join key of a sales line to the features in its lookup table.
LOOKUP_FEATURES = {
    "sku_id": ["sku_id_risk", "category_risk", "fitment"],
    "customer_id": ["customer_id_risk", "customer_type_risk"],
    "order_channel": ["order_channel_risk"],
}
FEATURES = [
    *(feature for features in LOOKUP_FEATURES.values() for feature in features),
    "discount",
]


@dataclass(frozen=True)
class ReturnRiskModel:
    """Fitted weights and a feature lookup table for each join key in ``LOOKUP_FEATURES``."""

    weights: LinearModel
    lookups: Mapping[str, DataFrame]

    def score(self, lines: DataFrame) -> DataFrame:
        """Add ``return_probability`` to sales lines. Unseen SKUs, customers and channels default to average risk."""
        probability = self.weights.probability().alias("return_probability")
        return _with_features(lines, self.lookups).select(*lines.columns, probability)

    def save(self, store: Warehouse) -> None:
        run_concurrently(
            store.spark,
            lambda key: store.stored(key).overwrite(self.lookups[key]),
            self.lookups,
        )
        self.weights.save(store.stored("weights"))

    @classmethod
    def load(cls, store: Warehouse) -> ReturnRiskModel:
        lookups = {key: store.stored(key).read() for key in LOOKUP_FEATURES}
        return cls(LinearModel.load(store.stored("weights")), lookups)


def label_shipped_lines(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Filter to shipped lines and flag those with a matching row in ``returns`` as ``returned``."""
    return mark_returned(sales.filter("units_shipped > 0"), returns)


def fit_return_risk(
    sales: DataFrame,
    returns: DataFrame,
    skus: DataFrame,
    customers: DataFrame,
    cutoff: date,
    *,
    training_weeks: int = TRAINING_WEEKS,
    maturity_period: timedelta = RETURN_MATURITY_PERIOD,
) -> ReturnRiskModel:
    """Fit the model on returns dated up to ``cutoff`` and lines ordered at least ``maturity_period`` before it.

    Weights are fitted on the last ``training_weeks`` of those lines. Earlier lines provide the historical rates.
    """
    train_period = Period.weeks_until(cutoff - maturity_period, training_weeks)
    lines = label_shipped_lines(
        sales.filter(F.col("order_date") <= train_period.last),
        returns.filter(F.col("return_date") <= cutoff),
    )
    rates = _HistoricalReturnRates.of(lines, before=train_period.first)
    fitment = F.ln(F.col("fitment_breadth") / TYPICAL_FITMENT)
    builders = {
        "sku_id": lambda: rates.with_group_risk(skus, "sku_id", "category").withColumn(
            "fitment", fitment
        ),
        "customer_id": lambda: rates.with_group_risk(
            customers, "customer_id", "customer_type"
        ),
        "order_channel": lambda: rates.risks("order_channel"),
    }
    lookups = run_concurrently(
        sales.sparkSession,
        lambda key: stage_to_parquet(
            builders[key]().select(key, *LOOKUP_FEATURES[key])
        ),
        builders,
    )
    train_df = _with_features(
        lines.filter(train_period.contains("order_date")), lookups
    )
    return ReturnRiskModel(fit_logistic(train_df, FEATURES, "returned"), lookups)


@dataclass(frozen=True)
class _HistoricalReturnRates:
    """Counts of ``lines`` and ``returns`` per ``value`` of each ``key`` column, and the overall return rate."""

    counts: DataFrame
    overall: float

    @classmethod
    def of(cls, lines: DataFrame, before: date) -> _HistoricalReturnRates:
        is_channel = F.col("key") == "order_channel"
        counts = eager_checkpoint(
            lines.unpivot(
                ["returned", "order_date"], list(LOOKUP_FEATURES), "key", "value"
            )
            # Channels have so many lines that leakage from a line's own label is negligible.
            .filter((F.col("order_date") < before) | is_channel)
            .groupBy("key", "value")
            .agg(F.count("*").alias("lines"), F.count_if("returned").alias("returns"))
        )
        (overall_rate,) = (
            counts.filter(is_channel).agg(F.sum("returns") / F.sum("lines")).first()
        )
        return cls(counts, overall_rate or 0.0)

    def risks(self, key: str) -> DataFrame:
        """Return the counts and ``<key>_risk`` for each value of a key column."""
        key_counts = self.counts.filter(F.col("key") == key).withColumnRenamed(
            "value", key
        )
        return key_counts.withColumn(
            f"{key}_risk", self._log_risk(F.col("returns"), F.col("lines"))
        )

    def with_group_risk(self, dim_df: DataFrame, key: str, group: str) -> DataFrame:
        """Add the row-level ``<key>_risk`` and group-level ``<group>_risk`` to a dimension table."""
        joined = dim_df.join(self.risks(key), key, "left")
        group_risks = joined.groupBy(group).agg(
            self._log_risk(F.sum("returns"), F.sum("lines")).alias(f"{group}_risk")
        )
        return null_safe_join(joined, eager_checkpoint(group_risks), [group])

    def _log_risk(self, return_count: Column, line_count: Column) -> Column:
        """Compute the smoothed log ratio of actual to expected returns, where 0 is average risk."""
        return F.ln(
            (return_count + PRIOR_RETURNS) / (line_count * self.overall + PRIOR_RETURNS)
        )


def _with_features(lines: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    discount = F.col("discount_pct").cast("double")
    lines = lines.withColumn(
        "discount", only_if(discount.between(0, 100), discount / 10)
    )
    for key, lookup_df in lookups.items():
        lines = null_safe_join(lines, lookup_df, [key], "left")
    return lines.fillna(0.0, FEATURES)
