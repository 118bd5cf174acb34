"""Sales region mapping and market penetration metrics.

The number of states is fixed, so an unpartitioned window is safe once sales are aggregated by state.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.functions.columns import (
    case_when,
    only_if,
    positive_or_null,
    sum_columns,
)
from sparehouse.functions.exact import (
    to_money,
    to_money_or_zero,
    percent,
    ratio,
    ratio_sort_key,
)
from sparehouse.functions.periods import Period
from sparehouse.operators.totals import revenue_by

RegionStates = Mapping[str, Sequence[str]]

# The six sales regions and the postal codes of their states.
REGION_STATES: RegionStates = {
    "Midwest": ("IA", "IL", "IN", "MI", "MN", "MO", "OH", "WI"),
    "Northeast": ("CT", "MA", "ME", "NH", "NJ", "NY", "PA", "RI", "VT"),
    "Plains": ("KS", "ND", "NE", "OK", "SD"),
    "Southeast": (
        "AL",
        "DC",
        "DE",
        "FL",
        "GA",
        "KY",
        "MD",
        "MS",
        "NC",
        "SC",
        "TN",
        "VA",
        "WV",
    ),
    "Southwest": ("AZ", "CO", "NM", "NV", "TX", "UT"),
    "West": ("AK", "AR", "CA", "HI", "ID", "LA", "MT", "OR", "WA", "WY"),
}


def lookup_region(state: Column, mapping: RegionStates = REGION_STATES) -> Column:
    """Return the region of a state, or null if the state is unmapped."""
    regions_per_state = Counter(
        code for states in mapping.values() for code in set(states)
    )
    if ambiguous := sorted(
        code for code, count in regions_per_state.items() if count > 1
    ):
        raise ValueError(f"States listed in more than one region: {ambiguous}")
    return case_when(
        (state.isin(*states), region) for region, states in mapping.items()
    )


def assign_region(
    customers: DataFrame, mapping: RegionStates = REGION_STATES
) -> DataFrame:
    """Assign each customer the region of their primary state, or null if the state is unmapped."""
    return customers.select(
        "customer_id",
        "primary_state",
        lookup_region(F.col("primary_state"), mapping).alias("region"),
    )


def remap_region(
    locations: DataFrame, mapping: RegionStates = REGION_STATES
) -> DataFrame:
    """Apply the region mapping to the location table. Unmapped states keep their current region."""
    return locations.withColumn(
        "region", F.coalesce(lookup_region(F.col("state_code"), mapping), "region")
    )


def region_state_counts(locations: DataFrame) -> DataFrame:
    """Count the states in each region."""
    return (
        locations.groupBy("region").agg(F.count("*").alias("states")).orderBy("region")
    )


def region_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each state's region in two versions of the location table, and count the states in its new region."""
    return (
        after.join(
            before.select("state_code", F.col("region").alias("old_region")),
            "state_code",
            "left",
        )
        .select(
            "state_code",
            "old_region",
            "region",
            (~F.equal_null("old_region", "region")).alias("changed"),
            F.count("*").over(Window.partitionBy("region")).alias("states"),
        )
        .orderBy("region", "state_code")
    )


def region_consistency_check(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Return customers whose region differs from their state's region, using a null-safe comparison."""
    states = locations.select(
        F.col("state_code").alias("primary_state"),
        F.col("region").alias("location_region"),
    )
    return (
        customers.join(states, "primary_state", "left")
        .filter(~F.equal_null("region", "location_region"))
        .select(
            "customer_id",
            "primary_state",
            F.col("region").alias("customer_region"),
            "location_region",
        )
    )


def regional_penetration(sales: DataFrame, locations: DataFrame) -> DataFrame:
    """Rank the regions with sales by revenue per registered vehicle; the lowest-ranked are under-served.

    A region's market includes its states without sales. Equal ratios share a rank.
    """
    revenue = F.col("actual_revenue")
    vehicles = F.col("registered_vehicles")
    rank_window = Window.orderBy(ratio_sort_key(revenue, vehicles).desc_nulls_last())
    return (
        locations.filter("region IS NOT NULL")
        .join(revenue_by(sales, "state_code"), "state_code", "left")
        .groupBy("region")
        .agg(
            to_money(F.sum("revenue")).alias("actual_revenue"),
            *sum_columns("lines", "registered_vehicles", "population"),
        )
        .filter("lines > 0")
        .select(
            "region",
            revenue,
            vehicles,
            "population",
            percent(revenue, F.sum(revenue).over(Window.partitionBy()), scale=4).alias(
                "pct_of_total_revenue"
            ),
            ratio(revenue * 1000, vehicles, scale=2).alias("revenue_per_1k_vehicles"),
            F.rank().over(rank_window).alias("penetration_rank"),
        )
        .orderBy("penetration_rank", "region")
    )


def state_penetration_index(
    sales: DataFrame, locations: DataFrame, as_of: date
) -> DataFrame:
    """Compare each state's 52-week revenue with the revenue expected from its share of registered vehicles.

    100 means revenue is as expected. States without vehicles have null expected revenue and are excluded from totals.
    """
    state_revenue = revenue_by(
        sales.filter(Period.weeks_until(as_of).contains("order_date")), "state_code"
    )
    states = locations.join(state_revenue, "state_code", "left").select(
        "state_code",
        to_money_or_zero("revenue").alias("actual_revenue_ly"),
        positive_or_null("registered_vehicles").cast("decimal(19,0)").alias("vehicles"),
    )
    revenue = F.col("actual_revenue_ly")
    vehicles = F.col("vehicles")
    total_revenue = F.sum(only_if(vehicles.isNotNull(), revenue)).over(
        Window.partitionBy()
    )
    total_vehicles = F.sum(vehicles).over(Window.partitionBy())
    return states.select(
        "state_code",
        revenue,
        ratio(total_revenue * vehicles, total_vehicles, scale=2, precision=22).alias(
            "expected_revenue"
        ),
        percent(revenue * total_vehicles, total_revenue * vehicles, scale=4).alias(
            "penetration_pct"
        ),
    )
