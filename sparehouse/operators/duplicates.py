"""Duplicate detection for order lines and customer accounts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.functions.columns import only_if
from sparehouse.functions.exact import to_money_or_zero
from sparehouse.operators.graph import connected_components
from sparehouse.operators.returns import mark_returned
from sparehouse.operators.totals import revenue_by
from sparehouse.sources.scratch import eager_checkpoint, stage_to_parquet

# Lines with a non-null order date are duplicates if they match on all of these columns.
DUPLICATE_KEY_COLUMNS = (
    "customer_id",
    "sku_id",
    "order_date",
    "state_code",
    "order_channel",
    "units_ordered",
    "unit_price",
)


def duplicate_order_lines(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Find lines that duplicate one with a lower ID, and flag those returned as a duplicate order.

    Most lines are unique, and counting 64-bit fingerprints filters them out cheaply. The remaining
    candidates are grouped by their actual values, so hash collisions cannot cause false positives.
    """
    lines = sales.filter("order_date IS NOT NULL").withColumn(
        "fingerprint", F.xxhash64(*DUPLICATE_KEY_COLUMNS)
    )
    duplicate_hashes = stage_to_parquet(
        lines.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    duplicate_key = F.struct(*DUPLICATE_KEY_COLUMNS).alias("content")
    candidates = stage_to_parquet(
        lines.join(duplicate_hashes, "fingerprint", "left_semi").select(
            "transaction_id", "revenue", duplicate_key
        )
    )
    groups = candidates.groupBy("content").agg(
        F.min("transaction_id").alias("original_id"), F.count("*").alias("group_size")
    )
    duplicates = (
        candidates.join(stage_to_parquet(groups), "content")
        .filter("transaction_id <> original_id")
        .select("transaction_id", "original_id", "group_size", "revenue")
    )
    return mark_returned(
        duplicates,
        returns.filter("return_reason = 'Duplicate Order'"),
        "returned_as_duplicate",
    )


def customer_duplicate_groups(
    customers: DataFrame, sales: DataFrame, min_length: int = 8
) -> DataFrame:
    """Cluster accounts in the same state by transitively matching names within an edit distance of 1.

    Names are normalized to lowercase ASCII letters and digits. Those shorter than ``min_length``
    are not matched, to avoid false positives. Each group is identified by its lowest customer ID.
    """
    match_keys = ["primary_state", "name"]
    normalized_name = F.translate(
        F.regexp_replace("customer_name", "[^A-Za-z0-9]+", ""),
        ascii_uppercase,
        ascii_lowercase,
    )
    normalized_customers = customers.select(
        "customer_id", "primary_state", normalized_name.alias("name")
    )

    # Collapse accounts with the same state and normalized name into a single graph node.
    nodes = stage_to_parquet(
        normalized_customers.filter(
            F.isnotnull("primary_state") & (F.length("name") >= min_length)
        )
        .groupBy(*match_keys)
        .agg(F.min("customer_id").alias("node"))
    )
    node_components = nodes.join(
        connected_components(_build_edit_distance_edges(nodes)), "node", "left"
    )
    accounts = eager_checkpoint(
        normalized_customers.join(node_components, match_keys, "left")
        .join(revenue_by(sales, "customer_id"), "customer_id", "left")
        .select(
            "customer_id",
            "revenue",
            F.coalesce("component", "node", "customer_id").alias("firm"),
        )
    )
    groups = accounts.groupBy("firm").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        to_money_or_zero(F.sum("revenue")).alias("group_revenue"),
    )
    return accounts.join(stage_to_parquet(groups), "firm").drop("firm", "revenue")


def _build_edit_distance_edges(nodes: DataFrame) -> DataFrame:
    """Build enough edges to connect all names at edit distance 1, without pairwise comparisons.

    A name's blocking keys are the name itself and each of its single-character deletions. Within a block,
    names with the same deletion position differ by a substitution, and a name equal to the key is one
    insertion away from all the others. Each such set is linked to one representative node. Names are
    distinct, so the 36 possible characters per position bound the block size.
    """
    name, deletion_pos = F.col("name"), F.col("cut")
    blocking_key = F.when(deletion_pos == 0, name).otherwise(
        F.overlay(name, F.lit(""), deletion_pos, 1)
    )
    exact_match_node = F.max(only_if(deletion_pos == 0, "node")).over(
        Window.partitionBy("text", "primary_state")
    )
    min_substitution_node = F.min("node").over(
        Window.partitionBy("text", "primary_state", "cut")
    )
    return (
        nodes.withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(name))))
        .withColumn("text", blocking_key)
        .select(
            "node", F.coalesce(exact_match_node, min_substitution_node).alias("hub")
        )
    )
