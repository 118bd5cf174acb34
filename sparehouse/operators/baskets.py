"""Market basket analysis: SKUs that are ordered together.

Pair generation is quadratic in order size, and one stocking order can contain most of the catalogue.
Only orders of bounded size are expanded into pairs directly. Bulk orders are still counted exactly,
using these optimizations:

* SKUs with too few orders to be in any frequent pair are pruned first.
* Each bulk order is split into blocks, which distributes the work across tasks and bounds array sizes.
* Two SKUs that share ``min_orders`` orders must share one outside the ``min_orders - 1`` largest of
  each (prefix filtering; Bayardo, Ma and Srikant, 2007). Each SKU's largest stocking orders are
  therefore deferred and only checked against the candidate pairs generated from other orders.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.functions.columns import sum_columns
from sparehouse.operators.graph import connected_components
from sparehouse.sources.scratch import eager_checkpoint, stage_to_parquet

# Sales have no order number, so this composite key identifies an order (a basket).
ORDER_COLUMNS = ("customer_id", "order_date", "state_code", "order_channel")

# Size thresholds for bulk orders and for stocking orders (cheaper to look up than to expand into pairs),
# and the maximum number of deferred orders per SKU. These values affect performance only, never results.
BLOCK_SIZE = 64
STOCKING_ORDER_SIZE = 1024
MAX_DEFERRED_BASKETS = 1000

_PAIR = ["sku_a", "sku_b"]


@dataclass(frozen=True)
class Baskets:
    """All dated orders, split by size into two representations.

    ``ordinary`` has one row per order with its sorted ``skus``. ``bulk`` has one row per ``basket`` ID
    and ``sku_id``, with the basket's ``size``; it is ``None`` if there are no bulk orders.
    """

    ordinary: DataFrame
    bulk: DataFrame | None
    block_size: int

    @classmethod
    def of(cls, sales: DataFrame, block_size: int = BLOCK_SIZE) -> Baskets:
        # Counting lines by key hash is cheap. A collision only routes a small order through the bulk path.
        lines = sales.filter("order_date IS NOT NULL").withColumn(
            "fingerprint", F.xxhash64(*ORDER_COLUMNS)
        )
        bulk_hashes = stage_to_parquet(
            lines.groupBy("fingerprint").count().filter(F.col("count") > block_size)
        )
        bulk = None
        if not bulk_hashes.isEmpty():
            bulk_lines = lines.join(bulk_hashes, "fingerprint", "left_semi")
            items = stage_to_parquet(
                bulk_lines.select(
                    F.struct(*ORDER_COLUMNS).alias("order"), "sku_id"
                ).distinct()
            )
            order_sizes = items.groupBy("order").agg(F.count("*").alias("size"))
            basket_ids = stage_to_parquet(
                order_sizes.withColumn("basket", F.monotonically_increasing_id())
            )
            bulk = stage_to_parquet(items.join(basket_ids, "order").drop("order"))
            lines = lines.join(bulk_hashes, "fingerprint", "left_anti")
        return cls(
            eager_checkpoint(_collect_sku_lists(lines, *ORDER_COLUMNS).select("skus")),
            bulk,
            block_size,
        )

    def count(self) -> int:
        return self.ordinary.count() + (
            0 if self.bulk is None else self.bulk.select("basket").distinct().count()
        )

    def orders_per_sku(self) -> DataFrame:
        """Count the ``orders`` that contain each ``sku_id``."""
        items = self.ordinary.select(F.explode("skus").alias("sku_id"))
        if self.bulk is not None:
            items = items.union(self.bulk.select("sku_id"))
        return items.groupBy("sku_id").agg(F.count("*").alias("orders"))

    def orders_per_pair(self) -> DataFrame:
        """Count ``pair_orders`` for each ``sku_a`` < ``sku_b``. Array sizes are roughly bounded by ``block_size``."""
        pairs = _pairs_within_lists(self.ordinary)
        if self.bulk is not None:
            block_id = F.pmod(
                F.xxhash64("sku_id"), F.ceil(F.col("size") / self.block_size)
            )
            blocks = eager_checkpoint(
                _collect_sku_lists(
                    self.bulk.withColumn("block", block_id), "basket", "block"
                )
            )
            pairs = pairs.union(_pairs_within_lists(blocks)).union(
                _pairs_across_blocks(blocks)
            )
        return pairs.groupBy(*_PAIR).agg(F.count("*").alias("pair_orders"))


def frequent_pairs(
    baskets: Baskets,
    min_orders: int,
    stocking_size: int = STOCKING_ORDER_SIZE,
    min_share_pct: int = 0,
) -> DataFrame:
    """Find SKU pairs that share at least ``min_orders`` orders and ``min_share_pct`` percent of each SKU's orders.

    For each ``sku_a`` < ``sku_b``, ``pair_orders`` counts the shared orders; ``orders_a`` and ``orders_b``
    count each SKU's total orders.
    """

    def min_support(orders: Column) -> Column:
        return F.greatest(F.lit(min_orders), F.ceil(orders * min_share_pct / 100))

    frequent_skus = stage_to_parquet(
        baskets.orders_per_sku().filter(F.col("orders") >= min_orders)
    )
    if baskets.bulk is not None:
        baskets = replace(
            baskets, bulk=stage_to_parquet(baskets.bulk.join(frequent_skus, "sku_id"))
        )
    if (
        baskets.bulk is None
        or (
            stocking_items := baskets.bulk.filter(F.col("size") > stocking_size)
        ).isEmpty()
    ):
        pairs = baskets.orders_per_pair()
    else:
        pairs = _count_pairs_with_deferred_baskets(
            baskets,
            stocking_items.withColumn("needed", min_support(F.col("orders"))),
            min_orders,
        )
    return (
        pairs.filter(F.col("pair_orders") >= min_orders)
        .join(frequent_skus.toDF("sku_a", "orders_a"), "sku_a")
        .join(frequent_skus.toDF("sku_b", "orders_b"), "sku_b")
        .filter(F.col("pair_orders") >= min_support(F.greatest("orders_a", "orders_b")))
        .select(*_PAIR, "pair_orders", "orders_a", "orders_b")
    )


def sku_pair_affinity(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Compute confidence in both directions and lift for frequent SKU pairs, for kitting and cross-selling."""
    baskets = Baskets.of(sales)
    count_ab, count_a, count_b = (
        F.col(name).cast("double") for name in ("pair_orders", "orders_a", "orders_b")
    )
    return frequent_pairs(baskets, min_orders).withColumns(
        {
            "confidence_a_to_b": count_ab / count_a,
            "confidence_b_to_a": count_ab / count_b,
            "lift": count_ab * baskets.count() / (count_a * count_b),
        }
    )


def sku_families(
    sales: DataFrame, skus: DataFrame, min_orders: int = 5, min_share_pct: int = 10
) -> DataFrame:
    """Group SKUs into families (connected components of frequent pairs) to stock or discontinue together.

    Two known SKUs are linked if they share at least ``min_orders`` orders and ``min_share_pct`` percent
    of each SKU's orders. ``family_id`` is the family's smallest SKU ID; an unlinked SKU forms its own family.
    SKUs with identical order sets have the same links, so pairs are generated for only one representative.
    """
    sku_ids = skus.select("sku_id")
    lines = (
        sales.filter("order_date IS NOT NULL")
        .select(*ORDER_COLUMNS, "sku_id")
        .distinct()
    )
    items = stage_to_parquet(lines.join(sku_ids, "sku_id", "left_semi"))
    equivalent_skus = stage_to_parquet(_group_equivalent_skus(items, min_orders))
    deduped = items.join(
        equivalent_skus.filter("sku_id = stand_in"), "sku_id", "left_semi"
    )
    edges = (
        frequent_pairs(Baskets.of(deduped), min_orders, min_share_pct=min_share_pct)
        .select(*_PAIR)
        .union(equivalent_skus)
    )
    members = eager_checkpoint(connected_components(edges).toDF("sku_id", "component"))
    families = members.groupBy("component").agg(
        F.min("sku_id").alias("family_id"), F.count("*").alias("family_size")
    )
    return sku_ids.join(
        members.join(eager_checkpoint(families), "component"), "sku_id", "left"
    ).select(
        "sku_id",
        F.coalesce("family_id", "sku_id").alias("family_id"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def _group_equivalent_skus(items: DataFrame, min_orders: int) -> DataFrame:
    """Map each frequent ``sku_id`` to ``stand_in``, the smallest SKU ID with the same 128-bit order set digest."""
    order = F.to_json(F.struct(*ORDER_COLUMNS))
    digest = F.struct(
        F.count("*").alias("orders"),
        *(F.bit_xor(F.xxhash64(F.lit(seed), order)) for seed in range(2)),
    )
    digests = stage_to_parquet(
        items.groupBy("sku_id")
        .agg(digest.alias("digest"))
        .filter(F.col("digest.orders") >= min_orders)
    )
    return digests.join(
        stage_to_parquet(
            digests.groupBy("digest").agg(F.min("sku_id").alias("stand_in"))
        ),
        "digest",
    ).drop("digest")


def _collect_sku_lists(items: DataFrame, *group_by: str) -> DataFrame:
    return items.groupBy(*group_by).agg(
        F.sort_array(F.collect_set("sku_id")).alias("skus")
    )


def _pairs_within_lists(sku_lists: DataFrame) -> DataFrame:
    remaining_skus = F.slice("skus", F.col("position") + 2, F.size("skus"))
    exploded = sku_lists.select("skus", F.posexplode("skus").alias("position", "sku_a"))
    return exploded.select("sku_a", F.explode(remaining_skus).alias("sku_b"))


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate cross-block pairs by replicating each block and joining it to the basket's earlier blocks."""
    earlier_block = F.explode(F.sequence(F.lit(0), F.col("block") - 1))
    replicated = blocks.filter("block > 0").select(
        "basket", earlier_block.alias("block"), F.col("skus").alias("others")
    )
    # Force a sort-merge join: the optimizer cannot estimate the replicated size and might otherwise broadcast it.
    return (
        replicated.join(blocks.hint("merge"), ["basket", "block"])
        .select("others", F.explode("skus").alias("one"))
        .select("one", F.explode("others").alias("other"))
        .select(
            F.least("one", "other").alias("sku_a"),
            F.greatest("one", "other").alias("sku_b"),
        )
    )


def _count_pairs_with_deferred_baskets(
    baskets: Baskets, stocking_items: DataFrame, min_orders: int
) -> DataFrame:
    """Return exact counts for at least the pairs that meet both SKUs' minimum support (``needed``).

    ``stocking_items`` is a subset of the bulk rows.
    """
    bulk = baskets.bulk
    largest_first = Window.partitionBy("sku_id").orderBy(F.desc("size"), "basket")
    deferred_items = stage_to_parquet(
        stocking_items.withColumn("place", F.row_number().over(largest_first))
        .filter(
            (F.col("place") < F.col("needed"))
            & (F.col("place") <= MAX_DEFERRED_BASKETS)
        )
        .select("basket", "sku_id")
    )
    pair_counts = replace(
        baskets, bulk=bulk.join(deferred_items, ["basket", "sku_id"], "left_anti")
    ).orders_per_pair()

    # The counts so far exclude baskets that were deferred for either SKU of a pair.
    deferred_by_sku = stage_to_parquet(
        deferred_items.groupBy("sku_id").agg(F.collect_list("basket").alias("baskets"))
    )
    candidates = eager_checkpoint(
        pair_counts.join(deferred_by_sku.toDF("sku_a", "held_a"), "sku_a", "left")
        .join(deferred_by_sku.toDF("sku_b", "held_b"), "sku_b", "left")
        .select(
            *_PAIR,
            "pair_orders",
            F.coalesce(F.array_union("held_a", "held_b"), F.array()).alias("unchecked"),
        )
        .filter(F.col("pair_orders") + F.size("unchecked") >= min_orders)
    )
    deferred_matches = (
        candidates.select(*_PAIR, F.explode("unchecked").alias("basket"))
        .join(
            bulk.withColumnRenamed("sku_id", "sku_a"), ["basket", "sku_a"], "left_semi"
        )
        .join(
            bulk.withColumnRenamed("sku_id", "sku_b"), ["basket", "sku_b"], "left_semi"
        )
        .select(*_PAIR, F.lit(1).alias("pair_orders"))
    )
    return (
        candidates.drop("unchecked")
        .union(deferred_matches)
        .groupBy(*_PAIR)
        .agg(*sum_columns("pair_orders"))
    )
