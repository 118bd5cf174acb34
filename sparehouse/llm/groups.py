"""Helpers that handle data skew by splitting large groups into bounded-size chunks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparehouse.sources.scratch import stage_to_parquet

# Larger blocks reduce tile replication for skewed keys; smaller blocks balance the load more evenly.
BLOCK_TILES = 16


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_tiles(
    df: DataFrame, keys: Sequence[str], value_col: str, tile_rows: int
) -> DataFrame:
    """Collect each key's ``value_col`` values into ``members`` arrays (tiles) of up to roughly ``tile_rows`` values.

    ``tiles`` is the key's tile count and ``tile`` is the tile index. Values are assigned to tiles by hash, so they
    must be unique within a key. ``df`` is evaluated twice.
    """
    skewed_keys = stage_to_parquet(
        df.groupBy(*keys).count().filter(F.col("count") > tile_rows)
    )
    num_tiles = F.coalesce(F.ceil(F.col("count") / tile_rows), F.lit(1))
    return (
        df.join(skewed_keys, list(keys), "left")
        .groupBy(
            *keys,
            num_tiles.alias("tiles"),
            F.pmod(F.xxhash64(value_col), num_tiles).alias("tile"),
        )
        .agg(F.collect_list(value_col).alias("members"))
    )


def join_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join two ``build_tiles`` outputs, returning every tile pair per key as ``left`` and ``right`` structs.

    Joining on the key alone would send all pairs for a skewed key to one task, and tiles are too small to trigger
    AQE skew handling. Instead, the pairs are split into a grid of ``BLOCK_TILES`` by ``BLOCK_TILES`` blocks, and the
    join key is salted with the block. Tiles of non-skewed keys are not replicated. Both inputs are evaluated twice.
    """

    def count_skewed_blocks(tiles: DataFrame, side: str) -> DataFrame:
        num_blocks = F.ceil(F.max("tiles") / BLOCK_TILES).alias(f"{side}_blocks")
        return tiles.filter(F.col("tiles") > BLOCK_TILES).groupBy(*keys).agg(num_blocks)

    block_counts = stage_to_parquet(
        count_skewed_blocks(left, "left").join(
            count_skewed_blocks(right, "right"), list(keys), "full"
        )
    )

    def salt_tiles(tiles: DataFrame, side: str, other_side: str) -> DataFrame:
        num_blocks, num_other_blocks = (
            F.coalesce(f"{name}_blocks", F.lit(1)) for name in (side, other_side)
        )
        tiles_with_counts = tiles.select(*keys, F.struct("*").alias(side)).join(
            block_counts, list(keys), "left"
        )
        block = (F.col(side)["tile"] % num_blocks).alias(f"{side}_block")
        return tiles_with_counts.select(
            *keys,
            side,
            block,
            F.explode(F.sequence(F.lit(0), num_other_blocks - 1)).alias(
                f"{other_side}_block"
            ),
        )

    return salt_tiles(left, "left", "right").join(
        salt_tiles(right, "right", "left"), [*keys, "left_block", "right_block"]
    )


def number_rows_by_group(
    df: DataFrame, kind: str, id_cols: Sequence[str], column: str
) -> DataFrame:
    """Assign consecutive zero-based row numbers across all rows, ordered by the grouping column ``kind``.

    ``kind`` must have low cardinality but may be skewed, since each group is salted by the hash of ``id_cols``.
    The two broadcast tables have at most one row per group plus one per shuffle partition. ``df`` is evaluated
    several times and shuffled once.
    """
    group_fraction = F.col("count") / F.sum("count").over(Window.partitionBy())
    num_slices = F.ceil(group_fraction * shuffle_partitions(df.sparkSession)).alias(
        "_slices"
    )
    salted = df.join(
        F.broadcast(df.groupBy(kind).count().select(kind, num_slices)), kind
    )
    salted = salted.withColumn("_slice", F.pmod(F.xxhash64(*id_cols), F.col("_slices")))

    start_offset = F.sum("count").over(Window.orderBy(kind, "_slice")) - F.col("count")
    slice_offsets = (
        salted.groupBy(kind, "_slice")
        .count()
        .select(kind, "_slice", start_offset.alias("_start"))
    )
    index_in_slice = (
        F.row_number().over(Window.partitionBy(kind, "_slice").orderBy(*id_cols)) - 1
    )
    with_offsets = salted.join(F.broadcast(slice_offsets), [kind, "_slice"])
    return with_offsets.select(
        *df.columns, (F.col("_start") + index_in_slice).alias(column)
    )
