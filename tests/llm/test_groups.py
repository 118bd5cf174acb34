"""Tests for splitting skewed groups into tiles and joining the tiles in blocks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparehouse.llm.groups import BLOCK_TILES, join_tiles, build_tiles


def build_skewed_tiles(spark, num_rows):
    """Build tiles where a third of the rows share hot key 0 and the rest have unique keys."""
    df = spark.range(num_rows).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    return build_tiles(df, ["key"], "id", tile_rows=4)


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(900, 600), (900, 30), (30, 900), (0, 900)]
)
def test_joins_each_tile_pair_with_same_key_exactly_once(
    spark, cluster_like, left_rows, right_rows
):
    left = build_skewed_tiles(spark, left_rows)
    right = build_skewed_tiles(spark, right_rows)
    right_tiles = right.collect()
    expected = [
        (a.key, a.tile, b.tile)
        for a in left.collect()
        for b in right_tiles
        if a.key == b.key
    ]
    actual = (
        join_tiles(left, right, ["key"])
        .select("key", "left.tile", "right.tile")
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_hot_key_pairs_are_distributed_across_partitions_in_bounded_blocks(
    spark, cluster_like
):
    tiles = build_skewed_tiles(spark, 1800)
    pairs = join_tiles(tiles, tiles, ["key"]).select(
        "key", "left_block", "right_block", F.spark_partition_id()
    )
    hot_key_pairs = [row for row in pairs.collect() if row.key == 0]
    assert max(Counter(row[1:3] for row in hot_key_pairs).values()) <= BLOCK_TILES**2
    assert (
        max(Counter(row[3] for row in hot_key_pairs).values()) < len(hot_key_pairs) / 2
    )
