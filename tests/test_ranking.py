import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sparehouse.operators import keys
from sparehouse.operators.ranking import (
    MIN_HOT_ROWS,
    count_below,
    add_row_index,
    add_running_sum,
    add_running_totals,
)
from sparehouse.schemas import SALES
from sparehouse.session import override_settings
from tests.support import collect_as_text, make_df

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where most rows share one group key and most of those tie on points."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN string(id % 400) END AS team",
        "CASE WHEN id % 7 < 4 THEN 0 WHEN id % 7 < 6 THEN hash(id) % 50 END AS points",
    )


@pytest.mark.parametrize("group_by", [[], ["team"]])
@pytest.mark.parametrize("partitions", ["1", "13"])
def test_running_totals_match_window_functions(spark, skewed, group_by, partitions):
    partition_clause = "PARTITION BY team" if group_by else ""
    expected = skewed.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY points DESC, id)",
        f"count(*) OVER ({partition_clause})",
        f"sum(coalesce(points, 0)) OVER ({partition_clause} ORDER BY points DESC, id)",
        f"sum(coalesce(points, 0)) OVER ({partition_clause})",
    )
    with override_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        actual = add_running_totals(
            skewed,
            [F.desc("points"), "id"],
            {"rank": F.lit(1), "points": "points"},
            group_by,
        )
        assert actual.orderBy("id").collect() == expected.orderBy("id").collect()


@pytest.mark.parametrize("hot_rows", [50, 3 * MIN_HOT_ROWS])
def test_running_sum_matches_window_function_with_or_without_hot_key(spark, hot_rows):
    df = spark.range(hot_rows + 2000).selectExpr(
        "id",
        f"if(id < {hot_rows}, -1, id % 700) AS team",
        "nullif(hash(id) % 5, 3) AS points",
    )
    expected = df.selectExpr(
        "*", "sum(coalesce(points, 0)) OVER (PARTITION BY team ORDER BY id DESC)"
    )
    actual = add_running_sum(
        df, [F.desc("id")], "points", group_sizes=df.groupBy("team").count()
    )
    assert actual.orderBy("id").collect() == expected.orderBy("id").collect()


def test_row_index_distributes_hot_key_across_partitions(skewed):
    indexed_df = add_row_index(skewed, ["team", "id"])
    sorted_rows = indexed_df.orderBy("team", "id").select("position").collect()
    assert [row.position for row in sorted_rows] == list(range(3000))
    assert (
        max(
            row["count"]
            for row in indexed_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1000
    )


def test_count_below_sorts_nulls_first_and_groups_ties(spark):
    df = spark.sql("SELECT 'g' AS team, explode(array(5, NULL, 5, 2, 9)) AS points")
    ranked_df = count_below(df, "points", ["team"]).orderBy("below")
    assert collect_as_text(ranked_df) == ["g None 0 5", "g 2 1 5", "g 5 2 5", "g 9 4 5"]


def test_long_ids_are_not_truncated(spark):
    ids = keys.assign_ids(spark.range(3), [F.desc("id")], "100%'", width=2, start=98)
    assert collect_as_text(ids.orderBy("id")) == [
        "0 100%'100",
        "1 100%'99",
        "2 100%'98",
    ]


@pytest.mark.parametrize(
    ("rate", "size"), [(0.05, 5), (0.29, 29), (0.009, 0), (0.9, 60)]
)
def test_sample_has_exactly_the_smallest_digests(spark, rate, size):
    lines = [(f"T{i}", int(i < 60)) for i in range(100)]
    keys_by_digest = sorted(
        (key for key, _ in lines[:60]),
        key=lambda key: hashlib.md5(f"42:{key}".encode()).digest(),
    )
    random.Random(size).shuffle(lines)
    sample = keys.sample_shipped_lines(
        make_df(spark, SALES, "transaction_id units_shipped", *lines), rate
    )
    assert sorted(collect_as_text(sample, "transaction_id")) == sorted(
        keys_by_digest[:size]
    )


def test_sample_is_complete_when_all_digests_are_large(spark):
    digests = sorted(
        (hashlib.md5(f"42:T{i}".encode()).digest(), f"T{i}") for i in range(2000)
    )
    lines = [(key, 1) for _, key in digests[-200:]]
    sample = keys.sample_shipped_lines(
        make_df(spark, SALES, "transaction_id units_shipped", *lines)
    )
    assert sorted(collect_as_text(sample, "transaction_id")) == sorted(
        key for key, _ in lines[:10]
    )
