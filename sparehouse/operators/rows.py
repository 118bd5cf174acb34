"""DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per task
    before the shuffle.
    """
    other_cols = [
        column for column in df.columns if column not in (*key_cols, *order_by)
    ]
    latest = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("last")
    )
    return latest.select(*key_cols, "last.*").select(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on nullable keys, such as the category, so that null matches null."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def create_lookup_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small lookup table. Passing it as Arrow embeds it in the plan, so no task needs a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row, strict=True)) for row in rows])
    )


def find_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each row once per SQL condition it matches, with the condition's name as ``rule``."""
    conditions = {name: F.expr(condition) for name, condition in rules.items()}
    violated_rules = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return (
        df.filter(reduce(or_, conditions.values()))
        .withColumn("rule", F.explode(violated_rules))
        .dropna(subset=["rule"])
    )
