"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparehouse.sources.scratch import stage_to_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another in the two-column ``edge_list``.

    Each component is labelled with one of its nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): in each iteration, every node merges into the lowest-hash node among itself and its
    neighbours. The graph shrinks by a constant factor on average, so even a long chain converges in a
    logarithmic number of iterations, and no step collects a node's neighbours or a component's members.
    """
    edges = stage_to_parquet(_to_undirected(edge_list.toDF("a", "b")))
    merge_history = []
    for seed in count():
        merge_targets = stage_to_parquet(_find_merge_targets(edges, seed))
        merge_history.append(merge_targets)
        edges = stage_to_parquet(
            _to_undirected(
                _relabel(_relabel(edges, "a", merge_targets), "b", merge_targets)
            )
        )
        if edges.isEmpty():
            break

    # Propagate labels back from the last (smallest) iteration to keep all but the final join small.
    labels = merge_history.pop()
    while merge_history:
        labels = _relabel(merge_history.pop(), "component", labels)
    return labels


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("priority"),
            F.col(column).alias("node"),
        )
        for column in "ab"
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("preferred"),
        )
        .groupBy("node")
        .agg(F.min("preferred").node.alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled_df = df.join(labels.toDF(column, "label"), column, "left")
    return labelled_df.withColumn(column, F.coalesce("label", column)).select(
        *df.columns
    )
