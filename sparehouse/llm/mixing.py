"""Weighted mixing of sources with exact word budgets.

Each source gets a word budget, which is filled with as many full epochs (passes over the source) as fit.
For the remainder, documents are ordered by hash and taken until their cumulative size reaches the budget.
Sorting and running totals are range-partitioned on that hash, so a large source is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.llm.texts import wrap_with_document_key, unwrap_rows, word_count
from sparehouse.operators.ranking import add_row_index, add_running_totals
from sparehouse.sources.scratch import stage_to_parquet


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus word count, with each source capped at ``max_epochs``.

    ``weights`` is either a mapping by source, where unlisted sources get zero, or a sequence assigned round-robin
    to the sources in code point order, nulls last. Any shortfall from a capped source is redistributed among the
    others by weight. ``seed`` controls which documents are sampled for the final partial epoch.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` and ``source`` for every row.

    Sizes are word counts. ``taken`` includes repeated epochs and sums to each source's target, rounded to a whole
    word. Null is treated as a separate source, null and empty texts have size 0, and duplicate rows are counted
    separately. Other columns are ignored.
    """
    plan = _allocate_word_budgets(_with_source_key(documents), config)
    return plan.select(
        "document.doc_id", "size", "source_size", "target", "taken", "origin.source"
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampled rows with all their columns, repeated according to ``plan_mix``.

    At most one row per source is truncated, after the word that fills the budget. Texts without words are
    dropped. Rows with the same id, source and text all take their other columns from one of those rows.
    """
    rows = _with_source_key(documents)
    join_keys = ["origin", "document"]
    plan = stage_to_parquet(
        _allocate_word_budgets(rows, config)
        .filter("taken > 0")
        .select(*join_keys, "size", "taken")
    )
    deduplicated = rows.withColumn(
        "copy", F.row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys))
    ).filter("copy = 1")
    epoch_rows = deduplicated.join(plan, join_keys).withColumn(
        "left", F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    )
    text = F.col("row.text")
    text = F.when(
        F.col("left") < F.col("size"), _truncate_to_words(text, F.col("left"))
    ).otherwise(text)
    return unwrap_rows(epoch_rows, F.col("row").withField("text", text))


def add_source_targets(
    sources: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` word count, given its ``source_size`` and ``weight``.

    This is water-filling: iteratively redistributing the excess converges to a single level of words per unit of
    weight for all uncapped sources. With sources sorted by the level at which they reach their cap, the final level
    is the maximum of the levels obtained by capping each prefix, so two running totals replace the iteration.
    """
    total_budget = sources.agg(F.sum("source_size") * scale).scalar()
    max_words = F.col("source_size") * float(max_epochs)
    running_totals = add_running_totals(
        sources.filter("weight > 0").withColumn(
            "runs_out", max_words / F.col("weight")
        ),
        ["runs_out", *sources.columns],
        {"supply": max_words, "weight": "weight"},
    )
    remaining_words = total_budget - (F.col("running_supply") - max_words)
    remaining_weight = (
        F.col("overall_weight") - F.col("running_weight") + F.col("weight")
    )
    level = (
        running_totals.select((remaining_words / remaining_weight).alias("level"))
        .agg(F.max("level"))
        .scalar()
    )
    return sources.withColumn(
        "target", F.least(max_words, F.zeroifnull(level) * F.col("weight"))
    )


def _with_source_key(documents: DataFrame) -> DataFrame:
    """Add document and source join keys. The source is wrapped in a struct to make joins null-safe."""
    return wrap_with_document_key(documents).withColumn(
        "origin", F.struct("row.source")
    )


def _allocate_word_budgets(rows: DataFrame, config: MixConfig) -> DataFrame:
    sample_hash = F.xxhash64(F.lit(config.seed), "document").alias("draw")
    tie_break = F.monotonically_increasing_id().alias("tie_break")
    sizes = stage_to_parquet(
        rows.select(
            "origin",
            "document",
            word_count("row.text").alias("size"),
            sample_hash,
            tie_break,
        )
    )
    sources = stage_to_parquet(
        _with_source_weights(
            sizes.groupBy("origin").agg(F.sum("size").alias("source_size")),
            config.weights,
        )
    )
    budget = F.least(
        F.floor(F.col("target") + 0.5),
        F.floor(F.col("source_size") * float(config.max_epochs)),
    )
    budgets = stage_to_parquet(
        add_source_targets(sources, config.scale, config.max_epochs).withColumn(
            "budget", budget
        )
    )

    running_totals = add_running_totals(
        sizes, ["draw", "tie_break"], {"size": "size"}, ["origin"]
    )
    full_epochs = F.zeroifnull(F.expr("budget div nullif(source_size, 0)"))
    remaining_budget = (
        F.col("budget")
        - full_epochs * F.col("source_size")
        - (F.col("running_size") - F.col("size"))
    )
    partial_epoch_words = F.least(F.greatest(remaining_budget, F.lit(0)), F.col("size"))
    return running_totals.join(budgets, "origin").withColumn(
        "taken", full_epochs * F.col("size") + partial_epoch_words
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("A mix needs at least one weight, and none below zero")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("origin.source").eqNullSafe(source), value)
            for source, value in zip(weights, values)
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    weight_index = (F.col("position") % len(values)).cast("int")
    return add_row_index(sources, [F.asc_nulls_last("origin.source")]).withColumn(
        "weight", F.get(F.lit(values), weight_index)
    )


def _truncate_to_words(text: Column, max_words: Column) -> Column:
    return F.array_join(
        F.slice(F.split(text, r"(?<=\S)(?=\s)"), 1, max_words.cast("int")), ""
    )
