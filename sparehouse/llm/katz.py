"""Document scoring with a Katz backoff model (Katz, 1987) fitted on all training texts, without n-gram pruning.

The probability of an observed n-gram is its Good-Turing discounted count divided by its context total. An unseen
n-gram gets the next lower-order probability times its context's backoff weight, which normalizes each context's
distribution to exactly one. The mass discounted from unigrams is assigned to a single unknown word.

The model tables are sharded. During scoring, each block of documents looks up its distinct n-grams and contexts
in the shards, then applies backoff per token.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.llm.shards import (
    distinct,
    sharded_lookup,
    read_lookup_results,
    reduce_by_shard,
)
from sparehouse.llm.word_ids import (
    BLOCK_SPARK_CONF,
    Block,
    EncodedCorpus,
    Vocabulary,
    encode_corpus,
)
from sparehouse.session import override_settings
from sparehouse.sources.scratch import (
    write_and_reload,
    stage_to_parquet,
    new_staging_path,
    staging_scope,
)

ORDER = 2
# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# (table kind, n-gram order), where the kind is "counts" or "contexts".
TableName = tuple[str, int]

_SCORES_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing parameters shared by all tasks. ``cuts[n][r]`` is the discount subtracted from an n-gram count r."""

    tokens: int
    words: int
    cuts: dict[int, list[float]]
    unigram_total: int
    unknown_mass: float

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts - np.take(self.cuts[order], counts, mode="clip")

    def probabilities(
        self, order: int, lookups: Mapping[TableName, np.ndarray]
    ) -> np.ndarray:
        """Compute each token's probability given the previous ``order`` - 1 tokens from the table lookup results."""
        (counts,) = lookups["counts", order]
        if order == 1:
            return (
                np.where(counts > 0, self.discounted(1, counts), self.unknown_mass)
                / self.unigram_total
            )
        totals, weights = lookups["contexts", order]
        backoff_probs = np.where(
            totals > 0, weights.view(float), 1
        ) * self.probabilities(order - 1, lookups)
        return np.where(
            counts > 0,
            self.discounted(order, counts) / np.maximum(totals, 1),
            backoff_probs,
        )


@dataclass(frozen=True)
class KatzModel:
    """Materialized model tables for orders 2 and up, keyed by word ids ``w1``, ``w2`` and so on.

    ``tables["counts", n]`` holds each n-gram's ``count``, and ``tables["contexts", n]`` holds the ``total`` and
    ``backoff`` weight of each context of n - 1 words.
    """

    vocabulary: Vocabulary
    tables: dict[TableName, DataFrame]
    smoothing: SmoothingParams

    def score(self, documents: DataFrame) -> DataFrame:
        """Encode documents with this model's vocabulary and score them with ``score_corpus``."""
        return self.score_corpus(encode_corpus(documents, False, self.vocabulary))

    def score_corpus(self, corpus: EncodedCorpus) -> DataFrame:
        """Score a corpus encoded with this model's vocabulary.

        Returns one row per document, including duplicates and null ids. ``score`` is the log10 probability of the
        whole text, and ``base_score`` is the same under an add-half unigram model of the ``train_tokens`` training
        tokens. ``n_known`` counts how many of its ``n_tokens`` tokens occur in training, and ``trains`` flags
        training documents. An empty or null text consists of only the end-of-text token.
        """
        spark = corpus.blocks.sparkSession
        path, lookup_results = new_staging_path(spark), []
        with override_settings(spark, BLOCK_SPARK_CONF), staging_scope(spark):
            for table, entries in self.tables.items():
                result = sharded_lookup(
                    entries,
                    _key_width(table),
                    corpus.blocks,
                    partial(_distinct_lookup_keys, table),
                    corpus.shards,
                )
                lookup_results.append(
                    stage_to_parquet(result, "none").withColumn(
                        "table", F.lit(len(lookup_results))
                    )
                )
            by_block = corpus.blocks.groupBy("block").cogroup(
                reduce(DataFrame.union, lookup_results).groupBy("address")
            )
            score_block = partial(
                _score_block, list(self.tables), self.smoothing, corpus.shards
            )
            return write_and_reload(
                by_block.applyInArrow(
                    lambda block, packets: score_block(block, packets), _SCORES_SCHEMA
                ),
                path,
            )


def fit_katz(corpus: EncodedCorpus, order: int = ORDER) -> KatzModel:
    """Count all n-grams of the training texts up to ``order`` words, and store them with their backoff weights.

    Texts are not deduplicated. Without training texts, every token is unknown and has probability 1.
    """
    if order < 2:
        raise ValueError("A backoff model needs an order of 2 or more")
    spark = corpus.blocks.sparkSession
    with override_settings(spark, BLOCK_SPARK_CONF):
        discounts = {
            1: good_turing_discounts(_counts_of_counts(corpus.vocabulary.words))
        }
        tables = {}
        num_tokens, total, unknown_mass, vocab_size = corpus.vocabulary.words.agg(
            *_context_aggregates(discounts[1]), F.count("*")
        ).first()
        for n in range(2, order + 1):
            counts = stage_to_parquet(_count_ngrams(corpus, n), "zstd")
            discounts[n] = good_turing_discounts(_counts_of_counts(counts))
            tables["counts", n] = counts.drop("shorter_count")
            tables["contexts", n] = stage_to_parquet(
                _build_context_table(
                    counts, n, discounts, tables.get(("contexts", n - 1), total)
                ),
                "zstd",
            )
    return KatzModel(
        corpus.vocabulary,
        tables,
        SmoothingParams(num_tokens, vocab_size, discounts, total, unknown_mass),
    )


def good_turing_discounts(counts_of_counts: Mapping[int, int]) -> list[float]:
    """Return Katz discounts for counts 0 to ``MAX_DISCOUNTED_COUNT`` + 1, given the number of n-grams per count.

    The first and last discounts are zero. Duplicate texts and tiny corpora can push an estimate outside the open
    interval (0, count). Those counts fall back to the absolute discount of Ney, Essen and Kneser.
    """
    n = [counts_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
    fallback = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    cutoff_ratio = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1] if n[1] else 1
    discounts = []
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        discount = (
            (count - (count + 1) * n[count + 1] / n[count]) / (1 - cutoff_ratio)
            if n[count] and cutoff_ratio < 1
            else 0
        )
        discounts.append(discount if 0 < discount < count else fallback)
    return [0.0, *discounts, 0.0]


def _word_columns(count: int) -> list[str]:
    return [f"w{position}" for position in range(1, count + 1)]


def _counts_of_counts(counts: DataFrame) -> dict[int, int]:
    rare_ngrams = counts.filter(F.col("count") <= MAX_DISCOUNTED_COUNT + 1)
    return dict(rare_ngrams.groupBy("count").agg(F.count("*")).collect())


def _discount_for_count(discounts: list[float], count_col: str) -> Column:
    return F.get(
        F.lit(discounts), F.least(count_col, F.lit(len(discounts) - 1)).cast("int")
    )


def _context_aggregates(discounts: list[float]) -> list[Column]:
    """Return aggregates for a context's observed count, total and discounted mass.

    A context with no discounted counts gets a pseudocount of one to reserve mass for backoff.
    """
    observed_count = F.zeroifnull(F.sum("count"))
    discounted_mass = F.zeroifnull(F.sum(_discount_for_count(discounts, "count")))
    pseudocount = (discounted_mass == 0).cast("long")
    return [
        observed_count.alias("seen"),
        (observed_count + pseudocount).alias("total"),
        (discounted_mass + pseudocount).alias("freed"),
    ]


def _build_context_table(
    counts: DataFrame,
    order: int,
    discounts: dict[int, list[float]],
    lower_order: DataFrame | int,
) -> DataFrame:
    """Compute each context's total and backoff weight.

    The weight is the context's discounted mass divided by the lower-order probability mass of its unseen words.
    """
    context_cols = _word_columns(order - 1)
    lower_order_aggs = [
        F.sum("shorter_count").alias("covered"),
        F.sum(_discount_for_count(discounts[order - 1], "shorter_count")).alias("cut"),
    ]
    sums = counts.groupBy(*context_cols).agg(
        *_context_aggregates(discounts[order]), *lower_order_aggs
    )
    if isinstance(lower_order, DataFrame):
        sums = stage_to_parquet(sums).join(
            lower_order.drop("backoff").toDF(*context_cols[1:], "shorter_total"),
            context_cols[1:],
        )
    else:
        sums = sums.withColumn("shorter_total", F.lit(lower_order))
    return sums.selectExpr(
        *context_cols,
        "total",
        "freed / total * shorter_total / (shorter_total - covered + cut) backoff",
    )


def _count_ngrams(corpus: EncodedCorpus, order: int) -> DataFrame:
    """Return each n-gram's ``count``, and the count of its (n - 1)-word suffix as ``shorter_count``.

    Unigram suffix counts are carried over from the block. Longer suffixes are counted per shard, since all n-grams
    that share one are co-located.
    """

    def count_block(row: pa.StructScalar) -> np.ndarray:
        block = Block(row)
        ngrams = block.ngrams(order).compress(
            np.repeat(block.trains, block.lengths), axis=1
        )
        unique_indices, inverse = distinct(ngrams)
        ngrams = ngrams.take(unique_indices, axis=1)
        return np.vstack(
            [
                block.ids[ngrams],
                np.bincount(inverse),
                block.counts[ngrams[-1]] * (order == 2),
            ]
        )

    def count_shard(_: int, records: np.ndarray) -> np.ndarray:
        unique_indices, inverse = distinct(records[:order])
        table = records.take(unique_indices, axis=1)
        table[order] = np.bincount(inverse, records[order])
        if order > 2:
            suffix_ids = distinct(table[1:order])[1]
            table[order + 1] = np.bincount(suffix_ids, table[order])[suffix_ids]
        return table

    column_names = [*_word_columns(order), "count", "shorter_count"]
    return reduce_by_shard(
        corpus.blocks, count_block, order, count_shard, column_names, corpus.shards
    )


def _key_width(table: TableName) -> int:
    kind, order = table
    return order - 1 if kind == "contexts" else order


def _build_lookup_keys(table: TableName, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct lookup keys for a table, and each token's index into those keys."""
    keys = block.ngrams(table[1])[: _key_width(table)]
    if len(keys) == 1:
        return block.ids[None], keys[0]
    unique_indices, inverse = distinct(keys)
    return block.ids[keys.take(unique_indices, axis=1)], inverse


def _distinct_lookup_keys(table: TableName, row: pa.StructScalar) -> np.ndarray:
    return _build_lookup_keys(table, Block(row))[0]


def _score_block(
    tables: list[TableName],
    smoothing: SmoothingParams,
    shards: int,
    rows: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    (block,) = map(Block, rows.to_struct_array())
    counts = block.counts[block.tokens]
    lookups = {("counts", 1): counts[None]}
    for table_index, table in enumerate(tables):
        keys, key_indices = _build_lookup_keys(table, block)
        packets = answers["packet"].filter(answers["table"].to_numpy() == table_index)
        lookups[table] = read_lookup_results(keys, packets, shards).take(
            key_indices, axis=1
        )

    unigram_probs = (counts + 0.5) / (smoothing.tokens + 0.5 * (smoothing.words + 1))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trains": block.trains,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts > 0, block.starts, dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), smoothing.tokens),
            "base_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
            "score": np.add.reduceat(
                np.log10(smoothing.probabilities(max(smoothing.cuts), lookups)),
                block.starts,
            ),
        }
    )
