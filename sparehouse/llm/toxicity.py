"""Score toxicity with two Kneser-Ney bigram models, one for toxic texts and one for ordinary texts.

Independently trained models differ randomly on every rare word, and that noise outweighs the few informative words.
Both models therefore start from the pooled counts of all labelled texts. Each n-gram is interpolated towards its
class-specific counts by the posterior probability that it is toxic, and the discounted mass backs off to the pooled
continuation counts. Evidence is measured in distinct preceding words, so duplicate texts do not inflate it.

In highly inflected languages, most forms of a toxic word never appear in the labelled data. Long words are therefore
predicted in two steps, first the stem and then the word given the stem, so rare forms share their stem's counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise, repeat, starmap
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import ColumnOrName
from sparehouse.llm.texts import split_batches, text_or_empty
from sparehouse.operators.ranking import add_running_totals
from sparehouse.session import run_concurrently
from sparehouse.sources.scratch import stage_to_parquet, staging_scope

THRESHOLD = 0.5
MAX_CHARS = 12_000_000
DISCOUNT = 0.75

# Truncating words to five letters is a language-independent stemmer (McNamee, Nicholas and Mayfield, 2009).
STEM_LETTERS = 5

# Assumed frequency multiplier for toxic n-grams in toxic texts, and the priors that a word or bigram is toxic.
TOXIC_FACTOR = 50
TOXIC_WORD_SHARE = 2e-3
TOXIC_PAIR_SHARE = 1e-4

# Log-likelihood ratios are normalized per 100 words and stems, smoothed by adding this many neutral words per text.
NEUTRAL_WORDS = 50

_CLASSES = ("toxic", "ordinary")
_MIN_CHARS_PER_TEXT = 100
_CALIBRATION_FOLDS = 4
_CHUNK_BYTES = 1 << 20
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """Lookup tables for both language models, and the linear calibration from log-likelihood ratio to log-odds."""

    tables: Broadcast
    slope: float
    intercept: float

    def probability(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text would be labelled toxic. Null is scored as an empty string."""
        return _logistic(
            _log_likelihood_ratio(self.tables, text) * self.slope + self.intercept
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 at or above the threshold) to every row, without a shuffle."""
        scored_df = documents.withColumn("score", self.probability("text"))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= THRESHOLD).cast("int")
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return documents.where(self.probability("text") < threshold)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_chars: int = MAX_CHARS
) -> ToxicityModel:
    """Fit both models on the documents whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    Whole texts are sampled by hash, up to ``max_chars`` characters per class. This bounds the size of the tables,
    which are collected and broadcast. Scores are calibrated on a 25% holdout using models trained on the rest.
    Null labels and ids are ignored, and an id with multiple labels takes the maximum. If there are no toxic
    examples, no text reaches the threshold.
    """
    spark = documents.sparkSession
    with staging_scope(spark):
        sample = stage_to_parquet(_draw_sample(documents, labels, max_chars))
        train_sets = {"whole": sample, "trial": sample.where("NOT calibrates")}
        tables = run_concurrently(
            spark,
            lambda name: spark.sparkContext.broadcast(_fit_tables(train_sets[name])),
            train_sets,
        )
        ratio = _log_likelihood_ratio(
            tables["trial"], F.when(F.col("calibrates"), F.col("text"))
        ).alias("ratio")
        calibration_data = (
            sample.select("toxic", "population", "calibrates", ratio)
            .toArrow()
            .to_pandas()
        )
    tables["trial"].unpersist()
    return ToxicityModel(tables["whole"], *_calibrate(calibration_data))


def _draw_sample(documents: DataFrame, labels: DataFrame, max_chars: int) -> DataFrame:
    """Sample up to ``max_chars`` per class. Counting a minimum size per text also bounds the ids broadcast."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
        .dropna()
    )
    char_count = F.sum(F.greatest(F.length("text"), F.lit(_MIN_CHARS_PER_TEXT))).alias(
        "chars"
    )
    doc_sizes = (
        documents.groupBy("doc_id").agg(char_count).where(F.col("chars") <= max_chars)
    )
    labelled_df = stage_to_parquet(
        doc_sizes.join(doc_labels, "doc_id").withColumn("draw", F.xxhash64("doc_id"))
    )
    running_totals = add_running_totals(
        labelled_df, ["draw"], {"chars": "chars", "texts": F.lit(1)}, ["toxic"]
    )
    sampled_ids = running_totals.where(F.col("running_chars") <= max_chars).select(
        "doc_id",
        "toxic",
        F.col("overall_texts").alias("population"),
        (F.col("running_texts") % _CALIBRATION_FOLDS == 0).alias("calibrates"),
    )
    return documents.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")


def _hash_text_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of texts, yield the stem and word hashes and the indices of the text boundary markers.

    A word is a lowercased run of letters and digits. It is preceded by its stem unless the two are identical.
    """
    for chunk in split_batches([pa.record_batch([texts], ["text"])], _CHUNK_BYTES):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(chunk["text"]), r"[^\pL\pN\pM\x00-\x7f]", " "
        )
        cleaned = (
            text.translate(_PUNCTUATION_TO_SPACE)
            for text in normalized.cast(pa.large_binary()).to_pylist()
        )
        delimited = pa.array(
            [b" . ".join([b"", *cleaned, b""]).strip()], pa.large_binary()
        ).view(pa.large_string())
        words = pc.ascii_split_whitespace(delimited).flatten().dictionary_encode()
        vocabulary = words.dictionary
        word_ids = words.indices.to_numpy()
        stems = pc.utf8_slice_codeunits(vocabulary, 0, STEM_LETTERS)
        vocab_hashes = np.column_stack(
            [_hashes(stems, seed=1), _hashes(vocabulary, seed=0)]
        )
        keep_mask = np.column_stack(
            [pc.not_equal(stems, vocabulary), np.ones(len(stems), bool)]
        )
        hashes = vocab_hashes.take(word_ids, axis=0)[keep_mask.take(word_ids, axis=0)]
        yield hashes, np.flatnonzero(hashes == hashes[0])


def _hashes(words: pa.Array, seed: int) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded, repeat(seed)), np.uint64, len(words)
    ).view(np.int64)


def _pair_counts(sample: DataFrame) -> DataFrame:
    """Count the occurrences and distinct preceding words of each bigram, per class."""

    @F.arrow_udf("array<long>")
    def hash_words(texts: pa.Array) -> pa.Array:
        text_hashes = [
            hashes[start : end + 1]
            for hashes, boundaries in _hash_text_batches(texts)
            for start, end in pairwise(boundaries)
        ]
        return pa.array(text_hashes, pa.list_(pa.int64()))

    hashed_df = sample.select("toxic", hash_words(text_or_empty("text")).alias("words"))
    trigrams = F.expr(
        "transform(sequence(1, size(words) - 1), "
        "at -> struct(get(words, at - 2) AS earlier, words[at - 1] AS previous, words[at] AS word))"
    )
    trigram_counts = (
        hashed_df.select("toxic", F.inline(trigrams))
        .groupBy("toxic", "earlier", "previous", "word")
        .count()
    )
    class_filters = dict(zip(_CLASSES, (F.col("toxic"), ~F.col("toxic"))))
    return trigram_counts.groupBy("previous", "word").agg(
        *(
            F.sum(F.col("count") * in_class.cast("int")).alias(f"{name}_count")
            for name, in_class in class_filters.items()
        ),
        *(
            F.count_if(in_class).alias(f"{name}_contexts")
            for name, in_class in class_filters.items()
        ),
    )


def _fit_tables(sample: DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Fit the per-class unigram probabilities and backoff weights, and the discounted bigram probabilities."""
    bigrams = stage_to_parquet(_pair_counts(sample))
    continuations = (
        F.count_if(F.col(f"{name}_count") > 0).alias(f"{name}_count")
        for name in _CLASSES
    )
    words = stage_to_parquet(bigrams.groupBy("word").agg(*continuations))
    totals = (F.zeroifnull(F.sum(f"{name}_count")) for name in _CLASSES)
    toxic_total, ordinary_total, vocab_size = words.agg(*totals, F.count("*")).first()
    toxic_share = (toxic_total + 1) / (toxic_total + ordinary_total + 2)

    words = words.withColumn(
        "belief", _toxic_posterior("count", toxic_share, TOXIC_WORD_SHARE)
    )
    posterior = F.greatest(
        "belief", _toxic_posterior("contexts", toxic_share, TOXIC_PAIR_SHARE)
    )
    bigrams = bigrams.join(words.select("word", "belief"), "word").withColumn(
        "belief", posterior
    )
    # Singleton bigrams contribute all their mass to the backoff, which prunes most bigrams from the table.
    bigrams = stage_to_parquet(
        bigrams.select("previous", "word", *_blended_counts(toxic_share, min_count=2))
    )
    sums = (F.sum(column).alias(f"all_{column}") for column in bigrams.columns[2:])
    context_totals = stage_to_parquet(bigrams.groupBy("previous").agg(*sums))

    discounted_probs = (
        F.zeroifnull(F.try_divide(f"{name}_kept", f"all_{name}_mass")).alias(name)
        for name in _CLASSES
    )
    bigram_table = (
        bigrams.where("toxic_kept + ordinary_kept > 0")
        .join(context_totals, "previous")
        .select("previous", "word", *discounted_probs)
    )
    bigram_table = bigram_table.toArrow().to_pandas()
    bigram_table.index = _pair_keys(
        bigram_table.pop("previous").to_numpy(), bigram_table.pop("word").to_numpy()
    )

    unigrams = words.select(
        "word",
        F.expr("toxic_count + ordinary_count AS shared"),
        *_blended_counts(toxic_share),
    )
    unigram_counts = (
        unigrams.join(context_totals.withColumnRenamed("previous", "word"), "word")
        .toArrow()
        .to_pandas()
    )
    return (
        _word_table(
            unigram_counts.set_index("word").sort_index(),
            toxic_total + ordinary_total + (vocab_size + 1) / 2,
        ),
        bigram_table,
    )


def _toxic_posterior(column_suffix: str, toxic_share: float, prior: float) -> Column:
    """Return the posterior probability that an n-gram is toxic, given its counts in each class."""
    toxic, ordinary = (F.col(f"{name}_{column_suffix}") for name in _CLASSES)
    log_ratio = toxic * log(TOXIC_FACTOR) - (toxic + ordinary) * log(
        toxic_share * TOXIC_FACTOR + 1 - toxic_share
    )
    return _logistic(log_ratio + log(prior))


def _blended_counts(toxic_share: float, min_count: int = 1) -> Iterator[Column]:
    """Interpolate pooled and rescaled class counts, yielding each class's ``mass`` and discounted mass (``kept``)."""
    posterior = F.col("belief")
    pooled_count = F.col("toxic_count") + F.col("ordinary_count")
    for name, class_share in zip(_CLASSES, (toxic_share, 1 - toxic_share)):
        mass = (
            posterior * F.col(f"{name}_count") / class_share
            + (1 - posterior) * pooled_count
        )
        discounted_mass = F.greatest(
            mass - DISCOUNT * (posterior / class_share + 1 - posterior), F.lit(0.0)
        )
        yield mass.alias(f"{name}_mass")
        yield F.when(pooled_count >= min_count, discounted_mass).otherwise(0.0).alias(
            f"{name}_kept"
        )


def _word_table(counts: pd.DataFrame, pooled_total: float) -> pd.DataFrame:
    """Build unigram probabilities, then backoff weights. Out-of-vocabulary lookups (index -1) use the last row."""
    counts = counts.reindex([*counts.index, 0], fill_value=0)
    pooled_probs = (counts["shared"] + 0.5) / pooled_total
    table = {}
    for name in _CLASSES:
        discounted_probs = (
            counts[f"{name}_kept"] / counts[f"{name}_mass"].sum()
        ).fillna(0)
        table[name] = discounted_probs + (1 - discounted_probs.sum()) * pooled_probs
    for name in _CLASSES:
        table[f"{name}_backoff"] = 1 - (
            counts[f"all_{name}_kept"] / counts[f"all_{name}_mass"]
        ).fillna(0)
    return pd.DataFrame(table)


def _pair_keys(previous_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return previous_hashes * np.int64(1_000_003) + word_hashes


def word_probabilities(
    unigrams: pd.DataFrame, bigrams: pd.DataFrame, hashes: np.ndarray
) -> np.ndarray:
    """Return P(word | previous word) under both models for every hashed word except the first."""
    unigram_rows = unigrams.to_numpy()[unigrams.index.get_indexer(hashes)]
    probabilities = unigram_rows[:-1, 2:] * unigram_rows[1:, :2]
    bigram_indices = bigrams.index.get_indexer(_pair_keys(hashes[:-1], hashes[1:]))
    probabilities[bigram_indices >= 0] += bigrams.to_numpy()[
        bigram_indices[bigram_indices >= 0]
    ]
    return probabilities


def _log_likelihood_ratio(tables: Broadcast, text: ColumnOrName) -> Column:
    def score_chunk(hashes: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        p_toxic, p_ordinary = word_probabilities(*tables.value, hashes).T
        return (
            100
            * np.add.reduceat(np.log(p_toxic / p_ordinary), boundaries[:-1])
            / (np.diff(boundaries) + NEUTRAL_WORDS)
        )

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            chain.from_iterable(starmap(score_chunk, _hash_text_batches(texts))),
            pa.float64(),
        )

    return score_texts(text_or_empty(text))


def _calibrate(sample: pd.DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of the label on the ratio, reweighting classes to their population proportions.

    An L2 penalty shrinks the slope towards 1 and the intercept towards the prior log-odds, the defaults with no data.
    """
    class_sizes = sample.groupby("toxic")["population"].max()
    prior = np.array(
        [1.0, log((class_sizes.get(True, 0) + 0.5) / (class_sizes.get(False, 0) + 1))]
    )
    holdout = sample[sample["calibrates"]]
    weights = holdout["population"] / holdout.groupby("toxic")["population"].transform(
        "size"
    )
    weights = (weights / weights.mean()).to_numpy(float)
    features = np.column_stack([holdout["ratio"], np.ones(len(holdout))])

    # Using an upper bound on the Hessian guarantees that steps never overshoot (Böhning and Lindsay, 1988).
    inv_hessian_bound = np.linalg.inv(features.T * weights @ features / 4 + np.eye(2))
    coefs = prior
    labels = holdout["toxic"].to_numpy(float)
    for _ in range(1000):
        residuals = labels - (1 + np.tanh(features @ coefs / 2)) / 2
        coefs = coefs + inv_hessian_bound @ (
            features.T @ (weights * residuals) + prior - coefs
        )
    return float(coefs[0]), float(coefs[1])


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
