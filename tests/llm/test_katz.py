"""Compare the sharded Katz backoff model with a dictionary-based reference implementation."""

import random
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from sparehouse.llm import jobs, packets, word_ids
from sparehouse.llm.katz import fit_katz, good_turing_discounts
from sparehouse.llm.word_ids import encode_corpus
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text, words

END_TOKEN = ""


def ngrams(text, order):
    tokens = [END_TOKEN] * (order - 1) + words(text) + [END_TOKEN]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def build_reference_model(texts, order):
    """Return a function giving P(last word | context) for an n-gram. Backoff weights come from sums over seen words."""
    counts_by_context = defaultdict(Counter)
    discounts = {}
    for n in range(1, order + 1):
        counts = Counter(gram for text in texts for gram in ngrams(text, n))
        discounts[n] = good_turing_discounts(Counter(counts.values()))
        for gram, count in counts.items():
            counts_by_context[gram[:-1]][gram[-1]] = count

    @cache
    def get_probs_and_backoff(context):
        counts = counts_by_context[context]
        total = counts.total() + all(count > 5 for count in counts.values())
        seen_probs = {
            word: (count - discounts[len(context) + 1][min(count, 6)]) / total
            for word, count in counts.items()
        }
        lower_order_mass = (
            sum(probability((*context[1:], word)) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(gram):
        seen_probs, backoff_weight = get_probs_and_backoff(gram[:-1])
        return seen_probs.get(gram[-1]) or backoff_weight * (
            probability(gram[1:]) if gram[1:] else 1
        )

    return probability


@pytest.mark.parametrize(("order", "fan_out"), [(2, 512), (3, 3)])
def test_scores_match_reference_model(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(word_ids, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)
    rng = random.Random(order)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(60)) + " always together")
        for doc_id in range(120)
    ] + EDGE_CASE_ROWS
    corpus = encode_corpus(
        create_documents_df(spark, rows), trains=F.col("doc_id") % 5 != 0
    )
    scored = fit_katz(corpus, order).score_corpus(corpus).collect()

    train_texts = [text for doc_id, text, *_ in rows if doc_id and doc_id % 5]
    probability = build_reference_model(train_texts, order)
    counts = Counter(gram for text in train_texts for gram in ngrams(text, 1))
    expected = []
    for doc_id, text, *_ in rows:
        token_counts = np.array([counts[gram] for gram in ngrams(text, 1)])
        base_score = np.log10(
            (token_counts + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        ).sum()
        score = sum(log10(probability(gram)) for gram in ngrams(text, order))
        expected.append(
            (
                doc_id,
                bool(doc_id and doc_id % 5),
                len(token_counts),
                sum(token_counts > 0),
                counts.total(),
                base_score,
                score,
            )
        )
    sorted_results = (
        sorted(result, key=lambda row: (row[0] or 0, row[2]))
        for result in (scored, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9)


def test_probabilities_sum_to_one_when_scoring_new_texts(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, 30, vocabulary=40) for _ in range(30)]
    vocabulary = {word for text in texts for word in words(text)} | {"unknown"}
    probability = build_reference_model(texts, 2)
    for context in vocabulary:
        assert sum(
            probability((context, word)) for word in vocabulary | {END_TOKEN}
        ) == pytest.approx(1)

    first_tokens = sorted(vocabulary | {END_TOKEN})
    scored_df = fit_katz(
        encode_corpus(create_documents_df(spark, enumerate(texts)))
    ).score(create_documents_df(spark, enumerate(first_tokens)))
    end_probs = [probability((word, END_TOKEN)) if word else 1 for word in first_tokens]
    assert sum(
        10**row.score / end_probs[row.doc_id] for row in scored_df.collect()
    ) == pytest.approx(1)


def test_total_discount_equals_singleton_count():
    counts_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounts = good_turing_discounts(counts_of_counts)
    assert sum(
        discounts[count] * num_types for count, num_types in counts_of_counts.items()
    ) == pytest.approx(counts_of_counts[1])
    for edge_case in ({}, {1: 4}, {2: 9, 6: 50}, counts_of_counts | {5: 900}):
        assert all(
            0 < discount < count
            for count, discount in enumerate(
                good_turing_discounts(edge_case)[1:-1], start=1
            )
        )


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    empty_corpus = encode_corpus(create_documents_df(spark, []))
    model = fit_katz(empty_corpus)
    assert model.score_corpus(empty_corpus).collect() == []
    assert tuple(
        model.score(create_documents_df(spark, [(1, "two words")])).first()
    ) == (1, False, 3, 0, 0, 0.0, 0.0)


@given(arrays(np.int64, array_shapes(min_dims=2, max_dims=2)))
@example(np.array([[-(2**62) - 1, 2**62 + 1]]))
def test_packets_round_trip_any_int64_values(records):
    assert (packets.unpack(pa.scalar(packets.pack(records))) == records).all()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = (
        jobs.language_model_scores(spark, medium_dir).where("held_out").toPandas()
    )
    assert held_out.base_score.sum() < held_out.score.sum() < 0
    assert (held_out.n_known < held_out.n_tokens).any()
