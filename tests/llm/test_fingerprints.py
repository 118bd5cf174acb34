"""Tests for weighted SimHash and block-table similarity search against pure-Python reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from sparehouse.llm import fingerprints
from sparehouse.llm.fingerprints import (
    find_similar_pairs,
    cluster_by_fingerprint,
    hamming_similarity,
    weighted_simhash,
)
from sparehouse.operators.rows import create_lookup_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sorted_rows,
    generate_text,
    words,
)
from tests.llm.hamming import generate_clustered_fingerprints, hamming_distance


def reference_simhash(text):
    tokens = words(text)
    terms = Counter(
        " ".join(tokens[start : start + 2])
        for start in range(max(len(tokens) - 1, bool(tokens)))
    )
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term.encode(), 42), count.bit_length())
        for term, count in terms.items()
    ]
    bit_sums = (
        sum(
            weight if value >> bit & 1 else -weight for value, weight in weighted_hashes
        )
        for bit in range(64)
    )
    return sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)


def test_weighted_simhash_matches_reference(spark):
    rows = [
        *enumerate(
            generate_text(random.Random(length), length, vocabulary=9)
            for length in range(40)
        ),
        *EDGE_CASE_ROWS,
    ]
    for text, fingerprint in (
        create_documents_df(spark, rows)
        .select("text", weighted_simhash("text"))
        .collect()
    ):
        assert fingerprint % 2**64 == reference_simhash(text)


def test_similarity_decreases_as_more_words_are_replaced(spark):
    rng, pairs = random.Random(1), []
    for num_replaced in [0, 15, 100, 300] * 30:
        text = generate_text(rng, 300, vocabulary=50_000)
        pairs.append(
            (
                num_replaced,
                text,
                " ".join(
                    [
                        *text.split()[num_replaced:],
                        generate_text(rng, num_replaced, vocabulary=50_000),
                    ]
                ),
            )
        )
    avg_similarity = F.avg(
        hamming_similarity(weighted_simhash("text"), weighted_simhash("edited"))
    )
    means = dict(
        create_lookup_df(spark, ["replaced", "text", "edited"], pairs)
        .groupBy("replaced")
        .agg(avg_similarity)
        .collect()
    )
    assert means == pytest.approx({0: 1, 15: 0.9, 100: 0.73, 300: 0.5}, abs=0.04)


@pytest.mark.parametrize(("radius", "blocks"), [(0, None), (3, None), (3, 6), (6, 7)])
def test_finds_each_pair_within_radius_exactly_once(spark, monkeypatch, radius, blocks):
    monkeypatch.setattr(fingerprints, "TILE_ROWS", 4)
    values = generate_clustered_fingerprints(random.Random(radius))
    actual_df = find_similar_pairs(
        create_lookup_df(spark, ["fingerprint"], zip([*values, *values, None])),
        radius,
        blocks,
    )
    pairs = ((*pair, hamming_distance(*pair)) for pair in combinations(values, 2))
    assert sorted(map(tuple, actual_df.collect())) == [
        pair for pair in pairs if pair[2] <= radius
    ]


def test_clusters_are_transitive_and_link_counts_include_duplicates(spark):
    rows = [(5, 0), (5, 0), (3, 0b111), (4, 0b111111), (None, -1), (9, None)]
    df = create_lookup_df(spark, ["doc_id", "fingerprint"], rows).selectExpr(
        "*", "8 AS count", "'old' AS n_links"
    )
    assert sorted_rows(cluster_by_fingerprint(df).drop("fingerprint").collect()) == [
        *(
            (3, 8, 3, 3),
            (4, 8, 3, 1),
            (5, 8, 3, 2),
            (5, 8, 3, 2),
            (9, 8, None, None),
            (None, 8, None, 0),
        )
    ]
    assert cluster_by_fingerprint(df.limit(0)).collect() == []
