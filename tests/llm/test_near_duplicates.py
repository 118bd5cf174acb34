"""Compare SimHash fingerprints, tiled edge search and duplicate groups with pure Python references."""

import random
from itertools import combinations

import pytest
import xxhash

from sparehouse.llm import groups, near_duplicates
from sparehouse.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_edges_by_tile,
)
from sparehouse.llm.simhash import as_hex
from sparehouse.operators.rows import create_lookup_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    sorted_rows,
    generate_text,
    words,
)
from tests.llm.hamming import (
    generate_clustered_fingerprints,
    reference_components,
    hamming_distance,
)


def reference_simhash(text):
    tokens = words(text)
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(1), []
    for _ in range(12):
        original = generate_text(rng, 900, vocabulary=5000)
        texts += [
            original,
            original.upper(),
            *(f"{original} {generate_text(rng, 2)}" for _ in range(4)),
        ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    values = {value for _, value in fingerprints}
    components = reference_components(
        values,
        (pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 2),
    )
    fingerprints_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    member_ids = {
        value: [
            doc_id
            for doc_id, other in fingerprints_with_id
            if other in components[value]
        ]
        for value in values
    }
    return [
        (doc_id, f"{value:016x}", min(member_ids[value], default=None))
        for doc_id, value in fingerprints
    ]


def test_fingerprints_and_groups_match_reference(spark, rows, expected):
    groups_df = near_duplicate_groups(create_documents_df(spark, rows)).withColumn(
        "fingerprint", as_hex("fingerprint")
    )
    assert sorted_rows(groups_df.collect()) == sorted_rows(expected)
    assert len({group for _, _, group in expected}) < len(
        {value for _, value, _ in expected}
    )


def test_keeps_exactly_one_row_per_group(spark, rows, expected):
    deduplicated = drop_near_duplicates(create_documents_df(spark, rows)).collect()
    representatives = {
        (doc_id, value) for doc_id, value, group in expected if doc_id == group
    }
    assert sorted_rows(
        (row.doc_id, f"{reference_simhash(row.text):016x}") for row in deduplicated
    ) == sorted_rows(representatives)
    assert all(
        [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
        for row in deduplicated
    )


@pytest.mark.parametrize(
    ("radius", "segments"), [(0, 1), (2, 1), (2, 3), (3, 8), (2, 16)]
)
def test_tiling_preserves_connected_components_for_any_segment_count(
    spark, monkeypatch, radius, segments
):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 5)
    monkeypatch.setattr(groups, "BLOCK_TILES", 2)
    values = generate_clustered_fingerprints(random.Random(segments))
    edges = find_edges_by_tile(
        create_lookup_df(spark, ["fingerprint"], zip(values)), radius, segments
    ).collect()
    reference_edges = (
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= radius
    )
    assert reference_components(values, edges) == reference_components(
        values, reference_edges
    )


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
