"""Compare tokenized pieces with the tokenizer's output, and sequence packing with exhaustive search."""

import random
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparehouse.llm import jobs
from sparehouse.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    reduce_by_dominance,
)
from sparehouse.llm.tokens import Encoder, read_tokenizer, tokenize_documents
from sparehouse.operators.rows import create_lookup_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sorted_rows,
    generate_text,
)

CAPACITY = 30


@cache
def min_sequence_count(lengths, rooms=()):
    if not lengths:
        return len(rooms)
    first, rest = lengths[0], lengths[1:]
    options = [
        (*rooms[:i], free_space - first, *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
        if free_space >= first
    ]
    return min(
        min_sequence_count(rest, tuple(sorted(option)))
        for option in [*options, (*rooms, CAPACITY - first)]
    )


def expand_patterns(patterns):
    return [
        list(Counter(dict(runs)).elements())
        for runs, num_sequences in patterns
        for _ in range(num_sequences)
    ]


def test_dominance_reduction_preserves_optimal_sequence_count():
    rng, piece_counts = random.Random(1), Counter()
    for _ in range(1500):
        lengths = sorted(
            rng.randint(rng.choice([1, 4, 7]), rng.choice([14, 22, 30]))
            for _ in range(8)
        )[::-1]
        fixed_patterns, remaining_counts = reduce_by_dominance(
            np.bincount(lengths, minlength=CAPACITY + 1)
        )
        sequences, remaining = (
            expand_patterns(fixed_patterns),
            np.repeat(np.arange(CAPACITY + 1), remaining_counts)[::-1].tolist(),
        )
        assert sorted(sum(sequences, remaining), reverse=True) == lengths and all(
            sum(pieces) <= CAPACITY for pieces in sequences
        )
        assert len(sequences) + min_sequence_count(
            tuple(remaining)
        ) == min_sequence_count(tuple(lengths))
        piece_counts.update(map(len, sequences))
    assert piece_counts.keys() == {1, 2, 3}


@given(st.lists(st.integers(1, CAPACITY) | st.integers(1, 6), min_size=1, max_size=80))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert sorted(
        map(
            sum,
            expand_patterns(
                best_fit_decreasing(np.bincount(lengths, minlength=CAPACITY + 1))
            ),
        )
    ) == sorted(loads)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_for_any_text(tokenizer_file, name):
    path = str(Path(tokenizer_file).with_name(name))
    encoder = Encoder(*read_tokenizer(path))
    tokenizer = Tokenizer.from_file(path)
    whitespace = [" ", "  ", "\n", "\x1c", "\x85", " "]
    fragments = st.sampled_from(
        ["<|endoftext|>", *whitespace, "'s", "'LL", "word", "12", "=" * 300]
    )

    @given(st.lists(fragments | st.text(max_size=4), max_size=10).map("".join))
    @settings(max_examples=300)
    def assert_same_ids(text):
        assert (
            next(encoder.encode(pa.array([text]))).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_same_ids()


def test_tokens_round_trip_through_packed_sequences(
    spark, cluster_like, tokenizer_file
):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    capacity = 128
    rows = [
        *((doc_id, generate_text(rng, rng.randrange(150))) for doc_id in range(200)),
        (300, " a" * 127),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_pieces(
        tokenize_documents(
            create_documents_df(spark, rows), tokenizer_file, capacity, end_id=2
        ),
        capacity,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in packed_df.collect()
    ]

    expected = []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        stops = list(range(len(ids), 0, -capacity))[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append((doc_id, piece, start, ids[start:stop]))
    assert sorted_rows(actual) == sorted_rows(expected)
    total_tokens = sum(len(piece[-1]) for piece in expected)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == capacity
    )
    assert len(sequences) <= total_tokens / capacity + 5


def test_leaves_empty_pieces_unassigned_and_rejects_oversized_pieces(spark):
    pieces_df = create_lookup_df(
        spark, ["doc_id", "piece", "length"], [(1, 0, 4), (2, None, 0), (3, 0, None)]
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'own' AS number", "'old' AS offset"), capacity=4
    )
    placements = sorted(packed_df.select("doc_id", "number", "offset").collect())
    assert placements == [(1, "own", 0), (2, "own", None), (3, "own", None)]
    assert pack_pieces(pieces_df.limit(0), capacity=4).collect() == []
    with pytest.raises(ValueError, match="longer than a sequence"):
        pack_pieces(pieces_df, capacity=3)


def test_manifest_contains_checksum_of_each_piece(spark, small_dir, tokenizer_file):
    texts = dict(
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for row in jobs.packing_manifest(spark, small_dir).collect():
        ids = np.array(
            tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids + [2],
            "<u4",
        )
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length])
