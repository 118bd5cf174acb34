"""Evaluate the toxicity classifier on held-out labels. The insults in these tests are synthetic."""

import random

import numpy as np
import pandas as pd
import pytest

from sparehouse.llm import jobs
from sparehouse.llm.toxicity import fit_toxicity, word_probabilities
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


def made_up(rng, kind):
    """Generate a text of the given kind. Ordinary texts also contain the toxic phrase's words, but never adjacent."""
    terms = {
        "word": ["Blockhead,"] * 3,
        "phrase": ["get lost"] * 3,
        "ordinary": ["get", "lost"] * 3,
    }[kind]
    return (
        " ".join(f"{generate_text(rng, 60 // len(terms))} {term}" for term in terms)
        + " "
        + generate_text(rng, 10)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    kinds = ["word", "phrase", *["ordinary"] * 4] * 50
    rows = [(doc_id, made_up(rng, kind)) for doc_id, kind in enumerate(kinds)]
    labels = [(doc_id, int(kind != "ordinary")) for doc_id, kind in enumerate(kinds)]
    edge_case_labels = [
        (900, 0),
        (901, None),
        (904, 0),
        (904, 0),
        (None, 1),
        (77777, 1),
    ]
    return create_documents_df(spark, rows + EDGE_CASE_ROWS), spark.createDataFrame(
        labels + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def test_detects_toxic_words_and_bigrams_in_new_texts(spark, model):
    rng = random.Random(2)
    kinds = ["word", "phrase", "ordinary"] * 20
    scored_df = model.score(
        create_documents_df(
            spark, [(doc_id, made_up(rng, kind)) for doc_id, kind in enumerate(kinds)]
        )
    )
    assert [row.predicted for row in scored_df.orderBy("doc_id").collect()] == [
        int(kind != "ordinary") for kind in kinds
    ]


def test_detects_unseen_forms_of_toxic_word_by_stem(spark):
    def make_text(doc_id):
        stem = "schön" if doc_id % 4 else "tölpel"
        return " ".join(
            f"{generate_text(rng, 20)} {stem}{doc_id}{suffix}"
            for suffix in ("e", "en", "es")
        )

    rng = random.Random(4)
    docs_df = create_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(240)]
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)], LABEL_SCHEMA
    )
    clean_rows = (
        fit_toxicity(docs_df, labels_df)
        .drop_toxic(docs_df.where("doc_id >= 200"))
        .collect()
    )
    assert sorted(row.doc_id for row in clean_rows) == [
        doc_id for doc_id in range(200, 240) if doc_id % 4
    ]


def test_conditional_probabilities_sum_to_one_for_both_classes(model):
    unigrams, bigrams = model.tables.value
    for context in unigrams.index[[*range(0, len(unigrams), 10), -1]]:
        tokens = np.column_stack(
            [np.full(len(unigrams), context), unigrams.index]
        ).ravel()
        assert word_probabilities(unigrams, bigrams, tokens)[::2].sum(
            axis=0
        ) == pytest.approx([1, 1])


def test_edge_case_rows_are_scored_and_pass_through_unchanged(spark, model):
    edge_case_df = create_documents_df(spark, EDGE_CASE_ROWS)
    scores = {row.text: row.score for row in model.score(edge_case_df).collect()}
    assert (
        all(0 <= score < 0.5 for score in scores.values())
        and scores[None] == scores[""]
    )
    assert model.drop_toxic(edge_case_df).collect() == edge_case_df.collect()
    assert model.score(edge_case_df.limit(0)).collect() == []


def test_score_is_independent_of_adjacent_rows(spark, model):
    texts = list(
        enumerate(["w1 get", "lost w2", "", " . ", "blockhead. . w3", None, "w4"])
    )
    forward_df, reversed_df = (
        model.score(create_documents_df(spark, rows).coalesce(1))
        for rows in (texts, texts[::-1])
    )
    assert forward_df.collect() == reversed_df.collect()[::-1]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    prefix = generate_text(random.Random(3), 20_000)
    clean_row, toxic_row = model.score(
        create_documents_df(spark, [(1, prefix), (2, prefix + " w1 blockhead" * 1500)])
    ).collect()
    assert (clean_row.predicted, toxic_row.predicted) == (0, 1)


def test_drops_nothing_when_max_chars_excludes_all_training_examples(labelled):
    docs_df, labels_df = labelled
    model = fit_toxicity(docs_df, labels_df, max_chars=10)
    assert len(model.tables.value[1]) == 0
    assert model.drop_toxic(docs_df).count() == docs_df.count()


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    scored = (
        jobs.toxicity_scores(spark, large_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{large_dir}/labels.parquet"))
    )
    held_out = scored[scored.held_out]
    assert len(held_out) == pytest.approx(len(scored) / 5, rel=0.1)
    assert held_out[held_out.predicted == 1].toxic.mean() > 0.9
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.85
