"""Evaluate the secret scanner on held-out findings. All credentials in these tests are synthetic."""

import random
import string

import pytest

from sparehouse.llm.secret_scanner import (
    corpus_dictionary,
    find_candidates,
    fit_secret_classifier,
)
from sparehouse.operators.rows import create_lookup_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df

PLACEHOLDER_WORDS = (
    "your key here example value change this default sample local user name".split()
)
COLUMNS = ["path", "before", "value", "after", "is_secret"]


def generate_finding(rng):
    """Generate a credential finding, or one of four false positives that each differ from it in one field."""
    finding = {
        "path": rng.choice(["deploy/live.env", "src/settings.py"]),
        "before": f"and {rng.choice(['password', 'apiToken'])}=",
        "value": "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))
        ),
        "after": " and so on",
    }
    false_positives = {
        "neighbour": {"before": f"and {rng.choice(['checksum', 'commit_id'])}="},
        "path": {"path": "tests/fixtures.py"},
        "words": {"value": "_".join(rng.choices(PLACEHOLDER_WORDS, k=5))},
        "monotone": {"value": "x" * 30},
    }
    kind = rng.choice([*false_positives, *["true"] * 3])
    return *(finding | false_positives.get(kind, {})).values(), kind == "true"


@pytest.fixture(scope="module")
def forest(spark):
    rng = random.Random(1)
    edge_cases = [(None, None, None, None, False), ("a", "b", "c", "d", None)]
    findings = [generate_finding(rng) for _ in range(700)] + edge_cases
    return fit_secret_classifier(
        create_lookup_df(spark, COLUMNS, findings),
        PLACEHOLDER_WORDS,
        trees=12,
        max_findings=600,
    )


def test_classifier_rejects_each_false_positive_type_without_python_udfs(
    spark, forest, capsys
):
    rng = random.Random(2)
    findings = [generate_finding(rng) for _ in range(200)]
    rows = [
        (doc_id, f"Prose {''.join(texts)}", path)
        for doc_id, (path, *texts, _) in enumerate(findings)
    ]
    scanned_df = forest.scan(create_documents_df(spark, rows + EDGE_CASE_ROWS))
    scanned_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "UDF" not in plan
    predictions = scanned_df.orderBy("doc_id").collect()
    assert [row.value for row in predictions] == [finding[2] for finding in findings]
    assert sum(row.is_secret == findings[row.doc_id][-1] for row in predictions) >= 196


def test_candidate_offsets_are_exact_anywhere_in_text(spark):
    values = [
        "a1b2c3d4e5f6a7b8c9d0",
        "hunter2!",
        "QUJDREVGR0hJSktMTU5PUA12==",
        "s3cr3t-value",
        "0123456789abcdef0123",
    ]
    text = (
        f"{values[0]} \U0001f527 é DB_PASSWORD_NUMBER_2={values[1]}\n"
        f"blob {values[2]} note: nothing internationalisation "
        f'{{"key": "{values[3]}"}} {"filler " * 30_000}https://example.com/a?sig={values[4]}&page=2'
    )
    candidates = (
        find_candidates(create_documents_df(spark, [(None, text), (None, text)]))
        .orderBy("start")
        .collect()
    )
    assert [row.value for row in candidates] == [
        value for value in values for _ in range(2)
    ]
    assert all(
        text[row.start - len(row.before) : row.stop + len(row.after)]
        == "".join(row[-3:])
        for row in candidates
    )


def test_classifies_findings_with_nulls_and_conflicting_columns(spark, forest):
    nulls_df = spark.range(1).selectExpr(
        *(f"string(NULL) AS {name}" for name in COLUMNS), "7 AS transitions", "8 AS row"
    )
    prediction = forest.judge(nulls_df).first()
    assert (prediction.transitions, prediction.row, prediction.is_secret) == (
        7,
        8,
        False,
    )


def test_flags_every_candidate_when_fit_without_labels(spark):
    empty_df = create_documents_df(spark, [])
    empty_findings_df = find_candidates(empty_df).selectExpr("*", "true AS is_secret")
    forest = fit_secret_classifier(empty_findings_df, corpus_dictionary(empty_df))
    assert [
        row.is_secret
        for row in forest.scan(
            create_documents_df(spark, [(1, "pin=123456")])
        ).collect()
    ] == [True]


def test_dictionary_ranks_words_by_document_frequency(spark):
    texts = [
        "echo echo echo echo común, word",
        "común word. Name x9z9 of",
        "word",
        None,
    ]
    assert corpus_dictionary(create_documents_df(spark, enumerate(texts)), size=2) == (
        "word",
        "común",
    )
