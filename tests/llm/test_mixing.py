"""Compare per-source word budgets with a reference that redistributes the excess iteratively."""

import random
from collections import Counter

import pytest

from sparehouse.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    sorted_rows,
    generate_text,
    words,
)

RECIPE = MixConfig(weights=(5, 2, 1), scale=1.5, max_epochs=2)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 5 + ["a", "Z", "é", "\U0001f527", "～", "", None]
    generated_rows = [
        (doc_id, generate_text(rng, rng.randrange(900)), rng.choice(sources))
        for doc_id in range(300)
    ]
    return [*generated_rows, *EDGE_CASE_ROWS, (800, "", "wordless")]


def reference_targets(sizes, config):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: config.weights[i % len(config.weights)] for i, name in enumerate(names)
    }
    capped = {}
    while True:
        remaining_words = config.scale * sizes.total() - sum(capped.values())
        words_per_weight = remaining_words / sum(
            weights[name] for name in weights.keys() - capped
        )
        targets = {
            name: words_per_weight * weight for name, weight in weights.items()
        } | capped
        newly_capped = {
            name: cap
            for name in names
            if targets[name] > (cap := config.max_epochs * sizes[name])
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_plan_meets_source_targets_regardless_of_partitioning(
    spark, cluster_like, rows
):
    plan = plan_mix(create_documents_df(spark, rows), RECIPE).collect()
    assert Counter((row.doc_id, row["size"]) for row in plan) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    for source, target in reference_targets(sizes, RECIPE).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == pytest.approx((sizes[source], target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(0 <= row.taken <= 2 * row["size"] for row in source_rows)
        assert (
            sum(row.taken % row["size"] > 0 for row in source_rows if row["size"]) <= 1
        )
    assert sorted_rows(
        plan_mix(
            create_documents_df(spark, rows[::-1]).repartition(7), RECIPE
        ).collect()
    ) == sorted_rows(plan)


def test_mix_repeats_and_truncates_texts_as_planned(spark, rows):
    config = MixConfig(
        {"hot": 1, None: 6, "a": 3, "absent": 5}, scale=0.7, max_epochs=3.5
    )
    docs_df = create_documents_df(spark, rows)
    planned_words, mixed_words = Counter(), Counter()
    for row in plan_mix(docs_df, config).collect():
        planned_words[row.doc_id, row.source] += row.taken
    for row in mix_documents(docs_df, config).collect():
        mixed_words[row.doc_id, row.source] += len(words(row.text))
        assert any(
            text.startswith(row.text)
            for doc_id, text, _ in rows
            if doc_id == row.doc_id and text
        )
        assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
    assert mixed_words == planned_words
    assert {source for _, source in mixed_words} == {"hot", None, "a"}
    assert (
        0
        < sum(source == "hot" for _, source in mixed_words)
        < sum(row[2] == "hot" for row in rows)
    )


def test_handles_empty_table_and_rejects_negative_weights(spark):
    assert mix_documents(create_documents_df(spark, []), RECIPE).collect() == []
    with pytest.raises(ValueError, match="below zero"):
        plan_mix(create_documents_df(spark, []), MixConfig([1, -1]))
