"""Compare winnowing-based line deduplication with a brute-force pairwise reference."""

import random
from collections import defaultdict

import pytest

from sparehouse.llm import jobs
from sparehouse.llm.repeated_lines import (
    RunThreshold,
    delete_repeated_runs,
    find_repeated_runs,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, sorted_rows


def deduplicate_brute_force(texts, threshold):
    """Extend each pair of equal lines to its longest matching run, and delete the later run if it meets the threshold."""
    lines_by_doc = [
        [
            (line_no, line.strip())
            for line_no, line in enumerate(text.split("\n"))
            if line.strip()
        ]
        for text in texts
    ]
    occurrences, cleaned = defaultdict(list), []
    for doc_id, doc_lines in enumerate(lines_by_doc):
        deleted = set()
        for start, (first_line_no, line) in enumerate(doc_lines):
            for earlier_doc_id, earlier_start in occurrences[line]:
                run = []
                for current, earlier in zip(
                    doc_lines[start:], lines_by_doc[earlier_doc_id][earlier_start:]
                ):
                    if current[1] != earlier[1]:
                        break
                    run.append(current)
                if (
                    len(run) >= threshold.lines
                    or sum(len(text.split()) for _, text in run) >= threshold.words
                ):
                    deleted.update(range(first_line_no, run[-1][0] + 1))
            occurrences[line].append((doc_id, start))
        raw_lines = texts[doc_id].split("\n")
        cleaned.append(
            [raw_lines[line_no] for line_no, _ in doc_lines if line_no not in deleted]
        )
    return cleaned


@pytest.mark.parametrize(
    "minimum", [RunThreshold(1, 1), RunThreshold(3, 50), RunThreshold(5, 9)]
)
def test_deduplication_matches_brute_force(spark, cluster_like, minimum):
    rng = random.Random(minimum.lines)
    line_pool = [
        "a",
        " a\r",
        "b",
        "c c",
        "d d d",
        "e " * 7,
        "f " * 30,
        "g " * 55,
        "",
        " ",
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(1, 14))) for _ in range(150)
    ]
    cleaned = (
        delete_repeated_runs(create_documents_df(spark, enumerate(texts)), minimum)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        list(filter(str.strip, row.text.split("\n"))) for row in cleaned
    ] == deduplicate_brute_force(texts, minimum)


def test_deletes_blank_lines_inside_runs_and_keeps_short_repeats(spark):
    texts = [
        "one\ntwo\nthree\nfour",
        "new\n\none\n\ntwo\nthree\nfour\n",
        "one\ntwo\nown",
        "echo\n" * 500 + "end",
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    assert [
        row.text for row in delete_repeated_runs(docs_df).orderBy("doc_id").collect()
    ] == [*(texts[0], "new\n\n", texts[2], "echo\nend")]
    assert sorted_rows(find_repeated_runs(docs_df).collect()) == [
        (1, 2, 6),
        (3, 1, 499),
    ]


def test_edge_case_rows_pass_through_unchanged(spark):
    edge_case_df = create_documents_df(spark, EDGE_CASE_ROWS)
    assert sorted_rows(delete_repeated_runs(edge_case_df).collect()) == sorted_rows(
        edge_case_df.collect()
    )
    assert (
        delete_repeated_runs(edge_case_df.limit(0), runs_column="runs").collect() == []
    )


def test_null_doc_id_is_treated_as_later_occurrence(spark):
    cleaned_df = delete_repeated_runs(
        create_documents_df(spark, [(None, "a\nb\nc"), (7, "a\nb\nc")])
    )
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        None: "",
        7: "a\nb\nc",
    }


def test_job_uses_no_python_udfs_and_reports_removals(spark, small_dir, capsys):
    cleaned_df = jobs.line_dedup(spark, small_dir)
    cleaned_df.explain()
    assert "Python" not in capsys.readouterr().out
    rows = cleaned_df.collect()
    assert all(bool(row.removed_runs) == (row.removed_chars > 0) for row in rows)
    assert 0 < sum(row.removed_chars > 0 for row in rows) < len(rows) / 3
