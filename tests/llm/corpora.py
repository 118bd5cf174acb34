"""Small synthetic text corpora for tests."""

import re

import pyarrow as pa
from pyspark.sql import functions as F

# Covers null, empty, blank and very long texts, non-ASCII characters, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\n\r\v\f", "b"),
    (903, "ÉCOLE école İ \U0001f527 no break\x1cno\0split", "é"),
    (904, "Twice the same ROW", "a"),
    (904, "Twice the same ROW", "a"),
    (904, "another text under that id", "b"),
    (None, "a text without an id", None),
    (None, None, None),
    (-5, "one", "B"),
    (
        905,
        "\n".join(
            " ".join(f"w{line * word % 7919}" for word in range(1, 31))
            for line in range(1, 1501)
        ),
        "b",
    ),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row document count copy fingerprint size taken left runs leader score number start origin".split()


def words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ]


def generate_text(rng, length, vocabulary=300):
    """Generate random text with a Zipf-like word frequency distribution."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(length))


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text[, source]) rows, adding ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
