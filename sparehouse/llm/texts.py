"""Shared helpers for text operators: word counting, fold assignment and document keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.functions.columns import ColumnOrName

# Words are delimited by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int) -> Column:
    """Check whether a document is in ``fold``, using the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def wrap_with_document_key(documents: DataFrame) -> DataFrame:
    """Add a ``document`` key and nest the input in a ``row`` struct to avoid collisions with intermediate columns.

    Keys sort by id (nulls last), distinguish different texts with the same id, and are never null.
    """
    key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("digest"),
    )
    return documents.select(key.alias("document"), F.struct("*").alias("row"))


def unwrap_rows(df: DataFrame, row: Column) -> DataFrame:
    """Expand the ``row`` struct back into top-level columns."""
    return df.select(row.alias("row")).select("row.*")


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into balanced chunks with at most ``target_bytes`` of ``text`` plus one extra row."""
    for batch in filter(len, batches):
        offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        num_chunks = -(-offsets[-1] // target_bytes)
        stops = np.unique(
            np.searchsorted(
                offsets, offsets[-1] * np.arange(1, num_chunks + 1) // num_chunks
            )
            + 1
        )
        for start, stop in zip([0, *stops], stops):
            yield batch.slice(start, stop - start)
