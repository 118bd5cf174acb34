"""Remove duplicate runs of lines across a corpus using winnowing. Uses only built-in SQL functions.

A window is the shortest run starting at a given line that meets the length threshold. The line with the minimum
hash in each window is selected as a fingerprint (Schleimer, Wilkerson and Aiken, 2003), so two copies of a
qualifying run are guaranteed to share one. Positions with the same fingerprint are extended in both directions,
and those with matching extensions are duplicates. Each duplicate is matched only to its first occurrence, which
avoids a quadratic join even when a line appears in a third of all documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.llm.texts import wrap_with_document_key, unwrap_rows, word_count
from sparehouse.sources.scratch import stage_to_parquet

_TRIM_CHARS = " \t\v\f\r"


@dataclass(frozen=True)
class RunThreshold:
    """Minimum run length for deletion. A run qualifies with either ``lines`` non-blank lines or ``words`` words."""

    lines: int = 3
    words: int = 50

    def window(self, lines: Column, start: Column) -> Column:
        """Return the shortest qualifying slice of ``lines`` from index ``start``, or null if there is none."""
        word_totals = accumulate(
            F.get(lines, start + offset).words for offset in range(self.lines)
        )
        min_words = [self.words] * (self.lines - 1) + [0]
        lengths = (
            F.when(total >= words, length)
            for length, (total, words) in enumerate(zip(word_totals, min_words), 1)
        )
        return F.slice(lines, start + 1, F.coalesce(*lengths))


def find_repeated_runs(
    documents: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Return ``doc_id`` and 0-based ``first_line`` and ``last_line`` of each run ``delete_repeated_runs`` removes."""
    return _find_duplicate_ranges(wrap_with_document_key(documents), threshold).select(
        "document.doc_id", "first_line", "last_line"
    )


def delete_repeated_runs(
    documents: DataFrame,
    threshold: RunThreshold = RunThreshold(),
    runs_column: str | None = None,
) -> DataFrame:
    """Remove duplicate runs of lines that meet ``threshold`` from ``text``, preserving all rows and columns.

    The first occurrence is kept, ordered by id (nulls last) and then by position in the text. Lines are split on
    line feeds, trimmed and compared by 64-bit hash. Blank lines are ignored when matching and are removed only
    inside a deleted run. A text may become empty; null stays null. Rows with the same id and text are treated as
    one document and get the same result. If given, ``runs_column`` is set to the deleted line ranges.
    """
    keyed_df = wrap_with_document_key(documents)
    sorted_ranges = F.sort_array(F.collect_list(F.struct("first_line", "last_line")))
    deletions = stage_to_parquet(
        _find_duplicate_ranges(keyed_df, threshold)
        .groupBy("document")
        .agg(sorted_ranges.alias("runs"))
    )
    text = F.when(F.isnull("runs"), F.col("row.text")).otherwise(
        _remove_line_ranges(F.col("row.text"), F.col("runs"))
    )
    row = F.col("row").withField("text", text)
    if runs_column:
        row = row.withField(runs_column, F.coalesce("runs", F.array()))
    # A shuffle hash join avoids sorting the texts and keeps the plan the same regardless of input size.
    return unwrap_rows(
        keyed_df.join(deletions.hint("shuffle_hash"), "document", "left"), row
    )


def _find_duplicate_ranges(keyed_df: DataFrame, threshold: RunThreshold) -> DataFrame:
    positions = stage_to_parquet(_winnow(_hash_lines(keyed_df), threshold))
    shared_fingerprints = stage_to_parquet(
        positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    extensions = stage_to_parquet(
        _extend_matches(
            positions.join(shared_fingerprints, "fingerprint", "left_semi"), threshold
        )
    )

    join_keys = ["fingerprint", "extension"]
    position = F.struct("document", "first_line")
    first_occurrences = extensions.groupBy(*join_keys).agg(
        F.min(position).alias("earliest"), F.count("*").alias("copies")
    )
    duplicates = extensions.join(
        stage_to_parquet(first_occurrences.filter("copies > 1")), join_keys
    ).filter(position > F.col("earliest"))
    return _merge_overlaps(duplicates.select("document", "first_line", "last_line"))


def _hash_lines(keyed_df: DataFrame) -> DataFrame:
    lines = keyed_df.select(
        "document", F.posexplode(F.split("row.text", "\n")).alias("number", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(_TRIM_CHARS))).filter(
        "line <> ''"
    )
    hashed = lines.select(
        "document",
        "number",
        F.xxhash64("line").alias("hash"),
        word_count("line").alias("words"),
    )
    return hashed.distinct()


def _winnow(lines: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Select each window's minimum-hash line, with its context lines (``around``) and its index in them (``own``)."""
    radius = threshold.lines - 1
    doc_window = Window.partitionBy("document").orderBy("number")
    context = F.collect_list(F.struct("hash", "number", "words")).over(
        doc_window.rowsBetween(-radius, radius)
    )
    anchor_index = F.least(F.row_number().over(doc_window) - 1, F.lit(radius))
    return (
        lines.withColumns({"around": context, "own": anchor_index})
        .withColumn(
            "minimum",
            F.array_min(threshold.window(F.col("around"), F.col("own"))).number,
        )
        .withColumn(
            "minima", F.collect_list("minimum").over(doc_window.rowsBetween(-radius, 0))
        )
        .filter(F.array_contains("minima", F.col("number")))
        .select("document", F.col("hash").alias("fingerprint"), "around", "own")
    )


def _extend_matches(positions: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Extend each fingerprint in both directions into every qualifying run of at most ``threshold.lines`` lines.

    Longer extensions are unnecessary because subsequent fingerprints cover the rest of a longer match.
    """
    start, anchor_index = F.col("start"), F.col("own")
    min_stop = F.greatest(start + F.size("shortest"), anchor_index + 1)
    max_stop = F.least(start + threshold.lines, F.size("around"))
    return (
        positions.withColumn("start", F.explode(F.sequence(F.lit(0), anchor_index)))
        .withColumn("shortest", threshold.window(F.col("around"), start))
        .filter("shortest IS NOT NULL")
        .withColumn("stop", F.explode(F.sequence(min_stop, max_stop)))
        .withColumn("run", F.slice("around", start + 1, F.col("stop") - start))
        .select(
            "document",
            "fingerprint",
            F.xxhash64("run.hash").alias("extension"),
            F.array_min("run.number").alias("first_line"),
            F.array_max("run.number").alias("last_line"),
        )
    )


def _merge_overlaps(runs: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("document").orderBy("first_line")
    prev_max_line = F.max("last_line").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("after_gap", F.col("first_line") > prev_max_line + 1)
        .withColumn("island", F.count_if("after_gap").over(doc_window))
        .groupBy("document", "island")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
    )


def _remove_line_ranges(text: Column, ranges: Column) -> Column:
    """Remove the given line ranges from ``text``. The ranges must be sorted."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(
            F.transform(ranges.last_line, lambda last: last + 1), 0
        )
        stops = F.array_append(ranges.first_line, F.size(lines))
        return F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per range.
    return F.array_join(
        F.transform(F.array(F.split(text, "\n")), get_remaining_lines)[0], "\n"
    )
