"""Surrogate keys and exact-size sampling, both independent of input order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparehouse.defaults import SAMPLE_RATE, SAMPLE_SEED
from sparehouse.functions.columns import ColumnOrName
from sparehouse.functions.exact import as_decimal
from sparehouse.operators.ranking import add_row_index
from sparehouse.sources.scratch import stage_to_parquet

_MD5_HASH_SPACE = 16**32


def assign_ids(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    prefix: str,
    width: int,
    start: int = 0,
    column: str = "new_id",
) -> DataFrame:
    """Add sequential keys such as ``TXN00000042`` in sort order. Numbers longer than ``width`` are not truncated."""
    number = (F.col(column) + start).cast("string")
    padded = F.lpad(number, F.greatest(F.length(number), F.lit(width)), "0")
    return add_row_index(df, order_by, column).withColumn(
        column, F.concat(F.lit(prefix), padded)
    )


def sample_shipped_lines(
    sales: DataFrame, rate: float = SAMPLE_RATE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample shipped lines deterministically. The target size is ``rate`` times the total line count, rounded down.

    Selects the lines with the lowest seeded MD5 digests. Digests are uniformly distributed, so the cutoff
    falls in a narrow, predictable range. Lines below that range are accepted outright, and only those within
    it are sorted. If the counts show that the cutoff is outside the range, the range is widened.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"The sampling rate is a fraction from 0 to 1, not {rate}.")
    has_shipped = F.col("units_shipped") > 0
    total_count, eligible_count = sales.agg(
        F.count("*"), F.count_if(has_shipped)
    ).first()
    sample_size = int(total_count * as_decimal(rate))
    if sample_size >= eligible_count:
        return sales.filter(has_shipped)

    seeded_id = F.concat_ws(":", F.lit(str(seed)), "transaction_id")
    hashed_lines = sales.filter(has_shipped).withColumn("_digest", F.md5(seeded_id))
    digest, margin = F.col("_digest"), 4 * sqrt(sample_size) + 1
    while True:
        lower_bound, upper_bound = (
            _digest_threshold((sample_size + offset) / eligible_count)
            for offset in (-margin, margin)
        )
        candidates = stage_to_parquet(hashed_lines.filter(digest <= upper_bound))
        accepted_count, candidate_count = candidates.agg(
            F.count_if(digest < lower_bound), F.count("*")
        ).first()
        if accepted_count <= sample_size <= candidate_count:
            break
        margin *= 4
    boundary_lines = add_row_index(
        candidates.filter(digest >= lower_bound),
        [digest, "transaction_id"],
        "_position",
    )
    boundary_sample = boundary_lines.filter(
        F.col("_position") < sample_size - accepted_count
    ).select(*sales.columns)
    return (
        candidates.filter(digest < lower_bound)
        .select(*sales.columns)
        .union(boundary_sample)
    )


def _digest_threshold(fraction: float) -> str:
    """Return the hex digest below which ``fraction`` of the MD5 hash space lies."""
    return f"{min(max(int(fraction * _MD5_HASH_SPACE), 0), _MD5_HASH_SPACE - 1):032x}"
