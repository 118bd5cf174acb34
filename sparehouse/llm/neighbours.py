"""Approximate nearest neighbours with cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

Each hash table applies a pseudo-random rotation to the normalized vector and buckets it by the nearest signed axis.
A query probes its own bucket and the next most likely ones in every table, and the resulting candidates are
reranked by exact Euclidean distance. Indexed vectors and queries are tiled and equi-joined on bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, prod

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparehouse.llm.groups import join_tiles, build_tiles
from sparehouse.operators.rows import union_all
from sparehouse.sources.scratch import stage_to_parquet

# These affect speed and memory only, since the probe count is tuned to compensate.
BUCKET_ROWS = 64
TILE_ROWS = 512
_MAX_BATCH_ELEMENTS = 1 << 20

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash functions for all tables. Each concatenates cross-polytope hashes with the dimensions in ``axes``."""

    centre: np.ndarray
    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, centre: np.ndarray, tables: int, buckets: float, seed: int
    ) -> CrossPolytopeHash:
        """Sample hash functions with one full polytope, adding more until each table has ``buckets`` buckets."""
        width = 1 << (len(centre) - 1).bit_length()
        axes = [width]
        while (remaining_factor := buckets / prod(2 * count for count in axes)) > 1:
            axes.append(min(width, ceil(remaining_factor / 2)))
        return cls(
            centre,
            np.random.default_rng(seed).choice(
                [-1.0, 1.0], (tables, len(axes), 3, width)
            ),
            tuple(axes),
        )

    @property
    def buckets_per_table(self) -> int:
        return prod(2 * count for count in self.axes)

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the ``probes`` buckets most likely to hold neighbours, per vector and table, own bucket first."""
        batch_size = max(1, _MAX_BATCH_ELEMENTS // (2 * self.axes[0] * probes))
        bucket_batches = []
        for start in range(0, len(vectors), batch_size):
            centred = vectors[start : start + batch_size] - self.centre
            units = centred / np.maximum(
                np.linalg.norm(centred, axis=1, keepdims=True), np.finfo(float).tiny
            )
            units = np.pad(
                units, ((0, 0), (0, self.axes[0] - len(self.centre)))
            ).T.copy()
            bucket_batches.append(
                np.stack(
                    [
                        self._probe(units, table, probes)
                        for table in range(len(self.signs))
                    ],
                    axis=1,
                )
            )
        return np.concatenate(bucket_batches)

    def column(self, probes: int) -> Column:
        """Hash the ``vector`` column to a flat array of its probe buckets across all tables."""

        @F.arrow_udf("array<long>")
        def buckets(vectors: pa.Array) -> pa.Array:
            bucket_ids = self.buckets(_to_matrix(vectors), probes)
            return pa.ListArray.from_arrays(
                np.arange(len(bucket_ids) + 1) * bucket_ids[0].size, bucket_ids.ravel()
            )

        return buckets("vector")

    def _probe(self, units: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Return the ``probes`` lowest-cost buckets in one table for each unit vector.

        A vertex's cost is the squared gap between its projection and that of the nearest vertex. A bucket's cost
        is the sum over its polytopes.
        """
        num_vectors = units.shape[1]
        buckets = np.full((num_vectors, 1), table)
        costs = np.zeros((num_vectors, 1))
        for signs, axes in zip(self.signs[table], self.axes):
            rotated = rotate(units, signs)[:axes].T
            projections = np.hstack([rotated, -rotated])
            vertex_costs = (projections.max(axis=1, keepdims=True) - projections) ** 2
            costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                num_vectors, -1
            )
            buckets = (buckets[:, :, None] * 2 * axes + np.arange(2 * axes)).reshape(
                num_vectors, -1
            )
            best_indices = (
                costs.argmin(axis=1, keepdims=True)
                if probes == 1
                else costs.argsort(kind="stable")[:, :probes]
            )
            buckets = np.take_along_axis(buckets, best_indices, 1)
            costs = np.take_along_axis(costs, best_indices, 1)
        return buckets


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index of vectors and their buckets. ``recall`` is measured on a sample with ``probes`` per table."""

    rows: DataFrame
    hashing: CrossPolytopeHash
    k: int
    probes: int
    recall: float

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact distance ``score`` of each query's top ``k``.

        Queries are validated like the indexed rows and never match their own id. Ties go to the smaller id.
        Queries with fewer than ``k`` candidates are retried with more probes, up to all buckets. Queries with more
        dimensions than the index are dropped.
        """
        pending = _pad_vectors(_clean_vectors(queries), len(self.hashing.centre))
        probes = self.probes
        results = []
        index_tiles = _bucket_tiles(self.rows)
        while True:
            pending = stage_to_parquet(
                pending.withColumn("buckets", self.hashing.column(probes))
            )
            tile_pairs = _join_candidate_tiles(_bucket_tiles(pending), index_tiles)
            top_k = stage_to_parquet(
                _rank_top_k(
                    tile_pairs.mapInArrow(
                        partial(_rerank, k=self.k), _PAIRS_SCHEMA
                    ).distinct(),
                    self.k,
                )
            )
            completed_ids = top_k.where(F.col("rank") == self.k).select("query_id")
            pending = pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            if probes >= self.hashing.buckets_per_table or pending.isEmpty():
                return union_all([*results, top_k])
            results.append(top_k.join(completed_ids, "query_id", "left_semi"))
            probes = min(8 * probes, self.hashing.buckets_per_table)


def build_index(
    vectors: DataFrame,
    k: int = 10,
    tables: int = 16,
    recall: float = 0.98,
    sample_rows: int = 200,
    seed: int = 0,
) -> NeighbourIndex:
    """Index every ``embedding`` by its ``vec_id`` for ``k``-nearest-neighbour search.

    The bucket count scales with the row count. A hash-based sample of at most ``sample_rows`` rows is searched by
    brute force to tune the probe count to the target recall. Vectors that are null or zero, have a null or non-finite
    component or lack an id are dropped. Shorter vectors are zero-padded, and duplicate ids keep their smallest
    vector. Other columns are ignored.
    """
    valid_vectors = stage_to_parquet(_clean_vectors(vectors))
    count, dimension = valid_vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    # Ties go to the smaller id, so keep only the first k identical vectors, plus one in case the query is among them.
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = (
        _pad_vectors(valid_vectors, dimension or 1)
        .withColumn("copy", row_number)
        .where(F.col("copy") <= k + 1)
        .drop("copy")
    )

    sample_hash = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(count + 1))
    sampled = (
        _pad_vectors(valid_vectors, dimension or 1)
        .where(sample_hash < 20 * sample_rows)
        .orderBy(sample_hash, "vec_id")
        .limit(sample_rows)
    )
    sampled = sampled.toArrow()
    sample_ids = sampled["vec_id"].to_numpy()
    sample_vectors = (
        _to_matrix(sampled["vector"].combine_chunks()) if count else np.zeros((1, 1))
    )
    hashing = CrossPolytopeHash.draw(
        sample_vectors.mean(axis=0), tables, count / BUCKET_ROWS, seed
    )
    rows = stage_to_parquet(rows.withColumn("buckets", hashing.column(1)))
    ground_truth = (
        rows.join(
            F.broadcast(_brute_force_search(rows, sample_ids, sample_vectors, k)),
            "vec_id",
        )
        .select("query_id", "buckets")
        .toArrow()
    )
    if not len(ground_truth):
        return NeighbourIndex(rows, hashing, k, hashing.buckets_per_table, 1.0)
    query_indices = pd.Index(sample_ids).get_indexer(
        ground_truth["query_id"].to_numpy()
    )
    probes, achieved_recall = _tune_probes(
        hashing,
        sample_vectors,
        query_indices,
        np.stack(ground_truth["buckets"].to_numpy()),
        recall,
    )
    return NeighbourIndex(rows, hashing, k, probes, achieved_recall)


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors by applying sign flips and a fast Hadamard transform for each row of ``signs``."""
    width = len(columns)
    for flips in signs:
        columns = columns * (flips[:, None] / np.sqrt(width))
        for level in range(width.bit_length() - 1):
            low, high = columns.reshape(1 << level, 2, -1).swapaxes(0, 1)
            columns = np.stack([low + high, low - high], axis=1).reshape(width, -1)
    return columns


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    rows = vectors.where(is_valid).select(F.col("vec_id").cast("long"), "embedding")
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("vector"))


def _pad_vectors(rows: DataFrame, dimension: int) -> DataFrame:
    zeros = F.array_repeat(
        F.lit(0).cast(rows.schema["vector"].dataType.elementType),
        dimension - F.size("vector"),
    )
    return rows.where(F.size("vector") <= dimension).withColumn(
        "vector", F.concat("vector", zeros)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)


def _tune_probes(
    hashing: CrossPolytopeHash,
    sample_vectors: np.ndarray,
    query_indices: np.ndarray,
    neighbour_buckets: np.ndarray,
    target_recall: float,
) -> tuple[int, float]:
    """Return the minimum probe count that reaches ``target_recall`` on the sample, and the recall achieved."""
    probes = 1
    while True:
        hits = (
            hashing.buckets(sample_vectors, probes)[query_indices]
            == neighbour_buckets[:, :, None]
        ).any(axis=1)
        recall_curve = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recall_curve[-1] >= target_recall or probes >= hashing.buckets_per_table:
            probe_index = min(
                int(np.searchsorted(recall_curve, target_recall)), len(recall_curve) - 1
            )
            return probe_index + 1, float(recall_curve[probe_index])
        probes *= 4


def _brute_force_search(
    rows: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _top_k_batch(
                [
                    _nearest_candidates(
                        query_ids,
                        queries,
                        batch["vec_id"].to_numpy(),
                        _to_matrix(batch["vector"]),
                        k,
                    )
                ],
                k,
            )

    return _rank_top_k(
        rows.select("vec_id", "vector").mapInArrow(scan_partition, _PAIRS_SCHEMA), k
    )


def _bucket_tiles(rows: DataFrame) -> DataFrame:
    entries = rows.select(
        F.explode("buckets").alias("bucket"),
        F.struct("vec_id", "vector").alias("entry"),
    )
    return build_tiles(entries, ["bucket"], "entry", TILE_ROWS)


def _join_candidate_tiles(query_tiles: DataFrame, index_tiles: DataFrame) -> DataFrame:
    fields = (
        f"{side}.members.{field}"
        for side in ("left", "right")
        for field in ("vec_id", "vector")
    )
    pairs = join_tiles(query_tiles, index_tiles, ["bucket"]).select(*fields)
    return pairs.toDF("query_ids", "query_vectors", "row_ids", "row_vectors")


def _rerank(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        tile_pairs = zip(
            batch["query_ids"],
            batch["query_vectors"],
            batch["row_ids"],
            batch["row_vectors"],
        )
        candidates = [
            _nearest_candidates(
                query_ids.values.to_numpy(),
                _to_matrix(queries.values),
                ids.values.to_numpy(),
                _to_matrix(vectors.values),
                k,
            )
            for query_ids, queries, ids, vectors in tile_pairs
        ]
        yield _top_k_batch(candidates, k)


def _nearest_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple:
    """Return exact distances to each query's ``k`` nearest vectors, plus any within rounding error of the top ``k``."""
    squared_norms = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
    not_self = query_ids[:, None] != ids
    approx_sq_dist = np.where(not_self, squared_norms - 2 * queries @ vectors.T, np.inf)
    tolerance = 1e-12 * squared_norms
    kth = min(k, len(ids)) - 1
    query_indices, vector_indices = np.nonzero(
        not_self
        & ~(
            approx_sq_dist - tolerance
            > np.partition(approx_sq_dist + tolerance, kth, axis=1)[:, [kth]]
        )
    )
    return (
        query_ids[query_indices],
        ids[vector_indices],
        np.sqrt(((queries[query_indices] - vectors[vector_indices]) ** 2).sum(axis=1)),
    )


def _top_k_batch(candidates: list[tuple], k: int) -> pa.RecordBatch:
    pairs = pd.DataFrame(
        dict(
            zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*candidates)))
        )
    )
    top_k = (
        pairs.drop_duplicates()
        .sort_values(["score", "vec_id"])
        .groupby("query_id")
        .head(k)
    )
    return pa.RecordBatch.from_pandas(top_k, preserve_index=False)


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
