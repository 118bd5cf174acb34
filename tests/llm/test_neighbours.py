"""Compare cross-polytope LSH with brute-force nearest neighbour search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparehouse.llm import groups, jobs, neighbours
from sparehouse.llm.neighbours import CrossPolytopeHash, build_index, rotate


def create_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).selectExpr(
        "*", "'clash' AS vector", "'clash' AS bucket"
    )


def compute_recall(results, vectors, query_ids):
    """Return recall@10, asserting that the results are correctly ordered and have exact distances."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(
            vectors.astype(float) - vectors[query_id].astype(float), axis=1
        )
        distances[query_id] = np.inf
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row["rank"],
        )
        assert [row["rank"] for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / (10 * len(query_ids))


def test_rotation_matches_hadamard_transform_and_is_orthogonal():
    hadamard_2 = np.array([[1, 1], [1, -1]])
    np.testing.assert_allclose(
        rotate(np.eye(8), np.ones((1, 8))),
        np.kron(hadamard_2, np.kron(hadamard_2, hadamard_2)) / np.sqrt(8),
    )
    rotated = rotate(np.eye(16), np.random.default_rng(0).choice([-1.0, 1.0], (3, 16)))
    np.testing.assert_allclose(rotated.T @ rotated, np.eye(16), atol=1e-12)


def test_probe_sequence_starts_at_home_bucket_and_covers_all_buckets():
    hasher = CrossPolytopeHash.draw(np.zeros(6), tables=3, buckets=60, seed=1)
    vectors = np.random.default_rng(1).normal(size=(20, 6))
    probed_buckets = hasher.buckets(vectors, hasher.buckets_per_table)
    assert (probed_buckets[:, :, :1] == hasher.buckets(vectors)).all()
    assert (
        np.sort(probed_buckets.reshape(20, -1))
        == np.arange(3 * hasher.buckets_per_table)
    ).all()


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = np.stack(
        pq.read_table(f"{large_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_numpy()
    )
    assert (
        compute_recall(
            jobs.nearest_neighbours(spark, large_dir).collect(),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.93
    )


def test_clusters_with_varying_norms_and_many_duplicates_need_few_probes(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 16)
    monkeypatch.setattr(groups, "BLOCK_TILES", 2)
    rng = np.random.default_rng(2)
    centres = 5 + rng.normal(size=(40, 24)) * rng.uniform(1, 4, (40, 1))
    vectors = (
        centres[rng.integers(40, size=1500)] + 0.3 * rng.normal(size=(1500, 24))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors))
    index = build_index(embeddings_df, tables=4)
    assert index.probes < index.hashing.buckets_per_table / 10
    assert (
        compute_recall(
            index.search(embeddings_df.filter("vec_id % 10 = 0")).collect(),
            vectors,
            range(0, 1500, 10),
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    valid_rows = [(1, [1, 0]), (2, [0, -1]), (3, [0, 1]), (3, [0, 1]), (4, [3])]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])]
    )
    results = (
        build_index(embeddings_df)
        .search(embeddings_df)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row.query_id for row in results] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]
    assert [(row.vec_id, row.score) for row in results[:3]] == [
        (2, 2**0.5),
        (3, 2**0.5),
        (4, 2.0),
    ]


def test_outlier_query_still_returns_k_neighbours(spark):
    index = build_index(
        create_embeddings_df(
            spark, [(vec_id, [vec_id % 2 - 0.5] + [0] * 15) for vec_id in range(40)]
        ),
        tables=1,
    )
    assert index.probes == 1
    counts_df = (
        index.search(create_embeddings_df(spark, [(0, [-0.5]), (99, [0, 0, 0, 1])]))
        .groupBy("query_id")
        .count()
    )
    assert dict(counts_df.collect()) == {0: 10, 99: 10}


def test_empty_table(spark):
    empty_df = create_embeddings_df(spark, [])
    assert build_index(empty_df).search(empty_df).collect() == []
