"""Clusters against a plain k-means over whole vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from vector_rows import SCHEMA, vectors

from depotflow.llm.centroid_clusters import cluster_vectors, embedding_clusters


def plain_clusters(rows: list[tuple], k: int, rounds: int) -> tuple[list[tuple], np.ndarray]:
    usable = [(i, v) for i, v, *_ in rows if v is not None and len(v) == 64 and None not in v and np.isfinite(v).all()]
    ids, points = [i for i, _ in usable], np.array([np.floor(256 * np.array(v, np.float32).astype(float)) for _, v in usable]).astype(int)
    first = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest(), points[i].tolist()))[:k]
    centroids = points[first]
    for step in range(rounds + 1):
        apart = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if step < rounds:
            centroids = np.array([points[nearest == c].sum(axis=0) // max(1, (nearest == c).sum()) if (nearest == c).any() else centroids[c] for c in range(len(centroids))])
    return sorted(zip(ids, nearest.tolist(), apart.min(axis=1).tolist())), centroids


@pytest.mark.parametrize("k, width", [(40, 2), (7, 5), (1000, 1)])
def test_equals_plain_clusters(spark, k, width):
    rows = vectors()
    rows += rows[5:8]
    found, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), k=k, width=width)
    want, want_centroids = plain_clusters(rows, k, 5)
    assert sorted(map(tuple, found.collect())) == want
    assert np.array_equal(centroids, want_centroids)


def test_query_sums_distances(spark, tmp_path):
    rows = vectors(200)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, centroids = plain_clusters(rows, 40, 5)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    total = sum(distance for *_, distance in want)
    inside = {c: sum(d for _, cluster, d in want if cluster == c) for _, c, _ in want}
    assert sorted(map(tuple, embedding_clusters(spark, str(tmp_path)).collect())) == [(i, c, d, inside[c], total, digests[c]) for i, c, d in want]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert embedding_clusters(spark, str(tmp_path)).count() == 0
