"""Nearest vectors against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from vector_rows import SCHEMA, vectors

from depotflow.llm.vector_search import Tables, embedding_neighbours, hadamard, nearest_vectors


def all_neighbours(rows: list[tuple], k: int, every: int) -> dict[int, list[tuple]]:
    usable = {i: np.array(v, np.float32).astype(float) for i, v, *_ in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for query in (i for i in usable if i % every == 0):
        scores = sorted((-round(float(usable[query] @ v), 12), i) for i, v in usable.items() if i != query)
        found[query] = [(i, -score) for score, i in scores[:k]]
    return found


def test_hadamard_is_orthogonal():
    turned = hadamard(np.eye(16))
    assert np.allclose(turned @ turned.T, np.eye(16))
    near = Tables(dims=10, rotations=2)
    assert near.axes == 32 and near.buckets == 1024
    one = np.random.default_rng(1).normal(size=(5, 10))
    assert np.array_equal(near.order(one, 3)[:, 0], near.bucket(one, 3))


@pytest.mark.parametrize("options", [{}, {"bucket_rows": 1, "count": 3}, {"block_rows": 7}])
def test_visiting_every_bucket_is_exact(spark, options):
    rows = vectors()
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=6, recall=1.0, sample=1000, **options).collect()
    want = all_neighbours(rows, 6, 20)
    assert {row["query_id"] for row in found} == set(want)
    for row in found:
        assert [x["vec_id"] for x in row["near"]] == [i for i, _ in want[row["query_id"]]]
        assert np.allclose([x["score"] for x in row["near"]], [score for _, score in want[row["query_id"]]], atol=1e-12)


def test_recall(spark, sf_mid):
    found = embedding_neighbours(spark, sf_mid).groupBy("query_id").agg(F.collect_set("vec_id").alias("near")).collect()
    rows = spark.read.parquet(f"{sf_mid}/embeddings.parquet").select("vec_id", "embedding").collect()
    want = all_neighbours(rows, 20, 20)
    assert len(found) == len(want)
    assert np.mean([len({i for i, _ in want[row["query_id"]]} & set(row["near"])) / 20 for row in found]) >= 0.9


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "vec_id long, embedding array<double>")
    found = {row["query_id"]: [x["vec_id"] for x in row["near"]] for row in nearest_vectors(table, F.col("vec_id") < 2).collect()}
    assert found == {0: [1, 2, 3, 4], 1: [4, 3, 2, 0]}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    alone = spark.createDataFrame([(20, [1.0, 2.0], None)], SCHEMA)
    assert nearest_vectors(empty, F.lit(True)).count() == 0
    assert [list(row["near"]) for row in nearest_vectors(alone, F.lit(True)).collect()] == [[]]
