"""Nearest neighbours against a search of all pairs."""

from __future__ import annotations

import random

import pytest

from depotflow.operators.neighbours import majority, nearest_neighbours

SCHEMA = "product_id long, warehouse_id long, features array<double>"


@pytest.fixture
def vectors():
    """Coarse grid values, so that there are many ties, and one vector that a third of the rows share."""
    rng = random.Random(11)

    def vector():
        kind = rng.randrange(3)
        numbers = [rng.randrange(5) / 4, rng.randrange(40) / 8]
        return [0.5, 0.5, 1.0, 0.0, 0.0] if rng.random() < 1 / 3 else [*numbers, *(float(i == kind) for i in range(3))]

    return [(i // 4, i % 4, vector()) for i in range(600)], [(i, 1, vector()) for i in range(90)] + [(90, 1, [9.0, -9.0, 0.0, 0.0, 0.0])]


@pytest.mark.parametrize("known", [600, 3])
def test_neighbours_equal_a_search_of_all_pairs(spark, vectors, scratch, known):
    references, queries = vectors[0][:known], vectors[1]
    found = nearest_neighbours(
        spark.createDataFrame(references, SCHEMA), spark.createDataFrame(queries, SCHEMA), 5, scratch, cell_rows=20
    )
    near = {}
    for row in found.collect():
        near.setdefault(row.product_id, []).append((row.distance, row.near_product_id, row.near_warehouse_id))
    votes = {row.product_id: (row.predicted_warehouse_id, row.votes) for row in majority(found).collect()}
    for product, _, query in queries:
        all_pairs = sorted((sum((a - b) ** 2 for a, b in zip(query, v)), p, w) for p, w, v in references)[:5]
        assert sorted(near[product]) == all_pairs
        warehouses = [w for _, _, w in all_pairs]
        assert votes[product] == min(((w, warehouses.count(w)) for w in warehouses), key=lambda x: (-x[1], x[0]))


def test_no_references(spark, vectors, scratch):
    nothing = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(nothing, spark.createDataFrame(vectors[1], SCHEMA), 5, scratch).count() == 0


def test_rows_of_other_categories_are_not_searched(spark, scratch):
    """Every category has near references for its queries, so that few queries need a second cell."""
    rng = random.Random(5)

    def vector(kind):
        return [rng.random() / 2, *(float(i == kind) for i in range(30))]

    references = spark.createDataFrame([(i, 1, vector(i % 30)) for i in range(1_500)], SCHEMA)
    queries = spark.createDataFrame([(i, 2, vector(i % 30)) for i in range(150)], SCHEMA)
    found = nearest_neighbours(references, queries, 5, scratch, cell_rows=50)
    assert found.count() == 5 * 150
    assert spark.read.parquet(f"{scratch}/others").count() <= 150
