"""Forests grown from counted rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from depotflow.operators.forest import fit_forest
from depotflow.operators.tree_growth import grow_trees


@pytest.fixture(scope="module")
def rows(spark):
    """Class 0 to 2 by level, but at level 2 by size; a tenth of the rows has another class."""
    level, size = F.col("id") % 3, F.col("id") * 7919 % 1000 / 1000
    label = F.when(level < 2, level).otherwise(F.when(size > 0.6, 2).otherwise(0))
    noisy = F.when(F.col("id") * 31 % 10 == 0, F.col("id") % 7 % 3).otherwise(label)
    return spark.range(6000).select(size.alias("size"), level.alias("level"), noisy.cast("int").alias("label"))


def _grown(rows, scratch, **settings):
    nodes = grow_trees(rows, ["size"], {"level": 3}, [1.0, 2.0, 1.5], scratch, num_trees=6, max_depth=9, seed=7, **settings)
    return sorted(nodes.select("treeID", "nodeData.*").collect(), key=lambda r: (r.treeID, r.id))


def test_nodes_split_over_all_tasks_are_those_grown_in_one(rows, tmp_path):
    whole = _grown(rows, str(tmp_path / "whole"))
    parted = _grown(rows, str(tmp_path / "parted"), branch_cells=20)
    assert len(whole) > 6 * 5
    assert [(r.treeID, r.id, r.split, r.impurityStats, r.leftChild, r.rightChild) for r in parted] == [
        (r.treeID, r.id, r.split, r.impurityStats, r.leftChild, r.rightChild) for r in whole
    ]


def test_forest_learns_levels_and_numbers(rows, tmp_path):
    forest = fit_forest(rows, ["size"], {"level": 3}, [1.0, 1.0, 1.0], str(tmp_path / "f"), num_trees=40, max_depth=6)
    cases = {(0.2, 0): 0, (0.9, 0): 0, (0.5, 1): 1, (0.1, 2): 0, (0.95, 2): 2}
    got = {(size, level): forest.predict(Vectors.dense(size, *np.eye(3)[level])) for size, level in cases}
    assert got == cases


def test_equal_rows_are_drawn_one_by_one(spark, tmp_path):
    rows = spark.range(10_000).select(F.lit(0.0).alias("size"), F.lit(0).alias("level"), (F.col("id") % 2).alias("label"))
    nodes = grow_trees(rows, ["size"], {"level": 1}, [1.0, 1.0], str(tmp_path / "f"), num_trees=100, max_depth=5, seed=1)
    drawn = np.array([r.n for r in nodes.where("nodeData.id = 0").select(F.col("nodeData.rawCount").alias("n")).collect()])
    assert len(drawn) == 100
    assert abs(drawn.mean() - 10_000) < 50
    assert 60 < drawn.std() < 140  # drawn all together they would vary by thousands
