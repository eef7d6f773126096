"""Consecutive nights, placing in order, occupancy limits, name matching, reconciling and the backtest."""

from __future__ import annotations

import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from builders import DAY, table, tables
from depotflow.operators.assignment import pending_pair_features
from depotflow.operators.eligibility import pending_receipts
from depotflow.plans import  model


def by_warehouse(rows):
    """A stand-in for the model: higher warehouse ids are more probable, 7 and 8 equally."""
    return rows.withColumn("probability", F.least(F.col("warehouse_id"), F.lit(7)) / 10)


class Bundle:
    own_class_probability = staticmethod(by_warehouse)


@pytest.fixture
def shop(spark):
    return tables(
        spark,
        products=[(1, "ball", "toys"), (2, "boot", "shoes"), (3, "pen", None), (4, "cup", "glass")],
        warehouses=[(5, "toys"), (7, "toys, shoes"), (8, "toys")],
        capacities=[(5, 1, 100, 0), (7, 1, 50, 0), (8, 1, 50, 0), (7, 2, 20, 0)],
        inventory=[(5, 1, 10), (7, 1, None)],
        receipts=[
            (1, 1, 40, DAY, None), (2, 1, 40, DAY, None), (3, 1, 40, DAY, None), (4, 1, 40, DAY, None),
            (5, 1, 7, DAY, None), (6, 2, 19, DAY, None), (7, 2, 1, DAY, None), (8, 3, 1, DAY, None),
            (9, 4, 1, DAY, None), (10, 1, None, DAY, None), (11, 99, 1, DAY, None), (12, 1, 5, DAY, 5),
        ],
    )


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def page(product, quantity, day="03-11-2025"):
    """Text of a receipt page made up for the test."""
    return f"Producto: {product}\nCantidad: {quantity}\nFecha de Ingreso: {day}"


def doc(name, text, modified=datetime(2024, 5, 1, tzinfo=timezone.utc)):
    return (f"/data/inbox/{name}.pdf", modified, 1, None if text is None else [text])


def test_split_size_and_preparation_follow_the_parameters(spark, sf_small, scratch):
    rows = model.training_rows(spark, sf_small)
    run = model.train(spark, rows, scratch, num_trees=2, max_depth=3, test_fraction=(2, 5), fit_on="train")
    split = spark.read.parquet(run.split_dir)
    assert split.where("is_test").count() == -(-rows.count() * 2 // 5)
    top = split.where("not is_test").agg(F.max("units_sold")).first()[0]
    assert run.state.maxs[3] == top
    with pytest.raises(ValueError, match="fit_on"):
        model.train(spark, rows, scratch, fit_on="some")
