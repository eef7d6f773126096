"""Hand-worked cases of the capacity rule, category lists and pair features."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import DAY, table, tables
from depotflow.functions.capacity import capacity_passes, capacity_reasons, occupancy
from depotflow.operators import eligibility
from depotflow.operators.assignment import decide_pending, receipt_decisions
from depotflow.operators.eligibility import pending_receipts
from depotflow.operators.features import RepeatedPairError, assert_unique_pairs, training_set
from depotflow.operators.assignment import pending_pair_features

CAPACITY_CASES = [
    # stock, quantity, max, reasons
    (85, 10, 100, []),
    (86, 10, 100, ["HIGH_OCCUPANCY"]),
    (90, 10, 100, ["HIGH_OCCUPANCY"]),
    (95, 10, 100, ["HIGH_OCCUPANCY", "INSUFFICIENT_SPACE"]),
    (96, 0, 100, ["HIGH_OCCUPANCY"]),
    (0, 10, 0, ["CAPACITY_UNDEFINED"]),
    (5, 0, 0, []),
    (0, None, 100, ["INVALID_QUANTITY"]),
    (10, 5, -3, ["CAPACITY_UNDEFINED"]),
]


def test_capacity_rule(spark):
    df = spark.createDataFrame(CAPACITY_CASES, "s bigint, q bigint, m bigint, want array<string>")
    s, q, m = F.col("s"), F.col("q"), F.col("m")
    out = df.select(
        "want",
        capacity_reasons(s, m, q).alias("got"),
        capacity_passes(s, m, q).alias("passes"),
        occupancy(s, m, q).alias("occ"),
    ).collect()
    for row in out:
        assert row.got == row.want
        assert row.passes == (len(row.want) == 0)
    assert out[0].occ == pytest.approx(0.95)


LIST_CASES = [
    ('["Toys", "Shoes"]', "SHOES", True),
    ("toys,,TOYS", "Toys", True),
    ("toys", "toys ", False),
    ("{toys,shoes}", "toys", False),
    ("{toys,shoes,books}", "shoes", True),
    ("Men's", "Men's", False),
    (None, "toys", False),
    ("", "toys", False),
    ("Alimentos; Mascotas", "mascotas", False),
    (" hogar , jardín\t", "Jardín", True),
]


@pytest.mark.parametrize("categories,category,eligible", LIST_CASES)
def test_category_lists(spark, categories, category, eligible):
    t = tables(
        spark,
        products=[(1, "p", category)],
        warehouses=[(5, categories)],
        receipts=[(1, 1, 3, DAY, None)],
    )
    rows = eligibility.eligible_warehouses(t.receipts, t.products, t.warehouses).collect()
    assert len(rows) == (1 if eligible else 0)


def test_repeated_entries_give_one_candidate(spark):
    t = tables(spark, products=[(1, "p", "Toys")], warehouses=[(5, "toys,,TOYS, toys")],
               receipts=[(1, 1, 3, DAY, None)])
    assert eligibility.eligible_warehouses(t.receipts, t.products, t.warehouses).count() == 1


def test_sales_inflated_in_training_not_in_scoring(spark):
    t = tables(
        spark,
        products=[(1, "p", "toys")],
        warehouses=[(5, "toys")],
        sales=[(5, 1, 4), (5, 1, 6), (5, 1, None)],
        receipts=[(10, 1, 1, DAY, 5), (11, 1, 2, DAY, 5), (12, 1, 3, DAY, 5), (13, 1, 4, DAY, None)],
    )
    train = training_set(t).collect()
    assert [(r.units_sold, r.stock, r.max_units) for r in train] == [(30, 0, None)]
    per_pair = training_set(t, "per_pair").collect()
    assert per_pair[0].units_sold == 10
    cand = pending_pair_features(t).collect()
    assert [(r.units_sold, r.max_units, r.min_units, r.stock) for r in cand] == [(10, 0, 0, 0)]


def test_pair_without_any_rows_is_kept(spark):
    t = tables(spark, products=[(1, "p", "toys")], warehouses=[(5, "toys")],
               receipts=[(10, 1, 1, DAY, 5)])
    row = training_set(t).collect()[0]
    assert (row.max_units, row.min_units, row.stock, row.units_sold) == (None, None, 0, 0)


def test_repeated_pair_fails(spark):
    caps = table(spark, "capacities", [(5, 1, 10, 1), (5, 1, 10, 1)])
    inv = table(spark, "inventory", [])
    with pytest.raises(RepeatedPairError):
        assert_unique_pairs(caps, inv)


def _stand_in(df):
    # A fixed score per warehouse, standing in for a model in rule tests.
    return df.withColumn(
        "probability", F.when(F.col("warehouse_id") == 6, 0.9).otherwise(F.lit(0.0))
    )


def test_statuses_and_no_reservation(spark):
    t = tables(
        spark,
        products=[(1, "a", "toys"), (2, "b", None), (3, "c", "promo"), (4, "d", "toys")],
        warehouses=[(5, "toys"), (6, "toys"), (7, None)],
        capacities=[(5, 1, 100, 0), (6, 1, 100, 0), (5, 4, 100, 0), (6, 4, 100, 0)],
        inventory=[(5, 4, 95), (6, 4, 99)],
        receipts=[
            (1, 1, 60, DAY, None),
            (2, 1, 60, DAY, None),
            (3, 2, 5, DAY, None),
            (4, 3, 5, DAY, None),
            (5, 1, None, DAY, None),
            (6, 4, 10, DAY, None),
            (7, 99, 5, DAY, None),
            (8, 1, 5, DAY, 5),
        ],
    )
    decisions = decide_pending(t, _stand_in)
    got = {
        r.receipt_id: (r.status, r.warehouse_id, r.probability)
        for r in receipt_decisions(pending_receipts(t.receipts), decisions).collect()
    }
    assert got == {
        1: ("ASSIGNED", 6, 0.9),
        2: ("ASSIGNED", 6, 0.9),
        3: ("NO_CATEGORY", None, None),
        4: ("NO_ELIGIBLE_WAREHOUSE", None, None),
        5: ("INVALID_QUANTITY", None, None),
        6: ("NO_CAPACITY", None, None),
        7: ("NO_CATEGORY", None, None),
    }


def test_unseen_warehouse_scores_zero_and_can_win(spark):
    t = tables(
        spark,
        products=[(1, "a", "toys")],
        warehouses=[(5, "toys"), (6, "toys")],
        capacities=[(5, 1, 100, 0)],
        receipts=[(1, 1, 10, DAY, None)],
    )
    got = receipt_decisions(pending_receipts(t.receipts), decide_pending(t, _stand_in)).collect()
    assert [(r.status, r.warehouse_id, r.probability) for r in got] == [("ASSIGNED", 5, 0.0)]


def test_ties_go_to_lowest_warehouse(spark):
    t = tables(
        spark,
        products=[(1, "a", "toys")],
        warehouses=[(9, "toys"), (3, "toys"), (4, "toys")],
        capacities=[(9, 1, 100, 0), (3, 1, 100, 0), (4, 1, 100, 0)],
        receipts=[(1, 1, 10, DAY, None)],
    )
    flat = lambda df: df.withColumn("probability", F.lit(0.5))
    got = receipt_decisions(pending_receipts(t.receipts), decide_pending(t, flat)).collect()
    assert got[0].warehouse_id == 3
