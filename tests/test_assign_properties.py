"""Properties of the decision: one status per receipt, independent of order and neighbours."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from builders import DAY, tables
from depotflow.operators.assignment import decide_pending, receipt_decisions
from depotflow.operators.eligibility import pending_receipts

CATEGORIES = ["toys", "Toys", "shoes", "", None, "books "]
LISTS = ["toys,shoes", '["Shoes"]', None, "", "books", "{toys,books}"]


def _stand_in(df):
    # A deterministic score per pair, standing in for a model.
    return df.withColumn("probability", (F.col("warehouse_id") * 7 + F.col("product_id") * 3) % 10 / 10.0)


def _random_tables(spark, rng, extra=0):
    products = [(p, f"p{p}", rng.choice(CATEGORIES)) for p in range(1, 8)]
    warehouses = [(w, rng.choice(LISTS)) for w in range(1, 6)]
    caps = [(w, p, rng.choice([0, 50, 100, 200]), 0) for w in range(1, 6) for p in range(1, 8) if rng.random() < 0.7]
    inv = [(w, p, rng.choice([0, 10, 90, 150])) for w in range(1, 6) for p in range(1, 8) if rng.random() < 0.5]
    receipts = [
        (r, rng.randint(1, 9), rng.choice([None, 0, 5, 10, 60, 120]), DAY, rng.choice([None, None, 2]))
        for r in range(1, 40 + extra)
    ]
    return products, warehouses, caps, inv, receipts


def _decide(spark, parts):
    t = tables(spark, *parts[:4], receipts=parts[4])
    rows = receipt_decisions(pending_receipts(t.receipts), decide_pending(t, _stand_in)).collect()
    return rows, {r.receipt_id: (r.status, r.warehouse_id, r.probability) for r in rows}


def test_one_status_per_receipt_and_independent_of_order_and_neighbours(spark):
    rng = random.Random(7)
    for _ in range(3):
        products, warehouses, caps, inv, receipts = _random_tables(spark, rng)
        rows, base = _decide(spark, (products, warehouses, caps, inv, receipts))
        pending = [r for r in receipts if r[4] is None]
        assert len(rows) == len(pending) == len(base)

        shuffled = receipts[:]
        rng.shuffle(shuffled)
        _, again = _decide(spark, (products, warehouses, caps, inv, shuffled))
        assert again == base

        extra = [(1000 + i, rng.randint(1, 9), rng.choice([5, 60, None]), DAY, None) for i in range(15)]
        _, more = _decide(spark, (products, warehouses, caps, inv, receipts + extra))
        assert {k: v for k, v in more.items() if k in base} == base
