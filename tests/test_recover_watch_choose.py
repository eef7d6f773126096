"""Recovered documents, fill levels followed as a stream, and learned warehouse choices."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from builders import DAY, table, tables
from depotflow.plans import choice
from depotflow.sources.tables import read_table
from depotflow.streaming.fill_stream import fill_levels, run_fill_stream


def test_fill_levels_in_any_order(spark, scratch):
    shop = tables(
        spark,
        capacities=[(5, 1, 100, 0), (7, 1, 20, 0)],
        inventory=[(5, 1, 10), (7, 1, None)],
        receipts=[(1, 1, 85, DAY, None), (2, 1, 20, DAY, None), (3, 1, 1, DAY, None), (4, 1, 9, DAY, 5), (5, 2, None, DAY, None)],
    )

    def at(hour):
        return datetime(2025, 1, 1, hour, tzinfo=timezone.utc)

    files = [
        [(1, 5, at(9), "model"), (2, 7, at(9), "model"), (2, 7, at(9), "model"), (4, 7, at(9), "model")],
        [(1, 7, at(8), "model"), (2, 5, at(9), "model"), (3, 5, at(7), "model"), (99, 5, at(9), "model")],
        [(3, 7, at(9), "manual"), (5, 9, at(9), "manual")],
    ]
    want = {(5, 1): (2, 105, 10, 100, True), (7, 1): (1, 1, 0, 20, False), (9, 2): (1, 0, 0, 0, False)}
    for name, order in (("a", files), ("b", files[::-1])):
        for rows in order:  # the stream stops after each file and goes on from there
            table(spark, "placements", rows).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}/in")
            run_fill_stream(spark, f"{scratch}/{name}/in", f"{scratch}/{name}/out")
        found = {(r.warehouse_id, r.product_id): tuple(r)[2:] for r in fill_levels(spark, shop, f"{scratch}/{name}/out").collect()}
        assert found == want
    assert fill_levels(spark, shop, f"{scratch}/none").count() == 0


def test_choices_add_up_and_hit_as_often_as_habit(spark, sf_mid, scratch):
    receipts, products, warehouses = (read_table(spark, sf_mid, name) for name in ("receipts", "products", "warehouses"))
    rows = choice.judge_choice(receipts, products, warehouses, f"{scratch}/model").collect()
    history = receipts.where((F.col("received_on") < F.lit(date(2025, 1, 1))) & F.col("warehouse_id").isNotNull())
    habit = {(r.product_id, r.warehouse_id): r["count"] for r in history.groupBy("product_id", "warehouse_id").count().collect()}
    by_product = defaultdict(list)
    for r in rows:
        by_product[r.product_id].append(r)
    total = hits = usual = 0
    for product, found in by_product.items():
        assert sum(r.probability for r in found) == pytest.approx(1) and all(0 <= r.probability <= 1 for r in found)
        total += sum(r.test_receipts for r in found)
        hits += min(found, key=lambda r: (-r.probability, r.warehouse_id)).test_receipts
        usual += min(found, key=lambda r: (-habit.get((product, r.warehouse_id), 0), r.warehouse_id)).test_receipts
    assert hits >= usual - 0.01 * total > 0
