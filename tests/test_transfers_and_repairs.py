"""Stock transfers keep their laws; misspelt categories find what they mean."""

from __future__ import annotations

import random
from collections import defaultdict

from builders import DAY, tables
from depotflow.plans.repairs import category_repairs
from depotflow.plans.transfers import match_transfers, surplus_and_room


def test_transfers_use_up_excess_or_room(spark):
    rng = random.Random(4)
    stock = {(w, p): rng.choice([0, 10, 19, 20, 25, 60]) for w in range(1, 7) for p in range(30)}
    shop = tables(
        spark,
        products=[(p, "x", "toys" if p % 7 else None) for p in range(30)],
        warehouses=[(w, "toys" if w < 5 else "shoes") for w in range(1, 6)],  # 6 is unknown, 5 accepts no toys
        capacities=[(w, p, 20, 0) for w, p in stock] + [(7, 1, 0, 0), (8, 1, None, 0)],
        inventory=[(w, p, q) for (w, p), q in stock.items() if q] + [(7, 1, 50), (8, 1, 50)],
    )
    rows = match_transfers(surplus_and_room(shop.products, shop.warehouses, shop.capacities, shop.inventory)).collect()
    given, taken, moved = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.units > 0
        given[r.from_warehouse_id, r.product_id] += r.units
        taken[r.to_warehouse_id, r.product_id] += r.units
        moved[r.product_id] += r.units
    assert len({r[:3] for r in rows}) == len(rows)
    excess = {pair: max(q - 19, 0) for pair, q in stock.items()}
    room = {(w, p): max(19 - q, 0) if w < 5 and p % 7 else 0 for (w, p), q in stock.items()}
    assert all(units <= excess[pair] for pair, units in given.items())
    assert all(units <= room[pair] for pair, units in taken.items())
    for product in range(30):
        sides = [sum(units for (_, p), units in side.items() if p == product) for side in (excess, room)]
        assert moved[product] == min(sides)


def test_categories_that_mean_the_same(spark):
    shop = tables(
        spark,
        products=[
            (1, "a", "Jardin"), (2, "b", "Jardin"), (3, "c", "{Jardín} "), (4, "d", "JARDÍN"), (5, "e", "Boats"),
            (6, "f", "!!"), (7, "g", ""), (8, "h", None), (9, "i", "jardín"),
        ],
        warehouses=[(1, "jardín, ??"), (2, "['Jardín', 'jar-din']"), (3, None)],
        receipts=[(1, 1, 5, DAY, None), (2, 2, 5, DAY, None), (3, 2, None, DAY, None), (4, 1, 5, DAY, 2), (5, 4, 5, DAY, None)],
    )
    rows = {r.category: tuple(r)[1:] for r in category_repairs(shop.products, shop.warehouses, shop.receipts).collect()}
    both = ["jar-din", "jardín"]
    assert rows == {
        "Jardin": (both, 2, 2, 3), "{Jardín} ": (both, 2, 1, 0), "jardín": (both, 2, 1, 0),
        "Boats": ([], 0, 1, 0), "!!": ([], 0, 1, 0),
    }
