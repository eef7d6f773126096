"""Placing all pending receipts together: compared with an exhaustive search, and with the capacity rule."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from depotflow.operators.joint_placing import share_out


def highest_sum(warehouses, quantities):
    """Summed probability of the best of all ways to place the receipts."""
    best = 0.0
    for places in itertools.product([None, *range(len(warehouses))], repeat=len(quantities)):
        used = defaultdict(int)
        for quantity, place in zip(quantities, places):
            if place is not None:
                used[place] += quantity
        if all(units <= warehouses[place][2] for place, units in used.items()):
            best = max(best, sum(warehouses[place][1] for place in places if place is not None))
    return best


def test_shares_come_near_the_best_sum():
    rng = random.Random(1)
    found = possible = 0.0
    for case in range(200):
        warehouses = [(i, rng.random(), rng.randrange(-4, 25)) for i in range(rng.randrange(1, 4))]
        warehouses.sort(key=lambda w: -w[1])
        quantities = [rng.choice([0, 1, 2, 3, 5, 7, 9, 12, 15, -3][: 9 + case % 2]) for _ in range(rng.randrange(1, 6))]
        total, shares = share_out(warehouses, [(q, quantities.count(q)) for q in set(quantities)])
        used = defaultdict(int)
        for quantity, receipts, warehouse, _ in shares:
            used[warehouse] += quantity * receipts
        assert all(used[w] <= room for w, _, room in warehouses if w in used)
        found, possible = found + total, possible + highest_sum(warehouses, quantities)
    assert 0.99 * possible <= found <= possible + 1e-6
