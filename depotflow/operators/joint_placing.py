"""Placing all pending receipts together, within capacity and with the highest summed probability.

A product's receipts all have the same candidate warehouses, and a warehouse's probability
doesn't depend on the receipt.  So receipts of one product and quantity are alike, and only
their number matters: receipts are counted by quantity first, and a product with very many
of them is shared out as quickly as any other.  Quantities beyond the product's largest
capacity can't be placed and are left out before, which bounds what one product brings along.

Most receipts count most, so the most probable warehouse takes the smallest ones, as many as
fit.  Its last free space is used up by exchanging some for larger ones, which leaves small
ones to the next warehouse.  The shares are then dealt to single receipts by their rank among
those of their product and quantity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.capacity import MAX_OCCUPANCY
from depotflow.operators.assignment import ASSIGNED, KEY, NO_CAPACITY, decision_status, join_on_key, request_keys
from depotflow.operators.stock_order import fits, product_choices

#: Receipts of one product and quantity that are ranked in one task.
RANKED_TOGETHER = 200_000

SHARES = "array<struct<quantity: bigint, receipts: bigint, warehouse_id: bigint, probability: double>>"


def free_units(stock: int, max_units: int, max_occupancy: float = MAX_OCCUPANCY) -> int:
    """The largest summed quantity that passes the capacity rule; negative if the warehouse is overfull."""
    if max_units <= 0:
        return 0
    units = int(min(max_occupancy, 1) * max_units) - stock + 1
    while not fits(stock, max_units, units, max_occupancy):
        units -= 1
    return units


def fill(room: int, quantities: np.ndarray, left: np.ndarray) -> np.ndarray:
    """How many receipts of each quantity (ascending, none negative) to put into ``room`` units.

    As many as possible, and of the ways to do so one that leaves little room.
    """
    taken = np.zeros_like(left)
    if room < 0 or not left.size:
        return taken
    # more of one quantity than fit are never needed; this also keeps the sums small
    useful = np.where(quantities > 0, np.minimum(left, room // np.maximum(quantities, 1)), left)
    sums = np.cumsum(quantities * useful)
    whole = int(np.searchsorted(sums, room, side="right"))
    taken[:whole] = useful[:whole]
    free = room - (int(sums[whole - 1]) if whole else 0)
    if whole < left.size:
        taken[whole] = free // quantities[whole]
        free -= int(taken[whole] * quantities[whole])
    while free > 0:
        small, large = np.flatnonzero(taken), np.flatnonzero(left - taken)
        if not small.size or not large.size:
            break
        best = np.searchsorted(quantities[large], quantities[small] + free, side="right") - 1
        gains = np.where(best >= 0, quantities[large[best]] - quantities[small], 0)
        at = int(gains.argmax())
        gain = int(gains[at])
        if gain <= 0:
            break
        a, b = small[at], large[best[at]]
        times = min(int(taken[a]), int(left[b] - taken[b]), free // gain)
        taken[a] -= times
        taken[b] += times
        free -= times * gain
    return taken


def share_out(
    warehouses: list[tuple[int, float, int]], counts: list[tuple[int, int]]
) -> tuple[float, list[tuple[int, int, int, float]]]:
    """Shares of one product's receipts, and their summed probability.

    ``warehouses`` are ``(warehouse_id, probability, free units)``, most probable first;
    ``counts`` are ``(quantity, receipts)``.  A share is ``(quantity, receipts,
    warehouse_id, probability)``.  Receipts with a negative quantity give space back; they
    go together to the warehouse where that helps most.
    """
    counts = sorted(counts)
    negative = [(q, n) for q, n in counts if q < 0]
    given_back = -sum(q * n for q, n in negative)
    quantities = np.array([q for q, _ in counts if q >= 0], np.int64)
    receipts = np.array([n for q, n in counts if q >= 0], np.int64)

    def shared(host: int | None) -> tuple[float, list[tuple[int, int, int, float]]]:
        total, shares, left = 0.0, [], receipts.copy()
        for i, (warehouse, probability, room) in enumerate(warehouses):
            if i == host:
                room += given_back
                shares += [(q, n, warehouse, probability) for q, n in negative]
                total += probability * sum(n for _, n in negative)
            taken = fill(room, quantities, left)
            left -= taken
            total += probability * int(taken.sum())
            shares += [(int(quantities[j]), int(taken[j]), warehouse, probability) for j in np.flatnonzero(taken)]
        return total, shares

    hosts = [i for i, (_, _, room) in enumerate(warehouses) if room + given_back >= 0] if negative else []
    return max((shared(host) for host in hosts or [None]), key=lambda found: found[0])


def key_shares(pending: DataFrame, products: DataFrame, pairs: DataFrame, max_occupancy: float = MAX_OCCUPANCY) -> DataFrame:
    """``(product_id, quantity, receipts, status, cuts)``: where the receipts of each product and quantity go.

    ``pairs`` are the scored candidate pairs.  ``cuts`` are ``(upto, warehouse_id,
    probability)`` in order: receipts ranked up to ``upto`` go there, those beyond the last
    cut nowhere.  Write the result before dealing it to receipts, so that it is made once.
    """
    choices = product_choices(pairs)
    keys = request_keys(pending).join(products.select("product_id", "category"), "product_id", "left")
    keys = keys.join(choices, "product_id", "left")
    status = decision_status(F.col("category"), F.size("choices"), F.col("quantity"), F.lit(1), ASSIGNED)
    judged = keys.select(*KEY, "receipts", status.alias("status"))

    given_back = keys.where(F.col("quantity") < 0).groupBy("product_id").agg((-F.sum("units")).alias("given_back"))
    most = F.array_max(F.transform("choices", lambda w: F.greatest(w["max_units"] - w["stock"], F.lit(0))))
    open_keys = keys.where((F.size("choices") > 0) & F.col("quantity").isNotNull()).join(given_back, "product_id", "left")
    open_keys = open_keys.where(F.col("quantity") <= most + F.coalesce("given_back", F.lit(0)))
    counted = open_keys.groupBy("product_id").agg(F.collect_list(F.struct("quantity", "receipts")).alias("counts"))
    parts = int(pending.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # else few bytes would mean few tasks

    @F.udf(SHARES, useArrow=True)
    def shares(warehouses, counts):
        rooms = [(w["warehouse_id"], -w["rank"], free_units(w["stock"], w["max_units"], max_occupancy)) for w in warehouses]
        return share_out(rooms, [(c["quantity"], c["receipts"]) for c in counts])[1]

    dealt = counted.join(choices, "product_id").repartition(parts, "product_id")
    dealt = dealt.select("product_id", F.explode(shares("choices", "counts")).alias("share")).select("product_id", "share.*")
    order = Window.partitionBy(*KEY).orderBy(F.desc("probability"), "warehouse_id")
    cuts = dealt.withColumn("upto", F.sum("receipts").over(order)).groupBy(*KEY)
    cuts = cuts.agg(F.array_sort(F.collect_list(F.struct("upto", "warehouse_id", "probability"))).alias("cuts"))
    found = join_on_key(judged, cuts, "left")
    return found.withColumn("status", F.when((F.col("status") == ASSIGNED) & F.col("cuts").isNull(), NO_CAPACITY).otherwise(F.col("status")))


def deal_shares(pending: DataFrame, keys: DataFrame) -> DataFrame:
    """``(receipt_id, status, warehouse_id, probability)`` of every pending receipt, from written :func:`key_shares`.

    Only receipts whose product and quantity go to several places are ranked.  A hot key's
    receipts are first spread over groups by a hash of their id; a group's ranks start
    where the groups before it end.
    """
    groups = F.ceil(F.col("receipts") / RANKED_TOGETHER)
    rows = join_on_key(pending.select("receipt_id", *KEY), keys, "left")
    together = F.col("cuts").isNull() | (F.get("cuts", 0)["upto"] == F.col("receipts"))
    alike = rows.where(together).withColumn("cut", F.get("cuts", 0))
    ranked = rows.where(~together).withColumn("group", F.pmod(F.xxhash64("receipt_id"), groups))
    before = Window.partitionBy(*KEY).orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranked.groupBy(*KEY, "group").agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select(*KEY, "group", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*KEY, "group").orderBy("receipt_id"))
    ranked = ranked.withColumn("place", place).join(starts, [*KEY, "group"])
    ranked = ranked.withColumn("cut", F.get(F.filter("cuts", lambda cut: cut["upto"] >= F.col("start") + F.col("place")), 0))

    status = F.when((F.col("status") == ASSIGNED) & F.col("cut").isNull(), NO_CAPACITY).otherwise(F.col("status"))
    columns = ["receipt_id", status.alias("status"), "cut.warehouse_id", "cut.probability"]
    return alike.select(*columns).unionByName(ranked.select(*columns))
