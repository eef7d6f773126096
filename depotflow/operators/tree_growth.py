"""Grow random forests from counted rows.

Numbers fall into at most 32 bins, so rows with equal bins, levels and class are one
*cell* with a count.  A bootstrap sample draws each row by a Poisson number with mean 1,
thus a cell of ``n`` rows by one with mean ``n``.  A node with many cells is split from
counts summed over all tasks; the cells of a smaller one meet in one task, which grows the
rest of that branch and drops cells as soon as their node is a leaf.

Nodes are numbered from 1 at the root; node ``i`` has the children ``2 i`` and ``2 i + 1``.
Which features a node may split on follows from seed, tree and number alone, so the trees
do not depend on where a node is grown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BINS = 32

#: Cells that one task draws from, about.  Samples depend on the number of parts, so it follows from the cells.
PART_CELLS = 25_000
#: The most cells of one node that meet in one task.
BRANCH_CELLS = 500_000
#: Nodes whose counts are held at a time.
_NODES_AT_ONCE = 2_048
_LEAST_GAIN = 1e-12

_SAMPLES = "tree int, node bigint, part int, codes binary, draws binary"
_TALLIES = "tree int, node bigint, counts binary, cells binary"
_NODES = "tree int, node bigint, slot int, cut int, gain double, counts array<double>"
_SAVED = (
    "treeID int, id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
    "gain double, leftChild int, rightChild int, slot int, cut int"
)


@dataclass(frozen=True)
class Growth:
    """What all tasks know: the columns' codes, the classes' weights and the settings."""

    numbers: int
    #: Distinct codes per column, numbers first; the last code of a categorical column stands for no level.
    sizes: tuple[int, ...]
    class_weights: tuple[float, ...]
    num_trees: int
    max_depth: int
    seed: int

    @property
    def starts(self) -> np.ndarray:
        """First slot of each column, and the number of slots: a number has one, a categorical column one for each level."""
        return np.cumsum([0] + [1 if f < self.numbers else size - 1 for f, size in enumerate(self.sizes)])

    @property
    def columns(self) -> list[str]:
        return [f"code_{f}" for f in range(len(self.sizes))] + ["label"]

    def slots(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        """The slots that each node may split on: the square root of all, rounded up."""
        count = int(self.starts[-1])
        few = int(np.ceil(np.sqrt(count)))
        of_node = _mixed(nodes.astype(np.uint64) + _mixed(np.array([self.seed * 1_000_003 + tree], dtype=np.int64).view(np.uint64)))
        order = _mixed(of_node[:, None] + np.arange(count, dtype=np.uint64))
        return np.argpartition(order, few - 1, axis=1)[:, :few]

    def gain(self, side: np.ndarray, total: np.ndarray) -> np.ndarray:
        """How much less Gini impurity is left when ``side`` is parted from ``total``; class counts on the last axis."""
        weights = np.array(self.class_weights)
        whole = total * weights
        return (_purity(side * weights) + _purity((total - side) * weights) - _purity(whole)) / np.maximum(whole.sum(-1), 1e-300)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers (SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _purity(counts: np.ndarray) -> np.ndarray:
    return np.einsum("...c,...c->...", counts, counts) / np.maximum(counts.sum(-1), 1e-300)


def choose_splits(
    growth: Growth, tree: int, nodes: np.ndarray, totals: np.ndarray, counts_of: Callable[[int, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Column, slot, cut and gain of each node's best split; without any gain the slot is -1.

    ``counts_of(column, places)`` gives drawn rows by node, code and class for the nodes at ``places``.
    A number goes right when its code is above the cut, a categorical column when its code is the cut.
    """
    slots = growth.slots(tree, nodes)
    gains, cuts, columns = np.zeros(slots.shape), np.zeros(slots.shape, np.int64), np.zeros(slots.shape, np.int64)
    for f, size in enumerate(growth.sizes):
        first, after = growth.starts[f : f + 2]
        k, j = np.nonzero((slots >= first) & (slots < after))
        if not len(k) or size < 2:
            continue
        places, at = np.unique(k, return_inverse=True)
        counts = counts_of(f, places)
        columns[k, j] = f
        if f < growth.numbers:
            by_cut = growth.gain(counts.cumsum(1)[:, :-1], totals[k][:, None])
            cuts[k, j] = by_cut.argmax(1)
            gains[k, j] = by_cut.max(1)
        else:
            cuts[k, j] = slots[k, j] - first
            gains[k, j] = growth.gain(counts[at, cuts[k, j]], totals[k])
    best = np.arange(len(nodes)), gains.argmax(1)
    return columns[best], np.where(gains[best] > _LEAST_GAIN, slots[best], -1), cuts[best], gains[best]


def grow_branch(growth: Growth, tree: int, root: int, codes: np.ndarray, draws: np.ndarray) -> pd.DataFrame:
    """All nodes from ``root`` down, given its cells: one row of ``codes`` for each column, the last for the class."""
    classes, grown = len(growth.class_weights), []
    waiting = [(codes, draws, np.zeros(len(draws), np.int64), np.array([root]))]
    while waiting:
        codes, draws, at, nodes = waiting.pop()
        if len(nodes) > _NODES_AT_ONCE:
            half = len(nodes) // 2
            low = at < half
            waiting += [(codes[:, low], draws[low], at[low], nodes[:half]), (codes[:, ~low], draws[~low], at[~low] - half, nodes[half:])]
            continue

        def counts_of(f: int, places: np.ndarray) -> np.ndarray:
            place = np.full(len(nodes), -1)
            place[places] = np.arange(len(places))
            mine, code, label, drawn = place[at], codes[f], codes[-1], draws
            if len(places) < len(nodes):
                keep = np.flatnonzero(mine >= 0)
                mine, code, label, drawn = mine[keep], code[keep], label[keep], drawn[keep]
            shape = len(places), growth.sizes[f], classes
            return np.bincount((mine * shape[1] + code) * classes + label, drawn, np.prod(shape)).reshape(shape)

        totals = np.bincount(at * classes + codes[-1], draws, len(nodes) * classes).reshape(-1, classes)
        slot, cut, gain = np.full(len(nodes), -1), np.zeros(len(nodes), np.int64), np.zeros(len(nodes))
        column = np.zeros(len(nodes), np.int64)
        mixed = np.flatnonzero(((totals > 0).sum(1) > 1) & (nodes < 2**growth.max_depth))
        if len(mixed):
            place = np.full(len(nodes), -1)
            place[mixed] = np.arange(len(mixed))
            keep = np.flatnonzero(place[at] >= 0)
            all_nodes, nodes, at, codes, draws = nodes, nodes[mixed], place[at[keep]], codes[:, keep], draws[keep]
            column[mixed], slot[mixed], cut[mixed], gain[mixed] = choose_splits(growth, tree, nodes, totals[mixed], counts_of)
            inner = slot[mixed] >= 0
            place = np.where(inner, inner.cumsum() - 1, -1)
            keep = np.flatnonzero(place[at] >= 0)
            if len(keep):
                at, codes, draws = at[keep], codes[:, keep], draws[keep]
                of = column[mixed][at]
                code, limit = codes[of, np.arange(len(at))], cut[mixed][at]
                right = np.where(of < growth.numbers, code > limit, code == limit)
                children = (2 * nodes[inner][:, None] + np.arange(2)).ravel()
                waiting.append((codes, draws, 2 * place[at] + right, children))
            nodes = all_nodes
        grown.append((nodes, slot, cut, gain, totals))
    node, slot, cut, gain, totals = (np.concatenate(parts) for parts in zip(*grown))
    return pd.DataFrame({"tree": tree, "node": node, "slot": slot, "cut": cut, "gain": gain, "counts": list(totals)})


def _drawn(growth: Growth, batches: Iterator[pd.DataFrame], splits: dict) -> Iterator[tuple]:
    """For each tree, the cells that this part's sample holds, and the node where each stands after ``splits``."""
    cells = pd.concat(batches).sort_values(growth.columns)
    codes, rows = cells[growth.columns].to_numpy(np.int64).T, cells["rows"].to_numpy()
    part = TaskContext.get().partitionId()
    for tree in range(growth.num_trees):
        draws = np.random.default_rng([growth.seed, part, tree]).poisson(rows)
        kept = np.flatnonzero(draws)
        mine, node = codes[:, kept], np.ones(len(kept), np.int64)
        for parent, (column, cut) in sorted(splits.get(tree, {}).items()):
            here = np.flatnonzero(node == parent)
            code = mine[column, here]
            node[here] = 2 * parent + (code > cut if column < growth.numbers else code == cut)
        yield part, tree, mine, draws[kept], node


def _split_large_nodes(growth: Growth, cells: DataFrame, cell_count: int, branch_cells: int) -> tuple[list[tuple], dict]:
    """Settle all nodes with more than ``branch_cells`` cells; returns them, and the splits by tree and node."""
    classes, widths = len(growth.class_weights), np.cumsum([0, *growth.sizes])
    done, splits = [], {}
    large = {(tree, 1) for tree in range(growth.num_trees)} if cell_count > branch_cells else set()
    while large:

        def tally(batches, large=large, splits=splits):
            for _, tree, codes, draws, node in _drawn(growth, batches, splits):
                for parent in [n for t, n in large if t == tree]:
                    here = np.flatnonzero(node == parent)
                    code = codes[:-1, here] + widths[:-1, None]
                    counts = np.bincount((code * classes + codes[-1, here]).ravel(), np.tile(draws[here], len(code)), widths[-1] * classes)
                    cells = np.bincount(code.ravel(), minlength=widths[-1])
                    yield pd.DataFrame({"tree": [tree], "node": [parent], "counts": [counts.tobytes()], "cells": [cells.tobytes()]})

        def split(key, tallies):
            tree, node = (int(x) for x in key)
            counts = sum(np.frombuffer(x) for x in tallies["counts"]).reshape(-1, classes)
            cells = sum(np.frombuffer(x, np.int64) for x in tallies["cells"])
            totals = counts[: widths[1]].sum(0)
            column, slot, cut, gain = (
                x[0] for x in choose_splits(growth, tree, np.array([node]), totals[None], lambda f, _: counts[None, widths[f] : widths[f + 1]])
            )
            codes = np.arange(growth.sizes[column])
            right = int(cells[widths[column] : widths[column + 1]][codes > cut if column < growth.numbers else codes == cut].sum())
            slot = slot if node < 2**growth.max_depth else -1
            row = {"tree": tree, "node": node, "slot": slot, "cut": cut, "gain": gain, "counts": totals}
            return pd.DataFrame([row | {"column": column, "left": int(cells[: widths[1]].sum()) - right, "right": right}])

        found = cells.mapInPandas(tally, _TALLIES).groupBy("tree", "node").applyInPandas(split, f"{_NODES}, column int, left bigint, right bigint").collect()
        large = set()
        splits = {tree: dict(known) for tree, known in splits.items()}
        for x in found:
            done.append((x.tree, x.node, x.slot, x.cut, x.gain, x.counts))
            if x.slot >= 0:
                splits.setdefault(x.tree, {})[x.node] = (x.column, x.cut)
                large |= {(x.tree, 2 * x.node + side) for side, n in enumerate((x.left, x.right)) if n > branch_cells}
    return done, splits


def _tree_layout(growth: Growth, nodes: pd.DataFrame) -> pd.DataFrame:
    """One tree numbered as Spark ML saves it; a split whose two leaves predict the same class becomes a leaf."""
    nodes = nodes.sort_values("node")
    number, slot = nodes["node"].to_numpy(), nodes["slot"].to_numpy().copy()
    counts = np.stack(nodes["counts"].to_numpy())
    stats = counts * np.array(growth.class_weights)
    prediction = stats.argmax(1)
    left = np.where(slot >= 0, np.searchsorted(number, 2 * number), 0)
    right = np.where(slot >= 0, left + 1, 0)
    while (same := (slot >= 0) & (slot[left] < 0) & (slot[right] < 0) & (prediction[left] == prediction[right])).any():
        slot[same] = -1
    alive, level = np.zeros(len(number), bool), np.array([0])
    while len(level):
        alive[level] = True
        level = level[slot[level] >= 0]
        level = np.concatenate([left[level], right[level]])
    position, inner = alive.cumsum() - 1, slot >= 0
    total = np.maximum(stats.sum(1), 1e-300)
    table = {
        "treeID": nodes["tree"].to_numpy(),
        "id": position,
        "prediction": prediction.astype(float),
        "impurity": 1 - ((stats / total[:, None]) ** 2).sum(1),
        "impurityStats": list(stats),
        "rawCount": counts.sum(1).astype(np.int64),
        "gain": np.where(inner, nodes["gain"], -1.0),
        "leftChild": np.where(inner, position[left], -1),
        "rightChild": np.where(inner, position[right], -1),
        "slot": slot,
        "cut": nodes["cut"].to_numpy(),
    }
    return pd.DataFrame(table)[alive]


def thresholds(rows: DataFrame, numbers: list[str]) -> list[list[float]]:
    """Where each number may be cut: between all values if they are few, else at evenly chosen quantiles.

    Quantiles are finer than the bins, as those at a frequent value are one cut.
    """
    shares = [i / (4 * MAX_BINS) for i in range(1, 4 * MAX_BINS)]
    found = rows.agg(
        *[F.percentile_approx(x, shares, 10_000) for x in numbers], *[F.approx_count_distinct(x) for x in numbers]
    ).first()
    cuts = []
    for x, quantiles, distinct in zip(numbers, found, found[len(numbers) :]):
        if distinct <= MAX_BINS:
            values = sorted(r[0] for r in rows.select(x).distinct().collect())
            cuts.append([(a + b) / 2 for a, b in zip(values, values[1:])])
        else:
            places = sorted(set(quantiles))
            step = max(1, len(places) / (MAX_BINS - 1))
            cuts.append([places[int(i * step)] for i in range(min(len(places), MAX_BINS - 1))])
    return cuts


def _bin(x: str, cuts: list[float]) -> Column:
    """How many of the ``cuts`` lie below ``x``."""
    return sum(((F.col(x) > F.lit(cut)).cast("int") for cut in cuts), F.lit(0))


def grow_trees(
    rows: DataFrame,
    numbers: list[str],
    levels: dict[str, int],
    class_weights: list[float],
    scratch_dir: str,
    num_trees: int,
    max_depth: int,
    seed: int,
    branch_cells: int = BRANCH_CELLS,
) -> DataFrame:
    """Nodes of a forest over ``rows``, as Spark ML saves them.

    ``levels`` names columns of level indexes with their number of levels.  ``label`` is the class.
    """
    cuts = thresholds(rows, numbers)
    sizes = tuple([len(c) + 1 for c in cuts] + [n + 1 for n in levels.values()])
    growth = Growth(len(numbers), sizes, tuple(class_weights), num_trees, max_depth, seed)
    codes = [_bin(x, c) for x, c in zip(numbers, cuts)] + [F.col(x).cast("int") for x in levels] + [F.col("label").cast("int")]
    named = [code.alias(name) for code, name in zip(codes, growth.columns)]
    rows.select(*named).groupBy(*growth.columns).agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{scratch_dir}/cells")
    cells = rows.sparkSession.read.parquet(f"{scratch_dir}/cells")
    count = cells.count()
    cells = cells.repartition(1 + count // PART_CELLS, *growth.columns)
    large, splits = _split_large_nodes(growth, cells, count, branch_cells)
    settled = {(tree, node) for tree, node, *_ in large}
    held = np.min_scalar_type(max(*sizes, len(class_weights)))

    def sample(batches):
        found = []
        for part, tree, mine, draws, node in _drawn(growth, batches, splits):
            for n in {1, *np.unique(node).tolist()}:
                if (tree, n) not in settled:
                    here = np.flatnonzero(node == n)
                    codes, drawn = mine[:, here].astype(held).tobytes(), draws[here].astype(np.uint32).tobytes()
                    found.append((tree, n, part, codes, drawn))
        yield pd.DataFrame(found, columns=["tree", "node", "part", "codes", "draws"])

    def grow(key, parts):
        parts = parts.sort_values("part")
        codes = np.concatenate([np.frombuffer(x, held).reshape(len(growth.columns), -1) for x in parts["codes"]], axis=1)
        draws = np.concatenate([np.frombuffer(x, np.uint32) for x in parts["draws"]])
        return grow_branch(growth, int(key[0]), int(key[1]), codes, draws)

    tasks = max(num_trees // 2, rows.sparkSession.sparkContext.defaultParallelism)
    nodes = cells.mapInPandas(sample, _SAMPLES).repartition(tasks, "tree", "node").groupBy("tree", "node").applyInPandas(grow, _NODES)
    if large:
        nodes = nodes.unionByName(rows.sparkSession.createDataFrame(large, _NODES))
    flat = nodes.repartition(tasks, "tree").groupBy("tree").applyInPandas(lambda tree: _tree_layout(growth, tree), _SAVED)

    slot, double = F.col("slot"), "array<double>"
    limits = F.array(*[F.array(*[F.lit(float(x)) for x in c]).cast(double) for c in cuts])
    limit = F.when(slot < len(numbers), F.get(F.get(limits, slot), F.col("cut"))).otherwise(0.5)  # one-hot slots hold 0 or 1
    split = F.struct(
        slot.alias("featureIndex"),
        F.when(slot < 0, F.array().cast(double)).otherwise(F.array(limit)).alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    saved = ["id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild"]
    return flat.select("treeID", F.struct(*saved, split.alias("split")).alias("nodeData"))
