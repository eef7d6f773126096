"""Exact nearest neighbours of many vectors, without comparing all pairs.

Splits of one column each divide the vectors into cells, the widest column first, so that
vectors of different categories soon part.  The smallest box around each cell's references
is known.  A query first searches its own cell.  The distance of its last neighbour there
tells which other cells can hold a nearer one: those behind no split, and in no box, that is
farther away.  Only these are searched too.

Cells keep to a size by which one fits in a task's memory.  References with the same
vector are reduced to as many as can be neighbours.  A cell that many queries ask for is
copied to several tasks, through which its queries stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.operators.features import PAIR

#: References in a cell, about, and the most cells; splits and boxes are sent to all tasks.
CELL_ROWS, MAX_CELLS = 1_000, 8_192
#: References of each cell, about, that the splits are chosen by.
SEEN_A_CELL = 8
#: Queries that one copy of a cell answers, about.
QUERIES_A_COPY = 50_000
#: Distances that are computed at once, and queries whose cells are looked up at once.
DISTANCES_AT_ONCE, QUERIES_AT_ONCE = 500_000, 1_000
FOUND = "product_id long, warehouse_id long, distance double, near_product_id long, near_warehouse_id long"


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of arrays of equal length as one row each."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From each row of ``a`` to each of ``b``."""
    result = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        if x.min() == x.max() == y.min() == y.max():
            continue  # the same everywhere
        gap = y - x[:, None]
        gap *= gap
        result += gap
    return result


def blocks(rows: int, others: int) -> Iterator[slice]:
    """Slices of ``rows`` whose distances to ``others`` are computed at once."""
    step = max(1, DISTANCES_AT_ONCE // max(1, others))
    return (slice(start, start + step) for start in range(0, rows, step))


def choose_splits(points: np.ndarray, most: int) -> list[tuple[int, float, int, int]]:
    """Splits that leave at most ``most`` of ``points`` together, unless they are equal.

    Each is ``(column, cut, low, high)``: where vectors up to the cut and above it go on, the
    number of another split or ``~cell``.
    """
    splits, cells, todo = [], 0, [(np.arange(len(points)), None)]
    while todo:
        rows, above = todo.pop()
        part = points[rows]
        values = np.zeros(0)
        if len(rows) > most:
            column = int(np.lexsort((part.std(axis=0), np.ptp(part, axis=0)))[-1])
            values = np.sort(part[:, column])
        steps = np.flatnonzero(values[1:] > values[:-1])
        if steps.size:
            at = steps[np.abs(steps + 1 - len(rows) / 2).argmin()]
            middle = (values[at] + values[at + 1]) / 2
            cut = float(middle if middle < values[at + 1] else values[at])
            name = len(splits)
            splits.append([column, cut, None, None])
            low = part[:, column] <= cut
            todo += [(rows[low], (name, 2)), (rows[~low], (name, 3))]
        else:
            name, cells = ~cells, cells + 1
        if above:
            splits[above[0]][above[1]] = name
    return [tuple(split) for split in splits]


def cells_within(vectors: np.ndarray, splits: list[tuple[int, float, int, int]], reach: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(row, cell)`` for each row's own cell and those behind no split farther than its squared ``reach``."""
    found, todo = [], [(0 if splits else ~0, np.arange(len(vectors)))]
    while todo:
        at, rows = todo.pop()
        if at < 0:
            found.append((rows, np.full(len(rows), ~at)))
        elif len(rows):
            column, cut, low, high = splits[at]
            gap = vectors[rows, column] - cut
            near = gap * gap <= reach[rows] if reach is not None else np.zeros(len(rows), bool)
            todo += [(low, rows[near | (gap <= 0)]), (high, rows[near | (gap > 0)])]
    return tuple(np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def with_cell(rows: DataFrame, splits: list[tuple[int, float, int, int]]) -> DataFrame:
    """``rows`` (``product_id``, ``warehouse_id``, ``features``) with their own ``cell``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cell = cells_within(matrix(batch.column(2)), splits)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell[np.argsort(row)])], [*batch.schema.names, "cell"])

    return rows.select(*PAIR, "features").mapInArrow(run, "product_id long, warehouse_id long, features array<double>, cell long")


def search(queries: DataFrame, references: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest references of each query's ``cell``, ties to the lowest pair."""
    copies = F.broadcast(queries.groupBy("cell").agg((F.count(F.lit(1)) / QUERIES_A_COPY + 1).cast("long").alias("copies")))
    asked = queries.join(copies, "cell").withColumn("copy", F.pmod(F.xxhash64(*PAIR), F.col("copies")))
    offered = references.join(copies, "cell").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    columns = ["cell", "copy", "asks", *PAIR, "features"]
    both = offered.withColumn("asks", F.lit(False)).select(columns).unionByName(asked.withColumn("asks", F.lit(True)).select(columns))
    parts = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = both.repartition(parts, "cell", "copy").sortWithinPartitions("cell", "copy", "asks", *PAIR)

    def nearest(ids: np.ndarray, vectors: np.ndarray, near_ids: np.ndarray, points: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in blocks(len(vectors), len(points)):
            distances = squared_distances(vectors[at], points)
            last = np.partition(distances, min(k, len(points)) - 1)[:, min(k, len(points)) - 1]
            row, near = np.nonzero(distances <= last[:, None])
            distance = distances[row, near]
            order = np.lexsort((near, distance, row))
            row, near, distance = row[order], near[order], distance[order]
            place = np.arange(row.size) - np.searchsorted(row, row)
            row, near, distance = (x[place < k] for x in (row, near, distance))
            columns = [*ids[:, at][:, row], distance, *near_ids[:, near]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in FOUND.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, points = None, [], None
        for batch in batches:
            key = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
            cuts = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0)][: batch.num_rows])
            for a, b in zip(cuts, [*cuts[1:], batch.num_rows]):
                ids = np.stack([batch.column(i).to_numpy()[a:b] for i in (3, 4)])
                part = (ids, matrix(batch.column(5).slice(a, b - a)))
                if now != tuple(key[:2, a]):
                    now, held, points = tuple(key[:2, a]), [], None
                if not key[2, a]:
                    held.append(part)
                    continue
                if points is None and held:
                    points = (np.concatenate([x for x, _ in held], axis=1), np.concatenate([x for _, x in held]))
                if points:
                    yield from nearest(*part, *points)

    return dealt.mapInArrow(run, FOUND)


def nearest_neighbours(references: DataFrame, queries: DataFrame, k: int, work: str, cell_rows: int = CELL_ROWS, exact: bool = True) -> DataFrame:
    """The ``k`` nearest of ``references`` for each of ``queries``, one row each, with the squared ``distance``.

    Both have ``product_id``, ``warehouse_id`` and ``features``; ties go to the lowest pair.
    Steps are written below the folder ``work``.  With ``exact=False`` only a query's own
    cell is searched.
    """
    spark = references.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    equal = Window.partitionBy(F.xxhash64("features"), "features").orderBy(*PAIR)  # numbers sort faster than arrays
    kept = references.select(*PAIR, "features").withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k)
    kept = written(kept.drop("place"), "references")
    count = kept.count()
    if not count:
        return spark.createDataFrame([], FOUND)
    cells = min(MAX_CELLS, 1 + count // cell_rows)
    seen = kept.where(F.pmod(F.xxhash64("features"), F.lit(count)) < SEEN_A_CELL * cells).select("features").toArrow()
    splits = choose_splits(np.unique(matrix(seen.column(0).combine_chunks()), axis=0), SEEN_A_CELL) if cells > 1 and len(seen) else []
    kept = written(with_cell(kept, splits), "cells")
    asked = written(with_cell(queries, splits), "queries")
    first = written(search(asked, kept, k), "first")
    if not exact:
        return first

    width = len(kept.first()["features"])
    sides = [side(F.get("features", F.lit(i))) for side in (F.min, F.max) for i in range(width)]
    boxes = np.array([tuple(row) for row in kept.groupBy("cell").agg(*sides).collect()])  # one row for each cell
    boxes = boxes[boxes[:, 0].argsort()]
    names, (lows, highs) = boxes[:, 0].astype(np.int64), np.split(boxes[:, 1:], 2, axis=1)

    def reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES_AT_ONCE):
                part = batch.slice(start, QUERIES_AT_ONCE)
                vectors, own, last = matrix(part.column(2)), part.column(3).to_numpy(), part.column(4).to_numpy()
                row, cell = cells_within(vectors, splits, last)
                other = (cell != own[row]) & np.isin(cell, names)
                row, cell = row[other], cell[other]
                box, distance = np.searchsorted(names, cell), np.zeros(len(row))
                for x, low, high in zip(vectors.T, lows.T, highs.T):
                    distance += np.maximum(np.maximum(low[box] - x[row], x[row] - high[box]), 0) ** 2
                near = distance <= last[row]
                rows = part.select(list(range(3))).take(pa.array(row[near]))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cell[near])], [*rows.schema.names, "cell"])

    last = F.when(F.count(F.lit(1)) >= k, F.max("distance")).otherwise(F.lit(float("inf"))).alias("last")
    bounds = asked.join(first.groupBy(*PAIR).agg(last), PAIR).select(*PAIR, "features", "cell", "last")
    others = written(bounds.mapInArrow(reachable, asked.schema), "others")
    found = first.unionByName(search(others, kept, k))
    best = Window.partitionBy(*PAIR).orderBy("distance", "near_product_id", "near_warehouse_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def majority(neighbours: DataFrame) -> DataFrame:
    """``(product_id, warehouse_id, predicted_warehouse_id, votes)``: the commonest warehouse, ties to the lowest id."""
    votes = neighbours.groupBy(*PAIR, "near_warehouse_id").agg(F.count(F.lit(1)).cast("int").alias("votes"))
    best = votes.groupBy(*PAIR).agg(F.max(F.struct("votes", (-F.col("near_warehouse_id")).alias("rank"))).alias("best"))
    return best.select(*PAIR, (-F.col("best.rank")).alias("predicted_warehouse_id"), "best.votes")
