"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times) turns a vector
so that its nearest signed axis is a random but similar choice for similar vectors.  Each
table has its own rotations, and a bucket is the nearest axis after every rotation of the
table.  A query looks into several buckets of each table, the most promising first, and
its exact inner products with all vectors found there give the result.

How many buckets that takes depends on the data, so it is measured: the exact neighbours
of a bounded sample of queries show how far down the list their buckets stand.

Every bucket is cut into a grid of blocks, vectors by queries, so that a bucket which holds
a third of all rows is spread over many tasks and no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.llm.corpus import slices, staged

#: Vectors in a bucket, about, beyond which tables use one more rotation.
BUCKET_ROWS = 20_000
#: Vectors, and queries, in one block of a bucket.
BLOCK_ROWS = 20_000
#: Queries whose products with a block are held at once.
QUERIES_AT_ONCE = 256

NEAR = "query_id long, near array<struct<score:double,vec_id:long>>"
#: ``behind`` is the negative score, so that the natural order puts the best vector first.
FOUND = "query_id long, near array<struct<behind:double,vec_id:long>>"


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row, whose length is a power of two."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(-1, width // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, width)
        half *= 2
    return rows / np.sqrt(width)


@dataclass(frozen=True)
class Tables:
    """``count`` hash tables with ``rotations`` pseudo-rotations each."""

    dims: int
    count: int = 8
    rotations: int = 1
    seed: int = 7

    @property
    def axes(self) -> int:
        """Signed axes of a rotation; vectors are padded to a power of two."""
        return 2 << (self.dims - 1).bit_length()

    @property
    def buckets(self) -> int:
        return self.axes**self.rotations

    def near_axes(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each rotation of a table the product of every vector's direction with every signed axis."""
        largest = np.abs(vectors).max(axis=1, keepdims=True)  # first, so that squares neither overflow nor vanish
        scaled = vectors / largest
        padded = np.pad(scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, self.axes // 2 - self.dims)))
        for rotation in range(self.rotations):
            signs = np.random.default_rng([self.seed, table, rotation]).choice([-1.0, 1.0], (3, self.axes // 2))
            turned = reduce(lambda rows, sign: hadamard(rows * sign), signs, padded)
            yield np.concatenate([turned, -turned], axis=1)

    def bucket(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The bucket of each vector, numbered through all tables."""
        code = np.zeros(len(vectors), np.int64)
        for near in self.near_axes(vectors, table):
            code = code * self.axes + near.argmax(axis=1)
        return table * self.buckets + code

    def order(self, queries: np.ndarray, table: int) -> np.ndarray:
        """For each query all buckets of a table, the most promising first."""
        near = np.zeros((len(queries), 1))
        for axes in self.near_axes(queries, table):
            near = (near[:, :, None] + axes[:, None]).reshape(len(queries), -1)
        return table * self.buckets + np.argsort(-near, axis=1, kind="stable")


def usable_vectors(table: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` without null ids and vectors that are null, zero or hold a null or non-finite component."""

    def finite(x: Column) -> Column:
        return F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))

    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """``(vector, ids)``: every distinct vector with its ``k + 1`` smallest ids.

    A query wants at most ``k`` of them beside its own.
    """
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    wanted = rows.withColumn("place", F.dense_rank().over(by_id)).where(F.col("place") <= k + 1)
    return wanted.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest(query_ids: np.ndarray, queries: np.ndarray, vectors: np.ndarray, ids: pa.Array, k: int) -> pa.RecordBatch:
    """``(query_id, near)``: the ``k`` best vectors of each query, ties to the smaller id, its own id left out.

    ``vectors`` are distinct and ``ids`` their lists of ids.
    """
    counts = ids.value_lengths().to_numpy()
    flat, first = ids.flatten().to_numpy(), np.cumsum(counts) - counts
    most, found, behind = min(k + 1, len(vectors)), [], []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        block = queries[start : start + QUERIES_AT_ONCE]
        near = np.argpartition(-(block @ vectors.T), most - 1, axis=1)[:, :most]
        exact = (block[:, None] * vectors[near]).sum(axis=2)  # in the same order for every pair, whatever the block
        for own, places, score in zip(query_ids[start : start + QUERIES_AT_ONCE], near, exact):
            score = np.repeat(score, counts[places])
            candidate = np.concatenate([flat[first[i] : first[i] + counts[i]] for i in places])
            order = np.lexsort((candidate, -score))
            order = order[candidate[order] != own][:k]
            found.append(candidate[order])
            behind.append(-score[order])
    ends = np.r_[0, np.cumsum([x.size for x in found])].astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(behind)), pa.array(np.concatenate(found))], ["behind", "vec_id"])
    return pa.RecordBatch.from_arrays([pa.array(query_ids), pa.ListArray.from_arrays(pa.array(ends), pairs)], ["query_id", "near"])


def merged(found: DataFrame, k: int, times: int) -> DataFrame:
    """The ``k`` best of all lists that each query has; a vector is in at most ``times`` of them."""
    first = F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k * times)
    return found.groupBy("query_id").agg(F.slice(F.array_distinct(first), 1, k).alias("near"))


def buckets_to_visit(points: DataFrame, queries: DataFrame, tables: Tables, k: int, recall: float, sample: int) -> int:
    """In how many buckets of each table queries find the share ``recall`` of their neighbours.

    Measured on ``sample`` queries, a bounded number, against all vectors.
    """
    asked = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    own, vectors = np.array([row["vec_id"] for row in asked]), np.array([row["vector"] for row in asked])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK_ROWS):
            yield nearest(own, vectors, matrix(batch.column(0)), batch.column(1), k)

    near = merged(points.select("vector", "ids").mapInArrow(run, FOUND), k, 1)
    near = near.select("query_id", F.explode("near.vec_id").alias("vec_id"))  # k rows for each query of the sample
    known = points.select("vector", F.explode("ids").alias("vec_id")).join(F.broadcast(near), "vec_id").collect()
    if not known:
        return 1
    neighbours = np.array([row["vector"] for row in known])
    rows = {query: i for i, query in enumerate(own.tolist())}
    query = np.array([rows[row["query_id"]] for row in known])
    place = np.full(len(known), tables.buckets)
    for table in range(tables.count):
        rank = np.argsort(tables.order(vectors, table), axis=1)
        place = np.minimum(place, rank[query, tables.bucket(neighbours, table) - table * tables.buckets])
    return int(np.quantile(place, recall, method="higher")) + 1


def bucketed(points: DataFrame, tables: Tables) -> DataFrame:
    """``(code, vector, ids)``: every vector in its bucket of each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            rows = matrix(batch.column(0))
            for table in range(tables.count):
                yield pa.RecordBatch.from_arrays([pa.array(tables.bucket(rows, table)), *batch.columns], ["code", "vector", "ids"])

    return points.select("vector", "ids").mapInArrow(run, "code long, vector array<double>, ids array<long>")


def bucket_sizes(points: DataFrame, tables: Tables) -> np.ndarray:
    """Number of vectors in every bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(tables.count * tables.buckets, np.int64)
        for batch in slices(batches, 4096):
            for table in range(tables.count):
                np.add.at(sizes, tables.bucket(matrix(batch.column(0)), table), 1)
        held = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sizes[held])], ["code", "n"])

    sizes = np.zeros(tables.count * tables.buckets, np.int64)
    for row in points.select("vector").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():
        sizes[row["code"]] = row["n"]  # a row for each bucket
    return sizes


def visits(queries: DataFrame, tables: Tables, count: int, sizes: np.ndarray, k: int) -> DataFrame:
    """``(code, query_id, vector)``: every query in each bucket that it visits.

    In the first table a query goes on until its buckets hold more than ``k`` vectors, so
    that it never finds fewer neighbours than it asks for while there are more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max(1, 2**20 // tables.buckets)):
            for table in range(tables.count):
                order = tables.order(matrix(batch.column(1)), table)
                wanted = np.arange(tables.buckets) < np.full((batch.num_rows, 1), count)
                if table == 0:
                    held = np.cumsum(sizes[order], axis=1)
                    wanted |= held - sizes[order] <= k
                row, place = np.nonzero(wanted & (sizes[order] > 0))
                columns = [pa.array(order[row, place]), *(column.take(pa.array(row)) for column in batch.columns)]
                yield pa.RecordBatch.from_arrays(columns, ["code", "query_id", "vector"])

    return queries.select("vec_id", "vector").mapInArrow(run, "code long, query_id long, vector array<double>")


def search_blocks(blocks: DataFrame, k: int) -> DataFrame:
    """Neighbours that queries find in each block ``(code, part, query_id, vector, ids)``; ``query_id`` is null for vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            at = np.stack([batch.column(i).to_numpy() for i in (0, 1)])
            asks = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.r_[True, (at[:, 1:] != at[:, :-1]).any(axis=0) | (asks[1:] != asks[:-1])][: batch.num_rows])
            for a, b in zip(starts, [*starts[1:], batch.num_rows]):
                rows, block = batch.slice(a, b - a), tuple(at[:, a])
                if not asks[a]:
                    held = held if block == now else []
                    now, held = block, [*held, (matrix(rows.column(3)), rows.column(4))]
                elif block == now:
                    if len(held) > 1:
                        held = [(np.concatenate([x for x, _ in held]), pa.concat_arrays([ids for _, ids in held]))]
                    yield nearest(rows.column(2).to_numpy(), matrix(rows.column(3)), *held[0], k)

    parts = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = blocks.repartition(parts, "code", "part").sortWithinPartitions("code", "part", F.col("query_id").isNotNull())
    return dealt.mapInArrow(run, FOUND)


def nearest_vectors(
    table: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97, sample: int = 256, count: int = 8, bucket_rows: int = BUCKET_ROWS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``(query_id, near)``: for each row of ``table`` ``(vec_id, embedding)`` where ``is_query`` the ``k`` vectors with the largest inner product.

    ``near`` lists ``(score, vec_id)``, best first, ties to the smaller id, or all vectors if
    there are no more.  ``is_query`` may use ``vec_id``.  About the share ``recall`` of the
    true neighbours is found, as measured on ``sample`` queries.  Null, zero and non-finite
    vectors take no part, nor do those with another number of components than most
    (the smaller of equally frequent numbers).  Repeated rows count once; rows that repeat only an id are neighbours
    of others by each of their vectors, never of that id, and get one joint result.
    """
    rows = usable_vectors(table)
    common = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None:
        return table.sparkSession.createDataFrame([], NEAR)
    rows = rows.where(F.size("vector") == common["dims"])
    points, queries = staged(distinct_vectors(rows, k), "vectors"), rows.where(is_query)
    rotations = 1
    while common["count"] > bucket_rows * Tables(common["dims"], count, rotations).buckets:
        rotations += 1
    tables = Tables(common["dims"], count, rotations)
    if queries.isEmpty():
        return table.sparkSession.createDataFrame([], NEAR)

    sizes = bucket_sizes(points, tables)
    needed = buckets_to_visit(points, queries, tables, k, recall, sample)
    asked = staged(visits(queries, tables, needed, sizes, k), "visits")
    # one row for each bucket: into how many parts its vectors and its queries are cut
    grid = [
        (row["code"], -(-int(sizes[row["code"]]) // block_rows), -(-row["n"] // block_rows))
        for row in asked.groupBy("code").agg(F.count(F.lit(1)).alias("n")).collect()
    ]
    grid = F.broadcast(table.sparkSession.createDataFrame(grid, "code long, across long, down long"))

    def part(of: str, cut: str, others: str, step: Column) -> Column:
        mine = F.pmod(F.xxhash64(of), F.col(cut))
        return F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col(others) - 1), lambda other: mine * step + other * (F.col("down") / step).cast("long")))

    vectors = bucketed(points, tables).join(grid, "code").select(
        "code", part("vector", "across", "down", F.col("down")).alias("part"), F.lit(None).cast("long").alias("query_id"), "vector", "ids"
    )
    asking = asked.join(grid, "code").select(
        "code", part("query_id", "down", "across", F.lit(1).cast("long")).alias("part"), "query_id", "vector", F.lit(None).cast("array<long>").alias("ids")
    )
    best = F.transform("near", lambda x: F.struct((-x["behind"]).alias("score"), x["vec_id"].alias("vec_id")))
    return merged(search_blocks(vectors.unionByName(asking), k), k, count).select("query_id", best.alias("near"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0)
    ranked = found.select("query_id", F.posexplode("near").alias("place", "one"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", "one.score")
