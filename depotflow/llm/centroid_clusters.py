"""Exact k-means on whole-number vectors with dictionaries of subvectors.

Vectors are dealt out in chunks.  In each chunk every block of neighbouring dimensions is
written as a dictionary: its distinct subvectors, and for each vector the number of its
own.  That loses nothing, and in quantised vectors few subvectors are distinct.  A round
computes each distinct subvector's distance to every centroid once and adds the distances
up by number.

A chunk's dictionaries are written once and read in every round.  A task returns only
sums for each cluster, so no round shuffles vectors, and a vector that a third of all rows
repeat is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.corpus import slices, staged

#: Vectors that share dictionaries; numbers of subvectors then fit 16 bits.
CHUNK_ROWS = 8192
#: Neighbouring dimensions in one subvector.
WIDTH = 2
#: Components stay below this, so that squared distances fit a long.
LARGEST = 2**26

Chunk = tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]


def whole_vectors(table: DataFrame, dims: int, scale: int) -> DataFrame:
    """``(vec_id, vector)``: ``floor(scale * x)`` for the vectors that have ``dims`` finite components."""

    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST)

    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    whole = (F.size("embedding") == dims) & F.forall("embedding", lambda x: F.coalesce(usable(x.cast("double")), F.lit(False)))
    return table.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))


def encode(vectors: np.ndarray, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each block of dimensions its distinct subvectors, and the number of each vector's own."""
    blocks = []
    for start in range(0, vectors.shape[1], width):
        words, codes = np.unique(vectors[:, start : start + width], axis=0, return_inverse=True)
        blocks.append((words, codes.reshape(-1).astype(np.uint16)))
    return blocks


def subvector_chunks(vectors: DataFrame, dims: int, width: int) -> DataFrame:
    """``(vec_ids, words, codes)``: one row per chunk, ``words`` and ``codes`` with one entry per block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, CHUNK_ROWS):
            rows = batch.column(1).flatten().to_numpy().reshape(-1, dims)
            words, codes = zip(*encode(rows, width))
            columns = [
                pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0)),
                pa.array([[x.astype(np.int64).tobytes() for x in words]], pa.list_(pa.binary())),
                pa.array([[x.tobytes() for x in codes]], pa.list_(pa.binary())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_ids", "words", "codes"])

    return vectors.mapInArrow(run, "vec_ids array<long>, words array<binary>, codes array<binary>")


def read_chunks(batches: Iterator[pa.RecordBatch], dims: int, width: int) -> Iterator[Chunk]:
    """The chunks of a task, one at a time."""
    widths = [min(width, dims - start) for start in range(0, dims, width)]
    for batch in slices(batches, 1):
        words, codes = (batch.column(i)[0].as_py() for i in (1, 2))
        blocks = [(np.frombuffer(w, np.int64).reshape(-1, n), np.frombuffer(c, np.uint16)) for w, c, n in zip(words, codes, widths)]
        yield batch.column(0).flatten(), blocks


def nearest_centroid(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smallest of equally near ones) and the squared distance."""
    total, start = np.zeros((blocks[0][1].size, len(centroids)), np.int64), 0
    for words, codes in blocks:
        end = start + words.shape[1]
        apart = np.zeros((len(words), len(centroids)), np.int64)
        for word, centroid in zip(words.T, centroids[:, start:end].T):
            apart += (word[:, None] - centroid) ** 2
        total += apart[codes]
        start = end
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def cluster_sums(blocks: list[tuple[np.ndarray, np.ndarray]], cluster: np.ndarray, k: int) -> np.ndarray:
    """Sum of each cluster's vectors: every distinct subvector times its number in the cluster."""
    sums = []
    for words, codes in blocks:
        times = np.bincount(cluster * len(words) + codes, minlength=k * len(words)).reshape(k, -1)
        sums.append(times @ words)
    return np.concatenate(sums, axis=1)


def next_centroids(chunks: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """The floor of each cluster's mean; an empty cluster keeps its centroid."""
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for _, blocks in read_chunks(batches, dims, width):
            cluster, _ = nearest_centroid(blocks, centroids)
            count += np.bincount(cluster, minlength=k)
            sums += cluster_sums(blocks, cluster, k)
        columns = [pa.array(range(k), pa.int32()), pa.array(count), pa.array(list(sums), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    parts = chunks.mapInArrow(run, "cluster int, n long, sums array<long>")
    total = F.array(*(F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(dims)))
    found = parts.groupBy("cluster").agg(F.sum("n").alias("n"), total.alias("sums")).where("n > 0").collect()
    moved = centroids.copy()
    for row in found:  # at most one row for each centroid
        moved[row["cluster"]] = [int(x) // row["n"] for x in row["sums"]]
    return moved


def assign(chunks: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """``(vec_id, cluster, distance)`` of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vec_ids, blocks in read_chunks(batches, centroids.shape[1], width):
            cluster, distance = nearest_centroid(blocks, centroids)
            columns = [vec_ids, pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return chunks.mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_vectors(
    table: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: str = "2:", width: int = WIDTH
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` of every usable vector of ``table`` ``(vec_id, embedding)``, and the centroids.

    Components are scaled and rounded down to whole numbers.  The first centroids are the
    vectors whose seeded id digests are smallest (fewer than ``k`` if there are no more).
    Left out are null vectors, those with another number of components, with a null or
    non-finite one, or with one so large (262,144 at the usual scale) that distances don't fit a long.  Repeated rows
    are separate vectors; a null id is one more id.
    """
    vectors = whole_vectors(table, dims, scale)
    chosen = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.select("vector", chosen.alias("digest")).orderBy("digest", "vector").limit(k).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dims)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    chunks = staged(subvector_chunks(vectors, dims, width), "subvectors")
    for _ in range(rounds):
        centroids = next_centroids(chunks, centroids, width)
    return staged(assign(chunks, centroids, width), "clusters"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster after five rounds with 40 centroids, and how tight the clusters are."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    assigned, centroids = cluster_vectors(table.select("vec_id", "embedding"))
    written = [(i, ",".join(map(str, centroid))) for i, centroid in enumerate(centroids.tolist())]
    digests = spark.createDataFrame(written, "cluster int, centroid string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    # one row for each centroid
    about = digests.join(inertia, "cluster").select(
        "cluster", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), F.sha2("centroid", 256).alias("centroid_sha256")
    )
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

