"""Drop lines that many documents repeat, keeping them in one document.

Lines are compared by a 128-bit digest of their key: the line without white
space at its ends, A-Z lower-cased.  The digests of repeated lines are spread
over shards; a shard is a minimal perfect hash over its digests that indexes
three compact arrays, the digests' second halves (fingerprints), the document
counts and the ids of the documents that keep the line.  Every document sends the
digests of its lines to the shards, which are probed as rows stream past, so no
line text is shuffled or joined and no task holds more than one shard.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from depotflow.llm.corpus import read_documents, slices, staged, text_key, utf8_texts

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Repeated digests in one shard, about; an index of this size takes 3 MB.
SHARD_DIGESTS = 100_000
#: Probes of a shard that go to one task, about.  A shard with more, such as that of a line
#: found in a large part of the documents, is copied to several, and documents dealt out.
PART_PROBES = 500_000


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: white space stripped at both ends, A-Z lower-cased."""
    return line.strip(WHITE_SPACE).lower()


def code_points(text: bytes) -> int:
    """Length in code points of a UTF-8 text."""
    return len(text) if text.isascii() else len(text.decode("utf-8", "replace"))


def line_digests(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, text_key, high, low, places)``: one row per document and distinct long line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, high, low, places = [], [], [], []
            for i, text in enumerate(utf8_texts(batch.column(2))):
                found: dict[bytes, list[int]] = {}
                for place, line in enumerate(text.split(b"\n")):
                    if len(line) >= min_chars:
                        key = line_key(line)
                        if len(key) >= min_chars and code_points(key) >= min_chars:
                            found.setdefault(xxhash.xxh3_128_digest(key), []).append(place)
                row += [i] * len(found)
                places += found.values()
                for digest in found:
                    high.append(int.from_bytes(digest[:8], "little", signed=True))
                    low.append(int.from_bytes(digest[8:], "little", signed=True))
            row = pa.array(row, pa.int32())
            columns = [batch.column(0).take(row), batch.column(1).take(row)]
            columns += [pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(places, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "high", "low", "places"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, high long, low long, places array<int>")


class PerfectHash:
    """A minimal perfect hash: level by level, digests alone in their slot stay, the others move on.

    The number of digests that stay before a digest's slot is its index, so
    ``n`` digests get the indexes 0 to ``n - 1``.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        """``(high, low)`` pairs are distinct."""
        self.levels: list[np.ndarray] = []
        while high.size:
            slot = self._slot(high, low, len(self.levels), 2 * high.size + 1)
            alone = np.bincount(slot, minlength=2 * high.size + 1) == 1
            self.levels.append(alone)
            rest = ~alone[slot]
            high, low = high[rest], low[rest]

    @staticmethod
    def _slot(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (high + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) ^ low * np.uint64(2 * level + 1)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def index(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Index of each digest; -1 or any index for one that isn't in the hash."""
        found = np.full(high.size, -1, np.int64)
        left, before = np.arange(high.size), 0
        for level, alone in enumerate(self.levels):
            slot = self._slot(high[left], low[left], level, alone.size)
            hit = alone[slot]
            found[left[hit]] = before + np.cumsum(alone)[slot[hit]] - 1
            left, before = left[~hit], before + int(alone.sum())
        return found


def build_shard(high: np.ndarray, low: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> bytes:
    """A shard's perfect hash with its arrays, each in the order of the hash's indexes."""
    hashed = PerfectHash(high, low)
    order = np.argsort(hashed.index(high, low))
    arrays = [high[order], low[order], np.minimum(counts, 2**32 - 1).astype(np.uint32)[order], keepers[order]]
    return pickle.dumps(([(x.size, np.packbits(x)) for x in hashed.levels], arrays), protocol=5)


class Shard:
    """A shard as it is probed."""

    def __init__(self, packed: bytes):
        levels, (self.high, self.low, self.counts, self.keepers) = pickle.loads(packed)
        self.hashed = PerfectHash(np.zeros(0, np.uint64), np.zeros(0, np.uint64))
        self.hashed.levels = [np.unpackbits(bits, count=size).astype(bool) for size, bits in levels]

    def probe(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of documents with each digest (0: not in the shard), and the id that keeps it."""
        at = self.hashed.index(high, low)
        hit = (at >= 0) & (self.high[at] == high) & (self.low[at] == low)
        return np.where(hit, self.counts[at], 0), self.keepers[at]


#: Stands for a null document id, which sorts below all others.
NO_ID = -(2**63)


def lines_to_drop(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, part_probes: int = PART_PROBES) -> DataFrame:
    """``(doc_id, text_key, places)``: line numbers (from 0) that each document loses."""
    lines = staged(line_digests(docs, min_chars), "lines").withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    repeated = lines.groupBy("high", "low").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
    repeated = repeated.where(F.col("n") >= min_docs)
    shards = 1 + lines.count() // (min_docs * SHARD_DIGESTS)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        digests = [rows[x].to_numpy().view(np.uint64) for x in ("high", "low")]
        packed = build_shard(*digests, rows["n"].to_numpy(), rows["keeper"].to_numpy())
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "packed": [packed]})

    def shard(high: str = "high"):
        return F.pmod(F.col(high), F.lit(shards)).alias("shard")

    built = repeated.select("*", shard()).groupBy("shard").applyInPandas(build, "shard long, packed binary")
    # one row for each shard
    parts = F.broadcast(lines.groupBy(shard()).agg(F.ceil(F.count(F.lit(1)) / part_probes).cast("int").alias("parts")))
    built = built.join(parts, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    nothing = {"doc_id": "long", "text_key": "long", "high": "long", "low": "long", "places": "array<int>"}
    built = built.select("shard", "part", "packed", *(F.lit(None).cast(t).alias(n) for n, t in nothing.items()))
    part = F.pmod(F.xxhash64("doc_id", "text_key"), F.col("parts")).cast("int").alias("part")
    probes = lines.withColumn("shard", shard()).join(parts, "shard").select("shard", part, F.lit(None).cast("binary").alias("packed"), *nothing)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = built.unionByName(probes).repartition(tasks, "shard", "part")
    met = met.sortWithinPartitions("shard", "part", F.col("packed").isNull())

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, arrays = None, None
        for batch in batches:
            at = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            new = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.r_[True, (at[:, 1:] != at[:, :-1]).any(axis=0) | new[1:]][: batch.num_rows])
            for a, b in zip(cuts, [*cuts[1:], batch.num_rows]):
                if new[a]:
                    now, arrays, a = tuple(at[:, a]), Shard(batch.column(2)[a].as_py()), a + 1
                if a == b or now != tuple(at[:, a]):
                    continue  # a shard without repeated lines has no arrays
                rows = batch.slice(a, b - a)
                high, low = (rows.column(i).to_numpy().view(np.uint64) for i in (5, 6))
                count, keeper = arrays.probe(high, low)
                lost = np.flatnonzero((count >= min_docs) & (rows.column(3).to_numpy() != keeper))
                yield pa.RecordBatch.from_arrays([rows.column(i).take(pa.array(lost)) for i in (3, 4, 7)], ["doc_id", "text_key", "places"])

    lost = met.mapInArrow(probe, "doc_id long, text_key long, places array<int>")
    return lost.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("places")).alias("places"))


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, lost: pd.Series) -> pd.Series:
    """Each text without the lines of the given numbers; null where there are none."""

    def left(text: str | None, places: np.ndarray | None) -> str | None:
        if places is None:
            return None
        gone = set(places.tolist())
        return "\n".join(line for place, line in enumerate((text or "").split("\n")) if place not in gone)

    return pd.Series([left(text, places) for text, places in zip(texts, lost)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, plus ``n_lines`` and ``n_dropped``.

    Lines count if their key has ``min_chars`` code points or more.  The document
    with the largest id keeps its copies (rows that repeat that id all do); a null
    id is smaller than any other.  The remaining lines are joined by ``\\n``.  A null
    text is one empty line and stays null.  ``n_chars`` is counted again if there is
    one.  If ``docs`` has columns named like the new ones, the new ones take their
    place; other columns are untouched, whatever their names.
    """
    lost = lines_to_drop(docs, min_chars, min_docs).withColumnRenamed("places", "lost")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), text_key().alias("text_key"))
    met = rows.join(lost, ["doc_id", "text_key"], "left").withColumn("lost", F.array_distinct("lost"))
    shortened = without_lines(F.when(F.col("lost").isNotNull(), F.col("row.text")), F.col("lost"))
    met = met.select("row", "lost", F.coalesce(shortened, F.col("row.text")).alias("text"))
    text = F.coalesce("row.text", F.lit(""))
    new = {
        "text": F.col("text"),
        "n_chars": F.length("text").cast("long"),
        "n_lines": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
        "n_dropped": F.coalesce(F.size("lost"), F.lit(0)).cast("long"),
    }
    added = ["n_lines", "n_dropped"]
    own = {name: new.get(name, F.col("row").getField(name)) for name in docs.columns if name not in added}
    return met.select(*(value.alias(name) for name, value in own.items()), *(new[name].alias(name) for name in added))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of 40 or more characters found in 5 or more documents, dropped from all but one."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    kept = drop_repeated_lines(docs, min_chars=40, min_docs=5)
    text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))
