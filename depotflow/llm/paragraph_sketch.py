"""Document fingerprints that tell how far two versions of a text are alike.

A fingerprint is an invertible Bloom lookup table over the digests of a text's
paragraphs.  Subtracting two tables cancels what both texts hold.  From the rest, the
differing digests are recovered by peeling: a cell that holds a single digest gives it
away, and taking it out of its other cells frees more.  If peeling gets stuck, because
the texts differ in more paragraphs than the table can hold, larger tables are tried.

Long paragraphs are digested in runs of a few words, so that a change costs a text the
run it falls in and not the whole paragraph.  The words themselves decide where a run ends,
so runs fall into step again after a word that was added or left out.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.llm.corpus import read_documents, slices, text_key

#: A piece of a paragraph ends at a word whose digest is the smallest among so many on either side.
REACH = 2
#: Cells of a fingerprint; each digest goes to one cell of each third.
CELLS = 24
#: Documents whose tables are subtracted at once.
PAIRS_AT_ONCE = 256
#: Last bits of a digest that follow from the others, so that a mixed sum is told from a digest.
CHECK_BITS = 20
CHECK = np.uint64(CHECK_BITS)
#: Stands for a null document id, which sorts below all others.
NO_ID = -(2**63)


def piece_digests(text: str) -> np.ndarray:
    """Digests of the different pieces of a text's paragraphs (its lines)."""
    digest = xxhash.xxh3_64_intdigest
    lines = [line.split() for line in text.encode().split(b"\n")]
    words = [word for line in lines for word in line]
    sizes = np.array([len(line) for line in lines])
    place = np.arange(len(words)) + REACH * (1 + np.repeat(np.arange(sizes.size), sizes))
    spaced = np.zeros(len(words) + REACH * (sizes.size + 1), np.uint64)  # zeros between lines: no end next to a line's
    spaced[place] = own = np.fromiter(map(digest, words), np.uint64, len(words))
    least = np.ones(len(words), bool)
    for i in range(1, REACH + 1):
        least &= (own < spaced[place - i]) & (own <= spaced[place + i])
    ends = np.union1d(np.flatnonzero(least) + 1, np.cumsum(sizes)).tolist()
    found = {digest(b" ".join(words[a:b])) >> CHECK_BITS for a, b in zip([0, *ends], ends) if a < b}
    digests = np.fromiter(found, np.uint64, len(found))
    return digests << CHECK | check_bits(digests)


def check_bits(digests: np.ndarray) -> np.ndarray:
    """What the last bits of a digest with these first bits must be; sums don't carry it over."""
    mixed = (digests ^ (digests >> np.uint64(23))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)) >> (np.uint64(64) - CHECK)


def cells_of(digests: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """The three cells, one row each, of every digest in a table of ``size`` cells (a multiple of 3)."""
    third = np.asarray(size, np.uint64) // np.uint64(3)
    rows = []
    for i in range(3):
        mixed = (digests ^ np.uint64(i + 1) * third) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        rows.append(((mixed >> np.uint64(32)) * third >> np.uint64(32)) + np.uint64(i) * third)
    return np.stack(rows).astype(np.int64)


def tables(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Tables of several sets of digests side by side: by cell, the number of digests and their sum."""
    owner = np.repeat(np.arange(len(sets)), [x.size for x in sets])
    digests = np.concatenate([np.zeros(0, np.uint64), *sets])
    starts = np.cumsum(sizes) - sizes
    result = np.zeros((2, sizes.sum()), np.uint64)
    for cells in cells_of(digests, sizes[owner]) + starts[owner]:
        result[0] += np.bincount(cells, minlength=result.shape[1]).astype(np.uint64)
        np.add.at(result[1], cells, digests)
    return result


def peel(subtracted: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of digests recovered from each subtracted table, and whether that emptied it."""
    counts, sums = subtracted[0].view(np.int64), subtracted[1]
    starts = np.cumsum(sizes) - sizes
    table = np.repeat(np.arange(sizes.size), sizes)
    found = np.zeros(sizes.size, np.int64)
    at = np.flatnonzero(np.abs(counts) == 1)
    while at.size:
        sign = counts[at]
        digest = np.where(sign == 1, sums[at], np.uint64(0) - sums[at])
        cells = cells_of(digest, sizes[table[at]]) + starts[table[at]]
        single = (cells == at).any(axis=0) & (digest & ((np.uint64(1) << CHECK) - np.uint64(1)) == check_bits(digest >> CHECK))
        _, first = np.unique((digest + table[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[single], return_index=True)
        chosen = np.flatnonzero(single)[first]
        if not chosen.size:
            break
        np.add.at(found, table[at[chosen]], 1)
        for row in cells[:, chosen]:
            np.subtract.at(counts, row, sign[chosen])
            np.subtract.at(sums, row, np.where(sign[chosen] == 1, digest[chosen], np.uint64(0) - digest[chosen]))
        at = np.sort(cells[:, chosen], axis=None)
        at = at[np.r_[True, at[1:] != at[:-1]] & (np.abs(counts[at]) == 1)]
        if (found > 2 * sizes).any():
            break
    full = np.bincount(table, (counts != 0) | (sums != 0), sizes.size) > 0
    return found, ~full


def differences(pairs: Sequence[tuple[np.ndarray, np.ndarray]], subtracted: np.ndarray) -> np.ndarray:
    """How many digests each pair of sets has on one side only.

    ``subtracted`` has the difference of each pair's fingerprint tables.  Where peeling
    gets stuck, the spread of the counts tells about how large a table is needed.
    """
    result = np.zeros(len(pairs), np.int64)
    left, sizes = np.arange(len(pairs)), np.full(len(pairs), CELLS)
    while left.size:
        table = np.repeat(np.arange(left.size), sizes)
        counts = subtracted[0].view(np.int64).astype(float)
        surplus = np.bincount(table, counts, left.size)  # three cells for each digest more on one side
        spread = np.bincount(table, counts**2, left.size) - surplus**2 / sizes
        found, empty = peel(subtracted, sizes)
        result[left[empty]] = found[empty]
        left, sizes = left[~empty], sizes[~empty]
        needed = 0.6 * np.maximum(spread, np.abs(surplus))[~empty]
        sizes = np.maximum(2 * sizes, needed.astype(np.int64)) // 3 * 3 + 3
        one, other = (tables([pairs[i][side] for i in left], sizes) for side in (0, 1))
        subtracted = one - other
    return result


def likeness(a: np.ndarray, b: np.ndarray, different: int) -> float:
    """Share of two texts' pieces that the other has too; 1 if neither has any."""
    return 1.0 - different / (a.size + b.size) if a.size + b.size else 1.0


def fingerprint(text: str, pieces: int, table: np.ndarray) -> str:
    """The text's digest, its number of pieces, and its table, as base64."""
    head = np.array([xxhash.xxh3_64_intdigest(text), pieces], np.uint64)
    return base64.b64encode(head.tobytes() + table[0].astype("<u4").tobytes() + table[1].tobytes()).decode()


def with_successor(docs: DataFrame, ranges: int) -> DataFrame:
    """``docs`` ``(doc_id, text)`` dealt out in ranges of descending id, each closed by the row that follows it.

    Partitions hold whole ranges, sorted; ``own`` is false for a row that only closes a
    range.  The last range is closed by the first document.
    """
    place = -F.coalesce(F.col("doc_id"), F.lit(NO_ID)).cast("double")
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("key"), "text").withColumn("place", place)
    marks = placed.agg(F.percentile_approx("place", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    bounds = [-float("inf"), *sorted(set(marks or [0.0])), float("inf")]
    ranged = Bucketizer(splits=bounds, inputCol="place", outputCol="range").transform(placed)
    order = F.struct(F.col("doc_id").isNotNull(), "doc_id", "key")
    heads = ranged.groupBy("range").agg(F.max(order).alias("head"))
    around = Window.orderBy("range")
    last = F.last("range").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("head", F.coalesce(F.lag("range").over(around), last).alias("closes"))
    marked = ranged.join(F.broadcast(heads), order == F.col("head"), "left")  # one row for each range
    own = F.struct("range", F.lit(True).alias("own"))
    closing = F.struct(F.col("closes").alias("range"), F.lit(False).alias("own"))
    dealt = marked.select("doc_id", "key", "text", F.inline(F.when(F.col("closes").isNull(), F.array(own)).otherwise(F.array(own, closing))))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(parts, "range")
    return dealt.sortWithinPartitions("range", F.desc("own"), F.col("doc_id").desc_nulls_last(), F.desc("key")).drop("key")


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of another text."""
    size = len(text) // 3
    return text[: len(text) - size] + following[:size]


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and the next document are.

    The next document has the next smaller id; after the last comes the first.  Rows
    that repeat an id follow each other by text digest.  A null text counts as empty.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [field.split()[0] for field in RESULT.split(", ")]

    def compare(rows: list[tuple[int, str, np.ndarray]], following: list[tuple[int, str, np.ndarray]]) -> pa.RecordBatch:
        changed = [(doc_id, edited(text, after)) for (doc_id, text, _), (_, after, _) in zip(rows, following)]
        changed = [(doc_id, text, piece_digests(text)) for doc_id, text in changed]
        place = {id(row): at for at, row in enumerate({id(row): row for row in (*rows, *changed, *following)}.values())}
        sets = list({id(row): row[2] for row in (*rows, *changed, *following)}.values())
        made = tables(sets, np.full(len(sets), CELLS)).reshape(2, -1, CELLS)
        own, new, after = (made[:, [place[id(row)] for row in some]] for some in (rows, changed, following))
        to_edited = differences([(a[2], b[2]) for a, b in zip(rows, changed)], (own - new).reshape(2, -1))
        to_next = differences([(a[2], b[2]) for a, b in zip(rows, following)], (own - after).reshape(2, -1))
        columns = [
            pa.array([row[0] for row in rows], pa.int64()),
            pa.array([len(row[1]) for row in rows], pa.int64()),
            pa.array([hashlib.sha256(row[1].encode()).hexdigest() for row in changed]),
            pa.array([fingerprint(row[1], row[2].size, own[:, i]) for i, row in enumerate(rows)]),
            pa.array([fingerprint(row[1], row[2].size, new[:, i]) for i, row in enumerate(changed)]),
            pa.array([likeness(a[2], b[2], int(d)) for a, b, d in zip(rows, changed, to_edited)]),
            pa.array([likeness(a[2], b[2], int(d)) for a, b, d in zip(rows, following, to_next)]),
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, rows, following = None, [], []
        for batch in slices(batches):
            for doc_id, text, place, own in zip(*(column.to_pylist() for column in batch.columns)):
                row = (doc_id, text or "", piece_digests(text or ""))
                if before and before[0] == place:
                    rows.append(before[1])
                    following.append(row)
                before = (place, row) if own else None
                if len(rows) == PAIRS_AT_ONCE:
                    yield compare(rows, following)
                    rows, following = [], []
        if rows:
            yield compare(rows, following)

    return with_successor(docs, 16 * parts).mapInArrow(run, RESULT)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited version and the next document."""
    return compare_with_next(read_documents(spark, tables_dir).select("doc_id", "text"))
