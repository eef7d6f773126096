"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles.  Documents whose fingerprints differ in few bits are linked, and the
linked groups are connected components.

Only distinct fingerprints are compared, so exact copies cost nothing more.  Two
fingerprints of five blocks that differ in at most three bits agree on at least
two whole blocks, so each fingerprint is sent once for every pair of blocks.
Where the same pair of block values meets, a hierarchical index finds the links:
fingerprints in Gray order are grouped, each group keeps the bits that all its
members share, and a pair of groups whose shared bits already differ too often
is left out with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.components import connected_components
from depotflow.llm.corpus import read_documents, slices, staged, text_key, utf8_texts

#: First bit of each block of a fingerprint, and the end of the last.
BLOCKS = (0, 13, 26, 39, 52, 64)
#: Fingerprints that are indexed together inside a task, whole buckets at a time.
CODES_AT_ONCE = 50_000
#: Pairs of index nodes that are expanded at once.
PAIRS_AT_ONCE = 100_000


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text: A-Z lower-cased, words split at ASCII white space.

    Shingles count as often as they occur.  A text with fewer words than a
    shingle has one shingle, all its words; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle_words - 1 :])]
    bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, text_key, code)`` for every row; ``code`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes = [simhash(text, shingle_words) for text in utf8_texts(batch.column(2))]
            code = pa.array(np.array(codes, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), code], ["doc_id", "text_key", "code"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, code long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Groups of Gray-ordered codes, groups of those groups, and so on to one root per bucket."""

    def __init__(self, codes: np.ndarray, buckets: np.ndarray, fanout: int = 8):
        """``codes`` are sorted by bucket, then by Gray rank."""
        ones, some, bucket = codes, codes, buckets
        first = np.arange(codes.size)
        #: From the leaves up: bits set in all members, bits set in some, first and last child.
        self.levels = [(ones, ~(ones ^ some), first, first)]
        while bucket.size > 1 and (bucket[1:] == bucket[:-1]).any():
            heads = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            place = np.arange(bucket.size) - np.repeat(heads, np.diff(np.r_[heads, bucket.size]))
            starts = np.flatnonzero(place % fanout == 0)
            ones = np.bitwise_and.reduceat(ones, starts)
            some = np.bitwise_or.reduceat(some, starts)
            bucket = bucket[starts]
            self.levels.append((ones, ~(ones ^ some), starts, np.r_[starts[1:], place.size]))

    def near_pairs(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of all codes of one bucket that differ in at most ``max_bits`` bits, in chunks."""
        roots = np.arange(self.levels[-1][0].size)
        todo = [(len(self.levels) - 1, roots, roots)]
        while todo:
            level, left, right = todo.pop()
            if level == 0:
                yield left[left != right], right[left != right]
                continue
            if left.size > PAIRS_AT_ONCE // 64 and left.size > 1:
                half = left.size // 2
                todo += [(level, left[:half], right[:half]), (level, left[half:], right[half:])]
                continue
            _, _, start, end = self.levels[level]
            wide = end[right] - start[right]
            count = (end[left] - start[left]) * wide
            pair = np.repeat(np.arange(left.size), count)
            place = np.arange(pair.size) - np.repeat(np.cumsum(count) - count, count)
            a = start[left][pair] + place // wide[pair]
            b = start[right][pair] + place % wide[pair]
            ones, shared, _, _ = self.levels[level - 1]
            apart = np.bitwise_count((ones[a] ^ ones[b]) & shared[a] & shared[b])
            near = (a <= b) & (apart <= max_bits)
            todo.append((level - 1, a[near], b[near]))


def join_groups(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union of the groups of each linked pair; a group is named by its smallest position."""
    while True:
        a, b = group[left], group[right]
        apart = a != b
        if not apart.any():
            return group
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(group, group[group]):
            group = group[group]


def near_links(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct codes at most ``max_bits`` (up to 3) bits apart.

    Inside a bucket a group of near codes is linked to one of its members, so
    links never outnumber the codes that were sent.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: five blocks leave two untouched by three bits")

    def block(i: int):
        return F.shiftrightunsigned("code", BLOCKS[i]).bitwiseAND((1 << (BLOCKS[i + 1] - BLOCKS[i])) - 1)

    pairs = [
        (block(i) * F.lit(1 << 13) + block(j)) * F.lit(16) + F.lit(n) for n, (i, j) in enumerate(combinations(range(5), 2))
    ]
    sent = codes.select("code", F.explode(F.array(*pairs)).alias("bucket"))
    parts = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = sent.repartition(parts, "bucket").sortWithinPartitions("bucket")

    def links(codes: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((gray_rank(codes), buckets))
        codes, buckets = codes[order], buckets[order]
        same = buckets[1:] == buckets[:-1]
        met = np.r_[False, same] | np.r_[same, False]
        codes, buckets = codes[met], buckets[met]
        group = np.arange(codes.size)
        for left, right in GrayIndex(codes, buckets).near_pairs(max_bits):
            group = join_groups(group, left, right)
        member = np.flatnonzero(group != np.arange(codes.size))
        ends = [pa.array(codes[x].view(np.int64)) for x in (member, group[member])]
        return pa.RecordBatch.from_arrays(ends, ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, buckets = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            codes = np.r_[codes, batch.column(0).to_numpy().view(np.uint64)]
            buckets = np.r_[buckets, batch.column(1).to_numpy()]
            whole = int(np.searchsorted(buckets, buckets[-1])) if buckets.size else 0
            if whole >= CODES_AT_ONCE:
                yield links(codes[:whole], buckets[:whole])
                codes, buckets = codes[whole:], buckets[whole:]
        if codes.size:
            yield links(codes, buckets)

    return sent.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, max_bits: int = 3, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, text_key, code, root, component_id)`` for every row of ``docs``.

    ``root`` is one fingerprint of the document's group and tells groups apart, also
    where ids are null or repeated.  ``component_id`` is the smallest ``doc_id`` that links reach, the document's
    own included.  Texts without words share fingerprint 0 and are linked like any
    others.  A null ``doc_id`` never becomes a component's name unless no member
    has an id.
    """
    rows = staged(fingerprints(docs, shingle_words), "fingerprints")
    codes = rows.groupBy("code").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(codes.select("code"), max_bits))
    classes = codes.join(roots.withColumnRenamed("node", "code"), "code", "left")
    classes = classes.select("code", "least", F.coalesce("root", "code").alias("root"))
    named = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(classes.join(named, "root").select("code", "root", "component_id"), "code")


def keep_one_per_group(docs: DataFrame, max_bits: int = 3, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: the one with the smallest id.

    Of rows that repeat that id, the one with the smallest text digest stays.
    Other columns are untouched, whatever their names.
    """
    groups = near_duplicates(docs, max_bits, shingle_words)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("row"))
    first = first.select(F.col("row.doc_id").alias("kept_id"), F.col("row.text_key").alias("kept_key"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), text_key().alias("key"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key"))
    kept = rows.join(first, same, "left_semi").dropDuplicates(["id", "key"])
    return kept.select(*(F.col("row").getField(name).alias(name) for name in docs.columns))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, 3 bits."""
    groups = near_duplicates(read_documents(spark, tables_dir), max_bits=3, shingle_words=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
