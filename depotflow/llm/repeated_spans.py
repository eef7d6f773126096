"""Remove byte strings that occur earlier in the corpus, found with suffix arrays.

Every string of ``LENGTH`` bytes that also starts earlier (in a document with a smaller
id, or before it in the same document) is removed.  Neighbouring strings of a text are
kept together as long as the smallest hash of the short strings inside them is the same.
Equal strings have the same smallest hash, wherever they stand, so only stretches that
share it need to be compared:

1. Stretches are sorted by that hash.  One whose hash is alone repeats nothing.  Of equal
   stretches the first two go on; any further copy is removed whole, like the second.
   Most further copies are found before they are shuffled, so a common passage doesn't
   meet in one task.
2. What is left, stretches that repeat or overlap others, is cut from the texts.  A
   stretch that wherever it goes on follows the same one is joined to it, so that the bytes
   they share are sent once.  Shards of these pieces get a suffix array (Larsson-Sadakane
   refinement) and common prefixes (Kasai's recurrence).  Suffixes with ``LENGTH`` bytes in
   common form a class, whose earliest member stays.
3. A hash that fills more than a shard is merged across its shards: each looks up its
   strings in the sorted digests of those before it by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.llm.corpus import read_documents, slices, staged, utf8_texts

#: Bytes in a string that counts, and in the short strings whose hashes are compared.
LENGTH, SHORT = 100, 20
INSIDE = LENGTH - SHORT + 1
#: A stretch has no more strings than this, so that its place and size fit one number.
STRETCH = 60_000
#: Rows that are classified, and bytes that get one suffix array, at once.
ROWS_AT_ONCE, SHARD_BYTES = 200_000, 500_000
#: One in so many keys always begins a piece, which keeps pieces of long copies short.
PIECE_KEYS = 256
#: Stands for the key of a stretch that two earlier ones equal; no smallest hash is that large.
FURTHER = -(2**63)
#: Stands for a null document id, which sorts below all others.
NO_ID = -(2**63)
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any part of a text from its running sums."""

    def __init__(self, text: bytes):
        size = 1 << max(17, len(text).bit_length())
        up, self.down = _powers(size)
        values = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.r_[np.zeros(1, np.uint64), np.cumsum(values * up[: values.size])]

    def parts(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[: self.sums.size][starts])


def stretches(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, digest, first string and number of strings of each stretch of a text.

    The key is the smallest hash inside all the stretch's strings.  An odd digest marks
    a stretch in which that hash stands twice, so that it may repeat itself.
    """
    count = len(text) - LENGTH + 1
    if count < 1:
        none = np.zeros(0, np.uint64)
        return none, none, none.astype(np.int64), none.astype(np.int64)
    hashes = Hashes(text)
    short = hashes.parts(slice(0, -SHORT), slice(SHORT, None))
    least, width = short, 1
    while 2 * width <= INSIDE:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:count], least[INSIDE - width : INSIDE - width + count])
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    sizes = np.diff(np.r_[starts, count])
    if sizes.max() > STRETCH:
        starts = np.unique(np.r_[starts, np.arange(0, count, STRETCH)])
        sizes = np.diff(np.r_[starts, count])
    at = np.arange(count)
    first = np.minimum.reduceat(np.where(short[:count] == least, at, count), starts)
    last = np.maximum.reduceat(np.where(short[INSIDE - 1 : INSIDE - 1 + count] == least, at, -count), starts) + INSIDE - 1
    twice = (first < count) & (last >= 0) & (first != last)
    digests = hashes.parts(starts, starts + sizes + LENGTH - 1)
    return least[starts], digests & ~np.uint64(1) | twice.astype(np.uint64), starts, sizes


def variant() -> Column:
    """Tells rows with the same id apart by their text."""
    return F.xxhash64("text").bitwiseAND(0x7FFF)


def place(variants: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Variant, first string and number of strings in one sortable number."""
    return variants << 48 | starts << 16 | sizes


def further_copies(digest: np.ndarray, doc_id: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether two earlier stretches have the same digest; rows that repeat a document count once.

    Stretches are in order of document and place.
    """
    order = np.argsort(digest, kind="stable")
    digest, doc_id, places = digest[order], doc_id[order], places[order]
    new = np.r_[True, digest[1:] != digest[:-1]][: order.size]
    other = np.cumsum(new | np.r_[True, (doc_id[1:] != doc_id[:-1]) | (places[1:] != places[:-1])][: order.size])
    further = np.zeros(order.size, bool)
    further[order] = other - np.maximum.accumulate(np.where(new, other, 0)) >= 2
    return further


def all_stretches(docs: DataFrame) -> DataFrame:
    """``(key, digest, doc_id, place)`` of every stretch of ``docs`` ``(doc_id, variant, text)``.

    The key is ``FURTHER`` where two earlier stretches of the same batch are equal.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.take(pa.array(np.lexsort((batch.column(1).to_numpy(), batch.column(0).to_numpy()))))
            found = [stretches(text) for text in utf8_texts(batch.column(2))]
            row = np.repeat(np.arange(batch.num_rows), [x[0].size for x in found])
            key, digest, start, size = (np.concatenate(x) for x in zip(*found))
            doc_id, places = batch.column(0).to_numpy()[row], place(batch.column(1).to_numpy()[row], start, size)
            key = np.where(further_copies(digest, doc_id, places), FURTHER, key.view(np.int64))
            columns = [key, digest.view(np.int64), doc_id, places]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "digest", "doc_id", "place"])

    return docs.mapInArrow(run, "key long, digest long, doc_id long, place long")


def whole_groups(batches: Iterator[pa.RecordBatch], weight: int | None, most: int) -> Iterator[tuple[pa.Table, bool]]:
    """Rows sorted by their first column in parts of about ``most``, and whether a part goes on with the last one's key.

    Parts end where the key changes, unless one key alone fills more than a part.
    ``weight`` is the column of bytes that counts, else rows do.  Stretches that rows of
    the same document repeat, which follow each other, come once.
    """
    waiting: list[pa.RecordBatch] = []
    held, before = 0, None
    last = np.full((3, 1), -1)
    for batch in batches:
        at = np.stack([batch.column(name).to_numpy() for name in ("key", "doc_id", "place")])
        at = np.concatenate([last, at], axis=1)
        batch, last = batch.filter(pa.array((at[:, 1:] != at[:, :-1]).any(axis=0))), at[:, -1:]
        if not batch.num_rows:
            continue
        waiting.append(batch)
        held += batch.num_rows if weight is None else batch.column(weight).nbytes
        if held < most:
            continue
        table = pa.Table.from_batches(waiting)
        keys = table.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) or keys.size
        yield table.slice(0, cut), keys[0] == before
        before = keys[cut - 1]
        rest = table.slice(cut).combine_chunks()
        waiting = rest.to_batches()
        held = sum(x.num_rows if weight is None else x.column(weight).nbytes for x in waiting)
    if waiting:
        table = pa.Table.from_batches(waiting)
        yield table, table.column(0)[0].as_py() == before


def classify(stretched: DataFrame, at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """``(doc_id, place, key)`` of stretches that repeat others: ``key`` is null for third and later copies."""

    names = ["doc_id", "place", "key"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        batches = (batch for batch in batches if batch.num_rows)
        first = next(batches, None)
        while first is not None and first.column(0)[0].as_py() == FURTHER:  # they come first
            copies = int(np.searchsorted(first.column(0).to_numpy(), FURTHER, "right"))
            yield pa.RecordBatch.from_arrays([first.column(2)[:copies], first.column(3)[:copies], pa.nulls(copies, pa.int64())], names)
            first = first.slice(copies) if copies < first.num_rows else next(batches, None)
        for table, goes_on in whole_groups(chain([first] if first else [], batches), None, at_once):
            key, digest, doc_id, places = (column.to_numpy() for column in table.columns)
            order = np.lexsort((digest, key))
            new_key = np.r_[True, key[order][1:] != key[order][:-1]]
            new = new_key | np.r_[True, digest[order][1:] != digest[order][:-1]]
            second = np.r_[False, new[:-1]] & ~new
            copied = np.r_[second[1:], False]
            group = np.cumsum(new_key) - 1
            several = np.bincount(group, new)[group] > 1
            if goes_on or key[0] == key[-1]:  # a key that fills more than one part
                seen = seen if goes_on else seen[:0]
                known = (group == 0) & np.isin(digest[order], seen)
                seen = np.union1d(seen, digest[order][(group == 0) & new])
                new, several = new & ~known, several | (group == 0)
            compared = second | new & (several | copied | (digest[order] & 1 == 1))
            chosen = ~new | compared
            keys = pa.array(key[order][chosen], mask=~compared[chosen])
            rows = order[chosen]
            yield pa.RecordBatch.from_arrays([pa.array(doc_id[rows]), pa.array(places[rows]), keys], names)

    parts = int(stretched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stretched.repartition(parts, F.when(F.col("key") == FURTHER, F.xxhash64("doc_id", "place")).otherwise(F.col("key")))
    dealt = dealt.sortWithinPartitions("key", "doc_id", "place")
    return dealt.mapInArrow(run, "doc_id long, place long, key long")


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a byte array in order, and the place of each suffix in that order.

    Suffixes are sorted by their first eight bytes; then groups that are still equal
    are sorted by the ranks of what follows, which multiplies the sorted depth each time:
    by two, or by as many ranks as fit one number.
    """
    size = text.size
    padded = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    head = np.zeros(size, np.uint64)
    for i in range(8):
        head = head << np.uint64(8) | padded[i : i + size]
    order = np.argsort(head, kind="stable")
    same = head[order][1:] == head[order][:-1]
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(np.r_[True, ~same], np.arange(size), 0))
    depth, open_places = 8, np.flatnonzero(np.r_[False, same] | np.r_[same, False])
    bits = size.bit_length()
    ranks = 63 // max(bits, 1)
    while open_places.size:
        suffixes = order[open_places]
        both = rank[suffixes]
        for follows in (suffixes + i * depth for i in range(1, ranks)):
            both = both << bits | np.where(follows < size, rank[np.minimum(follows, size - 1)] + 1, 0)
        by = np.argsort(both)
        suffixes, both = suffixes[by], both[by]
        order[open_places] = suffixes
        new = np.r_[True, both[1:] != both[:-1]]
        rank[suffixes] = open_places[np.maximum.accumulate(np.where(new, np.arange(new.size), 0))]
        open_places = open_places[~(new & np.r_[new[1:], True])]
        depth *= ranks
    return order, rank


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each suffix in order shares with the one before it.

    A suffix whose first byte is shared has one byte more in common than the suffix that
    starts a byte later, if that one's neighbour is a byte later too; only the last of
    such a chain is compared byte by byte.
    """
    size = text.size
    neighbour = np.full(size, -1)
    neighbour[order[1:]] = order[:-1]
    at = np.arange(size)
    equal = (neighbour >= 0) & (text == text[neighbour])
    goes_on = equal & np.r_[neighbour[1:] == neighbour[:-1] + 1, False][:size]
    shared = np.zeros(size, np.int64)
    left = np.flatnonzero(equal & ~goes_on)
    while left.size:
        shared[left] += 1
        a, b = left + shared[left], neighbour[left] + shared[left]
        inside = np.maximum(a, b) < size
        left = left[inside][text[a[inside]] == text[b[inside]]]
    end = np.minimum.accumulate(np.where(goes_on, size, at)[::-1])[::-1]
    return (shared[end] + end - at)[order]


def repeated_in_shard(texts: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings repeat an earlier one, and digests of those that don't.

    ``texts`` are stretches in order, ``sizes`` their numbers of strings.  Strings are
    numbered through all stretches.
    """
    text = np.frombuffer(b"".join(texts), np.uint8)
    order, _ = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order) < LENGTH)
    ends = np.cumsum(sizes + LENGTH - 1)
    number = np.full(text.size, -1)
    offsets = ends - (sizes + LENGTH - 1)
    valid = np.arange(sizes.sum()) + np.repeat(offsets - (np.cumsum(sizes) - sizes), sizes)
    number[valid] = np.arange(valid.size)
    number = number[order]
    group, number = group[number >= 0], number[number >= 0]
    first = np.full(int(group[-1]) + 1 if group.size else 0, valid.size)
    np.minimum.at(first, group, number)
    repeats = np.zeros(valid.size, bool)
    repeats[number] = number > first[group]
    return repeats, valid


def repeated_ranges(pieces: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``(doc_id, variant, start, end)``: repeated bytes in pieces ``(key, doc_id, place, piece)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for table, goes_on in whole_groups(slices(batches), 3, shard_bytes):
            key, doc_id, places = (column.to_numpy() for column in table.columns[:3])
            texts = table.column(3).to_pylist()
            sizes = np.array([len(text) for text in texts]) - (LENGTH - 1)
            repeats, valid = repeated_in_shard(texts, sizes)
            if goes_on or key[0] == key[-1]:
                mine = np.repeat(key == key[0], sizes)
                digests = Hashes(b"".join(texts)).parts(valid, valid + LENGTH)
                if goes_on:
                    found = np.minimum(np.searchsorted(seen, digests), seen.size - 1)
                    repeats |= mine & (seen[found] == digests)
                new = np.sort(digests[mine & ~repeats])
                seen = np.sort(np.r_[seen, new], kind="stable") if goes_on else new
            row = np.repeat(np.arange(sizes.size), sizes)
            start = (places >> 16 & 0xFFFFFFFF)[row] + np.arange(row.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            row, start = row[repeats], start[repeats]
            first = np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)][: row.size]
            last = np.r_[first[1:], True][: row.size]
            columns = [doc_id[row[first]], places[row[first]] >> 48, start[first], start[last] + LENGTH]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "variant", "start", "end"])

    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.repartition(parts, "key").sortWithinPartitions("key", "doc_id", "place")
    return dealt.mapInArrow(run, "doc_id long, variant long, start long, end long")


def first_string(place: Column) -> Column:
    return F.shiftrightunsigned(place, 16).bitwiseAND(0xFFFFFFFF)


def stretches_to_cut(compared: DataFrame) -> DataFrame:
    """``(doc_id, variant, asked)``: each text's compared stretches ``(doc_id, variant, place, key)`` in order.

    ``joined`` marks stretches that can be sent with the one before: everywhere their key
    stands, the same key goes directly before it.  So all stretches of one key are still sent
    under the same key, that of the first stretch of their piece.
    """
    in_text = Window.partitionBy("doc_id", "variant").orderBy("place")
    end = first_string(F.col("place")) + F.col("place").bitwiseAND(0xFFFF)
    follows = F.lag(end).over(in_text) == first_string(F.col("place"))
    compared = compared.withColumn("before", F.when(follows, F.lag("key").over(in_text)))
    always = (F.min("before") == F.max("before")) & (F.count("before") == F.count(F.lit(1)))
    keys = compared.groupBy("key").agg(always.alias("joined")).where(F.col("joined") & (F.pmod("key", F.lit(PIECE_KEYS)) != 0))
    marked = compared.join(keys, "key", "left").select("doc_id", "variant", F.struct("place", "key", "joined").alias("x"))
    return marked.groupBy("doc_id", "variant").agg(F.sort_array(F.collect_list("x")).alias("asked"))


def cut_pieces(asked: DataFrame) -> DataFrame:
    """``(key, doc_id, place, piece)`` for the stretches ``asked`` of each text ``(doc_id, text, asked)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 128):
            lists = batch.column(2)
            places, keys, joined = (lists.flatten().field(i) for i in range(3))
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            places, starts = places.to_numpy(), np.flatnonzero(~joined.fill_null(False).to_numpy(zero_copy_only=False))
            first = places >> 16 & 0xFFFFFFFF
            ends = (first + (places & 0xFFFF) + LENGTH - 1)[np.r_[starts[1:], row.size] - 1]
            texts = list(utf8_texts(batch.column(1)))
            pieces = [texts[i][a:b] for i, a, b in zip(row[starts].tolist(), first[starts].tolist(), ends.tolist())]
            columns = [keys.take(pa.array(starts)), batch.column(0).take(pa.array(row[starts])), pa.array(places[starts]), pa.array(pieces, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "place", "piece"])

    return asked.mapInArrow(run, "key long, doc_id long, place long, piece binary")


def remove_repeated(docs: DataFrame, at_once: int = ROWS_AT_ONCE, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)``: each text's UTF-8 bytes without the repeated ones.

    Rows that repeat id and text are one document, of which every row keeps the same
    bytes; rows that repeat an id only are in order of a digest of their text.  A null
    text is empty, and a null id comes first.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), variant().alias("variant"), "text")
    marks = staged(classify(all_stretches(rows), at_once), "repeated-stretches")
    own = ["doc_id", F.shiftrightunsigned("place", 48).alias("variant")]
    asked = stretches_to_cut(marks.where("key is not null").select(*own, "place", "key"))
    pieces = cut_pieces(rows.join(asked, ["doc_id", "variant"]).select("doc_id", "text", "asked"))
    partly = repeated_ranges(pieces, shard_bytes)
    start = first_string(F.col("place"))
    end = start + F.col("place").bitwiseAND(0xFFFF) + LENGTH - 1
    wholly = marks.where("key is null").select(*own, start.alias("start"), end.alias("end"))
    ranges = wholly.unionByName(partly).groupBy("doc_id", "variant").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 128):
            found = []
            lists = batch.column(2)
            starts, ends = (lists.flatten().field(i).to_numpy() for i in (0, 1))
            bounds = np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
            for i, text in enumerate(utf8_texts(batch.column(1))):
                steps = np.zeros(len(text) + 1, np.int64)
                np.add.at(steps, starts[bounds[i] : bounds[i + 1]], 1)
                np.add.at(steps, ends[bounds[i] : bounds[i + 1]], -1)
                gone = np.cumsum(steps)[:-1] > 0
                spans = int((gone & ~np.r_[False, gone[:-1]][: gone.size]).sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                found.append((kept, len(text), len(text) - len(kept), spans))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*found), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = rows.join(ranges, ["doc_id", "variant"], "left").select("doc_id", "text", "ranges")
    cleaned = joined.mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 100-byte strings that occur earlier in the corpus."""
    cleaned = remove_repeated(read_documents(spark, tables_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
