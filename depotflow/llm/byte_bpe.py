"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

A text is split into pre-tokens by a pattern, and each pre-token's bytes are merged
by rank.  Texts up to one chunk are encoded where they stand.  A longer text is cut
into chunks that overlap and are split into pre-tokens by different tasks.  The
pattern reads forward only, so as soon as two neighbouring chunks share a boundary
they agree on all that follow: there they are stitched.  The pieces between the
stitches are then encoded by different tasks and joined again in order.  Decoding
concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.llm.corpus import read_documents, slices, staged

#: Splits text into pre-tokens for the rank files of 50,256 tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and by how many a chunk reads on into the next.
CHUNK, OVERLAP = 50_000, 1_000


@lru_cache(maxsize=2)
def load_encoding(ranks_path: str | None = None, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file: lines of a base64 token and its rank.

    The default is ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names
    on each machine.  There are no special tokens.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("byte-bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> bytes:
    """A text's token ids as little-endian unsigned 32-bit integers."""
    return np.array(encoding.encode_ordinary(text), "<u4").tobytes()


def decode(encoding: tiktoken.Encoding, ids: bytes) -> bytes:
    """The bytes that encoded ids stand for."""
    return encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def encode_column(rows: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``rows`` with ``ids`` (binary) after their columns; a null ``text`` counts as empty."""
    at = rows.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in slices(batches):
            ids = pa.array([encode(encoding, text or "") for text in batch.column(at).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("ids", T.BinaryType())]))


def cut(rows: DataFrame, starts_and_ends: Callable[[str, list[int] | None], list[tuple[int, int]]]) -> DataFrame:
    """``(row, start, text)``: the parts of each text of ``rows`` ``(row, text, starts)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            (row,), (text,), (starts,) = (column.to_pylist() for column in batch.columns)
            for a, b in starts_and_ends(text, starts):
                yield pa.RecordBatch.from_pylist([{"row": row, "start": a, "text": text[a:b]}], SPANS)

    return rows.mapInArrow(run, "row long, start long, text string")


SPANS = pa.schema([("row", pa.int64()), ("start", pa.int64()), ("text", pa.string())])


def stitches(long: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``(row, starts)``: where each text of ``long`` ``(row, text)`` is cut, always between pre-tokens.

    Where neighbouring chunks share no boundary in their overlap (letters without an
    end, for example) the text is not cut.
    """
    parts = int(long.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = cut(
        long.withColumn("starts", F.lit(None).cast("array<long>")),
        lambda text, _: [(a, a + chunk + overlap) for a in range(0, len(text), chunk)],
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16):
            heads, tails = [], []
            for start, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found = start + np.array([m.start() for m in regex.finditer(SPLIT_PATTERN, text)], np.int64)
                heads.append(found[found < start + overlap])
                # the chunk's end may split a contraction of three characters
                tails.append(found[(found >= start + chunk) & (found < start + chunk + overlap - 3)])
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["row", "start", "head", "tail"])

    found = chunks.repartition(parts, "row", "start").mapInArrow(split, "row long, start long, head array<long>, tail array<long>")
    before = F.lag("tail").over(Window.partitionBy("row").orderBy("start"))
    shared = F.when(F.col("start") == 0, F.col("start")).otherwise(F.array_min(F.array_intersect("head", before)))
    cuts = found.select("row", shared.alias("at")).where("at is not null")
    return cuts.groupBy("row").agg(F.array_sort(F.collect_list("at")).alias("starts"))


def encode_long(long: DataFrame, ranks_path: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``(row, ids)`` of the texts of ``long`` ``(row, text)``, each text encoded by several tasks."""
    parts = int(long.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stitched = long.join(stitches(long, chunk, overlap), "row").select("row", "text", "starts")
    pieces = cut(stitched, lambda text, starts: list(zip(starts, [*starts[1:], len(text)])))
    encoded = encode_column(pieces.repartition(parts, "row", "start"), ranks_path)
    ordered = F.array_sort(F.collect_list(F.struct("start", F.hex("ids").alias("ids"))))
    return encoded.groupBy("row").agg(F.unhex(F.array_join(F.transform(ordered, lambda x: x["ids"]), "")).alias("ids"))


def encode_documents(docs: DataFrame, ranks_path: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with ``ids``: the token ids of each text as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens.  A column named ``ids`` is replaced.
    """
    docs = docs.drop("ids")
    fits = F.coalesce(F.length("text") <= chunk, F.lit(True))
    long = docs.where(~fits).select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    long = staged(long, "long-texts")
    ids = encode_long(long.select("row", "doc.text"), ranks_path, chunk, overlap)
    return encode_column(docs.where(fits), ranks_path).unionByName(long.join(ids, "row").select("doc.*", "ids"))


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that each row's ``ids`` stand for; null counts as none."""
    encoded = encoded.drop("decoded")
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in slices(batches):
            texts = pa.array([decode(encoding, ids or b"") for ids in batch.column(at).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def token_count() -> Column:
    """Number of tokens in ``ids``."""
    return (F.length("ids") / 4).cast("long")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, digests of the ids and of the decoded bytes."""
    encoded = encode_documents(read_documents(spark, tables_dir).select("doc_id", "text")).drop("text")
    decoded = decode_documents(encoded)
    return decoded.select("doc_id", token_count().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
