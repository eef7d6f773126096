"""What the text operators share: reading documents, staging tables, Arrow text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.session import new_version_name, work_dir

#: Rows handled at once inside a Python task; keeps a worker's memory small
#: whatever the session's Arrow batch size is.
ROWS_AT_ONCE = 512


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table below ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts lineage: later steps, and retries after a lost executor, read the same
    finished files instead of computing the rows again.
    """
    spark = df.sparkSession
    path = work_dir(spark, "corpus", f"{name}-{new_version_name()}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: str = "text") -> Column:
    """A 64-bit digest that, with the document id, names a row by its content."""
    return F.xxhash64(F.col(text))


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """Each value of a string column as UTF-8 bytes; null counts as empty."""
    offsets, data = utf8_buffers(column)
    raw = data.tobytes()
    bounds = offsets.tolist()
    return (raw[a:b] for a, b in zip(bounds, bounds[1:]))


def utf8_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and bytes of a string column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]
