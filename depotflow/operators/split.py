"""Seeded stratified 80/20 split with exact per-class quotas.

Quotas: with ``n`` rows, ``k`` classes and test size ``T = ceil(0.2 n)``, class
``c`` of size ``n_c`` first gets ``floor(T n_c / n)`` test rows; the rows still
missing go one each to the classes with the largest remainder of ``T n_c / n``,
ties to the lower ``warehouse_id``.  The split fails if a class has a single
row or either side has fewer rows than there are classes.

Row choice: a class's test rows are the ``quota`` rows with the smallest
seeded hash of their key.  Ranking a whole class in one window would put the
class -- possibly a third of all rows -- into one task, so the rank is found
in two levels instead: a histogram of hash buckets per class (at most 65,536
rows per class) locates the bucket holding the quota boundary, and only the
rows of that one bucket are ranked by a window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

DEFAULT_SEED = 42
DEFAULT_TEST_FRACTION = (1, 5)

#: Hash buckets per class in the first level of the rank.
_BUCKET_BITS = 16


class SplitError(ValueError):
    """The data cannot be split as asked."""


@dataclass(frozen=True)
class ClassQuota:
    warehouse_id: int
    rows: int
    test_rows: int

    @property
    def train_rows(self) -> int:
        return self.rows - self.test_rows


def allot_test_quotas(class_rows: dict[int, int], test_fraction: tuple[int, int] = DEFAULT_TEST_FRACTION) -> list[ClassQuota]:
    """Largest-remainder quotas; raises :class:`SplitError` when a split is impossible."""
    num, den = test_fraction
    n = sum(class_rows.values())
    k = len(class_rows)
    if n == 0:
        raise SplitError("no rows to split")
    single = sorted(c for c, size in class_rows.items() if size < 2)
    if single:
        raise SplitError(f"classes with a single row cannot be stratified: {single[:10]}")
    total_test = -(-n * num // den)
    if total_test < k or n - total_test < k:
        raise SplitError(
            f"test size {total_test} and train size {n - total_test} must each be at least "
            f"the number of classes {k}"
        )
    base = {c: total_test * size // n for c, size in class_rows.items()}
    remainder = {c: total_test * size % n for c, size in class_rows.items()}
    missing = total_test - sum(base.values())
    for c in sorted(class_rows, key=lambda c: (-remainder[c], c))[:missing]:
        base[c] += 1
    return [ClassQuota(c, class_rows[c], base[c]) for c in sorted(class_rows)]


def class_sizes(labelled: DataFrame, label_col: str = "warehouse_id") -> dict[int, int]:
    """Rows per class; one row per class reaches the driver."""
    return {r[0]: r[1] for r in labelled.groupBy(label_col).count().collect()}


def quota_table(spark: SparkSession, quotas: list[ClassQuota]) -> DataFrame:
    schema = StructType(
        [
            StructField("warehouse_id", LongType()),
            StructField("rows", LongType()),
            StructField("test_rows", LongType()),
            StructField("train_rows", LongType()),
        ]
    )
    return spark.createDataFrame(
        [(q.warehouse_id, q.rows, q.test_rows, q.train_rows) for q in quotas], schema
    )


def split_rows(
    labelled: DataFrame,
    quotas: DataFrame,
    key_cols: list[str],
    seed: int = DEFAULT_SEED,
    label_col: str = "warehouse_id",
) -> DataFrame:
    """Add ``is_test``: exactly ``test_rows`` rows of each class, chosen by seeded hash."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    rows = labelled.withColumn("_h", h).withColumn(
        "_bucket", F.shiftright(F.col("_h"), 64 - _BUCKET_BITS)
    )
    hist = rows.groupBy(label_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(label_col).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    q = quotas.select(F.col("warehouse_id").alias(label_col), F.col("test_rows").alias("_quota"))
    buckets = (
        hist.withColumn("_through", F.sum("_n").over(upto))
        .join(q, label_col)
        .select(
            label_col,
            "_bucket",
            F.when(F.col("_through") <= F.col("_quota"), F.lit("test"))
            .when(F.col("_through") - F.col("_n") >= F.col("_quota"), F.lit("train"))
            .otherwise(F.lit("edge"))
            .alias("_side"),
            (F.col("_quota") - (F.col("_through") - F.col("_n"))).alias("_need"),
        )
    )
    tagged = rows.join(buckets, [label_col, "_bucket"])
    settled = tagged.where(F.col("_side") != "edge").withColumn("is_test", F.col("_side") == "test")
    in_edge = Window.partitionBy(label_col, "_bucket").orderBy("_h", *key_cols)
    edge = tagged.where(F.col("_side") == "edge").withColumn(
        "is_test", F.row_number().over(in_edge) <= F.col("_need")
    )
    return settled.unionByName(edge).drop("_h", "_bucket", "_side", "_need")


def balanced_weights(quotas: list[ClassQuota]) -> dict[int, float]:
    """``N / (k * train_rows_c)`` over the training side."""
    total = sum(q.train_rows for q in quotas)
    k = len(quotas)
    return {q.warehouse_id: total / (k * q.train_rows) for q in quotas}
