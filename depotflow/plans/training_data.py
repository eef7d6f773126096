"""Reports on the training history and on the candidates waiting to be scored.

Each function takes ``(spark, tables_dir)``, reads the operational tables
below ``tables_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.assignment import pending_pair_features
from depotflow.operators.features import (
    FEATURE_COLUMNS,
    assert_unique_pairs,
    assigned_pairs,
    training_set as build_training_set,
)
from depotflow.session import new_version_name, work_dir
from depotflow.sources.tables import load_tables


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per historically assigned (product, warehouse) pair.

    Features: the product's raw category, the warehouse's raw category text,
    the pair's capacity (NULL when absent), stock (0 when absent) and units
    sold multiplied by the pair's receipt count.  Fails on a repeated pair in
    capacities or inventory.
    """
    tables = load_tables(spark, tables_dir)
    assert_unique_pairs(tables.capacities, tables.inventory)
    return build_training_set(tables, "per_receipt")


def training_set_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training set with sales counted once per pair, as at scoring time."""
    tables = load_tables(spark, tables_dir)
    assert_unique_pairs(tables.capacities, tables.inventory)
    return build_training_set(tables, "per_pair")


def write_ordered_training_set(training: DataFrame, out_dir: str) -> str:
    """Write the training rows sorted by product then warehouse to ``out_dir``.

    ``orderBy`` range-partitions the rows, so the files are written in
    parallel and their part numbers follow the sort order.
    """
    training.orderBy("product_id", "warehouse_id").write.mode("overwrite").parquet(out_dir)
    return out_dir


def ordered_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the training set sorted by product then warehouse.

    The rows are written to a new folder below the shared work folder and
    read back in order.
    """
    out_dir = work_dir(spark, "exports", "training_set", new_version_name())
    write_ordered_training_set(training_set(spark, tables_dir), out_dir)
    return spark.read.parquet(out_dir).select(*FEATURE_COLUMNS).orderBy("product_id", "warehouse_id")


def candidate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every (product, eligible warehouse) pair of pending receipts.

    All four numbers read 0 when the row is missing or NULL, and sales are
    counted once per pair.
    """
    tables = load_tables(spark, tables_dir)
    assert_unique_pairs(tables.capacities, tables.inventory)
    return pending_pair_features(tables).select(
        "product_id",
        "warehouse_id",
        "category",
        "categories",
        "max_units",
        "min_units",
        "stock",
        "units_sold",
    )


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes that guard a run: pending receipts, training rows, classes, split sizes."""
    tables = load_tables(spark, tables_dir)
    pending = tables.receipts.where(F.col("warehouse_id").isNull()).agg(
        F.count(F.lit(1)).alias("pending_receipts"),
        F.lit(None).cast("bigint").alias("training_rows"),
        F.lit(None).cast("bigint").alias("classes"),
    )
    training = assigned_pairs(tables).agg(
        F.lit(None).cast("bigint").alias("pending_receipts"),
        F.count(F.lit(1)).alias("training_rows"),
        F.countDistinct("warehouse_id").alias("classes"),
    )
    # Two one-row aggregates merged into one row without a join.
    both = pending.unionByName(training).agg(
        *[F.max(c).alias(c) for c in ("pending_receipts", "training_rows", "classes")]
    )
    test_rows = holdout_size(F.col("training_rows"))
    return both.select(
        "pending_receipts",
        "training_rows",
        "classes",
        (F.col("training_rows") - test_rows).alias("train_rows"),
        test_rows.alias("test_rows"),
    )


def holdout_size(n):
    """``ceil(0.2 * n)`` in integer arithmetic."""
    return F.floor((n + F.lit(4)) / F.lit(5)).cast("bigint")
