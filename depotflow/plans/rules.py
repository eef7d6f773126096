"""Reports on the category and capacity rules of the assign job.

None of these needs the model: they show which warehouses a pending receipt
may go to and why a candidate is rejected.  Each function takes
``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.categories import category_key
from depotflow.operators import eligibility
from depotflow.operators.assignment import (
    KEY,
    candidate_pair_capacity,
    decide_requests,
    evaluate_requests,
    join_on_key,
    pending_products,
    pending_request_keys,
)
from depotflow.operators.features import PAIR, assert_unique_pairs
from depotflow.sources.tables import Tables, load_tables


def accepted_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (warehouse, accepted category) after normalising the lists."""
    return eligibility.accepted_categories(load_tables(spark, tables_dir).warehouses)


def eligible_warehouses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (pending receipt, warehouse accepting its product's category)."""
    t = load_tables(spark, tables_dir)
    return eligibility.eligible_warehouses(t.receipts, t.products, t.warehouses)


def unplaceable_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending receipts that no warehouse accepts, with NO_CATEGORY or NO_ELIGIBLE_WAREHOUSE."""
    t = load_tables(spark, tables_dir)
    return eligibility.unplaceable_receipts(t.receipts, t.products, t.warehouses)


def _evaluated_keys(tables: Tables) -> DataFrame:
    """Capacity verdict per (request key, eligible warehouse), with the key's receipt count."""
    keys = pending_request_keys(tables)
    pairs = candidate_pair_capacity(pending_products(keys), tables).withColumn(
        "probability", F.lit(None).cast("double")
    )
    counted = keys.select(*KEY, "receipts")
    return join_on_key(evaluate_requests(keys, pairs), counted)


def capacity_rows(tables: Tables) -> DataFrame:
    """The capacity rule for every (pending receipt, eligible warehouse).

    The verdict is computed once per (product, quantity, warehouse) and joined
    back to the receipts, which is the only step whose size is receipts x
    candidates.
    """
    verdicts = _evaluated_keys(tables).drop("receipts", "probability")
    pending = eligibility.pending_receipts(tables.receipts)
    return join_on_key(pending, verdicts).select(
        "receipt_id",
        "warehouse_id",
        "stock",
        "max_units",
        "quantity",
        "occupancy",
        "free_space",
        "reasons",
        "passes",
    )


def capacity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy, free space, reasons and verdict of every pending candidate."""
    tables = load_tables(spark, tables_dir)
    assert_unique_pairs(tables.capacities, tables.inventory)
    return capacity_rows(tables)


def capacity_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each reason rejects a candidate, per warehouse.

    Counted on the key-level verdicts weighted by each key's receipts, so the
    receipts x candidates rows are never built.
    """
    tables = load_tables(spark, tables_dir)
    assert_unique_pairs(tables.capacities, tables.inventory)
    return (
        _evaluated_keys(tables)
        .select("warehouse_id", "receipts", F.explode("reasons").alias("reason"))
        .groupBy("warehouse_id", "reason")
        .agg(F.sum("receipts").cast("bigint").alias("candidates"))
    )


def assignment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts and units per outcome an assignment run would reach.

    Outcomes follow the rule order NO_CATEGORY, NO_ELIGIBLE_WAREHOUSE,
    INVALID_QUANTITY, NO_CAPACITY, ASSIGNED and do not depend on the model.
    """
    tables = load_tables(spark, tables_dir)
    assert_unique_pairs(tables.capacities, tables.inventory)
    keys = pending_request_keys(tables)
    pairs = candidate_pair_capacity(pending_products(keys), tables).withColumn(
        "probability", F.lit(None).cast("double")
    )
    return (
        decide_requests(keys, pairs)
        .groupBy("status")
        .agg(
            F.sum("receipts").cast("bigint").alias("receipts"),
            F.sum("units").cast("bigint").alias("units"),
        )
    )


def category_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lower-cased product category: products, accepting warehouses, pending work."""
    t = load_tables(spark, tables_dir)
    pending = (
        eligibility.pending_receipts(t.receipts)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"))
    )
    per_key = (
        t.products.select("product_id", category_key(F.col("category")).alias("category_key"))
        .join(pending, "product_id", "left")
        .groupBy("category_key")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("pending_receipts"),
            F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("pending_units"),
        )
    )
    accepting = (
        eligibility.accepted_categories(t.warehouses)
        .groupBy(F.col("category").alias("accepted_key"))
        .agg(F.countDistinct("warehouse_id").alias("warehouses"))
    )
    return per_key.join(accepting, per_key.category_key == accepting.accepted_key, "left").select(
        "category_key",
        "products",
        F.coalesce("warehouses", F.lit(0)).cast("bigint").alias("warehouses"),
        "pending_receipts",
        "pending_units",
    )


__all__ = [
    "PAIR",
    "accepted_categories",
    "assignment_summary",
    "capacity_check",
    "capacity_reason_counts",
    "capacity_rows",
    "category_coverage",
    "eligible_warehouses",
    "unplaceable_receipts",
]
