"""Which warehouses may take a product, by category.

The membership test "category in the warehouse's list" is written as an
equi-join: each list is exploded into ``(warehouse_id, category)`` rows once,
and the product side joins on its lower-cased category.  ``array_contains``
in a join condition would plan a nested-loop join instead.  The exploded table
has one row per warehouse and accepted category, so it is a dimension-sized
side that adaptive execution broadcasts once its size is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.categories import accepted_list, category_key, has_category

NO_CATEGORY = "NO_CATEGORY"
NO_ELIGIBLE_WAREHOUSE = "NO_ELIGIBLE_WAREHOUSE"


def accepted_categories(warehouses: DataFrame) -> DataFrame:
    """One row per (warehouse_id, accepted category); lists normalised.

    NULL or empty text yields no rows, so such a warehouse accepts nothing.
    """
    return warehouses.select(
        "warehouse_id", F.explode(accepted_list(F.col("categories"))).alias("category")
    )


def eligible_product_warehouses(products: DataFrame, accepted: DataFrame) -> DataFrame:
    """``(product_id, warehouse_id)`` for every product whose category a warehouse lists.

    ``products`` needs ``product_id`` and ``category``.
    """
    acc = accepted.select("warehouse_id", F.col("category").alias("accepted"))
    return (
        products.where(has_category(F.col("category")))
        .select("product_id", category_key(F.col("category")).alias("key"))
        .join(acc, F.col("key") == F.col("accepted"))
        .select("product_id", "warehouse_id")
    )


def pending_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts with no warehouse yet: the assignment work queue."""
    return receipts.where(F.col("warehouse_id").isNull()).select(
        "receipt_id", "product_id", "quantity"
    )


def eligible_warehouses(receipts: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """One row per (pending receipt, warehouse accepting its product's category)."""
    pending = pending_receipts(receipts)
    wanted = pending.select("product_id").distinct()
    product_elig = eligible_product_warehouses(
        wanted.join(products.select("product_id", "category"), "product_id"),
        accepted_categories(warehouses),
    )
    return pending.join(product_elig, "product_id").select(
        "receipt_id", "product_id", "warehouse_id"
    )


def category_status(category, n_eligible) -> "F.Column":
    """NO_CATEGORY, NO_ELIGIBLE_WAREHOUSE or NULL (the request has candidates)."""
    return (
        F.when(~F.coalesce(has_category(category), F.lit(False)), F.lit(NO_CATEGORY))
        .when(F.coalesce(n_eligible, F.lit(0)) == 0, F.lit(NO_ELIGIBLE_WAREHOUSE))
    )


def unplaceable_receipts(receipts: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Pending receipts no warehouse can take because of their category.

    The test is done once per product and the verdict joined back to the
    receipts, so the hot products cost one row each in the category step.
    """
    pending = pending_receipts(receipts)
    wanted = pending.select("product_id").distinct().join(
        products.select("product_id", "category"), "product_id", "left"
    )
    counts = eligible_product_warehouses(wanted, accepted_categories(warehouses)).groupBy(
        "product_id"
    ).agg(F.count(F.lit(1)).alias("n_eligible"))
    verdict = (
        wanted.join(counts, "product_id", "left")
        .select("product_id", "category", category_status(F.col("category"), F.col("n_eligible")).alias("status"))
        .where(F.col("status").isNotNull())
    )
    return pending.join(verdict, "product_id").select("receipt_id", "product_id", "category", "status")
