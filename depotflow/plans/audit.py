"""Past placements that break the warehouse rules, which the model would learn from.

A placement's faults other than its quantity depend only on product and warehouse, so they
are found once per placed pair and joined back to the receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.categories import category_key, has_category
from depotflow.operators.eligibility import accepted_categories
from depotflow.operators.features import PAIR
from depotflow.sources.tables import read_table


def placement_faults(receipts: DataFrame, products: DataFrame, warehouses: DataFrame, capacities: DataFrame) -> DataFrame:
    """``(receipt_id, product_id, warehouse_id, faults)`` of every placed receipt with a fault.

    Today's tables are applied to all receipts.  Pairs repeated in ``capacities`` count as
    defined if one of their rows is.
    """
    placed = receipts.where(F.col("warehouse_id").isNotNull())
    known = products.select("product_id", "category", F.lit(True).alias("known_product"))
    accepted = accepted_categories(warehouses).select("warehouse_id", F.col("category").alias("key"), F.lit(True).alias("accepted"))
    defined = capacities.where(F.col("max_units") > 0).select(*PAIR, F.lit(True).alias("defined")).distinct()
    pairs = (
        placed.select(*PAIR)
        .distinct()
        .join(known, "product_id", "left")
        .join(warehouses.select("warehouse_id", F.lit(True).alias("known_warehouse")), "warehouse_id", "left")
        .withColumn("key", category_key(F.col("category")))
        .join(accepted, ["warehouse_id", "key"], "left")
        .join(defined, PAIR, "left")
    )
    named = F.coalesce(has_category(F.col("category")), F.lit(False))
    faults = F.array(
        F.when(F.col("known_warehouse").isNull(), "UNKNOWN_WAREHOUSE"),
        F.when(F.col("known_product").isNull(), "UNKNOWN_PRODUCT"),
        F.when(F.col("known_product") & ~named, "NO_CATEGORY"),
        F.when(F.col("known_warehouse") & named & F.col("accepted").isNull(), "CATEGORY_NOT_ACCEPTED"),
    )
    pairs = pairs.select(*PAIR, F.array_compact(faults).alias("pair_faults"), F.col("defined").isNull().alias("undefined"))
    undefined = F.when(F.col("undefined") & (F.col("quantity") > 0), F.array(F.lit("CAPACITY_UNDEFINED"))).otherwise(F.array().cast("array<string>"))
    wrong = pairs.where((F.size("pair_faults") > 0) | F.col("undefined"))
    found = placed.join(wrong, PAIR).withColumn("faults", F.concat("pair_faults", undefined))
    return found.where(F.size("faults") > 0).select("receipt_id", *PAIR, "faults")


def audit_past_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every placed receipt that breaks a rule, with all rules it breaks."""
    return placement_faults(*(read_table(spark, tables_dir, name) for name in ("receipts", "products", "warehouses", "capacities")))
