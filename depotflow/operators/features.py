"""Pair features: capacity, stock and sales of a (product, warehouse) pair.

Both the training rows and the candidates scored at assignment time are
described by the same four numbers.  They come from three sparse tables keyed
by the pair, so every join here is an equi-join on ``(product_id,
warehouse_id)``.  The fact tables are aggregated to one row per pair *before*
they are joined: sales and receipts have many rows per pair (one product holds
a tenth of each), and a join before grouping would fan them out.  Partial
(map-side) aggregation absorbs the hot products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.sources.tables import Tables

PAIR = ["product_id", "warehouse_id"]

#: The four numeric features, in vector order.
NUMERIC_FEATURES = ("max_units", "min_units", "stock", "units_sold")

FEATURE_COLUMNS = [
    "product_id",
    "category",
    "warehouse_id",
    "categories",
    "max_units",
    "min_units",
    "stock",
    "units_sold",
]


class RepeatedPairError(ValueError):
    """capacities or inventory hold more than one row for a pair."""


def repeated_pairs(df: DataFrame) -> DataFrame:
    """Pairs of ``df`` that occur more than once, with their row count."""
    return df.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def assert_unique_pairs(capacities: DataFrame, inventory: DataFrame) -> None:
    """Fail when a pair repeats in capacities or inventory.

    A repeated pair would make the feature of that pair ambiguous, so the
    train and assign jobs refuse to run.  One small job checks both tables.
    """
    found = (
        repeated_pairs(capacities)
        .select(F.lit("capacities").alias("table"), *PAIR)
        .unionByName(repeated_pairs(inventory).select(F.lit("inventory").alias("table"), *PAIR))
        .limit(5)
        .collect()
    )
    if found:
        sample = ", ".join(f"{r.table}({r.product_id}, {r.warehouse_id})" for r in found)
        raise RepeatedPairError(f"(warehouse_id, product_id) repeats: {sample}")


def pair_sales(sales_history: DataFrame) -> DataFrame:
    """Total units sold per pair: NULL quantities skipped, every row counted."""
    return sales_history.groupBy(*PAIR).agg(F.sum("quantity").alias("sold"))


def with_pair_numbers(pairs: DataFrame, tables: Tables, with_sales: bool = True) -> DataFrame:
    """Left-join capacity, stock and sales onto a DataFrame keyed by the pair.

    Adds ``max_units`` and ``min_units`` as stored (NULL when absent), ``stock``
    (0 when absent or NULL) and ``sold`` (0 when the pair has no sales; left
    out when ``with_sales`` is false, for the capacity rule alone).
    """
    caps = tables.capacities.select(*PAIR, "max_units", "min_units")
    inv = tables.inventory.select(*PAIR, F.col("quantity").alias("stock"))
    rows = pairs.join(caps, PAIR, "left").join(inv, PAIR, "left")
    rows = rows.withColumn("stock", F.coalesce("stock", F.lit(0).cast("bigint")))
    if not with_sales:
        return rows
    return rows.join(pair_sales(tables.sales_history), PAIR, "left").withColumn(
        "sold", F.coalesce("sold", F.lit(0).cast("bigint"))
    )


def assigned_pairs(tables: Tables) -> DataFrame:
    """Distinct placed (product, warehouse) pairs with their receipt count.

    Only receipts with a warehouse, whose product and warehouse both exist,
    count.  Pending receipts (NULL warehouse) are the work queue, not history.
    """
    return (
        tables.receipts.where(F.col("warehouse_id").isNotNull())
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("n_receipts"))
        .join(tables.products.select("product_id", "category"), "product_id")
        .join(tables.warehouses.select("warehouse_id", "categories"), "warehouse_id")
    )


def training_set(tables: Tables, sales_mode: str = "per_receipt") -> DataFrame:
    """One training row per historically assigned (product, warehouse) pair.

    ``sales_mode="per_receipt"`` multiplies the pair's sales by its receipt
    count -- the training feature counts sales once per placed receipt -- so a
    pair with 3 receipts and 10 units sold trains on 30.
    ``"per_pair"`` counts sales once, which is the value seen when scoring.
    """
    if sales_mode not in ("per_receipt", "per_pair"):
        raise ValueError(f"unknown sales_mode {sales_mode!r}")
    rows = with_pair_numbers(assigned_pairs(tables), tables)
    units = F.col("sold") * F.col("n_receipts") if sales_mode == "per_receipt" else F.col("sold")
    return rows.select(
        "product_id",
        "category",
        "warehouse_id",
        "categories",
        "max_units",
        "min_units",
        "stock",
        units.cast("bigint").alias("units_sold"),
    )


def fill_feature_defaults(df: DataFrame) -> DataFrame:
    """NULL numeric features become 0; absent numeric columns are added as 0."""
    for name in NUMERIC_FEATURES:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(0).cast("bigint"))
    return df.na.fill(0, list(NUMERIC_FEATURES))
