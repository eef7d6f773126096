"""Product categories that no warehouse accepts only because of how they are written."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from depotflow.functions.categories import category_key, has_category
from depotflow.operators.eligibility import accepted_categories, pending_receipts
from depotflow.sources.tables import read_table


def bare_text(text: str) -> str:
    """Letters and digits of a text, decomposed and lower-cased: equal for texts that mean the same."""
    lowered = unicodedata.normalize("NFD", text).lower()
    return "".join(c for c in lowered if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


@F.pandas_udf(StringType())
def bare_texts(texts: pd.Series) -> pd.Series:
    return texts.map(bare_text, na_action="ignore")


def category_repairs(products: DataFrame, warehouses: DataFrame, receipts: DataFrame) -> DataFrame:
    """``(category, meant, warehouses, products, pending_receipts)`` of every category text that no warehouse accepts.

    ``meant`` lists the accepted categories that differ only in accents, case, spaces or
    signs; ``warehouses`` counts those that accept one of them.  Products and receipts are
    counted first, so that only distinct texts are compared.
    """
    accepted = accepted_categories(warehouses)
    waiting = pending_receipts(receipts).groupBy("product_id").agg(F.count(F.lit(1)).alias("waiting"))
    texts = products.where(has_category(F.col("category"))).join(waiting, "product_id", "left").groupBy("category")
    texts = texts.agg(F.count(F.lit(1)).alias("products"), F.coalesce(F.sum("waiting"), F.lit(0)).alias("pending_receipts"))
    known = accepted.select(F.col("category").alias("known")).distinct()
    refused = texts.join(known, category_key(F.col("category")) == F.col("known"), "left_anti")

    spelt = accepted.withColumn("bare", bare_texts("category")).where(F.col("bare") != "").groupBy("bare")
    spelt = spelt.agg(
        F.array_sort(F.collect_set("category")).alias("meant"), F.count_distinct("warehouse_id").alias("warehouses")
    )
    found = refused.withColumn("bare", bare_texts("category")).join(spelt, "bare", "left")
    return found.select(
        "category",
        F.coalesce("meant", F.array().cast("array<string>")).alias("meant"),
        F.coalesce("warehouses", F.lit(0).cast("bigint")).alias("warehouses"),
        "products",
        "pending_receipts",
    )


def suggest_category_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unaccepted product categories, what they probably mean, and the pending receipts a repair would free."""
    return category_repairs(*(read_table(spark, tables_dir, name) for name in ("products", "warehouses", "receipts")))
