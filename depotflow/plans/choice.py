"""Which of the warehouses open to a product gets chosen, learned from past receipts.

The forest tells warehouses apart by features of each pair, so the scores of a product's
candidates come from different rows and don't add up to 1.  Here the candidates share one
distribution.  All products of a category have the same candidates, and how often each of
those was chosen is what a product without history goes by.  A product's own receipts count
on top, and outweigh its category as they grow in number.  How many receipts the category is
worth is learned too: each past receipt is predicted from all others, and the weight that
predicts them best is taken.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.categories import category_key, has_category
from depotflow.operators.eligibility import accepted_categories
from depotflow.operators.features import PAIR
from depotflow.session import new_version_name, work_dir
from depotflow.sources.tables import read_table

#: Numbers of receipts that a category's habits may be worth.
WEIGHTS = (0.5, 1.0, 2.0, 5.0, 10.0, 20.0, 50.0)


def with_candidates(products: DataFrame, accepted: DataFrame) -> DataFrame:
    """``(product_id, key, warehouse_id)`` of every warehouse that accepts a product's category ``key``."""
    keyed = products.where(has_category(F.col("category"))).select("product_id", category_key(F.col("category")).alias("key"))
    return keyed.join(accepted.withColumnRenamed("category", "key"), "key")


def posterior(chosen: Column, receipts: Column, share: Column, weight: Column) -> Column:
    """Probability of a warehouse that got ``chosen`` of a product's ``receipts``, and ``share`` of its category's."""
    return (chosen + weight * share) / (receipts + weight)


def learn_choice(history: DataFrame, candidates: DataFrame, accepted: DataFrame, model_dir: str, weights: Sequence[float] = WEIGHTS) -> None:
    """Write the model: counts by product and warehouse, shares by category, and the category's weight.

    ``history`` has ``(product_id, warehouse_id, receipts)``, one row per pair.
    """
    spark = history.sparkSession
    counts = history.join(candidates, PAIR).withColumnRenamed("receipts", "chosen")
    counts = counts.withColumn("receipts", F.sum("chosen").over(Window.partitionBy("product_id")))
    counts.write.parquet(f"{model_dir}/counts")
    counts = spark.read.parquet(f"{model_dir}/counts")

    # every candidate starts with one receipt, so that none is impossible
    by_key = accepted.withColumnRenamed("category", "key").join(
        counts.groupBy("key", "warehouse_id").agg(F.sum("chosen").alias("chosen")), ["key", "warehouse_id"], "left"
    )
    tally = F.coalesce("chosen", F.lit(0)) + 1
    share = tally / F.sum(tally).over(Window.partitionBy("key"))
    by_key.select("key", "warehouse_id", share.alias("share")).write.parquet(f"{model_dir}/shares")
    shares = spark.read.parquet(f"{model_dir}/shares")

    others = [posterior(F.col("chosen") - 1, F.col("receipts") - 1, F.col("share"), F.lit(w)) for w in weights]
    scored = counts.join(shares, ["key", "warehouse_id"])
    fit = scored.agg(*(F.coalesce(F.sum(F.col("chosen") * F.ln(p)), F.lit(0.0)) for p in others)).first()
    best = max(zip(fit, weights))[1]
    spark.createDataFrame([(best,)], "weight double").write.parquet(f"{model_dir}/weight")


def choice_probabilities(candidates: DataFrame, model_dir: str) -> DataFrame:
    """``(product_id, warehouse_id, probability)`` of all ``candidates``; a product's add up to 1."""
    spark = candidates.sparkSession
    counts, shares, weight = (spark.read.parquet(f"{model_dir}/{name}") for name in ("counts", "shares", "weight"))
    rows = candidates.join(shares, ["key", "warehouse_id"]).join(counts.select(*PAIR, "chosen"), PAIR, "left")
    chosen = F.coalesce("chosen", F.lit(0))
    receipts = F.sum(chosen).over(Window.partitionBy("product_id"))
    return rows.select(*PAIR, posterior(chosen, receipts, F.col("share"), F.lit(weight.first().weight)).alias("probability"))


def judge_choice(
    receipts: DataFrame, products: DataFrame, warehouses: DataFrame, model_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Learn from receipts before ``since``; candidates of later ones with probability and number of ``test_receipts``."""
    accepted = accepted_categories(warehouses)
    candidates = with_candidates(products, accepted)
    later = F.coalesce(F.col("received_on") >= F.lit(since), F.lit(True))
    counted = receipts.where(F.col("warehouse_id").isNotNull()).groupBy(*PAIR).agg(
        F.count_if(~later).alias("receipts"), F.count_if(later).alias("test_receipts")
    )
    learn_choice(counted.where(F.col("receipts") > 0).select(*PAIR, "receipts"), candidates, accepted, model_dir)

    test = counted.where(F.col("test_receipts") > 0).select(*PAIR, "test_receipts").join(candidates.select(*PAIR), PAIR)
    asked = candidates.join(test.select("product_id").distinct(), "product_id", "left_semi")
    found = choice_probabilities(asked, model_dir).join(test, PAIR, "left")
    return found.withColumn("test_receipts", F.coalesce("test_receipts", F.lit(0).cast("bigint")))


def learn_warehouse_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each warehouse open to a product, beside where its receipts since 2025 really went."""
    receipts, products, warehouses = (read_table(spark, tables_dir, name) for name in ("receipts", "products", "warehouses"))
    return judge_choice(receipts, products, warehouses, work_dir(spark, "choice-model", new_version_name()))
