"""Choosing a warehouse for each request.

A request is ``(product_id, category, quantity)``.  Its candidates are the
warehouses whose list holds the category; each candidate is checked against
the capacity rule and scored by the model.  The request goes to the passing
candidate with the highest score, ties to the lowest ``warehouse_id``.

Two facts keep this cheap at scale:

* a candidate's features and score depend only on the (product, warehouse)
  pair, so pairs are featurised and scored once;
* the whole decision depends only on ``(product_id, quantity)`` -- assigning
  reserves no stock, so receipts are independent -- so pending receipts are
  first grouped by that key (partial aggregation absorbs hot products), the
  decision is made once per key, and joined back to the receipts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.capacity import MAX_OCCUPANCY, capacity_passes, capacity_reasons, free_space, occupancy
from depotflow.functions.categories import has_category
from depotflow.operators.eligibility import (
    NO_CATEGORY,
    NO_ELIGIBLE_WAREHOUSE,
    accepted_categories,
    eligible_product_warehouses,
    pending_receipts,
)
from depotflow.operators.features import NUMERIC_FEATURES, PAIR, fill_feature_defaults, with_pair_numbers
from depotflow.sources.tables import Tables

ASSIGNED = "ASSIGNED"
SUGGESTED = "SUGGESTED"
NO_CAPACITY = "NO_CAPACITY"
INVALID_QUANTITY = "INVALID_QUANTITY"

#: Adds a ``probability`` column to rows of candidate features.
Scorer = Callable[[DataFrame], DataFrame]

KEY = ["product_id", "quantity"]


def request_keys(pending: DataFrame) -> DataFrame:
    """Group pending receipts by ``(product_id, quantity)``, the decision key."""
    return pending.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("quantity").alias("units")
    )


def join_on_key(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``product_id`` and NULL-safe ``quantity``, keeping the left key."""
    r = right.withColumnRenamed("product_id", "_r_product_id").withColumnRenamed(
        "quantity", "_r_quantity"
    )
    cond = (F.col("product_id") == F.col("_r_product_id")) & F.col("quantity").eqNullSafe(
        F.col("_r_quantity")
    )
    return left.join(r, cond, how).drop("_r_product_id", "_r_quantity")


def candidate_pair_capacity(products_with_category: DataFrame, tables: Tables) -> DataFrame:
    """``(product_id, warehouse_id, stock, max_units)`` of every eligible pair, 0 when missing."""
    pairs = eligible_product_warehouses(products_with_category, accepted_categories(tables.warehouses))
    return with_pair_numbers(pairs, tables, with_sales=False).select(
        "product_id",
        "warehouse_id",
        "stock",
        F.coalesce("max_units", F.lit(0).cast("bigint")).alias("max_units"),
    )


def candidate_pair_features(products_with_category: DataFrame, tables: Tables) -> DataFrame:
    """Features of every eligible (product, warehouse) pair of the given products.

    ``products_with_category`` holds ``product_id`` and the ``category`` that
    decides eligibility.  The result has one row per pair with the raw
    ``category`` and ``categories`` texts and the four numbers, where a
    missing row or NULL reads as 0 (the numbers seen at scoring time; sales
    are counted once per pair).
    """
    pairs = eligible_product_warehouses(products_with_category, accepted_categories(tables.warehouses))
    return pair_features(pairs, products_with_category, tables)


def pair_features(pairs: DataFrame, products: DataFrame, tables: Tables) -> DataFrame:
    """Features of ``(product_id, warehouse_id)`` pairs, with the category that ``products`` gives each product."""
    rows = with_pair_numbers(pairs, tables).withColumnRenamed("sold", "units_sold")
    rows = rows.join(products.select("product_id", "category"), "product_id").join(
        tables.warehouses.select("warehouse_id", "categories"), "warehouse_id"
    )
    return fill_feature_defaults(rows).select(*PAIR, "category", "categories", *NUMERIC_FEATURES)


def with_capacity_verdict(
    df: DataFrame, quantity: Column | None = None, max_occupancy: float = MAX_OCCUPANCY
) -> DataFrame:
    """Add ``occupancy``, ``free_space``, ``reasons`` and ``passes``.

    ``df`` needs ``stock`` and ``max_units`` (already defaulted to 0) and a
    ``quantity`` column unless ``quantity`` is given.
    """
    s, m = F.col("stock"), F.col("max_units")
    q = F.col("quantity") if quantity is None else quantity
    return (
        df.withColumn("occupancy", occupancy(s, m, q))
        .withColumn("free_space", free_space(s, m, q))
        .withColumn("reasons", capacity_reasons(s, m, q, max_occupancy))
        .withColumn("passes", capacity_passes(s, m, q, max_occupancy))
    )


def scored_pairs(pair_features: DataFrame, scorer: Scorer | None) -> DataFrame:
    """Pair features plus ``probability`` (NULL when no scorer is given)."""
    if scorer is None:
        return pair_features.withColumn("probability", F.lit(None).cast("double"))
    return scorer(pair_features)


def evaluate_requests(keys: DataFrame, pairs: DataFrame, max_occupancy: float = MAX_OCCUPANCY) -> DataFrame:
    """Every (request key, eligible warehouse) row with its capacity verdict.

    ``keys`` holds ``product_id`` and ``quantity``; ``pairs`` holds scored
    pair features.  The join is on ``product_id``, bounded by the number of
    warehouses per product.
    """
    cand = keys.select(*KEY).join(
        pairs.select("product_id", "warehouse_id", "stock", "max_units", "probability"),
        "product_id",
    )
    return with_capacity_verdict(cand, max_occupancy=max_occupancy)


def best_candidate(candidates: DataFrame) -> DataFrame:
    """Per request key: number of eligible warehouses and the best passing one.

    The pick is an aggregate (``max`` of ``(probability, -warehouse_id)`` over
    passing rows), so it is combined map-side like any other aggregate.
    """
    ranked = F.when(
        F.col("passes"),
        F.struct(
            F.coalesce("probability", F.lit(0.0)).alias("p"),
            (-F.col("warehouse_id")).alias("neg_w"),
            F.col("probability").alias("probability"),
        ),
    )
    return (
        candidates.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n_eligible"), F.max(ranked).alias("best"))
        .select(
            *KEY,
            "n_eligible",
            (-F.col("best.neg_w")).alias("best_warehouse_id"),
            F.col("best.probability").alias("best_probability"),
        )
    )


def decision_status(category: Column, n_eligible: Column, quantity: Column, best: Column, chosen: str) -> Column:
    return (
        F.when(~F.coalesce(has_category(category), F.lit(False)), F.lit(NO_CATEGORY))
        .when(F.coalesce(n_eligible, F.lit(0)) == 0, F.lit(NO_ELIGIBLE_WAREHOUSE))
        .when(quantity.isNull(), F.lit(INVALID_QUANTITY))
        .when(best.isNull(), F.lit(NO_CAPACITY))
        .otherwise(F.lit(chosen))
    )


def decide_requests(
    keys: DataFrame, pairs: DataFrame, chosen_status: str = ASSIGNED, max_occupancy: float = MAX_OCCUPANCY
) -> DataFrame:
    """Status, warehouse and probability for every request key.

    ``keys`` holds ``product_id``, ``quantity`` and ``category`` (NULL when the
    product is unknown).  The scored pairs are used once: one aggregate over
    the (key, candidate) rows gives both the number of eligible warehouses and
    the best passing one.  A NULL quantity never passes, so such a key is
    INVALID_QUANTITY exactly when it has candidates.
    """
    best = best_candidate(evaluate_requests(keys, pairs, max_occupancy))
    joined = join_on_key(keys, best, "left")
    status = decision_status(
        F.col("category"),
        F.col("n_eligible"),
        F.col("quantity"),
        F.col("best_warehouse_id"),
        chosen_status,
    )
    ok = status == F.lit(chosen_status)
    return joined.select(
        *[c for c in keys.columns],
        status.alias("status"),
        F.when(ok, F.col("best_warehouse_id")).alias("warehouse_id"),
        F.when(ok, F.col("best_probability")).alias("probability"),
    )


def pending_request_keys(tables: Tables) -> DataFrame:
    """Decision keys of the pending receipts with the product's category."""
    keys = request_keys(pending_receipts(tables.receipts))
    return keys.join(tables.products.select("product_id", "category"), "product_id", "left")


def pending_pair_features(tables: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Candidate pair features for the products of the pending receipts."""
    keys = pending_request_keys(tables) if keys is None else keys
    return candidate_pair_features(pending_products(keys), tables)


def pending_products(keys: DataFrame) -> DataFrame:
    """Distinct products of the request keys, with their category (NULL if unknown)."""
    return keys.select("product_id", "category").distinct()


def decide_pending(
    tables: Tables, scorer: Scorer | None, keys: DataFrame | None = None, max_occupancy: float = MAX_OCCUPANCY
) -> DataFrame:
    """Decision per pending request key (see :func:`decide_requests`)."""
    keys = pending_request_keys(tables) if keys is None else keys
    pairs = scored_pairs(pending_pair_features(tables, keys), scorer)
    return decide_requests(keys, pairs, ASSIGNED, max_occupancy)


def receipt_decisions(pending: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join key-level decisions back to each pending receipt."""
    d = decisions.select(*KEY, "status", "warehouse_id", "probability")
    return join_on_key(pending.select("receipt_id", *KEY), d, "left").select(
        "receipt_id", "status", "warehouse_id", "probability"
    )


__all__ = [
    "ASSIGNED",
    "INVALID_QUANTITY",
    "NO_CAPACITY",
    "NUMERIC_FEATURES",
    "PAIR",
    "SUGGESTED",
    "candidate_pair_capacity",
    "candidate_pair_features",
    "decide_pending",
    "decide_requests",
    "evaluate_requests",
    "pair_features",
    "pending_pair_features",
    "pending_products",
    "pending_request_keys",
    "receipt_decisions",
    "request_keys",
    "with_capacity_verdict",
]
