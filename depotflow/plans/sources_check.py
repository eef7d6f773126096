"""Checks of the key and reference assumptions the jobs rely on.

Every check is an aggregate over one table, pre-aggregated by the joined key
before any anti-join, so a hot product or warehouse costs one row in the
join.  Only the two repeated-pair checks block training and assignment; the
others describe dirt that the jobs already handle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.features import PAIR
from depotflow.sources.tables import read_table

#: Checks that stop the train and assign jobs when they find rows.
BLOCKING_CHECKS = ("capacities_repeated_pair", "inventory_repeated_pair")


class SourceCheckFailed(RuntimeError):
    """A blocking source check found offending rows."""


def _repeated_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1).agg(F.sum("n").alias("offending_rows"))


def _unknown(df: DataFrame, key: str, reference: DataFrame, ref_key: str) -> DataFrame:
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    known = reference.select(F.col(ref_key).alias(key)).distinct()
    return counts.join(known, key, "left_anti").agg(F.sum("n").alias("offending_rows"))


def source_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """All eight checks: ``(check_name, offending_rows, failing)``."""
    t = tables
    pending = t["receipts"].where(F.col("warehouse_id").isNull())
    parts = {
        "capacities_repeated_pair": _repeated_rows(t["capacities"], PAIR),
        "inventory_repeated_pair": _repeated_rows(t["inventory"], PAIR),
        "receipts_unknown_product": _unknown(t["receipts"], "product_id", t["products"], "product_id"),
        "receipts_unknown_warehouse": _unknown(
            t["receipts"], "warehouse_id", t["warehouses"], "warehouse_id"
        ),
        "sales_unknown_warehouse": _unknown(
            t["sales_history"], "warehouse_id", t["warehouses"], "warehouse_id"
        ),
        "placements_unknown_receipt": _unknown(
            t["placements"], "receipt_id", t["receipts"], "receipt_id"
        ),
        "products_shared_name": _repeated_rows(t["products"], ["name"]),
        "receipts_null_quantity": pending.agg(
            F.count_if(F.col("quantity").isNull()).alias("offending_rows")
        ),
    }
    out = None
    for name, part in parts.items():
        row = part.select(
            F.lit(name).alias("check_name"),
            F.coalesce(F.col("offending_rows"), F.lit(0)).cast("bigint").alias("offending_rows"),
        )
        out = row if out is None else out.unionByName(row)
    blocking = F.col("check_name").isin(*BLOCKING_CHECKS) & (F.col("offending_rows") > 0)
    return out.withColumn("failing", blocking)


def require_clean(report: DataFrame) -> None:
    """Raise :class:`SourceCheckFailed` when a blocking check found rows."""
    bad = report.where(F.col("failing")).collect()
    if bad:
        detail = ", ".join(f"{r.check_name}={r.offending_rows}" for r in bad)
        raise SourceCheckFailed(f"source checks failed: {detail}")


def validate_source_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight source checks over the tables below ``tables_dir``."""
    names = (
        "products",
        "warehouses",
        "capacities",
        "inventory",
        "sales_history",
        "receipts",
        "placements",
    )
    return source_checks({n: read_table(spark, tables_dir, n) for n in names})
