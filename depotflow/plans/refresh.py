"""Keeping the training set up to date without rebuilding it.

Beside the training rows their totals are stored: receipts and units sold of every
(product, warehouse) pair.  A refresh reads only what is new since the last one, receipts
placed by later changes and files added to the sales table, and adds it to the totals.
Rows of pairs that got nothing new are carried over; capacity, stock and categories are
looked up again only for the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.features import FEATURE_COLUMNS, PAIR, assert_unique_pairs, pair_sales, with_pair_numbers
from depotflow.plans.nights import merge_waiting
from depotflow.session import new_version_name, work_dir
from depotflow.sources.committed import committed_folders, table_state
from depotflow.sources.receipts_store import ReceiptVersions
from depotflow.sources.tables import Tables, conform, load_tables, read_table, table_path

TOTALS = ["n_receipts", "sold"]


def training_rows_of(totals: DataFrame, tables: Tables) -> DataFrame:
    """The training rows of pairs ``(product_id, warehouse_id, n_receipts, sold)``; unknown or unplaced pairs have none."""
    known = totals.where(F.col("n_receipts") > 0).join(tables.products.select("product_id", "category"), "product_id")
    known = known.join(tables.warehouses.select("warehouse_id", "categories"), "warehouse_id")
    rows = with_pair_numbers(known, tables, with_sales=False)
    return rows.withColumn("units_sold", (F.col("n_receipts") * F.col("sold")).cast("bigint")).select(*FEATURE_COLUMNS)


def summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*PAIR).agg(*(F.sum(F.coalesce(name, F.lit(0))).cast("bigint").alias(name) for name in TOTALS))


def pair_totals(placed: DataFrame, sales: DataFrame) -> DataFrame:
    """Receipts and units sold of every pair in ``placed`` ``(product_id, warehouse_id)`` or ``sales``."""
    receipts = placed.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_receipts"))
    return summed(receipts.unionByName(pair_sales(sales), allowMissingColumns=True))


@dataclass(frozen=True)
class TrainingStore:
    """The stored training sets below ``root``, the newest being current.

    Each version has ``rows``, ``totals`` and, written last, ``seen``: the sales files and
    the last change of the receipts that it includes.
    """

    root: str

    def _newest(self, spark: SparkSession) -> str:
        return committed_folders(spark, f"{self.root}/*/seen")[-1].removesuffix("/seen")

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self._newest(spark)}/rows")

    def _write(self, spark: SparkSession, folder: str, rows: DataFrame, seen: list[tuple[str, str]]) -> None:
        rows.select(*FEATURE_COLUMNS).write.parquet(f"{folder}/rows")
        spark.createDataFrame(seen, "kind string, name string").coalesce(1).write.parquet(f"{folder}/seen")

    def build(self, spark: SparkSession, tables: Tables, sales_path: str, versions: ReceiptVersions) -> None:
        """Store the training set from all receipts and sales."""
        folder = f"{self.root}/{new_version_name()}"
        seen = [("sales", file[0]) for file in table_state(spark, sales_path)] + [("change", x) for x in versions.done_since(spark, "")]
        placed = versions.current(spark, tables.receipts).where(F.col("warehouse_id").isNotNull())
        pair_totals(placed, tables.sales_history).write.parquet(f"{folder}/totals")
        self._write(spark, folder, training_rows_of(spark.read.parquet(f"{folder}/totals"), tables), seen)

    def refresh(self, spark: SparkSession, tables: Tables, sales_path: str, versions: ReceiptVersions) -> DataFrame:
        """Bring the stored set up to date; returns the pairs that got new receipts.

        The result has ``is_new``, ``added_receipts`` and the units sold before and after.
        Sales files are only ever added, and capacities, stock and categories of
        pairs without new receipts or sales count as they were.
        """
        old, folder = self._newest(spark), f"{self.root}/{new_version_name()}"
        seen = {(row["kind"], row["name"]) for row in spark.read.parquet(f"{old}/seen").collect()}
        files = [file[0] for file in table_state(spark, sales_path) if ("sales", file[0]) not in seen]
        changes = versions.done_since(spark, max((name for kind, name in seen if kind == "change"), default=""))
        sales = conform(spark.read.parquet(*files), "sales_history") if files else tables.sales_history.limit(0)
        pair_totals(versions.placed_by(spark, changes, tables.receipts), sales).write.parquet(f"{folder}/added")

        added, totals, rows = (spark.read.parquet(x) for x in (f"{folder}/added", f"{old}/totals", f"{old}/rows"))
        changed = summed(totals.join(added.select(*PAIR), PAIR, "left_semi").unionByName(added))
        changed.write.parquet(f"{folder}/changed")
        changed = spark.read.parquet(f"{folder}/changed")
        totals.join(changed, PAIR, "left_anti").unionByName(changed).write.parquet(f"{folder}/totals")
        seen |= {("sales", file) for file in files} | {("change", change) for change in changes}
        self._write(spark, folder, rows.join(changed, PAIR, "left_anti").unionByName(training_rows_of(changed, tables)), sorted(seen))

        grown = added.where(F.col("n_receipts") > 0).select(*PAIR, F.col("n_receipts").alias("added_receipts"))
        before = rows.select(*PAIR, F.col("units_sold").alias("units_sold_before"), F.lit(False).alias("is_new"))
        after = spark.read.parquet(f"{folder}/rows").select(*PAIR, "units_sold")
        listed = grown.join(after, PAIR).join(before, PAIR, "left")
        return listed.select(*PAIR, F.coalesce("is_new", F.lit(True)).alias("is_new"), "added_receipts", "units_sold_before", "units_sold")


def refresh_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the training set, merge the waiting placements, refresh it, and list the pairs that grew."""
    tables = load_tables(spark, tables_dir)
    assert_unique_pairs(tables.capacities, tables.inventory)
    run_dir, sales = work_dir(spark, "refresh", new_version_name()), table_path(tables_dir, "sales_history")
    store, versions = TrainingStore(f"{run_dir}/training"), ReceiptVersions(f"{run_dir}/receipts")
    store.build(spark, tables, sales, versions)
    merge_waiting(spark, tables, read_table(spark, tables_dir, "placements"), versions)
    return store.refresh(spark, tables, sales, versions)
