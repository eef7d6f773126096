"""Follow placement decisions as they arrive, to warn before warehouses are filled beyond their limit.

The stream keeps each receipt's decision in force as keyed state: the latest one, however the
decisions are ordered on arrival.  A batch writes the receipts whose decision it changed, below
its own number, so a replayed batch only writes the same again.  There is no watermark, since
a decision may be corrected at any later time.

Planned fill levels are summed from the written decisions and today's tables.  A receipt that
has changed its warehouse counts only in the last one, and one that has been written back counts
no more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.capacity import MAX_OCCUPANCY, occupancy
from depotflow.operators.eligibility import pending_receipts
from depotflow.operators.features import PAIR, with_pair_numbers
from depotflow.sources.committed import committed_table
from depotflow.sources.tables import SCHEMAS, Tables


def latest_decision() -> Column:
    """The decision that holds among a receipt's: the latest, or of equally late ones that for the lowest warehouse id."""
    return F.max(F.struct("decided_at", (-F.col("warehouse_id")).alias("rank")))


def run_fill_stream(
    spark: SparkSession, source_dir: str, out_dir: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> None:
    """Take in every placements file not yet consumed, then stop; progress is kept below ``out_dir``."""
    reader = spark.readStream.schema(SCHEMAS["placements"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir}/changed/{batch_id:012d}")

    decisions = reader.parquet(source_dir).groupBy("receipt_id").agg(latest_decision().alias("decision"))
    query = (
        decisions.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def fill_levels(spark: SparkSession, tables: Tables, out_dir: str, max_occupancy: float = MAX_OCCUPANCY) -> DataFrame:
    """Where the decisions in force would put pending receipts, and whether that is beyond the limit.

    One row per warehouse and product with ``planned_receipts``, ``planned_units``,
    ``stock``, ``max_units`` and ``over_limit``; missing numbers count as 0.
    """
    none = F.lit(0).cast("bigint")
    changed = committed_table(spark, f"{out_dir}/changed/*")
    if changed is None:  # nothing has arrived yet
        changed = spark.createDataFrame([], "receipt_id bigint, decision struct<decided_at: timestamp, rank: bigint>")
    in_force = changed.groupBy("receipt_id").agg(F.max("decision").alias("decision"))
    planned = pending_receipts(tables.receipts).join(in_force, "receipt_id").withColumn("warehouse_id", -F.col("decision.rank"))
    planned = planned.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("planned_receipts"), F.coalesce(F.sum("quantity"), none).alias("planned_units")
    )
    rows = with_pair_numbers(planned, tables, with_sales=False).withColumn("max_units", F.coalesce("max_units", none))
    share = occupancy(F.col("stock"), F.col("max_units"), F.col("planned_units"))
    over = F.when(F.col("max_units") > 0, share > max_occupancy).otherwise(F.col("planned_units") > 0)
    return rows.select(
        "warehouse_id", "product_id", "planned_receipts", "planned_units", "stock", "max_units", over.alias("over_limit")
    )
