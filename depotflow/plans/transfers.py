"""Moving stock out of warehouses that hold too much of a product.

A product's surplus units are laid out in a row, warehouse after warehouse, and so is the
room that other warehouses have for them.  Each stretch of the two rows between neighbouring
ends belongs to one giver and one receiver, and is one transfer.  So a product has fewer
transfers than it has warehouses, and no giver is compared with every receiver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.capacity import MAX_OCCUPANCY, most_units
from depotflow.operators.eligibility import accepted_categories, eligible_product_warehouses
from depotflow.operators.features import PAIR, assert_unique_pairs
from depotflow.sources.tables import read_table


def surplus_and_room(
    products: DataFrame, warehouses: DataFrame, capacities: DataFrame, inventory: DataFrame, max_occupancy: float = MAX_OCCUPANCY
) -> DataFrame:
    """``(product_id, warehouse_id, excess, room)`` of every pair with units to give or room to take some.

    Only warehouses that accept the product's category have room; any may give.
    """
    stock = inventory.select(*PAIR, F.col("quantity").alias("stock"))
    rows = capacities.where(F.col("max_units") > 0).select(*PAIR, "max_units").join(stock, PAIR, "left")
    over = F.coalesce("stock", F.lit(0)) - most_units(F.col("max_units"), max_occupancy)
    rows = rows.select(*PAIR, over.alias("over")).where(F.col("over") != 0)
    # products with nothing to give need no room
    giving = rows.where(F.col("over") > 0)
    wanted = products.join(giving.select("product_id").distinct(), "product_id", "left_semi")
    accepting = eligible_product_warehouses(wanted, accepted_categories(warehouses))
    taking = rows.where(F.col("over") < 0).join(accepting, PAIR, "left_semi")
    none = F.lit(0).cast("bigint")
    return giving.select(*PAIR, F.col("over").alias("excess"), none.alias("room")).unionByName(
        taking.select(*PAIR, none.alias("excess"), (-F.col("over")).alias("room"))
    )


def match_transfers(pairs: DataFrame) -> DataFrame:
    """``(product_id, from_warehouse_id, to_warehouse_id, units)`` from :func:`surplus_and_room`.

    The largest surplus and the largest room come first, which keeps transfers few.
    """
    gives = F.col("excess") > 0
    row = Window.partitionBy("product_id", gives).orderBy(F.desc(F.col("excess") + F.col("room")), "warehouse_id")
    ends = pairs.withColumn("end", F.sum(F.col("excess") + F.col("room")).over(row))
    along = Window.partitionBy("product_id").orderBy("end", "warehouse_id")
    onward = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def owner(side: Column) -> Column:
        """The warehouse of that side in whose part the stretch up to here lies."""
        return F.first(F.when(side, F.col("warehouse_id")), ignorenulls=True).over(onward)

    stretches = ends.select(
        "product_id",
        owner(gives).alias("from_warehouse_id"),
        owner(~gives).alias("to_warehouse_id"),
        (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))).alias("units"),
    )
    return stretches.dropna().where(F.col("units") > 0)


def plan_stock_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers that bring overfull products back under the occupancy limit; inventory isn't changed."""
    products, warehouses, capacities, inventory = (
        read_table(spark, tables_dir, name) for name in ("products", "warehouses", "capacities", "inventory")
    )
    assert_unique_pairs(capacities, inventory)
    return match_transfers(surplus_and_room(products, warehouses, capacities, inventory))
