"""Small tables built inside tests, with the documented schemas."""

from __future__ import annotations

import datetime

from depotflow.sources.tables import SCHEMAS, Tables


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def tables(spark, products=(), warehouses=(), capacities=(), inventory=(), sales=(), receipts=()):
    return Tables(
        products=table(spark, "products", list(products)),
        warehouses=table(spark, "warehouses", list(warehouses)),
        capacities=table(spark, "capacities", list(capacities)),
        inventory=table(spark, "inventory", list(inventory)),
        sales_history=table(spark, "sales_history", list(sales)),
        receipts=table(spark, "receipts", list(receipts)),
    )


DAY = datetime.date(2025, 11, 3)
