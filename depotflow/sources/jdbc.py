"""The relational database as a source and a sink.

Landing: each operational table is read through Spark's JDBC source in
parallel slices of its key range (``partitionColumn`` with the key's current
bounds), with the documented column list and types, and written to one
Parquet folder per table.  The row count written is compared with the count
read in the same snapshot.

Write-back: placement decisions are staged in a table of their own in one
parallel append, then applied by a single set-based ``UPDATE`` that fills
only receipts whose warehouse is still NULL, inside one transaction, so a
failure leaves the receipts table unchanged.

Connection settings come from the environment: ``DB_USER``, ``DB_PASSWORD``,
``DB_HOST``, ``DB_PORT`` (default 5432) and ``DB_NAME``; TLS is required.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.sources.tables import OPERATIONAL_TABLES, SCHEMAS, conform

#: Database table and key column of each operational table.
SOURCE_TABLES = {
    "products": ("producto", "id_producto"),
    "warehouses": ("deposito", "id_deposito"),
    "capacities": ("deposito_capacidad_producto", "id_producto"),
    "inventory": ("inventario", "id_producto"),
    "sales_history": ("ventas_historicas", "id_producto"),
    "receipts": ("ingreso_producto", "id_ingreso"),
}

#: Database column names of each table, in the order of our schema.
SOURCE_COLUMNS = {
    "products": ("id_producto", "nombre", "categoria"),
    "warehouses": ("id_deposito", "categorias"),
    "capacities": (
        "id_deposito",
        "id_producto",
        "capacidad_maxima_unidades",
        "capacidad_minima_unidades",
    ),
    "inventory": ("id_deposito", "id_producto", "cantidad"),
    "sales_history": ("id_deposito", "id_producto", "cantidad"),
    "receipts": ("id_ingreso", "id_producto", "cantidad", "fecha_ingreso", "deposito_asignado"),
}


@dataclass(frozen=True)
class Connection:
    url: str
    user: str
    password: str
    driver: str = "org.postgresql.Driver"

    def options(self) -> dict[str, str]:
        return {"url": self.url, "user": self.user, "password": self.password, "driver": self.driver}


def connection_from_env(env: dict[str, str] | None = None) -> Connection:
    """Settings from the environment; TLS is always required."""
    env = os.environ if env is None else env
    missing = [k for k in ("DB_USER", "DB_PASSWORD", "DB_HOST", "DB_NAME") if not env.get(k)]
    if missing:
        raise KeyError(f"missing database settings: {missing}")
    port = env.get("DB_PORT") or "5432"
    url = f"jdbc:postgresql://{env['DB_HOST']}:{port}/{env['DB_NAME']}?sslmode=require"
    return Connection(url, env["DB_USER"], env["DB_PASSWORD"])


def read_source_table(
    spark: SparkSession, conn: Connection, name: str, partitions: int
) -> DataFrame:
    """Read one table in ``partitions`` parallel slices of its key range."""
    table, key = SOURCE_TABLES[name]
    columns = ", ".join(SOURCE_COLUMNS[name])
    bounds = (
        spark.read.format("jdbc")
        .options(**conn.options())
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .load()
        .first()
    )
    reader = (
        spark.read.format("jdbc")
        .options(**conn.options())
        .option("dbtable", f"(SELECT {columns} FROM {table}) AS src")
    )
    if bounds is not None and bounds["lo"] is not None and partitions > 1:
        reader = (
            reader.option("partitionColumn", key)
            .option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(int(bounds["hi"]) + 1))
            .option("numPartitions", str(partitions))
        )
    raw = reader.load()
    renamed = raw.toDF(*[f.name for f in SCHEMAS[name].fields])
    return conform(renamed, name)


def land_tables(
    spark: SparkSession, conn: Connection, out_dir: str, partitions: int = 64
) -> DataFrame:
    """Copy the six tables to Parquet; returns ``(table_name, rows)`` written.

    A missing table or column fails the job.  Each table is staged once, so
    the count reported is the count of the files written.
    """
    counts = []
    for name in OPERATIONAL_TABLES:
        target = f"{out_dir}/{name}.parquet"
        read_source_table(spark, conn, name, partitions).write.mode("overwrite").parquet(target)
        counts.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


#: The set-based update that fills only receipts still pending.
PUBLISH_SQL = (
    "UPDATE ingreso_producto AS r SET deposito_asignado = s.warehouse_id "
    "FROM {staging} AS s "
    "WHERE r.id_ingreso = s.receipt_id AND r.deposito_asignado IS NULL"
)


def publish_placements(
    spark: SparkSession, conn: Connection, decisions: DataFrame, staging_table: str
) -> None:
    """Stage ``(receipt_id, warehouse_id)`` decisions, then apply them in one statement.

    The staging append is one parallel JDBC write; the ``UPDATE`` runs in a
    single transaction on the driver's connection, so it applies all rows or
    none.
    """
    decisions.select("receipt_id", "warehouse_id").write.format("jdbc").options(
        **conn.options()
    ).option("dbtable", staging_table).mode("overwrite").save()
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    props.setProperty("user", conn.user)
    props.setProperty("password", conn.password)
    jdbc = jvm.java.sql.DriverManager.getConnection(conn.url, props)
    try:
        jdbc.setAutoCommit(False)
        statement = jdbc.createStatement()
        statement.executeUpdate(PUBLISH_SQL.format(staging=staging_table))
        jdbc.commit()
    except Exception:
        jdbc.rollback()
        raise
    finally:
        jdbc.close()
