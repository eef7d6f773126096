"""Table schemas and readers.

Every table is read with an explicit schema.  A missing column fails the read
instead of silently becoming NULL, and extra columns are dropped so the rest
of the plan sees exactly the documented shape.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "products": _schema(
        ("product_id", LongType()), ("name", StringType()), ("category", StringType())
    ),
    "warehouses": _schema(("warehouse_id", LongType()), ("categories", StringType())),
    "capacities": _schema(
        ("warehouse_id", LongType()),
        ("product_id", LongType()),
        ("max_units", LongType()),
        ("min_units", LongType()),
    ),
    "inventory": _schema(
        ("warehouse_id", LongType()), ("product_id", LongType()), ("quantity", LongType())
    ),
    "sales_history": _schema(
        ("warehouse_id", LongType()), ("product_id", LongType()), ("quantity", LongType())
    ),
    "receipts": _schema(
        ("receipt_id", LongType()),
        ("product_id", LongType()),
        ("quantity", LongType()),
        ("received_on", DateType()),
        ("warehouse_id", LongType()),
    ),
    "receipt_docs": _schema(
        ("path", StringType()),
        ("modified_at", TimestampType()),
        ("size_bytes", LongType()),
        ("pages", ArrayType(StringType())),
    ),
    "placements": _schema(
        ("receipt_id", LongType()),
        ("warehouse_id", LongType()),
        ("decided_at", TimestampType()),
        ("origin", StringType()),
    ),
}

#: The six operational tables the train and assign jobs read.
OPERATIONAL_TABLES = (
    "products",
    "warehouses",
    "capacities",
    "inventory",
    "sales_history",
    "receipts",
)


class SchemaMismatch(ValueError):
    """A source lacks a documented column."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the documented columns of table ``name`` in order, cast to their types."""
    schema = SCHEMAS[name]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"table {name!r} lacks column(s) {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives below a folder of one-Parquet-per-table files."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table from Parquet, conformed to its schema.

    Column pruning and filters written later in the plan still reach the
    Parquet scan: ``conform`` is only a projection with casts that are no-ops
    on well-typed files.
    """
    return conform(spark.read.parquet(table_path(tables_dir, name)), name)


@dataclass(frozen=True)
class Tables:
    """The operational tables as lazily read DataFrames."""

    products: DataFrame
    warehouses: DataFrame
    capacities: DataFrame
    inventory: DataFrame
    sales_history: DataFrame
    receipts: DataFrame

    def replace(self, **changes: DataFrame) -> "Tables":
        values = {f: getattr(self, f) for f in self.__dataclass_fields__}
        values.update(changes)
        return Tables(**values)


def load_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """Read the six operational tables below ``tables_dir``."""
    return Tables(**{name: read_table(spark, tables_dir, name) for name in OPERATIONAL_TABLES})
