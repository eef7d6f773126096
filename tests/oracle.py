"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime
import math
import os
from importlib import resources

import duckdb

TABLES = (
    "products",
    "warehouses",
    "capacities",
    "inventory",
    "sales_history",
    "receipts",
    "receipt_docs",
    "placements",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_text(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    return value


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), repr(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    columns, want = duck_rows(con, sql)
    assert columns == spark_df.columns, (columns, spark_df.columns)
    got = spark_rows(spark_df)
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
