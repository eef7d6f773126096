"""Incremental forms of the ingest and assign jobs, as stream runs.

Each function runs its stream until every file present has been consumed
(``availableNow``), with its progress checkpointed in the shared work folder,
and returns everything the stream has written.  Running the same stream
again with the same folders only processes files that arrived since.  What the
streams change is kept in the same form as by the nightly jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.operators.features import assert_unique_pairs
from depotflow.plans.model import published_bundle
from depotflow.session import new_version_name, work_dir
from depotflow.sources.committed import stream_source
from depotflow.sources.receipts_store import ReceiptVersions
from depotflow.sources.tables import load_tables, read_table, table_path
from depotflow.streaming import assign_stream, fill_stream, ingest_stream


def ingest_receipts_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the inbox listing as a stream; one row per document path."""
    run_dir = work_dir(spark, "ingest-stream", new_version_name())
    versions = ReceiptVersions(f"{run_dir}/receipts")
    source, glob = stream_source(spark, table_path(tables_dir, "receipt_docs"))
    ingest_stream.run_ingest_stream(
        spark,
        source,
        read_table(spark, tables_dir, "products"),
        read_table(spark, tables_dir, "receipts"),
        versions,
        f"{run_dir}/checkpoint",
        glob=glob,
    )
    return ingest_stream.ingested(spark, versions)


def stream_assign_new_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign pending receipts as a stream over the receipts table; one row per receipt."""
    tables = load_tables(spark, tables_dir)
    bundle = published_bundle(spark, tables_dir)
    run_dir = work_dir(spark, "assign-stream", new_version_name())
    versions = ReceiptVersions(f"{run_dir}/receipts")
    source, glob = stream_source(spark, table_path(tables_dir, "receipts"))
    assign_stream.run_assign_stream(
        spark,
        source,
        tables,
        bundle,
        versions,
        f"{run_dir}/checkpoint",
        glob=glob,
    )
    return assign_stream.decided(spark, versions).select("receipt_id", "status", "warehouse_id")


def watch_fill_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the placement decisions as a stream: planned units by warehouse and product, and where they are too many."""
    tables = load_tables(spark, tables_dir)
    assert_unique_pairs(tables.capacities, tables.inventory)
    run_dir = work_dir(spark, "fill-stream", new_version_name())
    source, glob = stream_source(spark, table_path(tables_dir, "placements"))
    fill_stream.run_fill_stream(spark, source, run_dir, glob=glob)
    return fill_stream.fill_levels(spark, tables, run_dir)
