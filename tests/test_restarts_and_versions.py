"""Stopped runs, folder tables, repeated appends, published models and requests by category."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from depotflow.operators.features import training_set
from depotflow.operators.forest import MissingModelPart, publish_bundle, published_bundle_dir
from depotflow.plans import incremental, model, refresh
from depotflow.sources.tables import SCHEMAS, Tables, load_tables, table_path

EVENING = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _scorer(rows):
    return rows.withColumn("probability", F.lit(0.5))


class _Bundle:
    own_class_probability = staticmethod(_scorer)


@pytest.fixture
def tables(spark):
    """Two warehouses, one for toys and one for shoes, and 40 pending receipts."""

    def table(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return Tables(
        products=table("products", [(1, "ball", "toys"), (2, "boot", "shoes")]),
        warehouses=table("warehouses", [(5, "toys"), (6, "shoes")]),
        capacities=table("capacities", [(w, p, 1000, 0) for w in (5, 6) for p in (1, 2)]),
        inventory=table("inventory", [(5, 1, 0)]),
        sales_history=table("sales_history", [(5, 1, 3)]),
        receipts=table("receipts", _receipts(1, 41)),
    )


def _receipts(first, end):
    return [(i, 1 + i % 2, 10, None, None) for i in range(first, end)]


def test_streams_read_folder_tables(spark, sf_small, scratch, monkeypatch):
    os.mkdir(f"{scratch}/folders")
    for name in SCHEMAS:
        spark.read.parquet(table_path(sf_small, name)).repartition(2).write.parquet(table_path(f"{scratch}/folders", name))
    monkeypatch.setattr(incremental, "published_bundle", lambda *_: _Bundle)
    for query in (incremental.ingest_receipts_incremental, incremental.stream_assign_new_receipts):
        one, many = (query(spark, folder) for folder in (sf_small, f"{scratch}/folders"))
        same = [c for c in one.columns if c != "receipt_id" or query is incremental.stream_assign_new_receipts]
        assert one.count() == many.count() > 0
        assert one.select(same).exceptAll(many.select(same)).count() == 0


def test_changed_tables_change_the_training_rows(spark, sf_small, scratch):
    for name in SCHEMAS:
        spark.read.parquet(table_path(sf_small, name)).write.parquet(table_path(scratch, name))
    before = {r[0]: r.max_value for r in model.minmax_scale(spark, scratch).collect()}
    grown = load_tables(spark, sf_small).inventory.withColumn("quantity", F.col("quantity") + 100_000)
    grown.write.mode("overwrite").parquet(table_path(scratch, "inventory"))
    after = {r[0]: r.max_value for r in model.minmax_scale(spark, scratch).collect()}
    assert after["stock"] == before["stock"] + 100_000


def test_unfinished_version_is_not_published(spark, scratch):
    for version in ("v1", "v2", "v3"):
        publish_bundle(spark, scratch, version)
    os.remove(f"{scratch}/published/v3/_SUCCESS")
    spark.range(1).write.parquet(f"{scratch}/v4/labels")  # saved, not yet published
    assert published_bundle_dir(spark, scratch).endswith("/v2")
    assert published_bundle_dir(spark, f"{scratch}/none") is None


def test_missing_part_of_the_published_model_aborts(spark, sf_small, scratch, monkeypatch):
    run = model.train(spark, model.training_rows(spark, sf_small), f"{scratch}/v1", num_trees=3, max_depth=4)
    publish_bundle(spark, scratch, "v1")
    monkeypatch.setattr(model, "models_dir", lambda *_: scratch)
    monkeypatch.setattr(model, "trained", lambda *_: pytest.fail("a new model was trained"))
    assert model.published_bundle(spark, sf_small).labels == run.bundle.labels
    for part in ("labels", "prep", "forest"):
        os.rename(f"{scratch}/v1/{part}", f"{scratch}/{part}")
        with pytest.raises(MissingModelPart):
            model.published_bundle(spark, sf_small)
        os.rename(f"{scratch}/{part}", f"{scratch}/v1/{part}")
    # the run reports itself beside the model
    stored = spark.read.parquet(f"{scratch}/v1/report/accuracy").first()
    assert stored["accuracy"] == run.accuracy and 0 < run.accuracy <= 1
    assert len(run.top_features) == 10 and run.top_features[0][1] == max(i for _, i in run.top_features)
    assert spark.read.parquet(f"{scratch}/v1/report/classes").count() > len(run.bundle.labels)
