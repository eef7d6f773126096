"""Training, the saved bundle, and the assign job on the smallest tables."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from depotflow.operators.forest import MissingModelPart, load_bundle
from depotflow.plans.model import candidate_scores, train, write_training_rows
from depotflow.sources.tables import load_tables


@pytest.fixture(scope="module")
def fitted(spark, sf_small, tmp_path_factory):
    tables = load_tables(spark, sf_small)
    rows = spark.read.parquet(write_training_rows(spark, tables))
    bundle_dir = str(tmp_path_factory.mktemp("bundle"))
    run = train(spark, rows, bundle_dir, num_trees=20)
    return tables, run


def test_split_sizes_match_quotas(spark, fitted):
    _, run = fitted
    split = spark.read.parquet(run.split_dir)
    got = {r.warehouse_id: r.t for r in split.groupBy("warehouse_id").agg(
        F.sum(F.col("is_test").cast("int")).alias("t")).collect()}
    assert got == {q.warehouse_id: q.test_rows for q in run.quotas}


def test_probabilities_sum_to_one_and_own_class(spark, fitted):
    tables, run = fitted
    scored = candidate_scores(spark, tables, run.bundle).collect()
    labels = dict(run.bundle.labels)
    assert scored
    for r in scored:
        assert sum(r.probabilities) == pytest.approx(1.0)
        want = r.probabilities[labels[r.warehouse_id]] if r.warehouse_id in labels else 0.0
        assert r.probability == pytest.approx(want)


def test_importances_sum_to_one(fitted):
    _, run = fitted
    imp = run.bundle.forest.featureImportances.toArray()
    assert imp.sum() == pytest.approx(1.0)
    assert len(imp) == len(run.bundle.slot_names)


def test_saved_bundle_scores_the_same(spark, fitted):
    tables, run = fitted
    loaded = load_bundle(spark, run.bundle_dir)
    before = {(r.product_id, r.warehouse_id): r.probability
              for r in candidate_scores(spark, tables, run.bundle).collect()}
    after = {(r.product_id, r.warehouse_id): r.probability
             for r in candidate_scores(spark, tables, loaded).collect()}
    assert before.keys() == after.keys()
    for k in before:
        assert after[k] == pytest.approx(before[k], abs=1e-12)


def test_missing_part_fails(spark, fitted, tmp_path):
    _, run = fitted
    for part in ("prep", "forest", "labels"):
        copy = tmp_path / part
        shutil.copytree(run.bundle_dir, copy)
        shutil.rmtree(copy / part)
        with pytest.raises(MissingModelPart):
            load_bundle(spark, str(copy))
