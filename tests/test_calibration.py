"""Rising corrections of probabilities, and the calibrated model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotflow.operators.calibration import corrected, fit_corrections, reliability, rising_steps
from depotflow.plans import calibrate, model


def test_steps_never_fall_and_keep_the_hits():
    pick = np.random.default_rng(2)
    rows = pick.integers(1, 9, 200)
    hits = pick.binomial(rows, np.linspace(0.1, 0.8, 200))
    last, shares = rising_steps(hits, rows)
    assert last[-1] == 199 and (np.diff(shares) > 0).all()
    fitted = np.repeat(shares, np.diff(np.r_[-1, last]))
    assert (fitted * rows).sum() == pytest.approx(hits.sum())
    # no other rising fit with two levels is closer
    error = (rows * (hits / rows - fitted) ** 2).sum()
    for cut in range(0, 200, 7):
        low, high = (hits[part].sum() / max(1, rows[part].sum()) for part in (slice(0, cut), slice(cut, None)))
        if low <= high:
            assert error <= (rows * (hits / rows - np.r_[np.full(cut, low), np.full(200 - cut, high)]) ** 2).sum() + 1e-9


def test_overconfident_scores_are_corrected(spark):
    # a class is right half as often as its score says
    rows = spark.range(20_000).select(
        F.lit(5).cast("bigint").alias("warehouse_id"), (F.col("id") % 101 / 100).alias("probability"), (F.rand(1) * 2 < F.col("id") % 101 / 100).alias("is_true")
    )
    after = corrected(rows, fit_corrections(rows))
    assert all(abs(r.mean_probability - r.observed_share) < 0.02 for r in reliability(after).collect())
    assert after.agg(F.max("probability")).first()[0] < 0.62
    unknown = rows.limit(3).withColumn("warehouse_id", F.lit(9).cast("bigint"))
    assert corrected(unknown, fit_corrections(rows)).exceptAll(unknown).count() == 0


def test_calibrated_model(spark, sf_small, scratch):
    run = model.train(spark, model.training_rows(spark, sf_small), scratch, num_trees=10, max_depth=8)
    found = calibrate.calibrate(spark, run).collect()
    judged = -(-spark.read.parquet(run.split_dir).where("is_test").count() // 2)
    for method in ("raw", "calibrated"):
        rows = [r for r in found if r.method == method]
        assert sum(r.pairs for r in rows) == judged * len(run.bundle.labels)
        assert sum(r.pairs * r.observed_share for r in rows) == pytest.approx(judged)
    pairs = model.pending_pair_features(model.load_tables(spark, sf_small))
    scored = calibrate.calibrated_scorer(spark, run.bundle, run.bundle_dir)(pairs)
    assert scored.where("probability between 0 and 1").count() == pairs.count()
