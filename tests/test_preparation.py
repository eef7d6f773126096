"""Labels, scaling, one-hot levels, the split and class weights on hand-built rows."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from depotflow.operators import metrics
from depotflow.operators.preprocess import build_prep_model, encode_labels, fit_prep_state, levels_table
from depotflow.operators.split import (
    SplitError,
    allot_test_quotas,
    balanced_weights,
    quota_table,
    split_rows,
)

TRAIN_SCHEMA = (
    "product_id bigint, category string, warehouse_id bigint, categories string, "
    "max_units bigint, min_units bigint, stock bigint, units_sold bigint"
)


def test_labels_sort_numerically(spark):
    rows = spark.createDataFrame([(2,), (10,), (1,), (10,)], "warehouse_id bigint")
    got = {r.warehouse_id: r.label for r in encode_labels(rows).collect()}
    assert got == {1: 0, 2: 1, 10: 2}


def _prep(spark, rows):
    df = spark.createDataFrame(rows, TRAIN_SCHEMA)
    state = fit_prep_state(df)
    return state, build_prep_model(state, df)


def _features(spark, prep, rows):
    df = spark.createDataFrame(rows, TRAIN_SCHEMA)
    return [r.f for r in prep.transform(df).select(vector_to_array("features").alias("f")).collect()]


def test_scaling_is_not_clipped_and_constant_columns_shift(spark):
    state, prep = _prep(
        spark, [(1, "a", 1, "x", 1, 7, 0, None), (2, "b", 2, "y", 3, 7, 0, None)]
    )
    assert state.mins[:2] == (1.0, 7.0) and state.maxs[:2] == (3.0, 7.0)
    f = _features(spark, prep, [(3, "a", 1, "x", 5, 9, 0, 0), (4, "a", 1, "x", 3, 7, 0, 0)])
    assert f[0][0] == pytest.approx(2.0)
    assert f[0][1] == pytest.approx(2.0)
    assert f[1][1] == pytest.approx(0.0)


def test_unseen_levels_encode_as_zeros_and_null_is_a_level(spark):
    state, prep = _prep(
        spark,
        [(1, "b", 1, None, 0, 0, 0, 0), (2, "a", 2, "B,A", 0, 0, 0, 0), (3, None, 3, "A,B", 0, 0, 0, 0),
         (4, "", 3, "A,B", 0, 0, 0, 0)],
    )
    assert state.category_levels == ("", "a", "b", None)
    assert state.categories_levels == ("A,B", "B,A", "None")
    levels = {(r.feature, r.level): r.slot for r in levels_table(spark, state).collect()}
    assert levels[("category", "None")] == 3 and levels[("categories", "None")] == 2
    f = _features(spark, prep, [(9, "z", 1, "Q", 0, 0, 0, 0), (9, None, 1, None, 0, 0, 0, 0)])
    assert f[0][4:] == [0.0] * 7
    assert f[1][4:] == [0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 1.0]


def test_quotas_by_largest_remainder():
    quotas = allot_test_quotas({1: 12, 2: 7, 3: 4})
    assert [(q.warehouse_id, q.test_rows) for q in quotas] == [(1, 3), (2, 1), (3, 1)]


def test_split_refuses_single_row_class():
    with pytest.raises(SplitError):
        allot_test_quotas({1: 10, 2: 1})
    with pytest.raises(SplitError):
        allot_test_quotas({1: 2, 2: 2, 3: 2})


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(2, 400), min_size=1, max_size=12))
def test_quota_properties(sizes):
    n, k = sum(sizes.values()), len(sizes)
    total = -(-n // 5)
    if total < k or n - total < k:
        with pytest.raises(SplitError):
            allot_test_quotas(sizes)
        return
    quotas = allot_test_quotas(sizes)
    assert sum(q.test_rows for q in quotas) == total
    for q in quotas:
        exact = total * q.rows / n
        assert int(exact) <= q.test_rows <= int(exact) + 1


def test_split_rows_meets_quotas_exactly(spark):
    sizes = {1: 300, 2: 41, 3: 7}
    rows = spark.createDataFrame(
        [(pid, wid) for wid, n in sizes.items() for pid in range(n)], "product_id bigint, warehouse_id bigint"
    )
    quotas = allot_test_quotas(sizes)
    split = split_rows(rows, quota_table(spark, quotas), ["product_id", "warehouse_id"])
    got = {r.warehouse_id: (r.n, r.t) for r in split.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_test").cast("int")).alias("t")).collect()}
    assert got == {q.warehouse_id: (q.rows, q.test_rows) for q in quotas}
    again = split_rows(rows, quota_table(spark, quotas), ["product_id", "warehouse_id"])
    key = lambda df: sorted((r.product_id, r.warehouse_id) for r in df.where("is_test").collect())
    assert key(split) == key(again)


def test_balanced_weights():
    quotas = allot_test_quotas({1: 8, 2: 4, 3: 2})
    weights = balanced_weights(quotas)
    train = {q.warehouse_id: q.train_rows for q in quotas}
    assert sum(weights[c] * train[c] for c in train) == pytest.approx(sum(train.values()))
    assert weights[3] > weights[2] > weights[1]


def test_classification_report(spark):
    pairs = [(1, 1), (1, 1), (1, 2), (2, 2), (2, 2), (3, 2)]
    df = spark.createDataFrame(pairs, "actual bigint, predicted bigint")
    acc = metrics.accuracy(df).first()
    assert acc.test_rows == 6 and acc.accuracy == pytest.approx(4 / 6)
    report = {r["class"]: r for r in metrics.classification_report(df).collect()}
    assert report["1"].f1 == pytest.approx(0.8)
    assert report["2"].f1 == pytest.approx(2 / 3)
    assert report["3"].f1 == 0.0 and report["3"].support == 1
    assert report["macro avg"].f1 == pytest.approx(0.48888888, abs=1e-6)
    assert report["weighted avg"].f1 == pytest.approx(0.62222222, abs=1e-6)
    assert report["weighted avg"].support == 6
