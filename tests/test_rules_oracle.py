"""Reports agree with DuckDB SQL over the same tables (the SQL sits beside the code)."""

from __future__ import annotations

import pytest

from depotflow.plans import  rules, sources_check, training_data
from oracle import assert_same_rows, duck, sql_text

PLANS = "depotflow.plans"


def test_ordered_training_set_is_sorted(spark, sf_small):
    sql = sql_text(PLANS, "training_set") + "ORDER BY product_id, warehouse_id\n"
    assert_same_rows(training_data.ordered_training_set(spark, sf_small), duck(sf_small), sql, ordered=True)


def test_validate_source_keys_flags_repeated_pairs(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = {r.check_name: r for r in sources_check.validate_source_keys(spark, odd).collect()}
    assert rows["capacities_repeated_pair"].failing and rows["inventory_repeated_pair"].failing
    assert not rows["products_shared_name"].failing


def test_jobs_refuse_repeated_pairs(spark):
    import os

    from depotflow.operators.features import RepeatedPairError

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    with pytest.raises(RepeatedPairError):
        training_data.training_set(spark, odd)
    with pytest.raises(RepeatedPairError):
        rules.capacity_check(spark, odd)
