"""Plan shape: lazy, JVM-only, pushed down, pre-aggregated, partition-proof."""

from __future__ import annotations

import pytest
from basketlens.sources.tables import load_retail_tables


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    return load_retail_tables(spark, sf_small)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_copies_are_counted_before_the_shuffle(spark, tables):
    from basketlens.operators.joins import weighted_completed_lines

    lines = weighted_completed_lines(tables.orders, tables.order_items, ["customer_id"])
    plan = lines._jdf.queryExecution().executedPlan().toString()
    partial = plan.index("partial_count(1)")
    assert "keys=[order_id" in plan[max(0, partial - 400):partial]
    assert "SortMergeJoin" in plan and "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
