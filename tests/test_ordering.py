"""Row order of the queries whose order is part of their result."""

from __future__ import annotations

import pytest

from basketlens.plans import explore as E
from basketlens.plans import sales as S
from basketlens.sources.tables import load_retail_tables


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return load_retail_tables(spark, odd_dir)


def _non_increasing(values):
    return all(a >= b for a, b in zip(values, values[1:]))


def _nulls_last(values):
    seen_null = False
    for v in values:
        if v is None:
            seen_null = True
        elif seen_null:
            return False
    return True


def test_large_orders_largest_first(tables):
    rows = E.large_orders(tables.customers, tables.orders).collect()
    amounts = [r.total_amount for r in rows]
    assert amounts and min(amounts) > 1000 and _non_increasing(amounts)


def test_customers_by_state_largest_first(tables):
    counts = [r.customer_count for r in E.customers_by_state(tables.customers).collect()]
    assert _non_increasing(counts) and sum(counts) == tables.customers.count()


def test_value_counts_by_value(tables):
    values = [r.value for r in E.value_counts(tables.orders, "status").collect()]
    assert values == sorted(values) and None not in values


def test_avg_order_value_highest_first_nulls_last(tables):
    means = [r.avg_order_value for r in E.avg_order_value_by_customer(tables.orders).collect()]
    present = [m for m in means if m is not None]
    assert _nulls_last(means) and _non_increasing(present)


@pytest.mark.parametrize("ascending", [True, False])
def test_sort_by_column_nulls_last_both_ways(tables, ascending):
    from basketlens.operators.ranking import sort_by_column

    values = [r.total_spent for r in sort_by_column(tables.customers, "total_spent", ascending).collect()]
    present = [v for v in values if v is not None]
    assert _nulls_last(values) and len(values) == tables.customers.count()
    assert present == sorted(present, reverse=not ascending)


def test_recent_sales_latest_days_first(tables):
    rows = S.recent_sales(S.sales_summary(tables.orders, tables.order_items)).collect()
    keys = [(r.order_year, r.order_month, r.order_day) for r in rows if r.order_year is not None]
    assert len(rows) == 10 and keys == sorted(keys, reverse=True)
