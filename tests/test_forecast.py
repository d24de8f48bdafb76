"""Projected spend: learned from the past alone, finite, and better than the mean."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from basketlens.plans.forecast import projected_customer_value, reorder_plan
from basketlens.sources.tables import load_retail_tables


def test_beats_the_mean_and_ignores_the_future(spark, sf_mid):
    orders = spark.read.parquet(os.path.join(sf_mid, "shop_orders.parquet"))
    rows = projected_customer_value(orders).collect()
    mean = sum(r.actual_value for r in rows) / len(rows)
    own = math.sqrt(sum((r.projected_value - r.actual_value) ** 2 for r in rows))
    plain = math.sqrt(sum((mean - r.actual_value) ** 2 for r in rows))
    assert own <= 0.85 * plain
    past = orders.where(F.col("order_date") < F.lit("2024-10-01T00:00:00Z").cast("timestamp"))
    alone = {r.customer_id: r for r in projected_customer_value(past).collect()}
    assert len(alone) == len(rows)
    assert all(math.isclose(alone[r.customer_id].projected_value, r.projected_value, rel_tol=1e-9) for r in rows)
    assert all(r.actual_value == 0 for r in alone.values())


def test_reorder_plan_beats_last_month_and_ignores_the_future(spark, sf_mid):
    t = load_retail_tables(spark, sf_mid)
    plan = {row.product_id: row for row in reorder_plan(t.products, t.orders, t.order_items).collect()}
    month_before = reorder_plan(t.products, t.orders, t.order_items, cutoff="2024-09-01").collect()
    own = sum(abs(row.projected_units - row.actual_units) for row in plan.values())
    plain = sum(abs(row.actual_units - plan[row.product_id].actual_units) for row in month_before)
    assert own <= 0.85 * plain
    past = t.orders.where(F.col("order_date") < F.lit("2024-10-01T00:00:00Z").cast("timestamp"))
    alone = reorder_plan(t.products, past, t.order_items).collect()
    assert {row.product_id: row.projected_units for row in alone} == {key: row.projected_units for key, row in plan.items()}
    assert all(row.actual_units == 0 for row in alone)


def test_reorder_units_lift_stock_to_the_projection(spark):
    sold = F.lit("2024-06-01T00:00:00Z").cast("timestamp")
    orders = spark.createDataFrame([("o1", "Completed"), ("o2", "Shipped")], "order_id string, status string").withColumn("order_date", sold)
    lines = [("o1", "a", 100), ("o1", "b", 100), ("o1", "c", -5), ("o2", "d", 9), ("o1", "x", 9), ("o1", "e", None)]
    items = spark.createDataFrame(lines, "order_id string, product_id string, quantity int")
    stock = [("a", 5), ("a", 3), ("a", None), ("b", None), ("c", -2), ("d", 0), ("e", 50)]
    plan = reorder_plan(spark.createDataFrame(stock, "product_id string, stock_quantity int"), orders, items)
    found = {row.product_id: (row.stock, round(row.projected_units, 6), row.reorder_units) for row in plan.collect()}
    # 100 units in the 122 days since the first sale are 24.59 in 30 days.
    assert found == {"a": (3, 24.590164, 22), "b": (None, 24.590164, None), "c": (-2, 0, 2), "d": (0, 0, 0), "e": (50, 0, 0)}
