"""Alerts for stalled orders: any order of arrival, restarts, late updates that withdraw an alert."""

from __future__ import annotations

import os
import random

from basketlens.functions.dates import DEFAULT_AS_OF
from basketlens.streaming import stalled_orders
from basketlens.streaming.stalled_orders import STALLED_ORDER_ALERTS_SQL, start_from_folder, stalled_order_alerts
from duckdb_compare import assert_same, duck


def _land(spark, rows, folder):
    table = spark.createDataFrame(rows, "order_id string, update_no long, status string, at string")
    table.selectExpr("order_id", "update_no", "status", "CAST(at AS timestamp) AS updated_at").coalesce(1).write.mode("append").parquet(folder)


def _run(spark, updates, state):
    start_from_folder(spark, updates, state, files_per_batch=1, available_now=True).awaitTermination()
    return stalled_order_alerts(spark, state, DEFAULT_AS_OF)


def test_late_update_withdraws_an_alert(spark, scratch_dir):
    updates, state = os.path.join(scratch_dir, "order_updates.parquet"), os.path.join(scratch_dir, "state")
    assert stalled_order_alerts(spark, state).count() == 0
    _land(spark, [("a", 1, "Processing", "2024-03-01T00:00:00Z"), ("b", 1, "Shipped", "2024-12-25T00:00:01Z")], updates)
    assert [row.order_id for row in _run(spark, updates, state).collect()] == ["a"]
    assert {row.order_id for row in stalled_order_alerts(spark, state, "2025-01-02").collect()} == {"a", "b"}
    _land(spark, [("a", 3, "Completed", "2024-03-08T00:00:00Z"), ("a", 4, "Returned", None)], updates)
    assert _run(spark, updates, state).count() == 1
    _land(spark, [("a", 2, "Shipped", "2024-03-07T23:59:59Z")], updates)
    assert _run(spark, updates, state).count() == 0
    assert_same(stalled_order_alerts(spark, state, DEFAULT_AS_OF), duck(scratch_dir), STALLED_ORDER_ALERTS_SQL)


def test_random_updates_in_any_order(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(stalled_orders, "MERGE_EVERY", 2)
    updates, state = os.path.join(scratch_dir, "order_updates.parquet"), os.path.join(scratch_dir, "state")
    random.seed(8)
    statuses = ["Processing", "Shipped", "Shipped", "shipped", "Completed", None]
    rows = []
    for _ in range(1500):
        at = random.choice([None, *[f"2024-03-{random.randint(1, 30):02}T00:00:00Z"] * 9])
        rows.append((f"o{random.randint(1, 200)}", random.randint(1, 6), random.choice(statuses), at))
    for part in range(5):
        _land(spark, rows[part * 250 : part * 250 + 500], updates)
        alerts = _run(spark, updates, state) if part in (1, 4) else None
    assert alerts.count() > 50
    assert_same(alerts, duck(scratch_dir), STALLED_ORDER_ALERTS_SQL)


def test_a_batch_looks_up_nothing_of_earlier_ones(spark, scratch_dir):
    updates, state = os.path.join(scratch_dir, "order_updates.parquet"), os.path.join(scratch_dir, "state")
    for at in ("2024-03-01T00:00:00Z", "2024-03-01T00:00:00Z", "2024-03-02T00:00:00Z"):
        _land(spark, [("a", 1, "Processing", at)], updates)
    query = start_from_folder(spark, updates, state, files_per_batch=1, available_now=True)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    since = stalled_order_alerts(spark, state, DEFAULT_AS_OF).selectExpr("unix_seconds(stalled_since) AS at")
    assert [row.at for row in since.collect()] == [1709337600]
