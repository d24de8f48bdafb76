"""Quantiles from daily summaries, planted sales peaks, and order backlogs of small made-up logs."""

from __future__ import annotations

import datetime as dt

from basketlens.plans import trends
from basketlens.sources.tables import read_table


def test_quantiles_stay_within_half_a_percent(spark, odd_dir, scratch_dir):
    orders = read_table(spark, odd_dir, "shop_orders")
    trends.daily_order_values(orders).write.parquet(f"{scratch_dir}/daily")
    found = trends.order_value_quantiles(spark.read.parquet(f"{scratch_dir}/daily")).collect()
    assert {row.period for row in found} == {"month", "quarter", "year"}
    counted = orders.selectExpr("CAST(unix_micros(order_date) AS DOUBLE) / 1e6 AS at", "status", "total_amount").collect()
    values: dict[tuple, list[float]] = {}
    for row in counted:
        if row["at"] is None or row.status in (None, "Cancelled") or row.total_amount is None:
            continue
        day = dt.datetime.fromtimestamp(row["at"], dt.timezone.utc).date()
        for period, month in (("month", day.month), ("quarter", (day.month - 1) // 3 * 3 + 1), ("year", 1)):
            values.setdefault((period, dt.date(day.year, month, 1)), []).append(row.total_amount)
    assert {(row.period, row.period_start): row.orders for row in found} == {key: len(own) for key, own in values.items()}
    for row in found:
        own = values[row.period, row.period_start]
        for name, rank in trends.QUANTILES.items():
            assert sum(value < row[name] for value in own) <= (rank + 0.005) * len(own)
            assert sum(value <= row[name] for value in own) >= (rank - 0.005) * len(own)


def test_planted_peaks_are_unusual(spark):
    first = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    peaks = {40: 900.0, 75: 1.0}
    orders, lines = [], []
    for day in range(120):
        if day == 100:
            continue  # a day without sales
        orders.append((f"o{day}", f"c{day}", first + dt.timedelta(days=day), "Completed"))
        lines.append((f"o{day}", "p", 1, 1.0, peaks.get(day, 100.0 + 10 * (day % 7) + day % 4), 0))
    found = trends.unusual_sales_days(
        spark.createDataFrame(orders, "order_id string, customer_id string, order_date timestamp, status string"),
        spark.createDataFrame(lines, "order_id string, product_id string, quantity int, unit_price double, line_total double, discount_percent int"),
    ).collect()
    assert len(found) == 120
    assert {(row.day - first.date()).days for row in found if row.unusual} == {*peaks, 100}


def test_late_updates_and_equal_times(spark):
    def at(day: int, hour: int = 12) -> dt.datetime:
        return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)

    updates = [
        ("a", 2, "Shipped", at(1)),
        ("a", 1, "Processing", at(2)),  # stamped later, but not the latest update
        ("b", 1, "Processing", at(1)),
        ("b", 1, None, at(1)),
        ("b", 2, None, at(4, 0)),
        ("c", 1, "Shipped", None),
        ("d", 1, "Shipped", at(5)),
    ]
    found = trends.order_status_by_day(
        spark.createDataFrame(updates * 2, "order_id string, update_no long, status string, updated_at timestamp")
    ).collect()
    assert sorted((row.day.day, row.status or "", row.orders) for row in found) == [
        *((day, status, 1) for day in (1, 2, 3) for status in ("Processing", "Shipped")),
        (4, "", 1),
        (4, "Shipped", 1),
        (5, "", 1),
        (5, "Shipped", 2),
    ]
