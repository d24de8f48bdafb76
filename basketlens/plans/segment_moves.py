"""Customers who changed segment or activity since the last run, from new orders only.

The folder `<state>/run=<time of the run>` holds one row of running totals per
customer. A run adds the new orders to the totals of the run before and writes
them under its own time, so running it again with the same orders writes the
same totals again, and earlier orders are never reread.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens import filesystem
from basketlens.functions.dates import resolve_as_of, utc_date_of
from basketlens.functions.labels import activity_status, customer_segment
from basketlens.functions.money import amount_of, cents_sum, rest_sum
from basketlens.operators.filters import not_cancelled_orders

TOTALS = "customer_id string, spent_cents long, spent_rest double, last_order_date timestamp"


def run_folder(state_path: str, run: _dt.datetime | str) -> str:
    return filesystem.join(state_path, f"run={resolve_as_of(run):%Y%m%dT%H%M%S}")


def customer_totals(orders: DataFrame) -> DataFrame:
    """Spend and last order of each customer, in a form that adds up over batches of orders."""
    live = not_cancelled_orders(orders).where("customer_id IS NOT NULL")
    return live.groupBy("customer_id").agg(
        cents_sum("total_amount").alias("spent_cents"),
        rest_sum("total_amount").alias("spent_rest"),
        F.max("order_date").alias("last_order_date"),
    )


def store_totals(new_orders: DataFrame, state_path: str, run: _dt.datetime | str, previous: _dt.datetime | str | None = None) -> DataFrame:
    """Add new orders to the totals of the `previous` run, store them for this one, and return them.

    Without a previous run the new orders are all there are. Rows repeated within
    the new orders count each time; delivering the same orders again for the same
    run changes nothing.
    """
    spark = new_orders.sparkSession
    if previous is not None and resolve_as_of(previous) >= resolve_as_of(run):
        raise ValueError("a run adds to an earlier one")
    totals = customer_totals(new_orders)
    if previous is not None:
        totals = (
            spark.read.schema(TOTALS).parquet(run_folder(state_path, previous))
            .unionByName(totals)
            .groupBy("customer_id")
            .agg(F.sum("spent_cents").alias("spent_cents"), F.sum("spent_rest").alias("spent_rest"), F.max("last_order_date").alias("last_order_date"))
        )
    folder = run_folder(state_path, run)
    totals.write.mode("overwrite").parquet(folder)
    return spark.read.schema(TOTALS).parquet(folder)


def _labels(totals: DataFrame, as_of: _dt.datetime | str, prefix: str) -> DataFrame:
    days = F.datediff(F.lit(resolve_as_of(as_of).date()), utc_date_of(totals, "last_order_date"))
    return totals.select(
        "customer_id",
        customer_segment(amount_of("spent_cents", "spent_rest")).alias(f"{prefix}_segment"),
        activity_status(days).alias(f"{prefix}_activity"),
    )


def segment_moves(customers: DataFrame, state_path: str, previous: _dt.datetime | str, run: _dt.datetime | str) -> DataFrame:
    """Customers whose value segment or activity status differs between two stored runs.

    Each is judged as of its run, as in the customer 360 view. Activity also changes
    without new orders, as time passes. Reads the stored totals alone.
    """
    spark = customers.sparkSession
    moves = customers.select("customer_id").distinct()
    for prefix, as_of in (("old", previous), ("new", run)):
        totals = spark.read.schema(TOTALS).parquet(run_folder(state_path, as_of))
        moves = moves.join(_labels(totals, as_of, prefix), "customer_id", "left")
    nobody = {"segment": customer_segment(F.lit(None).cast("double")), "activity": activity_status(F.lit(None).cast("int"))}
    named = [
        F.coalesce(F.col(f"{prefix}_{kind}"), nobody[kind]).alias(f"{prefix}_{kind}")
        for kind in nobody for prefix in ("old", "new")
    ]
    return moves.select("customer_id", *named).where("old_segment <> new_segment OR old_activity <> new_activity")


SEGMENT_MOVES_SQL = """
WITH live AS (SELECT * FROM shop_orders WHERE status <> 'Cancelled'),
runs AS (
    SELECT * FROM (VALUES ('old', TIMESTAMPTZ '2024-12-01 00:00:00+00'), ('new', TIMESTAMPTZ '2025-01-01 00:00:00+00')) AS r(run, as_of)
),
totals AS (
    SELECT run, as_of, customer_id, sum(CAST(round(total_amount * 100) AS BIGINT)) / 100.0 AS spent,
           date_diff('day', CAST(max(order_date) AS DATE), CAST(as_of AS DATE)) AS days
    FROM runs JOIN live ON run = 'new' OR order_date IS NULL OR order_date < as_of
    GROUP BY run, as_of, customer_id
),
labels AS (
    SELECT c.customer_id, r.run,
           CASE WHEN spent >= 5000 THEN 'VIP' WHEN spent >= 2000 THEN 'High Value' WHEN spent >= 500 THEN 'Regular' ELSE 'Low Value' END AS segment,
           CASE WHEN days IS NULL THEN 'Never Purchased' WHEN days <= 30 THEN 'Active' WHEN days <= 90 THEN 'At Risk'
                WHEN days <= 180 THEN 'Dormant' ELSE 'Lost' END AS activity
    FROM (SELECT DISTINCT customer_id FROM customers) c CROSS JOIN runs r
    LEFT JOIN totals t ON t.customer_id = c.customer_id AND t.run = r.run
)
SELECT o.customer_id, o.segment AS old_segment, n.segment AS new_segment, o.activity AS old_activity, n.activity AS new_activity
FROM labels o JOIN labels n ON o.customer_id = n.customer_id AND o.run = 'old' AND n.run = 'new'
WHERE o.segment <> n.segment OR o.activity <> n.activity
"""
