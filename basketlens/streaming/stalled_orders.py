"""Alerts for orders that stay in one status too long, while their updates arrive.

An alert must come when nothing happens, so waiting for an order's next update
would never raise it. Each update instead sets a deadline at once, and the alerts
at any moment are the deadlines that have passed by then:

* every micro-batch stores its updates with their deadlines. It looks up nothing of
  earlier batches, so its cost does not grow with the orders seen so far;
* a deadline stands unless a later update of the order has an earlier time. Reading the
  alerts compares each order's stored updates in one sorted pass, so a late update
  withdraws the alert that it disproves;
* a batch replayed after a crash overwrites what it had stored, and a repeated update
  counts once, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens import filesystem as fsys
from basketlens.functions.dates import MICROS_PER_DAY, as_of_micros, resolve_as_of
from basketlens.streaming.deltas import CHECKPOINT, DELTAS, all_deltas, delta_writer, read_stream

WAITING_STATUSES = ("Processing", "Shipped")
STALL_DAYS = 7
MERGE_EVERY = 50

UPDATES = "order_id string, update_no long, status string, updated_at timestamp"
ALERTS = "order_id string, update_no long, status string, stalled_since timestamp, alert_at timestamp"


def with_deadlines(updates: DataFrame) -> DataFrame:
    """Add `alert_at`: when the order will have stalled at this update. NULL if it isn't waiting or has no time."""
    deadline = F.timestamp_micros(F.unix_micros("updated_at") + STALL_DAYS * MICROS_PER_DAY)
    return updates.select(
        "order_id", "update_no", "status", "updated_at", F.when(F.col("status").isin(*WAITING_STATUSES), deadline).alias("alert_at")
    )


def standing_deadlines(updates: DataFrame) -> DataFrame:
    """The updates whose deadline no later update of their order has ended.

    Of rows with one number the latest counts, then the larger status, NULL lowest.
    An update without a time ends no deadline.
    """
    last_first = Window.partitionBy("order_id").orderBy(
        F.desc("update_no"), F.desc_nulls_last("updated_at"), F.desc_nulls_last("status")
    )
    counts = F.coalesce(F.lag("update_no").over(last_first) != F.col("update_no"), F.lit(True))
    later = last_first.rowsBetween(Window.unboundedPreceding, -1)
    earliest = F.min(F.when(F.col("_counts"), F.col("updated_at"))).over(later)
    return (
        updates.withColumn("_counts", counts)
        .withColumn("_next_at", earliest)
        .where(F.col("_counts") & F.col("alert_at").isNotNull() & F.coalesce(F.col("_next_at") >= F.col("alert_at"), F.lit(True)))
        .drop("_counts", "_next_at")
    )


def start_stalled_orders_stream(order_updates: DataFrame, state_path: str, available_now: bool = False) -> StreamingQuery:
    """Start the job over a stream of order updates; `state_path` holds its checkpoint and results.

    ``available_now`` processes what is there and stops; otherwise the query keeps running.
    """
    writer = (
        order_updates.writeStream.foreachBatch(delta_writer(state_path, with_deadlines, DataFrame.distinct, MERGE_EVERY))
        .option("checkpointLocation", fsys.join(state_path, CHECKPOINT))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_from_folder(
    spark: SparkSession, updates_path: str, state_path: str, files_per_batch: int | None = None, available_now: bool = False
) -> StreamingQuery:
    """Start the job over a folder where new Parquet files of order updates land."""
    return start_stalled_orders_stream(read_stream(spark, updates_path, UPDATES, files_per_batch), state_path, available_now)


def stalled_order_alerts(spark: SparkSession, state_path: str, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """The alerts raised by `as_of`, now by default: one row per update at which an order stalled."""
    if not fsys.exists(spark, fsys.join(state_path, DELTAS)):
        return spark.createDataFrame([], ALERTS)
    due = F.unix_micros("alert_at") <= as_of_micros(resolve_as_of(as_of))
    standing = standing_deadlines(all_deltas(spark, state_path)).where(due)
    return standing.select("order_id", "update_no", "status", F.col("updated_at").alias("stalled_since"), "alert_at")


STALLED_ORDER_ALERTS_SQL = """
WITH counted AS (
    SELECT order_id, update_no, status, updated_at, updated_at + INTERVAL 168 HOUR AS alert_at
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id, update_no ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST) = 1
)
SELECT order_id, update_no, status, updated_at AS stalled_since, alert_at
FROM counted u
WHERE status IN ('Processing', 'Shipped') AND alert_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND NOT EXISTS (
    SELECT 1 FROM counted l WHERE l.order_id = u.order_id AND l.update_no > u.update_no AND l.updated_at < u.alert_at
  )
"""
