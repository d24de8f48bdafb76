"""How the shop develops: the order backlog, unusual sales days, and typical order values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.functions.dates import utc_date_of
from basketlens.plans.sales import daily_sales
from basketlens.sources.tables import load_retail_tables, read_table

#: Weeks before and after a day whose same weekdays it is compared with, and how many spreads are unusual.
NEIGHBOUR_WEEKS, UNUSUAL_SPREADS = 8, 5
#: Size of a daily summary of order values. Ranks from merged summaries are off by about 0.1 % of the orders.
SUMMARY_SIZE = 4000
QUANTILES = {"median_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}


def _all_days(days: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last `day`; no row for an empty table."""
    return days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day")
    )


def order_status_by_day(order_updates: DataFrame) -> DataFrame:
    """How many orders stand in each status at the end of each UTC day, days without updates included.

    An order's status is that of its largest update_no so far, then of the later
    time, then the larger status. Updates without a time never count. Each order
    gives one row for each change of status, and the changes of all orders add up
    to a small table of days, which is summed from day to day.
    """
    update = F.struct("update_no", "updated_at", "status").alias("update")
    daily = (
        order_updates.where("updated_at IS NOT NULL")
        .select("order_id", utc_date_of(order_updates, "updated_at").alias("day"), update)
        .groupBy("order_id", "day")
        .agg(F.max("update").alias("update"))
    )
    by_day = Window.partitionBy("order_id").orderBy("day")
    standing = F.max("update").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # In a struct, a status of null differs from no status before the first update.
    standings = daily.select("order_id", "day", F.struct(standing["status"].alias("status")).alias("now"))
    moves = standings.withColumn("before", F.lag("now").over(by_day)).where(~F.col("now").eqNullSafe(F.col("before")))
    changes = (
        moves.select(
            "day",
            F.explode(
                F.array(F.struct(F.col("now").alias("at"), F.lit(1).alias("change")), F.struct(F.col("before").alias("at"), F.lit(-1).alias("change")))
            ).alias("move"),
        )
        .where("move.at IS NOT NULL")
        .groupBy("day", F.col("move.at.status").alias("status"))
        .agg(F.sum("move.change").alias("change"))
    )
    # The days run up to the last update, even if that changed no status.
    grid = _all_days(daily).crossJoin(changes.select("status").distinct()).withColumn("change", F.lit(0).cast("long"))
    total = F.sum("change").over(Window.partitionBy("status").orderBy("day"))
    return (
        changes.union(grid.select("day", "status", "change"))
        .groupBy("day", "status")
        .agg(F.sum("change").alias("change"))
        .select("day", "status", total.alias("orders"))
        .where("orders > 0")
    )


def _twice_median(values: Column) -> Column:
    """Twice the median of an array of whole numbers, itself a whole number."""
    ordered, size = F.array_sort(values), F.size(values)
    return F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))


def unusual_sales_days(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each day's completed revenue beside what the same weekday brought in the weeks around it.

    The expected revenue is the median of the same weekdays up to eight weeks
    before and after, and the spread their median distance from it. A day is
    unusual if it is more than five spreads away. Days without sales count as 0.
    Medians are taken over whole cents, so no rounding decides.
    """
    sold = daily_sales(orders, order_items).select(
        F.make_date("order_year", "order_month", "order_day").alias("day"),
        F.round(F.col("total_revenue") * 100).try_cast("long").alias("cents"),
    )
    sold = sold.where("day IS NOT NULL")
    days = _all_days(sold).join(sold, "day", "left").select("day", F.coalesce("cents", F.lit(0)).alias("cents"))
    weeks = F.array(*(F.lit(week) for week in range(-NEIGHBOUR_WEEKS, NEIGHBOUR_WEEKS + 1) if week))
    shown = days.select(F.explode(weeks).alias("week"), "day", "cents").select(
        F.date_add("day", F.col("week") * 7).alias("day"), F.col("cents").alias("neighbour")
    )
    around = shown.groupBy("day").agg(F.collect_list("neighbour").alias("neighbours"))
    double = days.join(around, "day", "left").withColumn("expected", _twice_median(F.col("neighbours")))
    distances = F.transform("neighbours", lambda cents: F.abs(2 * cents - F.col("expected")))
    return double.withColumn("spread", _twice_median(distances)).select(
        "day",
        (F.col("cents") / 100).alias("revenue"),
        (F.col("expected") / 200).alias("expected_revenue"),
        (F.col("spread") / 400).alias("spread"),
        (2 * F.abs(2 * F.col("cents") - F.col("expected")) > UNUSUAL_SPREADS * F.col("spread")).alias("unusual"),
    )


def daily_order_values(orders: DataFrame) -> DataFrame:
    """One summary of bounded size for the values of each UTC day's orders.

    Orders that are cancelled or have no status, date or finite total are left out.
    Summaries of different days, and of new orders of one day, can be merged later.
    """
    value = F.col("total_amount")
    counted = orders.where((F.col("status") != "Cancelled") & F.col("order_date").isNotNull() & (F.abs(value) < float("inf")))
    return counted.groupBy(utc_date_of(orders, "order_date").alias("day")).agg(
        F.count("*").alias("orders"), F.kll_sketch_agg_double(value, SUMMARY_SIZE).alias("summary")
    )


def order_value_quantiles(daily: DataFrame) -> DataFrame:
    """Median and large order values of every month, quarter and year, from `daily_order_values` alone."""
    starts = [F.struct(F.lit(name).alias("period"), F.trunc("day", name).alias("period_start")) for name in ("month", "quarter", "year")]
    merged = (
        daily.select("orders", "summary", F.explode(F.array(*starts)).alias("in"))
        .groupBy("in.period", "in.period_start")
        .agg(F.sum("orders").alias("orders"), F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary"))
    )
    values = [F.kll_sketch_get_quantile_double("summary", F.lit(rank)).alias(name) for name, rank in QUANTILES.items()]
    return merged.select("period", "period_start", "orders", *values)


def order_status_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_by_day(read_table(spark, folder, "order_updates"))


def unusual_sales_days_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = load_retail_tables(spark, folder)
    return unusual_sales_days(tables.orders, tables.order_items)


ORDER_STATUS_BY_DAY_SQL = """
WITH timed AS (
    SELECT order_id, update_no, status, timezone('UTC', updated_at) AS seen_at FROM order_updates WHERE updated_at IS NOT NULL
),
days AS (
    SELECT CAST(unnest(generate_series(date_trunc('day', min(seen_at)), date_trunc('day', max(seen_at)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM timed
),
ranked AS (
    SELECT day, order_id, status,
           row_number() OVER (PARTITION BY day, order_id ORDER BY update_no DESC, seen_at DESC, status DESC NULLS LAST) AS place
    FROM days JOIN timed ON seen_at < day + INTERVAL 1 DAY
)
SELECT day, status, count(*) AS orders FROM ranked WHERE place = 1 GROUP BY day, status
"""

UNUSUAL_SALES_DAYS_SQL = """
WITH sold AS (
    SELECT CAST(timezone('UTC', o.order_date) AS DATE) AS day, sum(CAST(round(i.line_total * 100) AS BIGINT)) AS cents
    FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id AND o.status = 'Completed'
    WHERE o.order_date IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT CAST(d AS DATE) AS day, CAST(coalesce(cents, 0) AS BIGINT) AS cents
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d FROM sold) LEFT JOIN sold ON sold.day = CAST(d AS DATE)
),
pairs AS (
    SELECT a.day, b.cents FROM days a JOIN days b
      ON b.day <> a.day AND abs(b.day - a.day) <= 56 AND abs(b.day - a.day) % 7 = 0
),
expected AS (SELECT day, CAST(median(cents) * 2 AS BIGINT) AS twice FROM pairs GROUP BY day),
spreads AS (
    SELECT day, CAST(median(abs(2 * cents - twice)) * 2 AS BIGINT) AS spread FROM pairs JOIN expected USING (day) GROUP BY day
)
SELECT day, cents / 100 AS revenue, twice / 200 AS expected_revenue, spread / 400 AS spread,
       2 * abs(2 * cents - twice) > 5 * spread AS unusual
FROM days LEFT JOIN expected USING (day) LEFT JOIN spreads USING (day)
"""
