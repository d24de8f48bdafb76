"""What customers are likely to spend next, and what products are likely to sell, judged by their history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.dates import MICROS_PER_DAY, as_of_micros, epoch_micros_of, resolve_as_of
from basketlens.functions.money import LARGEST_IN_CENTS, money_sum
from basketlens.operators.filters import not_cancelled_orders
from basketlens.operators.joins import COPIES, weighted_completed_lines
from basketlens.sources.tables import load_retail_tables, read_table

DEFAULT_CUTOFF = _dt.datetime(2024, 10, 1, tzinfo=_dt.timezone.utc)
HORIZON_DAYS = 90
#: How much the average customer counts beside a customer's own history: as many
#: days of ordering at the average rate, and as many orders of average value.
PRIOR_DAYS = 90.0
PRIOR_ORDERS = 3.0
STOCK_DAYS = 30
#: Days of sales that a product's rate is taken from: a year, so that every season counts
#: once. A product new to the shop is judged by its own days, but not by fewer than these.
RATE_DAYS, LEAST_RATE_DAYS = 365, 90


def projected_customer_value(
    orders: DataFrame,
    cutoff: _dt.datetime | str = DEFAULT_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Each customer's projected spend in the days from ``cutoff``, beside what they then spent.

    One row for each customer with an order before the cutoff; cancelled orders
    do not count. The projection is order rate times order value times days, both
    drawn towards the average of all customers, the more so the shorter the
    history. It learns from orders before the cutoff alone and leaves out amounts
    that are no plausible order value (NaN, infinite, ten thousand million or more).
    ``actual_value`` is the exact sum, 0 without orders.
    """
    start = as_of_micros(resolve_as_of(cutoff))
    live = not_cancelled_orders(orders).where("customer_id is not null")
    at = epoch_micros_of(live, "order_date")
    dated = live.select("customer_id", "total_amount", at.alias("at")).where(
        F.col("at") < start + horizon_days * MICROS_PER_DAY
    )
    past = F.col("at") < start
    plausible = past & (F.abs("total_amount") < LARGEST_IN_CENTS)
    history = (
        dated.groupBy("customer_id")
        .agg(
            F.count_if(past).alias("orders"),
            ((start - F.min("at")) / MICROS_PER_DAY).alias("days"),
            F.count_if(plausible).alias("valued"),
            F.coalesce(money_sum(F.when(plausible, F.col("total_amount"))), F.lit(0.0)).alias("spent"),
            F.coalesce(money_sum(F.when(~past, F.col("total_amount"))), F.lit(0.0)).alias("actual_value"),
        )
        .where("orders > 0")
    )
    everyone = history.select(
        F.struct(
            (F.sum(F.col("orders") - 1) / F.sum("days")).alias("rate"),
            F.coalesce(F.try_divide(F.sum("spent"), F.sum("valued")), F.lit(0.0)).alias("value"),
        )
    ).scalar()
    # The first order opens the history; the later ones tell the rate.
    rate = (F.col("orders") - 1 + PRIOR_DAYS * everyone["rate"]) / (F.col("days") + PRIOR_DAYS)
    value = (F.col("spent") + PRIOR_ORDERS * everyone["value"]) / (F.col("valued") + PRIOR_ORDERS)
    return history.select("customer_id", (rate * value * horizon_days).alias("projected_value"), "actual_value")


def reorder_plan(
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    cutoff: _dt.datetime | str = DEFAULT_CUTOFF,
    horizon_days: int = STOCK_DAYS,
) -> DataFrame:
    """Units of each product to reorder at ``cutoff`` so that stock lasts ``horizon_days``.

    One row per product_id. The projection is the product's daily rate over the year
    before the cutoff; products that never sold, or had more returned than sold, are
    projected at 0. Where catalogue rows disagree the smallest stock counts, and
    without any stock figure ``reorder_units`` is NULL. ``actual_units`` is what was
    then sold, to judge the projection by.
    """
    start = as_of_micros(resolve_as_of(cutoff))
    at = epoch_micros_of(orders, "order_date")
    dated = orders.withColumn("days_ahead", (at - start) / MICROS_PER_DAY).where(F.col("days_ahead") < horizon_days)
    lines = weighted_completed_lines(dated, order_items, ["days_ahead"])
    units, ahead = F.col("quantity").cast("long") * F.col(COPIES), F.col("days_ahead")
    sales = lines.groupBy("product_id").agg(
        F.sum(F.when((ahead < 0) & (ahead >= -RATE_DAYS), units)).alias("year_units"),
        F.least(F.greatest(-F.min(F.when(ahead < 0, ahead)), F.lit(LEAST_RATE_DAYS)), F.lit(RATE_DAYS)).alias("rate_days"),
        F.sum(F.when(ahead >= 0, units)).alias("actual_units"),
    )
    stocked = products.groupBy("product_id").agg(F.min("stock_quantity").alias("stock"))
    projected = F.greatest(F.coalesce(F.col("year_units") / F.col("rate_days") * horizon_days, F.lit(0.0)), F.lit(0.0))
    missing = F.ceil("projected_units") - F.col("stock")
    return (
        stocked.join(sales, "product_id", "left")
        .withColumn("projected_units", projected)
        .select(
            "product_id",
            "stock",
            "projected_units",
            F.when(missing > 0, missing).when(missing <= 0, 0).cast("long").alias("reorder_units"),
            F.coalesce("actual_units", F.lit(0)).cast("long").alias("actual_units"),
        )
    )


def reorder_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_retail_tables(spark, folder)
    return reorder_plan(t.products, t.orders, t.order_items)


def projected_customer_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return projected_customer_value(read_table(spark, folder, "shop_orders"))
