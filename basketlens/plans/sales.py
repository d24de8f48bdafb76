"""Sales analytics: daily summary, order arithmetic and calendar views.

Days are UTC calendar dates of the order time.  The daily summary is
aggregated in parallel; only its final seven-row moving average runs in a
single ordered partition, over one row per calendar day (a few hundred rows
per year, whatever the volume of orders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import calendar_parts, utc_date_of
from basketlens.functions.money import amount_of, cents, cents_sum, money_sum, rest_sum
from basketlens.operators.joins import COPIES, ORDER_SIDE_JOIN, completed_lines, weighted_completed_lines
from basketlens.sources.tables import load_retail_tables, read_table

SALE_DATE = "sale_date"


def with_sale_date(orders: DataFrame) -> DataFrame:
    """Orders with the UTC day of the order time as ``sale_date``."""
    return orders.withColumn(SALE_DATE, utc_date_of(orders, "order_date"))


def daily_sales_cents(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per UTC sale date of completed lines: counts and exact cent totals.

    Columns: sale_date, total_orders (lines), unique_customers,
    revenue_cents, revenue_rest, revenue_n (lines with a line_total), total_units_sold.
    Lines of orders without a date form one NULL day.
    """
    return daily_cents_of_lines(
        weighted_completed_lines(with_sale_date(orders), order_items, ["customer_id", SALE_DATE])
    )


def daily_cents_of_lines(lines: DataFrame) -> DataFrame:
    """The daily counts and cent totals of weighted completed lines."""
    w = F.col(COPIES)
    lt = F.col("line_total")
    return lines.groupBy(SALE_DATE).agg(
        F.sum(w).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        cents_sum(lt, w).alias("revenue_cents"),
        rest_sum(lt, w).alias("revenue_rest"),
        F.sum(F.when(lt.isNotNull(), w)).alias("revenue_n"),
        F.sum(F.col("quantity").cast("long") * w).alias("total_units_sold"),
    )


def daily_columns(daily: DataFrame) -> list:
    parts = calendar_parts(F.col(SALE_DATE))
    revenue = amount_of("revenue_cents", "revenue_rest")
    return [
        parts["order_year"].alias("order_year"),
        parts["order_month"].alias("order_month"),
        parts["order_day"].alias("order_day"),
        "total_orders",
        "unique_customers",
        revenue.alias("total_revenue"),
        (revenue / F.col("revenue_n")).alias("avg_order_value"),
        "total_units_sold",
    ]


def daily_sales(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Daily completed-sales totals without moving averages.

    total_orders counts lines (not orders) and avg_order_value is the mean
    line value, the long-standing meaning of these report columns.
    """
    daily = daily_sales_cents(orders, order_items)
    return daily.select(*daily_columns(daily))


def sales_summary(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Daily totals with seven-row moving averages of revenue and line count.

    The averages span the current and up to six preceding *rows* in date
    order (NULL day first); days without sales have no row, so a span can
    exceed a calendar week.
    """
    return summary_of_days(daily_sales_cents(orders, order_items))


def summary_of_days(daily: DataFrame) -> DataFrame:
    """The daily summary from daily counts and cent totals."""
    last_seven = Window.orderBy(F.col(SALE_DATE).asc_nulls_first()).rowsBetween(-6, Window.currentRow)
    revenue = amount_of(F.sum("revenue_cents").over(last_seven), F.sum("revenue_rest").over(last_seven))
    rev7 = revenue / F.count("revenue_rest").over(last_seven)
    ord7 = F.sum("total_orders").over(last_seven) / F.count("total_orders").over(last_seven)
    return daily.select(
        *daily_columns(daily),
        rev7.alias("revenue_7day_avg"),
        ord7.alias("orders_7day_avg"),
    )


def monthly_category_sales(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Completed sales per UTC month and product category.

    Lines of completed orders matched to catalogue rows (unknown products
    drop out; repeated order or product rows repeat lines, as in every
    sales measure).  Per (year, month, category): order_lines, distinct
    buyers (non-NULL customer_id), exact revenue (sum of line_total) and
    units (sum of quantity).  NULL month and NULL category are groups.
    """
    dated = orders.withColumn(SALE_DATE, utc_date_of(orders, "order_date"))
    lines = weighted_completed_lines(dated, order_items, ["customer_id", SALE_DATE], products, ["category"])
    w = F.col(COPIES)
    monthly = lines.withColumns({"year": F.year(SALE_DATE), "month": F.month(SALE_DATE)}).groupBy(
        "year", "month", "category"
    )
    return monthly.agg(
        F.sum(w).alias("order_lines"),
        F.count_distinct("customer_id").alias("buyers"),
        money_sum("line_total", w).alias("revenue"),
        F.sum(F.col("quantity").cast("long") * w).alias("units"),
    )


def recent_sales(summary: DataFrame, n: int = 10) -> DataFrame:
    """The n latest days of a daily summary (year, month, day descending, NULL last)."""
    return summary.orderBy(
        F.col("order_year").desc_nulls_last(),
        F.col("order_month").desc_nulls_last(),
        F.col("order_day").desc_nulls_last(),
    ).limit(n)


def top_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    """The n order rows with the largest total_amount (NULL last, then order_id)."""
    rest = [c for c in orders.columns if c not in ("total_amount", "order_id")]
    return orders.orderBy(
        F.col("total_amount").desc_nulls_last(),
        F.col("order_id").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in rest],
    ).limit(n)


def order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each order row with lines, its total recomputed in exact cents.

    computed_total = sum(quantity * unit_price) - discount_amount as
    decimal(18,2); matches tells whether it equals the stored total_amount
    to the cent.  Lines are summed per order first, so the join meets one
    row per order.
    """
    per_order = order_items.groupBy("order_id").agg(
        F.sum(cents("unit_price") * F.col("quantity").cast("long")).alias("_lines_cents")
    )
    joined = orders.select("order_id", "discount_amount", "total_amount").join(per_order, "order_id", "inner")
    computed_cents = F.col("_lines_cents") - cents("discount_amount")
    computed = (computed_cents.cast("decimal(18,0)") / F.lit(100).cast("decimal(3,0)")).cast("decimal(18,2)")
    return joined.select(
        "order_id",
        "total_amount",
        computed.alias("computed_total"),
        (cents("total_amount") == computed_cents).alias("matches"),
    )


def line_values(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Order lines (of any order status) with value and order year and month."""
    dated = orders.select("order_id", utc_date_of(orders, "order_date").alias("_day"))
    joined = order_items.join(dated.hint(ORDER_SIDE_JOIN), "order_id", "inner")
    return joined.select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        (F.col("unit_price") * F.col("quantity")).alias("total_value"),
        F.year("_day").alias("year"),
        F.month("_day").alias("month"),
    )


def order_calendar_parts(orders: DataFrame) -> DataFrame:
    """Orders with UTC year, month, day, weekday (Sunday 1) and quarter."""
    parts = calendar_parts(utc_date_of(orders, "order_date"))
    return orders.select("order_id", "order_date", *[c.alias(n) for n, c in parts.items()])


def current_order_status(order_updates: DataFrame) -> DataFrame:
    """Each order's latest update: status, update_no and updated_at.

    The largest update_no wins, whenever it arrived and whatever its clock
    said; then the later updated_at, then the larger status, NULL lowest.
    """
    latest = F.max(F.struct("update_no", "updated_at", "status")).alias("latest")
    return (
        order_updates.groupBy("order_id")
        .agg(latest)
        .select("order_id", "latest.status", "latest.update_no", "latest.updated_at")
    )


def revenue_reconciliation(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """One row checking that daily and per-product completed revenue agree.

    summary_revenue (all daily totals) should equal product_revenue (known
    products, each product_id once) plus unknown_product_revenue (lines of
    product_ids missing from the catalogue).  All three are exact.
    """
    daily = daily_sales_cents(orders, order_items).select(
        F.lit("summary").alias("part"), "revenue_cents", "revenue_rest"
    )
    # Same order-side collapse as the daily path, so the two share that stage.
    lines = weighted_completed_lines(with_sale_date(orders), order_items, ["customer_id", SALE_DATE])
    w = F.col(COPIES)
    per_product = lines.groupBy("product_id").agg(
        cents_sum("line_total", w).alias("revenue_cents"), rest_sum("line_total", w).alias("revenue_rest")
    )
    known_ids = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    split = per_product.join(known_ids, "product_id", "left").select(
        F.when(F.col("_known"), "product").otherwise("unknown").alias("part"), "revenue_cents", "revenue_rest"
    )

    def revenue_of(part: str):
        own = F.col("part") == part
        total = amount_of(F.sum(F.when(own, F.col("revenue_cents"))), F.sum(F.when(own, F.col("revenue_rest"))))
        return F.coalesce(total, F.lit(0.0))

    return daily.unionByName(split).agg(
        revenue_of("summary").alias("summary_revenue"),
        revenue_of("product").alias("product_revenue"),
        revenue_of("unknown").alias("unknown_product_revenue"),
    )


# --- jobs over a folder of stored tables ------------------------------------


def sales_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_retail_tables(spark, folder)
    return sales_summary(t.orders, t.order_items)


def monthly_category_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_retail_tables(spark, folder)
    return monthly_category_sales(t.orders, t.order_items, t.products)


def completed_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines of completed orders with the buyer and order time."""
    t = load_retail_tables(spark, folder)
    return completed_lines(t.orders, t.order_items, ["customer_id", "order_date"])


def daily_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_retail_tables(spark, folder)
    return daily_sales(t.orders, t.order_items)


def recent_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return recent_sales(sales_summary_job(spark, folder))


def top_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_orders(load_retail_tables(spark, folder).orders)


def order_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_retail_tables(spark, folder)
    return order_totals(t.orders, t.order_items)


def line_values_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_retail_tables(spark, folder)
    return line_values(t.orders, t.order_items)


def order_calendar_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_calendar_parts(load_retail_tables(spark, folder).orders)


def current_order_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return current_order_status(read_table(spark, folder, "order_updates"))


def revenue_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_retail_tables(spark, folder)
    return revenue_reconciliation(t.orders, t.order_items, t.products)


# --- reference SQL (DuckDB) -------------------------------------------------

_COMPLETED_LINES_SQL = """
    SELECT i.*, o.customer_id, CAST(timezone('UTC', o.order_date) AS DATE) AS sale_date
    FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id AND o.status = 'Completed'
"""

_DAILY_CENTS_SQL = f"""
    SELECT sale_date,
           count(*) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers,
           sum(CAST(round(line_total * 100) AS BIGINT)) AS revenue_cents,
           count(line_total) AS revenue_n,
           sum(quantity) AS total_units_sold
    FROM ({_COMPLETED_LINES_SQL}) GROUP BY sale_date
"""

DAILY_SALES_SQL = f"""
SELECT CAST(year(sale_date) AS INTEGER) AS order_year,
       CAST(month(sale_date) AS INTEGER) AS order_month,
       CAST(day(sale_date) AS INTEGER) AS order_day,
       total_orders, unique_customers,
       revenue_cents / 100 AS total_revenue,
       (revenue_cents / 100) / revenue_n AS avg_order_value,
       CAST(total_units_sold AS BIGINT) AS total_units_sold
FROM ({_DAILY_CENTS_SQL})
"""

SALES_SUMMARY_SQL = f"""
SELECT CAST(year(sale_date) AS INTEGER) AS order_year,
       CAST(month(sale_date) AS INTEGER) AS order_month,
       CAST(day(sale_date) AS INTEGER) AS order_day,
       total_orders, unique_customers,
       revenue_cents / 100 AS total_revenue,
       (revenue_cents / 100) / revenue_n AS avg_order_value,
       CAST(total_units_sold AS BIGINT) AS total_units_sold,
       (sum(revenue_cents) OVER w / 100) / count(revenue_cents) OVER w AS revenue_7day_avg,
       sum(total_orders) OVER w / count(total_orders) OVER w AS orders_7day_avg
FROM ({_DAILY_CENTS_SQL})
WINDOW w AS (ORDER BY sale_date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

MONTHLY_CATEGORY_SALES_SQL = """
SELECT CAST(year(timezone('UTC', o.order_date)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', o.order_date)) AS INTEGER) AS month,
       p.category,
       count(*) AS order_lines,
       count(DISTINCT o.customer_id) AS buyers,
       sum(CAST(round(i.line_total * 100) AS BIGINT)) / 100 AS revenue,
       CAST(sum(i.quantity) AS BIGINT) AS units
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id AND o.status = 'Completed'
JOIN products p ON p.product_id = i.product_id
GROUP BY ALL
"""

COMPLETED_LINES_SQL = """
SELECT i.*, o.customer_id, o.order_date
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id AND o.status = 'Completed'
"""

RECENT_SALES_SQL = f"""
SELECT * FROM ({SALES_SUMMARY_SQL})
ORDER BY order_year DESC NULLS LAST, order_month DESC NULLS LAST, order_day DESC NULLS LAST
LIMIT 10
"""

TOP_ORDERS_SQL = """
SELECT * FROM shop_orders
ORDER BY total_amount DESC NULLS LAST, order_id ASC NULLS LAST, customer_id ASC NULLS LAST,
         order_date ASC NULLS LAST, status ASC NULLS LAST, payment_method ASC NULLS LAST,
         shipping_address ASC NULLS LAST, shipping_city ASC NULLS LAST, shipping_state ASC NULLS LAST,
         discount_amount ASC NULLS LAST
LIMIT 10
"""

ORDER_TOTALS_SQL = """
WITH per_order AS (
    SELECT order_id, sum(CAST(round(unit_price * 100) AS BIGINT) * quantity) AS lines_cents
    FROM order_items GROUP BY order_id
)
SELECT o.order_id, o.total_amount,
       CAST(CAST(p.lines_cents - CAST(round(o.discount_amount * 100) AS BIGINT) AS DECIMAL(18,0)) / 100
            AS DECIMAL(18,2)) AS computed_total,
       CAST(round(o.total_amount * 100) AS BIGINT) = p.lines_cents - CAST(round(o.discount_amount * 100) AS BIGINT)
           AS matches
FROM shop_orders o JOIN per_order p ON p.order_id = o.order_id
"""

LINE_VALUES_SQL = """
SELECT i.order_id, i.product_id, i.quantity, i.unit_price, i.unit_price * i.quantity AS total_value,
       CAST(year(timezone('UTC', o.order_date)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', o.order_date)) AS INTEGER) AS month
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
"""

ORDER_CALENDAR_PARTS_SQL = """
SELECT order_id, order_date,
       CAST(year(timezone('UTC', order_date)) AS INTEGER) AS order_year,
       CAST(month(timezone('UTC', order_date)) AS INTEGER) AS order_month,
       CAST(day(timezone('UTC', order_date)) AS INTEGER) AS order_day,
       CAST(dayofweek(timezone('UTC', order_date)) + 1 AS INTEGER) AS order_weekday,
       CAST(quarter(timezone('UTC', order_date)) AS INTEGER) AS order_quarter
FROM shop_orders
"""

REVENUE_RECONCILIATION_SQL = """
WITH lines AS (
    SELECT i.product_id, CAST(round(i.line_total * 100) AS BIGINT) AS c
    FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id AND o.status = 'Completed'
),
known AS (SELECT DISTINCT product_id FROM products)
SELECT coalesce(sum(c) / 100, 0.0) AS summary_revenue,
       coalesce(sum(c) FILTER (WHERE product_id IN (SELECT product_id FROM known)) / 100, 0.0) AS product_revenue,
       coalesce(sum(c) FILTER (WHERE product_id NOT IN (SELECT product_id FROM known)) / 100, 0.0)
           AS unknown_product_revenue
FROM lines
"""

CURRENT_ORDER_STATUS_SQL = """
SELECT order_id, status, update_no, updated_at FROM order_updates
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY update_no DESC, updated_at DESC NULLS LAST, status DESC NULLS LAST
) = 1
"""
