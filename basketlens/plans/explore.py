"""Ad-hoc exploration: projections, filters, counts, sorts and SQL.

These are the everyday questions asked of the retail tables.  SQL runs on
Spark's own engine; DataFrames are passed to ``spark.sql`` as named
arguments, so no session-wide view is created unless the caller asks for
one (``register_views``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.money import money_mean
from basketlens.operators.filters import completed_orders, filter_equals, regex_search, select_columns
from basketlens.operators.ranking import preview_rows, sort_by_column
from basketlens.sources.tables import TABLE_NAMES, load_retail_tables, read_table

# View names under which ad-hoc SQL sees the four tables.
VIEW_NAMES = {
    "customers": "customers",
    "products": "products",
    "shop_orders": "orders",
    "order_items": "order_items",
}

LARGE_ORDER_AMOUNT = 1000

# Default statement of the ad-hoc SQL job: completed order volume per
# payment method, over the view names users type.
PAYMENT_MIX_STATEMENT = """
SELECT o.payment_method,
       COUNT(DISTINCT o.order_id) AS orders,
       COUNT(*) AS order_lines,
       SUM(i.quantity) AS units
FROM orders o JOIN order_items i ON i.order_id = o.order_id
WHERE o.status = 'Completed'
GROUP BY o.payment_method
"""


def customer_contacts(customers: DataFrame) -> DataFrame:
    """customer_id, first_name, city and total_spent of every customer row."""
    return select_columns(customers, ["customer_id", "first_name", "city", "total_spent"])


def large_orders(customers: DataFrame, orders: DataFrame, min_amount: float = LARGE_ORDER_AMOUNT) -> DataFrame:
    """Buyer names, date and amount of orders above ``min_amount``, largest first."""
    large = orders.where(F.col("total_amount") > min_amount).select("customer_id", "order_date", "total_amount")
    names = customers.select("customer_id", "first_name", "last_name")
    found = names.join(large, "customer_id").drop("customer_id")
    return found.orderBy(F.desc("total_amount"))


def customers_by_state(customers: DataFrame) -> DataFrame:
    """Customer rows per state (NULL is a group), largest first."""
    return customers.groupBy("state").agg(F.count("*").alias("customer_count")).orderBy(F.desc("customer_count"))


def avg_order_value_by_customer(orders: DataFrame) -> DataFrame:
    """Per customer over orders of every status: exact mean amount and row count."""
    per_customer = orders.groupBy("customer_id").agg(
        money_mean("total_amount").alias("avg_order_value"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    return per_customer.orderBy(F.col("avg_order_value").desc_nulls_last(), F.col("customer_id").asc_nulls_last())


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct non-NULL value (as text), ordered by value."""
    values = df.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("value"))
    return values.groupBy("value").agg(F.count(F.lit(1)).alias("count")).orderBy("value")


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table, all counted by one job."""
    shapes = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = shapes[0]
    for s in shapes[1:]:
        out = out.unionByName(s)
    return out


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register the tables as session views under the names users type."""
    for stored, df in tables.items():
        df.createOrReplaceTempView(VIEW_NAMES.get(stored, stored))


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], statement: str, args=None) -> DataFrame:
    """Register the tables as views and run a user's SQL statement lazily."""
    register_views(tables)
    return spark.sql(statement, args=args)


# --- jobs over a folder of stored tables ------------------------------------


def customer_contacts_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_contacts(read_table(spark, folder, "customers"))


def gold_tier_customers_job(
    spark: SparkSession,
    folder: str,
    column: str = "loyalty_tier",
    value: str = "Gold",
) -> DataFrame:
    return filter_equals(read_table(spark, folder, "customers"), column, value)


def completed_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return completed_orders(read_table(spark, folder, "shop_orders"))


def regex_search_job(
    spark: SparkSession,
    folder: str,
    column: str = "email",
    pattern: str = r"example\.net",
) -> DataFrame:
    return regex_search(read_table(spark, folder, "customers"), column, pattern)


def large_orders_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_retail_tables(spark, folder)
    return large_orders(t.customers, t.orders)


def value_counts_job(spark: SparkSession, folder: str, table: str = "shop_orders", column: str = "status") -> DataFrame:
    return value_counts(read_table(spark, folder, table), column)


def customers_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return customers_by_state(read_table(spark, folder, "customers"))


def avg_order_value_by_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    return avg_order_value_by_customer(read_table(spark, folder, "shop_orders"))


def table_shape_job(spark: SparkSession, folder: str) -> DataFrame:
    return table_shape({name: read_table(spark, folder, name) for name in TABLE_NAMES})


def sort_by_column_job(
    spark: SparkSession,
    folder: str,
    column: str = "total_spent",
    ascending: bool = True,
) -> DataFrame:
    return sort_by_column(read_table(spark, folder, "customers"), column, ascending)


def preview_rows_job(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return preview_rows(read_table(spark, folder, "order_items"), n)


def ad_hoc_sql_job(spark: SparkSession, folder: str, statement: str = PAYMENT_MIX_STATEMENT) -> DataFrame:
    return run_sql(spark, load_retail_tables(spark, folder).as_dict(), statement)


# --- reference SQL (DuckDB) -------------------------------------------------

CUSTOMER_CONTACTS_SQL = "SELECT customer_id, first_name, city, total_spent FROM customers"

GOLD_TIER_CUSTOMERS_SQL = "SELECT * FROM customers WHERE loyalty_tier = 'Gold'"

COMPLETED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE status = 'Completed'"

REGEX_SEARCH_SQL = r"SELECT * FROM customers WHERE regexp_matches(CAST(email AS VARCHAR), 'example\.net')"

LARGE_ORDERS_SQL = """
SELECT c.first_name, c.last_name, o.order_date, o.total_amount
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
WHERE o.total_amount > 1000
"""

VALUE_COUNTS_SQL = """
SELECT CAST(status AS VARCHAR) AS value, count(*) AS count FROM shop_orders
WHERE status IS NOT NULL GROUP BY 1 ORDER BY 1
"""

CUSTOMERS_BY_STATE_SQL = "SELECT state, count(*) AS customer_count FROM customers GROUP BY state"

AVG_ORDER_VALUE_BY_CUSTOMER_SQL = """
SELECT customer_id,
       (sum(CAST(round(total_amount * 100) AS BIGINT)) / 100) / count(total_amount) AS avg_order_value,
       count(*) AS total_orders
FROM shop_orders GROUP BY customer_id
"""

TABLE_SHAPE_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count, 10 AS column_count FROM customers
UNION ALL SELECT 'products', count(*), 10 FROM products
UNION ALL SELECT 'shop_orders', count(*), 10 FROM shop_orders
UNION ALL SELECT 'order_items', count(*), 6 FROM order_items
"""

SORT_BY_COLUMN_SQL = "SELECT * FROM customers ORDER BY total_spent ASC NULLS LAST"

AD_HOC_SQL_SQL = f"WITH orders AS (SELECT * FROM shop_orders) {PAYMENT_MIX_STATEMENT}"
