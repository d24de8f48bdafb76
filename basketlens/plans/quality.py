"""Quality checks of the retail inputs and reports on the analytic outputs.

``input_quality_suite`` is the batch job's gate: nine checks (NULL keys and
emails, duplicate keys, orphaned references) as twelve rows.  All checks
are unioned into one lazy plan, so one action computes the whole suite; a
failing check is reported, never raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.dates import DEFAULT_AS_OF
from basketlens.operators import quality as Q
from basketlens.operators.joins import orphan_rows
from basketlens.plans.customers import customer_360
from basketlens.sources.tables import load_retail_tables, read_table

NULL_THRESHOLD = 0.05

# The batch job's input checks: (table, columns) for NULLs, (table, key)
# for duplicate keys, and (child table, key, parent table) for orphans.
NULL_CHECKS = [
    ("customers", ["customer_id", "email"]),
    ("products", ["product_id", "price"]),
    ("shop_orders", ["order_id", "customer_id"]),
]
DUPLICATE_CHECKS = [
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("shop_orders", "order_id"),
]
ORPHAN_CHECKS = [
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
]

# Plausible value ranges of the catalogue; None leaves a side open.
PRODUCT_RANGES = {
    "price": (0, None),
    "cost": (0, None),
    "stock_quantity": (0, None),
    "weight": (0, 100),
}


def key_and_null_summary(df: DataFrame, key: str, null_columns: list[str]) -> DataFrame:
    """One row: total_rows, distinct key values (NULL as one) and NULLs per column.

    A single aggregation by the key serves both checks: the group sizes sum
    to the row count, the groups are the distinct keys, and NULL counts are
    summed over groups.  Partial aggregation keeps hot keys map-side.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(null_columns)],
    )
    zero = F.lit(0).cast("long")
    return per_key.agg(
        F.coalesce(F.sum("_n"), zero).alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.coalesce(F.sum(f"_z{i}"), zero).alias(f"_z{i}") for i in range(len(null_columns))],
    )


def _table_checks(df: DataFrame, table: str, key: str | None, null_columns: list[str], threshold: float) -> DataFrame:
    """NULL rows (one per column) and, with a key, the duplicate row of one table."""
    if key is None:
        counts = Q.null_counts(df, null_columns)
        return counts.select(
            F.lit("nulls").alias("check"),
            F.lit(table).alias("table_name"),
            "column_name",
            F.col("null_count").alias("failing_rows"),
            "total_rows",
            Q.null_share_passes(F.col("null_count"), F.col("total_rows"), threshold).alias("passed"),
        )
    summary = key_and_null_summary(df, key, null_columns)
    rows = [
        F.struct(
            F.lit("nulls").alias("check"),
            F.lit(c).alias("column_name"),
            F.col(f"_z{i}").alias("failing_rows"),
            Q.null_share_passes(F.col(f"_z{i}"), F.col("total_rows"), threshold).alias("passed"),
        )
        for i, c in enumerate(null_columns)
    ]
    surplus = F.col("total_rows") - F.col("distinct_rows")
    rows.append(
        F.struct(
            F.lit("duplicates").alias("check"),
            F.lit(key).alias("column_name"),
            surplus.alias("failing_rows"),
            (surplus == 0).alias("passed"),
        )
    )
    return summary.select("total_rows", F.inline(F.array(*rows))).select(
        "check",
        F.lit(table).alias("table_name"),
        "column_name",
        "failing_rows",
        "total_rows",
        "passed",
    )


def input_quality_suite(tables: dict[str, DataFrame], threshold: float = NULL_THRESHOLD) -> DataFrame:
    """Twelve check rows over the four inputs, computed by one action.

    A table with both NULL checks and a duplicate-key check is aggregated
    once by its key for all of them.
    """
    keys = dict(DUPLICATE_CHECKS)
    nulls = dict(NULL_CHECKS)
    parts = [
        _table_checks(tables[table], table, keys.get(table), nulls.get(table, []), threshold)
        for table in dict.fromkeys([t for t, _ in NULL_CHECKS] + [t for t, _ in DUPLICATE_CHECKS])
    ]
    for child, key, parent in ORPHAN_CHECKS:
        ref = Q.check_referential_integrity(tables[child], tables[parent], key)
        parts.append(
            ref.select(
                F.lit("orphans").alias("check"),
                F.lit(child).alias("table_name"),
                F.lit(key).alias("column_name"),
                F.col("orphaned_records").alias("failing_rows"),
                F.col("total_records").alias("total_rows"),
                "passed",
            )
        )
    suite = parts[0]
    for p in parts[1:]:
        suite = suite.unionByName(p)
    return suite


def customer_360_quality_report(customers: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quality report of the customer 360 view, named ``customer_360_view``."""
    return Q.quality_report(customer_360(customers, orders, as_of), "customer_360_view", as_of)


# --- jobs over a folder of stored tables ------------------------------------


def input_quality_suite_job(spark: SparkSession, folder: str) -> DataFrame:
    return input_quality_suite(load_retail_tables(spark, folder).as_dict())


def customer_360_quality_report_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_retail_tables(spark, folder)
    return customer_360_quality_report(t.customers, t.orders, as_of)


def dq_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_nulls(read_table(spark, folder, "customers"), None, NULL_THRESHOLD)


def dq_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_duplicates(read_table(spark, folder, "order_items"), ["order_id", "product_id"])


def dq_duplicate_samples_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_samples(read_table(spark, folder, "shop_orders"), ["order_id"])


def dq_freshness_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Q.check_freshness(read_table(spark, folder, "shop_orders"), "order_date", 30, as_of)


def dq_value_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_value_ranges(read_table(spark, folder, "products"), PRODUCT_RANGES)


def dq_referential_integrity_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_retail_tables(spark, folder)
    return Q.check_referential_integrity(t.order_items, t.orders, "order_id")


def orphan_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_retail_tables(spark, folder)
    return orphan_rows(t.order_items, t.products, "product_id")


def dq_column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.column_profile(read_table(spark, folder, "products"))


def dq_column_profile_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.column_profile(read_table(spark, folder, "products"), approximate=True)


def duplicate_row_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.repeated_rows(read_table(spark, folder, "order_items"))


def dq_report_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Q.quality_report(read_table(spark, folder, "order_items"), "order_items", as_of)


# --- reference SQL (DuckDB) -------------------------------------------------


def _nulls_sql(table: str, column: str) -> str:
    return f"""
    SELECT 'nulls' AS "check", '{table}' AS table_name, '{column}' AS column_name,
           count(*) FILTER (WHERE {column} IS NULL) AS failing_rows, count(*) AS total_rows,
           CASE WHEN count(*) = 0 THEN TRUE
                ELSE count(*) FILTER (WHERE {column} IS NULL) / count(*) <= {NULL_THRESHOLD} END AS passed
    FROM {table}"""


def _duplicates_sql(table: str, key: str) -> str:
    return f"""
    SELECT 'duplicates', '{table}', '{key}', count(*) - count(DISTINCT {key}) - max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END),
           count(*), count(*) - count(DISTINCT {key}) - max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) = 0
    FROM {table}"""


def _orphans_sql(child: str, key: str, parent: str) -> str:
    return f"""
    SELECT 'orphans', '{child}', '{key}',
           count(*) FILTER (WHERE {key} IS NULL OR {key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)),
           count(*),
           count(*) FILTER (WHERE {key} IS NULL OR {key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) = 0
    FROM {child}"""


INPUT_QUALITY_SUITE_SQL = "\nUNION ALL".join(
    [_nulls_sql(t, c) for t, cols in NULL_CHECKS for c in cols]
    + [_duplicates_sql(t, k) for t, k in DUPLICATE_CHECKS]
    + [_orphans_sql(c, k, p) for c, k, p in ORPHAN_CHECKS]
)

CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone",
    "city", "state", "registration_date", "loyalty_tier", "total_spent",
]

DQ_NULLS_SQL = "\nUNION ALL".join(
    f"""
    SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
           CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) / count(*) * 100 ELSE 0.0 END
               AS null_percentage,
           CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) / count(*) <= 0.05 ELSE TRUE END AS passed
    FROM customers"""
    for c in CUSTOMER_COLUMNS
)

DQ_DUPLICATES_SQL = """
WITH k AS (SELECT order_id, product_id, count(*) AS n FROM order_items GROUP BY order_id, product_id)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_count,
       CASE WHEN coalesce(sum(n), 0) > 0 THEN (coalesce(sum(n), 0) - count(*)) / coalesce(sum(n), 0) * 100
            ELSE 0.0 END AS duplicate_percentage,
       coalesce(sum(n), 0) - count(*) = 0 AS passed
FROM k
"""

DQ_DUPLICATE_SAMPLES_SQL = """
SELECT order_id, count(*) AS count FROM shop_orders GROUP BY order_id HAVING count(*) > 1
ORDER BY count DESC, order_id ASC NULLS FIRST LIMIT 10
"""

DQ_FRESHNESS_SQL = """
SELECT min(order_date) AS min_date, max(order_date) AS max_date,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(max(order_date))) / 86400000000) AS BIGINT)
           AS days_old,
       30 AS max_days_allowed,
       coalesce(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(max(order_date))) / 86400000000) <= 30,
                FALSE) AS passed
FROM shop_orders
"""

DQ_VALUE_RANGES_SQL = """
SELECT 'price' AS column_name, count(*) FILTER (WHERE price < 0) AS out_of_range_count,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE price < 0) / count(*) * 100 ELSE 0.0 END
           AS out_of_range_percentage,
       CAST(0 AS DOUBLE) AS expected_min, CAST(NULL AS DOUBLE) AS expected_max,
       count(*) FILTER (WHERE price < 0) = 0 AS passed
FROM products
UNION ALL
SELECT 'cost', count(*) FILTER (WHERE cost < 0),
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE cost < 0) / count(*) * 100 ELSE 0.0 END,
       CAST(0 AS DOUBLE), NULL, count(*) FILTER (WHERE cost < 0) = 0
FROM products
UNION ALL
SELECT 'stock_quantity', count(*) FILTER (WHERE stock_quantity < 0),
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE stock_quantity < 0) / count(*) * 100 ELSE 0.0 END,
       CAST(0 AS DOUBLE), NULL, count(*) FILTER (WHERE stock_quantity < 0) = 0
FROM products
UNION ALL
SELECT 'weight', count(*) FILTER (WHERE weight < 0 OR weight > 100),
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE weight < 0 OR weight > 100) / count(*) * 100 ELSE 0.0 END,
       CAST(0 AS DOUBLE), CAST(100 AS DOUBLE), count(*) FILTER (WHERE weight < 0 OR weight > 100) = 0
FROM products
"""

DQ_REFERENTIAL_INTEGRITY_SQL = """
SELECT count(*) AS total_records,
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders)) AS orphaned_records,
       CASE WHEN count(*) > 0 THEN
           count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders)) / count(*) * 100
       ELSE 0.0 END AS orphaned_percentage,
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders)) = 0 AS passed
FROM order_items
"""

DUPLICATE_ROW_REPORT_SQL = """
SELECT *, count(*) AS count FROM order_items GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_ROWS_SQL = """
SELECT * FROM order_items i
WHERE i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""

PRODUCT_PROFILE_COLUMNS = [
    ("product_id", "string"), ("product_name", "string"), ("category", "string"), ("brand", "string"),
    ("price", "double"), ("cost", "double"), ("stock_quantity", "int"), ("supplier_id", "string"),
    ("weight", "double"), ("is_active", "boolean"),
]


def _profile_sql(name: str, dtype: str) -> str:
    numeric = dtype in ("double", "float", "int", "bigint")
    stats = (
        f"CAST(min({name}) AS DOUBLE), CAST(max({name}) AS DOUBLE), round(avg({name}), 6), "
        f"round(stddev_samp({name}), 6)"
        if numeric
        else "CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)"
    )
    return f"""
    SELECT '{name}' AS column_name, '{dtype}' AS data_type,
           count(DISTINCT {name}) + max(CASE WHEN {name} IS NULL THEN 1 ELSE 0 END) AS distinct_count,
           count(*) FILTER (WHERE {name} IS NULL) AS null_count, {stats}
    FROM products"""


DQ_COLUMN_PROFILE_SQL = "\nUNION ALL".join(_profile_sql(n, t) for n, t in PRODUCT_PROFILE_COLUMNS)
