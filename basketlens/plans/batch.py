"""The retail batch job: read, check, build the analytic tables, write them.

Steps:

1. read customers.csv, products.csv, orders.csv and order_items.csv from the
   input folder against their declared schemas (no inference pass);
2. run the nine input checks as one job and log failures without stopping;
3. build customer_360, product_performance, sales_summary and
   customer_behavior;
4. write them under fixed names in the output folder:

   * ``customer_360_view_analysis.csv``
   * ``product_performance_<yyyyMMdd_HHmmss>.csv`` (named after ``as_of``)
   * ``sales_summary_partitioned/year=Y/month=M/sales_summary_year_Y_month_M.csv``
   * ``customer_behavior_analysis.parquet``
   * optionally ``quality_reports/``: the customer 360 quality report as JSON.

The CSV inputs are parsed once and staged as Parquet in a fresh folder
(under ``spark.checkpoint.dir`` when the session names one, else inside the
output folder), so checks and tables read only the columns they need, and
a lost executor recomputes from the staged files, never from the CSV.  Order
lines meet their orders once; the three sales tables start from that staged
join.  The staging folder is removed at the end.  Rows are counted while a
table is written; a table is persisted only if its top rows or its quality
report are wanted as well.  A rerun into the same folder replaces the outputs.  Run from the
command line with ``python -m basketlens.plans.batch``.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.dates import resolve_as_of
from basketlens.operators.joins import COPIES, weighted_completed_lines
from basketlens.operators.quality import quality_report
from basketlens.plans.customers import behavior_of_lines, customer_360, top_customers
from basketlens.plans.products import performance_of_lines, top_products
from basketlens.plans.quality import input_quality_suite
from basketlens.plans.sales import SALE_DATE, daily_cents_of_lines, recent_sales, summary_of_days, with_sale_date
from basketlens.schemas import CUSTOMERS_SCHEMA, ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA
from basketlens import filesystem as fsys
from basketlens.sinks.files import (
    snapshot_name,
    write_named_csv,
    write_named_parquet,
    write_partitioned_csv,
    write_quality_report,
)
from basketlens.sources.files import read_csv_with_schema

log = logging.getLogger(__name__)

# Input file names of the batch job and the tables they hold.
INPUT_FILES = {
    "customers": ("customers.csv", CUSTOMERS_SCHEMA),
    "products": ("products.csv", PRODUCTS_SCHEMA),
    "shop_orders": ("orders.csv", ORDERS_SCHEMA),
    "order_items": ("order_items.csv", ORDER_ITEMS_SCHEMA),
}

CUSTOMER_360_FILE = "customer_360_view_analysis.csv"
PRODUCT_PERFORMANCE_BASE = "product_performance"
SALES_SUMMARY_FOLDER = "sales_summary_partitioned"
SALES_SUMMARY_PREFIX = "sales_summary"
CUSTOMER_BEHAVIOR_FILE = "customer_behavior_analysis.parquet"
QUALITY_REPORT_FOLDER = "quality_reports"
QUALITY_REPORT_NAME = "customer_360_view"

MANIFEST_SCHEMA = "output string, path string, row_count bigint"
TOP_ROWS_SCHEMA = "list_name string, position int, item string, value double"

# Target bytes per shuffle partition when the command line sizes shuffles.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024


@dataclass
class BatchResult:
    """What a run produced: the output manifest, the input check rows and the closing lists.

    ``top_rows`` holds the top customers, top products and latest sales days,
    each list in its order, if they were asked for.
    """

    manifest: DataFrame
    checks: DataFrame
    top_rows: DataFrame | None = None


def read_inputs(spark: SparkSession, input_path: str, options=None) -> dict[str, DataFrame]:
    """The four CSV inputs read against their declared schemas."""
    return {
        name: read_csv_with_schema(spark, fsys.join(input_path, file_name), schema, options)
        for name, (file_name, schema) in INPUT_FILES.items()
    }


def work_parent(spark: SparkSession, output_path: str) -> str:
    """Where intermediate tables go: the shared checkpoint folder, else the output folder."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return shared or output_path


def concurrently(tasks: list) -> list:
    """Run independent Spark actions as concurrent jobs; results in task order."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def stage_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table once as Parquet under ``folder``, by concurrent jobs, and read it back.
    """
    paths = {name: fsys.join(folder, f"{name}.parquet") for name in tables}
    concurrently([lambda df=df, p=paths[name]: df.write.parquet(p) for name, df in tables.items()])
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def stage_completed_lines(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the completed order lines once, with what the sales tables need, and read them back."""
    from_orders = ["customer_id", "payment_method", SALE_DATE]
    from_lines = ["product_id", "quantity", "unit_price", "line_total", "discount_percent"]
    lines = weighted_completed_lines(with_sale_date(tables["shop_orders"]), tables["order_items"], from_orders)
    path = fsys.join(folder, "completed_lines.parquet")
    lines.select(*from_orders, *from_lines, COPIES).write.parquet(path)
    return spark.read.parquet(path)


def _write_counted(df: DataFrame, write, then=None) -> int:
    """Write a table and count the rows written; ``then``, if given, reads the same rows."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK) if then else df
    try:
        written = Observation()
        write(kept, written)
        if then:
            then(kept)
        return written.get["rows"]
    finally:
        if then:
            kept.unpersist()


def run_batch(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    as_of: _dt.datetime | str | None = None,
    generate_reports: bool = False,
    csv_options=None,
    list_top_rows: bool = False,
) -> BatchResult:
    """Run the whole batch job; returns the manifest (output, path, row_count).

    ``list_top_rows`` also returns the five best customers and products and the
    ten latest sales days, taken from the tables while they are written.
    """
    when = resolve_as_of(as_of)
    fsys.mkdirs(spark, output_path)
    with fsys.staging_folder(spark, work_parent(spark, output_path)) as work:
        tables = stage_tables(spark, read_inputs(spark, input_path, csv_options), work)
        checks_df, lines = concurrently(
            [lambda: _run_checks(spark, tables), lambda: stage_completed_lines(spark, tables, work)]
        )
        lists = {} if list_top_rows else None
        manifest = _build_and_write(tables, lines, output_path, when, generate_reports, lists)
    top_rows = None
    if lists is not None:
        rows = [
            (name, position, item, value)
            for name in ("customers", "products", "sales")
            for position, (item, value) in enumerate(lists[name], 1)
        ]
        top_rows = spark.createDataFrame(rows, TOP_ROWS_SCHEMA)
    return BatchResult(spark.createDataFrame(manifest, MANIFEST_SCHEMA), checks_df, top_rows)


def _run_checks(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The nine input checks in one job; failures are logged, never raised."""
    checks = input_quality_suite(tables)
    check_rows = checks.collect()
    for row in check_rows:
        if not row["passed"]:
            log.warning(
                "check %s on %s.%s failed: %s of %s rows",
                row["check"],
                row["table_name"],
                row["column_name"],
                row["failing_rows"],
                row["total_rows"],
            )
    return spark.createDataFrame(check_rows, checks.schema)


def _build_and_write(tables, lines, output_path, when, generate_reports, lists: dict | None) -> list:
    """Build and write the four tables (and the report) as concurrent jobs.

    ``lists``, if given, receives the closing lists as (item, value) rows.
    """
    customers, products, orders = tables["customers"], tables["products"], tables["shop_orders"]
    perf_name = snapshot_name(PRODUCT_PERFORMANCE_BASE, "csv", when)

    def listing(name: str, top, item, value: str):
        """What keeps a table's few top rows, in their order, if they are wanted."""

        def keep(table: DataFrame) -> None:
            lists[name] = [tuple(row) for row in top(table).select(item, value).collect()]

        return None if lists is None else keep

    def customer_view() -> list:
        keep_top = listing("customers", top_customers, "customer_id", "lifetime_value")

        def report_and_list(view: DataFrame) -> None:
            if keep_top:
                keep_top(view)
            if generate_reports:
                report = quality_report(view, QUALITY_REPORT_NAME, when)
                write_quality_report(report, output_path, QUALITY_REPORT_FOLDER)

        n = _write_counted(
            customer_360(customers, orders, when),
            lambda d, rows: write_named_csv(d, output_path, CUSTOMER_360_FILE, rows=rows),
            report_and_list if keep_top or generate_reports else None,
        )
        report_row = [("quality_report", QUALITY_REPORT_FOLDER, 1)] if generate_reports else []
        return [("customer_360", CUSTOMER_360_FILE, n), *report_row]

    def performance() -> list:
        n = _write_counted(
            performance_of_lines(products, lines),
            lambda d, rows: write_named_csv(d, output_path, perf_name, rows=rows),
            listing("products", top_products, "product_id", "revenue"),
        )
        return [("product_performance", perf_name, n)]

    def summary() -> list:
        daily = summary_of_days(daily_cents_of_lines(lines)).withColumns(
            {"year": F.col("order_year"), "month": F.col("order_month")}
        )
        day = F.make_date("order_year", "order_month", "order_day").cast("string")
        n = _write_counted(
            daily,
            lambda d, rows: write_partitioned_csv(
                d, fsys.join(output_path, SALES_SUMMARY_FOLDER), ["year", "month"], SALES_SUMMARY_PREFIX, rows=rows
            ),
            listing("sales", recent_sales, day, "total_revenue"),
        )
        return [("sales_summary", SALES_SUMMARY_FOLDER, n)]

    def behavior() -> list:
        n = _write_counted(
            behavior_of_lines(customers, lines, products),
            lambda d, rows: write_named_parquet(d, output_path, CUSTOMER_BEHAVIOR_FILE, rows=rows),
        )
        return [("customer_behavior", CUSTOMER_BEHAVIOR_FILE, n)]

    parts = concurrently([customer_view, performance, summary, behavior])
    rows = [row for part in parts for row in part]
    order = ["customer_360", "product_performance", "sales_summary", "customer_behavior", "quality_report"]
    return sorted(rows, key=lambda r: order.index(r[0]))


def shuffle_partitions_for(input_bytes: int, cores: int, target_bytes: int = SHUFFLE_PARTITION_BYTES) -> int:
    """Shuffle partitions so that each holds about ``target_bytes`` of input.

    Adaptive execution merges partitions that turn out small and splits
    skewed ones, but it cannot split partitions that are all too large, so
    the starting count must grow with the input.  Never fewer than twice
    the cores.
    """
    return max(2 * cores, -(-input_bytes // target_bytes))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Retail batch job")
    parser.add_argument("--input-path", required=True, help="folder holding the four CSV inputs")
    parser.add_argument("--output-path", required=True, help="folder for the outputs")
    parser.add_argument("--as-of", default=None, help="reporting instant, ISO format, UTC (default now)")
    parser.add_argument("--generate-reports", action="store_true", help="also save the quality report")
    parser.add_argument("--list-top-rows", action="store_true", help="also show top customers, products and latest days")
    parser.add_argument(
        "--single-line-csv",
        action="store_true",
        help="inputs hold no quoted line breaks, so large files may be split across tasks",
    )
    parser.add_argument("--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"])
    args = parser.parse_args(argv)
    logging.basicConfig(level=args.log_level)
    spark = SparkSession.builder.appName("basketlens-batch").getOrCreate()
    if not spark.sparkContext.getConf().contains("spark.sql.shuffle.partitions"):
        size = fsys.total_bytes(spark, args.input_path)
        partitions = shuffle_partitions_for(size, spark.sparkContext.defaultParallelism)
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        log.info("input is %s bytes; using %s shuffle partitions", size, partitions)
    try:
        csv_options = {"multiLine": "false"} if args.single_line_csv else None
        result = run_batch(
            spark,
            args.input_path,
            args.output_path,
            args.as_of,
            args.generate_reports,
            csv_options=csv_options,
            list_top_rows=args.list_top_rows,
        )
        result.checks.show(truncate=False)
        result.manifest.show(truncate=False)
        if result.top_rows is not None:
            result.top_rows.show(truncate=False)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
