"""Joins between order lines, orders and products.

Two shapes are offered:

* *Row joins* (``completed_lines``, ``purchase_lines``) return one row per
  matching combination, exactly as an inner join does.  Use them when the
  rows themselves are the output.
* *Weighted joins* (``weighted_completed_lines``) are for aggregates.  The
  order and product sides are first collapsed to one row per distinct
  combination of the columns needed, with a ``copies`` count.  Each line then
  meets at most a few rows, and sums are taken as ``value * copies``.  The
  result equals the row join's aggregate exactly, but a key repeated
  millions of times never multiplies rows in a shuffle, and the collapse is a
  map-side partial aggregation.

Join algorithms are otherwise left to Spark: adaptive execution broadcasts
the catalogue side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and splits skewed sort-merge
partitions (a product on a tenth of all lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.filters import completed_orders

COPIES = "copies"

# The collapsed order side grows with order volume.  Adaptive execution
# would broadcast it whenever a small run makes it fit under the threshold,
# collecting it through the driver first, which costs more than the shuffle
# it saves; at volume it is never broadcast anyway.  So it always meets the
# lines in a sort-merge join, which spills and splits skewed partitions.
ORDER_SIDE_JOIN = "merge"


def collapse_copies(df: DataFrame, keys: Sequence[str], name: str = COPIES) -> DataFrame:
    """One row per distinct value of ``keys`` with the number of rows it had."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def completed_lines(orders: DataFrame, order_items: DataFrame, order_columns: Sequence[str] = ()) -> DataFrame:
    """Order lines paired with every ``Completed`` order row of equal order_id.

    A repeated order row repeats its lines; lines of unknown orders drop out.
    """
    cols = ["order_id", *order_columns]
    return order_items.join(completed_orders(orders).select(*cols).hint(ORDER_SIDE_JOIN), "order_id", "inner")


def purchase_lines(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Completed lines with buyer, date and payment, and product category and brand.

    One row per (line, completed order row, product row) combination; lines
    whose order or product is unknown drop out.
    """
    lines = completed_lines(orders, order_items, ["customer_id", "order_date", "payment_method"])
    joined = lines.join(products.select("product_id", "category", "brand"), "product_id", "inner")
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "payment_method",
        "product_id",
        "category",
        "brand",
        "quantity",
        "unit_price",
        "line_total",
        "discount_percent",
    )


def weighted_completed_lines(
    orders: DataFrame,
    order_items: DataFrame,
    order_columns: Sequence[str] = (),
    products: DataFrame | None = None,
    product_columns: Sequence[str] = (),
) -> DataFrame:
    """Completed lines with a ``copies`` weight instead of repeated rows.

    ``order_columns`` are kept from the orders (derive any extra column on
    the orders beforehand).  With ``products`` given, lines are also matched
    to products on product_id (unknown products drop out) and
    ``product_columns`` kept.  ``copies`` is the number of joined row
    combinations the output row stands for.
    """
    order_side = collapse_copies(completed_orders(orders), ["order_id", *order_columns], "order_copies")
    lines = order_items.join(order_side.hint(ORDER_SIDE_JOIN), "order_id", "inner")
    lines = lines.withColumnRenamed("order_copies", COPIES)
    return lines if products is None else match_products(lines, products, product_columns)


def match_products(lines: DataFrame, products: DataFrame, product_columns: Sequence[str] = ()) -> DataFrame:
    """Weighted lines of known products with ``product_columns``; repeated products raise the weight."""
    product_side = collapse_copies(products, ["product_id", *product_columns], "product_copies")
    matched = lines.join(product_side, "product_id", "inner")
    return matched.withColumn(COPIES, F.col(COPIES) * F.col("product_copies")).drop("product_copies")


def enrich_dimension(dimension: DataFrame, metrics: DataFrame, key: str, strategy: str | None = None) -> DataFrame:
    """Attach per-key metrics to every dimension row, keeping rows without any.

    Metrics are not zero-filled: a member with no activity gets NULLs.
    ``strategy`` is an optional join hint for the metrics side, such as
    ``"merge"`` for metrics that grow with data volume (per customer).
    """
    side = metrics.hint(strategy) if strategy else metrics
    return dimension.join(side, key, "left")


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key is NULL or matches no parent key.

    A left anti join: repeated parent keys change nothing and the output
    keeps the child's columns and repeats.
    """
    return child.join(parent.select(key), key, "left_anti").select(*child.columns)
