"""The four retail tables as DataFrames.

Tables are stored one per name under a folder, as ``<name>.parquet`` (a file
or a folder of part files).  Reading is lazy: no job starts until an action,
and Catalyst pushes column pruning and filters into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("customers", "products", "shop_orders", "order_items")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table by name, with its stored schema."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class RetailTables:
    """The four inputs of the analytic tables."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "shop_orders": self.orders,
            "order_items": self.order_items,
        }


def load_retail_tables(spark: SparkSession, folder: str) -> RetailTables:
    """Lazily open customers, products, shop_orders and order_items."""
    return RetailTables(
        customers=read_table(spark, folder, "customers"),
        products=read_table(spark, folder, "products"),
        orders=read_table(spark, folder, "shop_orders"),
        order_items=read_table(spark, folder, "order_items"),
    )
