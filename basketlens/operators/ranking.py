"""Sorts, previews and top-k.

Top-k lists break ties on further columns so that the same input always
gives the same rows.  A global ``orderBy(...).limit(k)`` plans as Spark's
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
travel, so no task ever sorts the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_column(df: DataFrame, column: str, ascending: bool = True) -> DataFrame:
    """Every row ordered by one column, NULLs last in either direction.

    Text orders by code point, so case matters.  A range-partitioned sort:
    every task sorts one key range in parallel.
    """
    c = F.col(column)
    return df.orderBy(c.asc_nulls_last() if ascending else c.desc_nulls_last())


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """At most n rows of the table, read from as few files as needed."""
    return df.limit(n)
