"""Row filters and projections.

All comparisons are exact: case, spaces and Unicode variants make different
values, and NULL never matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketlens.functions.dates import utc_date_of

COMPLETED = "Completed"
CANCELLED = "Cancelled"


def select_columns(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Keep the named columns in order; a mapping renames ``old -> new``."""
    if isinstance(columns, Mapping):
        return df.select([F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the value exactly (NULL never matches)."""
    return df.where(F.col(column) == F.lit(value))


def completed_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``Completed``."""
    return filter_equals(orders, "status", COMPLETED)


def not_cancelled_orders(orders: DataFrame) -> DataFrame:
    """Orders with a status other than exactly ``Cancelled`` (NULL dropped)."""
    return orders.where(F.col("status") != F.lit(CANCELLED))


def regex_search(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose value, cast to text, contains a match of a Java regex.

    Matching is case-sensitive and unanchored; NULL never matches.
    """
    return df.where(F.col(column).cast("string").rlike(pattern))


def derive_line_value(
    df: DataFrame,
    price: str = "price",
    quantity: str = "quantity",
    date: str = "date",
) -> DataFrame:
    """Add ``total_value`` = price * quantity and ``year`` and ``month`` of a date.

    The date may be a date, a timestamp (its UTC day counts) or text such
    as ``2024-01-15``; text that is not a date gives NULL year and month
    instead of failing.
    """
    if isinstance(df.schema[date].dataType, StringType):
        day = F.col(date).try_cast("date")
    else:
        day = utc_date_of(df, date)
    return df.withColumns(
        {
            "total_value": F.col(price) * F.col(quantity),
            "year": F.year(day),
            "month": F.month(day),
        }
    )
