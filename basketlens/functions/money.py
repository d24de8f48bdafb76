"""Exact money arithmetic.

Money columns hold whole cents stored as doubles.  Summing doubles gives
results that depend on partitioning and task order, so the same job can
print different last digits on two runs.  These helpers turn each amount into
an integer number of cents, add integers (exact and order-independent), and
convert back to a double only at the end.  Everything stays inside Spark's
generated code: no Python runs per row.

What cents cannot hold (NaN, infinities, very large amounts, fractions of a
cent) is summed as a double beside them and added at the end.  That rest is
exactly zero for whole-cent amounts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_PER_UNIT = 100


def cents(col: Column | str) -> Column:
    """Whole cents of a money amount as bigint (NULL for NULL or NaN)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * CENTS_PER_UNIT).try_cast("long")


#: Amounts from here on are left to the rest, so that sums of cents cannot overflow.
LARGEST_IN_CENTS = 1e10


def _summed_cents(amount: Column) -> Column:
    return F.when(F.abs(amount) < LARGEST_IN_CENTS, cents(amount))


def cents_sum(amount: Column | str, weight: Column | None = None) -> Column:
    """Exact sum of the whole cents of all amounts; NULL when none has any."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(weighted(_summed_cents(c), weight))


def rest_sum(amount: Column | str, weight: Column | None = None) -> Column:
    """Sum of what `cents_sum` leaves out of each amount; NULL when every amount is NULL."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(weighted(F.coalesce(c - from_cents(_summed_cents(c)), c), weight))


def amount_of(cents_total: Column | str, rest_total: Column | str) -> Column:
    """The amount that a sum of cents and a sum of rests make together."""
    whole = F.col(cents_total) if isinstance(cents_total, str) else cents_total
    rest = F.col(rest_total) if isinstance(rest_total, str) else rest_total
    return F.coalesce(from_cents(whole), F.lit(0.0)) + rest


def from_cents(cents_col: Column) -> Column:
    """A bigint number of cents as a double amount."""
    return cents_col / F.lit(CENTS_PER_UNIT)


def weighted(col: Column, weight: Column | None) -> Column:
    """``col * weight``; a row standing for ``weight`` identical rows."""
    return col if weight is None else col * weight


def money_sum(col: Column | str, weight: Column | None = None) -> Column:
    """Exact sum of a money column as double; NULL when every value is NULL."""
    return amount_of(cents_sum(col, weight), rest_sum(col, weight))


def money_mean(col: Column | str, weight: Column | None = None) -> Column:
    """Exact sum divided by the count of non-NULL values; NULL when none."""
    c = F.col(col) if isinstance(col, str) else col
    return money_sum(c, weight) / F.sum(F.when(c.isNotNull(), weight if weight is not None else F.lit(1)))


def int_mean(col: Column | str, weight: Column | None = None) -> Column:
    """Mean of an integer column computed as exact sum / count."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(weighted(c.cast("long"), weight))
    n = F.sum(F.when(c.isNotNull(), weight if weight is not None else F.lit(1)))
    return total.cast("double") / n
