"""Joins on keys of which a few may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than this part of all rows, so at most as many keys are.
FREQUENT = 1000


def join_totals(rows: DataFrame, totals: DataFrame, keys: str | list[str], count: str) -> DataFrame:
    """Inner-join `rows` with `totals`, which has one row for each value of the `keys`; null meets null.

    `count` is the column of `totals` that tells how many rows have the key. The
    frequent keys, fewer than FREQUENT by that definition, go to all executors;
    only rows of other keys are shuffled, so no task gets all rows of a frequent
    one. Both tables are read twice and should be staged.
    """
    total = totals.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * FREQUENT > total
    same = F.lit(True)
    for key in [keys] if isinstance(keys, str) else keys:
        totals = totals.withColumnRenamed(key, f"_{key}")
        same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    often, seldom = F.broadcast(totals.where(frequent)), totals.where(~frequent)
    joined = rows.join(often, same).union(rows.join(often, same, "left_anti").join(seldom, same))
    return joined.drop(*(name for name in totals.columns if name.startswith("_")))
