"""Shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.hot_keys import join_totals
from basketlens.sources.tables import read_table
from basketlens.staging import scratch_folder, staged

#: Rows that one task numbers at once, about.
NUMBERED_ROWS = 50_000


@dataclass(frozen=True)
class Groups:
    """Groups from the largest to the smallest: how many there are of each size."""

    sizes: np.ndarray
    counts: np.ndarray

    def __post_init__(self) -> None:
        object.__setattr__(self, "groups", np.concatenate([[0], np.cumsum(self.counts)]))
        object.__setattr__(self, "bytes", np.concatenate([[0], np.cumsum(self.sizes * self.counts)]))

    def before(self, place: int) -> int:
        """Bytes of all groups before the one at `place`."""
        run = min(int(np.searchsorted(self.groups, place, "right")) - 1, len(self.sizes) - 1)
        return int(self.bytes[run] + (place - self.groups[run]) * self.sizes[run])

    def reach(self, limit: int) -> int:
        """How many of the first groups fit into `limit` bytes."""
        if limit >= self.bytes[-1]:
            return int(self.groups[-1])
        run = int(np.searchsorted(self.bytes, limit, "right")) - 1
        return int(self.groups[run] + (limit - self.bytes[run]) // self.sizes[run])

    def fits(self, place: int, shards: int, capacity: int) -> bool:
        """Whether `shards` shards can take all groups from `place` on, each filled in turn."""
        for _ in range(shards):
            place = self.reach(self.before(place) + capacity)
        return place >= self.groups[-1]


def cuts(groups: Groups, shards: int) -> tuple[int, list[int]]:
    """The smallest feasible capacity, and the place of the first group of each shard but the first.

    Within that capacity, each cut is the one nearest to an even share of what is
    left, if the rest still fits behind it.
    """
    if not len(groups.sizes):
        return 0, [0] * (shards - 1)
    total = int(groups.bytes[-1])
    low, high = max(int(groups.sizes[0]), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if groups.fits(0, shards, middle) else (middle + 1, high)
    place, found = 0, []
    for left in range(shards - 1, 0, -1):
        start = groups.before(place)
        furthest = groups.reach(start + low)
        even = start + (total - start) / (left + 1)
        near = groups.reach(int(even))
        if near < furthest and groups.before(near + 1) - even < even - groups.before(near):
            near += 1
        place = near if place < near < furthest and groups.fits(near, left, low) else furthest
        found.append(place)
    return low, found


def _numbered(rows: DataFrame, group: str, total: int, order: list[Column]) -> DataFrame:
    """Add `place`, the number of each row within its `group`, from 0, in no telling order.

    Rows are numbered in many small parts of each group, dealt by `text_hash` and
    `spread`; each part starts where the last one ends. So a large group fills no task.
    """
    parts = 1 + total // NUMBERED_ROWS
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("text_hash", "spread"), F.lit(parts)))
    ahead = F.sum("count").over(Window.partitionBy(group).orderBy("part"))
    starts = dealt.groupBy(group, "part").count().select(group, "part", (ahead - F.col("count")).alias("start"))
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) - 1
    return (
        dealt.withColumn("within", within)
        .join(starts, [group, "part"])
        .withColumn("place", F.col("start") + F.col("within"))
        .drop("part", "start", "within")
    )


def shard_evenly(docs: DataFrame, shards: int, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Deal documents into `shards` shards whose largest is as small as it can be.

    Returns `row` (a struct of the columns in `keep`, by default all), `size` (the
    text's UTF-8 bytes plus 1), `text_crc32`, `shard` and `slot`, the row's number
    within its shard from 0. Equal texts form a group that stays in one shard; all
    null and empty texts are one group. Groups are ordered by size and cut where
    the smallest feasible shard capacity allows. A group larger than an even share
    fills a shard of its own. Repeated rows get slots of their own. An empty table
    gives an empty one.

    Only the number of groups of each size comes to the driver: at most the square
    root of twice the total bytes, however many rows there are.
    """
    columns = [F.col(f"`{name}`") for name in keep or docs.columns]
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(
        F.struct(*columns).alias("row"),
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    key = ["size", "text_crc32", "text_hash"]
    with scratch_folder(docs.sparkSession) as folder:
        groups = staged(rows.groupBy(*key).agg(F.count("*").alias("copies")).withColumn("bytes", F.expr("size * copies")), folder)
        runs = groups.groupBy("bytes").agg(F.count("*").alias("groups")).orderBy(F.desc("bytes")).toArrow()
        ordered = Groups(runs["bytes"].to_numpy(), runs["groups"].to_numpy())
        total_groups, total_rows = groups.agg(F.count("*"), F.coalesce(F.sum("copies"), F.lit(0))).first()

        # A cut lies before a size, or after so many groups of one size.
        shard, within = F.lit(0), F.lit(0)
        split_sizes = []
        for place in cuts(ordered, shards)[1]:
            run = int(np.searchsorted(ordered.groups, place, "right")) - 1
            size = int(ordered.sizes[run]) if run < len(ordered.sizes) else 0
            inner = place - int(ordered.groups[run])
            shard = shard + (F.col("bytes") < size).cast("int")
            within = within + ((F.col("bytes") == size) & (F.col("place") >= inner)).cast("int")
            split_sizes.append(size)
        split = F.col("bytes").isin(sorted(set(split_sizes)))
        placed = staged(
            groups.where(~split)
            .select(*key, "copies", shard.alias("shard"))
            .union(
                _numbered(groups.where(split).withColumn("spread", F.lit(0)), "bytes", total_groups, key).select(
                    *key, "copies", (shard + within).alias("shard")
                )
            ),
            folder,
        )
        dealt = staged(join_totals(rows, placed, key, "copies").drop("copies").withColumn("spread", F.xxhash64("row")))
    return _numbered(dealt, "shard", total_rows, ["text_hash", "spread"]).select(
        "row", "size", "text_crc32", "shard", F.col("place").alias("slot")
    )


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes of the stored documents."""
    dealt = shard_evenly(read_table(spark, folder, "documents"), 16, keep=["doc_id"])
    return dealt.select(
        "row.doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
