"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from basketlens.staging import scratch_folder, staged


def _relink_larger(edges: DataFrame, folder: str) -> DataFrame:
    """Point the larger neighbours of each node at the smallest node around it.

    One node can have very many neighbours. The smallest ones are written first:
    joined from files, Spark splits the rows of such a node over several tasks.
    """
    both = edges.union(edges.select("neighbour", "node"))
    lowest = staged(both.groupBy("node").agg(F.least("node", F.min("neighbour")).alias("lowest")), folder)
    return (
        both.where("neighbour > node")
        .join(lowest, "node")
        .select(F.col("neighbour").alias("node"), F.col("lowest").alias("neighbour"))
        .distinct()
    )


def _relink_smaller(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    moved = edges.join(lowest, "node").select("neighbour", "lowest").where("neighbour > lowest")
    return lowest.union(moved).toDF("node", "neighbour").distinct()


def _fingerprint(edges: DataFrame) -> Row:
    return edges.select(F.count("*"), F.sum(F.xxhash64("node", "neighbour") % (1 << 30))).first()


def connected_components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """Return (node, component) for every linked node; component is its smallest member.

    `links` has two columns of numbers or texts in any order, repeats allowed. Each
    round relinks nodes to smaller ones until every component is a star around
    its smallest node; rounds grow with the logarithm of the longest chain. The
    result is staged in `folder`, by default the shared one.
    """
    left, right = (F.col(name) for name in links.columns)
    numbered = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("neighbour"))
    with scratch_folder(links.sparkSession) as rounds:
        edges = staged(numbered.where("node > neighbour").distinct(), rounds)
        before, now = None, _fingerprint(edges)
        while now != before:
            edges = staged(_relink_smaller(_relink_larger(edges, rounds)), rounds)
            before, now = now, _fingerprint(edges)
        stars = edges.select("node", F.col("neighbour").alias("component"))
        return staged(stars.union(stars.select("component", "component").distinct()), folder)
