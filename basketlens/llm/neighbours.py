"""Approximate nearest neighbours over learned partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.sources.tables import read_table
from basketlens.staging import staged

#: Vectors that the partitions are learned from, at most.
SAMPLE = 8_000
#: Vectors of a partition, about, and the fewest and most partitions. The sample can teach no more.
PARTITION_ROWS, FEWEST_PARTITIONS, MOST_PARTITIONS = 2_000, 16, 256
#: Neighbours of a vector in the graph, and how far a partition may exceed the mean size.
LINKS, BALANCE = 16, 1.05
#: Share of their neighbours that vectors held out from teaching have to find, and which part of the sample these are.
RECALL, HELD_OUT = 0.95, 8
#: Vectors, and queries, that a task compares at once.
BLOCK = 4_096
HIDDEN, STEPS, RATE = 128, 300, 0.01


def neighbour_graph(vectors: np.ndarray) -> np.ndarray:
    """For each vector, the rows of the others with the largest inner products."""
    links = np.empty((len(vectors), LINKS), np.int64)
    for start in range(0, len(vectors), 250):
        products = vectors[start : start + 250] @ vectors.T
        products[np.arange(len(products)), start + np.arange(len(products))] = -np.inf
        # Copied into `links`: a slice would keep the whole order of all vectors in memory.
        links[start : start + 250] = np.argpartition(-products, LINKS, axis=1)[:, :LINKS]
    return links


def balanced_partition(vectors: np.ndarray, links: np.ndarray, parts: int) -> np.ndarray:
    """Split the graph into parts of nearly one size with few links between them.

    Halving along the direction of largest spread gives the first parts. Then
    vectors move to where most of their neighbours are, as long as there is room.
    """
    labels = np.zeros(len(vectors), np.int64)
    groups = [(np.arange(len(vectors)), 0, parts)]
    while groups:
        rows, first, count = groups.pop()
        if count == 1:
            labels[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        rows = rows[np.argsort(centred @ axis, kind="stable")]
        cut = len(rows) * (count // 2) // count
        groups += [(rows[:cut], first, count // 2), (rows[cut:], first + count // 2, count - count // 2)]
    room = int(np.ceil(len(vectors) / parts * BALANCE))
    sizes = np.bincount(labels, minlength=parts)
    for _ in range(10):
        near = _shares(labels, links, parts)
        gain = near.max(axis=1) - near[np.arange(len(labels)), labels]
        moved = 0
        for row in np.argsort(-gain, kind="stable")[: (gain > 0).sum()].tolist():
            best = int(near[row].argmax())
            if sizes[best] < room:
                sizes[labels[row]] -= 1
                sizes[best] += 1
                labels[row] = best
                moved += 1
        if not moved:
            break
    return labels


def _shares(labels: np.ndarray, links: np.ndarray, parts: int) -> np.ndarray:
    """Which share of each vector's neighbours lies in each part."""
    codes = np.arange(len(links))[:, None] * parts + labels[links]
    return np.bincount(codes.ravel(), minlength=len(links) * parts).reshape(-1, parts) / links.shape[1]


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that tells where a vector's neighbours are.

    `bias` moves vectors out of partitions that would become too large. A query goes
    to its most probable partitions until these have the probability `coverage`.
    """

    weights: list[np.ndarray]
    bias: np.ndarray
    coverage: float

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return _forward(_unit(vectors), self.weights)[1]

    def partition(self, vectors: np.ndarray) -> np.ndarray:
        """The one partition in which each vector is stored."""
        return (np.log(self.probabilities(vectors) + 1e-30) + self.bias).argmax(axis=1)

    def routes(self, vectors: np.ndarray, stored: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(vector, partition) of all partitions to search; they hold more than `count` vectors if there are so many."""
        chances = self.probabilities(vectors)
        order = np.argsort(-chances, axis=1, kind="stable")
        held = np.cumsum(stored[order], axis=1) - stored[order]
        query, place = np.nonzero((_ahead(chances, order) <= self.coverage) | (held <= count))
        return query, order[query, place]


def _ahead(chances: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The probability of all partitions before each one in `order`."""
    own = np.take_along_axis(chances, order, axis=1)
    return np.cumsum(own, axis=1) - own


def _levelling(chances: np.ndarray) -> np.ndarray:
    """What to add to the logarithms of the chances so that the largest ones fall evenly over all partitions."""
    logs = np.log(chances + 1e-30)
    bias, best, least = np.zeros(chances.shape[1]), np.zeros(chances.shape[1]), np.inf
    for step in range(300):
        sizes = np.bincount((logs + bias).argmax(axis=1), minlength=len(bias))
        if sizes.max() < least:
            best, least = bias, sizes.max()
        bias = bias - np.log((sizes + 1) / (sizes.mean() + 1)) / (2 + step / 10)
    return best


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _forward(rows: np.ndarray, weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(rows @ weights[0] + weights[1], 0)
    out = hidden @ weights[2] + weights[3]
    out = np.exp(out - out.max(axis=1, keepdims=True))
    return hidden, out / out.sum(axis=1, keepdims=True)


def learn(vectors: np.ndarray, parts: int) -> Router:
    """Partition the neighbour graph of a sample and teach a classifier the neighbours' parts.

    A part of the sample is held out. Where its neighbours are stored decides how
    far down the list of probable partitions a query has to go.
    """
    if parts == 1 or len(vectors) <= HELD_OUT * LINKS:
        size = vectors.shape[1]
        return Router([np.zeros((size, 1)), np.zeros(1), np.zeros((1, parts)), np.zeros(parts)], np.zeros(parts), 1.0)
    links = neighbour_graph(vectors)
    target = _shares(balanced_partition(vectors, links, parts), links, parts)
    held_out = np.arange(len(vectors)) % HELD_OUT == 0
    weights = _taught(vectors[~held_out], target[~held_out])
    chances = _forward(_unit(vectors), weights)[1]
    router = Router(weights, _levelling(chances), 1.0)
    stored = router.partition(vectors)
    order = np.argsort(-chances[held_out], axis=1, kind="stable")
    ahead = np.empty_like(order, float)
    np.put_along_axis(ahead, order, _ahead(chances[held_out], order), axis=1)
    needed = np.take_along_axis(ahead, stored[links[held_out]], axis=1)
    return replace(router, coverage=float(np.quantile(needed, RECALL)))


def _taught(vectors: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Weights of a network that predicts the shares `target` from the directions of the vectors."""
    size, parts = vectors.shape[1], target.shape[1]
    rows, random = _unit(vectors), np.random.default_rng(2)
    weights = [
        random.normal(0, np.sqrt(2 / size) * 2, (size, HIDDEN)),
        np.zeros(HIDDEN),
        random.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, parts)),
        np.zeros(parts),
    ]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        part = random.permutation(len(rows))[:2000]
        hidden, out = _forward(rows[part], weights)
        slope = (out - target[part]) / len(part)
        back = (slope @ weights[2].T) * (hidden > 0)
        for number, change in enumerate([rows[part].T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(axis=0)]):
            first[number] = 0.9 * first[number] + 0.1 * change
            second[number] = 0.99 * second[number] + 0.01 * change**2
            move = first[number] / (1 - 0.9**step) / (np.sqrt(second[number] / (1 - 0.99**step)) + 1e-8)
            weights[number] = weights[number] - RATE * move
    return weights


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _nearest(count: int):
    def nearest(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        columns = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(vectors):
            ids = vectors["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, values = ids[order], _matrix(vectors["vector"].combine_chunks())[order]
            asked = _matrix(queries["vector"].combine_chunks())
            for start in range(0, len(asked), 256):
                own = queries["id"].to_numpy()[start : start + 256]
                # Not a matrix product: equal vectors must get equal sums wherever they stand.
                scores = np.einsum("qd,vd->qv", asked[start : start + 256], values)
                for query, row in zip(own.tolist(), scores, strict=True):
                    row[ids == query] = -np.inf
                    enough = np.partition(row, -count)[-count] if len(row) > count else -np.inf
                    found = np.flatnonzero((row >= enough) & (row > -np.inf))
                    found = found[np.argsort(-row[found], kind="stable")][:count]
                    columns["query_id"].append(np.full(len(found), query))
                    columns["vec_id"].append(ids[found])
                    columns["score"].append(row[found])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([*parts, np.empty(0, kinds[name])]).astype(kinds[name]) for name, parts in columns.items()})

    return nearest


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Find the `count` vectors with the largest inner product for each query.

    Returns (query_id, rank, vec_id, score), ties by smaller number. Both tables
    have a number and an array column; a vector is no neighbour of the query of
    its own number. Vectors that are null, all zero, or hold a null or non-finite
    component take no part, nor do those without a number or of another length
    than most. Repeated queries count once.

    A sample teaches the partitions. Every vector is stored in one of them, the most
    probable that does not grow too large. A query is compared with all vectors of
    several partitions: the most probable ones, as many as held-out vectors of the
    sample need to find RECALL of their neighbours, and until they hold as many
    vectors as asked for. How many that are depends on the data: vectors spread
    evenly in all directions need most partitions. Large partitions, such as those
    with a vector that very many rows repeat, and their queries are dealt out in blocks.
    """

    def usable(table: DataFrame) -> DataFrame:
        return table.select(
            F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
        ).where(
            F.col("id").isNotNull()
            & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
            & F.exists("vector", lambda x: x != 0)
        )

    rows, asked = usable(vectors), usable(queries).dropDuplicates(["id"])
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    if not lengths:
        return rows.select("id", F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).toDF(
            "query_id", "rank", "vec_id", "score"
        )
    size, total = lengths[0]
    rows, asked = rows.where(F.size("vector") == size), asked.where(F.size("vector") == size)
    parts = min(MOST_PARTITIONS, max(FEWEST_PARTITIONS, total // PARTITION_ROWS))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    router = learn(_matrix(sample["vector"].combine_chunks()), parts)

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = router.partition(_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], ["id", "vector", "part"])

    index = staged(rows.mapInArrow(placed, "id long, vector array<double>, part long"))
    stored = np.zeros(parts, np.int64)
    for part, rows_there in index.groupBy("part").count().collect():
        stored[part] = rows_there

    def routed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, part = router.routes(_matrix(batch.column("vector")), stored, count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(query)), batch.column("vector").take(pa.array(query)), pa.array(part)],
                ["id", "vector", "part"],
            )

    sent = staged(asked.mapInArrow(routed, "id long, vector array<double>, part long"))
    grid = (
        index.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        .join(sent.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks")), "part")
    )

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        return (
            table.join(grid, "part")
            .withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .groupBy("part", "blocks", "query_blocks")
        )

    found = dealt(sent, "query_blocks", "blocks").cogroup(dealt(index, "blocks", "query_blocks")).applyInArrow(
        _nearest(count), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth stored embedding among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)
