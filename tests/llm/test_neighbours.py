"""Recall of the neighbour search against a full comparison."""

from __future__ import annotations

import tracemalloc

import numpy as np

from basketlens.llm.neighbours import LINKS, learn, nearest_neighbours, neighbour_graph

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_with_partitions_and_a_hot_vector(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 16))
    vectors = (centres[random.integers(0, 12, 9000)] + random.normal(size=(9000, 16)) * 0.4).astype(np.float32)
    vectors[3000:6000] = vectors[3000]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found: dict[int, list[int]] = {}
    for row in nearest_neighbours(table, table.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    shared = 0
    for query in range(0, 9000, 100):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores = np.round(scores, 9)
        scores[query] = -np.inf
        shared += len(set(found[query]) & set(np.argsort(-scores, kind="stable")[:10].tolist()))
    assert shared / 900 >= 0.9


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0])]
    rows += [(6, [None, 1.0]), (7, [float("inf"), 1.0]), (None, [1.0, 1.0]), (8, [1.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(table, table, 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [
        (0, 1, 2.0), (0, 2, 2.0), (1, 2, 4.0), (1, 0, 2.0), (2, 1, 4.0), (2, 0, 2.0)
    ]
    assert nearest_neighbours(table.limit(0), table, 5).count() == 0


def test_partitions_prune_grouped_vectors():
    """Made-up vectors in 200 loose groups: few are read, most neighbours found, no partition is large."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(200, 32))
    vectors = centres[random.integers(0, 200, 30_000)] + random.normal(size=(30_000, 32)) * 0.3
    router = learn(vectors[:8000], 64)
    place = router.partition(vectors)
    stored = np.bincount(place, minlength=64)
    assert stored.max() <= 2 * stored.mean()
    asked = np.arange(8000, 30_000, 50)
    products = vectors[asked] @ vectors.T
    products[np.arange(len(asked)), asked] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, :20]
    query, part = router.routes(vectors[asked], stored, 20)
    searched = np.zeros((len(asked), 64), bool)
    searched[query, part] = True
    assert np.take_along_axis(searched, place[nearest], axis=1).mean() >= 0.9
    assert np.bincount(query, stored[part]).mean() <= len(vectors) / 5


def test_neighbour_graph_keeps_only_the_links():
    vectors = np.random.default_rng(5).normal(size=(4000, 8))
    tracemalloc.start()
    try:
        links = neighbour_graph(vectors)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    products = vectors[:5] @ vectors.T
    products[np.arange(5), np.arange(5)] = -np.inf
    assert [set(row) for row in links[:5]] == [set(row) for row in np.argsort(-products)[:, : LINKS]]
    assert most < 50e6
