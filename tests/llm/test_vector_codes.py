"""Vector codes against plain integer arithmetic, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from basketlens.llm.vector_codes import compress_vectors, exact_products


@pytest.mark.parametrize("size", [3, 20, 28])
def test_products_are_exact(size):
    random.seed(size)
    rows, entries = (
        np.array([[[random.randint(-(2**size), 2**size) for _ in range(7)] for _ in range(count)] for _ in range(2)])
        for count in (9, 5)
    )
    expected = [[[sum(a * b for a, b in zip(r, e)) for e in es] for r in rs] for rs, es in zip(rows.tolist(), entries.tolist())]
    assert exact_products(rows, entries).tolist() == expected


def _expected(rows: list[tuple], parts: int, entries: int, fits: int):
    kept = [(n, [math.floor(256 * x) for x in v], label) for n, v, label in rows]
    length = len(kept[0][1]) // parts
    cut = {n: [v[p * length : (p + 1) * length] for p in range(parts)] for n, v, _ in kept}
    books = [[cut[n][p] for n in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(own, book):
        return min((sum((a - b) ** 2 for a, b in zip(own, entry)), i) for i, entry in enumerate(book))

    for _ in range(fits):
        for p, book in enumerate(books):
            groups = {}
            for own in cut.values():
                groups.setdefault(nearest(own[p], book)[1], []).append(own[p])
            books[p] = [
                [sum(column) // len(groups[i]) for column in zip(*groups[i])] if i in groups else entry
                for i, entry in enumerate(book)
            ]
    found = {n: [nearest(own[p], books[p]) for p in range(parts)] for n, own in cut.items()}
    errors = {n: sum(distance for distance, _ in own) for n, own in found.items()}
    labels = {label: sum(errors[n] for n, _, other in kept if other == label) for _, _, label in kept}
    result = {n: ("".join(f"{i:02x}" for _, i in found[n]), errors[n], labels[label]) for n, _, label in kept}
    return result, books


def test_codes_match_plain_arithmetic(spark):
    random.seed(6)
    rows = [
        (n, [random.choice([-3.5, -0.001, 0.25, random.gauss(0, 1)]) for _ in range(12)], random.choice([None, 1, 2, 2]))
        for n in range(400)
    ]
    rows += [(400 + n, rows[n % 3][1], 2) for n in range(60)] + [(500, [9e5] * 12, 7)]
    nan, endless = float("nan"), float("inf")
    left_out = [None, [], [None] * 12, [nan] * 12, [0.1] * 11 + [-endless], [0.1] * 8, [1e300] * 12]
    odd = [(1000 + n, vector, 1) for n, vector in enumerate(left_out)]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found, codebooks = compress_vectors(docs, parts=4, entries=10)
    expected, books = _expected(rows, 4, 10, 2)
    assert codebooks.tolist() == books
    assert {row.row.vec_id: (row.code, row.error, row.label_error) for row in found.collect()} == expected


def test_few_rows_and_none(spark):
    schema = "vec_id long, embedding array<float>, label string, code string, rows int"
    few = spark.createDataFrame([(None, [0.5, 1.0], None, "a", 1), (2, [0.5, 1.0], None, "a", 1), (2, [0.5, 1.0], "x", "b", 2)], schema)
    found, codebooks = compress_vectors(few, parts=2)
    assert codebooks.tolist() == [[[128]] * 3, [[256]] * 3]
    assert [(row.code, row.error, row.label_error) for row in found.collect()] == [("0000", 0, 0)] * 3
    found, codebooks = compress_vectors(few.limit(0), parts=2)
    assert found.count() == 0 and codebooks.size == 0
