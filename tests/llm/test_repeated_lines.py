"""Repeated lines against a direct count, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from basketlens.llm.repeated_lines import drop_repeated_lines

SPACE = " \t\n\x0b\f\r"


def _key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def _expected(texts: list[str | None], least: int, characters: int) -> list[tuple[int, int, str]]:
    split = [(text or "").split("\n") for text in texts]
    documents = Counter(key for lines in split for key in {_key(line) for line in lines})
    found = []
    for lines in split:
        kept = [line for line in lines if len(_key(line)) < characters or documents[_key(line)] < least]
        found.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return found


def _texts() -> list[str | None]:
    random.seed(8)
    lines = [f"Line {i} of many" for i in range(60)] + ["", " ", "É", "é", " é", "x", "\r", "LINE 1 OF MANY\t"]
    weights = [1 / (i + 1) for i in range(len(lines))]
    texts: list[str | None] = [None, "", "\n", "\n\n", "Line 0 of many", "line 0 OF many\n"]
    texts += ["\n".join(random.choices(lines, weights, k=random.randint(1, 12))) for _ in range(150)]
    # One very long text, and one that many rows repeat.
    return [*texts, "\n".join(random.choices(lines, k=30_000)), *["Line 0 of many\nown words"] * 40]


def test_lines_match_a_direct_count(spark):
    texts = _texts()
    rows = [(i if i % 50 else None, text, "a", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, documents int")
    for least, characters in ((10, 1), (3, 0), (2, 15)):
        found = drop_repeated_lines(docs, least_documents=least, least_characters=characters).collect()
        assert all(row.row.key == "a" and row.row.documents == 1 for row in found)
        results = sorted((row.n_lines, row.n_dropped, row.kept_text) for row in found)
        assert results == sorted(_expected(texts, least, characters))


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
