"""Periodic runs against a search of all periods, on texts made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np

from basketlens.llm.word_runs import find_runs, repeated_runs


def _expected(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(period, len(words) + 1):
            same = i < len(words) and words[i] == words[i - period]
            if same and start is None:
                start = i - period
            elif not same and start is not None:
                if i - start >= max(least, 2 * period):
                    found.setdefault((start, i - start), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def _texts() -> list[str | None]:
    random.seed(3)
    texts: list[str | None] = [None, "", " \n\t", "a", "a " * 11, "a " * 12, "A a " * 6, "  é é " * 9, "a b a b a b a c " * 40]
    for _ in range(300):
        words: list[str] = []
        while len(words) < random.choice([10, 60, 200]):
            piece = random.choices("abc" if random.random() < 0.5 else "abcdefghij", k=random.randint(1, 9))
            words += piece * random.choice([1, 1, 2, 3, 8])
            if random.random() < 0.2:
                words += words[-random.randint(1, 60) :]
        texts.append(random.choice([" ", "\n", "  "]).join(words))
    return texts


def test_runs_match_a_search_of_all_periods(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, text, [i]) for i, text in enumerate(texts)], "doc_id long, text string, runs array<int>")
    for least in (12, 3):
        found = repeated_runs(docs, least_words=least).collect()
        assert len(found) == len(texts)
        for row in found:
            words = (row.row.text or "").replace("\n", " ").replace("\t", " ").split(" ")
            words = [word for word in words if word]
            expected = _expected(words, least)
            assert [tuple(run) for run in row.runs] == expected
            assert (row.n_words, row.collapsed) == (len(words), _collapsed(words, expected))
    assert repeated_runs(docs.limit(0)).count() == 0


def test_long_texts_take_no_quadratic_time():
    random.seed(1)
    line = [random.randrange(50) for _ in range(40)]
    begin = time.monotonic()
    for words in ([1] * 400_000, [1, 2] * 100_000 + [2, 1] * 100_000, line * 10_000, random.choices(range(9), k=400_000)):
        assert find_runs(np.array(words), np.array([0, len(words)]))
    assert time.monotonic() - begin < 60
