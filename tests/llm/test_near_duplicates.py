"""Near-duplicate groups against all pairs compared directly."""

from __future__ import annotations

import random

from basketlens.llm import near_duplicates
from basketlens.operators.components import connected_components
from basketlens.llm.near_duplicates import near_duplicate_groups, one_of_each_group

SCHEMA = "doc_id long, text string, id string, component string"


def _texts() -> list[str | None]:
    """Made-up texts: unrelated ones, chains of small edits, copies, and odd ones."""
    random.seed(4)

    def word() -> str:
        return "".join(random.choices("abcdefgh", k=5))

    texts: list[str | None] = [None, "", " \t\n", "one two", "ONE  two", "one", "word " * 300]
    for _ in range(12):
        words = [word() for _ in range(random.randint(20, 80))]
        for _ in range(random.randint(1, 8)):
            texts.append(" ".join(words))
            words[random.randrange(len(words))] = word()
    random.shuffle(texts)
    return texts


def _expected(texts: list[str | None]) -> dict[int, int]:
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


def test_groups_match_all_pairs(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], SCHEMA)
    found = near_duplicate_groups(docs).collect()
    assert {row.doc_id: row.component_id for row in found} == _expected(texts)
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(_expected(texts).values()))


def test_repeated_and_missing_numbers(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (3, "g")]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 1, 3]


def test_patterned_words_are_told_apart(spark):
    """Long words of two letters, each the other with letters swapped, which sums of powers confuse."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, word), (2, other), (3, f"x {word} y z w v"), (4, f"x {other} y z w v"), (5, word.upper())], "doc_id long, text string")
    assert {row.doc_id: row.component_id for row in near_duplicate_groups(docs).collect()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 1}


def test_large_buckets(spark, monkeypatch):
    """Made-up near copies of one text beside texts between two groups, compared in small blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    random.seed(9)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(90):
        words = list(base)
        for at in random.sample(range(0, 60, 6), i % 4):
            words[at] = f"x{i}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], SCHEMA)
    assert {row.doc_id: row.component_id for row in near_duplicate_groups(docs).collect()} == _expected(texts)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
