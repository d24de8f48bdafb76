"""Benchmark matches against a direct search for every window."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from basketlens.llm import decontamination
from basketlens.llm.decontamination import benchmark_matches, clean_documents, suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _tables(spark):
    """Made-up texts over few words, so that windows overlap and repeat."""
    random.seed(8)

    def text(size: int) -> str:
        return " ".join(random.choices(["aa", "bb", "Cc", "é"], k=size))

    items = [(i, text(random.randint(8, 16))) for i in range(20)] + [(90, None), (91, " .!"), (92, "rare pair"), (1, "aa " * 12)]
    docs = [(i, text(random.randint(0, 300)), "x") for i in range(40)]
    docs += [(50, None, "x"), (51, "", "x"), (52, "a RARE, pair here", "x"), (53, "aa " * 50, "x"), (54, items[0][1], "x")]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, matches string"),
        spark.createDataFrame(items, "item_id long, text string"),
        docs,
        items,
    )


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("part_bytes", [32_000_000, 150])
def test_hits_match_a_direct_search(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    table, benchmark, docs, items = _tables(spark)
    found = {row.row.doc_id: row for row in benchmark_matches(table, benchmark).collect()}
    assert len(found) == len(docs)
    for number, text, _ in docs:
        words, hit, named = _words(text), set(), set()
        for item, item_text in items:
            own = _words(item_text)
            size = min(10, len(own))
            for window in {tuple(own[i : i + size]) for i in range(len(own) - size + 1) if size}:
                for at in range(len(words) - size + 1):
                    if tuple(words[at : at + size]) == window:
                        hit.update(range(at, at + size))
                        named.add(str(item))
        row = found[number]
        assert (row.n_words, row.n_hit, {match.item_id for match in row.matches}) == (len(words), len(hit), named)
    clean = clean_documents(table, benchmark)
    assert clean.columns == table.columns
    assert {row.doc_id for row in clean.collect()} == {n for n, row in found.items() if not row.n_hit}


def test_longest_match_has_its_place_in_both_texts(spark):
    words = [f"w{i}" for i in range(30)]
    docs = spark.createDataFrame([(1, " ".join(["x", "y", *words[5:25], "z"]))], "doc_id long, text string")
    items = spark.createDataFrame([("q", " ".join(words))], "item_id string, text string")
    (match,) = benchmark_matches(docs, items).first().matches
    assert tuple(match) == ("q", 5, 2, 20)


def test_suffix_order_is_right():
    stream = np.random.default_rng(1).integers(0, 3, 500)
    order = suffix_array(stream, 64)
    suffixes = [stream[start : start + 64].tolist() for start in order]
    assert suffixes == sorted(suffixes) and sorted(order.tolist()) == list(range(500))


def test_empty_tables(spark):
    table, benchmark, docs, _ = _tables(spark)
    assert benchmark_matches(table.limit(0), benchmark).count() == 0
    assert benchmark_matches(table, benchmark.limit(0)).where("n_hit = 0").count() == len(docs)


def test_patterned_words_are_told_apart(spark):
    """Long words of two letters that sums of powers confuse."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    docs = spark.createDataFrame([(1, word), (2, word.translate(str.maketrans("ab", "ba")))], "doc_id long, text string")
    found = benchmark_matches(docs, spark.createDataFrame([("a", word)], "item_id string, text string")).collect()
    assert {row.row.doc_id: row.n_hit for row in found} == {1: 1, 2: 0}
