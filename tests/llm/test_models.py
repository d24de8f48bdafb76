"""Language and quality models on texts made up from syllables."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from basketlens.llm import language, quality_classifier

SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "yb": ["str", "ein", "och", "gel"]}


def _text(lang: str, words: int) -> str:
    return " ".join("".join(random.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def _direct(texts: list[str], wanted: set[str]) -> dict[str, float]:
    """Surprise of each wanted sequence in one language, by the textbook formula over plain dictionaries."""
    counts = Counter(seq for text in texts for seq in _sequences(text))
    letters = len({seq[-1] for seq in counts})
    levels = []
    for _ in range(4):
        once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once else 0.5
        followers: dict[str, list[int]] = {}
        for seq, n in counts.items():
            followers.setdefault(seq[:-1], []).append(n)
        levels.append((counts, discount, followers))
        counts = Counter(seq[1:] for seq in counts)

    def probability(seq: str) -> float:
        if not seq:
            return 1 / (letters + 1)
        counts, discount, followers = levels[4 - len(seq)]
        shorter = probability(seq[1:])
        if seq[:-1] not in followers:
            return shorter
        after = followers[seq[:-1]]
        left = sum(min(n, discount) for n in after)
        return (max(counts[seq] - discount, 0) + left * shorter) / sum(after)

    return {seq: -math.log(probability(seq)) for seq in wanted}


def _sequences(text: str) -> list[str]:
    padded = "    " + " ".join("".join(c.lower() if c.isalpha() else " " for c in text).split())
    return [padded[i - 3 : i + 1] for i in range(4, len(padded))]


def test_surprise_matches_a_direct_computation(spark, monkeypatch):
    """Made-up languages, one of them far smaller; with few scores at once, sequences take many passes."""
    random.seed(4)
    learned = {"xa": [_text("xa", 300) for _ in range(20)], "yb": [_text("yb", 8)], "zc": ["Ωμέγα και άλφα"]}
    table = [(text, lang) for lang, texts in learned.items() for text in texts]
    models = language.train(spark.createDataFrame(table, "text string, lang string"))
    asked = [_text("xa", 9), _text("yb", 9), "μέγα", "new words, qqq", "x"]
    expected = []
    for text in asked:
        own = _sequences(text)
        means = []
        for texts in learned.values():
            direct = _direct(texts, set(own))
            means.append(sum(direct[seq] for seq in own) / len(own))
        expected.append((["xa", "yb", "zc"][int(np.argmin(means))], min(means)))
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(asked)], "doc_id long, text string")
    for scores in (16_000_000, 60):
        monkeypatch.setattr(language, "MODEL_SCORES", scores)
        found = sorted(language.identify(docs, models).collect())
        assert [row.language for row in found] == [name for name, _ in expected]
        assert np.allclose([row.cross_entropy for row in found], [mean for _, mean in expected], atol=1e-5)
        assert [row.accepted for row in found][:3] == [True] * 3


def test_language_of_held_out_and_odd_texts(spark):
    random.seed(1)
    rows = [(i, _text(lang, 40), lang, "x") for i in range(60) for lang in SYLLABLES]
    schema = "doc_id long, text string, lang string, language string"
    models = language.train(spark.createDataFrame([*rows, (1, None, "xa", "x"), (2, "?", None, "x")], schema))
    asked = [(i, _text(lang, 30), lang, "x") for i in range(20) for lang in SYLLABLES]
    odd = [(100, None, None, None), (101, "", "xa", "x"), (102, "12 ... !", "xa", "x"), (103, "qwzvv jjqx " * 40, None, "x")]
    found = language.identify(spark.createDataFrame(asked + odd, schema), models).collect()
    for row in found:
        if row.row.doc_id < 100:
            assert (row.language, row.accepted) == (row.row.lang, True)
        elif row.row.doc_id < 103:
            assert (row.language, row.score, row.accepted) == ("und", 0.0, False)
        else:
            assert not row.accepted
    nothing = language.train(spark.createDataFrame([], schema))
    assert {row.language for row in language.identify(spark.createDataFrame(asked, schema), nothing).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    random.seed(2)
    good = [(i, _text("xa", random.randint(20, 60))) for i in range(200)]
    bad = [(i, _text("xa", 40).replace(" ", " $$| ").upper()) for i in range(200, 260)]
    docs = spark.createDataFrame([*good, *bad, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 160)] + [(i, 0) for i in range(200, 248)], "doc_id long, quality int")
    scores = {row.row.doc_id: row.score for row in quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()}
    assert all(0 <= score <= 1 for score in scores.values())
    assert abs(scores[900] - scores[901]) < 1e-9
    assert np.mean([scores[i] >= 0.5 for i in range(160, 200)]) > 0.9
    assert np.mean([scores[i] < 0.5 for i in range(248, 260)]) > 0.9
    untaught = quality_classifier.train(docs, labels.limit(0))
    assert {round(row.score, 9) for row in quality_classifier.score(docs, untaught).collect()} == {0.25}
