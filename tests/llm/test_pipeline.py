"""The whole pipeline over a small corpus made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import corpus_pipeline
from basketlens.llm.byte_pairs import read_ranks

SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "yb": ["str", "ein", "och", "gel"]}


def _text(lang: str, words: int) -> str:
    return " ".join("".join(random.choices(SYLLABLES[lang], k=3)) for _ in range(words)).capitalize() + "."


def test_each_stage_takes_out_what_it_should(spark, scratch_dir):
    random.seed(12)
    good = {i: _text(random.choice(["xa", "yb"]), random.randint(30, 60)) for i in range(300)}
    bad = {i: _text("xa", 40).replace(" ", " $$| ").upper() for i in range(300, 360)}
    passage = _text("yb", 12)
    copies = {400 + i: good[i] + " Kalomi." for i in range(5)}
    leaked = {410 + i: f"{_text('xa', 30)} {passage}" for i in range(4)}
    odd = {500: None, 501: "", 502: "12 345 ...", 503: "qwzvv jjqx xqj " * 30}
    texts = good | bad | copies | leaked | odd
    rows = [(i, text, "xa" if i % 2 else "yb", "site", 1) for i, text in texts.items()]
    rows = [(i, text, None if text is None else lang, *rest) for i, text, lang, *rest in rows]
    for i, (number, text, _, *rest) in enumerate(rows):
        lang = "yb" if text and any(part in text.lower() for part in SYLLABLES["yb"]) else "xa"
        rows[i] = (number, text, lang if number < 500 else None, *rest)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    labels = [(i, 1, 0) for i in good if i % 3] + [(i, 0, 0) for i in bad if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    items = spark.createDataFrame([("a", passage), ("b", None)], "item_id string, text string")
    items.write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))

    found = {row.doc_id: row for row in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert not set(found) & (set(bad) | set(copies) | set(leaked) | set(odd))
    assert len(found) >= 0.95 * len(good)
    tokens = {rank: token for token, rank in read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).items()}
    for number, row in found.items():
        assert b"".join(tokens[rank] for rank in row.token_ids).decode() == good[number]
        assert row.decoded_sha256 == hashlib.sha256(good[number].encode()).hexdigest()
