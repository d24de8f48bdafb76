"""Token ids against a tokenizer library, and back to the same bytes."""

from __future__ import annotations

import os
import random

import tiktoken

from basketlens.llm.byte_pairs import decode, encode, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_and_round_trip(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    random.seed(6)
    texts = ["".join(random.choices(" '  stremvldL\n\t1٣é漢\x85🙂<|>", k=random.randint(0, 60))) for _ in range(400)]
    # Long words that sums of powers confuse.
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    texts += [word, word.translate(str.maketrans("ab", "ba")), word]
    texts += [None, "", "don't we'll 'RE", "<|endoftext|>", " " * 40, "long" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string").repartition(3)
    found = decode(encode(docs, ranks), ranks).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.row.row] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert encode(docs.limit(0), ranks).count() == 0
