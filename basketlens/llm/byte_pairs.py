"""Byte-level BPE: text to token ids and back, each distinct word encoded once."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import packed_text
from basketlens.sources.tables import read_table
from basketlens.staging import staged_in_buckets

#: Text whose words share one list, in bytes.
BLOCK_BYTES = 12_000_000
#: Lists into which a block deals its distinct words, at most. It does not grow with the cluster.
LISTS = 64
#: Distinct words whose ids a task remembers at once.
REMEMBERED = 2_000_000
#: Words of more bytes than this are joined with a heap.
LONG_WORD = 200
LETTER, NUMBER, SPACE, OTHER = range(4)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each code point: letter, number, white space or other."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, everything):
            kinds[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    return kinds


def split_points(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pre-tokens begin in the code points of several texts.

    The rule is the pattern `'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
    ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`: runs of one kind, each with one space
    before it if there is one, the rest of the white space apart, and seven
    English endings as pre-tokens of their own.
    """
    kinds = _kinds()[codes]
    begins = np.ones(len(codes) + 1, bool)
    begins[1:-1] = kinds[1:] != kinds[:-1]
    begins[bounds] = True
    ends_text = np.zeros(len(codes) + 1, bool)
    ends_text[bounds] = True
    # The last white space before a word stands apart, or goes with the word if it is a space.
    last = np.flatnonzero((kinds == SPACE) & begins[1:] & ~ends_text[1:])
    begins[last] = True
    begins[last[codes[last] == ord(" ")] + 1] = False
    quotes = np.flatnonzero((codes == ord("'")) & begins[:-1] & begins[1:] & ~ends_text[1:])
    beyond = np.concatenate([codes, np.zeros(2, codes.dtype)])
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        at = quotes[beyond[quotes + 1] == ord(ending[0])]
        if len(ending) == 2:
            at = at[(beyond[at + 2] == ord(ending[1])) & ~ends_text[at + 2]]
        begins[at + 1] = False
        begins[at + 1 + len(ending)] = True
    return np.flatnonzero(begins[:-1])


def pre_tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """A number for each pre-token, the distinct ones in that order, and each text's bounds in them."""
    data, bounds = packed_text.text_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at_byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    starts = at_byte[split_points(codes, np.searchsorted(at_byte, bounds))]
    ends = np.append(starts[1:], len(data))[: len(starts)]
    return *packed_text.distinct_words(data, starts, ends), np.searchsorted(starts, bounds)


def packed(columns: dict[str, pa.Array]) -> bytes:
    """Columns of one length as compressed bytes."""
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


class _Block:
    """Rows whose pre-tokens are numbered in one list of distinct words."""

    def __init__(self) -> None:
        self.rows: list[pa.Array] = []
        self.counts: list[np.ndarray] = []
        self.words: list[pa.Array] = []
        self.size = 0

    def add(self, rows: pa.Array, texts: pa.Array) -> None:
        numbers, distinct, bounds = pre_tokens(texts)
        self.rows.append(rows)
        self.counts.append(np.diff(bounds))
        self.words.append(pa.DictionaryArray.from_arrays(pa.array(numbers), distinct.cast(pa.binary())))
        self.size += pc.sum(pc.binary_length(texts)).as_py() or 0

    def lists(self, buckets: int) -> tuple[bytes, bytes, bytes, list[bytes]]:
        """Packed: the rows, the word numbers in text order, each listed word's number, and the words.

        Words are listed by bucket of their hash and then in their own order,
        in which neighbours begin alike and compress well.
        """
        words = pa.chunked_array(self.words).unify_dictionaries()
        self.words.clear()
        distinct = words.chunk(0).dictionary
        numbers = np.concatenate([chunk.indices.to_numpy() for chunk in words.chunks])
        # Frequent words get small numbers, whose upper bytes compress well.
        order = np.argsort(-np.bincount(numbers, minlength=len(distinct)), kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        planes = rank[numbers].view(np.uint8).reshape(-1, 4)
        text_order = packed({str(k): pa.array(planes[:, k].copy()) for k in range(4)})
        del words, numbers, planes
        data, bounds = packed_text.packed_bytes(distinct)
        bucket = (packed_text.span_hashes(data, bounds[:-1], bounds[1:]) % np.uint64(buckets)).astype(np.int64)
        listed = pc.sort_indices(
            pa.table({"bucket": bucket, "word": distinct}), sort_keys=[("bucket", "ascending"), ("word", "ascending")]
        )
        by_bucket = distinct.take(listed)
        ends = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))]).tolist()
        lists = [packed({"word": by_bucket.slice(a, b - a)}) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        rows = packed({"row": pa.concat_arrays(self.rows), "count": pa.array(np.concatenate(self.counts))})
        return rows, text_order, packed({"number": pa.array(rank[listed.to_numpy()])}), lists


def _numbered(buckets: int, text_column: str):
    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(block: _Block) -> pa.RecordBatch:
            rows, order, listed, lists = block.lists(buckets)
            words = pa.array([lists], pa.list_(pa.binary()))
            return pa.RecordBatch.from_pydict(
                {"rows": [rows], "word_order": [order], "listed": [listed], "words": words}
            )

        block = _Block()
        for batch in packed_text.slices(batches, text_column):
            block.add(batch.column("row"), packed_text.texts(batch, text_column))
            if block.size >= BLOCK_BYTES:
                yield finished(block)
                block = _Block()
        if block.rows:
            yield finished(block)

    return number


def _encode_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same joins with the candidates in a heap, in order of rank and then place."""
    ends = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    candidates: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and (middle := ends[start]) < len(word):
            rank = ranks.get(word[start : ends[middle]])
            if rank is not None:
                heapq.heappush(candidates, (rank, start, ends[middle]))

    for start in range(len(word) - 1):
        offer(start)
    while candidates:
        _, start, end = heapq.heappop(candidates)
        middle = ends[start]
        # Parts that were joined meanwhile no longer make up this candidate.
        if middle < 0 or middle >= end or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, -1
        if end < len(word):
            before[end] = start
        offer(before[start])
        offer(start)
    ids, start = [], 0
    while start < len(word):
        ids.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return ids


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: join the neighbours of lowest rank until none is left."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_WORD:
        return _encode_long_word(word, ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    none = len(ranks) + 1
    joined = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while joined and (best := min(joined)) < none:
        at = joined.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del joined[at]
        if at:
            joined[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
        if at < len(joined):
            joined[at] = ranks.get(parts[at] + parts[at + 1], none)
    return [ranks[part] for part in parts]


def _encoded(ranks: dict[bytes, int]):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            lists = []
            for data in batch.column("words").to_pylist():
                words = unpacked(data)
                ids = []
                for word in words.column("word").to_pylist():
                    if (found := known.get(word)) is None:
                        found = known[word] = encode_word(word, ranks)
                    ids.append(found)
                lists.append(packed({"ids": pa.array(ids, pa.list_(pa.int32()))}))
                if len(known) > REMEMBERED:
                    known.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("bucket"), pa.array(lists)], ["block", "bucket", "ids"]
            )
        known.clear()
        packed_text.release_memory()

    return encode


def _reassembled(blocks: pa.Table, lists: pa.Table) -> pa.Table:
    """Put the ids of all pre-tokens back in text order, one list for each row."""
    packed_text.release_memory()
    found = lists.sort_by("bucket")["ids"].to_pylist()
    ids = pa.concat_arrays([unpacked(data).column("ids") for data in found])
    place = np.empty(len(ids), np.int64)
    place[unpacked(blocks["listed"][0].as_py()).column("number").to_numpy()] = np.arange(len(ids))
    offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy()
    planes = unpacked(blocks["word_order"][0].as_py())
    numbers = np.column_stack([planes.column(k).to_numpy() for k in range(4)]).view(np.uint32).ravel()
    rows = unpacked(blocks["rows"][0].as_py())
    bounds = np.concatenate([[0], np.cumsum(rows.column("count").to_numpy())])
    tokens, ends = [], [0]
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        which = place[numbers[start:end]]
        sizes = offsets[which + 1] - offsets[which]
        first = offsets[which] - (np.cumsum(sizes) - sizes)
        tokens.append(values[np.repeat(first, sizes) + np.arange(sizes.sum())])
        ends.append(ends[-1] + len(tokens[-1]))
    tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(tokens), pa.int32()))
    return pa.Table.from_arrays([rows.column("row"), tokens], ["row", "token_ids"])


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary: one line for each token, its bytes in base 64 and its id."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines)
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def encode(
    docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Encode every text; return `row` (a struct of the columns in `keep`, by default all) and `token_ids`.

    1. Blocks of documents are split into pre-tokens; each keeps the order of
       its word numbers and sends its distinct words to the buckets of their hashes.
    2. A bucket meets the words of all blocks and encodes each distinct one once. With more
       shuffle partitions than LISTS, several tasks share a bucket, each for some of the blocks.
    3. The ids go back to the blocks, which lay them out in text order.

    Null and empty texts get no tokens. There are no special tokens: their
    strings are ordinary text.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(LISTS, partitions)
    given = packed_text.carried(docs, text_column, keep)
    numbered = given.mapInArrow(_numbered(buckets, text_column), "rows binary, word_order binary, listed binary, words array<binary>")
    blocks = staged_in_buckets(numbered.withColumn("block", F.expr("uuid()")), "block", partitions)
    share = F.pmod(F.xxhash64("block"), F.lit(-(-partitions // buckets)))
    ids = (
        blocks.select("block", F.posexplode("words").alias("bucket", "words"))
        .repartition(partitions, "bucket", share)
        .mapInArrow(_encoded(ranks), "block string, bucket int, ids binary")
    )
    schema = given.select("row", F.array().cast("array<int>").alias("token_ids")).schema
    return (
        blocks.select("block", "rows", "word_order", "listed")
        .groupBy("block")
        .cogroup(ids.groupBy("block"))
        .applyInArrow(_reassembled, schema)
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_column: str = "token_ids") -> DataFrame:
    """Add `decoded`, the bytes that the ids stand for; null for null.

    The table of token bytes has as many rows as the vocabulary, so every task
    holds it and looks ids up by position.
    """
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                texts = [
                    b"".join(map(table.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else None
                    for ids in part.column(ids_column)
                ]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"]
                )

    schema = encoded.select("*", F.lit(None).cast("binary").alias("decoded")).schema
    return encoded.mapInArrow(look_up, schema)


def token_digests_job(
    spark: SparkSession, folder: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode every stored document; return token counts and digests of ids and bytes.

    `ranks_path` is the vocabulary file, by default byte_bpe_50k.tiktoken in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode(read_table(spark, folder, "documents"), ranks, keep=["doc_id"])
    return decode(encoded, ranks).select(
        "row.doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
