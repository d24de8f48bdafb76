"""Benchmark passages in documents, found by binary search in suffix arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import packed_text
from basketlens.sources.tables import read_table
from basketlens.staging import staged

#: A match is this many consecutive words of an item, or all words of a shorter item.
WINDOW = 10
#: Text of one suffix array, in bytes, unless a single document is longer.
SHARD_BYTES = 2_000_000
#: Benchmark text that the driver and executors hold at once, in bytes; more of it takes more passes.
PART_BYTES = 32_000_000
#: Bytes between words: all ASCII but letters and digits.
SEPARATORS = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
MATCH = "struct<item_id:string,item_word:long,doc_word:long,n_words:long>"


@dataclass(frozen=True)
class Items:
    """Words of benchmark items, one after the other, and each item's bounds in them."""

    ids: list[str | None]
    words: np.ndarray
    bounds: np.ndarray


def _pack_items(items: pa.Table) -> Items:
    texts = pa.concat_arrays(items["text"].chunks or [pa.array([], pa.string())])
    words = packed_text.words(*packed_text.text_bytes(texts), packed_text.byte_table(SEPARATORS))
    return Items(items["item_id"].to_pylist(), *words)


def suffix_array(stream: np.ndarray, depth: int) -> np.ndarray:
    """Positions of `stream` in the order of what follows them, by `depth` values at least.

    The first sort takes as many values as fit 62 bits. Each later one doubles
    the length and only touches positions that still tie.
    """
    bits = max(1, int(stream.max(initial=0)).bit_length())
    known = max(1, 62 // bits)
    padded = np.concatenate([stream, np.zeros(known, np.int64)])
    keys = np.zeros(len(stream), np.int64)
    for ahead in range(known):
        keys = (keys << bits) | padded[ahead : ahead + len(stream)]
    order = np.argsort(keys)
    keys = keys[order]
    places = np.arange(len(order))
    ranks = np.zeros(len(order) + 1, np.int64)
    while True:
        first = np.concatenate([[True], keys[1:] != keys[:-1]])
        ranks[order[places]] = np.maximum.accumulate(np.where(first, places, 0)) + 1
        tied = ~first
        tied[:-1] |= ~first[1:]
        places = places[tied]
        if known >= depth or not len(places):
            return order
        rows = order[places]
        keys = ranks[rows] * (len(order) + 1) + ranks[np.minimum(rows + known, len(order))]
        again = np.argsort(keys)
        order[places], keys = rows[again], keys[again]
        known *= 2


def _bisect(
    stream: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, ahead: int, target: np.ndarray
) -> np.ndarray:
    """The first place in [low, high) whose value `ahead` is not below the target, else high."""
    low, high = low.copy(), high.copy()
    while len(left := np.flatnonzero(low < high)):
        middle = (low[left] + high[left]) // 2
        below = stream[order[middle] + ahead] < target[left]
        low[left] = np.where(below, middle + 1, low[left])
        high[left] = np.where(below, high[left], middle)
    return low


def occurrences(words: np.ndarray, bounds: np.ndarray, items: Items) -> np.ndarray:
    """All places where a window of an item stands in a document.

    Returns rows (item, first word in the item, document, first word in the document, length).
    """
    none = np.zeros((0, 5), np.int64)
    if not len(words) or not len(items.words):
        return none
    vocabulary, codes = np.unique(words, return_inverse=True)
    sizes = np.diff(bounds)
    document = np.repeat(np.arange(len(sizes)), sizes)
    # A 0 ends each document and fills what lies beyond the last.
    lengths = np.diff(items.bounds)
    stream = np.zeros(len(words) + len(sizes) + WINDOW, np.int64)
    stream[np.arange(len(words)) + document] = codes + 1
    order = suffix_array(stream, int(min(WINDOW, lengths.max())))

    at = np.minimum(np.searchsorted(vocabulary, items.words), len(vocabulary) - 1)
    wanted = np.where(vocabulary[at] == items.words, at + 1, len(vocabulary) + 1)
    item = np.repeat(np.arange(len(lengths)), lengths)
    begins = np.arange(len(item)) - items.bounds[item]
    spans = np.minimum(lengths, WINDOW)[item]
    suffixes = np.flatnonzero(begins + spans <= lengths[item])
    low, high = np.zeros(len(suffixes), np.int64), np.full(len(suffixes), len(order))
    for ahead in range(WINDOW):
        on = np.flatnonzero((low < high) & (spans[suffixes] > ahead))
        if not len(on):
            break
        target = wanted[suffixes[on] + ahead]
        start = _bisect(stream, order, low[on], high[on], ahead, target)
        high[on] = _bisect(stream, order, start, high[on], ahead, target + 1)
        low[on] = start
    counts = high - low
    if not counts.sum():
        return none
    which = np.repeat(suffixes, counts)
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    place = order[np.repeat(low, counts) + inner]
    starts = bounds[:-1] + np.arange(len(sizes))
    doc = np.searchsorted(starts, place, "right") - 1
    return np.column_stack([item[which], begins[which], doc, place - starts[doc], spans[which]])


def longest_matches(found: np.ndarray) -> np.ndarray:
    """Join windows that continue each other in both texts to the longest verbatim matches."""
    if not len(found):
        return found
    shift = found[:, 3] - found[:, 1]
    found = found[np.lexsort((found[:, 1], shift, found[:, 0], found[:, 2]))]
    shift = found[:, 3] - found[:, 1]
    same = (found[1:, [0, 2]] == found[:-1, [0, 2]]).all(axis=1) & (shift[1:] == shift[:-1])
    goes_on = same & (found[1:, 1] <= found[:-1, 1] + found[:-1, 4])
    first = np.flatnonzero(np.concatenate([[True], ~goes_on]))
    last = np.concatenate([first[1:] - 1, [len(found) - 1]])
    joined = found[first].copy()
    joined[:, 4] = found[last, 1] + found[last, 4] - joined[:, 1]
    return joined


def _searched(
    items: Items, text_column: str, columns: list[str]
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = packed_text.byte_table(SEPARATORS)
        for batch in packed_text.slices(batches, text_column, SHARD_BYTES):
            data, bounds = packed_text.text_bytes(packed_text.texts(batch, text_column))
            words, rows = packed_text.words(data, bounds, table)
            found = longest_matches(occurrences(words, rows, items))
            names = pa.array([items.ids[i] for i in found[:, 0].tolist()], pa.string())
            matches = pa.StructArray.from_arrays(
                [names, *(pa.array(found[:, k]) for k in (1, 3, 4))],
                ["item_id", "item_word", "doc_word", "n_words"],
            )
            ends = np.searchsorted(found[:, 2], np.arange(len(rows))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name) for name in columns),
                    pa.array(np.diff(rows)),
                    pa.ListArray.from_arrays(pa.array(ends), matches),
                ],
                [*columns, "n_words", "found"],
            )

    return search


def _covered(matches: Column) -> Column:
    """Words of the document inside any match."""
    spans = F.array_sort(
        F.transform(matches, lambda m: F.struct(m.doc_word.alias("start"), (m.doc_word + m.n_words).alias("end")))
    )
    none = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        spans,
        none,
        lambda so_far, span: F.struct(
            (so_far.words + F.greatest(F.lit(0), span.end - F.greatest(span.start, so_far.end))).alias("words"),
            F.greatest(so_far.end, span.end).alias("end"),
        ),
        lambda total: total.words,
    )


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Locate every passage that a document shares with a benchmark item.

    `benchmark` has the columns item_id and text. Returns one row per document:
    `row` (a struct of the columns in `keep`, by default all), `n_words`,
    `n_hit` (words inside a match) and `matches`: for each longest verbatim match
    of at least ten words, or of a whole shorter item, the item, where it starts
    in both texts, and its length. Words are runs of ASCII letters and digits and
    of anything beyond ASCII; A-Z count as lower case.

    Each task sorts the suffixes of a few megabytes of documents and searches
    them for every suffix of every item. Null or blank texts have no words and no
    match; so do null or blank items. Repeated items with one id count once, and
    repeated documents get equal results.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    found = packed_text.carried(docs, text_column, keep)
    found = found.withColumn("matches", F.array().cast(f"array<{MATCH}>"))
    for part in range(parts):
        items = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).select(
            F.col("item_id").cast("string").alias("item_id"), "text"
        )
        # A text beside the row goes along only if another pass needs it.
        given = found.drop("n_words")
        columns = [name for name in given.columns if name != "text" or part + 1 < parts]
        schema = given.select(columns).schema
        schema = schema.add("n_words", "long").add("found", schema["matches"].dataType)
        search = _searched(_pack_items(items.toArrow()), text_column, columns)
        found = (
            given.mapInArrow(search, schema)
            .withColumn("matches", F.concat("matches", "found"))
            .drop("found")
        )
        if part + 1 < parts:
            # One part of the benchmark at a time is held, here and by the tasks.
            found = staged(found)
    return found.select("row", "n_words", _covered(F.col("matches")).alias("n_hit"), "matches")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any passage of the benchmark, all columns as they were."""
    return benchmark_matches(docs, benchmark).where("n_hit = 0").select("row.*")


def benchmark_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each stored document stands in the stored benchmark, and in which items."""
    found = benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"]
    )
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
