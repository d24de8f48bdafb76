"""Near-duplicate documents by circulant MinHash, banding and exact comparison."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import packed_text
from basketlens.operators.components import connected_components
from basketlens.sources.tables import read_table
from basketlens.staging import scratch_folder, staged

#: Words of a shingle, and the percentage of shared shingles that links two texts.
SHINGLE_WORDS = 5
PERCENT = 75
#: Signature coordinates: BANDS keys of ROWS coordinates each. Two texts that
#: share 75 % of their shingles have no key in common in 5 of a million cases.
BANDS, ROWS = 32, 4
#: Places that the two permutations arrange.
PLACES = 1 << 20
#: Distinct texts of one bucket that are compared with as many others at once.
BLOCK = 300
#: Up to this many document numbers are sent to all executors, 8 bytes each.
BROADCAST_ROWS = 1_000_000
#: White space: everything else is part of a word.
SPACE = [0x20, *range(0x09, 0x0E)]


def shingles(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each row.

    A row of fewer words than a shingle has its whole word sequence as the only
    one; a row without words has none.
    """
    words, rows = packed_text.words(data, bounds, packed_text.byte_table(SPACE))
    found = packed_text.window_hashes(words, SHINGLE_WORDS)
    sets = []
    for first, last in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if last - first >= SHINGLE_WORDS:
            sets.append(np.unique(found[first : last - SHINGLE_WORDS + 1]))
        elif last > first:
            sets.append(packed_text.window_hashes(words[first:last], last - first))
        else:
            sets.append(found[:0])
    return sets


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """Where each place goes, and all circular shifts of a second permutation as rows."""
    random = np.random.default_rng(11)
    first = random.permutation(PLACES).astype(np.uint32)
    second = random.permutation(PLACES).astype(np.uint32)
    around = np.concatenate([second, second[: BANDS * ROWS]])
    return first, np.lib.stride_tricks.sliding_window_view(around, BANDS * ROWS)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value under each shift of the second permutation."""
    first, shifts = _permutations()
    places = first[(found % np.uint64(PLACES)).astype(np.int64)]
    lowest = np.full(BANDS * ROWS, PLACES, np.uint32)
    for start in range(0, len(places), 4096):
        np.minimum(lowest, shifts[places[start : start + 4096]].min(axis=0), out=lowest)
    return lowest


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    values = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), values.shape[:2])
    for row in range(ROWS):
        keys = packed_text.mixed(keys + values[:, :, row])
    return keys.view(np.int64)


def _long_lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate([*rows, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in packed_text.slices(batches, "text"):
        sets = shingles(*packed_text.text_bytes(batch.column("text")))
        keys = [
            band_keys(signature(found)[None])[0].view(np.uint64) if len(found) else found
            for found in sets
        ]
        # All shingles in their order count, so only equal sets have equal prints.
        prints = [blake2b(found, digest_size=16).hexdigest() if len(found) else None for found in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([len(found) for found in sets], pa.int64()),
                pa.array(prints, pa.string()),
                _long_lists(keys),
            ],
            ["id", "n_shingles", "set_print", "bands"],
        )


def _with_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in packed_text.slices(batches, "text"):
        sets = shingles(*packed_text.text_bytes(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("id"), _long_lists(sets)], ["id", "shingles"])


def _sendable(ids: DataFrame) -> DataFrame:
    """The same numbers, marked to be sent to all executors if they are few enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _star_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links, confirmed on full sets, between bucket members and the bucket's first text."""
    one, other = F.size("one"), F.size("other")
    shared = F.size(F.array_intersect("one", "other"))
    return (
        members.where("id != leader")
        .select("id", "leader")
        .distinct()
        .join(sets.withColumnRenamed("shingles", "one"), "id")
        .join(sets.select(F.col("id").alias("leader"), F.col("shingles").alias("other")), "leader")
        .where(F.least(one, other) * 100 >= F.greatest(one, other) * PERCENT)
        .where(shared * 100 >= (one + other - shared) * PERCENT)
        .select("id", "leader")
    )


def links_across(
    ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray]
) -> list[tuple[int, int]]:
    """Links that join texts of different groups, as many as it takes to join them.

    Texts outside the largest group are compared with all texts; once two groups
    are joined, no more links between them are looked for.
    """
    sizes = np.array([len(found) for found in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    names, groups = np.unique(groups, return_inverse=True)
    largest = np.bincount(groups).argmax()
    mark = np.zeros(codes.max() + 1, bool)
    links = []
    for row in np.flatnonzero(groups != largest):
        own = codes[starts[row] : starts[row] + sizes[row]]
        mark[own] = True
        shared = np.add.reduceat(mark[codes], starts, dtype=np.int64)
        mark[own] = False
        near = 100 * shared >= PERCENT * (sizes + sizes[row] - shared)
        while len(other := np.flatnonzero(near & (groups != groups[row]))):
            links.append((int(ids[row]), int(ids[other[0]])))
            groups[groups == groups[other[0]]] = groups[row]
    return links


def _across(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates("id")
    sets = [np.asarray(found, np.int64) for found in rows["shingles"]]
    found = links_across(rows["id"].to_numpy(), rows["component"].to_numpy(), sets)
    del rows, sets
    packed_text.release_memory()
    return pd.DataFrame(found, columns=["id", "leader"], dtype="int64")


def _cross_links(members: DataFrame, groups: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Links between texts that share a bucket but are in different groups so far.

    A bucket of two texts is settled by its star link. In a larger one, the texts
    outside its largest group meet all texts. Both are dealt out in blocks, and each
    pair of blocks is compared on its own, so the largest group, such as thousands
    of near copies, is sent out only as often as there are blocks of other texts.
    What comes back are links that join groups, never all pairs.
    """
    grouped = staged(
        members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
            "key", "id", F.coalesce("component", "id").alias("component")
        ),
        folder,
    )
    open_buckets = staged(
        grouped.groupBy("key", "component")
        .agg(F.count("*").alias("rows"))
        .groupBy("key")
        .agg(F.sum("rows").alias("size"), F.max(F.struct("rows", "component")).alias("largest"))
        .where("size > 2 and largest.rows < size")
        .select(
            "key",
            F.col("largest.component").alias("main"),
            F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"),
            F.ceil((F.col("size") - F.col("largest.rows")) / BLOCK).cast("int").alias("other_blocks"),
        ),
        folder,
    )

    def with_all(count: str, pair) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count) - 1), pair)

    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.pmod(F.xxhash64("id", F.lit(1)), F.col("other_blocks")).cast("int")
    as_any = with_all("other_blocks", lambda o: F.struct(block.alias("a"), o.alias("b")))
    as_other = with_all("blocks", lambda a: F.struct(a.alias("a"), other.alias("b")))
    pairs = F.when(F.col("component") == F.col("main"), as_any).otherwise(F.array_union(as_any, as_other))
    return (
        grouped.join(open_buckets, "key")
        .select("key", "id", "component", F.explode(pairs).alias("pair"))
        .join(sets, "id")
        .groupBy("key", "pair")
        .applyInPandas(_across, "id long, leader long")
    )


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that share at least 75 % of their distinct five-word shingles.

    Returns (id_column, n_shingles, component_id, kept) with one row per input row.
    A group holds everything reachable over such links; its id is its smallest
    document number, and that document is the one kept. Words are runs of
    anything but white space, A-Z in lower case.

    1. Circulant MinHash signs each text's whole shingle set; equal sets are one
       text from here on.
    2. Texts with a band of the signature in common meet in a bucket. Each is
       compared with the bucket's first text on the full sets.
    3. Buckets that still hold several groups are searched for links between them.

    Null or blank texts have no shingles: they are linked with nothing, not even
    each other, and kept. Rows that repeat an id count as one document. A null
    id stays null, without a group, and is kept. An empty table gives an empty one.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = staged(
        texts.mapInArrow(_signed, "id long, n_shingles long, set_print string, bands array<long>")
    )
    present = signed.where("set_print is not null and id is not null")
    with scratch_folder(docs.sparkSession) as folder:
        firsts = staged(
            present.groupBy("set_print")
            .agg(F.min(F.struct("id", "bands")).alias("first"))
            .select("set_print", "first.*"),
            folder,
        )
        keys = firsts.select("id", F.explode("bands").alias("key"))
        shared = staged(
            keys.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last"),
            folder,
        )
        members = staged(keys.join(shared.select("key", "leader"), "key"), folder)
        ids = members.select("id").distinct()
        sets = staged(
            texts.join(_sendable(ids), "id", "left_semi").mapInArrow(_with_sets, "id long, shingles array<long>"), folder
        )
        star = staged(_star_links(members, sets), folder)
        across = _cross_links(members, connected_components(star, folder), sets, folder)
        groups = connected_components(star.union(across), folder)
        labels = staged(
            firsts.select("set_print", F.col("id").alias("node"))
            .join(groups, "node", "left")
            .select("set_print", F.coalesce("component", "node").alias("component_id"))
        )
    return signed.join(labels, "set_print", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the first document of each near-duplicate group, all columns as they were.

    Of rows that repeat a document number, one stays. Rows without a number stay.
    """
    groups = near_duplicate_groups(docs, id_column, text_column).withColumnRenamed(id_column, "id")
    numbers = staged(
        groups.where("id is not null")
        .groupBy("id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .where("not kept or rows > 1")
    )
    left_out, repeated = numbers.select("id"), numbers.where("kept").select("id")
    number = F.col(id_column).cast("long")
    again = docs.join(_sendable(repeated), number == repeated["id"], "left_semi").dropDuplicates([id_column])
    return docs.join(_sendable(left_out), number == left_out["id"], "left_anti").union(again)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of the stored table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
