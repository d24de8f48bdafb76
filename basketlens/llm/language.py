"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import packed_text
from basketlens.sources.tables import read_table
from basketlens.staging import scratch_folder, staged

#: Characters of the longest sequence that the models count. Each takes 16 bits of a 64-bit key.
ORDER = 4
#: Scores that a task holds at once, 4 bytes for each sequence and language. More take several passes.
MODEL_SCORES = 16_000_000
#: Sequences that a task counts before it hands them on.
COUNTED = 2_000_000
#: Standard errors of a text's mean that it may lie above its language's limit.
SLACK = 4.0
SPACE = 0x20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is none.

    Letters beyond 16 bits share one value.
    """
    table = np.full(0x110000, SPACE, np.uint16)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            lower = letter.lower()
            table[code] = min(ord(lower) if len(lower) == 1 else code, 0xFFFF)
    return table


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key of the last ORDER characters at every place, the row of each, and letters by row.

    Whatever is not a letter counts as one space. A row begins after spaces.
    """
    rows = pc.fill_null(texts, "").to_pylist()
    joined = "".join([f" {row}" for row in rows])
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    row = np.repeat(np.arange(len(rows)), [len(text) + 1 for text in rows])
    begins = np.ones(len(row), bool)
    begins[1:] = row[1:] != row[:-1]
    kept = begins | (codes != SPACE)
    kept[1:] |= codes[:-1] != SPACE
    codes, row, begins = codes[kept].astype(np.uint64), row[kept], begins[kept]
    letters = np.bincount(row, codes != SPACE, len(rows)).astype(np.int64)
    offset = np.arange(len(row)) - np.flatnonzero(begins)[row]
    keys = codes.copy()
    for back in range(1, ORDER):
        earlier = np.full(len(codes), SPACE, np.uint64)
        earlier[back:] = np.where(offset[back:] >= back, codes[:-back], SPACE)
        keys |= earlier << np.uint64(16 * back)
    return keys[~begins], row[~begins], letters


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, (keys, counts) in held.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(keys), pa.string()), "key": keys.view(np.int64), "n": counts}
            )
        held.clear()

    for batch in packed_text.slices(batches, "text"):
        keys, row, _ = sequences(batch.column("text"))
        names, codes = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
        for code, lang in enumerate(names.tolist()):
            found, counts = np.unique(keys[codes[row] == code], return_counts=True)
            if lang in held:
                found, place = np.unique(np.concatenate([held[lang][0], found]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([held[lang][1], counts])).astype(np.int64)
            held[lang] = found, counts
        if sum(len(keys) for keys, _ in held.values()) > COUNTED:
            yield from rows()
    yield from rows()


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = np.zeros(0, np.uint64)
    for batch in packed_text.slices(batches, "text"):
        held = np.union1d(held, sequences(batch.column("text"))[0])
        if len(held) > COUNTED:
            yield pa.RecordBatch.from_pydict({"key": held.view(np.int64)})
            held = held[:0]
    yield pa.RecordBatch.from_pydict({"key": held.view(np.int64)})


def _ending(key: str, length: int) -> Column:
    """The last `length` characters of a key."""
    return F.col(key).bitwiseAND(F.lit((1 << 16 * length) - 1)) if length < ORDER else F.col(key)


def _by_language(rows: DataFrame, key: str, value: str, languages: int) -> DataFrame:
    """One row for each key with an array of the languages' values; null where a language lacks the key."""
    own = [F.sum(F.when(F.col("number") == number, F.col(value))) for number in range(languages)]
    return rows.groupBy(key).agg(F.array(*own).alias(value))


@dataclass(frozen=True)
class Level:
    """Sequences of one length, by language.

    `shares` has their discounted shares of what follows their first characters, and
    `rest` what the discounts leave over there for shorter sequences.
    """

    shares: DataFrame
    rest: DataFrame


@dataclass(frozen=True)
class LanguageModels:
    """Interpolated Kneser-Ney models of all languages, as tables.

    `uniform` is each language's probability of a letter that it may lack. `limits` and
    `spread` are the highest mean surprise (negative log probability) that a long text
    of the language may have, and the deviation of a single character's.
    """

    languages: list[str]
    levels: list[Level]
    uniform: list[float]
    limits: list[float]
    spread: list[float]


def kneser_ney(counts: DataFrame, languages: int, folder: str | None = None) -> list[Level]:
    """Levels for sequences of 1 to ORDER characters, from the counts (number, key, n) of the longest.

    `number` is that of the language. Shorter sequences count the distinct
    characters before them, not how often they occur.
    """
    levels = []
    for length in range(ORDER, 0, -1):
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discounts = counts.groupBy("number").agg(F.when(once > 0, once / (once + 2 * twice)).otherwise(0.5).alias("discount"))
        rows = counts.join(F.broadcast(discounts), "number").withColumn("context", F.shiftrightunsigned("key", 16))
        contexts = rows.groupBy("number", "context").agg(
            F.sum("n").alias("total"), (F.sum(F.least("n", "discount")) / F.sum("n")).alias("rest")
        )
        share = F.greatest(F.col("n") - F.col("discount"), F.lit(0.0)) / F.col("total")
        shares = rows.join(contexts, ["number", "context"]).withColumn("share", share)
        levels.append(
            Level(
                staged(_by_language(shares, "key", "share", languages), folder),
                staged(_by_language(contexts, "context", "rest", languages), folder),
            )
        )
        shorter = counts.groupBy("number", _ending("key", length - 1).alias("key")).agg(F.count("*").alias("n"))
        counts = staged(shorter, folder) if length > 1 else counts
    return levels[::-1]


def surprises(keys: DataFrame, levels: list[Level], uniform: list[float]) -> DataFrame:
    """(key, surprise): the negative log probability, in each language, of each distinct key's last character."""
    below = None
    for length, level in enumerate(levels, 1):
        own = keys.select(_ending("key", length).alias("key")).distinct() if length < ORDER else keys
        own = own.withColumn("context", F.shiftrightunsigned("key", 16)).withColumn("ending", _ending("key", length - 1))
        if below is None:
            own = own.withColumn("lower", F.array(*map(F.lit, uniform)))
        else:
            own = own.join(below, "ending")
        found = own.join(level.shares, "key", "left").join(level.rest, "context", "left")
        # A language that lacks a context leaves all to shorter sequences.
        values = F.transform(
            "lower",
            lambda lower, i: F.coalesce(F.get("share", i), F.lit(0.0)) + F.coalesce(F.get("rest", i), F.lit(1.0)) * lower,
        )
        below = found.select(F.col("key").alias("ending"), values.alias("lower"))
    return below.select(F.col("ending").alias("key"), F.transform("lower", lambda p: (-F.log(p)).cast("float")).alias("surprise"))


def train(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModels:
    """Count the character sequences of all labelled texts and fit a model for each language.

    Rows without a text or a language teach nothing, and repeated rows count each.
    All sequences count, also those that occur once. The limit beyond which a text
    is rejected lies halfway between the mean surprise of the language's own
    training text and that of letters drawn evenly.
    """
    labelled = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    with scratch_folder(docs.sparkSession) as folder:
        counts = staged(
            labelled.where("text is not null and lang is not null")
            .mapInArrow(_counts, "lang string, key long, n long")
            .groupBy("lang", "key")
            .agg(F.sum("n").alias("n")),
            folder,
        )
        names = [row.lang for row in counts.select("lang").distinct().orderBy("lang").collect()]
        if not names:
            return LanguageModels([], [], [], [], [])
        number = F.array_position(F.array(*map(F.lit, names)), F.col("lang")) - 1
        counts = staged(counts.select(number.cast("int").alias("number"), "key", "n"), folder)
        levels = kneser_ney(counts, len(names))
        letters = levels[0].shares.agg(*(F.count(F.get("share", F.lit(i))) for i in range(len(names)))).first()
        uniform = [1 / (count + 1) for count in letters]
        own = counts.join(surprises(staged(counts.select("key").distinct(), folder), levels, uniform), "key")
        s, n = F.get("surprise", F.col("number")).cast("double"), F.col("n")
        sums = own.groupBy("number").agg(F.sum(n).alias("n"), F.sum(n * s).alias("s"), F.sum(n * s * s).alias("squares"))
        limits, spread = [0.0] * len(names), [0.0] * len(names)
        for row in sums.collect():
            mean = row.s / row.n
            limits[row.number] = (mean - math.log(uniform[row.number])) / 2
            spread[row.number] = math.sqrt(max(0.0, row.squares / row.n - mean**2))
    return LanguageModels(names, levels, uniform, limits, spread)


def _added(text_column: str, columns: list[str], keys: np.ndarray, surprise: np.ndarray):
    """Add up the surprise of all sequences of a text that are among `keys`, which are sorted."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in packed_text.slices(batches, text_column):
            wanted, row, letters = sequences(packed_text.texts(batch, text_column))
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            known = keys[at] == wanted
            sums = np.column_stack([np.bincount(row[known], column[at[known]], len(batch)) for column in surprise.T]).astype(float)
            if "sums" in batch.schema.names:
                sums += batch.column("sums").flatten().to_numpy().reshape(sums.shape)
            length = np.where(letters > 0, np.bincount(row, minlength=len(batch)), 0)
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * sums.shape[1], sums.ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in columns), pa.array(length), lists], [*columns, "length", "sums"])

    return add


def identify(
    docs: DataFrame, models: LanguageModels, text_column: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Name the language in which each whole text surprises least.

    Returns `row` (a struct of the columns in `keep`, by default all), `language`,
    `score` (0 to 1: how far the language stands out among the known ones),
    `cross_entropy` (mean surprise by character) and `accepted`: false for text
    that is unlike every language. Of equally likely languages the first by name
    counts. Texts that are null or have no letter are `und` with score 0 and not
    accepted, as is every text if no language was learned. Repeated rows get equal
    results, and an empty table gives an empty one.

    The distinct sequences of all texts are joined with the models. Their scores
    go to the tasks as sorted arrays, in several passes if they are more than
    MODEL_SCORES; each pass adds to the sums of the one before, and none leaves
    a sequence out.
    """
    given = packed_text.carried(docs, text_column, keep)
    if not models.languages:
        return given.select(
            "row", F.lit("und").alias("language"), F.lit(0.0).alias("score"), F.lit(0.0).alias("cross_entropy"), F.lit(False).alias("accepted")
        )
    with scratch_folder(docs.sparkSession) as folder:
        texts = docs.select(F.col(text_column).alias("text")).where("text is not null")
        keys = staged(texts.mapInArrow(_keys, "key long").distinct(), folder)
        scores = staged(surprises(keys, models.levels, models.uniform), folder)
        passes = max(1, math.ceil(scores.count() * len(models.languages) / MODEL_SCORES))
        found = given
        for number in range(passes):
            table = scores.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == number).toArrow()
            order = np.argsort(own := table["key"].to_numpy().view(np.uint64))
            surprise = np.concatenate([part.flatten().to_numpy() for part in table["surprise"].chunks] or [np.zeros(0, np.float32)])
            surprise = surprise.reshape(-1, len(models.languages))
            if not len(own):
                own, surprise, order = np.zeros(1, np.uint64), np.zeros((1, len(models.languages)), np.float32), np.zeros(1, np.int64)
            # A text beside the row goes along only if another pass needs it.
            columns = [name for name in given.columns if name != "text" or number + 1 < passes]
            schema = given.select(*columns, F.lit(0).cast("long").alias("length"), F.array().cast("array<double>").alias("sums")).schema
            found = found.mapInArrow(_added(text_column, columns, own[order], surprise[order]), schema)
            if number + 1 < passes:
                found = staged(found)
    length = F.greatest("length", F.lit(1))
    mean = F.array_min("means")
    best = (F.array_position("means", mean) - 1).cast("int")
    ahead = F.aggregate("means", F.lit(0.0), lambda total, other: total + F.exp(F.least("length", F.lit(100)) * (mean - other)))
    limits, spread = (F.array(*map(F.lit, values)) for values in (models.limits, models.spread))
    limit = F.get(limits, best) + SLACK * F.get(spread, best) / F.sqrt(length)
    has_text = F.col("length") > 0
    return found.select("row", "length", F.transform("sums", lambda s: s / length).alias("means")).select(
        "row",
        F.when(has_text, F.get(F.array(*map(F.lit, models.languages)), best)).otherwise("und").alias("language"),
        F.when(has_text, 1 / ahead).otherwise(0.0).alias("score"),
        F.when(has_text, mean).otherwise(0.0).alias("cross_entropy"),
        (has_text & (mean <= limit)).alias("accepted"),
    )


def in_fold(id_column: str, folds: int, fold: int):
    """Whether a row belongs to one of several parts, by the checksum of its number."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every stored document; a quarter of them is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    found = identify(docs, train(docs.where(~held_out)), keep=["doc_id"])
    return found.select(
        "row.doc_id",
        in_fold("row.doc_id", 4, 2).alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        "cross_entropy",
        "accepted",
    )
