"""Lines that stand in many documents, counted in levelled sorted runs of line hashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.hot_keys import join_totals
from basketlens.sources.tables import read_table
from basketlens.staging import scratch_folder, staged, staged_in_buckets

#: A line is repeated if it has this many characters and stands in this many documents.
LEAST_CHARACTERS, LEAST_DOCUMENTS = 1, 10
#: A line in so many documents of one batch is counted on even if it is known to be repeated.
COUNTED_ON = 500
#: Parts in which documents are added to the runs.
BATCHES = 6
#: Runs of one level that are merged to a run of the next.
FANOUT = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACE = " \t\n\x0b\f\r"


class LineRuns:
    """In how many documents each line hash occurs, in runs that are sorted by hash.

    All runs lie in the same buckets, so they are joined with each other and with
    a new batch by merging, without a shuffle of theirs. Each batch becomes a run
    of the lowest level; a full level is merged into one run of the next, so a
    count is rewritten as often as there are levels.
    """

    def __init__(self, spark: SparkSession, folder: str, least_documents: int = LEAST_DOCUMENTS) -> None:
        self.folder = folder
        self.least_documents = least_documents
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    def add(self, hashes: DataFrame) -> None:
        """Count a batch, which has one row `key` for each line hash of each document.

        Lines that a run already shows to be repeated need no more counting. Only
        the most frequent are counted on: whoever joins them has to know them.
        """
        counts = hashes.groupBy("key").agg(F.count("*").alias("documents"))
        for run in self._runs():
            settled = run.where(F.col("documents") >= self.least_documents).select(F.col("key").alias("settled"))
            known = (F.col("key") == F.col("settled")) & (F.col("documents") < COUNTED_ON)
            counts = counts.join(settled.hint("merge"), known, "left_anti")
        self._put(0, counts)

    def repeated(self) -> DataFrame:
        """(key, documents) of all lines in enough documents.

        `documents` misses fewer than COUNTED_ON documents of each batch.
        """
        return reduce(_merged, self._runs()).where(F.col("documents") >= self.least_documents)

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _put(self, level: int, counts: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(staged_in_buckets(counts, "key", self.buckets, self.folder))
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, reduce(_merged, full))


def _merged(one: DataFrame, other: DataFrame) -> DataFrame:
    both = one.withColumnRenamed("documents", "more").join(other.hint("merge"), "key", "full")
    return both.select("key", (F.coalesce("more", F.lit(0)) + F.coalesce("documents", F.lit(0))).alias("documents"))


def line_hashes(text: Column, least_characters: int = LEAST_CHARACTERS) -> Column:
    """A hash of each line without the white space around it and with A-Z in lower case.

    Null for lines of fewer characters.
    """
    lines = F.split(F.translate(text, UPPER, LOWER), "\n")
    lines = F.transform(lines, lambda line: F.btrim(line, F.lit(SPACE)))
    return F.transform(lines, lambda line: F.when(F.length(line) >= least_characters, F.xxhash64(line)))


def _without(text: Column, dropped: Column) -> Column:
    """The lines of `text` but for those at the places `dropped`, sorted and from 0.

    Slices between the dropped lines are joined, so each line is copied once.
    """

    def left(lines: Column) -> Column:
        gaps = F.arrays_zip(
            F.concat(F.array(F.lit(-1)), dropped).alias("after"), F.concat(dropped, F.array(F.size(lines))).alias("before")
        )
        parts = F.transform(gaps, lambda gap: F.slice(lines, gap["after"] + 2, gap["before"] - gap["after"] - 1))
        return F.array_join(F.flatten(parts), "\n")

    # The text is split once and not for each gap.
    return F.element_at(F.transform(F.array(F.split(text, "\n")), left), 1)


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: list[str] | None = None,
    least_documents: int = LEAST_DOCUMENTS,
    least_characters: int = LEAST_CHARACTERS,
) -> DataFrame:
    """Drop every line that stands in at least `least_documents` documents, wherever it stands.

    Returns `row` (a struct of the columns in `keep`, by default all), `n_lines`
    and `n_dropped`, and `kept_text`, the other lines of the whole text. Lines
    count as equal if they differ only in the white space around them and in the
    case of A-Z. Lines of fewer than `least_characters` always stay, which spares
    blank ones.

    1. Each text becomes the hashes of its lines.
    2. The hashes are counted in batches of documents; see `LineRuns`.
    3. The places of repeated lines meet the texts again by document.

    A null or empty text is one empty line. Every row counts as a document, also
    one that repeats another or has no number. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    given = docs.select(
        F.struct(*(F.col(f"`{name}`") for name in keep or docs.columns)).alias("row"),
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    with scratch_folder(spark) as folder:
        hashed = staged(given.select("id", "text_hash", line_hashes(F.col("text"), least_characters).alias("keys")), folder)
        runs = LineRuns(spark, folder, least_documents)
        for batch in range(BATCHES):
            own = hashed.where(F.pmod("text_hash", F.lit(BATCHES)) == batch)
            runs.add(own.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null"))
        repeated = staged(runs.repeated(), folder)
        places = hashed.select("id", "text_hash", F.posexplode("keys").alias("place", "key")).where("key is not null")
        dropped = staged(
            join_totals(places, repeated, "key", "documents")
            .groupBy("id", "text_hash")
            .agg(F.array_sort(F.collect_set("place")).alias("dropped"))
        )
    same = given["id"].eqNullSafe(dropped["id"]) & (given["text_hash"] == dropped["text_hash"])
    return given.join(dropped, same, "left").select(
        "row",
        F.size(F.split("text", "\n")).alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("dropped"))).alias("kept_text"),
    )


def line_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document without the lines that ten or more documents share, as counts and a digest."""
    found = drop_repeated_lines(read_table(spark, folder, "documents"), keep=["doc_id"])
    return found.select(
        "row.doc_id",
        F.col("n_lines").cast("long").alias("n_lines"),
        F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


LINE_DIGESTS_SQL = """
WITH lines AS (
    SELECT doc_id,
           unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
),
keyed AS (
    SELECT *, translate(trim(line, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
repeated AS (
    SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10
),
marked AS (SELECT keyed.*, key IN (SELECT key FROM repeated) AS dropped FROM keyed)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked
GROUP BY doc_id
"""
