"""Conversations in reply order, from messages that quote each other."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.staging import scratch_folder, staged

#: Message numbers that one task handles in order. A longer thread is dealt out in parts.
PART = 10_000
QUOTE_MARKS = re.compile(r"\s*((?:>\s?)*)(.*)")


def passage_hash(text: str) -> int:
    """A 64-bit hash that ignores case and white space."""
    normalised = " ".join(text.lower().split()).encode()
    return int.from_bytes(hashlib.blake2b(normalised, digest_size=8).digest(), "little", signed=True)


def parse_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and its quoted passages with their quote levels.

    Neighbouring lines of one level are one passage; a blank line within stays in it.
    """
    own, quoted = [], []
    last = 0
    for line in text.split("\n"):
        marks, content = QUOTE_MARKS.fullmatch(line.replace("\r", " ")).groups()
        level = marks.count(">")
        if not level:
            own.append(line)
        elif level == last:
            quoted[-1][1].append(content)
        else:
            quoted.append((level, [content]))
        last = level
    passages = ((level, "\n".join(lines).strip()) for level, lines in quoted)
    return "\n".join(own).strip(), [(level, passage) for level, passage in passages if passage]


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, said, quotes = [], [], []
        for text in batch.column("text").to_pylist():
            own, quoted = parse_quotes(text or "")
            texts.append(own)
            lines = [line for line in own.split("\n") if line.strip()]
            said.append(sorted({passage_hash(part) for part in [own, *lines] if part}))
            quotes.append(
                [
                    {"level": level, "whole": whole, "hash": passage_hash(words)}
                    for level, passage in quoted
                    for whole, parts in ((True, [passage]), (False, passage.split("\n")))
                    for words in parts
                    if words.strip()
                ]
            )
        kind = pa.struct([("level", pa.int32()), ("whole", pa.bool_()), ("hash", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [
                *batch.columns[:-1],
                pa.array(texts, pa.string()),
                pa.array(said, pa.list_(pa.int64())),
                pa.array(quotes, pa.list_(kind)),
            ],
            [*batch.schema.names[:-1], "own_text", "said", "quotes"],
        )


def _running(table: DataFrame, keys: list[str], value: str, by: str, total) -> DataFrame:
    """Add `before`: `total`, such as a sum or maximum, of `value` over the rows of smaller `by`.

    The numbers `by` of one group fall into parts; what all earlier parts come to is
    worked out from one row for each part, so a large group fills no single task.
    """
    parts = table.withColumn("part", F.floor(F.col(by) / PART))
    ahead = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.groupBy(*keys, "part").agg(total(value).alias("all")).withColumn("earlier", total("all").over(ahead))
    within = Window.partitionBy(*keys, "part").orderBy(by).rangeBetween(Window.unboundedPreceding, -1)
    same = F.lit(True)
    for name in (*keys, "part"):
        earlier = earlier.withColumnRenamed(name, f"_{name}")
        same &= F.col(name).eqNullSafe(F.col(f"_{name}"))
    return parts.withColumn("own", total(value).over(within)).join(earlier, same).select(*table.columns, "own", "earlier")


def _origins(parsed: DataFrame) -> DataFrame:
    """(thread, number, level, whole, origin): the latest earlier message that says each quoted part."""
    said = parsed.select("thread", "number", F.explode("said").alias("hash"))
    quoted = parsed.select("thread", "number", F.explode("quotes").alias("quote")).select("thread", "number", "quote.*")
    said = said.select("*", F.lit(None).cast("int").alias("level"), F.lit(False).alias("whole"), F.col("number").alias("from"))
    quoted = quoted.select("thread", "number", "hash", "level", "whole", F.lit(None).cast("long").alias("from"))
    asked = quoted.select("thread", "hash").distinct()
    both = said.join(asked, ["thread", "hash"], "left_semi").select(quoted.columns).union(quoted)
    return (
        _running(both, ["thread", "hash"], "from", "number", F.max)
        .withColumn("origin", F.coalesce("own", "earlier"))
        .where("level is not null and origin is not null")
    )


def _reply_positions(messages: DataFrame, folder: str) -> DataFrame:
    """(thread, number, depth, position) of messages (thread, number, reply_to) in reply order.

    A message stands after all earlier replies to the same message and everything
    below them. Messages are joined with those 1, 2, 4, ... replies above them, so
    the number of joins grows with the logarithm of the longest chain of replies,
    and no chain is ever held as a whole.
    """
    above = [staged(messages.select("thread", "number", F.col("reply_to").alias("up"), F.lit(1).cast("long").alias("size")), folder)]
    while not above[-1].where("up is not null").isEmpty():
        now = above[-1]
        below = now.where("up is not null").groupBy("thread", F.col("up").alias("number")).agg(F.sum("size").alias("more"))
        upper = now.select("thread", F.col("number").alias("up"), F.col("up").alias("next"))
        step = now.join(below, ["thread", "number"], "left").join(upper, ["thread", "up"], "left")
        size = (F.col("size") + F.coalesce("more", F.lit(0))).alias("size")
        above.append(staged(step.select("thread", "number", F.col("next").alias("up"), size), folder))
    sized = messages.join(above[-1].select("thread", "number", "size"), ["thread", "number"])
    placed = _running(sized, ["thread", "reply_to"], "size", "number", F.sum).select(
        "thread",
        "number",
        F.lit(0).cast("long").alias("depth"),
        (F.coalesce("own", F.lit(0)) + F.coalesce("earlier", F.lit(0))).alias("position"),
    )
    for step in above[:-1]:
        placed = staged(placed, folder)
        upper = placed.select("thread", F.col("number").alias("up"), F.col("depth").alias("d"), F.col("position").alias("p"))
        placed = (
            placed.join(step.select("thread", "number", "up"), ["thread", "number"])
            .join(upper, ["thread", "up"], "left")
            .select(
                "thread",
                "number",
                F.when(F.col("d").isNull(), F.col("depth")).otherwise(F.col("depth") + F.col("d") + 1).alias("depth"),
                F.when(F.col("p").isNull(), F.col("position")).otherwise(F.col("position") + F.col("p") + 1).alias("position"),
            )
        )
    return placed


def reply_order(
    messages: DataFrame,
    thread_column: str = "conv_id",
    number_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Link quoted passages to the messages they come from and order each conversation by reply.

    Returns one row per message, sorted by conversation and reply order: `row` (a
    struct of the columns in `keep`, by default all), `thread`, `number`,
    `reply_to` (the message quoted at the first level), `depth` (how many messages
    are above it) and `position` (its place in the reply order, from 0), `own_text`
    without quotes, and `chat`, the text under a line that names the role.

    A passage, and each of its lines, comes from the latest earlier message of its
    thread that says it. A message answers the one that most whole passages of the
    first quote level come from, then most lines, then the latest. Where only
    deeper levels are known, the least deep one counts. A message without a known
    quotation starts a line of its own; such messages and replies to one message
    stand by their number.

    Null texts count as empty, null roles as user. Repeated numbers in a thread are
    versions of one message and share its links and place; messages without thread
    or number have neither. A thread may have any number of messages, so it stays a
    run of rows and is never one row. An empty table gives an empty one.
    """
    columns = [F.col(f"`{name}`") for name in keep or messages.columns]
    given = messages.select(
        F.struct(*columns).alias("row"),
        F.col(thread_column).alias("thread"),
        F.col(number_column).cast("long").alias("number"),
        F.coalesce(F.col(role_column), F.lit("user")).alias("role"),
        F.col(text_column).alias("text"),
    )
    schema = given.drop("text").schema.add("own_text", "string")
    hashes = given.select(
        F.array().cast("array<bigint>").alias("said"),
        F.array().cast("array<struct<level:int,whole:boolean,hash:bigint>>").alias("quotes"),
    ).schema
    for field in hashes:
        schema = schema.add(field.name, field.dataType)
    parsed = staged(given.mapInArrow(_parsed, schema))
    with scratch_folder(messages.sparkSession) as folder:
        numbered = parsed.where("thread is not null and number is not null")
        links = (
            _origins(numbered)
            .groupBy("thread", "number", "level", "origin")
            .agg(F.count_if("whole").alias("passages"), F.count("*").alias("parts"))
            .groupBy("thread", "number")
            .agg(F.max(F.struct(-F.col("level"), "passages", "parts", "origin"))["origin"].alias("reply_to"))
        )
        known = staged(numbered.select("thread", "number").distinct().join(links, ["thread", "number"], "left"), folder)
        places = staged(known.join(_reply_positions(known, folder), ["thread", "number"]))
    return (
        parsed.join(places, ["thread", "number"], "left")
        .select(
            "row",
            "thread",
            "number",
            "reply_to",
            "depth",
            "position",
            "own_text",
            F.concat(F.lit("<|"), "role", F.lit("|>\n"), "own_text").alias("chat"),
        )
        .orderBy("thread", "position", "number")
    )
