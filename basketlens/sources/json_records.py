"""Records of large JSON files that hold one array each, found by many tasks.

Spark cuts a file into blocks of whole pieces, each of which ends at a closing brace.
Whether a block starts inside a text, and how deep in brackets, depends on all pieces
before it, so a first pass notes for each block how it would end from either start, and
those few notes give every block its true start. Records that cross a block's end are
put together from their parts.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.records import BLOCK, lines_by_block

TEXT = r'"(?:[^"\\]++|\\.)*+"'
TEXTS, OUTSIDE = re.compile(TEXT, re.DOTALL), re.compile(f'(?:[^"]++|{TEXT})*+', re.DOTALL)
REST_OF_TEXT = re.compile(r'(?:[^"\\]++|\\.)*+"', re.DOTALL)
SPACE = " \t\r\n"


def _after(piece: str, in_text: bool) -> tuple[bool, int]:
    """Whether a piece ends inside a text, and by how many brackets it goes deeper."""
    if in_text:
        rest = REST_OF_TEXT.match(piece)
        if rest is None:
            return True, 0
        piece = piece[rest.end() :]
    end = OUTSIDE.match(piece).end()
    marks = TEXTS.sub("", piece[:end])
    return end < len(piece), marks.count("{") + marks.count("[") - marks.count("]")


def json_records(spark: SparkSession, path: str) -> DataFrame | None:
    """One text row, `value`, in one line, for each element of the arrays; None if a file holds no complete array."""
    text = spark.read.option("lineSep", "}").text(path)
    if text.columns != ["value"]:
        return None
    pieces = text.select("value", *[F.col(f"_metadata.{name}") for name in BLOCK])

    def ends_of_blocks(batches):
        ends = {}
        for block, group in lines_by_block(batches):
            for started in (False, True):
                in_text, depth, least, array = ends.get((*block, started)) or (started, 0, 0, group[0].lstrip(SPACE)[:1] == "[")
                for piece in group:
                    in_text, deeper = _after(piece, in_text)
                    depth += deeper - (not in_text)
                    if not in_text:
                        least = min(least, depth)
                ends[*block, started] = (in_text, depth, least, array)
        if ends:
            names = [*BLOCK, "started", "in_text", "depth", "least", "array"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*key, *end))) for key, end in ends.items()])

    found = pieces.mapInArrow(
        ends_of_blocks,
        "file_path string, file_block_start long, started boolean, in_text boolean, depth long, least long, array boolean",
    )
    ends = {(row[0], row[1], row[2]): tuple(row[3:]) for row in found.collect()}
    #: For each block: whether it starts inside a text, how deep, and the block where the record began that it starts in.
    starts: dict[tuple[str, int], tuple[bool, int, int | None]] = {}
    last: dict[str, tuple[bool, int]] = {}
    for name, start in sorted({key[:2] for key in ends}):
        if name not in last:
            in_text, depth, since = False, 0, None
            if not ends[name, start, False][3]:
                return None
        starts[name, start] = (in_text, depth, since)
        ended, deeper, least, _ = ends[name, start, in_text]
        if since is None or depth + least <= 1:
            since = start
        in_text, depth = ended, depth + deeper
        if not in_text and depth == 1:
            since = None
        last[name] = (in_text, depth)
    # No brace follows the bracket that closes an array.
    if any(end != (False, -1) for end in last.values()):
        return None

    def records_of(crossing: bool):
        """Whole records, or the parts of those that cross a block's end."""

        def cut(batches):
            at, held, out = None, [], []

            def end_record(whole: bool) -> None:
                value = "".join(held)
                if since is None:
                    value = value.lstrip(SPACE)[1:] if first else value
                    value = value.lstrip(SPACE + ",")
                if value and (whole and since is None) != crossing:
                    out.append((at[0], at[1] if since is None else since, at[1], re.sub(r"[\r\n]", " ", value)))
                held.clear()

            for block, group in lines_by_block(batches):
                if block != at:
                    if held:
                        end_record(False)
                    at, first = block, block[1] == 0
                    in_text, depth, since = starts[block]
                for piece in group:
                    in_text, deeper = _after(piece, in_text)
                    depth += deeper
                    if not in_text and depth <= 0:
                        # The end of the array; what stands before its bracket are elements without braces.
                        held.append(piece[: piece.rindex("]")].rstrip(SPACE))
                        end_record(True)
                        break
                    held.append(piece + "}")
                    depth -= not in_text
                    if not in_text and depth == 1:
                        end_record(True)
                        first, since = False, None
                yield batch_of(out)
                out.clear()
            if held:
                end_record(False)
                yield batch_of(out)

        def batch_of(rows):
            columns = list(zip(*rows)) or [[]] * 4
            types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["file", "began", "start", "value"])

        return cut

    schema = "file string, began long, start long, value string"
    parts = F.sort_array(F.collect_list(F.struct("start", "value")))["value"]
    crossing = pieces.mapInArrow(records_of(True), schema).groupBy("file", "began").agg(F.array_join(parts, "").alias("value"))
    records = pieces.mapInArrow(records_of(False), schema).select("value").unionByName(crossing.select("value"))
    # Elements other than objects stay in an array.
    in_array = F.concat(F.lit("["), "value", F.lit("]"))
    return records.select(F.when(F.col("value").startswith("{"), F.col("value")).otherwise(in_array).alias("value"))
