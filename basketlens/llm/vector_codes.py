"""Short codes for vectors, by product quantisation in exact integer arithmetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.hot_keys import join_totals
from basketlens.sources.tables import read_table
from basketlens.staging import scratch_folder, staged

#: Integer steps in 1, equal parts of a vector, entries of a part's codebook, and times that it is refitted.
SCALE, PARTS, ENTRIES, FITS = 256, 16, 64, 2
#: Vectors that are compared with the codebooks at once.
SLICE = 4096


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split integers into digits of `bits` bits, the lowest first and only the last one signed.

    The digits are floats, so that BLAS multiplies them.
    """
    found = []
    while values.size and max(-int(values.min()) - 1, int(values.max())) >> bits:
        found.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*found, values.astype(np.float64)]


def exact_products(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Inner products of all int64 rows with all entries, to the last digit.

    A sum of products of two digits stays below 2 to the 53, where floats hold
    every integer. Shifted into place, the sums are added as 64-bit integers.
    """
    bits = (53 - int(rows.shape[-1]).bit_length()) // 2
    total = np.zeros((*rows.shape[:-1], entries.shape[-2]), np.int64)
    turned = [digit.swapaxes(-1, -2) for digit in limbs(entries, bits)]
    for i, own in enumerate(limbs(rows, bits)):
        for j, other in enumerate(turned):
            total += (own @ other).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(rows: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part of each row the first of its nearest entries, and the squared distance.

    `rows` are (parts, rows, length) and `codebooks` (parts, entries, length).
    """
    norms = np.einsum("pes,pes->pe", codebooks, codebooks)
    beyond = norms[:, None, :] - 2 * exact_products(rows, codebooks)
    nearest = beyond.argmin(axis=2)
    least = np.take_along_axis(beyond, nearest[:, :, None], axis=2)[:, :, 0]
    return nearest, least + np.einsum("prs,prs->pr", rows, rows)


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    return np.ascontiguousarray(flat.reshape(len(column), parts, -1).swapaxes(0, 1))


def _sums(codebooks: np.ndarray):
    """Add up the parts nearest to each entry, over all rows of a task."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, length = codebooks.shape
        totals = np.zeros((parts * entries, length), np.int64)
        counts = np.zeros(parts * entries, np.int64)
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                rows = _parts(batch.column("steps").slice(start, SLICE), parts)
                place = nearest_entries(rows, codebooks)[0] + entries * np.arange(parts)[:, None]
                np.add.at(totals, place.ravel(), rows.reshape(-1, length))
                counts += np.bincount(place.ravel(), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {
                "place": np.repeat(used, length),
                "component": np.tile(np.arange(length), len(used)),
                "total": totals[used].ravel(),
                "rows": np.repeat(counts[used], length),
            }
        )

    return add_up


def _refitted(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them."""
    sums = (
        vectors.select("steps")
        .mapInArrow(_sums(codebooks), "place long, component long, total long, rows long")
        .groupBy("place", "component")
        .agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
        .toArrow()
    )
    place, component, total, rows = (sums[name].to_numpy() for name in ("place", "component", "total", "rows"))
    flat = codebooks.reshape(-1, codebooks.shape[2]).copy()
    flat[place, component] = total // rows
    return flat.reshape(codebooks.shape)


def _coded(codebooks: np.ndarray):
    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{entry:02x}" for entry in range(codebooks.shape[1])])
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                nearest, distance = nearest_entries(_parts(part.column("steps"), len(codebooks)), codebooks)
                codes = ["".join(row) for row in digits[nearest.T].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("label"), pa.array(codes, pa.string()), pa.array(distance.sum(axis=0))],
                    ["row", "label", "code", "error"],
                )

    return code


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    keep: list[str] | None = None,
    parts: int = PARTS,
    entries: int = ENTRIES,
    fits: int = FITS,
) -> tuple[DataFrame, np.ndarray]:
    """Code each vector by the nearest entry of a codebook for each of its parts.

    Returns the codes and the codebooks (parts, entries, length). The codes have
    `row` (a struct of the columns in `keep`, by default all), `code` (two hex
    digits for each part), `error` (the squared distance of vector and code) and
    `label_error`, the errors of all vectors of the label added up; null is a label.

    Components become whole steps of 1/256, rounded down, and all later sums are
    exact, so results do not depend on how rows are spread over tasks. A codebook
    starts as the parts of the vectors with the smallest numbers; each fit moves
    an entry to the mean of the parts nearest to it. Of equally near entries the
    first counts. Only codebooks and their sums, of fixed size, pass the driver.

    Vectors that are null or empty or hold a null or non-finite component are left
    out, and so are those of another length than most and those so long that
    their squared distances exceed 64 bits. Rows without a number start no entry
    before numbered ones; repeated rows count each. An empty table gives an empty
    one and no codebooks. `entries` is at most 256.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    given = vectors.select(
        F.struct(*(F.col(f"`{name}`") for name in keep or vectors.columns)).alias("row"),
        F.col(id_column).alias("id"),
        F.col(label_column).alias("label"),
        vector.alias("vector"),
    )
    size = F.size("vector")
    # The sum of (2 x)^2 over all components has to stay below 2 to the 62.
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) * SCALE < F.sqrt(F.pow(F.lit(2.0), 60) / size) - 1, F.lit(False)))
    steps = F.transform("vector", lambda x: F.floor(x * SCALE).cast("long"))
    schema = given.select("row", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    with scratch_folder(spark) as folder:
        usable = staged(given.where((size > 0) & finite).select("row", "id", "label", steps.alias("steps")), folder)
        common = usable.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), "size").first()
        length = common["size"] if common else parts
        if length % parts:
            raise ValueError(f"vectors of {length} components have no {parts} equal parts")
        usable = usable.where(F.size("steps") == length)
        first = usable.orderBy(F.asc_nulls_last("id"), "steps").limit(entries).select("steps").toArrow()
        codebooks = _parts(first["steps"].combine_chunks(), parts) if len(first) else np.zeros((parts, 1, length // parts), np.int64)
        for _ in range(fits):
            codebooks = _refitted(usable, codebooks)
        coded = staged(usable.select("row", "label", "steps").mapInArrow(_coded(codebooks), schema), folder)
        totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("rows"))
        found = staged(join_totals(coded, staged(totals, folder), "label", "rows"))
    return found.select("row", "code", "error", "label_error"), codebooks if len(first) else codebooks[:, :0]


def vector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every stored embedding in 16 parts, with its error and that of its label."""
    found, codebooks = compress_vectors(read_table(spark, folder, "embeddings"), keep=["vec_id"])
    return found.select(
        "row.vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
