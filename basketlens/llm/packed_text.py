"""Text columns as flat byte arrays: words, their hashes and row bounds.

Whole slices of a column are handled at once, so the cost of a word is a few
array operations and not a Python object.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Text handled at once, in bytes. A longer row makes a slice of its own.
SLICE_BYTES = 1_000_000
#: Words of more bytes than this are hashed one by one.
LONG_WORD = 128


def carried(docs: DataFrame, text_column: str, keep: list[str] | None) -> DataFrame:
    """Columns to keep as the struct `row`, and `text` beside it unless the struct has it."""
    names = keep or docs.columns
    row = F.struct(*(F.col(f"`{name}`") for name in names)).alias("row")
    text = [] if text_column in names else [F.col(f"`{text_column}`").alias("text")]
    return docs.select(row, *text)


def texts(batch: pa.RecordBatch, text_column: str = "text") -> pa.Array:
    """The text column of a batch made by `carried`, or simply named `text`."""
    if "text" in batch.schema.names:
        return batch.column("text")
    return batch.column("row").field(text_column)


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks; what they keep is missing in the next stage.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(
    batches: Iterable[pa.RecordBatch], text_column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold at most `max_bytes`."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(texts(batch, text_column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last
        release_memory()


def packed_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows of a string or binary column without nulls, and the n + 1 row bounds."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the n + 1 row bounds; null counts as empty."""
    return packed_bytes(pc.fill_null(column.cast(pa.large_string()), ""))


def byte_table(separators: Iterable[int]) -> np.ndarray:
    """A flag for each byte value: part of a word or not."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def _lower_case() -> np.ndarray:
    """Each byte value, with a-z for A-Z."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    return table


def word_spans(
    data: np.ndarray, bounds: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and each row's bounds in the words."""
    inside = table[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for each word, and the distinct words in the order of their numbers.

    Words are told apart by all their bytes. They stand in text order without overlap.
    """
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    if len(starts) and (starts[1:] != ends[:-1]).any():
        change = np.zeros(len(data) + 1, np.int8)
        change[starts] += 1
        np.subtract.at(change, ends, 1)
        data = data[np.cumsum(change[:-1], dtype=np.int8).view(bool)]
    elif len(starts):
        data = data[starts[0] : ends[-1]]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each span.

    Eight bytes at a time are mixed into the hashes of all spans that have them.
    """
    sizes = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    # The eight bytes from each place on as one number.
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mixed(sizes.astype(np.uint64))
    left = np.flatnonzero(sizes <= LONG_WORD)
    for at in range(0, LONG_WORD, 8):
        values = eights[starts[left] + at]
        beyond = np.minimum(63, np.maximum(0, at + 8 - sizes[left]) * 8).astype(np.uint64)
        hashes[left] = mixed(hashes[left] + ((values << beyond) >> beyond))
        left = left[sizes[left] > at + 8]
        if not len(left):
            break
    for span in np.flatnonzero(sizes > LONG_WORD).tolist():
        hashes[span] = xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def words(
    data: np.ndarray, bounds: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, ASCII letters in lower case, and each row's bounds in them."""
    starts, ends, rows = word_spans(data, bounds, table)
    return span_hashes(_lower_case()[data], starts, ends), rows


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each `length` consecutive 64-bit values, in which their order counts."""
    count = max(0, len(values) - length + 1)
    found = np.full(count, length, np.uint64)
    for ahead in range(length):
        found = mixed(found + values[ahead : ahead + count])
    return found
