"""Stretches of words that repeat with a fixed period, found along diagonals."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm import packed_text

#: Words of the shortest run.
LEAST_WORDS = 12
#: White space: everything else is part of a word.
SPACE = [0x20, *range(0x09, 0x0E)]
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _diagonals(
    places: np.ndarray, keys: np.ndarray, before: np.ndarray, least: int, most: int
) -> list[tuple[int, int]]:
    """(lag, place) where a match with an earlier occurrence begins, for lags from `least` to below `most`.

    `places` are sorted by key and then by place. A match begins where the words
    before both occurrences differ. Occurrences with one word before them are
    passed over together: a match with any of them began earlier.
    """
    follows = (keys[1:] == keys[:-1]) & (before[places[1:]] == before[places[:-1]])
    first_alike = np.maximum.accumulate(np.where(np.concatenate([[True], ~follows]), np.arange(len(places)), 0))
    found = []
    later = np.arange(1, len(places))
    earlier = later - 1
    while len(later):
        lag = places[later] - places[earlier]
        near = (earlier >= 0) & (keys[earlier] == keys[later]) & (lag < most)
        later, earlier, lag = later[near], earlier[near], lag[near]
        begins = before[places[later]] != before[places[earlier]]
        wanted = begins & (lag >= least)
        found += zip(lag[wanted].tolist(), places[later[wanted]].tolist(), strict=True)
        earlier = np.where(begins, earlier, first_alike[earlier]) - 1
    return sorted(found)


def _matching(words: np.ndarray, place: int, lag: int, end: int) -> int:
    """How many words from `place` on equal those `lag` words before them."""
    length, step = 0, 64
    while place + length < end:
        stop = min(end, place + length + step)
        differ = words[place + length : stop] != words[place + length - lag : stop - lag]
        if differ.any():
            return length + int(differ.argmax())
        length, step = stop - place, step * 2
    return length


def find_runs(words: np.ndarray, bounds: np.ndarray, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, end, smallest period) of all runs, in the order of start and period.

    `words` holds a number for each word and `bounds` where each text begins and
    ends. A diagonal is the distance, or lag, from a word to an earlier occurrence.
    It stays active while the words after both go on agreeing, and is a run if it
    ends after enough of them: at least as many as its lag.

    So a long lag only matters where many words agree. Occurrences are therefore
    looked up by the words that follow them, twice as many for each doubling of
    the lag, and places without another occurrence are left out from then on.
    """
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    ends = bounds[1:][row]
    before = np.concatenate([[-1], words[:-1]])
    before[bounds[:-1][bounds[:-1] < len(words)]] = -1
    ahead = (least_words + 1) // 2
    hashes = packed_text.window_hashes(words.astype(np.uint64), ahead)
    hashes = packed_text.mixed(hashes + packed_text.mixed(row[: len(hashes)].astype(np.uint64) + np.uint64(1)))
    places = np.flatnonzero(np.arange(len(hashes)) + ahead <= ends[: len(hashes)])
    least_lag = 1
    runs: dict[int, list[tuple[int, int]]] = {}
    while len(places):
        places = places[np.argsort(hashes[places], kind="stable")]
        keys = hashes[places]
        again = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
        again = again[1:] | again[:-1]
        places, keys = places[again], keys[again]
        for lag, place in _diagonals(places, keys, before, least_lag, 2 * ahead):
            known = runs.setdefault(place - lag, [])
            # A multiple of a period that is known from the same start on is not the smallest.
            if any(lag % period == 0 and place < end for end, period in known):
                continue
            length = _matching(words, place, lag, int(ends[place]))
            if length >= max(lag, least_words - lag):
                known.append((place + length, lag))
        alive = np.zeros(len(words) + ahead, bool)
        alive[places] = True
        places = np.sort(places)
        places = places[alive[places + ahead]]
        places = places[places + 2 * ahead <= ends[places]]
        hashes[places] = packed_text.mixed(packed_text.mixed(hashes[places]) + hashes[places + ahead])
        ahead *= 2
        least_lag = ahead
    return sorted((start, end, period) for start, found in runs.items() for end, period in found)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by single spaces."""
    chosen = np.flatnonzero(kept)
    sizes = ends[chosen] - starts[chosen] + 1
    stops = np.cumsum(sizes)
    source = np.repeat(starts[chosen] - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)
    joined = np.append(data, np.uint8(0x20))[source]
    joined[stops - 1] = 0x20
    bounds = np.concatenate([[0], stops])[np.searchsorted(chosen, rows)]
    whole = joined.tobytes()
    # Each row's last space is left out.
    return pa.array(
        [whole[a : max(a, b - 1)].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)],
        pa.string(),
    )


def _searched(text_column: str, least_words: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = packed_text.byte_table(SPACE)
        for batch in packed_text.slices(batches, text_column):
            data, bounds = packed_text.text_bytes(packed_text.texts(batch, text_column))
            starts, ends, rows = packed_text.word_spans(data, bounds, table)
            words = packed_text.distinct_words(data, starts, ends)[0].astype(np.int64)
            runs = np.array(find_runs(words, rows, least_words), np.int64).reshape(-1, 3)
            repeats = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
            np.subtract.at(repeats, runs[:, 1], 1)
            text = np.searchsorted(rows, runs[:, 0], "right") - 1
            columns = [runs[:, 0] - rows[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(runs[:, 0], rows), pa.int32()),
                pa.StructArray.from_arrays([pa.array(column) for column in columns], fields=list(RUN)),
            )
            collapsed = _joined(data, starts, ends, rows, np.cumsum(repeats[:-1]) == 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.diff(rows)), lists, collapsed], ["row", "n_words", "runs", "collapsed"]
            )

    return search


def repeated_runs(
    docs: DataFrame, text_column: str = "text", keep: list[str] | None = None, least_words: int = LEAST_WORDS
) -> DataFrame:
    """Find all stretches of each whole text in which words repeat with one period.

    Returns `row` (a struct of the columns in `keep`, by default all), `n_words`,
    `runs` and `collapsed`. A run has at least `least_words` words and at least two
    periods; it is as long as it can be and listed with its smallest period, by
    start and then period. Runs may overlap. `collapsed` is the text with only the
    first period of each run, words joined by single spaces.

    Words are runs of anything but white space, and case counts. Null and blank
    texts have no words and no run. Each text is searched on its own, so repeated
    rows get equal results. The work grows with a text's length, not its square,
    even if it is one word over and over.
    """
    given = packed_text.carried(docs, text_column, keep)
    schema = given.select(
        "row",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:long,length:long,period:long>>").alias("runs"),
        F.lit("").alias("collapsed"),
    ).schema
    return given.mapInArrow(_searched(text_column, least_words), schema)
