"""Text quality by positive-unlabelled learning with non-negative risk."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import packed_text
from basketlens.llm.language import in_fold
from basketlens.llm.near_duplicates import SPACE
from basketlens.sources.tables import read_table

#: Trusted and unlabelled texts that the classifier is fitted on, at most as many of each.
SAMPLE = 20_000
#: Groups of bytes whose neighbourhoods are counted; all other bytes are symbols.
BYTE_GROUPS = (
    "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "'\"()-", "|<>{}[]=/\\",
)
HIDDEN, STEPS, RATE, DECAY = 16, 400, 0.02, 1e-3


def _group_table() -> np.ndarray:
    table = np.full(256, len(BYTE_GROUPS), np.int64)
    table[128:] = len(BYTE_GROUPS) + 1
    for number, group in enumerate(BYTE_GROUPS):
        table[list(group.encode())] = number
    return table


GROUPS = len(BYTE_GROUPS) + 2
FEATURES = GROUPS * GROUPS + 4


def features(texts: pa.Array) -> np.ndarray:
    """What each whole text looks like, whatever its language.

    Shares of neighbouring byte groups, then length, word length, and the shares
    of distinct words and distinct word pairs. An empty text is all zeros.
    """
    data, bounds = packed_text.text_bytes(texts)
    kinds = _group_table()[data]
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    inner = row[1:] == row[:-1]
    codes = (row[1:] * GROUPS + kinds[:-1]) * GROUPS + kinds[1:]
    pairs = np.bincount(codes[inner], minlength=len(texts) * GROUPS**2).reshape(len(texts), -1)
    words, rows = packed_text.words(data, bounds, packed_text.byte_table(SPACE))
    two = packed_text.window_hashes(words, 2)
    count = np.diff(rows)
    distinct = [
        (len(np.unique(words[a:b])), len(np.unique(two[a : max(a, b - 1)])))
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)
    ]
    shares = np.array(distinct, float).reshape(-1, 2) / np.maximum(np.column_stack([count, count - 1]), 1)
    size = np.diff(bounds)
    return np.column_stack(
        [pairs / np.maximum(size - 1, 1)[:, None], np.log1p(size), size / np.maximum(count, 1) / 10, shares]
    ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each row is of the trusted kind."""
        _, out = _forward((rows - self.mean) / self.scale, self.weights)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _forward(rows: np.ndarray, weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(rows @ weights[0] + weights[1])
    return hidden, hidden @ weights[2] + weights[3]


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk of positive-unlabelled learning.

    `prior` is the share of good texts among the unlabelled. The risk on bad texts
    is what the unlabelled texts show less what the good ones among them explain;
    where that falls below zero the step goes back up instead of fitting noise.
    """
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 1e-3
    rows = (np.concatenate([trusted, unlabelled]) - mean) / scale
    good = np.arange(len(rows)) < len(trusted)
    random = np.random.default_rng(3)
    weights = [
        random.normal(0, 1 / np.sqrt(rows.shape[1]), (rows.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        random.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN),
        np.zeros(1),
    ]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        hidden, out = _forward(rows, weights)
        chance = 1 / (1 + np.exp(-np.clip(out, -30, 30)))
        as_bad = np.logaddexp(0, out)
        bad_risk = as_bad[~good].mean() - prior * as_bad[good].mean()
        # Slopes of the loss as a good text, and of the loss as a bad one.
        up = np.where(good, prior * (chance - 1) / len(trusted), 0)
        down = np.where(good, -prior * chance / len(trusted), chance / len(unlabelled))
        slope = up + down if bad_risk >= 0 else -down
        back = np.outer(slope, weights[2]) * (1 - hidden**2)
        steps = [rows.T @ back, back.sum(axis=0), hidden.T @ slope, np.array([slope.sum()])]
        for number, change in enumerate(steps):
            change = change + DECAY * weights[number] * (number % 2 == 0)
            first[number] = 0.9 * first[number] + 0.1 * change
            second[number] = 0.999 * second[number] + 0.001 * change**2
            move = first[number] / (1 - 0.9**step) / (np.sqrt(second[number] / (1 - 0.999**step)) + 1e-8)
            weights[number] = weights[number] - RATE * move
    return QualityModel(mean, scale, weights)


def _described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in packed_text.slices(batches, "text"):
        rows = features(batch.column("text"))
        values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), FEATURES).cast(pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([batch.column("trusted"), values], ["trusted", "features"])


def train(docs: DataFrame, labels: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> QualityModel:
    """Fit the classifier on documents that `labels` marks as good, and on unlabelled ones.

    `labels` has `id_column` and `quality` (1 for good). Only good labels are
    learned from; the share of good ones among all labels, less one standard
    error, estimates the class prior. At most SAMPLE texts of each kind are used, chosen by the hash of their
    number; their numbers are sent to all executors. Without good texts or
    without documents, every text gets the prior as its score.
    """
    judged = labels.select(F.col(id_column).alias("id"), "quality").where("id is not null and quality is not null")
    share, count = judged.agg(F.avg((F.col("quality") == 1).cast("double")), F.count("*")).first()
    share = 0.5 if share is None else share
    # Too high a prior hides the bad texts; too low a one only makes good texts a little less sure.
    prior = min(max(share - np.sqrt(share * (1 - share) / max(count, 4)), 0.01), 0.99)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")

    def chosen(ids: DataFrame, trusted: bool) -> DataFrame:
        return ids.select("id", F.lit(trusted).alias("trusted")).orderBy(F.xxhash64("id"), "id").limit(SAMPLE)

    sample = chosen(judged.where("quality = 1"), True).union(chosen(texts, False))
    rows = (
        texts.join(F.broadcast(sample), "id")
        .select("trusted", "text")
        .mapInArrow(_described, "trusted boolean, features array<float>")
        .toArrow()
    )
    values = rows["features"].combine_chunks()
    table = np.asarray(values.flatten(), np.float64).reshape(-1, FEATURES) if len(rows) else np.zeros((0, FEATURES))
    trusted = np.asarray(rows["trusted"].to_pylist(), bool)
    if not trusted.any() or trusted.all():
        weights = [np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), np.array([np.log(prior / (1 - prior))])]
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), weights)
    order = np.lexsort(table.T[::-1])
    return fit(table[order][trusted[order]], table[order][~trusted[order]], prior)


def score(
    docs: DataFrame, model: QualityModel, text_column: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Return `row` (a struct of the columns in `keep`, by default all) and `score`, 0 to 1.

    Every whole text is scored; a null text scores as an empty one.
    """
    given = packed_text.carried(docs, text_column, keep)

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in packed_text.slices(batches, text_column):
            values = model.scores(features(packed_text.texts(batch, text_column)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(values, pa.float64())], ["row", "score"])

    return given.mapInArrow(rate, given.select("row").schema.add("score", "double"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every stored document; a third of the labels is held out from training."""
    docs = read_table(spark, folder, "documents")
    learned = ~in_fold("doc_id", 3, 1)
    model = train(docs.where(learned), read_table(spark, folder, "labels").where(learned))
    return score(docs, model, keep=["doc_id"]).select(
        "row.doc_id",
        in_fold("row.doc_id", 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
