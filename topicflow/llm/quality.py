"""Document quality from a chain model over lines.

A linear-chain conditional random field labels every line of a text good or
bad, from features of the line and its two neighbours. Forward-backward gives
each line's probability of being good; their mean, weighted by length, is the
document's score. Lines take their document's label for the learning.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.llm.columns import fold_of, schema_with, table
from topicflow.llm.words import follow

SAMPLE = 4000  # labelled documents to learn from, at most
LINES = 200_000  # lines of theirs, at most; each document has an equal part of them
GOOD = 0.7
# kinds of bytes: other, upper case, lower case, digit, space, sentence mark, quote or bracket, symbol
_KINDS = np.zeros(256, np.int64)
_KINDS[128:] = 2
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\x0b\x0c",
                                b".,;:?", b"'\"()[]-", b"!|*#$%&@<>{}=+_^~/\\`"), 1):
    _KINDS[list(_bytes)] = _kind
_FEATURES = 14


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line of a text, and the lines' lengths; a null or empty
    text is one empty line."""
    data = np.frombuffer(b"\n" + (text or "").encode(), np.uint8)
    starts = np.flatnonzero(data == 10)
    lengths = np.diff(np.append(starts, len(data))) - 1
    line = np.repeat(np.arange(len(starts)), lengths + 1)
    kinds = _KINDS[data]
    counts = np.bincount(line * 8 + kinds, minlength=8 * len(starts)).reshape(-1, 8).astype(float)
    counts[:, 0] -= 1  # the line break
    size = np.maximum(lengths, 1)[:, None]
    words = np.bincount(line[1:], (kinds[1:] != 4) & ((kinds[:-1] == 4) | (data[:-1] == 10)), len(starts))
    alike = np.bincount(line[1:], (data[1:] == data[:-1]) & (kinds[1:] == 7), len(starts))
    last = data[np.append(starts[1:], len(data)) - 1]
    sums = np.add.reduceat(data.astype(np.uint64) * np.cumsum(data.astype(np.uint64)), starts)
    again = len(starts) > 1 and np.unique(sums, return_inverse=True, return_counts=True)
    repeats = again[2][again[1]] - 1 if again else np.zeros(len(starts))
    features = np.column_stack((
        np.sqrt(counts[:, 1:] / size), np.log1p(lengths), np.log1p(lengths / np.maximum(words, 1)),
        np.sqrt(alike / size[:, 0]), np.isin(last, list(b".?!")), np.minimum(repeats, 3), lengths == 0, counts[:, 0] / size[:, 0]))
    return features, lengths


def with_neighbours(features: np.ndarray, outside: float = 0.0) -> np.ndarray:
    """Features of each line, the one before and the one after it, and a constant.
    Lines before the first and after the last have ``outside`` for each feature."""
    edge = np.full((1, features.shape[1]), outside)
    return np.hstack((features, np.vstack((edge, features[:-1])), np.vstack((features[1:], edge)), np.ones((len(features), 1))))


def marginals(bias: np.ndarray, stay: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and of each pair of labels (bad or
    good, then bad or good) of the line before and it.

    ``bias``: log odds of good by the features; ``stay``: 2 x 2 weights of label
    pairs; text i has the lines ``first[i]:first[i + 1]``. All texts take each
    step along the chain together.
    """
    n, sizes = len(bias), np.diff(first)
    own = np.column_stack((np.exp(-np.maximum(bias, 0)), np.exp(np.minimum(bias, 0))))
    move = np.exp(stay)
    ahead, back = own / own.sum(1, keepdims=True), np.full((n, 2), 0.5)
    order = np.argsort(-sizes, kind="stable")
    running = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), "right")
    for step in range(1, len(running)):
        at = first[order[:running[step]]] + step
        now = ahead[at - 1] @ move * own[at]
        ahead[at] = now / now.sum(1, keepdims=True)
    for step in range(len(running) - 1, 0, -1):
        at = first[order[:running[step]]] + step
        now = (back[at] * own[at]) @ move.T
        back[at - 1] = now / now.sum(1, keepdims=True)
    good = ahead * back
    pairs = np.zeros((n, 2, 2))
    inner = np.setdiff1d(np.arange(n), first[:-1])
    pairs[inner] = ahead[inner - 1][:, :, None] * move * (own * back)[inner][:, None, :]
    pairs[inner] /= pairs[inner].sum((1, 2), keepdims=True)
    return good[:, 1] / good.sum(1), pairs


class LineModel:
    """Weights of the chain model."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, stay: np.ndarray):
        self.mean, self.scale, self.weights, self.stay = mean, scale, weights, stay

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Mean probability of the lines of each text, by length."""
        first = np.cumsum([0, *(len(x) for x, _ in texts)])
        bias = np.concatenate([with_neighbours((x - self.mean) / self.scale) @ self.weights for x, _ in texts])
        good, _ = marginals(bias, self.stay, first)
        weight = np.concatenate([n for _, n in texts]) + 1.0
        return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])

    @classmethod
    def fit(cls, texts: list[np.ndarray], labels: np.ndarray, steps: int = 150, rate: float = 0.1) -> LineModel:
        """Maximum likelihood of the labelled lines, each text counting the same.

        ``texts``: lines of each text, with their neighbours, NaN outside the text.
        """
        if not texts:
            return cls(np.zeros(_FEATURES), np.ones(_FEATURES), np.zeros(3 * _FEATURES + 1), np.zeros((2, 2)))
        first = np.cumsum([0, *map(len, texts)])
        inputs = np.vstack(texts).astype(float)
        own = inputs[:, :_FEATURES]
        mean, scale = own.mean(0), own.std(0) + 1e-3
        inputs[:, :-1] = np.nan_to_num((inputs[:, :-1] - np.tile(mean, 3)) / np.tile(scale, 3))
        truth = np.repeat(labels, np.diff(first)).astype(float)
        share = np.repeat(1 / np.diff(first), np.diff(first)) / len(texts)
        inner = np.ones(len(truth), bool)
        inner[first[:-1]] = False
        weights = np.zeros(inputs.shape[1] + 4)
        speed, size = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            good, pairs = marginals(inputs @ weights[:-4], weights[-4:].reshape(2, 2), first)
            pairs = -pairs
            pairs[inner, truth[inner].astype(int), truth[inner].astype(int)] += 1
            slope = np.append(((truth - good) * share) @ inputs, np.einsum("i,ijk->jk", share, pairs).ravel()) - 1e-4 * weights
            speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
            weights += rate * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        return cls(mean, scale, weights[:-4], weights[-4:].reshape(2, 2))


def drawn_lines(size: int, most: int, key: int) -> np.ndarray:
    """Numbers of the lines to learn from, in order: all ``size`` of a text, or
    ``most`` of them from anywhere in it, picked by a hash of ``key`` and number."""
    every = np.arange(size)
    if size <= most:
        return every
    return np.sort(np.argsort(follow(np.array([key]).view(np.uint64), every.astype(np.uint64)), kind="stable")[:most])


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", sample: int = SAMPLE, lines: int = LINES) -> LineModel:
    """Learns from at most ``sample`` labelled documents, picked by a hash of
    their id, and at most ``lines`` lines of them: a text longer than its equal
    part of these gives that many, from anywhere in it, so that no text takes
    another's place. Rows without a label or document don't count."""
    most = max(1, lines // sample)
    picked = (labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("key"), "key", "label").limit(sample))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, words in zip(batch["key"].to_pylist(), batch["text"], strict=True):
                features = line_features(words.as_py())[0].astype(np.float32)
                found.append(with_neighbours(features, np.nan)[drawn_lines(len(features), most, key)].astype(np.float32).tobytes())
            yield pa.record_batch([batch["key"], batch["label"], pa.array(found, pa.binary())], ["key", "label", "lines"])

    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(picked), "key")
            .select(F.col("key").cast("long").alias("key"), "label", "text")
            .mapInArrow(measure, "key long, label int, lines binary"))
    known = sorted(rows.collect(), key=lambda r: (r["key"], r["label"]))
    return LineModel.fit([np.frombuffer(r["lines"], np.float32).reshape(-1, 3 * _FEATURES + 1) for r in known],
                         np.array([r["label"] for r in known]))


def with_quality(docs: DataFrame, model: LineModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``, 0 to 1. Null and empty texts are scored
    as one empty line. A column named ``score`` is replaced."""
    kept = docs.drop(score)
    at = kept.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                scores = model.scores([line_features(x.as_py()) for x in part.column(at)])
                yield pa.record_batch([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, score])

    return kept.mapInArrow(judge, schema_with(kept, **{score: T.DoubleType()}))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter is held out of the learning."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    model = learn_quality(docs, labels.where(fold_of("doc_id", 4) != 2))
    return with_quality(docs, model).select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "score",
                                            (F.col("score") >= GOOD).cast("int").alias("predicted"))
