"""A text quality classifier learned from trusted positives and unlabelled text.

The corpus holds documents that are known to be good and many of which nothing
is known. The classifier minimises the non-negative unbiased risk: the loss of
the trusted documents as positives, plus the loss of the unlabelled ones as
negatives less the share of it that hidden positives cause, which never counts
below zero. That share follows from the class prior, which is estimated first.

Only the training sample, whose size is bounded by ``SAMPLE_ROWS``, reaches the
driver, as numbers. Scoring reads each text once where it lies.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prudentia.llm.tables import read

#: At most so many trusted and (about) so many unlabelled documents are used for fitting.
SAMPLE_ROWS = 20_000
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 12, 60, 1024, 0.01, 1e-4
#: Bytes by kind; everything above ASCII counts as letters.
KINDS = np.full(256, 0)
for kind, members in enumerate((b" \t\r\n\v\f", b"0123456789", bytes(range(65, 91)), b".,;:?'\"()-", b"!", b"#*$%&<>=+~^@_{}[]\\/|"), 1):
    KINDS[list(members)] = kind


def features(text: str) -> list[float]:
    """Numbers that describe how ``text`` is written, not what it is about."""
    words = text.split()
    n = max(1, len(words))
    data = np.frombuffer(text.encode(), np.uint8)
    size = max(1, len(data))
    letters, spaces, digits, upper, stops, shouts, symbols = np.bincount(KINDS[data], minlength=7) / size
    pairs = len(set(zip(words, words[1:], strict=False))) / max(1, n - 1) if n > 1 else 1.0
    lines = [line for line in text.split("\n") if line.strip()]
    short = sum(len(w) < 4 for w in words) / n
    return [
        math.log1p(len(words)),
        min(len(data) / n, 40.0),
        len(set(words)) / n,
        pairs,
        len(set(lines)) / max(1, len(lines)),
        short,
        letters,
        spaces,
        digits,
        upper,
        stops,
        math.sqrt(shouts),
        math.sqrt(symbols),
    ]


@dataclass(frozen=True)
class Model:
    """A small neural network over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of features."""
        w1, b1, w2, b2 = self.weights
        z = np.tanh(np.clip((x - self.mean) / self.scale, -8, 8) @ w1 + b1) @ w2 + b2
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _fit(good: np.ndarray, unlabelled: np.ndarray, gradient: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> Model:
    """Adam over mini-batches; ``gradient`` turns both batches' scores into the loss's slopes by score."""
    rng = np.random.default_rng(0)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-6
    p, u = (np.clip((x - mean) / scale, -8, 8) for x in (good, unlabelled))
    weights = [rng.normal(0, 1 / math.sqrt(p.shape[1]), (p.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 1 / math.sqrt(HIDDEN), HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    steps = max(1, len(u) // BATCH)
    for t in range(1, EPOCHS * steps + 1):
        x = np.concatenate([p[rng.integers(0, len(p), BATCH)], u[rng.integers(0, len(u), BATCH)]])
        hidden = np.tanh(x @ weights[0] + weights[1])
        score = 1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30)))
        slope = np.concatenate(gradient(score[:BATCH], score[BATCH:])) * score * (1 - score)
        inner = slope[:, None] * weights[2] * (1 - hidden**2)
        for i, g in enumerate((x.T @ inner, inner.sum(0), hidden.T @ slope, slope.sum(keepdims=True))):
            g = g + DECAY * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            weights[i] = weights[i] - RATE * first[i] / (1 - 0.9**t) / (np.sqrt(second[i] / (1 - 0.999**t)) + 1e-8)
    return Model(mean, scale, tuple(weights))


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents among the unlabelled ones.

    A first model tells both samples apart. Where it is surest of the trusted
    ones, unlabelled documents are good too, so the ratio of both samples'
    shares there estimates the prior; the least ratio, with a margin for
    chance, is taken.
    """
    n, m = len(good), len(unlabelled)
    half = lambda p, u: (-1 / np.maximum(p, 1e-3) / len(p), 1 / np.maximum(1 - u, 1e-3) / len(u))
    model = _fit(good[::2], unlabelled[::2], half)
    p, u = np.sort(model.scores(good[1::2])), np.sort(model.scores(unlabelled[1::2]))
    cuts = np.quantile(p, np.linspace(0, 0.9, 91))
    above_p, above_u = 1 - np.searchsorted(p, cuts) / len(p), 1 - np.searchsorted(u, cuts) / len(u)
    margin = math.sqrt(math.log(20) / 2) * (1 / math.sqrt(n / 2) + 1 / math.sqrt(m / 2))
    best = int(np.argmin((above_u + margin) / above_p))
    return float(np.clip(above_u[best] / above_p[best], 0.05, 0.98))


def fit(good: np.ndarray, unlabelled: np.ndarray) -> Model:
    """The model of least non-negative risk for features of trusted and unlabelled documents."""
    prior = class_prior(good, unlabelled)

    def gradient(p: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The loss is the chance of the wrong class: 1 - score for positives, score for negatives.
        negative_risk = u.mean() - prior * p.mean()
        if negative_risk < 0:  # hidden positives explain more than all of it: step back
            return np.full(len(p), prior / len(p)), np.full(len(u), -1 / len(u))
        return np.full(len(p), -2 * prior / len(p)), np.full(len(u), 1 / len(u))

    return _fit(good, unlabelled, gradient)


def _features_column(text: Column | str) -> Column:
    @F.arrow_udf("array<double>")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py() or "") for t in texts], pa.list_(pa.float64()))

    return column(text)


def _share(n: int, total: int) -> Column:
    """True for about n of total rows, chosen by their id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(1_000_000 * min(1.0, n / max(1, total)))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality), of which quality 1 is trusted.

    Null texts count as empty. Without any trusted document, or without
    documents, every document scores 0.5.
    """
    trusted = labels.filter(F.col("quality") == 1).select("doc_id").distinct()
    known = trusted.orderBy(F.xxhash64("doc_id")).limit(SAMPLE_ROWS).withColumn("good", F.lit(True))
    sampled = _share(SAMPLE_ROWS, docs.count())
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(known), "doc_id", "left")  # at most SAMPLE_ROWS ids
        .filter(F.col("good") | sampled)
        .select(F.coalesce("good", F.lit(False)).alias("good"), sampled.alias("drawn"), _features_column("text").alias("x"))
        .toPandas()
    )
    good, drawn = rows[rows["good"]], rows[rows["drawn"]]
    if good.empty or drawn.empty:
        n = len(features(""))
        return Model(np.zeros(n), np.ones(n), (np.zeros((n, 1)), np.zeros(1), np.zeros(1), np.zeros(1)))
    return fit(np.stack(good["x"].to_numpy()), np.stack(drawn["x"].to_numpy()))


def quality(text: Column | str, model: Model) -> Column:
    """The chance, from 0 to 1, that a text is of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def column(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(model.scores(np.array([features(t.as_py() or "") for t in texts])), pa.float64())

    return column(text)


def held_out(doc_id: Column | str) -> Column:
    """Documents whose labels are kept for measuring: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score by a model that saw no held-out label."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").filter(~held_out("doc_id"))
    model = train(docs, labels)
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
