"""Document quality from trusted good documents and unlabelled text.

Only good documents need labels. Unlabelled text is a mixture of good and bad
ones whose share of good ones (the class prior) is estimated, so the risk of
calling bad text good is the risk over the unlabelled text less the good
documents' part in it. That difference can't be negative; the training steps
back whenever it becomes so, which keeps it from overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.samples import drawn

#: Hashed byte n-grams (1 to 3 bytes) that a text is described by, as a power of two.
BITS = 11
AT_ONCE = 1 << 20
#: The n-grams, then the shares of words and of lines that repeat the one before or an earlier one.
WIDTH = (1 << BITS) + 2


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    prior: float
    #: Margins and the calibrated chances there; between them the chance is interpolated.
    margins: np.ndarray | None = None
    chances: np.ndarray | None = None

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = features @ self.weights + self.bias
        if self.margins is None:
            return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        return np.interp(margin, self.margins, self.chances)


def features(data: bytes) -> np.ndarray:
    """Square roots of the n-grams' shares in a UTF-8 text, a vector of length
    1, and of the shares of repeated words and lines; zeros for an empty text."""
    counts = np.zeros(1 << BITS, np.int64)
    for start in range(0, len(data), AT_ONCE):
        codes = np.frombuffer(data[max(0, start - 2) : start + AT_ONCE], np.uint8).astype(np.uint32) + 1
        grams = codes
        for width in range(3):
            if width:
                grams = grams[:-1] * np.uint32(257) + codes[width:]
            fresh = grams[max(0, min(start, 2) - width) :]
            counts += np.bincount((fresh * np.uint32(2654435761)) >> np.uint32(32 - BITS), minlength=1 << BITS)
    words, lines = data.split(), data.splitlines()
    again = sum(map(eq, words, words[1:])) / max(1, len(words)), 1 - len(set(lines)) / max(1, len(lines))
    return np.sqrt(np.append(counts / max(1, counts.sum()), again)).astype(np.float32)


def _matrix(texts: DataFrame) -> np.ndarray:
    """Features of a bounded sample, computed in the tasks and gathered."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py() or b"").astype(np.float16).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["features"])

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(run, "features binary").toPandas()["features"]
    return np.frombuffer(b"".join(rows), np.float16).reshape(len(rows), WIDTH).astype(np.float32)


def minimise_risk(
    good: np.ndarray, mixed: np.ndarray, prior: float, epochs: int = 40, batch: int = 512, rate: float = 0.05, seed: int = 1
) -> QualityModel:
    """Linear model that minimises the non-negative risk of ``good`` and
    ``mixed`` rows under the logistic loss, by Adam."""
    order = np.random.default_rng(seed)
    weights, first, second = (np.zeros(good.shape[1] + 1) for _ in range(3))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    steps = max(1, len(mixed) // batch)
    for step in range(epochs * steps):
        p = good[order.integers(len(good), size=batch)]
        u = mixed[order.integers(len(mixed), size=batch)]
        at_p, at_u = p @ weights[:-1] + weights[-1], u @ weights[:-1] + weights[-1]
        # Slopes of the loss of calling a row bad; the risk's sign decides whether to descend or step back.
        bad = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        slope_p, slope_u = -prior * sigmoid(at_p) / batch, sigmoid(at_u) / batch
        if bad < 0:
            slope_p, slope_u = -slope_p, -slope_u
        else:
            slope_p = slope_p - prior * sigmoid(-at_p) / batch
        slope = np.append(slope_p @ p + slope_u @ u, slope_p.sum() + slope_u.sum()) + 1e-5 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        moved = first / (1 - 0.9 ** (step + 1)) / (np.sqrt(second / (1 - 0.999 ** (step + 1))) + 1e-8)
        weights = weights - rate * (1 - step / (epochs * steps)) * moved
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]), prior)


def calibrate(model: QualityModel, good: np.ndarray, mixed: np.ndarray, bins: int = 60) -> QualityModel:
    """The model with its margins mapped to chances that need no bad labels:
    at each margin the prior times the good documents' density over that of
    all documents, made to rise with the margin by pooling neighbours."""
    at_good, at_mixed = good @ model.weights + model.bias, mixed @ model.weights + model.bias
    edges = np.unique(np.quantile(at_mixed, np.linspace(0, 1, bins + 1)))
    if len(edges) < 3:
        return model
    inner = edges[1:-1]
    shares = [np.bincount(np.searchsorted(inner, x), minlength=len(edges) - 1) / len(x) for x in (at_good, at_mixed)]
    pools: list[list[float]] = []  # good density, density, bins
    for g, m in zip(model.prior * shares[0], shares[1], strict=True):
        pools.append([g, m, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    chances = np.concatenate([[min(1.0, g / max(m, 1e-12))] * int(n) for g, m, n in pools])
    return replace(model, margins=(edges[:-1] + edges[1:]) / 2, chances=chances)


def estimate_prior(good: np.ndarray, mixed: np.ndarray, doubt: float = 0.1) -> float:
    """Share of good documents among the unlabelled ones, from the margins of
    documents kept from the training.

    Above some margin there are good documents only. There the shares of both
    samples that lie above it differ by just the wanted factor. The margin is
    chosen where that quotient is least, allowing for chance in both samples.
    """
    margins = np.sort(good)
    above_good = 1 - np.arange(len(margins)) / len(margins)
    above_mixed = 1 - np.searchsorted(np.sort(mixed), margins) / len(mixed)
    chance = sum(np.sqrt(np.log(4 / doubt) / 2 / len(x)) for x in (good, mixed))
    at = int(np.argmin((above_mixed + chance) / above_good))
    return float(np.clip(above_mixed[at] / above_good[at], 0.01, 0.99))


def fit_quality(docs: DataFrame, labels: DataFrame, good: int = 5000, mixed: int = 10000, seed: int = 1) -> QualityModel:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality), of
    which only the good ones (1) are used.

    ``good`` bounds the trusted documents and ``mixed`` the unlabelled ones
    that are drawn. A first model ranks documents to estimate the prior, with
    which the final one is trained. Without a good label nothing can be learnt
    and every text scores a half.
    """
    texts = docs.select("doc_id", "text").where(F.length("text") > 0)
    a = _matrix(drawn(texts, good, seed, among=labels.where("quality = 1")))
    b = _matrix(drawn(texts, mixed, seed + 1)) if len(a) else a
    if not len(a) or not len(b):
        return QualityModel(np.zeros(WIDTH, np.float32), 0.0, 0.5)
    # A fifth of both samples (all of a tiny one) is kept from the training; it gives the prior and calibrates the scores.
    held_a, held_b = a[: -(-len(a) // 5)], b[: -(-len(b) // 5)]
    own_a, own_b = a[len(a) // 5 :], b[len(b) // 5 :]
    first = minimise_risk(own_a, own_b, 0.5, epochs=15, seed=seed)
    prior = estimate_prior(held_a @ first.weights, held_b @ first.weights)
    return calibrate(minimise_risk(own_a, own_b, prior, seed=seed), held_a, held_b)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``score`` (0 to 1, it replaces one of that name):
    how likely each whole text is good. A null text scores as an empty one."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(model.score(features(t or b""))) for t in texts], dtype="float64")

    scored = F.pandas_udf(score, "double").asNondeterministic()
    return docs.withColumn("score", scored(F.col("text").cast("binary")))
