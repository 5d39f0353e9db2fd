"""Whitening of embeddings by a bidiagonal singular value solver.

Every task centres its vectors and reduces them to a small triangle by QR; the
triangles are stacked and reduced again until one is left, whose right singular
vectors are the principal directions of all vectors. No covariance matrix is
formed, so small directions keep their precision. Householder reflections make
the triangle bidiagonal, the differential quotient-difference algorithm with
shifts finds its singular values one by one, and twisted factorisations give a
direction for each.

Vectors are whole numbers, so sums, means and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.sources.storage import staged

TINY = 1e-300
#: Triangles that one task stacks and reduces.
STACK = 64
#: Components from here on can't be held exactly.
LARGEST = float(1 << 46)


def grid(vector: Column | str, scale: int = 64, offset: int = 1_000_000) -> Column:
    """floor(scale * x) + offset of every component, or null if the vector is
    null or has a component that is null, not finite or 2**46 / scale and more."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    unfit = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) * scale >= LARGEST))
    whole = F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("bigint") + offset)
    return F.when(~F.coalesce(unfit, F.lit(True)), whole)


def bidiagonal(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right-hand rotation V of ``triangle`` =
    U B V', by Householder reflections from both sides."""
    a, size = triangle.copy(), len(triangle)
    v = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(w)
        return w / length if length else w

    for i in range(size):
        w = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(w, w @ a[i:, i:])
        if i < size - 2:
            w = reflector(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ w, w)
            v[:, i + 1 :] -= 2 * np.outer(v[:, i + 1 :] @ w, w)
    diagonal, above = np.diag(a).copy(), np.diag(a, 1).copy()
    # A zero on the diagonal would divide by zero later; this far below rounding it makes no difference.
    least = 1e-20 * np.abs(a).max(initial=0) + TINY
    diagonal[np.abs(diagonal) < least] = least
    return diagonal, above, v


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling, by dqds.

    A sweep with a shift below the smallest value keeps all quotients positive
    and moves that value towards the end, where it splits off. The sum over the
    inverse pivots of a sweep bounds the smallest value from below, which gives
    the next shift; a shift that was too large shows in a negative pivot and is
    taken back.
    """
    least = 1e-40 * float(np.max(diagonal**2, initial=0) + np.max(above**2, initial=0)) + TINY
    q = [float(x) ** 2 for x in diagonal]
    e = [float(x) ** 2 for x in above]
    found, moved, shift = [], 0.0, 0.0
    while q:
        last = len(q) - 1
        if not last or e[-1] <= 1e-18 * (q[-1] + moved):
            found.append(q.pop() + moved)
            e = e[: len(q) - 1] if q else []
            shift = 0.0
            continue
        pivot, inverse, new_q, new_e = q[0] - shift, 0.0, [], []
        for i in range(last):
            if pivot <= 0:
                break
            inverse += 1 / pivot
            new_q.append(pivot + e[i])
            ratio = q[i + 1] / new_q[-1]
            new_e.append(e[i] * ratio)
            pivot = pivot * ratio - shift
        if pivot <= 0 or len(new_q) < last:
            if shift:
                shift = 0.0 if shift < 1e-3 * q[-1] else shift / 4
                continue
            pivot = least
        inverse += 1 / pivot
        q, e, moved = [*new_q, pivot], new_e, moved + shift
        shift = 0.999999 / inverse if inverse < 1 / TINY else 0.0
    return np.sort(np.array(found))[::-1]


def twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of B'B - ``value`` from the top and from the bottom, and how far
    each row is from solving the eigenvector equation if they meet there."""
    d, coupling = diagonal**2, above / diagonal[:-1]
    size = len(d)
    steady = lambda x: x if abs(x) > TINY else TINY
    down, up, s, p = np.zeros(size - 1), np.zeros(size - 1), np.zeros(size), np.zeros(size)
    s[0], p[-1] = -value, d[-1] - value
    for i in range(size - 1):
        down[i] = d[i] * coupling[i] / steady(s[i] + d[i])
        s[i + 1] = down[i] * coupling[i] * s[i] - value
    for i in range(size - 2, -1, -1):
        ratio = d[i] / steady(d[i] * coupling[i] ** 2 + p[i + 1])
        up[i] = coupling[i] * ratio
        p[i] = p[i + 1] * ratio - value
    return down, up, np.abs(s + p + value)


def directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Right singular vectors (columns) of the first ``count`` values.

    The factors meet where they fit best. Where values lie so close together
    that this gives a direction found before, they meet at the next best row.
    """
    size, found = len(diagonal), []
    for value in values[:count]:
        down, up, misfit = twisted(diagonal, above, value)
        best, length = np.zeros(size), 0.0
        for at in np.argsort(misfit, kind="stable"):
            z = np.zeros(size)
            z[at] = 1.0
            for i in range(at - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(at, size - 1):
                z[i + 1] = -up[i] * z[i]
            if not np.abs(z).max() < 1e150:
                continue
            z /= np.linalg.norm(z)
            for _ in range(2):
                for other in found:
                    z -= (z @ other) * other
            if (left := np.linalg.norm(z)) > length:
                best, length = z / left, left
            if length > 0.3:
                break
        found.append(best)
    return np.array(found).reshape(-1, size).T


@dataclass(frozen=True)
class Whitening:
    """Exact sums of the distinct vectors, and the directions found in them."""

    count: int
    sums: tuple[int, ...]
    #: Directions (columns) over the deviation along each.
    rotation: np.ndarray
    #: Each direction's share of the whole variance.
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """count * x - sums, exactly; of Python's own numbers if 64 bits are too few."""
        most = self.count * int(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if most < 1 << 62 else object
        return vectors.astype(kind) * self.count - np.array(self.sums, kind)

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.count).astype(float) @ self.rotation


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _deviation(centred: np.ndarray) -> np.ndarray:
    """Row sums of squares, as objects where 64 bits are too few."""
    most = int(np.abs(centred).max(initial=0))
    wide = centred if most * most * max(1, centred.shape[1]) < 1 << 62 else centred.astype(object)
    return (wide * wide).sum(axis=1)


def fit_whitening(distinct: DataFrame, dims: int, components: int = 16) -> Whitening:
    """Principal directions of ``distinct`` (a column ``vector`` of ``dims``
    whole numbers). Directions without variance are left out."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = matrix(batch.column(0)).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([sums])], ["rows", "sums"])

    parts = distinct.select("vector").mapInArrow(add, "rows bigint, sums array<bigint>")
    places = parts.select("rows", F.posexplode("sums").alias("at", "sum")).groupBy("at")
    totals = places.agg(F.sum("rows"), F.sum(F.col("sum").cast("decimal(38,0)"))).orderBy("at").collect()
    count, sums = (totals[0][1] if totals else 0), tuple(int(r[2]) for r in totals)
    nothing = Whitening(count, sums, np.zeros((dims, 0)), np.zeros(0))
    if count < 2 or not dims:
        return nothing

    def reduced(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([np.linalg.qr(rows, mode="r").tobytes()], pa.binary())], ["triangle"])

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, dims))
        for batch in batches:
            rows = (nothing.centred(matrix(batch.column(0))) / count).astype(float)
            kept = np.linalg.qr(np.vstack([kept, rows]), mode="r")
        if len(kept):
            yield reduced(kept)

    def stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, dims))
        for batch in batches:
            for triangle in batch.column(0).to_pylist():
                kept = np.linalg.qr(np.vstack([kept, np.frombuffer(triangle).reshape(-1, dims)]), mode="r")
        if len(kept):
            yield reduced(kept)

    triangles = staged(distinct.select("vector").mapInArrow(centre, "triangle binary"), "triangles")
    while (left := triangles.count()) > STACK:
        dealt = triangles.repartition(-(-left // STACK), F.xxhash64("triangle"))
        triangles = staged(dealt.mapInArrow(stack, "triangle binary"), "triangles")
    rows = [np.frombuffer(r[0]).reshape(-1, dims) for r in triangles.orderBy("triangle").collect()]
    triangle = np.linalg.qr(np.vstack([*rows, np.zeros((dims, dims))]), mode="r")
    diagonal, above, rotation = bidiagonal(triangle)
    values = squared_singular_values(diagonal, above)
    real = int((values > values[0] * dims * count * np.finfo(float).eps ** 2).sum()) if values[0] > 0 else 0
    kept = min(components, real)
    found = rotation @ directions(diagonal, above, values, kept)
    return Whitening(count, sums, found / np.sqrt(values[:kept] / count), values[:kept] / (triangle**2).sum())


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``distinct``
    vectors and the identity, measured over all of them."""
    width = model.rotation.shape[1]
    if not width:
        return 0.0

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            white = model.whiten(model.centred(matrix(batch.column(0))))
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["products"])

    products = distinct.select("vector").mapInArrow(multiply, "products array<double>").select(F.posexplode("products").alias("at", "product"))
    sums = products.groupBy("at").agg(F.sum("product")).orderBy("at").collect()
    covariance = np.array([r[1] for r in sums]).reshape(width, width) / model.count
    return float(np.abs(covariance - np.eye(width)).max())


WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Each vector in at most ``components`` uncorrelated directions of equal variance.

    ``vectors`` holds ``vec_id`` and ``vector``, whole numbers as ``grid`` makes
    them. The directions are those of the distinct vectors, so copies don't pull
    them. Returns a row per vector and component (from 1, by falling variance):
    ``n`` distinct vectors, ``deviation`` (the sum over dimensions of
    (n * x - sum)**2; null beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of the variance) and the model's ``identity_error``.

    Null vectors take no part, nor do vectors of another length than most have
    (of equally frequent lengths the greatest). Directions without variance have
    no rows: a table of equal vectors gives none. Repeated rows are answered each.
    """
    known = vectors.where("vector is not null").select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector")
    lengths = known.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = lengths.dims if lengths else 0
    known = known.where(F.size("vector") == dims)
    distinct = staged(known.select("vector").distinct(), "distinct_vectors")
    model = fit_whitening(distinct, dims, components)
    error, width = identity_error(distinct, model), model.rotation.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not width:
                continue
            centred = model.centred(matrix(batch.column(1)))
            deviation = [x if x < 1 << 63 else None for x in _deviation(centred).tolist()]
            at, each = np.repeat(np.arange(len(batch)), width), len(batch) * width
            columns = {
                "vec_id": batch.column(0).take(pa.array(at)),
                "component": pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(batch))),
                "n": pa.array(np.full(each, model.count)),
                "deviation": pa.array(deviation, pa.int64()).take(pa.array(at)),
                "whitened": pa.array(model.whiten(centred).ravel()),
                "explained": pa.array(np.tile(model.explained, len(batch))),
                "identity_error": pa.array(np.full(each, error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return known.mapInArrow(run, WHITENED)
