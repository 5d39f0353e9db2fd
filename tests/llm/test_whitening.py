"""Whitening against numpy's own decompositions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlake.llm import queries, whitening

order = np.random.default_rng(7)
MATRICES = {
    "random": order.normal(size=(300, 24)),
    "graded": order.normal(size=(200, 12)) * 10.0 ** -np.arange(12),
    "equal values": np.vstack([np.eye(9)] * 3),
    "low rank": order.normal(size=(60, 3)) @ order.normal(size=(3, 10)),
    "two blocks": np.kron(np.eye(2), order.normal(size=(20, 6))),
    "zeros on the diagonal": np.array([[1.0, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]]),
    "one column": np.array([[1.0], [2.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_values_and_directions(name):
    rows = MATRICES[name]
    size = rows.shape[1]
    diagonal, above, rotation = whitening.bidiagonal(np.linalg.qr(rows, mode="r"))
    values = whitening.squared_singular_values(diagonal, above)
    expected = np.linalg.svd(rows, compute_uv=False)
    assert np.allclose(np.sqrt(values), expected, rtol=0, atol=1e-13 * expected[0] * size)
    real = int((expected > 1e-12 * expected[0]).sum())
    found = rotation @ whitening.directions(diagonal, above, values, real)
    assert np.allclose(found.T @ found, np.eye(real), atol=1e-12)
    assert np.allclose(rows.T @ (rows @ found), found * values[:real], atol=1e-12 * values[0] * size)


def test_whitened_vectors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "STACK", 2)
    vectors = order.normal(size=(400, 6)) @ order.normal(size=(6, 6))
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(i, vectors[0].tolist()) for i in range(400, 600)]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 4), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0]), (None, [1.0] * 6), (906, [1e30] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("n", F.lit("x"))
    table.repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.white_vectors(spark, str(tmp_path)).toPandas()
    grid = {i: [int(np.floor(64 * c)) + 1_000_000 for c in x] for i, x in rows} | {None: [1_000_064] * 6}
    fit = np.unique(np.array(list(grid.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert set(found.n) == {n} and len(found) == 6 * len(grid)
    variance, directions = np.linalg.eigh(np.cov((fit - sums / n).T, bias=True))
    known = found.dropna(subset="vec_id")
    for component, own in known.groupby("component"):
        e, direction = variance[-component], directions[:, -component]
        expected = np.array([(np.array(grid[int(i)]) - sums / n) @ direction for i in own.vec_id]) / np.sqrt(e)
        expected *= np.sign(expected[0] * own.whitened.iloc[0])
        assert np.allclose(own.whitened, expected, atol=1e-9)
        assert np.allclose(own.explained, e / variance.sum())
    exact = [sum((n * x - int(s)) ** 2 for x, s in zip(grid[int(i)], sums, strict=True)) for i in known.vec_id]
    assert known.deviation.tolist() == exact
    assert 0 <= found.identity_error.max() < 1e-9
    empty = spark.createDataFrame([], "vec_id long, vector array<bigint>")
    assert whitening.whiten(empty).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], empty.schema)).count() == 0
