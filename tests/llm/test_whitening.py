"""Whitened components against a plain eigendecomposition."""

import math

import numpy as np
import pytest

from tessera.llm import whitening as W


def plain(vectors, k=16):
    """Exact deviations and, up to their signs, whitened components by one dense decomposition."""
    x = np.array([[math.floor(64 * c) + 10**6 for c in v] for v in vectors], dtype=object)
    fit = np.array(sorted({tuple(row) for row in x}), dtype=object)
    n, sums = len(fit), fit.sum(0)
    deviation = ((n * x - sums) ** 2).sum(1)
    centred = lambda rows: (n * rows - sums).astype(float) / n
    values, axes = np.linalg.eigh(centred(fit).T @ centred(fit) / n)
    best = np.argsort(-values)[:k]
    return n, deviation, np.abs(centred(x) @ axes[:, best]) / np.sqrt(values[best]), values[best] / values.sum()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_embeddings_against_plain_decomposition(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)]
    rows.sort(key=lambda r: r.vec_id)
    n, deviation, whitened, explained = plain([r.embedding for r in rows])
    got = W.whitened_embeddings(spark, folder).toPandas().sort_values(["vec_id", "component"], kind="stable")
    assert len(got) == 16 * len(rows) and set(got["n"]) == {n}
    assert got["vec_id"].tolist() == [r.vec_id for r in rows for _ in range(16)]
    assert got["deviation"].tolist()[::16] == deviation.tolist()
    values = got["whitened"].to_numpy().reshape(-1, 16)
    np.testing.assert_allclose(np.abs(values), whitened, atol=1e-7)
    np.testing.assert_allclose(got["explained"].to_numpy()[:16], explained, rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"].iloc[0] < 1e-9


def test_odd_vectors(spark):
    rng = np.random.default_rng(2)
    good = [[float(a), 1.0, float(b), float(a)] for a, b in rng.normal(size=(60, 2))]  # one constant, one doubled entry
    bad = [None, [], [1.0], [1.0, None, 0.0, 0.0], [float("nan"), 0.0, 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0], [1e30, 0.0, 0.0, 0.0]]
    rows = [(i % 9 or None, v, "kept") for i, v in enumerate(good + good[:5] * 10 + bad)]
    table = spark.createDataFrame(rows, "id long, v array<double>, component string").repartition(5)
    got = W.whiten(table, "v", ["id", "component"]).collect()
    n, deviation, whitened, explained = plain(good + good[:5] * 10, 2)
    assert len(got) == 2 * len(deviation) and {r.n for r in got} == {n} and {r.component for r in got} == {1, 2}
    assert sorted(r.deviation for r in got if r.component == 1) == sorted(deviation)
    for c in (1, 2):
        np.testing.assert_allclose(sorted(abs(r.whitened) for r in got if r.component == c), sorted(whitened[:, c - 1]), atol=1e-9)
        assert all(r.explained == pytest.approx(explained[c - 1]) for r in got if r.component == c)
    assert max(r.identity_error for r in got) < 1e-9


def test_nothing_to_fit(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None)], "vec_id long, embedding array<float>")
    assert W.whiten(table, keep=["vec_id"]).count() == 0  # no variance
    assert W.whiten(table.limit(0)).count() == 0


def test_rank_one_changes_add_up():
    rng = np.random.default_rng(1)
    rows = np.floor(64 * rng.normal(size=(200, 12)) * np.linspace(0.01, 1, 12))
    rows[:, 0], rows[:, 3] = 5, rows[:, 4]
    parts = [W.Spectrum.empty(12) for _ in range(3)]
    for i, row in enumerate(rows):
        parts[i % 3].add(row)
    parts[0].merge(parts[1])
    parts[0].merge(parts[2])
    scatter = np.cov(rows.T, bias=True) * len(rows)
    np.testing.assert_allclose(parts[0].vectors * parts[0].values @ parts[0].vectors.T, scatter, atol=1e-9 * scatter.max())
