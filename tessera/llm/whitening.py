"""Whitening of embeddings: uncorrelated components of unit variance from an incremental eigendecomposition.

Each partition keeps the eigendecomposition of the scatter of its rows about their mean. A row
changes the scatter by one centred product, so the new eigenvalues are the roots of a secular
equation; places where the row adds nothing new are deflated. The spectra of partitions are combined in small groups, one
eigenvector after the other as further rank-one changes, until one is left. Its vectors are
then refined by a Rayleigh-Ritz step over all rows, which makes them exact to double precision.

Vectors are compared as whole numbers on a fixed grid. The work for a row grows with the cube of
the dimensions, memory with their square, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table
from tessera.workspace import cut_lineage

#: Steps of the grid per unit, and what is added to each step's number.
STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: Spectra combined in one task.
GROUP = 8
EPS = np.finfo(float).eps
#: Relative precision of the roots; what they lack the last refinement makes up for.
PRECISION = 1e-12
SPECTRUM = "n double, mean array<double>, eigenvalues array<double>, vectors array<double>, part long"


# ---------------------------------------------------------------- rank-one changes of a spectrum


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[j] - root[i]`` for the roots of ``1 + sum(weights / (poles - x)) = 0``.

    ``poles`` ascend strictly and ``weights`` are positive, so one root follows each pole. Roots are
    sought as distances from the nearer pole, which keeps small differences precise.
    """
    k = len(poles)
    after = np.append(poles[1:], poles[-1] + weights.sum())
    width = after - poles
    middle = poles[None, :] - poles[:, None] - width[:, None] / 2
    left = (1 + (weights / middle).sum(1) >= 0) | (np.arange(k) == k - 1)
    origin = np.where(left, poles, after)
    low, high = np.where(left, 0, -width), np.where(left, width, 0)
    gaps = poles[None, :] - origin[:, None]
    before = np.tril(np.ones((k, k), bool))
    x = (low + high) / 2
    for _ in range(60):
        apart = gaps - x[:, None]
        terms = weights / apart
        value, slopes = 1 + terms.sum(1), terms / apart
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # Two poles next to the root and a constant stand for the equation; their root is the next guess.
        down, up = (slopes * before).sum(1), (slopes * ~before).sum(1)
        a, b = poles - origin - x, after - origin - x
        constant = value - a * down - b * up
        half = constant * (a + b) + a * a * down + b * b * up
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(half * half - 4 * constant * a * b * value, 0))
            step = np.where(half > 0, 2 * a * b * value / (half + root), (half - root) / (2 * constant))
            guess = x + step
        settled = np.abs(step) <= PRECISION * np.abs(x)
        if settled.all():
            break
        inside = (guess > low) & (guess < high)
        x = np.where(settled, x, np.where(inside, guess, (low + high) / 2))
    return gaps - x[:, None]


def add_product(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors after ``row * row'`` is added to the matrix they stand for."""
    z = row @ vectors
    size = np.sqrt(z @ z)
    small = 8 * EPS * max(values[-1], size * size)
    vectors = vectors.copy()
    # Within equal eigenvalues any basis will do: turn it so that one vector takes all of the row.
    for at in np.flatnonzero(np.diff(values) <= small):
        length = np.hypot(z[at], z[at + 1])
        if length:
            c, s = z[at + 1] / length, z[at] / length
            vectors[:, [at, at + 1]] = vectors[:, [at, at + 1]] @ np.array([[c, s], [-s, c]])
            z[at], z[at + 1] = 0, length
    moved = np.abs(z) * size > small
    if moved.any():
        poles, weights = values[moved], z[moved] ** 2
        apart = secular_roots(poles, weights)
        # Weights for which the roots found are exact keep the new vectors at right angles.
        between = poles[None, :] - poles[:, None]
        np.fill_diagonal(between, 1)
        exact = np.exp((np.log(np.abs(apart)).sum(0) - np.log(np.abs(between)).sum(0)) / 2)
        turn = exact * np.sign(z[moved]) / apart
        turn /= np.linalg.norm(turn, axis=1, keepdims=True)
        vectors[:, moved] = vectors[:, moved] @ turn.T
        values = values.copy()
        values[moved] = poles - np.diag(apart)
    order = np.argsort(values)
    return values[order], vectors[:, order]


class Spectrum:
    """Number, mean and eigendecomposed scatter of some rows."""

    def __init__(self, n: float, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> None:
        self.n, self.mean, self.values, self.vectors = n, mean, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0.0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, row: np.ndarray) -> None:
        away = row - self.mean
        if self.n and away.any():
            self.values, self.vectors = add_product(self.values, self.vectors, away * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + away / self.n

    def merge(self, other: Spectrum) -> None:
        total = self.n + other.n
        away = (other.mean - self.mean) * np.sqrt(self.n * other.n / total)
        for row in [away, *(other.vectors * np.sqrt(np.maximum(other.values, 0))).T]:
            if row.any():
                self.values, self.vectors = add_product(self.values, self.vectors, row)
        self.mean = self.mean + (other.mean - self.mean) * (other.n / total)
        self.n = total

    @classmethod
    def of(cls, size: int, row: dict) -> Spectrum:
        return cls(row["n"], np.array(row["mean"]), np.array(row["eigenvalues"]), np.array(row["vectors"]).reshape(size, size))

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"n": [self.n], "mean": [self.mean], "eigenvalues": [self.values], "vectors": [self.vectors.ravel()]})


def matrix(batch: pa.RecordBatch, column: str, size: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(-1, size)


# ---------------------------------------------------------------- over all partitions


def grid_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` plus ``x``, the vector's entries as numbers of grid steps.

    Rows stay out if their vector is NULL or empty, holds NULL, NaN, infinite or unusually large entries, or is not as long as most.
    """
    entries = F.col(vector)
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0**40, F.lit(False)))
    steps = F.transform(entries, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    placed = rows.where(usable & (F.size(entries) > 0)).withColumn("x", steps)
    usual = placed.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).select("size")
    return placed.where(F.size("x") == usual.scalar())


def combined(parts: DataFrame, combine: Callable[[pa.Table], pa.RecordBatch]) -> Row | None:
    """The one row left when the rows of ``parts``, numbered by ``part``, are combined in small groups again and again."""

    def of_group(table: pa.Table) -> pa.Table:
        made = combine(table.sort_by("part"))
        number = pa.array([table.column("part")[0].as_py() // GROUP])
        return pa.Table.from_batches([made]).append_column("part", number).select(table.column_names)

    parts = cut_lineage(parts)
    while parts.count() > 1:
        parts = cut_lineage(parts.groupBy(F.floor(F.col("part") / GROUP)).applyInArrow(of_group, parts.schema))
    return parts.first()


def combined_spectrum(fit: DataFrame, size: int) -> Spectrum:
    """The spectrum of all rows of ``fit(x)``, from those of its partitions."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, part = Spectrum.empty(size), None
        for batch in batches:
            part = batch.column("part")[:1] if batch.num_rows else part
            for row in matrix(batch, "x", size) - float(OFFSET):
                found.add(row)
        if part is not None:
            yield found.batch().append_column("part", part)

    def merge(table: pa.Table) -> pa.RecordBatch:
        first, *others = map(partial(Spectrum.of, size), table.to_pylist())
        for other in others:
            first.merge(other)
        return first.batch()

    numbered = fit.select(F.spark_partition_id().cast("long").alias("part"), "x")
    return Spectrum.of(size, combined(numbered.mapInArrow(of_partition, SPECTRUM), merge).asDict())


def summed(fit: DataFrame, size: int, work: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of arrays that ``work`` makes of blocks of vectors."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, None
        for batch in batches:
            if batch.num_rows:
                total, part = total + work(matrix(batch, "x", size)).ravel(), batch.column("part")[:1]
        if part is not None:
            yield pa.RecordBatch.from_pydict({"cells": [total], "part": part})

    def add(table: pa.Table) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"cells": [sum(np.array(cells) for cells in table.column("cells").to_pylist())]})

    numbered = fit.select(F.spark_partition_id().cast("long").alias("part"), "x")
    return np.array(combined(numbered.mapInArrow(of_partition, f"cells array<{kind}>, part long"), add)["cells"])


def whiten(rows: DataFrame, vector: str = "embedding", keep: list[str] | None = None, components: int = COMPONENTS) -> DataFrame:
    """One row per usable row of ``rows`` and component: its place on the component in standard deviations.

    The components are fitted to the distinct vectors. ``explained`` is the component's share of the
    variance, ``deviation`` the squared distance from the mean times n squared (NULL beyond 64 bits)
    and ``identity_error`` how far the components' covariances are from those of white noise at most.
    Directions without variance are no components. ``keep`` names the columns to keep.
    """
    keep = [c for c in (keep or []) if c not in ("component", "n", "deviation", "whitened", "explained", "identity_error")]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(keep).schema.fields)
    schema = (kept + ", " if kept else "") + "component int, n long, deviation long, whitened double, explained double, identity_error double"
    placed = grid_vectors(rows, vector)
    # The updates are the costly part, so rows are dealt to all tasks however few bytes they have.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fit = cut_lineage(placed.select("x").distinct().repartition(parts, "x"))
    first = fit.first()
    if first is None:
        return rows.sparkSession.createDataFrame([], schema)
    size = len(first["x"])
    found = combined_spectrum(fit, size)
    n, *sums = map(int, summed(fit, size, lambda x: np.append(len(x), (x - OFFSET).sum(0)), "long"))
    sums = [s + n * OFFSET for s in sums]
    base = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums])  # the mean is base + rest / n
    centred = lambda x: (x - base) - rest / n
    axes = np.linalg.qr(found.vectors)[0]
    on_axes = summed(fit, size, lambda x: (p := centred(x) @ axes).T @ p).reshape(size, size) / n
    variances, turn = np.linalg.eigh(on_axes)
    best = np.argsort(-variances)[:components]
    best = best[variances[best] > size * EPS * variances.max()]
    scale = (axes @ turn[:, best]) / np.sqrt(variances[best])
    explained = variances[best] / variances.sum()
    k = len(best)
    if not k:
        return rows.sparkSession.createDataFrame([], schema)
    moments = summed(fit, size, lambda x: np.vstack(((w := centred(x) @ scale).sum(0), w.T @ w))).reshape(k + 1, k) / n
    error = float(np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch, "x", size)
            away = (x - base) * n - rest
            fits = (away.astype(float) ** 2).sum(1) < 2.0**63
            deviation = pa.array((away**2).sum(1), mask=~fits)
            times = lambda values: np.tile(values, len(x))
            each = np.repeat(np.arange(len(x)), k)
            made = {
                "component": pa.array(times(np.arange(1, k + 1)), pa.int32()),
                "n": pa.array(np.full(len(each), n)),
                "deviation": deviation.take(pa.array(each)),
                "whitened": pa.array((centred(x) @ scale).ravel()),
                "explained": pa.array(times(explained)),
                "identity_error": pa.array(np.full(len(each), error)),
            }
            columns = [batch.column(c).take(pa.array(each)) for c in keep] + list(made.values())
            yield pa.RecordBatch.from_arrays(columns, [*keep, *made])

    return placed.select(*keep, F.col("x")).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first sixteen whitened components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"), keep=["vec_id"])
