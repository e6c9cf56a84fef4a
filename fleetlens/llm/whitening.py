"""Whitened embeddings: coordinates along principal components, each with variance one.

Vectors are counted in whole steps of 1/1024, so their sums are exact.  The scatter around
the mean is a sum over tasks with one small matrix each.  Its factor comes from a Cholesky
decomposition with pivoting, and one-sided Jacobi rotations make that factor's columns
orthogonal: their squared norms are the eigenvalues, their directions the components.  The
covariance itself is never diagonalised, which keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.scratch import Scratch

STEPS = 1024
OFFSET = 100_000
_LARGEST = 2.0 ** 42                  # beyond it, steps of 1/1024 are no longer exact


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L of as many columns as the matrix has rank, with L L' = ``scatter``."""
    rest, columns = scatter.copy(), []
    least = len(scatter) * np.finfo(float).eps * max(scatter.diagonal().max(initial=0.0), 0.0)
    for _ in range(len(scatter)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0.0, 0.0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(scatter)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor times a rotation that makes its columns orthogonal (one-sided Jacobi).

    Half of the columns meet the other half at once, in an order in which each pair
    meets once per sweep.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order, half = np.arange(columns.shape[1]), columns.shape[1] // 2
    for _ in range(sweeps if half else 0):
        turned = False
        for _ in range(2 * half - 1):
            p, q = order[:half], order[:half - 1:-1]
            x, y = columns[:, p], columns[:, q]
            a, b, c = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            turn = np.abs(c) > 1e-15 * np.sqrt(a * b)
            ratio = (b - a) / np.where(turn, 2 * c, 1.0)
            tangent = np.where(turn, np.copysign(1.0, ratio) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            columns[:, p], columns[:, q] = cosine * (x - tangent * y), cosine * (y + tangent * x)
            turned |= bool(turn.any())
            order = np.concatenate((order[:1], order[-1:], order[1:-1]))
        if not turned:
            break
    return columns[:, :factor.shape[1]] if factor.shape[1] % 2 == 0 else columns


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns); null directions are left out."""
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    values = (columns * columns).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > len(scatter) * np.finfo(float).eps * values.max(initial=0.0)]
    return values[order], columns[:, order] / np.sqrt(values[order])


def complete(vector: Column) -> Column:
    """Not null, and every entry a number of a size that counts exactly in steps."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > _LARGEST))
    return F.coalesce(~bad, F.lit(False))


def _steps(batch: pa.RecordBatch, size: int) -> np.ndarray:
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return np.floor(STEPS * flat.reshape(len(batch), size)).astype(np.int64) + OFFSET


def _sums(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_steps(b, size).sum(axis=0) for b in batches), np.zeros(size, dtype=np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], ["i", "s"])
    return run


def _scatter(size: int, mean: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _steps(batch, size) - mean
            total += centred.T @ centred
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                         ["i", "j", "s"])
    return run


def _whiten(n: int, sums: np.ndarray, axes: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _steps(batch, len(sums))
            apart = n * steps.astype(object) - sums                     # Python's integers have no limit
            if n * float(np.abs(steps).max(initial=0)) < 2.0 ** 61:
                apart = n * steps - sums
                if len(sums) * float(np.abs(apart).max(initial=0)) ** 2 >= 2.0 ** 62:
                    apart = apart.astype(object)
            whitened = (steps - sums / n) @ axes
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([str(x) for x in (apart * apart).sum(axis=1).tolist()], pa.string()),
                 pa.array(list(whitened), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, components: int = 8, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's coordinates along the first ``components`` principal components.

    Entries are rounded down to steps of 1/1024.  Returns one row per vector and component:
    ``vec_id, component`` (from 1, by falling variance), ``n`` (vectors used), ``deviation``
    (exact decimal: the sum over dimensions of (n x - S)**2 for steps x and their sums S),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``
    (the largest difference between the covariance of all ``whitened`` and the identity).

    Vectors that are null or hold null, non-finite or huge entries (above 2**42) take no part, nor do
    those of another length than most.  Repeated rows count each.  Directions without
    variance have no component, so equal vectors, a single one or an empty table give no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                             F.col(vector).cast("array<double>").alias("vector")).where(complete(F.col("vector")))
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, n = usual if usual else (0, 0)
    vectors = vectors.where(F.size("vector") == size)
    sums = np.zeros(size, dtype=np.int64)
    for row in vectors.mapInArrow(_sums(size), "i int, s long").groupBy("i").agg(F.sum("s").alias("s")).collect():
        sums[row.i] = row.s
    scatter = np.zeros((size, size))
    for row in vectors.mapInArrow(_scatter(size, sums / max(n, 1)), "i int, j int, s double").groupBy("i", "j").agg(
            F.sum("s").alias("s")).collect():
        scatter[row.i, row.j] = scatter[row.j, row.i] = row.s
    values, axes = principal_components(scatter)
    values, axes = values[:components], axes[:, :components]
    rows = Scratch(spark, "whitening").keep(vectors.mapInArrow(
        _whiten(max(n, 1), sums, axes * np.sqrt(n / values)), "vec_id long, deviation string, whitened array<double>"))
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    covariances = rows.agg(F.count("*"), *[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max((abs(c - (i == j)) for (i, j), c in zip(pairs, covariances[1:]) if c is not None), default=0.0)
    explained = F.array(*[F.lit(float(v / scatter.trace())) for v in values]).cast("array<double>")
    return rows.select("vec_id", F.col("deviation").cast("decimal(38)").alias("deviation"), F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("i")).alias("explained"), F.lit(float(error)).alias("identity_error"))
