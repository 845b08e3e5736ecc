"""Whitens embeddings along their main directions, found by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed. Each pass multiplies a few directions by it, block by block where
the vectors lie, and sums the products on Spark. A polynomial of such passes damps the directions of low
variance; what remains is made orthogonal and turned onto the directions of most variance, until these
are certified: multiplying them once more only stretches them.

Entries are first rounded down to multiples of ``1 / scale``. Sums are then exact, and copies count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.tables import read_table, written

SCALE = 256
COMPONENTS = 4
LARGEST = 2.0**45


@dataclass(frozen=True)
class Whitening:
    """Directions of most variance, and what was measured over the ``n`` distinct vectors."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # a column each
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


def on_grid(vectors: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vectors`` with ``x``, the whole multiples of ``1 / scale`` below each entry.

    Vectors that are null or empty, or hold an entry that is null, not finite or beyond 2^45, are left out.
    """
    usable = vectors.filter(F.expr(f"size(`{column}`) > 0 and coalesce(forall(`{column}`, c -> abs(double(c)) < {LARGEST}D), false)"))
    return usable.withColumn("x", F.expr(f"transform(`{column}`, c -> bigint(floor({scale}D * double(c))))"))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(x)`` over all blocks ``x`` of vectors; only the total reaches the driver."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(batch)).ravel() for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    found = vectors.mapInArrow(parts, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("place")["value"].to_numpy()


def damped(multiply: Callable[[np.ndarray], np.ndarray], q: np.ndarray, product: np.ndarray, values: np.ndarray, wanted: int) -> np.ndarray:
    """``q`` after a Chebyshev polynomial that is small up to the least of ``values`` and grows beyond.

    ``product`` is ``q`` multiplied once. The degree keeps the largest direction from drowning the others.
    """
    half = max(values[-1], values[0] / 100) / 2
    growth = np.arccosh(np.maximum(values[[0, wanted - 1]] / half - 1, 1))
    degree = int(np.clip(np.log(1e6) / max(growth[0] - growth[1], 0.1), 2, 12))
    first = last = half / max(values[0] - half, half)
    before, now = q, (product - half * q) * (first / half)
    for _ in range(degree - 1):
        step = 1 / (2 / first - last)
        before, now, last = now, (multiply(now) - half * now) * (2 * step / half) - last * step * before, step
    return now


def fit_whitening(grid: DataFrame, components: int = COMPONENTS, spare: int = 16, tolerance: float = 1e-12, most_rounds: int = 500) -> Whitening:
    """The ``components`` directions of most variance over the distinct vectors ``x`` of ``grid``.

    ``spare`` further directions speed the search up. Fewer components come back if the vectors vary in
    fewer directions, none for an empty table or equal vectors. If vectors differ in length, the
    commonest length counts, the greater one of two. ``tolerance`` bounds by how much
    multiplying a direction may bend it, as a share of the greatest variance.
    """
    distinct = written(grid.select("x").distinct(), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().agg(F.max(F.struct("count", "size")).alias("most")).first()["most"]
    if lengths is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    n, size = lengths
    distinct = distinct.filter(F.size("x") == size)
    sums = summed(distinct, lambda x: x.sum(axis=0), "long")
    mean = sums / n
    total = float(summed(distinct, lambda x: np.square(x - mean).sum(keepdims=True))[0]) / n

    def multiply(q: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)

        return summed(distinct, product).reshape(q.shape) / n

    q = np.random.default_rng(5).normal(size=(size, min(size, components + spare)))
    wanted = min(size, components)
    for _ in range(most_rounds):
        q = np.linalg.qr(q)[0]
        product = multiply(q)
        values, turn = np.linalg.eigh((q.T @ product + product.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        bent = np.linalg.norm(product - q * values, axis=0)[:wanted].max()
        if bent <= tolerance * max(values[0], 0) or total == 0:
            break
        q = damped(multiply, q, product, values, wanted)
    else:
        raise RuntimeError(f"the main directions did not settle in {most_rounds} rounds")
    kept = int((values[:wanted] > 1e-12 * total).sum())
    q, values = q[:, :kept], values[:kept]
    q = q * np.sign(q[np.abs(q).argmax(axis=0), np.arange(kept)])
    error = 0.0
    if kept:
        covariance = summed(distinct, lambda x: (w := (x - mean) @ (q / np.sqrt(values))).T @ w) / n
        error = float(np.abs(covariance - np.eye(kept).ravel()).max())
    return Whitening(n, sums, q, values, total, error)


def whiten(grid: DataFrame, fitted: Whitening, key: str = "vec_id") -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` (a number for each component) for every vector ``x`` of ``grid``.

    ``deviation`` is the exact squared distance from the mean, times the square of ``n``; null beyond 64
    bits. Vectors of another length than the fitted ones are left out; repeated rows are whitened each.
    """
    stretch = fitted.directions / np.sqrt(fitted.variances)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch)
                apart = fitted.n * x - fitted.sums
                fits = np.square(fitted.n * x.astype(float) - fitted.sums).sum(axis=1) < 2.0**63
                whitened = pa.array(list((x - fitted.mean) @ stretch), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(np.square(apart).sum(axis=1), mask=~fits), whitened], [key, "deviation", "whitened"])

    same = grid.filter(F.size("x") == len(fitted.sums)).select(key, "x")
    return same.mapInArrow(projected, f"`{key}` long, deviation long, whitened array<double>")


def whiten_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's whitened values, one row for each component, with the measures of the fit."""
    grid = on_grid(read_table(spark, source_dir, "embeddings"))
    fitted = fit_whitening(grid)
    explained = F.lit([float(e / fitted.total_variance) for e in fitted.variances]).cast("array<double>")
    rows = whiten(grid, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("place") + 1).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
