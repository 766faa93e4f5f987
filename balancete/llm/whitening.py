"""Whitened leading components of embeddings.

The entries of a vector are scaled and rounded down to whole numbers. The
covariance is that of the distinct vectors, so a crowd of copies counts once. Its
leading eigenvectors come from subspace iteration with a Chebyshev filter: a few
more directions than wanted are multiplied by the covariance again and again, in
the combination that keeps the unwanted part of the spectrum within bounds while
the wanted part grows fastest. QR makes the directions orthonormal, and a small
eigenproblem (Rayleigh-Ritz) turns them to the eigenvectors they hold. This goes on
until the residuals certify the wanted pairs.

The covariance is never built. Each product is one pass of Spark over the stored
vectors: tasks centre their rows ``X``, add up ``X'(XQ)``, and a few tasks add up
those sums, so the driver gets ``SUMMING_TASKS`` small matrices at most.

Null vectors and those with null or non-finite entries take no part, neither do
vectors whose length differs from the most common one. Zero vectors do. Null and
repeated ids are kept as they are; equal vectors get equal results. Directions
without variance are no components, so few or equal vectors give fewer
components, or none. Components of equal variance may turn within their plane from
one run to another, but are the same for all rows of a run. Entries are exact up to
2**53 after scaling. Extra columns are ignored, and an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.session import stored
from balancete.sources.tables import read_table

COMPONENTS = 4
SCALE = 256
# Directions beside the wanted ones: more of them need fewer passes.
SPARE_DIRECTIONS = 28
# Products with the covariance between two eigenproblems.
FILTER_DEGREE = 12
# Largest residual of a certified pair, as a share of the largest eigenvalue.
RESIDUAL = 1e-12
# A direction with a smaller share of the largest variance has none.
NO_VARIANCE = 1e-11
SUMMING_TASKS = 16


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``x``, the scaled entries as whole numbers."""
    v = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).where("v IS NOT NULL")
    finite = F.forall("v", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = rows.where(finite).select("vec_id", F.transform("v", lambda c: F.floor(c * scale).cast("long")).alias("x"))
    usual = rows.agg(F.mode(F.size("x"), deterministic=True)).first()[0]
    return rows.where(F.size("x") == (usual or 0))


def matrix(column: pa.Array) -> np.ndarray:
    """The lists of a column as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``of(rows)`` over all blocks of rows of ``vectors``."""

    def total(values: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(shape)
        for value in values:
            out += value
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["part"])

    def over_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(of(matrix(b.column("x"))) for b in batches if len(b))

    def over_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(np.frombuffer(p.as_py()).reshape(shape) for b in batches for p in b.column("part"))

    parts = vectors.select("x").mapInArrow(over_rows, "part binary").repartition(SUMMING_TASKS)
    rows = parts.mapInArrow(over_parts, "part binary").collect()
    return np.sum([np.frombuffer(r.part).reshape(shape) for r in rows], axis=0)


def chebyshev_filtered(
    times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, degree: int, unwanted: float, largest: float
) -> np.ndarray:
    """Apply the Chebyshev polynomial of ``degree`` that stays small on the
    eigenvalues from 0 to ``unwanted``, scaled to about 1 at ``largest``."""
    half = unwanted / 2
    first = ratio = half / (largest - half)
    before, now = block, (times(block) - half * block) * (ratio / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - ratio)
        grown = (times(now) - half * now) * (2 * following / half)
        before, now = now, grown - ratio * following * before
        ratio = following
    return now


def leading_eigenpairs(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors
    (columns) of a positive semidefinite matrix given by its products."""
    width = min(size, wanted + SPARE_DIRECTIONS)
    block = np.random.default_rng(0).standard_normal((size, width))
    while True:
        basis, _ = np.linalg.qr(block)
        product = times(basis)
        small = basis.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors = basis @ turn
        residuals = np.linalg.norm(product @ turn - vectors * values, axis=0)[:wanted]
        if width == size or residuals.max() <= RESIDUAL * values[0]:
            return values[:wanted], vectors[:, :wanted]
        if values[-1] <= NO_VARIANCE * values[0]:
            # The block holds the whole spectrum: plain products settle it.
            block = product @ turn
        else:
            block = chebyshev_filtered(times, vectors, FILTER_DEGREE, values[-1], values[0])


def _projected(mean: np.ndarray, axes: np.ndarray, n: int, sums: list[int]):
    """Per vector, the exact deviation and its whitened coordinates."""

    def deviations(x: np.ndarray) -> list[int | None]:
        reach = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
        exact = np.int64 if len(sums) * reach**2 < 2**63 else object
        found = ((n * x.astype(exact) - np.array(sums, exact)) ** 2).sum(axis=1)
        return [int(d) if d < 2**63 else None for d in found]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            ends = pa.array(np.arange(0, axes.shape[1] * len(x) + 1, axes.shape[1]), pa.int32())
            whitened = pa.ListArray.from_arrays(ends, pa.array(((x - mean) @ axes).ravel()))
            columns = [batch.column("vec_id"), pa.array(deviations(x), pa.int64()), whitened]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    return project


def whitened_components(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` (from 1),
    ``n`` (distinct vectors), ``deviation`` (squared distance from the mean,
    times ``n`` squared; null beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error``, the largest
    difference between the covariance of ``whitened`` and the identity."""
    spark = embeddings.sparkSession
    rows = stored(whole_vectors(embeddings, scale), "whole-vectors")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    totals = distinct.select(F.posexplode("x").alias("place", "c")).groupBy("place")
    totals = totals.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("c").cast("decimal(38,0)")).alias("s"))
    totals = totals.orderBy("place").collect()
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if not totals:
        return spark.createDataFrame([], schema)
    n, sums = totals[0].n, [int(t.s) for t in totals]
    size, mean = len(sums), np.array([s / n for s in sums])
    trace = float(summed(distinct, lambda x: ((x - mean) ** 2).sum(), ())) / n
    if trace == 0:
        return spark.createDataFrame([], schema)

    def times(block: np.ndarray) -> np.ndarray:
        return summed(distinct, lambda x: (x - mean).T @ ((x - mean) @ block), block.shape) / n

    values, vectors = leading_eigenpairs(times, size, min(components, size))
    held = values > NO_VARIANCE * values[0]
    values, axes = values[held], vectors[:, held] / np.sqrt(values[held])
    count = len(values)
    covariance = summed(distinct, lambda x: ((x - mean) @ axes).T @ ((x - mean) @ axes), (count, count)) / n
    error = float(np.abs(covariance - np.eye(count)).max())
    projected = rows.mapInArrow(_projected(mean, axes, n, sums), "vec_id long, deviation long, whitened array<double>")
    shares = F.array(*[F.lit(float(v / trace)) for v in values])
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading whitened components of every stored embedding."""
    return whitened_components(read_table(spark, source_dir, "embeddings"))
