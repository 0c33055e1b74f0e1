"""Whitening of embedding vectors along the principal components of their covariance.

Sums and covariance are added up over all tasks; only their matrix, whose size
is the vectors' dimension squared, reaches the driver. There it is split into
components by spectral divide and conquer: the polar factor of the shifted
matrix, found by the QR-based dynamically weighted Halley iteration, tells the
directions of large variance from those of small variance, and each half is
split again until single directions are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from riverbed.llm.sums import sum_arrays
from riverbed.sources.tables import read_table

COMPONENTS = 32
#: Rows handled at once in a task.
BLOCK_ROWS = 20_000
EPS = np.finfo(np.float64).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvectors with the signs of their eigenvalues."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    # Singular values lie between ``low`` and 1; each step brings them closer to 1 by the best weights for that range.
    low = EPS / 8
    for _ in range(9):
        if 1 - low < EPS:
            break
        square = low * low
        root = np.cbrt(4 * (1 - square) / square**2)
        bend = np.sqrt(1 + root)
        a = bend + 0.5 * np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * bend))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        x = b / c * x + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        x = (x + x.T) / 2
        low = min(1.0, low * (a + b * square) / (1 + c * square))
    return x


def _halves(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the directions with more and with less variance than some value; nothing if all have the same."""
    size, scale = len(matrix), np.linalg.norm(matrix)
    middle = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - middle * np.eye(size))
    if spread <= 4 * EPS * size * scale:
        return None
    best = None
    # The mean always has eigenvalues on both sides. If one lies right at it, a shift nearby tells them apart.
    for step in (0, 0.1, -0.1, 0.23, -0.23, 0.037, -0.037):
        shift = middle + step * spread / size
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(float(np.trace(projector)))
        if not 0 < rank < size:
            continue
        start = np.random.default_rng(size).standard_normal((size, rank))
        basis = np.linalg.qr(projector @ np.linalg.qr(projector @ start)[0], mode="complete")[0]
        upper, lower = basis[:, :rank], basis[:, rank:]
        mixed = np.linalg.norm(lower.T @ matrix @ upper)
        if best is None or mixed < best[0]:
            best = mixed, upper, lower
        if mixed <= 8 * EPS * size * scale:
            break
    return None if best is None else best[1:]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of a symmetric matrix and its unit eigenvectors as columns, largest entry positive."""
    done, open_ = [], [np.eye(len(covariance))]
    while open_:
        basis = open_.pop()
        inner = basis.T @ covariance @ basis
        halves = _halves((inner + inner.T) / 2) if basis.shape[1] > 1 else None
        if halves is None:
            done.append(basis)
        else:
            open_ += [basis @ half for half in halves]
    vectors = np.hstack(done)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return values[order], vectors * signs


def finite(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    return vector.isNotNull() & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _rows(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """A list column as arrays of up to ``BLOCK_ROWS`` rows."""
    for start in range(0, len(column), BLOCK_ROWS):
        yield np.asarray(column.slice(start, BLOCK_ROWS).flatten(), dtype=np.int64).reshape(-1, size)


def _sum_over(vectors: DataFrame, size: int, shape: tuple[int, ...], dtype: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(rows)`` over all rows of the one column of ``vectors``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype=dtype)
        for batch in batches:
            for rows in _rows(batch.column(0), size):
                total += part(rows)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    found = sum_arrays(vectors.mapInArrow(add, "total binary"), dtype)
    return np.zeros(shape, dtype=dtype) if found is None else found.reshape(shape)


@dataclass(frozen=True)
class Whitening:
    """What whitening needs of the vectors that it was fitted on."""

    count: int
    sums: np.ndarray
    #: Share of all variance along each component.
    explained: np.ndarray
    #: Turns a centred vector into its whitened values.
    projection: np.ndarray
    #: Largest difference between the covariance of all whitened vectors and the identity.
    identity_error: float = 0.0

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (self.count * rows - self.sums) / self.count @ self.projection

    def deviation(self, rows: np.ndarray) -> list[int | None]:
        """Squared distance of ``count`` times each row from the sums; nothing where it passes 64 bits."""
        apart = self.count * rows - self.sums
        if int(np.abs(apart).max(initial=0)) ** 2 * max(rows.shape[1], 1) < 1 << 63:
            return (apart * apart).sum(axis=1).tolist()
        return [d if d < 1 << 63 else None for d in (sum(x * x for x in row) for row in apart.tolist())]


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Whitening fitted on all vectors of whole numbers in ``column``; nothing if no row takes part.

    Null vectors and ones of another dimension than most take no part. Repeated
    rows count as often as they occur. A direction without variance is whitened
    to 0 and left out of the identity error.
    """
    known = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0)).select(F.col(column).cast("array<long>").alias("v"))
    most = known.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    size, count = most["size"], most["count"]
    known = known.where(F.size("v") == size)
    sums = _sum_over(known, size, (size,), "i8", lambda rows: rows.sum(axis=0))

    def spread(rows: np.ndarray) -> np.ndarray:
        centred = (count * rows - sums) / count
        return centred.T @ centred

    covariance = _sum_over(known, size, (size, size), "f8", spread) / count
    values, axes = principal_components(covariance)
    held = values[:components] > EPS * size * max(values[0], 0)
    scale = np.zeros(len(held))
    scale[held] = 1 / np.sqrt(values[:components][held])
    total = float(np.trace(covariance))
    fitted = Whitening(count, sums, np.maximum(values[:components], 0) / total if total else np.zeros(len(held)), axes[:, :components] * scale)

    def product(rows: np.ndarray) -> np.ndarray:
        white = fitted.apply(rows)
        return white.T @ white

    apart = _sum_over(known, size, (len(held), len(held)), "f8", product) / count - np.diag(held.astype(float))
    return Whitening(count, sums, fitted.explained, fitted.projection, float(np.abs(apart).max()))


def whitened(fitted: Whitening, vector: Column) -> Column:
    """A struct of ``values`` along each component and the exact ``deviation`` from the mean; null if the vector takes no part."""
    size = len(fitted.sums)
    kind = StructType([StructField("values", ArrayType(DoubleType())), StructField("deviation", LongType())])

    @F.arrow_udf(kind)
    def apply(column: pa.Array) -> pa.Array:
        values, deviations = [np.zeros((0, fitted.projection.shape[1]))], []
        for rows in _rows(column.drop_null(), size):
            values.append(fitted.apply(rows))
            deviations += fitted.deviation(rows)
        joined = np.concatenate(values)
        offsets = np.arange(len(joined) + 1, dtype=np.int32) * joined.shape[1]
        found = pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, joined.ravel()), pa.array(deviations, pa.int64())], names=["values", "deviation"])
        valid = np.asarray(column.is_valid())
        return found.take(pa.array(np.cumsum(valid) - 1, mask=~valid))

    return apply(F.when(F.size(vector) == size, vector.cast("array<long>")))


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the first principal components, in steps of a 64th."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.when(finite(F.col("embedding")), steps).alias("steps"))
    fitted = fit_whitening(rows, "steps")
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    found = rows.select("vec_id", whitened(fitted, F.col("steps")).alias("found")).where("found is not null")
    return found.select("vec_id", "found.deviation", F.posexplode("found.values").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(fitted.explained.tolist()), F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
