"""Embedding whitening: rotate and scale vectors so that their components are uncorrelated.

Entries are first rounded down to whole steps, so repeated vectors are found exactly and sums do
not depend on the order of addition. Sums and the centred scatter are added up over all different
vectors in tasks; only the scatter matrix, whose size is the vectors' length squared, reaches the
driver. There a Cholesky factor with pivots is turned by one-sided Jacobi rotations until its
columns are at right angles: their norms give the eigenvalues, their directions the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import stored

#: An entry c becomes floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: Entries of at least this size, in steps, cannot be added up exactly.
LARGEST = 1 << 40
#: Pivots below this share of the first are rounding errors: the vectors span no more directions.
RANK = 1e-14


@dataclass
class Whitener:
    """A fitted model: n different vectors with their sums, and components by falling variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """n * x - sums, exact, as Python integers where 64 bits might not do."""
        most = max(int(np.abs(vectors).max(initial=0)), int(np.abs(self.sums).max()) // self.n + 1)
        wide = 2 * self.n * most >= 1 << 62
        return vectors.astype(object if wide else np.int64) * self.n - self.sums.astype(object if wide else np.int64)

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(float) @ self.directions / np.sqrt(self.variances)


def squares(rows: np.ndarray) -> list[int]:
    """Each row's exact sum of squares."""
    most = int(np.abs(rows).max(initial=0))
    rows = rows.astype(object if most**2 * rows.shape[1] >= 1 << 63 else np.int64)
    return [int(x) for x in (rows**2).sum(axis=1)]


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """G of full column rank with G @ G.T equal to the matrix; the largest pivot comes first."""
    rest, columns = matrix.copy(), []
    first = rest.diagonal().max(initial=0)
    for _ in range(len(matrix)):
        k = int(rest.diagonal().argmax())
        if rest[k, k] <= RANK * first:
            break
        column = rest[:, k] / np.sqrt(rest[k, k])
        rest -= np.outer(column, column)
        rest[k], rest[:, k] = 0, 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(matrix)).T


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors of factor @ factor.T, largest first."""
    turned = factor.T.copy()
    moved = True
    while moved:
        moved = False
        for i in range(len(turned) - 1):
            for j in range(i + 1, len(turned)):
                a, b = turned[i], turned[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= 1e-15 * np.sqrt(aa * bb):
                    continue
                moved = True
                slope = (bb - aa) / (2 * ab)
                t = (1 if slope >= 0 else -1) / (abs(slope) + np.hypot(1, slope))
                cos = 1 / np.hypot(1, t)
                turned[i], turned[j] = cos * (a - t * b), cos * (b + t * a)
    norms = np.linalg.norm(turned, axis=1)
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, (turned[order] / norms[order, None]).T


def usable(vector: Column) -> Column:
    """Neither null nor empty, and every entry a finite number of a size that can be added exactly."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / STEPS))


def steps(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x * STEPS) + OFFSET)


def matrix_of(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def added(vectors: DataFrame, length: int, parts: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The element-wise sum over all tasks of what ``parts`` gives for each batch: one number per place."""
    def batch_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + parts(matrix_of(batch.column(0), length))
        if not isinstance(total, int):
            # Whole numbers travel as text, since a sum may need more than 64 bits.
            values = [str(x) for x in total.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values)], names=["place", "value"])

    sums = vectors.mapInArrow(batch_sums, "place int, value string").groupBy("place").agg(F.sum(F.col("value").cast(kind)).alias("value"))
    found = {r.place: r.value for r in sums.collect()}
    return np.array([found[i] for i in range(len(found))], object)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows without rounding, flattened."""
    if int(np.abs(rows).max(initial=0)) ** 2 * len(rows) < 1 << 53:
        return (rows.T.astype(float) @ rows.astype(float)).astype(np.int64).astype(object).ravel()
    return (rows.T.astype(object) @ rows.astype(object)).ravel()


def fit(vectors: DataFrame, length: int, components: int = COMPONENTS) -> Whitener | None:
    """Fit on the different vectors of column ``x``, all of one length; None if there are no two of them."""
    sums = added(vectors, length, lambda x: np.append(x.sum(axis=0), len(x)).astype(object), "decimal(38,0)")
    if not len(sums) or int(sums[-1]) < 2:
        return None
    n, sums = int(sums[-1]), np.array([int(x) for x in sums[:-1]], object)
    # Centred on whole numbers, the products stay small and exact; what is left of the mean is taken off after.
    middle = np.array([int(s) // n for s in sums], np.int64)
    products = added(vectors, length, lambda x: exact_products(x - middle), "decimal(38,0)")
    left = sums - n * middle.astype(object)
    scatter = n * np.array([int(x) for x in products], object).reshape(length, length) - np.outer(left, left)
    covariance = np.array([[int(x) / n**2 for x in row] for row in scatter])
    variances, directions = jacobi(pivoted_cholesky(covariance))
    return Whitener(n, sums, variances[:components], directions[:, :components], float(np.trace(covariance)))


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per vector and component: ``whitened`` and the figures of the fit.

    Every different vector counts once in the fit, so copies do not pull the components. ``n`` is
    their number, ``deviation`` the exact sum of (n * x - sums) squared over the vector's entries,
    ``explained`` the component's share of all variance, ``identity_error`` the largest entry by
    which the covariance of the whitened vectors misses the identity.

    Rows without a usable vector are left out: null, empty, with a null, NaN or infinite entry or
    one of 2**34 or more, or of another length than most (of equally common lengths the shorter
    counts). Null and repeated ids keep all their rows. There are fewer components than asked for
    if the vectors span fewer dimensions; no rows if all are equal or the table is empty.
    """
    each = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), each.alias("v")).where(usable(F.col("v"))).select("id", steps(F.col("v")).alias("x"))
    kind = rows.schema["id"].dataType.simpleString()
    common = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common["length"] if common else 1
    rows = rows.where(F.size("x") == length)
    different = stored(rows.select("x").distinct(), "whitening")
    model = fit(different, length, components) if common else None
    schema = f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.whiten(model.centred(x))
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    count = len(model.variances)
    first, second = np.split(added(different, length, moments, "double").astype(float) / model.n, [count])
    error = float(np.abs(second.reshape(count, count) - np.outer(first, first) - np.eye(count)).max())
    explained = model.variances / model.total

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = model.centred(matrix_of(batch.column(1), length))
            white, many = model.whiten(centred), batch.num_rows
            deviation = pa.array([str(x) for x in squares(centred)], pa.string()).cast(pa.decimal128(38, 0))
            of = np.repeat(np.arange(many), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(of)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), many)),
                pa.array(np.full(many * count, model.n)), deviation.take(pa.array(of)), pa.array(white.ravel()),
                pa.array(np.tile(explained, many)), pa.array(np.full(many * count, error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema).withColumnRenamed("id", id_col)


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    rows = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return rows.withColumn("deviation", F.col("deviation").cast("long"))
