"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors C are never held in one place. Each pass sums the Gram matrix of
Q over all tasks, with Q = C at first; its Cholesky factor R turns Q into Q R^-1 for the
next pass, by triangular solves inside the tasks. A shift on the diagonal keeps the first
factor positive for nearly dependent columns, and the later passes make up for it. The
product of all factors has the singular values and right singular vectors of C, which are
the principal components, without the loss of precision of a covariance matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.arrays import summed
from lapse.session import join_path, new_run_path

COMPONENTS = 16
MAX_PASSES = 8
LARGEST = float(1 << 40)
"""Entries beyond this size, which no embedding has, count as not finite."""
_EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """Centre and components of a set of integer vectors; the centre is ``sums / n``."""

    n: int
    sums: np.ndarray
    components: np.ndarray      # one unit vector a row, by falling variance
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def __post_init__(self) -> None:
        self.scaled = self.components / np.sqrt(self.variances)[:, None]


def quantised(rows: DataFrame, id_column: str, vector_column: str, scale: float = 64.0, offset: int = 1_000_000) -> DataFrame:
    """The id and ``x``, each entry c as the integer floor(scale * c) + offset.

    Rows whose vector is null, empty, or holds a null or non-finite entry are left out, as
    are vectors whose length isn't the most frequent one (the longer of two equally frequent).
    """
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)) & (F.size(vector) > 0)
    kept = rows.where(vector.isNotNull() & usable)
    length = kept.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return kept.where(F.size(vector) == (length["length"] if length else 0)).select(
        F.col(id_column), F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long")).alias("x"))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The column ``x`` of a batch as rows of a matrix."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Find the components of the distinct vectors ``x`` of the rows; None without rows.

    Copies of a vector count once. Directions without variance have no component, so
    there can be fewer than asked for, down to none if all vectors are equal.
    """
    spark = rows.sparkSession
    path = join_path(new_run_path(spark, "whitening"), "vectors")
    rows.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    first = distinct.first()
    if first is None:
        return None
    d = len(first["x"])

    def count_and_sum(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(d + 1, np.int64)
        for batch in batches:
            total[0] += batch.num_rows
            total[1:] += matrix(batch).sum(0)
        return total

    n, *sums = summed(distinct, count_and_sum, (d + 1,), np.int64).tolist()
    sums = np.array(sums)

    def gram(project) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros((d, d))
            for batch in batches:
                q = project(centred(matrix(batch), n, sums))
                total[:q.shape[1], :q.shape[1]] += q.T @ q
            return total
        return summed(distinct, partial, (d, d), float)

    factors: list[np.ndarray] = []

    def orthogonal(c: np.ndarray) -> np.ndarray:
        for r in factors:
            c = np.linalg.solve(r.T, c.T).T
        return c

    product = np.eye(d)
    for step in range(MAX_PASSES):
        g = gram(orthogonal)
        if not g.any():
            return Whitening(n, sums, np.empty((0, d)), np.empty(0), np.empty(0), 0.0)
        # Columns that depend on others may stay near zero in Q, so Q'Q tends to a projection.
        if step > 1 and np.abs(g @ g - g).max() < 100 * d * _EPS:
            break
        shift = min(0.01, 11 * (n * d + d * (d + 1)) * _EPS) * np.trace(g) if step == 0 else 10 * d * _EPS
        r = np.linalg.cholesky(g + shift * np.eye(d)).T
        factors.append(r)
        product = r @ product
    _, singular, right = np.linalg.svd(product)
    real = singular > 10 * d * _EPS * singular[0]
    variances = singular[real] ** 2 / n
    share = variances / variances.sum()
    found = Whitening(n, sums, right[real][:components], variances[:components], share[:components], 0.0)
    k = len(found.variances)
    covariance = gram(lambda c: c @ found.scaled.T)[:k, :k] / n
    found.identity_error = float(np.abs(covariance - np.eye(k)).max(initial=0.0))
    return found


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x minus the mean; the subtraction is exact, so that a far-off mean costs no digits."""
    return (x * n - sums) / n


def whiten(rows: DataFrame, id_column: str, found: Whitening | None) -> DataFrame:
    """One row for each input row and component, with its whitened coordinate.

    ``deviation`` is the exact squared distance from the centre, times the square of the
    number of fitted vectors; null if it exceeds a 64-bit integer. Repeated ids keep all
    their rows. Without components the result is empty.
    """
    schema = (f"`{id_column}` {rows.schema[id_column].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if found is None or not len(found.variances):
        return rows.sparkSession.createDataFrame([], schema)
    k = len(found.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch)
            m = len(x)
            apart = x * found.n - found.sums
            rough = (apart.astype(float) ** 2).sum(1)
            deviation = pa.array((apart * apart).sum(1), mask=rough > 9.2e18)
            each = np.repeat(np.arange(m), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(id_column).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, found.n)), deviation.take(pa.array(each)), pa.array((apart / found.n @ found.scaled.T).ravel()),
                pa.array(np.tile(found.explained, m)), pa.array(np.full(m * k, found.identity_error))],
                [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(id_column, "x").mapInArrow(project, schema)
