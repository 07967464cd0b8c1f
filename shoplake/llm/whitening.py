"""Whitening of embeddings by pivoted Cholesky and one-sided Jacobi.

Whitened vectors are uncorrelated and have unit variance. Spark adds up the sums
and the centred scatter of the distinct vectors; what is left is one square
matrix of the vectors' length. Jacobi rotations from the right make the columns
of its pivoted Cholesky factor orthogonal: their lengths then give the
eigenvalues, their directions the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import run_folder

_SHIFT = 1_000_000


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten vectors: counts and sums of the fitted ones, and the components as columns."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Rows of ``vectors`` in units of standard deviation along each component."""
        return (vectors - self.sums / self.n) @ self.components / np.sqrt(self.variances)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L, largest remaining variance first, with L @ L.T equal to ``scatter``; one column for each rank."""
    left = np.diag(scatter).copy()
    least = left.max(initial=0.0) * len(left) * np.finfo(float).eps
    columns: list[np.ndarray] = []
    while len(columns) < len(left) and left.max() > least:
        pivot = int(left.argmax())
        known = np.array(columns).reshape(len(columns), len(left))
        column = (scatter[:, pivot] - known[:, pivot] @ known) / np.sqrt(left[pivot])
        left = np.maximum(left - column**2, 0.0)
        left[pivot] = 0.0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(left)).T


def orthogonal_columns(factor: np.ndarray, tolerance: float = 1e-15) -> np.ndarray:
    """``factor`` after one-sided Jacobi rotations, longest column first.

    Each sweep turns every pair of columns once; pairs without a common column turn together.
    """
    a = factor.copy()
    size = a.shape[1]
    ring = [*range(size), *([-1] if size % 2 else [])]
    for _ in range(60):
        worst = 0.0
        for _ in range(len(ring) - 1):
            pairs = [(p, q) for p, q in zip(ring[: len(ring) // 2], ring[::-1]) if p >= 0 and q >= 0]
            ring = [ring[0], ring[-1], *ring[1:-1]]
            p, q = np.array(pairs, int).reshape(-1, 2).T
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            off = np.abs(xy) / np.sqrt(xx * yy)
            worst = max(worst, off.max(initial=0.0))
            turn = off > tolerance
            ratio = (yy - xx)[turn] / (2 * xy[turn])
            tangent = np.copysign(1.0, ratio) / (np.abs(ratio) + np.hypot(1.0, ratio))
            cosine = 1 / np.hypot(1.0, tangent)
            a[:, p[turn]], a[:, q[turn]] = (cosine * (x[:, turn] - tangent * y[:, turn]),
                                            cosine * (tangent * x[:, turn] + y[:, turn]))
        if worst <= tolerance * 8:
            break
    return a[:, np.argsort(-(a * a).sum(0), kind="stable")]


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _add_up(batches: Iterator[pa.RecordBatch], terms: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            found = terms(_rows(batch.column(0))).ravel()
            total = found if total is None else total + found
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["at", "value"])


def _total(vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of what ``terms`` gives for a batch; its size depends on the vectors' length only."""
    parts = vectors.select("rounded").mapInArrow(partial(_add_up, terms=terms), f"at int, value {kind}")
    return np.array([row.value for row in parts.groupBy("at").agg(F.sum("value").alias("value")).sort("at").collect()])


def _sums(x: np.ndarray) -> np.ndarray:
    return np.append(x.sum(axis=0), len(x))


def _scatter(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    centred = x - centre
    return centred.T @ centred


def fit(vectors: DataFrame, most: int = 16) -> Whitening | None:
    """Components of ``vectors`` (rounded: array of long), by falling variance, ``most`` at most.

    Directions without variance are no components. Returns None for an empty table.
    """
    sums = _total(vectors, _sums, "long")
    if not len(sums):
        return None
    sums, n = sums[:-1], int(sums[-1])
    scatter = _total(vectors, partial(_scatter, centre=sums / n), "double").reshape(len(sums), len(sums))
    turned = orthogonal_columns(pivoted_cholesky(scatter))
    lengths = np.sqrt((turned * turned).sum(axis=0))[:most]
    return Whitening(n, sums, turned[:, :most] / lengths, lengths**2 / n, float(np.trace(scatter)) / n)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest distance of an entry of the whitened vectors' covariance from the identity matrix."""
    size = model.components.shape[1]
    if not size:
        return 0.0
    covariance = _total(vectors, lambda x: model.apply(x).T @ model.apply(x), "double").reshape(size, size) / model.n
    return float(np.abs(covariance - np.eye(size)).max())


def rounded_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows (vec_id, rounded) of ``embeddings`` (vec_id, embedding) in steps of 1/64, shifted to whole numbers.

    Vectors that are null or empty, or hold nulls, NaN or infinity, are left
    out, and so are those of another length than most.
    """
    usable = ("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) "
              "and abs(x) < double('Infinity'))")
    rows = embeddings.select("vec_id", "embedding").where(usable)
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("embedding") == (length.length if length else 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + _SHIFT).alias("rounded"))


def _deviation(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Exact squared distance of n times each row from the sums; None where it takes more than 63 bits."""
    if model.n * int(np.abs(x).max()) < 1 << 62:
        apart = model.n * x - model.sums
        if float(np.abs(apart).max()) ** 2 * x.shape[1] < 2.0**62:
            return (apart * apart).sum(axis=1).tolist()
    apart = model.n * x.astype(object) - model.sums.astype(object)
    return [total if total < 1 << 63 else None for total in (apart * apart).sum(axis=1).tolist()]


def _report(batches: Iterator[pa.RecordBatch], model: Whitening, error: float) -> Iterator[pa.RecordBatch]:
    size = len(model.variances)
    for whole in batches:
        for at in range(0, whole.num_rows, 5000):
            batch = whole.slice(at, 5000)
            x = _rows(batch.column(1))
            rows = len(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(rows), size))),
                 pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * size, model.n)),
                 pa.array([value for value in _deviation(x, model) for _ in range(size)], pa.int64()),
                 pa.array(model.apply(x).ravel()),
                 pa.array(np.tile(model.variances / model.total_variance, rows) if size else np.empty(0)),
                 pa.array(np.full(rows * size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whitened_embeddings(embeddings: DataFrame, most: int = 16) -> DataFrame:
    """Every usable row of ``embeddings`` (vec_id, embedding) on the ``most`` largest components.

    Components are fitted on the distinct rounded vectors, so repeated rows
    weigh nothing extra, but each of them gets its own result rows. Returns
    vec_id, component (from 1), n (fitted vectors), deviation (exact squared
    distance of n times the vector from the sums; null beyond 63 bits),
    whitened, explained (share of the variance) and identity_error. An empty
    table, or one distinct vector, has no components and gives no rows. See
    ``rounded_vectors`` for the rows that take no part.
    """
    spark = embeddings.sparkSession
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    rows = rounded_vectors(embeddings)
    path = run_folder(spark, "distinct-vectors")
    rows.select("rounded").distinct().write.parquet(path)
    fitted = spark.read.schema("rounded array<long>").parquet(path)
    model = fit(fitted, most)
    if model is None:
        return spark.createDataFrame([], schema)
    return rows.mapInArrow(partial(_report, model=model, error=identity_error(fitted, model)), schema)
