"""Nearest neighbours by counting hash collisions, then exact cosines.

Each random line gets one sorted array of the vectors' projections. A query
looks at a window around its own projection on every line and counts how often
each vector falls inside. Vectors above the collision threshold are verified;
while they are too few, all windows double in width, which re-uses the arrays
in place of a new hash table. Queries go over the vectors in blocks of bounded
size, and each task keeps only a query's best rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import ensure_checkpoint_dir

_BLOCK = 20_000


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest(vectors: np.ndarray, queries: np.ndarray, lines: int, threshold: float,
             wanted: int) -> Iterator[np.ndarray]:
    """For each query, the rows of ``vectors`` that collide with it often enough."""
    directions = np.random.default_rng(11).standard_normal((vectors.shape[1], lines))
    projected = _unit(vectors) @ directions
    order = np.argsort(projected, axis=0, kind="stable")
    arrays = np.take_along_axis(projected, order, axis=0).T.copy()
    order = order.T.copy()
    centres = _unit(queries) @ directions
    needed = int(np.ceil(threshold * lines))
    for centre in centres:
        width = 0.1
        while True:
            windows = [rows[slice(*np.searchsorted(values, (at - width, at + width)))]
                       for values, rows, at in zip(arrays, order, centre)]
            counts = np.bincount(np.concatenate(windows), minlength=len(vectors))
            found = np.flatnonzero(counts >= needed)
            if len(found) >= min(wanted, len(vectors)):
                break
            width *= 1.5
        yield found


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids, rows, held = [], [], 0
    for batch in batches:
        ids.append(batch.column(0).to_numpy())
        rows.append(_matrix(batch.column(1)))
        held += batch.num_rows
        if held >= _BLOCK:
            yield np.concatenate(ids), np.concatenate(rows)
            ids, rows, held = [], [], 0
    if held:
        yield np.concatenate(ids), np.concatenate(rows)


def _search(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, nearest: int, lines: int,
            threshold: float, candidates: float) -> Iterator[pa.RecordBatch]:
    lengths = np.linalg.norm(queries, axis=1)
    for names, vectors in _blocks(batches):
        norms = np.linalg.norm(vectors, axis=1)
        wanted = max(20 * nearest, int(candidates * len(vectors)))
        best: list[list[np.ndarray]] = [[], [], []]
        for k, found in enumerate(_nearest(vectors, queries, lines, threshold, wanted)):
            found = found[names[found] != ids[k]]
            scores = np.einsum("ij,j->i", vectors[found], queries[k]) / (norms[found] * lengths[k])
            top = np.lexsort((names[found], -scores))[:nearest]
            best[0].append(np.full(len(top), ids[k]))
            best[1].append(names[found][top])
            best[2].append(scores[top])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in best],
                                         ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 5, lines: int = 64,
                       threshold: float = 0.6, candidates: float = 0.05, block: int = 20_000) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` by cosine for each row of ``queries``, both (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id, and a row never finds its own id.
    ``candidates`` is the share of vectors to verify at least. Vectors that are
    null, zero, or hold nulls, NaN or infinity take no part, nor do those
    without an id; vectors of another length than the query's are not compared.
    Queries travel to the tasks in blocks of ``block`` rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = ("vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x != 0) and "
              "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    vectors = vectors.select("vec_id", "embedding").where(usable)
    queries = queries.select("vec_id", "embedding").where(usable).distinct()
    schema = "query_id long, vec_id long, score double"
    found = vectors.sparkSession.createDataFrame([], schema)
    ids, rows = [], []

    def search() -> DataFrame:
        return vectors.where(F.size("embedding") == len(rows[0])).mapInArrow(partial(
            _search, ids=np.array(ids), queries=np.array(rows, np.float64), nearest=nearest, lines=lines,
            threshold=threshold, candidates=candidates), schema)

    for row in queries.sort(F.size("embedding"), "vec_id").toLocalIterator():
        if rows and (len(rows) == block or len(rows[-1]) != len(row.embedding)):
            found = found.union(search())
            ids, rows = [], []
        ids.append(row.vec_id)
        rows.append(row.embedding)
    if rows:
        found = found.union(search())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))
