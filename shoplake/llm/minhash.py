"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

A text's set holds its distinct runs of five words. Two permutations make the
whole signature: the first scrambles the set's positions on a ring of 2^32,
the second orders the ring, and coordinate k is the smallest order after
turning the ring by k steps. Texts that agree on a band of coordinates meet in
a bucket. Texts without company there are done; the full sets of the others
are compared exactly, without a cap on how many texts a bucket may hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.groupjoin import component_rows, full_sets, linked_sets, with_company
from shoplake.llm.text import mix, set_id, shingle_set, utf8
from shoplake.session import ensure_checkpoint_dir

_TURN = 0x9E3779B1
_CHUNK = 512


def circulant_signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates of a non-empty set of 64-bit hashes."""
    ring = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    turns = (np.arange(size, dtype=np.uint64) * np.uint64(_TURN)).astype(np.uint32)[:, None]
    lowest = np.full(size, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(ring), _CHUNK):
        order = ring[at : at + _CHUNK] + turns
        order ^= order >> np.uint32(15)
        order *= np.uint32(0x2C1B3C6D)
        order ^= order >> np.uint32(12)
        order *= np.uint32(0x297A2D39)
        np.minimum(lowest, order.min(axis=1), out=lowest)
    return lowest


def _profile(batches: Iterator[pa.RecordBatch], shingle: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    marks = mix(np.arange(1, bands + 1, dtype=np.uint64))
    for batch in batches:
        ids, sizes, keys = [], [], []
        for text in utf8(batch.column(1)):
            shingles = shingle_set(text, shingle)
            sizes.append(len(shingles))
            if not len(shingles):
                ids.append(None)
                keys.append(None)
                continue
            ids.append(set_id(shingles))
            total = marks.copy()
            for column in circulant_signature(shingles, bands * rows).reshape(bands, rows).T:
                total = mix(total + column)
            keys.append(total.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "set_id", "n_shingles", "keys"])


def near_duplicates(docs: DataFrame, threshold: float = 0.85, shingle: int = 5, bands: int = 24,
                    rows: int = 6) -> DataFrame:
    """Component of near-duplicates of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles, component_id (smallest doc_id of the component)
    and kept (whether that is the row's own). ``threshold`` is a Jaccard
    similarity in whole hundredths. Equal sets form one class first, so copies
    cost one comparison however many there are. A text shorter than a shingle is
    one shingle; a null or blank text has none and stands alone. Rows that
    repeat a doc_id share its result, and a row without an id is kept unless an
    equal text has one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    profiles = docs.mapInArrow(partial(_profile, shingle=shingle, bands=bands, rows=rows),
                               "doc_id long, set_id binary, n_shingles long, keys array<long>").checkpoint()
    classes = (profiles.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
               .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    links = linked_sets(full_sets(docs, with_company(profiles, classes), shingle), round(threshold * 100))
    return (component_rows(profiles, classes, links)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
