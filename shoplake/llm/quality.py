"""Text chosen by importance resampling towards a target of good documents.

Words, word pairs and runs of punctuation are hashed into a fixed number of
features. Their shares in target texts and in all texts make two generative
models; the log ratio of the two, averaged over a text's features, says how
much more the target would produce it. Adding Gumbel noise and keeping the top
rows draws them without replacement in proportion to that ratio.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import ALPHANUMERIC, BLANK_SEPARATED, mix, utf8, word_hashes
from shoplake.operators.common import prefix_counts
from shoplake.session import ensure_checkpoint_dir

FEATURES = 1 << 18
# Labelled target documents that the target model is fitted on, at most about.
TARGET_SAMPLE = 20_000

_PUNCTUATION = BLANK_SEPARATED & ~ALPHANUMERIC


def features(text: bytes) -> np.ndarray:
    """Feature numbers of a text's words, word pairs and runs of punctuation."""
    words = word_hashes(text, ALPHANUMERIC)[0]
    marks = word_hashes(text, _PUNCTUATION)[0]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    return (np.concatenate([words, pairs, marks]) % np.uint64(FEATURES)).astype(np.int64)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    every, target = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            found = [features(text or b"") for text in utf8(batch.column(0))]
            every += np.bincount(np.concatenate(found), minlength=FEATURES)
            wanted = [f for f, chosen in zip(found, batch.column(1).to_pylist()) if chosen]
            if wanted:
                target += np.bincount(np.concatenate(wanted), minlength=FEATURES)
    seen = np.flatnonzero(every)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(every[seen]), pa.array(target[seen])],
                                     ["feature", "n_all", "n_target"])


def _weigh(batches: Iterator[pa.RecordBatch], ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [features(text or b"") for text in utf8(batch.column(1))]
        weights = [float(ratios[f].mean()) if len(f) else None for f in found]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64())], ["doc_id", "log_ratio"])


def log_ratios(docs: DataFrame, target: DataFrame, sample: int = TARGET_SAMPLE) -> np.ndarray:
    """Log ratio of each feature's share in the target documents to its share in all.

    ``target`` holds doc_ids; about ``sample`` of them, chosen by hash, are used.
    """
    target = target.select("doc_id").where("doc_id is not null").distinct()
    share = min(1.0, sample / max(1, target.count()))
    chosen = (target.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
              .withColumn("wanted", F.lit(True)))
    counts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left").select("text", "wanted")
              .mapInArrow(_totals, "feature long, n_all long, n_target long")
              .groupBy("feature").agg(F.sum("n_all").alias("n_all"), F.sum("n_target").alias("n_target")).toPandas())
    every, wanted = np.ones(FEATURES), np.ones(FEATURES)
    every[counts.feature] += counts.n_all
    wanted[counts.feature] += counts.n_target
    return np.log(wanted / wanted.sum()) - np.log(every / every.sum())


def resample(docs: DataFrame, target: DataFrame, share: float, weight: float = 100.0, seed: int = 0,
             sample: int = TARGET_SAMPLE) -> DataFrame:
    """``share`` of the rows of ``docs`` (doc_id, text), drawn towards the ``target`` documents (doc_id).

    Returns doc_id, log_ratio (mean over the text's features) and draw for the
    rows chosen. Every text counts as one of ``weight`` features, whatever its
    length, so the draw adds Gumbel noise to ``weight`` times the mean. With the
    plain sum over all features, long texts outweigh the noise and more unwanted
    ones are drawn; a larger weight leaves less to chance. Texts
    without a feature, null ones too, are never drawn; rows that repeat an id
    share its noise; rows that tie at the cut all stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ratios = log_ratios(docs, target, sample)
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = (docs.select("doc_id", "text").mapInArrow(partial(_weigh, ratios=ratios), "doc_id long, log_ratio double")
             .withColumn("draw", F.col("log_ratio") * weight - F.log(-F.log(chance))).checkpoint())
    wanted = round(share * drawn.count())
    cut = prefix_counts(drawn, "draw", descending=True).where(F.col("before") < wanted).agg(F.min("draw")).first()[0]
    return drawn.where(F.col("draw") >= F.lit(cut).cast("double"))
