"""Language of a text from unigram pieces, summed over all segmentations.

The vocabulary is a public one and never trained. Each language gets its own
probabilities of the vocabulary's pieces, learned by expectation maximisation
on labelled texts. A word's probability is the sum over every way to cut it into
pieces, which a forward pass finds; a text's is the product over its words.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import utf8
from shoplake.session import ensure_checkpoint_dir

_LETTERS = re.compile(r"[^\W\d_]+")
_START = "▁"
# Probability of a piece, for each character, that a language never showed.
_UNSEEN = 1e-7
_REMEMBERED = 300_000
# Letters of a word that are learned from at once; longer words are taken in stretches.
_STRETCH = 1000

# Labelled texts that each language is learned from, about.
SAMPLE_PER_LANGUAGE = 1000


def vocabulary(path: str | None = None) -> set[str]:
    """Lower-case pieces of a SentencePiece model, by default the one in the folder that TOKENIZER_DIR names."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return {piece for k in range(model.get_piece_size())
            if _LETTERS.fullmatch((piece := model.id_to_piece(k)).removeprefix(_START)) and piece == piece.lower()}


def piece_shares(word: str, known, longest: int, chance: Callable[[str], float]) -> Iterator[tuple[str, float]]:
    """Pieces at each place where they fit into the word, and how likely a segmentation has them there.

    Single characters always fit. The forward pass finds how likely each piece
    is the last one before its end; the way back multiplies that by how likely
    a piece ends there at all.
    """
    steps, recent = [], [1.0]
    for end in range(1, len(word) + 1):
        ways = [(start, piece, recent[start - end] * chance(piece)) for start in range(max(0, end - longest), end)
                if (piece := word[start:end]) in known or end - start == 1]
        total = sum(way[2] for way in ways)
        steps.append((ways, total))
        # Only ratios of recent sums matter, so they are scaled up before they vanish.
        scale = total if total < 1e-100 else 1.0
        recent = [value / scale for value in (*recent[-longest:], total)]
    ends_here = [0.0] * len(word) + [1.0]
    for end in range(len(word), 0, -1):
        ways, total = steps[end - 1]
        for start, piece, way in ways:
            share = ends_here[end] * way / total
            ends_here[start] += share
            yield piece, share


class Scorer:
    """Log probabilities of words in each language, over all their segmentations."""

    def __init__(self, languages: list[str], chances: dict[str, tuple[float, ...]]):
        self.longest = max(map(len, chances), default=1)
        # Row 0 stands for strings that are no piece, row 1 for characters that none of the texts had.
        self.table = np.array([[0.0] * len(languages), [_UNSEEN] * len(languages), *chances.values()])
        self.number = {piece: k for k, piece in enumerate(chances, 2)}

    def _same_length(self, words: list[str]) -> np.ndarray:
        """Forward sums of words of one length, all at once.

        Only the sums that a piece can still reach are kept, in a ring, and
        rescaled so that long words do not underflow.
        """
        ring = np.zeros((self.longest, len(words), self.table.shape[1]))
        ring[0] = 1.0
        logs = np.zeros(ring.shape[1:])
        number = self.number.get
        for end in range(1, len(words[0]) + 1):
            first = max(0, end - self.longest)
            codes = np.array([[number(word[start:end], end - start == 1) for word in words]
                              for start in range(first, end)], np.intp)
            places = np.arange(first, end) % self.longest
            ring[end % self.longest] = (ring[places] * self.table[codes]).sum(axis=0)
            if end % 16 == 0:
                peak = ring.max(axis=0)
                ring /= peak
                logs += np.log(peak)
        return np.log(ring[len(words[0]) % self.longest]) + logs

    def __call__(self, words: list[str]) -> np.ndarray:
        """One row of log probabilities for each word."""
        result = np.empty((len(words), self.table.shape[1]))
        by_length: dict[int, list[int]] = {}
        for k, word in enumerate(words):
            by_length.setdefault(len(word), []).append(k)
        for places in by_length.values():
            result[places] = self._same_length([_START + words[k] for k in places])
        return result


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter((lang, word[at : at + _STRETCH])
                         for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)))
                         for word in map(_START.__add__, _LETTERS.findall(text.decode().lower()))
                         for at in range(0, len(word), _STRETCH))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()),
             pa.array(counts.values(), pa.int64())], ["lang", "word", "n"])


def _expected(batches: Iterator[pa.RecordBatch], pieces: set[str], chances: dict, languages: list[str],
              longest: int) -> Iterator[pa.RecordBatch]:
    """Expected count of each piece over all segmentations of each word."""
    totals: dict[tuple[str, str], float] = {}
    unseen = (_UNSEEN if chances else 0.01,) * len(languages)
    number = {lang: k for k, lang in enumerate(languages)}
    for batch in batches:
        for lang, word, n in zip(*(column.to_pylist() for column in batch.columns)):
            k = number[lang]
            for piece, share in piece_shares(word, pieces, longest, lambda piece: chances.get(piece, unseen)[k]):
                totals[lang, piece] = totals.get((lang, piece), 0.0) + n * share
    yield pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in totals], pa.string()), pa.array([k[1] for k in totals], pa.string()),
         pa.array(totals.values(), pa.float64())], ["lang", "piece", "n"])


def learn(labelled: DataFrame, pieces: set[str] | None = None, per_language: int = SAMPLE_PER_LANGUAGE,
          rounds: int = 2) -> tuple[list[str], dict[str, tuple[float, ...]]]:
    """Languages and their piece probabilities from ``labelled`` (doc_id, text, lang).

    About ``per_language`` texts of each language are used, chosen by a hash of
    their id; all are if there are fewer. The vocabulary bounds the model.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    pieces = vocabulary() if pieces is None else pieces
    longest = max(map(len, pieces))
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], {}
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    words = (labelled.where(place < share[F.col("lang")]).select("lang", "text")
             .mapInArrow(_count_words, "lang string, word string, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")).checkpoint())
    chances: dict[str, tuple[float, ...]] = {}
    for _ in range(rounds):
        counts = (words.mapInArrow(partial(_expected, pieces=pieces, chances=chances, languages=languages,
                                           longest=longest), "lang string, piece string, n double")
                  .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
        totals: Counter = Counter()
        for row in counts:
            totals[row.lang] += row.n
        by_piece: dict[str, dict[str, float]] = {}
        for row in counts:
            by_piece.setdefault(row.piece, {})[row.lang] = row.n
        chances = {piece: tuple(max(seen.get(lang, 0.0) / max(totals[lang], 1.0), _UNSEEN) for lang in languages)
                   for piece, seen in by_piece.items()}
    return languages, chances


def _predict(batches: Iterator[pa.RecordBatch], languages: list[str], chances: dict) -> Iterator[pa.RecordBatch]:
    score_words = Scorer(languages, chances)
    known: dict[str, int] = {}
    table = np.empty((0, len(languages)))
    for whole in batches:
        for at in range(0, whole.num_rows, 200):
            batch = whole.slice(at, 200)
            texts = [_LETTERS.findall((text or b"").decode().lower()) for text in utf8(batch.column(1))]
            if len(known) > _REMEMBERED:
                known, table = {}, table[:0]
            if languages and (new := [word for word in set().union(*texts) if word not in known]):
                known.update(zip(new, range(len(known), len(known) + len(new))))
                table = np.concatenate([table, score_words(new)])
            names, scores = [], []
            for words in texts:
                if not languages or not any(any(map(str.isalpha, word)) for word in words):
                    names.append("und")
                    scores.append(0.0)
                    continue
                total = table[[known[word] for word in words]].sum(axis=0)
                best = int(np.argmax(total))
                names.append(languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])


def identify(docs: DataFrame, model: tuple[list[str], dict[str, tuple[float, ...]]]) -> DataFrame:
    """Language of every row of ``docs`` (doc_id, text): doc_id, lang_pred and score.

    ``score`` is the language's posterior probability, all languages being as
    likely beforehand. Texts that are null or without a letter get ``und`` and 0.
    """
    languages, chances = model
    return docs.select("doc_id", "text").mapInArrow(partial(_predict, languages=languages, chances=chances),
                                                    "doc_id long, lang_pred string, score double")
