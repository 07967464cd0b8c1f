"""Licence notices in text, as an exact set-similarity join against templates.

A template matches a block of words that holds a given share of its distinct
words. Words are ordered by how often they occur in all texts, rarest first; a
block that holds enough of a template must hold one of its few rarest words, so
only texts with one of those are looked at. The text's length and the template
words within reach of a rare one rule most out before any block is counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import ALPHANUMERIC, utf8, word_hashes

# Names of licences, found where their words stand one after the other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of licence notices, found by the share of their words in a block.
NOTICES = {
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license":
        "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "this work is licensed under a creative commons attribution international license": "cc-by",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
}


@dataclass
class Template:
    """One template: its words in order, its distinct words rarest first, and the shared words asked for."""

    label: str
    words: np.ndarray
    ordered: np.ndarray
    needed: int
    exact: bool


def word_numbers(text: str) -> np.ndarray:
    """Hash of each word of a text."""
    return word_hashes(text.encode(), ALPHANUMERIC)[0]


def _count(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(vocabulary), np.int64)
    for batch in batches:
        for text in utf8(batch.column(0)):
            words = word_hashes(text or b"", ALPHANUMERIC)[0]
            at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            totals += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
    yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(totals)], ["word", "n"])


def word_order(docs: DataFrame, templates: list[str]) -> dict[int, int]:
    """How often each word of the templates occurs in all texts; the templates bound its size."""
    vocabulary = np.unique(np.concatenate([word_numbers(text) for text in templates]))
    counts = docs.select("text").mapInArrow(partial(_count, vocabulary=vocabulary), "word long, n long")
    return {row.word % (1 << 64): row.n for row in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def make_templates(texts: dict[str, str], share: float, exact: bool, counts: dict[int, int]) -> list[Template]:
    """Templates of ``texts`` (text: label) that ask for a share of their words, ordered by ``counts``."""
    made = []
    for text, label in texts.items():
        words = word_numbers(text)
        ordered = np.array(sorted({int(w) for w in words}, key=lambda w: (counts.get(w, 0), w)), np.uint64)
        made.append(Template(label, words, ordered, math.ceil(share * len(ordered) - 1e-9), exact))
    return made


def phrase_places(words: np.ndarray, template: Template) -> np.ndarray:
    """Every place where the template's words stand one after the other, looked for around its rarest word."""
    offset = int(np.argmax(template.words == template.ordered[0]))
    starts = np.flatnonzero(words == template.ordered[0]) - offset
    starts = starts[(starts >= 0) & (starts + len(template.words) <= len(words))]
    for place, word in enumerate(template.words):
        starts = starts[words[starts + place] == word]
    return starts


def highest_share(words: np.ndarray, template: Template) -> float:
    """Largest share of the template's distinct words in any block twice its length; 0 if no block matches."""
    reach = 2 * len(template.words)
    rare = np.flatnonzero(np.isin(words, template.ordered[: len(template.ordered) - template.needed + 1]))
    if len(words) < template.needed or not len(rare):
        return 0.0
    places = np.flatnonzero(np.isin(words, template.ordered))
    around = np.searchsorted(places, rare + reach) - np.searchsorted(places, rare - reach, "right")
    if around.max() < template.needed:
        return 0.0
    # A word counts in the blocks that start after its last place before this one and still reach this one.
    order = np.argsort(words[places], kind="stable")
    same = np.flatnonzero(words[places][order[1:]] == words[places][order[:-1]])
    first = np.searchsorted(places, places - reach, "right")
    first[order[same + 1]] = np.maximum(first[order[same + 1]], order[same] + 1)
    ended = np.arange(len(places)) > 0
    held = np.cumsum(np.bincount(first, minlength=len(places)) - ended)
    best = int(held.max())
    return best / len(template.ordered) if best >= template.needed else 0.0


def _find(batches: Iterator[pa.RecordBatch], templates: list[Template]) -> Iterator[pa.RecordBatch]:
    rare = np.unique(np.concatenate([t.ordered[: len(t.ordered) - t.needed + 1] for t in templates]))
    for batch in batches:
        rows = []
        for text in utf8(batch.column(1)):
            words = word_hashes(text or b"", ALPHANUMERIC)[0]
            at = np.minimum(np.searchsorted(rare, words), len(rare) - 1)
            row = {"n_words": len(words), "phrases": [], "notices": []}
            if (rare[at] == words).any():
                for template in templates:
                    if template.exact:
                        row["phrases"] += [{"label": template.label, "word": place}
                                           for place in phrase_places(words, template).tolist()]
                    elif share := highest_share(words, template):
                        row["notices"].append({"label": template.label, "share": share})
            rows.append(row)
        phrases = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
        notices = pa.list_(pa.struct([("label", pa.string()), ("share", pa.float64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([r["n_words"] for r in rows], pa.int64()),
             pa.array([r["phrases"] for r in rows], phrases), pa.array([r["notices"] for r in rows], notices)],
            ["doc_id", "n_words", "phrases", "notices"])


def find_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  share: float = 0.8) -> DataFrame:
    """Licence names and notices in each row of ``docs`` (doc_id, text).

    ``phrases`` must occur word for word; of ``notices``, a block must hold the
    given share of distinct words. Returns doc_id, n_words, phrases (label and
    first word of every place, from 0) and notices (label and highest share).
    A null text has no words; repeated rows are answered one by one.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    counts = word_order(docs, [*phrases, *notices])
    templates = make_templates(phrases, 1.0, True, counts) + make_templates(notices, share, False, counts)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_find, templates=templates),
        "doc_id long, n_words long, phrases array<struct<label: string, word: long>>, "
        "notices array<struct<label: string, share: double>>")


def license_report(found: DataFrame) -> DataFrame:
    """One row per document: counts, first and last place, and labels as sorted lists."""
    names = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        names("phrases.label").alias("base_labels"), names("phrases.label", "notices.label").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0)))
        .alias("score"))
