"""Benchmark passages inside training text, found by one Aho-Corasick scan.

The automaton reads words, not characters: each word of the test questions and
answers is a symbol, and every run of ten of them is a pattern. One pass over a
text reports all runs in it, overlapping ones included, and word positions lead
back to offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import utf8

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Test words in one automaton; a larger benchmark is scanned for in several.
_PART_WORDS = 5_000_000

_MARKED = ("doc_id long, text string, n_words long, hits array<int>, items array<long>")


def _automaton(items: list[tuple[int | None, list[bytes]]], window: int):
    """Word symbols and the automaton whose patterns know the items that hold them."""
    symbols: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set] = {}
    for item, words in items:
        codes = [symbols.setdefault(word, len(symbols) + 1) for word in words]
        size = min(window, len(codes))
        for at in range(len(codes) - size + 1):
            owners.setdefault(tuple(codes[at : at + size]), set()).add(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for pattern, found in owners.items():
        automaton.add_word(pattern, (len(pattern), frozenset(found)))
    automaton.make_automaton()
    return symbols, automaton


def _scan(batches: Iterator[pa.RecordBatch], items: list, window: int) -> Iterator[pa.RecordBatch]:
    symbols, automaton = _automaton(items, window)
    code = symbols.get
    for batch in batches:
        sizes, hits, owners = [], batch.column(3).to_pylist(), batch.column(4).to_pylist()
        for row, text in enumerate(utf8(batch.column(1))):
            words = _WORD.findall((text or b"").lower())
            sizes.append(len(words))
            places, found = set(), set()
            for last, (size, who) in automaton.iter(tuple([code(word, 0) for word in words])) if words and symbols else ():
                places.update(range(last - size + 1, last + 1))
                found |= who
            if places:
                hits[row] = sorted(places.union(hits[row]))
                owners[row] = sorted(found.union(owners[row]) - {None})
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
             pa.array(owners, pa.list_(pa.int64()))], ["doc_id", "text", "n_words", "hits", "items"])


def _parts(benchmark: DataFrame) -> Iterator[list]:
    """Benchmark items as (item_id, words), in lists of bounded size."""
    part, size = [], 0
    for item, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        words = _WORD.findall(text.encode().lower())
        if size + len(words) > _PART_WORDS and part:
            yield part
            part, size = [], 0
        if words:
            part.append((item, words))
            size += len(words)
    if part:
        yield part


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of ``docs`` (doc_id, text) that lie in runs of ``window`` words of ``benchmark`` (item_id, text).

    Returns doc_id, text, n_words, hits (word positions from 0, ascending) and
    items (ids whose runs occur). An item shorter than the window counts as one
    run; null and wordless texts match nothing. An item without an id still
    marks words, but cannot be listed. Rows stay as they come, repeated or not.
    """
    marked = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                         F.array().cast("array<int>").alias("hits"), F.array().cast("array<long>").alias("items"))
    for part in [*_parts(benchmark)] or [[]]:
        marked = marked.mapInArrow(partial(_scan, items=part, window=window), _MARKED)
    return marked


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = []
        for text, hits in zip(utf8(batch.column(1)), batch.column(2).to_pylist()):
            places = [m.span() for m in _WORD.finditer((text or b"").lower())] if hits else []
            runs = np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1) if hits else []
            spans.append([{"start": len(text[: places[run[0]][0]].decode()),
                           "end": len(text[: places[run[-1]][1]].decode())} for run in runs])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])


def leaked_spans(leaks: DataFrame) -> DataFrame:
    """Character spans of the original text for the hits of ``find_leaks``: (doc_id, spans)."""
    return leaks.where(F.size("hits") > 0).select("doc_id", "text", "hits").mapInArrow(
        _spans, "doc_id long, spans array<struct<start: long, end: long>>")


def leak_report(leaks: DataFrame) -> DataFrame:
    """One row per document: words hit, items found and a digest of their ids."""
    ids = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return leaks.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
