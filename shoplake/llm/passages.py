"""Passages that several documents share, edits included, by chaining word seeds.

Every run of four words is a seed: fifty words of which each fifth one was
replaced still hold ten. A seed links its document to three earlier
ones at most: the first that has it, the first that has the words around it as
well, and the last before this one. A passage in many documents so costs a few
links per document, not one per pair. Links between two documents are
chained where both sides move forward; a Fenwick tree finds the best
predecessor under a cost for gaps. The words along a chain are then aligned,
which gives the passage its ends and its share of equal words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.graph import stored
from shoplake.llm.groupjoin import likely_rows
from shoplake.llm.text import ALPHANUMERIC, mix, shingle_hashes, utf8, word_hashes

_SEED_WORDS = 4
# Words around a seed, itself included, that a document with more than the same phrase shares.
_AROUND = 24
# Seeds and links are dealt into 2^11 parts, each small enough for the memory of one task.
_PART_BITS = 11
# Seeds or links that are packed together.
_PACK = 500_000
# Words after which repeats of a run are numbered from the start again.
_LAP = 64
# Words without a link after which a chain is aligned in two parts.
_LONGEST_GAP = 24
# Chained words lost for each word that a gap skips on either side.
_GAP_COST = 0.1

# Share of the shortest passage that lies between its first and last seed at least.
_STRETCH = 0.4

_CHAINS = "array<struct<first_id: long, here: array<int>, there: array<int>>>"


def _packed(part: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row per value of ``part``, with the numbers that belong to it as bytes.

    Rows are sorted by the first column, which is kept as differences. Bytes of the
    same weight stand side by side, so that the zeros among them take no room in a shuffle.
    """
    order = np.lexsort((columns[0], part))
    part, table = part[order], np.stack([column[order] for column in columns]).astype(np.int64)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    rows = []
    for some in np.split(table, starts[1:], axis=1):
        some = some.copy()
        some[0, 1:] = np.diff(some[0])
        rows.append(some.view(np.uint8).reshape(len(some), -1, 8).transpose(0, 2, 1).tobytes())
    return pa.RecordBatch.from_arrays([pa.array(part[starts], pa.int32()), pa.array(rows, pa.binary())], ["part", "numbers"])


def _unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The ``width`` columns of each part; the rows of a part arrive one after the other."""
    last, held = None, []
    for batch in batches:
        for part, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
            if part != last and held:
                yield np.concatenate(held, axis=1)
                held = []
            planes = np.frombuffer(numbers.as_buffer(), np.uint8).reshape(width, 8, -1)
            some = planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]
            some[0] = np.cumsum(some[0])
            last = part
            held.append(some)
    if held:
        yield np.concatenate(held, axis=1)


def _in_packs(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Packs of the (part, columns ...) that ``found`` yields bit by bit."""
    held, size = [], 0
    for some in found:
        held.append(some)
        size += len(some[0])
        if size >= _PACK:
            part, *columns = map(np.concatenate, zip(*held))
            yield _packed(part, columns)
            held, size = [], 0
    if size:
        part, *columns = map(np.concatenate, zip(*held))
        yield _packed(part, columns)


def _group_starts(changes: np.ndarray) -> np.ndarray:
    """Position where each row's group starts, ``changes`` marking the rows that differ from the one before."""
    return np.maximum.accumulate(np.where(changes, np.arange(len(changes)), 0))


def _numbered(runs: np.ndarray, around: np.ndarray) -> np.ndarray:
    """``runs``, but those that soon come again among the same words are told apart by how often they came.

    In "la la la ..." every run is the same; numbered, they can be chained. The
    numbers start again after ``_LAP`` words, as the other text may hold fewer.
    """
    both = runs ^ mix(around)
    order = np.argsort(both, kind="stable")
    steps = np.diff(order)
    again = (np.diff(both[order]) == 0) & (steps > 0) & (steps <= _LONGEST_GAP)
    if not again.any():
        return runs
    at = np.arange(len(runs))
    times = at - _group_starts(np.append(True, ~again))
    times[1:] %= -(-_LAP // np.abs(steps))
    numbered = runs.copy()
    later = order[times > 0]
    numbered[later] = mix(runs[later] + times[times > 0].astype(np.uint64))
    return numbered


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of four words and their places, dealt by run; the lower 16 bits of a run stand for the words around it."""
    def found() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = word_hashes(text or b"", ALPHANUMERIC)[0]
                if len(words) < _SEED_WORDS:
                    continue
                runs, around = shingle_hashes(words, _SEED_WORDS), shingle_hashes(words, _AROUND)
                places = np.arange(len(runs))
                around = around[np.clip(places - (_AROUND - _SEED_WORDS) // 2, 0, len(around) - 1)]
                # Short hashes travel cheaper; what they mix up does not chain or align.
                runs = _numbered(runs, around)
                marked = (runs & np.uint64(0xFFFFFFFF)) << np.uint64(16) | around >> np.uint64(48)
                part = (runs >> np.uint64(64 - _PART_BITS)).astype(np.int64)
                yield part, np.full(len(places), doc), marked.view(np.int64), places
    return _in_packs(found())


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each seed to the first document with its run, the first with the same words around, and the last before."""
    def found() -> Iterator[tuple[np.ndarray, ...]]:
        for docs, marked, places in _unpacked(batches, 3):
            order = np.lexsort((places, docs, marked >> 16))
            docs, marked, places = docs[order], marked[order], places[order]
            runs = np.append(True, np.diff(marked >> 16) != 0)
            first = _group_starts(runs)
            order = np.argsort(marked, kind="stable")
            alike = np.empty(len(order), np.int64)
            alike[order] = order[_group_starts(np.append(True, np.diff(marked[order]) != 0))]
            last = np.maximum(_group_starts(runs | np.append(True, np.diff(docs) != 0)) - 1, first)
            pairs = [(np.flatnonzero(some), to[some]) for some, to in (
                (docs[last] != docs, last),
                ((docs[first] != docs) & (docs[first] != docs[last]), first),
                ((docs[alike] != docs) & (docs[alike] != docs[last]) & (docs[alike] != docs[first]), alike))]
            here, there = (np.concatenate(column) for column in zip(*pairs))
            part = (mix(docs[here].view(np.uint64)) >> np.uint64(64 - _PART_BITS)).astype(np.int64)
            yield part, docs[here], docs[there], places[here], places[there]
    return _in_packs(found())


def _links(docs: DataFrame) -> DataFrame:
    """Seeds, each linked to up to three earlier documents that have it, dealt by document."""
    for step in (_seeds, _partners):
        docs = docs.mapInArrow(step, "part int, numbers binary").repartition("part").sortWithinPartitions("part")
    return docs


def chain(here: np.ndarray, there: np.ndarray) -> list[np.ndarray]:
    """Collinear chains of the links (here, there), best first, as link numbers in order.

    Links arrive sorted. If each goes on from the one before for less than a seed is worth, they are one chain.
    """
    ahead, along = np.diff(here), np.diff(there)
    if (ahead > 0).all() and (along > 0).all() and (_GAP_COST * (ahead + along) < _SEED_WORDS).all():
        return [np.arange(len(here))]
    order = np.lexsort((-there, here))
    column = np.searchsorted(np.unique(there), there) + 1
    size = int(column.max()) + 1
    best: list[tuple[float, int]] = [(-1e18, -1)] * size
    scores, before = [0.0] * len(here), [-1] * len(here)
    for k in order.tolist():
        at, found = int(column[k]) - 1, (-1e18, -1)
        while at > 0:
            found = max(found, best[at])
            at &= at - 1
        travelled = _GAP_COST * float(here[k] + there[k])
        gained = found[0] - travelled
        scores[k] = _SEED_WORDS + max(gained, 0.0)
        if gained > 0:
            before[k] = found[1]
        at, entry = int(column[k]), (scores[k] + travelled, k)
        while at < size:
            best[at] = max(best[at], entry)
            at += at & -at
    used, chains = [False] * len(here), []
    for k in sorted(range(len(here)), key=lambda k: -scores[k]):
        links = []
        while k >= 0 and not used[k]:
            used[k] = True
            links.append(k)
            k = before[k]
        if links:
            chains.append(np.array(links[::-1]))
    return chains


def _parts(here: np.ndarray, there: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A chain cut at its long gaps."""
    cuts = np.flatnonzero(np.maximum(np.diff(here), np.diff(there)) > _LONGEST_GAP + _SEED_WORDS) + 1
    yield from zip(np.split(here, cuts), np.split(there, cuts))


def _turns(here: np.ndarray, there: np.ndarray) -> np.ndarray:
    """The links of a chain without those between two others at the same distance."""
    turns = np.diff(here - there) != 0
    return np.concatenate([[True], turns]) | np.concatenate([turns, [True]])


def _own(chains: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The chains of a document but for those that lie inside one with at least as many links."""
    kept: list[tuple[int, int]] = []
    for first, here, there in sorted(chains, key=lambda found: -len(found[1])):
        start, end = int(here[0]), int(here[-1])
        if not any(low <= start and end <= high for low, high in kept):
            kept.append((start, end))
            yield first, here, there


def _chain_links(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """Chains of each document that stretch over ``shortest`` words or more."""
    places = pa.list_(pa.int32())
    kind = pa.list_(pa.struct([("first_id", pa.int64()), ("here", places), ("there", places)]))
    for links in _unpacked(batches, 4):
        docs, firsts, here, there = links[:, np.lexsort(links[::-1])]
        cuts = np.flatnonzero((np.diff(docs) != 0) | (np.diff(firsts) != 0)) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(docs))
        long = (ends - starts > 1) & (here[ends - 1] - here[starts] + _SEED_WORDS >= shortest)
        found: dict[int, list] = {}
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            a, b = here[start:end], there[start:end]
            for some in chain(a, b):
                if a[some[-1]] - a[some[0]] + _SEED_WORDS >= shortest:
                    found.setdefault(int(docs[start]), []).extend(
                        (int(firsts[start]), one, two) for one, two in _parts(a[some], b[some]))
        chains = [[{"first_id": first, "here": a[_turns(a, b)], "there": b[_turns(a, b)]} for first, a, b in _own(some)]
                  for some in found.values()]
        yield pa.RecordBatch.from_arrays([pa.array([*found], pa.int64()), pa.array(chains, kind)], ["doc_id", "chains"])


def _reach(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """How far two texts go on alike, and how many of those words are equal; edits may not pile up."""
    size = min(len(left), len(right))
    if not size:
        return 0, 0
    same = left[:size] == right[:size]
    score = np.cumsum(np.where(same, 1, -2))
    lost = np.flatnonzero(np.maximum.accumulate(score) - score > 8)
    score = score[: lost[0]] if len(lost) else score
    best = int(np.argmax(score)) if len(score) else 0
    if not len(score) or score[best] <= 0:
        return 0, 0
    return best + 1, int(same[: best + 1].sum())


def align(left: np.ndarray, right: np.ndarray, here: np.ndarray, there: np.ndarray) -> tuple[int, int, int]:
    """First word, end and number of equal words of ``left``'s side of a chain."""
    start, end = int(here[0]), int(here[-1]) + _SEED_WORDS
    equal = min(_SEED_WORDS, end - start)
    for a, b, c, d in zip(here[:-1], there[:-1], here[1:], there[1:]):
        one, two = left[a + _SEED_WORDS : c + _SEED_WORDS], right[b + _SEED_WORDS : d + _SEED_WORDS]
        if len(one) == len(two):
            equal += int((one == two).sum())
        else:
            size = min(len(one), len(two))
            ahead = int(np.cumprod(one[:size] == two[:size]).sum())
            back = int(np.cumprod(one[::-1][:size] == two[::-1][:size]).sum())
            equal += min(size, ahead + back)
    before, same = _reach(left[:start][::-1], right[: int(there[0])][::-1])
    after, more = _reach(left[end:], right[int(there[-1]) + _SEED_WORDS :])
    return start - before, end + after, equal + same + more


def _align(batches: Iterator[pa.RecordBatch], least: int, share: float) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "first_id", "start", "end", "n_words", "equal_share"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            rows = []
            for doc, first, here, there, text, other in zip(*(batch.column(k).to_pylist() for k in range(4)),
                                                            utf8(batch.column(4)), utf8(batch.column(5))):
                left, starts, ends = word_hashes(text, ALPHANUMERIC)
                right = word_hashes(other, ALPHANUMERIC)[0]
                if here[-1] >= len(left) or there[-1] >= len(right):
                    continue
                start, end, equal = align(left, right, np.array(here), np.array(there))
                if end - start >= least and equal >= share * (end - start):
                    rows.append((doc, first, len(text[: starts[start]].decode()), len(text[: ends[end - 1]].decode()),
                                 end - start, equal / (end - start)))
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind)
                                              for k, kind in enumerate(kinds)], names)


def shared_passages(docs: DataFrame, least: int = 50, share: float = 0.8) -> DataFrame:
    """Passages of ``least`` words or more that an earlier document of ``docs`` (doc_id, text) has too.

    Earlier means a smaller doc_id. Returns doc_id, first_id (a document that
    has the passage first), start and end (characters of the text), n_words and
    equal_share; at least ``share`` of the words are equal. Texts that are null
    or shorter than the seeds share nothing, and rows without a doc_id take no
    part. A passage repeated within one document only is not reported; rows that
    repeat a doc_id are one document.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    find = partial(_chain_links, shortest=int(least * _STRETCH))
    chains = stored(_links(docs).mapInArrow(find, f"doc_id long, chains {_CHAINS}")
                    .select("doc_id", F.inline("chains")), "chains")
    wanted = stored(chains.select(F.explode(F.array("doc_id", "first_id")).alias("doc_id")).distinct(), "chained-texts")
    # Both joins read the texts under the same names, so that one exchange serves them.
    docs = likely_rows(docs, wanted)
    pairs = chains.join(docs, "doc_id").alias("pair").join(docs.alias("first"), F.expr("first_id = first.doc_id"))
    return (pairs.select("pair.doc_id", "first_id", "here", "there", "pair.text", F.col("first.text").alias("other"))
            .mapInArrow(partial(_align, least=least, share=share),
                        "doc_id long, first_id long, start long, end long, n_words long, equal_share double")
            .distinct())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for row, spans in enumerate(batch.column(1).to_pylist()):
            kept, at = [], 0
            for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
                kept.append(texts[row][at:start])
                at = max(at, end)
            if spans:
                texts[row] = "".join(kept) + texts[row][at:]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *batch.columns[2:]],
                                         ["text", *batch.schema.names[2:]])


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with its columns as they were, but ``text`` without the given passages."""
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    rest = [name for name in docs.columns if name != "text"]
    schema = docs.select("text", *rest).schema
    return (docs.join(spans, "doc_id", "left").select("text", "_spans", *rest)
            .mapInArrow(_cut, schema).select(docs.columns))
