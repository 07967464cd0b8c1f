"""Spelling variants: words one edit apart, found in an FM-index by search schemes.

One edit leaves one half of a word as it was. A word therefore meets the words
that end like its second half, and the words that begin like its first half.
The match starts with that half and extends across the other one, where one
letter may be inserted, deleted or replaced. Words that share a beginning are
searched in reverse, so that one index serves both directions.

The vocabulary is dealt out by those endings in blocks of bounded size. Each
block is an index of its own, with a delimiter before every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import ensure_checkpoint_dir

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Letters at the matched end by which words are dealt out.
_KEY = 6
_QUERIES = 20_000
# Letters left to match beyond which texts are compared whole, not letter by letter.
_FAR = 32


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All letters in a row, and where each word starts."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    return (np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64),
            np.concatenate([[0], np.cumsum(sizes)]))


class SuffixRanks:
    """FM-index of distinct words, each read as a ring that a delimiter closes.

    ``before`` narrows the ranks of all places where a pattern stands to those
    with a given letter in front. The delimiter has letter 0; after it, ranks are
    the positions of the matched words in sorted order.
    """

    def __init__(self, words: list[str]) -> None:
        self.words = sorted(words)
        letters, starts = _codes(self.words)
        self.alphabet, codes = np.unique(letters, return_inverse=True)
        count = len(self.words)
        first = starts[:-1] + np.arange(count)
        ring = np.zeros(len(letters) + count, np.int64)
        inner = np.ones(len(ring), bool)
        inner[first] = False
        ring[inner] = codes + 1
        self.size = len(ring)
        # Suffixes are ranked by 1, 2, 4, ... letters; a word's delimiter ends them and settles ties.
        ranks = ring + count
        ranks[first] = np.arange(count)
        ahead = np.arange(1, len(ring) + 1)
        ahead[starts[1:] + np.arange(count)] = first
        ahead[first] = first
        while len(ring):
            _, ranks = np.unique(ranks * (self.size + count + len(self.alphabet)) + ranks[ahead], return_inverse=True)
            if ranks.max() == self.size - 1:
                break
            ahead = ahead[ahead]
        previous = np.arange(-1, len(ring) - 1)
        previous[first] = starts[1:] + np.arange(count)
        in_front = np.empty(self.size, np.int64)
        in_front[ranks] = ring[previous]
        self._places = np.sort(in_front * (self.size + 1) + np.arange(self.size))
        word = np.repeat(np.arange(count), np.diff(starts) + 1)
        letter = np.arange(self.size) - first[word] - 1
        letter[first] = np.diff(starts)
        self._word, self._letter = np.empty(self.size, np.int64), np.empty(self.size, np.int64)
        self._word[ranks], self._letter[ranks] = word, letter

    def fronts(self, low: int, high: int) -> Iterator[tuple[int, str]]:
        """The word at each rank, as its number and the letters in front of the matched ones."""
        for word, letter in zip(self._word[low:high].tolist(), self._letter[low:high].tolist()):
            yield word, self.words[word][:letter]

    def encode(self, letters: np.ndarray) -> np.ndarray:
        """Letters as numbers of the index; those that no word has get a number that matches nothing."""
        at = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == letters, at + 1, len(self.alphabet) + 1)

    def before(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        base = np.asarray(letter, np.int64) * (self.size + 1)
        return np.searchsorted(self._places, base + low), np.searchsorted(self._places, base + high)

    def extensions(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every letter that stands in front of each range of ranks: range number, letter, new range."""
        ranges, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        one, two = np.divmod(ranges, self.size + 1)
        letters = np.arange(1, len(self.alphabet) + 1)
        one, two = self.before(one[:, None], two[:, None], letters)
        owner, column = np.nonzero(two > one)
        counts = np.bincount(owner, minlength=len(ranges))
        starts = np.cumsum(counts) - counts
        wanted = counts[which]
        source = np.repeat(np.arange(len(low)), wanted)
        place = np.arange(len(source)) - np.repeat(np.cumsum(wanted) - wanted, wanted) + starts[which][source]
        owner, column = owner[place], column[place]
        return source, letters[column], one[owner, column], two[owner, column]


def _apart(one: str, two: str) -> bool:
    """Whether two texts differ by exactly one edit."""
    if one == two or abs(len(one) - len(two)) > 1:
        return False
    low, high = 0, min(len(one), len(two))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if one[:middle] == two[:middle] else (low, middle - 1)
    return one[low + (len(one) >= len(two)) :] == two[low + (len(two) >= len(one)) :]


def one_edit_away(index: SuffixRanks, words: list[str], exact: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (number in ``words``, number in the index) one edit apart, whose last ``exact`` letters match."""
    letters, starts = _codes(words)
    codes = index.encode(letters)
    left = np.diff(starts)
    stop = left - exact
    word = np.arange(len(words))
    # All words end at a delimiter, whose ranks come first.
    low, high = np.zeros(len(words), np.int64), np.full(len(words), len(index.words))

    def step(word, left, low, high):
        low, high = index.before(low, high, codes[starts[word] + left - 1])
        alive = high > low
        return word[alive], left[alive] - 1, low[alive], high[alive]

    def compare(word, left, low, high, alike):
        """Pairs among the places that are left, text by text."""
        pairs = [(k, other) for k, rest, one, two in zip(*(c.tolist() for c in (word, left, low, high)))
                 for other, front in index.fronts(one, two) if alike(words[k][:rest], front)]
        if pairs:
            yield tuple(np.array(pairs).T)

    def finish(word, left, low, high):
        far = left > _FAR
        yield from compare(word[far], left[far], low[far], high[far], str.__eq__)
        word, left, low, high = word[~far], left[~far], low[~far], high[~far]
        while len(word):
            done = left == 0
            if done.any():
                at, end = index.before(low[done], high[done], 0)
                yield word[done][end > at], at[end > at]
            word, left, low, high = step(*(column[~done] for column in (word, left, low, high)))

    ready: list[tuple[np.ndarray, ...]] = []
    while len(word):
        halfway = left == stop[word]
        ready.append(tuple(column[halfway] for column in (word, left, low, high)))
        word, left, low, high = step(*(column[~halfway] for column in (word, left, low, high)))
    word, left, low, high = (np.concatenate(columns) for columns in zip(*ready)) if ready else (word, left, low, high)
    while len(word):
        few = high - low <= 2 + left // 8
        yield from compare(word[few], left[few], low[few], high[few], _apart)
        word, left, low, high = word[~few], left[~few], low[~few], high[~few]
        source, letter, one, two = index.extensions(low, high)
        yield from finish(word[source], left[source], one, two)
        more = left > 0
        replaced = more[source] & (letter != codes[starts[word[source]] + left[source] - 1])
        yield from finish(word[source][replaced], left[source][replaced] - 1, one[replaced], two[replaced])
        word, left, low, high = word[more], left[more], low[more], high[more]
        yield from finish(word, left - 1, low, high)
        word, left, low, high = step(word, left, low, high)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each block; its indexed words arrive before the words to look up."""
    block, index, held = None, None, []
    for batch in batches:
        blocks, asked = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(2))
        exact, texts = batch.column(2).to_numpy(), batch.column(3).to_pylist()
        cuts = [0, *(np.flatnonzero((np.diff(blocks) != 0) | (np.diff(asked.astype(np.int8)) != 0)) + 1), len(texts)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if start == end:
                continue
            if blocks[start] != block:
                block, index, held = blocks[start], None, []
            if not asked[start]:
                held += texts[start:end]
                continue
            if index is None:
                index, held = SuffixRanks([*set(held)]), []
            for at in range(start, end, _QUERIES):
                words = texts[at : min(end, at + _QUERIES)]
                pairs = [*one_edit_away(index, words, exact[at : at + len(words)])]
                if not pairs:
                    continue
                ask, found = (np.concatenate(column) for column in zip(*pairs))
                ask, found = np.divmod(np.unique(ask * len(index.words) + found), len(index.words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ask), block % 2 == 1)), pa.array([words[k] for k in ask], pa.string()),
                     pa.array([index.words[k] for k in found], pa.string())], ["reversed", "word", "near"])


def near_words(words: DataFrame, block: int = 50_000) -> DataFrame:
    """Pairs (word, near) of distinct ``words`` (word) that differ by one inserted, deleted or replaced letter.

    Each pair comes in both orders. An index holds about ``block`` words.
    Words of fewer than two letters take no part.
    """
    ensure_checkpoint_dir(words.sparkSession)
    sides = words.select("word", F.char_length("word").alias("size")).where("size > 1").select(
        "size", F.posexplode(F.array("word", F.reverse("word"))).alias("side", "text"))
    # The letters that must match: the second half, or in reverse the first one.
    exact = "int(({} + 1 - side) / 2)"
    indexed = sides.select("side", "text", F.explode(F.array_distinct(F.transform(
        F.array(*(F.expr(exact.format(f"size + {k}")) for k in (-1, 0, 1))), lambda n: F.least(n, F.lit(_KEY)))))
        .alias("length")).select("side", "text", F.expr("right(text, length)").alias("key"))
    asked = sides.withColumn("exact", F.expr(exact.format("size"))).select(
        "side", "text", "exact", F.expr(f"right(text, least(exact, {_KEY}))").alias("key"))
    counts = indexed.groupBy("side", "key").agg(F.count("*").alias("texts")).withColumn(
        "parts", F.expr(f"int(ceil(texts / {block}))")).checkpoint()
    blocks = max(1, -(-(counts.agg(F.sum("texts")).first()[0] or 0) // block))
    dealt = F.expr(f"2 * pmod(xxhash64(key, part), {blocks}) + side").alias("block")
    rows = (indexed.join(counts, ["side", "key"]).withColumn("part", F.expr("int(pmod(xxhash64(text), parts))"))
            .select(dealt, F.lit(False).alias("asked"), F.lit(0).alias("exact"), "text")
            .union(asked.join(counts, ["side", "key"]).withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
                   .select(dealt, F.lit(True), "exact", "text")))
    found = (rows.repartition(2 * blocks, "block").sortWithinPartitions("block", "asked")
             .mapInArrow(_search, "reversed boolean, word string, near string"))
    return found.select(*(F.when(F.col("reversed"), F.reverse(name)).otherwise(F.col(name)).alias(name)
                          for name in ("word", "near"))).distinct()


def word_runs(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, run) for every run of Latin letters in whole texts, with A-Z lower-cased; null texts have none."""
    lower = F.translate("text", _LETTERS, _LETTERS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit("([A-Za-zÀ-ÿ]+)"), 1)).alias("run"))


def word_counts(runs: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """Words (word, n) of at least ``letters`` letters that occur at least ``times`` times."""
    return (runs.where(F.char_length("run") >= letters).groupBy(F.col("run").alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= times))


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The usual form of every one of the distinct ``words`` (word, n), n being its occurrences.

    Returns word, form (the most frequent word one edit away, if it is at least
    ``ratio`` times as frequent; else null), root (the last of a chain of forms,
    the word itself without one), n, n_near (words one edit away) and form_n.
    Ties go to the smallest word in code-point order. An empty table gives no rows.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= F.col("n") * ratio
    forms = (words.join(best, "word", "left")
             .select("word", F.when(usual, F.col("best.near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     F.when(usual, -F.col("best.less")).alias("form_n"))
             .withColumn("root", F.coalesce("form", "word")).checkpoint())
    # Every pass doubles the steps that each word has taken along its chain.
    steps = forms.where("form is not null").select("word", "root")
    while True:
        on = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                      F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return (forms.drop("root").join(steps, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
