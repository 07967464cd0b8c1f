"""Group join, spelling variants and whitening against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import groupjoin, spelling, whitening


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = (text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {k: shingles(text, size) for k, text in texts.items()}
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def edited_families() -> dict[int, str | None]:
    """Families whose copies collect edits one after the other, so that far ones are linked by those between."""
    texts: dict[int, str | None] = {0: None, 1: "", 2: "one two", 3: "one  two", 4: "  ", 5: "long " * 30_000}
    for family in range(5):
        draw = random.Random(family)
        text = [f"w{draw.randrange(10_000)}" for _ in range(120)]
        for copy in range(30):
            texts[100 * family + copy + 10] = " ".join(text)
            text = list(text)
            text[draw.randrange(120)] = f"new{family}x{copy}"
            if copy % 7 == 6:
                text = [f"w{draw.randrange(10_000)}" if draw.random() < 0.2 else word for word in text]
    return texts


def test_similar_documents_equal_all_pairs(spark):
    texts = edited_families()
    docs = spark.createDataFrame([(k, text, "s", 1) for k, text in texts.items()] * 2,
                                 "doc_id long, text string, root string, size int")
    found = groupjoin.similar_documents(docs, threshold=0.9, shingle=3).collect()
    assert len(found) == 2 * len(texts)
    wanted = components(texts, 3, 90)
    assert {row.doc_id: row.component_id for row in found} == wanted
    assert {row.doc_id: row.n_shingles for row in found} == {k: len(shingles(text, 3)) for k, text in texts.items()}
    assert len(set(wanted.values())) > 15


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(3)
    for size in [*range(1, 60), 150, 900, 4000]:
        for percent in (80, 90):
            tokens = rng.integers(0, 1 << 64, 2 * size, dtype=np.uint64)
            differ = 2 * size * (100 - percent) // (100 + percent)
            for dropped in {0, differ // 2, differ}:
                # One set lacks some tokens of the other and has others in their place, as many as allowed.
                added = min(differ - dropped, size)
                one, other = np.unique(tokens[:size]), np.unique(tokens[dropped : size + added])
                shared = len(np.intersect1d(one, other))
                if shared * 100 >= (len(one) + len(other) - shared) * percent:
                    assert set(groupjoin._part_keys(one, percent)) & set(groupjoin._part_keys(other, percent))


def test_few_texts_travel_to_a_short_list(spark):
    docs = spark.range(-500, 4500).selectExpr("id doc_id", "'some text' text")
    found = {r.doc_id for r in groupjoin.likely_rows(docs, docs.where("doc_id % 50 = 0").select("doc_id")).collect()}
    assert found >= set(range(-500, 4500, 50)) and len(found) < 110


def test_company_is_another_set_with_the_same_key(spark):
    rows = [(1, b"a", [1, 2]), (2, b"a", [1, 2]), (3, b"b", [3, 4]), (4, b"c", [4]), (5, b"d", []), (6, None, None)]
    profiles = spark.createDataFrame(rows, "doc_id long, set_id binary, keys array<long>")
    classes = profiles.where("doc_id not in (2, 6)").selectExpr("doc_id as node", "set_id", "doc_id")
    assert {r.node for r in groupjoin.with_company(profiles, classes).collect()} == {3, 4}


def test_similar_documents_without_ids_or_rows(spark):
    schema = "doc_id long, text string"
    assert groupjoin.similar_documents(spark.createDataFrame([], schema)).collect() == []
    rows = groupjoin.similar_documents(spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (8, "x y z")], schema))
    assert sorted((row.doc_id or 0, row.component_id) for row in rows.collect()) == [(0, 7), (7, 7), (8, 8)]


def variants(counts: dict[str, int]) -> dict[str, tuple]:
    """Form, root and number of near words, from all pairs."""
    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    close = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(close[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, len(close[word]), counts.get(form[word]))
    return out


@pytest.mark.parametrize("block", [50, 50_000])
def test_spelling_variants_equal_all_pairs(spark, block, monkeypatch):
    draw = random.Random(5)
    counts = {"".join(draw.choices("abé", k=draw.randint(5, 9))): draw.randint(3, 60) for _ in range(700)}
    counts |= {"z" * 3000: 5, "z" * 3001: 11, "banana": 3, "bananas": 6, "cananas": 12}
    near = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda words: near(words, block))
    found = spelling.spelling_variants(spark.createDataFrame([*counts.items()], "word string, n long")).collect()
    assert {row.word: (row.form, row.root, row.n_near, row.form_n) for row in found} == variants(counts)
    assert len(found) == len(counts)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ärger ÄRGER, x2 naïve-naïve", 9), (2, None, 9), (3, "", 9), (4, "naïve " * 3, 9)],
                                 "doc_id long, text string, n int")
    runs = spelling.word_runs(docs)
    assert sorted(row.run for row in runs.where("doc_id = 1").collect()) == ["naïve", "naïve", "x", "Ärger", "Ärger"]
    assert [(row.word, row.n) for row in spelling.word_counts(runs).collect()] == [("naïve", 5)]
    assert spelling.spelling_variants(spelling.word_counts(runs.limit(0))).collect() == []


def test_whitening_matches_a_dense_solution(spark):
    draw = np.random.default_rng(3)
    rows = (draw.standard_normal((400, 6)) @ np.diag([5, 3, 2, 1, 0.5, 0.2]) @ draw.standard_normal((6, 6))).tolist()
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6),
           (904, [1.0]), (905, []), (None, rows[0]), (0, rows[0])]
    table = spark.createDataFrame([(k, row, 1) for k, row in [*enumerate(rows), *odd]],
                                  "vec_id long, embedding array<double>, n int")
    found = whitening.whitened_embeddings(table, most=4).collect()
    assert len(found) == (len(rows) + 2) * 4
    x = np.floor(np.array(rows) * 64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    wanted = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    got = np.full((len(rows), 4), np.nan)
    for row in found:
        if row.vec_id is not None:
            got[row.vec_id, row.component - 1] = row.whitened
    assert np.allclose(np.abs(got), np.abs(wanted[:, :4]), atol=1e-8)
    first = {row.component: row for row in found if row.vec_id == 1}
    assert np.allclose([first[k + 1].explained for k in range(4)], values[:4] / values.sum())
    whole = [int(value) for value in x[1]]
    assert first[1].deviation == sum((400 * v - int(s)) ** 2 for v, s in zip(whole, x.sum(axis=0)))
    assert first[1].n == 400 and first[1].identity_error < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened_embeddings(spark.createDataFrame([], schema)).collect() == []
    assert whitening.whitened_embeddings(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).collect() == []
    flat = spark.createDataFrame([(k, [float(k), 2.0 * k, 7.0]) for k in range(9)], schema)
    assert flat.count() == whitening.whitened_embeddings(flat).where(F.abs("whitened") < 2).count()
