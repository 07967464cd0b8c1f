"""Operators on texts against brute force and round trips. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from shoplake.llm import bpe, decontaminate, groupjoin, langid, licenses, minhash, packing, passages, quality
from shoplake.llm.text import ALPHANUMERIC, shingle_hashes, word_hashes

SCHEMA = "doc_id long, text string, source string, hits int"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(count)]


def frame(spark, texts):
    """Documents with columns that operators do not know, one of them named like an own one."""
    return spark.createDataFrame([(k, text, "s", 0) for k, text in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [])


def similar(texts: dict[int, str], threshold: int) -> dict[int, int]:
    """Smallest linked id of each text, from all pairs."""
    sets = {}
    for k, text in texts.items():
        w = (text or "").split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_near_duplicates_equal_all_pairs(spark):
    texts = {0: None, 1: "", 2: "one two", 3: "one  two", 4: "  "}
    for family in range(6):
        base = words(family, 150)
        for copy in range(12):
            changed = list(base)
            for place in random.Random(copy).sample(range(150), copy // 2):
                changed[place] = f"new{copy}x{place}"
            texts[100 * family + copy + 10] = " ".join(changed)
    found = minhash.near_duplicates(frame(spark, texts.items()), threshold=0.85).collect()
    assert {r.doc_id: r.component_id for r in found} == similar(texts, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id < 5} == {0: 0, 1: 0, 2: 1, 3: 1, 4: 0}


def test_near_duplicates_that_no_hub_resembles(spark):
    base, texts = words(1, 150), {}
    for copy in range(300):
        draw, changed = random.Random(copy), list(base)
        for place in draw.sample(range(0, 150, 6), 3):
            changed[place] = f"new{draw.randrange(3)}x{place}"
        texts[copy] = " ".join(changed)
    found = minhash.near_duplicates(frame(spark, texts.items()), threshold=0.85).collect()
    assert {r.doc_id: r.component_id for r in found} == similar(texts, 85)


def test_copies_that_share_only_common_edits_are_linked(spark):
    """Each set has six of 24 edits; two are similar if they share five, and hundreds hold each edit."""
    sets = []
    for copy in range(800):
        edits = set(random.Random(copy).sample(range(24), 6))
        sets.append({1000 * (place // 5 in edits) + place for place in range(150)})
    held = np.array([[one in s for one in range(1150)] for s in sets], np.int64)
    shared = held @ held.T
    expected = np.arange(800)
    for a, b in np.argwhere(100 * shared >= 85 * (300 - shared)):
        expected[expected == max(expected[a], expected[b])] = min(expected[a], expected[b])
    table = spark.createDataFrame([(k, sorted(s)) for k, s in enumerate(sets)], "node long, shingles array<long>").checkpoint()
    found = {r.node: r.root for r in groupjoin.linked_sets(table, 85).collect()}
    assert [found.get(k, k) for k in range(800)] == expected.tolist()


def test_near_duplicates_with_repeated_rows_and_missing_ids(spark, empty):
    text = " ".join(words(1, 30))
    rows = minhash.near_duplicates(frame(spark, [(5, text), (5, text), (None, text), (None, "alone here")])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in rows) == [
        (-1, -1, True), (-1, 5, False), (5, 5, True), (5, 5, True)]
    assert minhash.near_duplicates(empty).count() == 0


def test_circulant_signatures_estimate_jaccard():
    draw = np.random.default_rng(1)
    left = draw.integers(0, 1 << 63, 1000, dtype=np.uint64)
    right = np.concatenate([left[:800], draw.integers(0, 1 << 63, 200, dtype=np.uint64)])
    same = minhash.circulant_signature(left, 2000) == minhash.circulant_signature(right, 2000)
    assert abs(same.mean() - 800 / 1200) < 0.05


def test_bpe_equals_the_library():
    path = bpe.default_tokenizer()
    codec, library = bpe.Codec(bpe._content(path)), Tokenizer.from_file(path)
    draw = random.Random(5)
    texts = ["", "It's <|endoftext|>odd<|startoftext|>", "\x00\x1c\x85 İ ǅ é 한글 \U0001f600", "a" * 3000,
             "".join(draw.choices("ab", k=2000)), "".join(draw.choices("theinrao", k=3000))]
    texts += ["".join(draw.choices("thein ran'tsÉß12!?\n", k=draw.randint(1, 80))) for _ in range(300)]
    for text in texts:
        ids = codec.encode(text.encode()).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert "".join(codec.decode(ids, block=7)) == library.decode(ids, skip_special_tokens=False)


def test_byte_level_decoding_joins_characters_cut_by_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec, library = bpe.Codec(bpe._content(path)), Tokenizer.from_file(path)
    ids = library.encode("naïve 한글 \U0001f600 <|endoftext|>").ids
    assert "".join(codec.decode(ids, block=1)) == library.decode(ids, skip_special_tokens=False)
    assert "".join(codec.decode(ids[-4:-3])) == library.decode(ids[-4:-3])


def test_bpe_rows(spark, empty):
    rows = bpe.round_trip(frame(spark, [(1, None), (2, ""), (2, "word")])).sort("n_tokens").collect()
    assert [r.n_tokens for r in rows] == [0, 0, 1] and rows[0].ids_sha256 == rows[1].ids_sha256
    assert bpe.encode(empty).count() == 0


def test_leaks_equal_brute_force(spark, empty):
    items = {1: " ".join(words(1, 30)), 2: "Short ONE", 3: " ".join(words(1, 30)[5:20]), 4: None, 5: "!?"}
    texts = {1: "x " + " ".join(words(1, 30)[3:16]).upper() + " y", 2: "a short, one. short one", 3: None, 4: "",
             5: " ".join(words(1, 30)[:9]), 6: "été " + " ".join(words(1, 30))}
    benchmark = spark.createDataFrame([*items.items(), (None, "short one")], "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    expected = {}
    for k, text in texts.items():
        have, hits, found = split(text), set(), set()
        for item, other in items.items():
            want = split(other)
            size = min(10, len(want))
            for i in range(len(want) - size + 1 if want else 0):
                for j in range(len(have) - size + 1):
                    if have[j : j + size] == want[i : i + size]:
                        hits |= set(range(j, j + size))
                        found.add(item)
        expected[k] = (sorted(hits), sorted(found))
    leaks = decontaminate.find_leaks(frame(spark, texts.items()), benchmark)
    assert {r.doc_id: (r.hits, r.items) for r in leaks.collect()} == expected
    spans = {r.doc_id: r.spans for r in decontaminate.leaked_spans(leaks).collect()}
    assert texts[6][spans[6][0].start : spans[6][0].end] == " ".join(words(1, 30))
    assert decontaminate.find_leaks(empty, benchmark).count() == 0
    assert not any(r.hits for r in decontaminate.find_leaks(frame(spark, texts.items()), benchmark.limit(0)).collect())


def test_licence_phrases_and_notices(spark, empty):
    notice = next(text for text, label in licenses.NOTICES.items() if label == "bsd")
    filler = " ".join(words(3, 200))
    texts = [(1, f"{filler} The MIT\nLicense, MIT license"), (2, "license MIT"), (3, None), (4, ""),
             (5, f"{filler} {notice.replace('source', 'code')} {filler}"), (6, "CC-BY 4.0 Apache License"),
             (7, " ".join(notice.split()[:8]))]
    rows = {r.doc_id: r for r in licenses.license_report(licenses.find_licenses(frame(spark, texts))).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].labels) == (2, 201, 203, "mit")
    assert (rows[5].n_base, rows[5].base_labels, rows[5].labels) == (0, "", "bsd") and 0.8 <= rows[5].score < 1
    assert (rows[6].base_labels, rows[6].first_word, rows[6].last_word) == ("apache,cc-by", 0, 4)
    assert all(rows[k].labels == "" and rows[k].score == 0 for k in (2, 3, 4, 7))
    assert licenses.find_licenses(empty).count() == 0


def test_notices_equal_the_best_of_all_blocks():
    draw = random.Random(5)
    for trial in range(300):
        notice = draw.choices("abcdefghij", k=draw.randint(2, 8))
        text = draw.choices("abcdefghijklmnopqrstuvwxyz"[: draw.randint(5, 26)], k=draw.randint(0, 60))
        template = licenses.make_templates({" ".join(notice): "x"}, 0.7, False, {})[0]
        size, wanted = 2 * len(notice), 0.0
        for start in range(len(text)):
            wanted = max(wanted, len({*notice} & {*text[start : start + size]}) / len({*notice}))
        found = licenses.highest_share(licenses.word_numbers(" ".join(text)), template)
        assert np.isclose(found, wanted if wanted > 0.7 - 1e-9 else 0)
        template = licenses.make_templates({" ".join(notice[:3]): "x"}, 1.0, True, {})[0]
        size = len(notice[:3])
        places = [k for k in range(len(text) - size + 1) if text[k : k + size] == notice[:3]]
        assert licenses.phrase_places(licenses.word_numbers(" ".join(text)), template).tolist() == places


def test_notice_is_found_at_every_offset(spark):
    notice = ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
              "International License")
    texts = [(k, " ".join(words(k, k)) + f" {notice} " + " ".join(words(k, 50))) for k in range(40)]
    found = licenses.license_report(licenses.find_licenses(frame(spark, texts))).collect()
    assert all("cc-by" in r.labels for r in found)


def test_packing_loses_no_token(spark, empty):
    texts = {k: " ".join(words(k, size)) for k, size in enumerate([0, 1, 5, 40, 300, 2000, 7, 90])} | {9: None}
    encode = packing.encoding(packing.read_ranks()).encode_ordinary
    pieces: dict[int, dict[int, list[int]]] = {}
    for row in packing.pack(frame(spark, texts.items()), length=64).collect():
        assert len(row.ids) == 4 * 64 and row.n_tokens == row.segment_ends[-1] <= 64
        for doc, first, ids in packing.unpack(row.asDict(), 64):
            pieces.setdefault(doc, {})[first] = ids
    joined = {doc: [i for first in sorted(parts) for i in parts[first]] for doc, parts in pieces.items()}
    assert joined == {doc: encode(text) for doc, text in texts.items() if text}
    assert packing.pack(empty).count() == 0


def test_long_white_space_has_the_ids_of_the_plain_tokenizer():
    plain, encode = packing.encoding(packing.read_ranks()), packing.encoder(packing.read_ranks())
    for blank in (" ", "\n", " \n", "\u3000", "\x1c "):
        for text in (f"ab{blank * 1500}cd", f"{blank * 1001}'s {blank * 999}9", blank * 1000, f"x{blank * 3000}\x1c y"):
            assert encode(text) == plain.encode_ordinary(text)
    for text in (" " * 2_000_000, "a" + "\t" * 2_000_000 + "b"):
        assert plain.decode(encode(text)) == text


def test_best_fit_uses_the_tightest_row():
    rows = packing.best_fit_decreasing([6, 5, 4, 3, 2], 10)
    assert sorted(map(sorted, rows)) == [[0, 2], [1, 3, 4]]


def test_language_on_held_out_texts(spark, data_dir, empty):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 3 == 1
    model = langid.learn(docs.where(~held_out), per_language=100)
    found = langid.identify(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    odd = langid.identify(frame(spark, [(1, None), (2, "12 !?"), (3, "th" * 5000), (4, "漢")]), model).collect()
    assert [r.lang_pred for r in odd[:2]] == ["und", "und"] and all(0 <= r.score <= 1 for r in odd)
    assert odd[2].lang_pred == "en"
    assert langid.learn(empty.withColumn("lang", F.lit("en"))) == ([], {})


def test_word_likelihood_sums_all_segmentations():
    score = langid.Scorer(["x"], {"▁": (0.5,), "▁a": (0.25,), "a": (0.1,), "b": (0.2,), "ab": (0.3,)})
    ways = 0.5 * 0.1 * 0.2 + 0.25 * 0.2 + 0.5 * 0.3
    assert np.isclose(np.exp(score(["ab"])[0, 0]), ways)


def test_piece_shares_equal_all_segmentations():
    chances = {"a": 0.1, "b": 0.2, "ab": 0.3, "ba": 0.05, "aba": 0.01}

    def cuts(word):
        if not word:
            yield []
        for size in range(1, 4):
            if word[:size] in chances and size <= len(word):
                yield from ([word[:size], *rest] for rest in cuts(word[size:]))

    word = "abaababab"
    weights = {tuple(cut): np.prod([chances[piece] for piece in cut]) for cut in cuts(word)}
    wanted = {p: sum(w * cut.count(p) for cut, w in weights.items()) / sum(weights.values()) for p in chances}
    found = dict.fromkeys(chances, 0.0)
    for piece, share in langid.piece_shares(word, chances, 3, chances.__getitem__):
        found[piece] += share
    assert all(np.isclose(found[piece], wanted[piece]) for piece in chances)
    long = sum(len(piece) * share for piece, share in langid.piece_shares(word * 300, chances, 3, chances.__getitem__))
    assert np.isclose(long, 300 * len(word))


def test_sampling_prefers_the_target(spark):
    good = [(k, " ".join(words(k % 7, 60))) for k in range(200)]
    bad = [(1000 + k, " ".join(f"{w}!!" for w in words(50 + k % 7, 60))) for k in range(100)]
    docs = frame(spark, good + bad + [(2000, None), (2001, "")])
    chosen = {r.doc_id for r in quality.resample(docs, docs.where("doc_id < 150"), share=0.6).collect()}
    assert len(chosen) == round(0.6 * 302) and len([k for k in chosen if k < 1000]) >= 0.95 * len(chosen)


def test_shared_passages_with_edits(spark, empty):
    passage = words(1, 80)
    edited = list(passage)
    edited[30] = "changed"
    del edited[50]
    texts = {1: words(2, 100) + passage + words(3, 90), 2: words(4, 60) + edited + words(5, 70), 3: words(6, 300),
             4: words(7, 50) + passage[:30] + words(8, 50), 5: words(9, 20) + passage}
    docs = frame(spark, [(k, " ".join(text)) for k, text in texts.items()] + [(6, None), (7, ""), (None, "a b")])
    found = passages.shared_passages(docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == {2, 5} and {r.first_id for r in rows.values()} == {1}
    assert " ".join(texts[5])[rows[5].start : rows[5].end] == " ".join(passage)
    assert rows[2].n_words == 79 and rows[2].equal_share > 0.9
    cut = {r.doc_id: r.text for r in passages.cut_passages(docs, found).collect()}
    assert cut[1] == " ".join(texts[1]) and cut[5].split() == texts[5][:20] and cut[6] is None
    assert passages.cut_passages(docs, found).columns == docs.columns
    assert passages.shared_passages(empty).count() == 0


@pytest.mark.parametrize("every", [5, 8, 10])
def test_short_passages_with_many_edits(spark, every):
    texts = {}
    for k in range(20):
        passage = words(100 + k, 60)
        edited = [f"new{i}" if i % every == every - 1 else word for i, word in enumerate(passage)]
        texts[k] = words(200 + k, 40) + passage + words(300 + k, 40)
        texts[100 + k] = words(400 + k, 40) + edited + words(500 + k, 40)
    found = passages.shared_passages(frame(spark, [(k, " ".join(text)) for k, text in texts.items()])).collect()
    assert {(r.doc_id, r.first_id) for r in found} == {(100 + k, k) for k in range(20)}


@pytest.mark.parametrize("rest", [0, 1, 2])
def test_edited_passage_is_found_whatever_its_runs_hash_to(spark, rest):
    # Each fifth word differs, and the hashes of all runs that are left have the same remainder.
    def run_hash(run):
        return shingle_hashes(word_hashes(" ".join(run).encode(), ALPHANUMERIC)[0], 4)[0]

    runs = [run for run in (words(k, 4) for k in range(100)) if run_hash(run) % np.uint64(3) == rest][:12]
    first, second = (" ".join(word for k, run in enumerate(runs) for word in [*run, f"{name}{k}"]) for name in ("old", "new"))
    found = passages.shared_passages(frame(spark, [(1, first), (2, second)])).collect()
    assert [(r.doc_id, r.first_id, r.n_words) for r in found] == [(2, 1, 59)]


def test_passage_whose_halves_stand_alone_in_earlier_documents(spark):
    passage = words(1, 60)
    texts = {1: words(2, 40) + passage[:30] + words(3, 40), 2: words(4, 40) + passage[30:] + words(5, 40),
             3: words(6, 40) + passage + words(7, 40), 4: words(8, 40) + passage + words(9, 40)}
    found = passages.shared_passages(frame(spark, [(k, " ".join(text)) for k, text in texts.items()])).collect()
    assert [(r.doc_id, r.first_id, r.n_words) for r in found] == [(4, 3, 60)]


def test_passage_whose_overlapping_parts_stand_in_earlier_documents(spark):
    passage = words(1, 60)
    edited = [*passage[:30], "changed", *passage[31:]]
    texts = {1: words(2, 40) + passage[:32] + words(3, 40), 2: words(4, 40) + passage[28:] + words(5, 40),
             3: words(6, 40) + passage + words(7, 40), 4: words(8, 40) + edited + words(9, 40)}
    found = passages.shared_passages(frame(spark, [(k, " ".join(text)) for k, text in texts.items()])).collect()
    assert [(r.doc_id, r.first_id, r.n_words) for r in found] == [(4, 3, 60)]


@pytest.mark.parametrize("refrain", [["la"], ["is", "on"], words(9, 7)])
def test_passage_that_repeats_a_few_words(spark, refrain):
    texts = {1: words(2, 40) + (refrain * 90)[:90] + words(3, 40), 2: words(4, 40) + (refrain * 300)[:300] + words(5, 40)}
    docs = frame(spark, [(k, " ".join(text)) for k, text in texts.items()])
    cut = {r.doc_id: r.text for r in passages.cut_passages(docs, passages.shared_passages(docs)).collect()}
    assert cut[1] == " ".join(texts[1])
    # What is left of the refrain is shorter than a passage.
    assert len(cut[2].split()) < 80 + 50


def test_passage_of_two_refrains_whose_halves_are_longer_elsewhere(spark):
    passage = ["the"] * 30 + ["be"] * 30
    texts = {1: words(2, 40) + ["the"] * 45 + words(3, 40), 2: words(4, 40) + ["be"] * 45 + words(5, 40),
             3: words(6, 40) + passage + words(7, 40), 4: words(8, 40) + passage + words(9, 40)}
    found = passages.shared_passages(frame(spark, [(k, " ".join(text)) for k, text in texts.items()])).collect()
    assert (4, 3) in {(r.doc_id, r.first_id) for r in found}


def test_seeds_take_little_room_in_a_shuffle():
    docs = pa.record_batch({"doc_id": [*range(300)], "text": [" ".join(words(k, 400)) for k in range(300)]})
    packs = [pack for batch in passages._seeds(iter([docs])) for pack in batch.column(1).to_pylist()]
    assert len(pa.compress(b"".join(packs), "lz4")) < 12 * 300 * 397


def test_documents_with_shared_passages_equal_all_pairs(spark):
    draw = random.Random(9)
    pool = [words(1000 + k, draw.randint(30, 90)) for k in range(25)]
    texts = {k: [word for part in range(3) for word in [*words(10 * k + part, 30), *draw.choice(pool)]] for k in range(60)}
    runs = {k: {tuple(text[i : i + 50]) for i in range(len(text) - 49)} for k, text in texts.items()}
    wanted = {k for k in texts if any(runs[k] & runs[other] for other in range(k))}
    found = passages.shared_passages(frame(spark, [(k, " ".join(text)) for k, text in texts.items()]))
    assert {r.doc_id for r in found.collect()} == wanted
