"""Chat windows read back, and neighbours against brute force. All chats and vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm import chat, neighbours

CHATS = "conv_id long, turn long, role string, text string, window string"


def test_windows_hold_every_turn_once_and_learn_answers_once(spark):
    odd = r"\### <|assistant|>x<|end|> \p | \\"
    rows = [(1, 0, "system", "Be brief. |"), *((1, k, ("user", "assistant")[k % 2 == 0], f"{odd} turn {k} " + "w " * k)
                                               for k in range(1, 41)),
            (2, 0, "user", None), (2, 1, None, "x"), (3, 0, "assistant", "long " * 500), (None, 0, "a|>b", "y")]
    windows = chat.format_chats(spark.createDataFrame([(*r, "") for r in rows], CHATS), budget=300, history=80)
    texts, learned = {}, {}
    for row in windows.sort("conv_id", "window").collect():
        turns = [*chat.read_turns(row.text)]
        if row.conv_id == 1:
            assert turns[0] == ("system", "Be brief. |") and row.n_tokens <= 300
        texts.setdefault(row.conv_id, []).extend(chat.read_turns(row.text[row.fresh :]))
        learned.setdefault(row.conv_id, []).extend(chat.unescape(row.text[s.start : s.end]) for s in row.loss)
    for conv in (1, 2, 3, None):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert texts[conv] == own
        assert learned[conv] == [text for role, text in own if role == "assistant"]
    report = {r.conv_id: r for r in chat.chat_report(windows).collect()}
    assert report[1].n_turns == 41 and report[1].n_windows > 1 and report[3].loss_chars == 2500


def test_neighbours_reach_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((3000, 16)) + 2 * draw.standard_normal((30, 16))[draw.integers(0, 30, 3000)]
    vectors[100:110] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    bad = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").repartition(4)
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), block=25)
    got: dict[int, list] = {}
    for row in found.sort("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -scores.round(12)))[:5]
        hits += len({k for k, _ in got[query]} & set(best.tolist()))
        assert all(np.isclose(score, scores[k]) for k, score in got[query])
    assert set(got) == set(range(0, 3000, 50)) and hits >= 0.9 * 300
    assert [k for k, _ in got[0]] == [100, 101, 102, 103, 104]


def test_neighbours_of_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(table, table.where("vec_id = 0")).sort("rank").collect()
    assert [(r.rank, r.vec_id) for r in rows] == [(1, 1), (2, 2)]
    assert neighbours.nearest_neighbours(table.where(F.lit(False)), table).count() == 0


def test_neighbours_of_two_lengths(spark):
    rows = [(k, [1.0, float(k), 0.0][: 2 + k % 2]) for k in range(8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = neighbours.nearest_neighbours(table, table.where("vec_id < 2")).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 2), (0, 4), (0, 6), (1, 3), (1, 5), (1, 7)}
