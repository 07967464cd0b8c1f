"""The skew-proof building blocks against plain single-machine computations.

Inputs are made up for the test: one hot key holds most rows, so with a
forced partition count the key spans several partitions and the carries
between partitions are exercised.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplake.operators.common import keep_first, next_at_or_after, prefix_counts, running_sum, top_with_ties


def _rows(n: int = 3000, seed: int = 7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 30)}"
        out.append((key, i, rnd.randint(-5, 20), rnd.choice([None, rnd.randint(0, 1000)])))
    return out


@pytest.mark.parametrize("partitions", [None, 3, 11])
def test_running_sum_matches_sequential_sums(spark, partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t long, v long, w long")
    got = {(r.k, r.t): r.v_before for r in running_sum(df, ["k"], ["t"], ["v"], partitions).collect()}
    acc, want = defaultdict(int), {}
    for k, t, v, _ in sorted(rows, key=lambda r: (r[0], r[1])):
        want[(k, t)] = acc[k]
        acc[k] += v
    assert got == want


@pytest.mark.parametrize("partitions", [None, 5])
def test_running_sum_with_descending_expression(spark, partitions):
    rows = _rows(500)
    df = spark.createDataFrame(rows, "k string, t long, v long, w long").withColumn("one", F.lit(1).cast("long"))
    got = {(r.k, r.t): r.one_before for r in running_sum(df, ["k"], [-F.col("t")], ["one"], partitions).collect()}
    for (k, t), before in got.items():
        assert before == sum(1 for kk, tt, _, _ in rows if kk == k and tt > t)


@pytest.mark.parametrize("partitions", [None, 4])
def test_next_at_or_after_matches_scan(spark, partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t long, v long, w long")
    got = {(r.k, r.t): r.nxt for r in next_at_or_after(df, ["k"], ["t"], "w", partitions, "nxt").collect()}
    for (k, t), nxt in got.items():
        later = [w for kk, tt, _, w in rows if kk == k and tt >= t and w is not None]
        assert nxt == (min(later) if later else None)


def test_next_at_or_after_takes_one_step_per_row(spark):
    # A frame that reaches to the end of a key is summed up anew for each of its rows.
    df = spark.createDataFrame(_rows(50), "k string, t long, v long, w long")
    plan = next_at_or_after(df, ["k"], ["t"], "w")._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding" in plan.lower() and "unboundedfollowing" not in plan.lower()


@pytest.mark.parametrize("partitions", [None, 6])
def test_prefix_counts_counts_strictly_earlier_values(spark, partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t long, v long, w long")
    got = {r.v: r.before for r in prefix_counts(df, "v", partitions=partitions).collect()}
    values = [r[2] for r in rows]
    for v, before in got.items():
        assert before == sum(1 for x in values if x < v)
    desc = {r.v: r.before for r in prefix_counts(df, "v", descending=True, partitions=partitions).collect()}
    for v, before in desc.items():
        assert before == sum(1 for x in values if x > v)


def test_top_with_ties_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame([("a", 9), ("b", 7), ("c", 7), ("d", 7), ("e", 3), ("f", None)], "n string, q long")
    got = sorted((r.n, r.Rank) for r in top_with_ties(df, 2, "q").collect())
    assert got == [("a", 1), ("b", 2), ("c", 2), ("d", 2)]


def test_keep_first_takes_the_smallest_order_and_keeps_null_keys(spark):
    df = spark.createDataFrame([("x", 2, "late"), ("x", 1, "early"), (None, 5, "n1"), (None, 4, "n0")],
                               "k string, o long, payload string")
    got = {r.k: r.payload for r in keep_first(df, ["k"], ["o"], ["payload"]).collect()}
    assert got == {"x": "early", None: "n0"}
