"""All-or-nothing allocation against a plain sequential model (crafted cases are made up for the test)."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import types as T

from shoplake.operators.inventory import allocate_orders

BLANK = re.compile(r"^[ \t\n\x0b\f\r]*$")


def sequential(requests: pd.DataFrame, items: pd.DataFrame, stock: dict | None = None) -> dict:
    """Decide requests one by one; ``stock`` (if given) receives the final availability."""
    avail: dict[str, int] = defaultdict(int) if stock is None else stock
    for pid, on, res in zip(items.ProductId, items.QuantityOnHand, items.QuantityReserved):
        avail[pid] += int(on) - int(res)
    out = {}
    for rid, lines in sorted(zip(requests.RequestId, requests.Items), key=lambda r: r[0]):
        lines = [] if lines is None else list(lines)
        if not lines:
            out[rid] = (False, "no_items", None)
            continue
        used: dict[str, int] = defaultdict(int)
        fail = None
        for line in lines:
            pid, q = line["ProductId"], line["Quantity"]
            if pid is None or BLANK.match(pid) or q is None or pd.isna(q) or q <= 0:
                fail = ("invalid_line", pid)
                break
            if pid not in avail:
                fail = ("missing_product", pid)
                break
            used[pid] += int(q)
            if used[pid] > avail[pid]:
                fail = ("insufficient_stock", pid)
                break
        if fail:
            out[rid] = (False, fail[0], fail[1])
        else:
            for pid, q in used.items():
                avail[pid] -= q
            out[rid] = (True, None, None)
    return out


def spark_result(spark, requests, items) -> dict:
    result, _ = allocate_orders(requests, items)
    return {r.RequestId: (r.Accepted, r.Reason, r.FailedProductId) for r in result.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_matches_sequential_model_on_tables(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    requests = spark.read.parquet(f"{path}/checkout_requests.parquet")
    items = spark.read.parquet(f"{path}/inventory_items.parquet")
    expected = sequential(requests.toPandas(), items.toPandas())
    assert spark_result(spark, requests, items) == expected


LINE = T.StructType([T.StructField("ProductId", T.StringType()), T.StructField("Quantity", T.IntegerType())])
REQ = T.StructType([T.StructField("RequestId", T.LongType()), T.StructField("Items", T.ArrayType(LINE))])
ITEM = "ProductId string, QuantityOnHand int, QuantityReserved int"


def test_rejected_large_order_leaves_stock_for_later_ones(spark):
    requests = spark.createDataFrame([
        (1, [("a", 5)]),
        (2, [("a", 4), ("b", 1)]),        # b is short: rejected, consumes nothing
        (3, [("a", 3)]),                  # fits because request 2 took nothing
        (4, [("a", 1), ("a", 1)]),        # repeated lines draw on the same stock: 2 > 2 left? no, fits
        (5, [("a", 1)]),                  # nothing left
        (6, []),
        (7, None),
        (8, [("  ", 1)]),
        (9, [("zzz", 1)]),
        (10, [("b", 0)]),
    ], REQ)
    items = spark.createDataFrame([("a", 12, 2), ("b", 1, 1)], ITEM)
    got = spark_result(spark, requests, items)
    assert got == sequential(requests.toPandas(), items.toPandas())
    assert got[2] == (False, "insufficient_stock", "b")
    assert got[3] == (True, None, None)
    assert got[5] == (False, "insufficient_stock", "a")
    assert got[6] == (False, "no_items", None) and got[7] == (False, "no_items", None)
    assert got[8][1] == "invalid_line" and got[9][1] == "missing_product" and got[10][1] == "invalid_line"


def test_long_chain_of_contention_converges(spark):
    # Every request wants the same scarce product; decisions depend on all earlier ones.
    rows = [(i, [("p", 1 + (i * 7) % 5), ("q", 1)]) for i in range(1, 61)]
    requests = spark.createDataFrame(rows, REQ)
    items = spark.createDataFrame([("p", 40, 0), ("q", 30, 0)], ITEM)
    expected = sequential(requests.toPandas(), items.toPandas())
    assert spark_result(spark, requests, items) == expected


def test_a_long_chain_takes_few_jobs(spark):
    # Each request shares a product with the next one, so every decision turns the following one round.
    requests = spark.createDataFrame([(i, [(f"p{i}", 1), (f"p{i + 1}", 1)]) for i in range(200)], REQ)
    items = spark.createDataFrame([(f"p{i}", 1, 0) for i in range(201)], ITEM)
    spark.sparkContext.setJobGroup("chain", "allocation")
    try:
        got = spark_result(spark, requests, items)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {request for request, (accepted, *_) in got.items() if accepted} == set(range(0, 200, 2))
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 100


@pytest.mark.parametrize("blocks", [2, 9])
def test_blocks_agree_with_one_after_another(spark, blocks):
    rows = [(i, [("p", 1 + i * 7 % 5), (f"q{i % 3}", 1 + i % 2)]) for i in range(120)]
    requests = spark.createDataFrame(rows, REQ)
    items = spark.createDataFrame([("p", 90, 0), ("q0", 9, 0), ("q1", 30, 4), ("q2", 3, 5)], ITEM)
    stock: dict = defaultdict(int)
    expected = sequential(requests.toPandas(), items.toPandas(), stock)
    result, available = allocate_orders(requests, items, blocks)
    assert {r.RequestId: (r.Accepted, r.Reason, r.FailedProductId) for r in result.collect()} == expected
    assert {r.ProductId: r.AvailableQuantity for r in available.collect()} == stock


def test_stock_left_after_a_long_chain_takes_few_jobs(spark):
    requests = spark.createDataFrame([(i, [(f"p{i}", 1), (f"p{i + 1}", 1)]) for i in range(101)], REQ)
    items = spark.createDataFrame([(f"p{i}", 1, 0) for i in range(103)], ITEM)
    spark.sparkContext.setJobGroup("stock", "allocation")
    try:
        left = {r.ProductId: r.AvailableQuantity for r in allocate_orders(requests, items)[1].collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {product for product, units in left.items() if units} == {"p102"}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("stock")) < 100


def test_final_availability_matches_sequential_model(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    requests = spark.read.parquet(f"{path}/checkout_requests.parquet")
    items = spark.read.parquet(f"{path}/inventory_items.parquet")
    stock: dict = defaultdict(int)
    sequential(requests.toPandas(), items.toPandas(), stock)
    _, available = allocate_orders(requests, items)
    assert {r.ProductId: r.AvailableQuantity for r in available.collect()} == dict(stock)
