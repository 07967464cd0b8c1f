"""Message bodies that are odd in one way each, all made up for the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplake.sources.envelopes import envelopes, sales, unwrap_messages

BODIES = {
    b'{"EventType":"Plain","Data":"x"}': (False, "Plain", None),
    b'{"messageId":"1","message":{"EventType":"Inner"}}': (True, "Inner", None),
    b'{"EventType":"Outer","message":"{\\"EventType\\":\\"Text\\"}"}': (False, "Outer", None),
    b'{"EventType":"A"} junk': (None, None, "unparsable"),
    b'{"EventType":"A"},{"EventType":"B"}': (None, None, "unparsable"),
    b'{"EventType":"A","Data":"\xff"}': (None, None, "unparsable"),
    b'["EventType"]': (None, None, "unparsable"),
    b"": (None, None, "unparsable"),
}


def test_odd_bodies(spark):
    rows = [(0, k, bytearray(body)) for k, body in enumerate(BODIES)]
    raw = spark.createDataFrame(rows, "PartitionId int, SequenceNumber long, Body binary")
    got = unwrap_messages(raw).sort("SequenceNumber").collect()
    assert [(r.Wrapped, r.EventType, r.RejectReason) for r in got] == [*BODIES.values()]


def test_json_is_parsed_once_for_all_fields(spark):
    raw = spark.createDataFrame([], "PartitionId int, SequenceNumber long, Body binary")
    plan = sales(envelopes(raw)).where("TotalAmount > 0")._jdf.queryExecution().optimizedPlan().toString()
    # The wrapper, the envelope and the payload.
    assert plan.count("from_json(") == 3


def _messages(spark, folder: str, parts: int) -> str:
    """Forty messages of one type and day and one badly encoded one, as a table of ``parts`` files."""
    good = spark.range(40).select(
        F.col("id").alias("SequenceNumber"), F.col("id").alias("Offset"),
        F.lit("2026-01-02 00:00:00").cast("timestamp").alias("EnqueuedTime"), F.lit(0).alias("PartitionId"),
        F.lit("c").alias("PartitionKey"),
        F.lit('{"EventType":"ProductView","EventTime":"2026-01-01T00:00:00Z","Data":"{}"}').cast("binary").alias("Body"))
    bad = good.limit(1).withColumn("Body", F.unhex(F.lit("7BFF7D")))
    good.union(bad).repartition(parts).write.parquet(f"{folder}/hub_messages.parquet")
    return folder
