"""Jobs whose output is not fully fixed: checked by round trip or brute force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplake.operators import orders, sales
from shoplake.plans import commerce, duckdb_sql, events
from shoplake.sources import envelopes
from tests.compare import assert_same_rows, duckdb_rows


def test_silver_sales_matches_sql_apart_from_run_time(spark, sf001):
    ours = events.run_sales_to_silver(spark, sf001)
    assert ours.where(F.col("ProcessedAt").isNull()).count() == 0
    theirs = duckdb_rows(sf001, duckdb_sql._hub("SELECT * FROM sales"))
    assert_same_rows(ours.drop("ProcessedAt").toPandas(), theirs)


def test_sales_envelopes_round_trip(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/order_docs.parquet")
    env = sales.sales_envelopes(docs)
    body = F.to_json(F.struct("EventType", "EventTime", "Data", "PartitionKey")).cast("binary")
    raw = env.select(F.lit(0).alias("PartitionId"), F.monotonically_increasing_id().alias("SequenceNumber"),
                     body.alias("Body"))
    back = envelopes.sales(envelopes.envelopes(raw))
    got = back.select("OrderId", "CustomerId", "TotalAmount", "Timestamp", "ItemCount")
    want = docs.select(F.col("Id").alias("OrderId"), "CustomerId", "TotalAmount", F.col("CreatedAt").alias("Timestamp"),
                       F.coalesce(F.size("Items"), F.lit(0)).alias("ItemCount"))
    assert_same_rows(got.toPandas(), want.toPandas())
    assert back.where(F.col("EventTime") != F.col("Timestamp")).count() == 0


def test_compensation_metrics_worked_example(spark):
    """Made-up orders: a has stock restored, b keeps it, c had none, d never failed."""
    at = lambda minute: dt.datetime(2026, 1, 1, 0, minute)
    docs = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "Id string")
    updates = spark.createDataFrame([("a", "ReservationFailed", at(5)), ("a", "ReservationFailed", at(9)),
                                     ("b", "ReservationFailed", at(5)), ("c", "ReservationFailed", at(5)),
                                     ("d", "PaymentProcessed", at(5))], "OrderId string, Kind string, At timestamp")
    movements = spark.createDataFrame([("a", "Reserve", at(1)), ("a", "Release", at(2)), ("a", "Release", at(7)),
                                       ("a", "Release", at(8)), ("b", "Reserve", at(1)), ("b", "Release", at(2)),
                                       ("d", "Reserve", at(1))], "OrderId string, Kind string, At timestamp")
    got = orders.compensation_metrics(docs, updates, movements).first()
    assert (got.Orders, got.CompensatedOrders, got.CompensationRate) == (4, 3, 0.75)
    assert (got.MeanLatencySeconds, got.MaxLatencySeconds) == (120.0, 120.0)
    assert (got.PartialSuccessRate, got.RestorationRate) == (2 / 3, 0.5)
