"""Product versions, dated order lines, churn scores and recommendations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators import behaviour, catalog, customers
from shoplake.plans import commerce


@pytest.fixture(scope="module")
def history(spark, sf001):
    return commerce.run_product_history(spark, sf001).cache()


@pytest.mark.parametrize("moment", ["2026-02-10 12:00:00", "2026-05-01 00:00:00", "2027-01-01 00:00:00"])
def test_versions_that_hold_are_the_catalog_of_that_moment(spark, sf001, history, moment):
    at = F.lit(moment).cast("timestamp")
    log = spark.read.parquet(f"{sf001}/product_log.parquet")
    expected = catalog.product_snapshot(log.where(F.col("At") <= at)).drop("CreatedAt", "UpdatedAt")
    holding = history.where((F.col("ValidFrom") <= at) & (F.col("ValidTo").isNull() | (F.col("ValidTo") > at)))
    holding = holding.select(expected.columns)
    assert holding.count() > 0
    assert holding.exceptAll(expected).count() == expected.exceptAll(holding).count() == 0


def test_order_lines_carry_the_version_of_their_time(spark, sf001, history):
    facts = commerce.run_order_line_facts(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/order_docs.parquet").select(
        F.col("Id").alias("OrderId"), F.col("CreatedAt").alias("At"), F.posexplode("Items").alias("Line", "item"))
    held = ((F.col("item.ProductId") == history.ProductId) & (F.col("ValidFrom") <= F.col("At"))
            & (F.col("ValidTo").isNull() | (F.col("ValidTo") > F.col("At"))))
    expected = lines.join(history, held, "left").select("OrderId", "Line", "ValidFrom", "Name", "Category", "Price")
    found = facts.select("OrderId", "Line", "VersionFrom", "ProductName", "Category", "ListPrice")
    assert found.where("VersionFrom is not null").count() > 0
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_churn_scores_rise_with_silence(spark):
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    orders = spark.createDataFrame([("often", day(n)) for n in range(0, 100, 10)] + [("rare", day(0)), ("rare", day(90)),
                                   ("gone", day(95))], "CustomerId string, CreatedAt timestamp")
    known = spark.createDataFrame([("often", True), ("gone", False)], "Id string, IsActive boolean")
    rows = {r.CustomerId: r for r in customers.churn_scores(orders, known, day(120)).collect()}
    assert rows["often"].Orders == 10 and rows["often"].DaysSinceLastOrder == 30
    assert 1 == rows["gone"].ChurnScore > rows["often"].ChurnScore > rows["rare"].ChurnScore > 0


def test_recommendations_leave_out_what_was_ordered(spark):
    at = dt.datetime(2026, 1, 1)
    views = spark.createDataFrame([("a", f"p{k}", "lamps", at) for k in range(4)] + [("b", "p1", "lamps", at)]
                                  + [("b", "q", "mugs", at), ("c", "p2", None, at)],
                                  "CustomerId string, ProductId string, Category string, EventTime timestamp")
    adds = views.where("CustomerId = 'b' and ProductId = 'p1'").drop("Category")
    lines = spark.createDataFrame([("a", "p1")], "CustomerId string, ProductId string")
    rows = behaviour.recommend_products(views, adds, lines, n=2).sort("CustomerId", "Rank").collect()
    assert [(r.CustomerId, r.Rank, r.ProductId) for r in rows] == [
        ("a", 1, "p2"), ("a", 2, "p0"), ("b", 1, "p1"), ("b", 2, "p2"), ("c", 1, "p1"), ("c", 2, "p2")]


def test_recommendations_read_events_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    kind = "CustomerId string, ProductId string, Category string, EventTime timestamp"
    lines = spark.createDataFrame([("a", "p1")], "CustomerId string, ProductId string").mapInArrow(
        counted, "CustomerId string, ProductId string")
    views = spark.createDataFrame([("a", f"p{k}", "lamps", dt.datetime(2026, 1, 1)) for k in range(4)], kind)
    assert behaviour.recommend_products(views, views.limit(0), lines).count() == 3
    assert reads.value == 1
