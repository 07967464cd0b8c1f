"""Placed orders, recovered facts, exports and visits (requests, customers and events here are made up for the tests)."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.operators import baskets, inventory, orders, silver, visits
from shoplake.plans import commerce, events
from shoplake.sources.sinks import write_table
from shoplake.sources.tables import read_table
from tests.test_allocation import sequential

CATALOG = "ProductId string, Name string, Price decimal(18,2), StockQuantity int, IsActive boolean"
REQUESTS = ("RequestId long, CustomerId string, CustomerEmail string, CustomerName string, "
            "Items array<struct<ProductId: string, Quantity: int>>, Notes string, RequestedAt timestamp")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_placed_orders_match_a_sequential_model(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    priced = commerce.run_price_orders(spark, path).toPandas().set_index("RequestId")
    requests = read_table(spark, path, "checkout_requests").toPandas()
    stock = commerce.catalog_snapshot(spark, path).select("ProductId", "StockQuantity").toPandas().fillna(0)
    stock = stock.rename(columns={"StockQuantity": "QuantityOnHand"}).assign(QuantityReserved=0)
    expected = sequential(requests[requests.RequestId.map(priced.Accepted)], stock)
    rows = commerce.run_place_orders(spark, path).collect()
    assert len(rows) == len(requests)
    for row in rows:
        if row.RequestId in expected:
            held, reason, product = expected[row.RequestId]
            assert (row.Status, row.Reason, row.FailedProductId) == ("Pending" if held else "Cancelled", reason, product)
            assert row.TotalAmount == priced.TotalAmount[row.RequestId]
        else:
            assert (row.Status, row.Reason) == ("Rejected", priced.Error[row.RequestId])
            assert row.FailedProductId is None and row.TotalAmount is None


def test_held_units_and_stock_left_add_up(spark):
    catalog = spark.createDataFrame([("a", "Lamp", 2, 5, True), ("b", "Kettle", 3, None, True), ("c", "Mug", 1, 9, True)],
                                    "ProductId string, Name string, Price int, StockQuantity int, IsActive boolean")
    catalog = catalog.withColumn("Price", catalog.Price.cast("decimal(18,2)"))
    who = ("u", "u@example.org", "U")
    requests = spark.createDataFrame([
        (1, *who, [("a", 2), ("a", 2)], None, None), (2, *who, [("c", 1), ("b", 1)], None, None),
        (3, *who, [("a", 2)], None, None), (4, *who, [("a", 1), ("c", 9)], None, None), (5, *who, [], None, None)], REQUESTS)
    outcome, placed, left = inventory.place_orders(requests, orders.price_orders(requests, catalog), catalog)
    assert {r.RequestId: (r.Status, r.FailedProductId) for r in outcome.collect()} == {
        1: ("Pending", None), 2: ("Cancelled", "b"), 3: ("Cancelled", "a"), 4: ("Pending", None), 5: ("Rejected", None)}
    held = defaultdict(int)
    for order in placed.collect():
        assert [line.ProductName for line in order.Items] == [
            {"a": "Lamp", "b": "Kettle", "c": "Mug"}[line.ProductId] for line in order.Items]
        assert sum(line.TotalPrice for line in order.Items) == order.TotalAmount
        for line in order.Items:
            held[line.ProductId] += line.Quantity if order.Status == "Pending" else 0
    assert {r.ProductId: r.StockQuantity + held[r.ProductId] for r in left.collect()} == {"a": 5, "b": 0, "c": 9}


def test_recovered_facts_arrive_once(spark, sf001, tmp_path):
    bronze = write_table(read_table(spark, sf001, "bronze_events"), str(tmp_path / "bronze"))

    def counts() -> dict[str, int]:
        return {name: df.count() for name, df in silver.build_silver(spark.read.parquet(bronze)).items()}

    before = counts()
    lost = commerce.run_recover_lost_facts(spark, sf001, bronze).groupBy("FactType").count().collect()
    gained = {row.FactType: row["count"] for row in lost}
    after = counts()
    assert sum(gained.values()) > 0
    for name, spec in silver.SPECS.items():
        assert after[name] - before[name] == gained.get(spec.event_type, 0)
    assert commerce.run_recover_lost_facts(spark, sf001, bronze).count() == 0
    assert counts() == after


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_holds_every_record_of_known_customers(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    export = commerce.run_export_customer_data(spark, path).toPandas()
    known = {row.Id for row in read_table(spark, path, "customer_docs").select("Id").collect()} - {None}
    assert set(export.CustomerId) <= known
    for source, table, customer, record in (("profile", "customer_docs", "Id", "Id"), ("order", "order_docs", "CustomerId", "Id"),
                                            ("payment", "payment_log", "UserId", "Seq"), ("cart", "cart_log", "CustomerId", "Seq")):
        rows = read_table(spark, path, table).selectExpr(f"{customer} AS customer", f"string({record}) AS record").toPandas()
        part = export[export.Source == source]
        assert sorted(part.RecordId) == sorted(rows[rows.customer.isin(known)].record)
        assert all(str(json.loads(text)[record]) == name for text, name in zip(part.Record, part.RecordId))
    sent = [row.Data for row in events.stream_envelopes(spark, path).collect() if row.Data]
    assert sorted(export[export.Source == "event"].Record) == sorted(
        text for text in sent if text.startswith("{") and _customer(text) in known)


def _customer(text: str) -> str | None:
    try:
        return json.loads(text).get("CustomerId")
    except ValueError:
        return None


def test_a_visit_lasts_until_a_long_break(spark):
    def event(kind: str, time: str, **data) -> tuple:
        return kind, time, json.dumps({"CustomerId": "u", **data})

    env = spark.createDataFrame([
        event("ProductView", "2026-01-01 10:20:00", Source="Mail"), event("ProductView", "2026-01-01 10:20:00", Source="Ads"),
        event("ProductView", "2026-01-01 10:20:00", Source="Ads"),
        event("AddToCart", "2026-01-01 10:50:00"),       # exactly half an hour later: the same visit
        event("OrderCreated", "2026-01-01 11:20:01"),    # a second more: a new one
        ("ProductView", "2026-01-01 10:20:00", "{}"), ("ProductView", None, '{"CustomerId": "u"}')],
        "EventType string, EventTime string, Data string").withColumn("EventTime", _time())
    sold = spark.createDataFrame([("u", "2026-01-01 11:20:01", 7)], "CustomerId string, EventTime string, TotalAmount int")
    rows = visits.visit_facts(env, sold.withColumn("EventTime", _time())).orderBy("VisitStart").collect()
    assert [(str(r.VisitEnd)[11:], r.Source, r.Views, r.Adds, r.Orders, r.Revenue) for r in rows] == [
        ("10:50:00", "Ads", 2, 1, 0, 0), ("11:20:01", None, 0, 0, 1, 7)]


def _time() -> Column:
    return F.col("EventTime").cast("timestamp")


def test_products_of_one_basket_pair_up_in_both_directions(spark):
    docs = spark.createDataFrame([([("a",), ("b",), ("a",), (None,)],), ([("a",), ("b",), ("c",)],), ([("a",)],), ([],), (None,)],
                                 "Items array<struct<ProductId: string>>")
    rows = {(r.ProductId, r.OtherProductId): r for r in baskets.bought_together(docs).collect()}
    assert len(rows) == 6
    assert (rows["a", "b"].Rank, rows["a", "b"].OrdersTogether, rows["a", "c"].Rank) == (1, 2, 2)
    assert rows["a", "b"].Confidence == pytest.approx(2 / 3) and rows["b", "a"].Confidence == 1
    assert rows["b", "c"].Lift == rows["c", "b"].Lift == pytest.approx(1.5)
