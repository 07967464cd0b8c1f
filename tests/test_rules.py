"""Worked examples of the business rules on small rows built here (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import types as T

from shoplake.operators import carts, catalog, customers, inventory, orders, payments, silver

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def naive(minutes: int) -> dt.datetime:
    """``at(minutes)`` as Spark returns it in a UTC session (no tzinfo)."""
    return at(minutes).replace(tzinfo=None)


ORDER_LINE = T.StructType([T.StructField(n, t) for n, t in [
    ("ProductId", T.StringType()), ("ProductName", T.StringType()), ("UnitPrice", T.DecimalType(18, 2)),
    ("Quantity", T.IntegerType()), ("TotalPrice", T.DecimalType(18, 2))]])
ORDER = T.StructType([T.StructField("Id", T.StringType()), T.StructField("Items", T.ArrayType(ORDER_LINE)),
                      T.StructField("TotalAmount", T.DecimalType(18, 2))])


def test_order_totals_merge_repeated_products_and_reject_bad_quantities(spark):
    docs = spark.createDataFrame([
        ("o1", [("a", "A", D("10"), 2, None), ("b", "B", D("15"), 3, None), ("c", "C", D("5"), 1, None)], D("70")),
        ("o2", [("a", "A", D("10"), 2, None), ("a", "A", D("12"), 3, None)], D("50")),
        ("o3", None, D("0")),
        ("o4", [("a", "A", D("10"), 0, None), ("b", "B", D("0"), 4, None), ("c", "C", D("3"), -1, None)], D("1")),
    ], ORDER)
    got = {r.OrderId: (r.LineCount, r.Units, r.TotalAmount, r.Matches) for r in orders.order_totals(docs).collect()}
    assert got["o1"] == (3, 6, D("70.00"), True)
    assert got["o2"] == (1, 5, D("50.00"), True)
    assert got["o3"] == (0, 0, D("0.00"), True)
    assert got["o4"] == (1, 4, D("0.00"), False)


CART = "Seq long, CustomerId string, Action string, ProductId string, ProductName string, Price decimal(18,2), " \
       "Quantity int, At timestamp"


def test_cart_replay_merges_adds_and_ignores_invalid_actions(spark):
    log = spark.createDataFrame([
        (1, "c1", "Add", "p", "P", D("10"), 2, at(0)),
        (2, "c1", "Add", "p", "P2", D("11"), 3, at(1)),     # merges, keeps the first price and name
        (3, "c1", "Add", "q", "Q", D("0"), 1, at(2)),       # price 0: ignored
        (4, "c1", "Update", "r", "R", D("5"), 4, at(3)),    # no such line: ignored
        (5, "c2", "Add", "p", "P", D("10"), 1, at(0)),
        (6, "c2", "Clear", None, None, None, None, at(1)),
        (7, "c2", "Add", "q", "Q", D("4"), 2, at(2)),
        (8, "c2", "Update", "q", "Q", D("4"), 7, at(3)),
        (9, "c2", "Add", "q", "Q", D("9"), 1, at(4)),
        (10, "c3", "Add", "p", "P", D("1"), 1, at(0)),
        (11, "c3", "Remove", "p", None, None, None, at(1)),
        (12, "c4", "Add", "p", "P", D("1"), 1, at(0)),
    ], CART)
    placed = spark.createDataFrame([("c4", at(0))], "CustomerId string, CreatedAt timestamp")
    lines = {(r.CustomerId, r.ProductId): (r.ProductName, r.Price, r.Quantity)
             for r in carts.replay_carts(log, placed).collect()}
    assert lines == {("c1", "p"): ("P", D("10.00"), 5), ("c2", "q"): ("Q", D("4.00"), 8)}
    totals = {r.CustomerId: (r.Subtotal, r.Units, r.Tax, r.Total)
              for r in carts.cart_totals(carts.replay_carts(log, placed)).collect()}
    assert totals["c1"] == (D("50.00"), 5, D("4.00"), D("54.00"))


def test_low_stock_flag_and_buckets(spark):
    items = spark.createDataFrame([("a", "Desk Lamp", 15, 10, 10), ("b", "Kettle", 100, 20, 10),
                                   ("c", "lamp shade", 5, 5, 10), ("d", "LAMP", 0, 0, 10)],
                                  "ProductId string, ProductName string, QuantityOnHand int, "
                                  "QuantityReserved int, ReorderLevel int")
    low = {r.ProductId: r.IsLowStock for r in inventory.inventory_status(items).collect()}
    assert low["a"] is True and low["b"] is False
    assert [r.ProductId for r in inventory.filter_stock(items, "lamp", "low").collect()] == ["a"]
    assert [r.ProductId for r in inventory.filter_stock(items, "lamp", "out").collect()] == ["d"]
    assert inventory.filter_stock(items, "lamp", "normal").count() == 0


PLOG = "Seq long, ProductId string, Action string, Name string, Description string, Price decimal(18,2), " \
       "StockQuantity int, Category string, ImageUrl string, IsActive boolean, At timestamp"


def test_snapshot_search_and_pricing(spark):
    log = spark.createDataFrame([
        (1, "p1", "Created", "Search Test Product 1", "x", D("99.99"), 5, "c", None, None, at(0)),
        (2, "p2", "Created", "Search Test Product 2", "y", D("10"), 5, "c", None, True, at(0)),
        (3, "p3", "Created", "Different Product", "z", D("10"), 5, "c", None, True, at(0)),
        (4, "p4", "Updated", "Inserted By Update", "u", D("3"), 1, "c", None, None, at(1)),
        (5, "p2", "Deactivated", None, None, None, None, None, None, None, at(2)),
        (6, "p3", "Deleted", None, None, None, None, None, None, None, at(3)),
        (7, "p5", "StockUpdated", None, None, None, 9, None, None, None, at(4)),
    ], PLOG)
    snap = catalog.product_snapshot(log)
    rows = {r.ProductId: r for r in snap.collect()}
    assert set(rows) == {"p1", "p2", "p4"}
    assert rows["p2"].IsActive is False and rows["p4"].IsActive is True and rows["p4"].CreatedAt == naive(1)
    found = catalog.search_products(snap, term="search test", page=1, size=10).collect()
    assert [r.ProductId for r in found] == ["p1"]  # p2 is inactive
    req = spark.createDataFrame([(1, "c", "e@x.io", "N", [("p1", 2)]), (2, " ", "e", "N", [("p1", 1)]),
                                 (3, "c", "e", "N", [("p1", 1), ("p2", 1)]), (4, "c", "e", "N", [])],
                                "RequestId long, CustomerId string, CustomerEmail string, CustomerName string, "
                                "Items array<struct<ProductId:string,Quantity:int>>")
    priced = {r.RequestId: (r.Accepted, r.Error, r.ErrorLine, r.TotalAmount)
              for r in orders.price_orders(req, snap).collect()}
    assert priced == {1: (True, None, None, D("199.98")), 2: (False, "blank_customer_id", None, None),
                      3: (False, "inactive_product", 1, None), 4: (False, "no_items", None, None)}


PAY = "Seq long, PaymentId string, OrderId string, UserId string, Action string, Amount decimal(18,2), " \
      "Currency string, IntentId string, Reason string, At timestamp"


def test_payment_state_machine(spark):
    log = spark.createDataFrame([
        (1, "x", "o", "u", "Process", D("5"), "usd", "i", None, at(0)),     # before Create: rejected
        (2, "x", "o", "u", "Create", D("5"), "usd", None, None, at(1)),
        (3, "x", "o", "u", "Complete", D("5"), "usd", None, None, at(2)),   # not Processing: rejected
        (4, "x", "o", "u", "Process", D("5"), "usd", " ", None, at(3)),     # blank intent: rejected
        (5, "x", "o", "u", "Process", D("5"), "usd", "i", None, at(4)),
        (6, "x", "o", "u", "Complete", D("5"), "usd", None, None, at(5)),
        (7, "x", "o", "u", "Fail", D("5"), "usd", None, "r", at(6)),        # after Completed: rejected
        (8, "x", "o", "u", "Refund", D("5"), "usd", None, "r", at(7)),
        (9, "y", "o", "u", "Create", D("2"), "eur", None, None, at(0)),
        (10, "y", "o", "u", "Cancel", D("2"), "eur", None, None, at(1)),
    ], PAY)
    states = {r.PaymentId: (r.Status, r.Currency, r.Accepted, r.Rejected)
              for r in payments.payment_states(payments.payment_lifecycle(log)).collect()}
    assert states == {"x": ("Refunded", "USD", 4, 4), "y": ("Cancelled", "EUR", 2, 0)}


def test_silver_keeps_earliest_enqueued_copy_and_drops_null_keys(spark):
    rows = [("OrderEvent", at(0), '{"OrderId":"a","TotalAmount":1.00}', at(2), 1, at(1)),
            ("OrderEvent", at(0), '{"OrderId":"a","TotalAmount":2.00}', at(1), 0, at(3)),
            ("OrderEvent", at(5), '{"OrderId":"a","TotalAmount":3.00}', at(6), 0, at(6)),
            ("OrderEvent", at(0), '{"OrderId":null}', at(0), 0, at(0)),
            ("OrderEvent", at(0), '{"OrderId":"b", "Tot', at(0), 0, at(0))]
    bronze = spark.createDataFrame(rows, "EventType string, Timestamp timestamp, Data string, "
                                         "EventProcessedUtcTime timestamp, PartitionId long, "
                                         "EventEnqueuedUtcTime timestamp")
    got = sorted((r.OrderId, r.EventTimestamp, r.TotalAmount) for r in silver.silver_orders(bronze).collect())
    assert got == [("a", naive(0), D("1.00")), ("a", naive(5), D("3.00"))]
    empty = silver.silver_orders(bronze.limit(0))
    assert empty.count() == 0 and "TotalAmount" in empty.columns


def test_onboarding_and_conflicts(spark):
    signups = spark.createDataFrame([
        ("1", " A@x.io ", "Ann", "Lee", None, at(0)),
        ("2", "a@X.io", "Bob", "Ray", None, at(1)),          # same email after normalising
        ("3", "no-at-sign", "C", "D", None, at(2)),
        ("4", "c@d.e", "C", "D" * 101, None, at(3)),
        ("5", "e@f.g", "E", "F", "1" * 21, at(4)),
        ("6", "g@h.i", " ", "F", None, at(5)),
    ], "Id string, Email string, FirstName string, LastName string, PhoneNumber string, CreatedAt timestamp")
    got = {r.Id: r.Reason for r in customers.onboard_customers(signups).collect()}
    assert got == {"1": None, "2": "duplicate_email", "3": "invalid_email", "4": "name_too_long",
                   "5": "phone_too_long", "6": "blank_first_name"}
    users = spark.createDataFrame([("u1", "A@x.io", "ann", at(0)), ("u2", "a@x.io", "bob", at(1)),
                                   ("u3", "b@x.io", "ANN", at(2))],
                                  "Id string, Email string, Username string, CreatedAt timestamp")
    clash = {r.Id: (r.Reason, r.ConflictWith) for r in customers.user_conflicts(users).collect()}
    assert clash == {"u2": ("email", "u1"), "u3": ("username", "u1")}


def test_order_lifecycle_guards_and_opt_in_payment_failure(spark):
    docs = spark.createDataFrame([("o1",), ("o2",), ("o3",)], "Id string")
    ups = spark.createDataFrame([
        ("o1", at(0), 1, "PaymentProcessed", None, None),
        ("o1", at(1), 2, "ReservationFailed", None, "no stock"),
        ("o1", at(2), 3, "PaymentProcessed", None, None),        # not Pending any more: no change
        ("o2", at(0), 4, "StatusUpdated", "Shipped", None),
        ("o2", at(1), 5, "ReservationFailed", None, "late"),     # Shipped: no change
        ("ghost", at(0), 6, "PaymentProcessed", None, None),     # unknown order: ignored
    ], "OrderId string, At timestamp, Seq long, Kind string, Status string, Reason string")
    got = {r.OrderId: (r.Status, r.CancellationReason, r.Changes)
           for r in orders.order_lifecycle(docs, ups).collect()}
    assert got == {"o1": ("Cancelled", "no stock", 2), "o2": ("Shipped", None, 1), "o3": ("Pending", None, 0)}
    fails = spark.createDataFrame([("o3", at(5), 9, "card declined")],
                                  "OrderId string, At timestamp, Seq long, Reason string")
    opt = {r.OrderId: r.Status for r in orders.order_lifecycle(docs, ups, fails).collect()}
    assert opt["o3"] == "Cancelled" and opt["o2"] == "Shipped"


def test_abandoned_cart_band_edges(spark):
    from shoplake.operators.behaviour import abandoned_carts

    adds = spark.createDataFrame([("c1", "p", at(0)), ("c2", "p", at(0)), ("c3", "p", at(0)), ("c4", "p", at(0)),
                                  ("c4", "p", at(0)), (None, "p", at(0))],
                                 "CustomerId string, ProductId string, EventTime timestamp")
    micro = dt.timedelta(microseconds=1)
    orders_ = spark.createDataFrame([("c1", at(0)),              # same instant: counts
                                     ("c2", at(30)),             # exactly 30 minutes later: counts
                                     ("c3", at(30) + micro),     # just past the band: abandoned
                                     ("c4", at(0) - micro)],     # before the add: abandoned
                                    "CustomerId string, EventTime timestamp")
    got = {(r.CustomerId, r.MinutesSinceAbandonment) for r in abandoned_carts(adds, orders_, at(45)).collect()}
    assert got == {("c3", 45), ("c4", 45)}


@pytest.mark.parametrize("stock", [0, 30, 100_000])
def test_busy_product_over_many_partitions_equals_one_sequence(spark, stock):
    draw = random.Random(stock)
    kinds = ["Reserve", "Reserve", "Release", "Fulfil", "Restock", "Adjust", None]
    start = dt.datetime(2026, 1, 1)
    moves = [(k, draw.choice(["busy"] * 8 + ["quiet", "unknown", None]), draw.choice(kinds),
              draw.choice([None, 0, *range(-3, 12)]), draw.choice([None, "count"]),
              start + dt.timedelta(seconds=k // 3)) for k in range(3000)]
    moves = spark.createDataFrame(moves, "MovementId long, ProductId string, Kind string, Quantity int, Reason string, "
                                         "At timestamp")
    items = spark.createDataFrame([("busy", stock, 0), ("quiet", 5, 1), ("still", 3, 0)],
                                  "ProductId string, QuantityOnHand int, QuantityReserved int")
    split, whole = (inventory.ledger_log(items, moves, parts).orderBy("MovementId").collect() for parts in (12, 1))
    assert split == whole and len(whole) == 3000
