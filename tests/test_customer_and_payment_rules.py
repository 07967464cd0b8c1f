"""Customer commands, payment reconciliation and revenue credit. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from shoplake.operators import behaviour, customers, payments
from shoplake.plans import commerce, events


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute)


def replay(stored: list, commands: list) -> dict:
    """The commands applied one after the other: id -> (email, names and phone, updated at)."""
    store = {r.Id: (r.Email, r.FirstName, r.LastName, r.PhoneNumber, r.UpdatedAt) for r in stored}
    ids, emails = set(store), {r.Email.strip(" ").lower() for r in stored}
    for c in sorted(commands, key=lambda c: (c.At, c.Seq)):
        names = [c.FirstName, c.LastName]
        if any(not (n or "").strip() or len(n) > 100 for n in names) or len(c.PhoneNumber or "") > 20:
            continue
        if c.Action == "Update" and c.CustomerId in store:
            store[c.CustomerId] = (store[c.CustomerId][0], *names, c.PhoneNumber, c.At)
        if c.Action == "Create":
            email = (c.Email or "").strip(" ").lower()
            name, _, domain = email.partition("@")
            if not name or "@" in domain or "." not in domain[1:-1] or len(email.split()) != 1:
                continue
            if c.CustomerId not in ids and email not in emails:
                store[c.CustomerId] = (email, *names, c.PhoneNumber, c.At)
            ids.add(c.CustomerId)
            emails.add(email)
    return store


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_commands_equal_a_replay(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    stored, commands = (spark.read.parquet(f"{folder}/{name}.parquet").collect()
                        for name in ("customer_docs", "customer_commands"))
    got = commerce.run_apply_customer_commands(spark, folder).collect()
    assert {r.Id: (r.Email, r.FirstName, r.LastName, r.PhoneNumber, r.UpdatedAt) for r in got} == replay(stored, commands)
    assert len({r.Id for r in got}) == len(got)


def test_refused_commands_have_a_reason(spark):
    stored = spark.createDataFrame(
        [("a", "A@x.org", "Ann", "Lee", None, [("1",)], at(0), at(0), True)],
        "Id string, Email string, FirstName string, LastName string, PhoneNumber string, "
        "Addresses array<struct<Id: string>>, CreatedAt timestamp, UpdatedAt timestamp, IsActive boolean")
    sent = spark.createDataFrame([
        (1, "b", "Create", " a@X.org", "Bo", "Li", None, at(1)), (2, "b", "Create", "b@x.org", "Bo", "Li", None, at(2)),
        (3, "c", "Update", None, "Cy", "Li", None, at(3)), (4, "c", "Create", "c@x.org", "Cy", "Li", "1", at(4)),
        (5, "c", "Update", "new@x.org", "Cyd", "Li", None, at(4)), (6, "a", "Update", None, " ", "Li", None, at(5)),
        (7, "d", "Create", "nobody", "Di", "Li", None, at(6))],
        "Seq long, CustomerId string, Action string, Email string, FirstName string, LastName string, "
        "PhoneNumber string, At timestamp")
    updated, refused = customers.apply_commands(stored, sent)
    assert {r.Seq: r.Reason for r in refused.collect()} == {
        1: "known_email", 2: "known_id", 3: "unknown_customer", 6: "blank_first_name", 7: "invalid_email"}
    rows = {r.Id: r for r in updated.collect()}
    assert set(rows) == {"a", "c"} and rows["a"].Addresses[0].Id == "1" and rows["c"].Addresses == []
    assert (rows["c"].Email, rows["c"].FirstName, rows["c"].PhoneNumber) == ("c@x.org", "Cyd", None)


def test_each_disagreement_is_reported(spark):
    orders = spark.createDataFrame(
        [("a", "Cancelled", Decimal(5)), ("b", "Shipped", Decimal(5)), ("c", "Pending", Decimal(5)),
         ("d", "Shipped", Decimal(5)), ("e", "Shipped", Decimal(0))], "Id string, Status string, TotalAmount decimal(18,2)")
    states = spark.createDataFrame(
        [("a", "Completed", Decimal(5)), ("b", "Failed", Decimal(5)), ("c", "Completed", Decimal(4)),
         ("d", "Completed", Decimal(5)), ("d", "Completed", Decimal(5)), ("x", "Completed", Decimal(1))],
        "OrderId string, Status string, Amount decimal(18,2)")
    got = payments.reconcile_payments(orders, states).collect()
    assert sorted((r.OrderId, r.Issue, r.Payments, int(r.Paid)) for r in got) == [
        ("a", "refund_due", 1, 5), ("b", "not_paid", 0, 0), ("c", "not_confirmed", 1, 4), ("c", "wrong_amount", 1, 4),
        ("d", "paid_twice", 2, 10), ("x", "unknown_order", 1, 1)]


def test_the_latest_view_gets_the_sale(spark):
    sales = spark.createDataFrame([("a", at(10), Decimal(5)), ("a", at(0), Decimal(1)), ("b", at(10), Decimal(2))],
                                  "CustomerId string, Timestamp timestamp, TotalAmount decimal(18,2)")
    views = spark.createDataFrame([("a", at(5), "Mail"), ("a", at(10), "Web"), ("a", at(10), "App"), ("a", at(11), "Ad"),
                                   (None, at(1), "Ad")], "CustomerId string, ViewedAt timestamp, Source string")
    got = behaviour.revenue_attribution(sales, views).collect()
    assert sorted((r.Channel, r.Orders, int(r.Revenue), r.Customers) for r in got) == [("(none)", 2, 3, 2), ("App", 1, 5, 1)]


# Each sale joined to all earlier views of its customer; the latest one, then the smallest source, counts.
CHANNEL_OF_EACH_SALE = """
    select date_trunc('month', "Timestamp")::date, coalesce(Source, '(none)'), count(*), sum(TotalAmount),
           count(distinct CustomerId)
    from (select s.*, v.Source, row_number() over (partition by OrderId order by v.ViewedAt desc nulls last, v.Source) n
          from sales s left join views v on v.CustomerId = s.CustomerId and v.ViewedAt <= s."Timestamp")
    where n = 1 group by all"""


def test_credit_equals_a_join_with_all_views(spark, sf001):
    sales = events.silver_sales(spark, sf001).select("OrderId", "CustomerId", "Timestamp", "TotalAmount").toPandas()
    views = events.run_behaviour_facts(spark, sf001).select("CustomerId", "ViewedAt", "Source").toPandas()
    with duckdb.connect() as db:
        db.register("sales", sales)
        db.register("views", views)
        expected = {(month, channel): tuple(rest) for month, channel, *rest in db.sql(CHANNEL_OF_EACH_SALE).fetchall()}
    got = {(r.Month, r.Channel): (r.Orders, r.Revenue, r.Customers)
           for r in events.run_revenue_attribution(spark, sf001).collect()}
    assert got == expected and len(got) > 5
