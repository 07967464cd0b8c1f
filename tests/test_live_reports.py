"""Reports that a stream writes once, stored totals and daily tables. All events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators import audience, behaviour
from shoplake.operators.customers import EMAIL_PATTERN
from shoplake.plans import events
from shoplake.sources import envelopes as env_mod
from shoplake.sources.sinks import add_to_totals, read_current, replace_table
from shoplake.streaming import alerts

START = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def messages(spark, folder: str, name: str, rows: list[tuple[float, str, str | None, str | None]]) -> None:
    """Write (minutes after START, type, customer, product) as a table of raw messages."""
    def body(minutes, kind, customer, product):
        data = {"CustomerId": customer, "ProductId": product, "Quantity": 1}
        at = (START + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        return json.dumps({"EventType": kind, "EventTime": at, "Data": json.dumps(data), "PartitionKey": customer}).encode()

    made = [(k, k, START, 0, row[2], body(*row)) for k, row in enumerate(rows)]
    names = ["SequenceNumber", "Offset", "EnqueuedTime", "PartitionId", "PartitionKey", "Body"]
    kinds = {field.name: field.dataType.simpleString() for field in schemas.HUB_MESSAGE}
    spark.createDataFrame(made, ", ".join(f"{n} {kinds[n]}" for n in names)).coalesce(1).write.parquet(f"{folder}/{name}")


def sessions_by_hand(rows) -> set[tuple]:
    """Alerts of (minutes, type, customer, product) rows, one customer's events after the other."""
    step = {"AddToCart": 0, "RemoveFromCart": 1, "OrderCreated": 2}
    found = set()
    for customer in {row[2] for row in rows if row[2]}:
        own = sorted({(m, step[kind], product) for m, kind, c, product in rows if c == customer},
                     key=lambda e: (e[0], e[1], e[2] or ""))
        session: list = []
        for event in [*own, (1e9, 0, None)]:
            if session and event[0] - session[-1][0] > 30:
                cart: dict = {}
                for _, kind, product in session:
                    if kind == 2:
                        cart = {}
                    elif product:
                        cart[product] = kind == 0
                left = tuple(sorted(p for p, there in cart.items() if there))
                if left:
                    found.add((customer, session[-1][0], left))
                session = []
            session.append(event)
    return found


def test_events_of_a_session_are_sorted_once(spark):
    sessions = spark.range(1).selectExpr("'a' as CustomerId", """transform(sequence(1, 9), k -> named_struct(
        'ProductId', string(k % 4), 'At', timestamp_seconds(k), 'Step', if(k % 4 = 1, 1, 0))) as events""")
    found = alerts.open_products(sessions.repartition(1))
    assert found.first().ProductIds == ["0", "2", "3"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("array_sort(") == 1


def test_totals_survive_a_replayed_batch(spark, tmp_path):
    path = str(tmp_path / "totals")
    first, second = (spark.createDataFrame(rows, "k string, n long") for rows in ([("a", 1), (None, 2)], [("a", 5), ("b", 7)]))
    add_to_totals(first, path, ["k"], 0)
    for _ in range(2):
        add_to_totals(second, path, ["k"], 1)
        assert {row.k: row.n for row in read_current(spark, path).collect()} == {"a": 6, None: 2, "b": 7}


def test_unfinished_versions_are_not_current(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/version=9999999999999999999")
    assert read_current(spark, path).count() == 3


def test_audience_of_periods_is_close_to_exact(spark, sf001):
    env = events.stream_envelopes(spark, sf001)
    cut = F.col("EventTime") < "2026-03-15 12:00:00"
    daily = audience.daily_audience(env.where(cut)).union(audience.daily_audience(env.where(~cut)))
    found = {(row.Grain, row.PeriodEnd): row.EstimatedCustomers for row in audience.audience_trends(daily).collect()}
    seen = env.select(F.to_date("EventTime").alias("day"), env_mod.customer_of(env).alias("who")).dropna().distinct().toPandas()
    for (grain, end), estimate in found.items():
        start = {"week": end - dt.timedelta(days=6), "month": end.replace(day=1), "trailing30": end - dt.timedelta(days=29)}[grain]
        exact = seen.who[(seen.day >= start) & (seen.day <= end)].nunique()
        assert abs(estimate - exact) <= 0.05 * exact
    assert {end for grain, end in found if grain == "trailing30"} == set(seen.day)


@pytest.mark.parametrize("email, fits", [("a@b.c", True), ("a@b.c\n", False), ("a@b.c ", False), ("a b@c.d", False), ("a@b", False)])
def test_email_pattern(spark, email, fits):
    assert spark.createDataFrame([(email,)], "e string").select(F.col("e").rlike(EMAIL_PATTERN)).first()[0] is fits


def test_sales_without_a_time_have_no_channel(spark):
    sales = spark.createDataFrame([("c", None, 5)], "CustomerId string, Timestamp timestamp, TotalAmount int")
    views = spark.createDataFrame([("c", START, "Web")], "CustomerId string, ViewedAt timestamp, Source string")
    assert [row.Channel for row in behaviour.revenue_attribution(sales, views).collect()] == ["(none)"]
