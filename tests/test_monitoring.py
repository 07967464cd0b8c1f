"""Worked examples for alerts, unusual days, forecasts and page numbers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from shoplake.operators import inventory, listing, monitoring


def at(hour: float, day: int = 1) -> dt.datetime:
    return dt.datetime(2026, 1, day) + dt.timedelta(hours=hour)


def test_refresh_alerts(spark):
    runs = spark.createDataFrame([
        ("l", "gold", "g", "Failed", at(0), at(0.1), None), ("l", "gold", "g", "Succeeded", at(3), at(3.1), 5),
        ("l", "silver", "s", "Succeeded", at(1), at(1.75), 0), ("l", "gold", "g", "Running", at(4), None, None)],
        "Lakehouse string, Layer string, TableName string, Status string, StartedAt timestamp, FinishedAt timestamp, "
        "RowsWritten long")
    got = monitoring.refresh_alerts(runs, at(5)).sort("Alert").collect()
    assert [(r.Alert, r.TableName, r.At, round(r.Value, 6)) for r in got] == [
        ("empty", "s", at(1.75), 0), ("failing", None, at(0), round(200 / 3, 6)), ("slow", "s", at(1.75), 45),
        ("stale", "g", at(2), 186)]


def test_a_spike_is_unusual(spark):
    rows = [(at(1, day), 100.0 + day % 3 if day != 20 else 900.0) for day in range(1, 25)]
    got = monitoring.order_anomalies(spark.createDataFrame(rows, "CreatedAt timestamp, TotalAmount double")).collect()
    assert [r.Day for r in got] == [dt.date(2026, 1, 20)]


def test_forecast_is_the_mean_of_the_weekday(spark):
    orders = spark.createDataFrame([(at(1, 5), "Shipped", [("a", 3)]), (at(1, 12), "Pending", [("a", 1), ("a", 2)]),
                                    (at(1, 12), "Cancelled", [("a", 50)])],
                                   "CreatedAt timestamp, Status string, Items array<struct<ProductId: string, Quantity: int>>")
    got = {r.Day: r.Units for r in monitoring.demand_forecast(orders, dt.date(2026, 1, 19), weeks=2).collect()}
    assert len(got) == 7 and got.pop(dt.date(2026, 1, 19)) == 3 and set(got.values()) == {0.0}


def test_pages_have_no_gaps(spark):
    rows = listing.number_pages(spark.range(95).selectExpr("id % 7 as a", "id").repartition(5), ["a", "id"], 10).collect()
    placed = sorted(rows, key=lambda r: (r.a, r.id))
    assert [r.Position for r in placed] == [*range(1, 96)]
    assert [r.Page for r in placed] == [k // 10 + 1 for k in range(95)]


def test_orders_lift_stock_above_the_level(spark):
    items = spark.createDataFrame(
        [("1", "a", 20, 5, 10, 4), ("2", "b", 30, 5, 10, 4), ("3", "c", 10, 0, 10, 5), ("4", "d", 0, 0, 10, 0)],
        "Id string, ProductId string, QuantityOnHand int, QuantityReserved int, ReorderLevel int, ReorderQuantity int")
    forecast = spark.createDataFrame([("a", 4.5), ("a", 4.5), ("b", 4.5), ("x", 9.0)], "ProductId string, Units double")
    got = inventory.reorder_plan(items, forecast).sort("Id").collect()
    assert [tuple(r) for r in got] == [
        ("1", "a", 15, 9.0, 8), ("3", "c", 10, 0.0, 5), ("4", "d", 0, 0.0, None)]
