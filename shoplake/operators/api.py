"""The analytics service's queries over the silver tables and order documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import round_half_up, utc_day
from shoplake.operators.common import top_rows

# Status literal the analytics API counts as a successful payment.
API_SUCCESS = "succeeded"


def analytics_summary(orders: DataFrame, payments: DataFrame, products: DataFrame, inventory: DataFrame,
                      success: str = API_SUCCESS) -> DataFrame:
    """One row of fact-row totals; revenue from successful payments only."""
    ok = payments.where(F.col("Status") == success)
    spark = orders.sparkSession
    return spark.range(1).select(
        orders.agg(F.count(F.lit(1))).scalar().alias("TotalOrders"),
        payments.agg(F.count(F.lit(1))).scalar().alias("TotalPayments"),
        ok.agg(F.count(F.lit(1))).scalar().alias("SuccessfulPayments"),
        ok.agg(F.coalesce(F.sum("Amount"), F.lit(0)).cast("decimal(28,2)")).scalar().alias("TotalRevenue"),
        products.agg(F.count(F.lit(1))).scalar().alias("TotalProducts"),
        inventory.agg(F.count(F.lit(1))).scalar().alias("TotalInventoryReservations"))


def window_start(as_of: dt.datetime, days: int) -> dt.datetime:
    """Midnight (UTC) of ``as_of`` minus ``days`` days."""
    start = as_of - dt.timedelta(days=days)
    return dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)


def recent_daily_orders(orders: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    kept = orders.where(F.col("EventTimestamp") >= F.lit(window_start(as_of, days)))
    return (kept.groupBy(utc_day("EventTimestamp").alias("Date"))
                .agg(F.count(F.lit(1)).alias("OrderCount"),
                     F.coalesce(F.sum("TotalAmount"), F.lit(0)).cast("decimal(28,2)").alias("TotalAmount")))


def recent_daily_revenue(payments: DataFrame, as_of: dt.datetime, days: int = 7,
                         success: str = API_SUCCESS) -> DataFrame:
    kept = payments.where((F.col("Status") == success)
                          & (F.col("EventTimestamp") >= F.lit(window_start(as_of, days))))
    return (kept.groupBy(utc_day("EventTimestamp").alias("Date"))
                .agg(F.coalesce(F.sum("Amount"), F.lit(0)).cast("decimal(28,2)").alias("Revenue"),
                     F.count(F.lit(1)).alias("PaymentCount")))


def popular_products(inventory: DataFrame, top: int = 10) -> DataFrame:
    per_product = (inventory.where(F.col("InventoryEventType") == "Reserved")
                            .groupBy("ProductId")
                            .agg(F.count(F.lit(1)).alias("ReservationCount"),
                                 F.coalesce(F.sum(F.abs("QuantityChange")), F.lit(0)).cast("bigint")
                                  .alias("TotalQuantity")))
    ranked = top_rows(per_product, top, [F.desc("TotalQuantity"), F.asc("ProductId")])
    return ranked.select("Rank", "ProductId", "ReservationCount", "TotalQuantity")


def period_summary(orders: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Orders, revenue, revenue per order and distinct customers in [start, end]."""
    kept = orders
    if start is not None:
        kept = kept.where(utc_day("EventTimestamp") >= F.lit(start))
    if end is not None:
        kept = kept.where(utc_day("EventTimestamp") <= F.lit(end))
    agg = kept.agg(F.count(F.lit(1)).alias("TotalOrders"),
                   F.coalesce(F.sum("TotalAmount"), F.lit(0)).cast("decimal(28,2)").alias("TotalRevenue"),
                   F.count_distinct("CustomerId").alias("UniqueCustomers"))
    return agg.select("TotalOrders", "TotalRevenue",
                      F.coalesce(round_half_up(F.try_divide("TotalRevenue", "TotalOrders"), 2), F.lit(0))
                       .cast("decimal(28,2)").alias("AverageOrderValue"),
                      "UniqueCustomers")


PERIOD_UNITS = {"day": "DAY", "week": "WEEK", "month": "MONTH", "year": "YEAR"}


def period_bounds(as_of: dt.datetime, period: str):
    """Start (inclusive) and end (exclusive) of the calendar period holding ``as_of``.

    Weeks are ISO weeks starting on Monday.
    """
    unit = PERIOD_UNITS[period]
    start = F.date_trunc(unit, F.lit(as_of))
    step = {"day": "1 DAY", "week": "7 DAYS", "month": "1 MONTH", "year": "1 YEAR"}[period]
    return start, start + F.expr(f"INTERVAL {step}")


def order_lines(order_docs: DataFrame) -> DataFrame:
    """One row per order line with its order's id, customer and creation time.

    Null or empty ``Items`` contribute nothing; lines without a product are
    skipped. ``posexplode`` keeps the line position for rules that need it.
    """
    return (order_docs.select("Id", "CustomerId", "CreatedAt", F.posexplode("Items").alias("Line", "item"))
                      .select("Id", "CustomerId", "CreatedAt", "Line", "item.*")
                      .where(F.col("ProductId").isNotNull()))


def best_sellers(order_docs: DataFrame, as_of: dt.datetime, period: str = "month", top: int = 10) -> DataFrame:
    start, end = period_bounds(as_of, period)
    in_period = order_docs.where((F.col("CreatedAt") >= start) & (F.col("CreatedAt") < end))
    per_product = (order_lines(in_period).groupBy("ProductId")
                   .agg(F.sum("Quantity").cast("bigint").alias("UnitsSold"),
                        F.count_distinct("Id").alias("Orders"),
                        F.sum("TotalPrice").cast("decimal(28,2)").alias("Revenue")))
    ranked = top_rows(per_product, top, [F.desc("UnitsSold"), F.desc("Revenue"), F.asc("ProductId")])
    return ranked.select("Rank", "ProductId", "UnitsSold", "Orders", "Revenue")
