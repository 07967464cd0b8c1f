"""Sales analytics over the silver sales table built from the analytics stream.

Sales records arrive as ``OrderCreated`` envelopes. Silver keeps positive
totals with a customer, one row per order. The reports below group by day,
period, customer or cohort; customer-level steps are pre-aggregated to one
row per (customer, month) before any join so that a very active customer
costs a handful of rows, not all of their orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import mean_half_up, utc_day
from shoplake.operators.common import keep_first, running_sum
from shoplake.sources import envelopes as env_mod

SALE_COLUMNS = ["Id", "Timestamp", "OrderId", "CustomerId", "TotalAmount", "TaxAmount", "ItemCount",
                "PaymentMethod", "Region", "EventTime"]


def silver_sales(env: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """Positive sales with a customer, one per OrderId (smallest Timestamp, Id, EventTime)."""
    rows = env_mod.sales(env).where((F.col("TotalAmount") > 0) & F.col("CustomerId").isNotNull())
    kept = keep_first(rows, ["OrderId"], ["Timestamp", "Id", "EventTime"],
                      [c for c in SALE_COLUMNS if c != "OrderId"])
    stamp = F.lit(processed_at) if processed_at else F.current_timestamp()
    return kept.select(*SALE_COLUMNS, stamp.cast("timestamp").alias("ProcessedAt"))


def daily_sales_summary(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(utc_day("Timestamp").alias("Date"), "Region", "PaymentMethod")
                 .agg(F.count(F.lit(1)).alias("OrderCount"),
                      F.sum("TotalAmount").cast("decimal(28,2)").alias("TotalRevenue"),
                      F.sum("TaxAmount").cast("decimal(28,2)").alias("TotalTax"),
                      mean_half_up("TotalAmount", 6).cast("decimal(22,6)").alias("AverageOrderValue"),
                      F.sum("ItemCount").cast("bigint").alias("TotalItemsSold")))


def segment(total_orders: F.Column) -> F.Column:
    """VIP from 10 orders, Loyal from 5, Repeat from 2, else New."""
    return (F.when(total_orders >= 10, "VIP").when(total_orders >= 5, "Loyal")
             .when(total_orders >= 2, "Repeat").otherwise("New"))


def customer_segments(sales: DataFrame, as_of: dt.date) -> DataFrame:
    g = (sales.groupBy("CustomerId")
              .agg(F.count(F.lit(1)).alias("TotalOrders"),
                   F.sum("TotalAmount").cast("decimal(28,2)").alias("LifetimeValue"),
                   F.min("Timestamp").alias("FirstOrderDate"), F.max("Timestamp").alias("LastOrderDate"),
                   mean_half_up("TotalAmount", 6).cast("decimal(22,6)").alias("AverageOrderValue")))
    ref = F.lit(as_of)
    return g.select("CustomerId", "TotalOrders", "LifetimeValue", "FirstOrderDate", "LastOrderDate",
                    "AverageOrderValue",
                    F.datediff(ref, utc_day("FirstOrderDate")).alias("DaysSinceFirstOrder"),
                    F.datediff(ref, utc_day("LastOrderDate")).alias("DaysSinceLastOrder"),
                    segment(F.col("TotalOrders")).alias("CustomerSegment"))


def sales_by_period(sales: DataFrame) -> DataFrame:
    """Orders and revenue per day, ISO week (Monday) and month, in one aggregate."""
    day = utc_day("Timestamp")
    periods = F.array(
        F.struct(F.lit("day").alias("Grain"), day.alias("PeriodStart")),
        F.struct(F.lit("week").alias("Grain"), F.to_date(F.date_trunc("WEEK", "Timestamp")).alias("PeriodStart")),
        F.struct(F.lit("month").alias("Grain"), F.to_date(F.date_trunc("MONTH", "Timestamp")).alias("PeriodStart")))
    return (sales.select(F.explode(periods).alias("p"), "TotalAmount")
                 .groupBy("p.Grain", "p.PeriodStart")
                 .agg(F.count(F.lit(1)).alias("Orders"),
                      F.sum("TotalAmount").cast("decimal(28,2)").alias("Revenue")))


def _customer_months(sales: DataFrame) -> DataFrame:
    """Distinct (customer, order month) pairs with each customer's first month."""
    months = (sales.select("CustomerId", F.to_date(F.date_trunc("MONTH", "Timestamp")).alias("Month"))
                   .distinct())
    first = months.groupBy("CustomerId").agg(F.min("Month").alias("FirstMonth"))
    return months.join(first, "CustomerId")


def cohort_retention(sales: DataFrame) -> DataFrame:
    cm = _customer_months(sales).withColumn(
        "MonthOffset", F.months_between("Month", "FirstMonth").cast("int"))
    active = (cm.groupBy(F.col("FirstMonth").alias("CohortMonth"), "MonthOffset")
                .agg(F.count(F.lit(1)).alias("Customers")))
    sizes = active.where(F.col("MonthOffset") == 0).select("CohortMonth", F.col("Customers").alias("CohortSize"))
    return (active.join(sizes, "CohortMonth")
                  .select("CohortMonth", "MonthOffset", "Customers", "CohortSize",
                          (F.col("Customers") / F.col("CohortSize")).cast("double").alias("Retention")))


def new_vs_returning(sales: DataFrame) -> DataFrame:
    cm = _customer_months(sales)
    split = (cm.groupBy("Month")
               .agg(F.count_if(F.col("Month") == F.col("FirstMonth")).alias("NewCustomers"),
                    F.count_if(F.col("Month") > F.col("FirstMonth")).alias("ReturningCustomers")))
    orders = (sales.groupBy(F.to_date(F.date_trunc("MONTH", "Timestamp")).alias("Month"))
                   .agg(F.count(F.lit(1)).alias("Orders")))
    return split.join(orders, "Month").select("Month", "NewCustomers", "ReturningCustomers", "Orders")


def rfm_scores(segments: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 from the customer segments.

    Score = 1 + floor(5 * (r - 1) / n) with r = 1 + customers with a strictly
    smaller measure. The per-customer table is checkpointed once; the three
    measures are stacked as (measure, value) rows and one skew-proof running
    count per measure gives, for each distinct value, how many customers lie
    below it.
    """
    from shoplake.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(segments.sparkSession)
    base = segments.select("CustomerId", (-F.col("DaysSinceLastOrder")).cast("decimal(30,2)").alias("R"),
                           F.col("TotalOrders").cast("decimal(30,2)").alias("F"),
                           F.col("LifetimeValue").cast("decimal(30,2)").alias("M")).checkpoint(eager=True)
    n = base.agg(F.count(F.lit(1))).scalar()
    stacked = base.select("CustomerId", F.explode(F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in ("R", "F", "M")])).alias("s")) \
        .select("CustomerId", "s.measure", "s.x")
    counts = stacked.groupBy("measure", "x").agg(F.count(F.lit(1)).alias("cnt"))
    below = running_sum(counts.where(F.col("x").isNotNull()), ["measure"], ["x"], ["cnt"]) \
        .select("measure", "x", "cnt_before")
    scored = (stacked.join(below, ["measure", "x"], "left")
                     .select("CustomerId", "measure",
                             (F.lit(1) + F.floor(F.lit(5) * F.coalesce("cnt_before", F.lit(0)) / n)).cast("int")
                             .alias("score")))
    wide = scored.groupBy("CustomerId").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("score"))).alias(m) for m in ("R", "F", "M")])
    return wide.select("CustomerId", "R", "F", "M",
                       F.concat(F.col("R").cast("string"), F.col("F").cast("string"),
                                F.col("M").cast("string")).alias("RFM"))


def sales_envelopes(order_docs: DataFrame, region: str | None = None) -> DataFrame:
    """Sales record envelope per created order, keyed by customer.

    Event time is the order's creation time; a missing payment method is
    'Unknown'. Tax is not stored on orders, so it is zero here.
    """
    record = F.struct(
        F.col("Id").alias("Id"), F.date_format("CreatedAt", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("Timestamp"),
        F.col("Id").alias("OrderId"), "CustomerId", "TotalAmount", F.lit(0).cast("decimal(18,2)").alias("TaxAmount"),
        F.coalesce(F.size("Items"), F.lit(0)).cast("int").alias("ItemCount"),
        F.lit("Unknown").alias("PaymentMethod"), F.lit(region).cast("string").alias("Region"))
    return order_docs.select(
        F.lit("OrderCreated").alias("EventType"),
        F.date_format("CreatedAt", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("EventTime"),
        F.to_json(record).alias("Data"), F.col("CustomerId").alias("PartitionKey"))
