"""Customer behaviour from the analytics stream: views, cart adds and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import mean_half_up, utc_day
from shoplake.operators.common import next_at_or_after, running_sum
from shoplake.session import ensure_checkpoint_dir
from shoplake.sources import envelopes as env_mod

GENERATED_SESSION_PREFIX = "generated-session-"


def behaviour_facts(env: DataFrame) -> DataFrame:
    """Product views with defaults for missing name, category, source and session.

    A missing session gets an id derived from the message's partition and
    sequence number, so reruns agree and no two messages share one; the
    prefix keeps it apart from the GUIDs producers send.
    """
    views = env_mod.product_views(env)
    made = F.concat(F.lit(GENERATED_SESSION_PREFIX),
                    F.sha2(F.concat_ws(":", F.col("PartitionId").cast("string"),
                                       F.col("SequenceNumber").cast("string")), 256))
    return views.select("ProductId", F.coalesce("ProductName", F.lit("Unknown")).alias("ProductName"),
                        F.coalesce("Category", F.lit("Uncategorized")).alias("Category"), "CustomerId",
                        "ViewedAt", F.coalesce("SessionId", made).alias("SessionId"),
                        F.coalesce("Source", F.lit("Direct")).alias("Source"))


def active_customers(env: DataFrame) -> DataFrame:
    """Exact distinct customers per UTC day of event time."""
    cust = env_mod.customer_of(env)
    return (env.select(utc_day("EventTime").alias("Day"), cust.alias("CustomerId"))
               .where(F.col("CustomerId").isNotNull() & F.col("Day").isNotNull())
               .groupBy("Day").agg(F.count_distinct("CustomerId").alias("ActiveCustomers")))


FUNNEL = [("View", "ProductView", 1), ("AddToCart", "AddToCart", 2), ("Purchase", "OrderCreated", 3)]


def funnel_stage(event_type: F.Column) -> tuple[F.Column, F.Column]:
    stage, order = F.lit(None).cast("string"), F.lit(None).cast("int")
    for name, et, pos in reversed(FUNNEL):
        stage = F.when(event_type == et, F.lit(name)).otherwise(stage)
        order = F.when(event_type == et, F.lit(pos)).otherwise(order)
    return stage, order


def conversion_funnel(env: DataFrame, window: str = "1 hour") -> DataFrame:
    """Events per funnel stage in tumbling windows of event time (batch form)."""
    stage, order = funnel_stage(F.col("EventType"))
    return (env.where(F.col("EventType").isin(*[et for _, et, _ in FUNNEL]))
               .groupBy(F.window("EventTime", window).start.alias("WindowStart"),
                        stage.alias("Stage"), order.alias("StageOrder"))
               .agg(F.count(F.lit(1)).alias("EventCount")))


def sales_per_minute(env: DataFrame) -> DataFrame:
    """Revenue, orders and average order value per one-minute bin (batch form)."""
    sales = env_mod.sales(env)
    return (sales.groupBy(F.window("EventTime", "1 minute").start.alias("BinStart"))
                 .agg(F.coalesce(F.sum("TotalAmount"), F.lit(None)).cast("decimal(28,2)").alias("Revenue"),
                      F.count(F.lit(1)).alias("OrderCount"),
                      mean_half_up("TotalAmount", 2).cast("decimal(18,2)").alias("AvgOrderValue")))


def abandoned_carts(adds: DataFrame, orders: DataFrame, as_of, within_minutes: int = 30) -> DataFrame:
    """Cart adds with no order by the same customer within the next ``within_minutes``.

    ``adds`` holds (CustomerId, ProductId, EventTime) of cart additions and
    ``orders`` (CustomerId, EventTime) of orders. Adds and orders are put on
    one time line per customer; for every add the next order at or after it
    is a skew-proof suffix minimum (orders sort after adds at the same
    instant, so an order at the add's own time counts). No add is ever paired
    with all of a busy customer's orders.
    """
    a = (adds.where(F.col("CustomerId").isNotNull())
             .select("CustomerId", "ProductId", "EventTime").distinct()
             .select("CustomerId", "ProductId", "EventTime", F.lit(0).alias("_kind"),
                     F.lit(None).cast("timestamp").alias("_order_time")))
    o = (orders.where(F.col("CustomerId").isNotNull() & F.col("EventTime").isNotNull())
               .select("CustomerId", F.lit(None).cast("string").alias("ProductId"), "EventTime",
                       F.lit(1).alias("_kind"), F.col("EventTime").alias("_order_time")))
    line = a.unionByName(o)
    nxt = next_at_or_after(line, ["CustomerId"], ["EventTime", "_kind"], "_order_time", name="_next_order")
    band = F.expr(f"INTERVAL {within_minutes} MINUTES")
    kept = nxt.where((F.col("_kind") == 0) & (F.col("_next_order").isNull()
                                              | (F.col("_next_order") > F.col("EventTime") + band)))
    minutes = ((F.unix_seconds(F.date_trunc("minute", F.lit(as_of).cast("timestamp")))
                - F.unix_seconds(F.date_trunc("minute", "EventTime"))) / 60).cast("bigint")
    return kept.select("CustomerId", "ProductId", "EventTime", minutes.alias("MinutesSinceAbandonment"))


def revenue_attribution(sales: DataFrame, views: DataFrame) -> DataFrame:
    """Monthly orders, revenue and customers per channel that last brought the customer to the shop.

    Sales and views share one time line per customer that runs backwards, so the
    latest view at or before a sale is the next one on it. Views at one instant
    count as the smallest channel name; a sale without a time or a view is under '(none)'.
    """
    before = -F.unix_micros("At")
    seen = (views.where("CustomerId is not null and ViewedAt is not null")
            .select("CustomerId", F.col("ViewedAt").alias("At"), "Source").distinct()
            .select("CustomerId", "At", F.lit(1).alias("_kind"), F.struct(before.alias("_before"), "Source").alias("_view")))
    sold = sales.select("CustomerId", F.col("Timestamp").alias("At"), F.lit(0).alias("_kind"), "TotalAmount")
    line = sold.unionByName(seen, allowMissingColumns=True)
    credited = next_at_or_after(line, ["CustomerId"], [before, "_kind"], "_view", name="_last").where("_kind = 0")
    return (credited.groupBy(F.to_date(F.date_trunc("month", "At")).alias("Month"),
                             F.coalesce(F.when(F.col("At").isNotNull(), F.col("_last.Source")), F.lit("(none)")).alias("Channel"))
            .agg(F.count("*").alias("Orders"), F.sum("TotalAmount").cast("decimal(28,2)").alias("Revenue"),
                 F.count_distinct("CustomerId").alias("Customers")))


def top_viewed(env: DataFrame, n: int = 10, window: str = "1 hour") -> DataFrame:
    """Top ``n`` (product id, name) pairs by views in each tumbling window (batch form)."""
    views = env_mod.product_views(env)
    counts = (views.groupBy(F.window("EventTime", window).start.alias("WindowStart"), "ProductId", "ProductName")
                   .agg(F.count(F.lit(1)).alias("ViewCount")))
    return rank_views(counts, n)


def rank_views(counts: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` rows of (WindowStart, ProductId, ProductName, ViewCount) per window."""
    w = Window.partitionBy("WindowStart").orderBy(F.desc("ViewCount"), F.asc_nulls_first("ProductId"),
                                                  F.asc_nulls_first("ProductName"))
    return (counts.withColumn("Rank", F.row_number().over(w).cast("int")).where(F.col("Rank") <= n)
                  .select("WindowStart", "Rank", "ProductId", "ProductName", "ViewCount"))


# What one event says about a customer's interest in a product.
INTEREST = {"view": 1, "cart": 3, "order": 5}


def recommend_products(views: DataFrame, adds: DataFrame, lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most popular products of each customer's favourite category that they have not ordered.

    ``views`` (CustomerId, ProductId, Category, EventTime), ``adds`` (CustomerId,
    ProductId, EventTime) and ``lines`` (CustomerId, ProductId of order lines)
    are weighed by ``INTEREST``. Each customer is matched with as many top ranks
    as they have ordered products, and ``n`` more, so no products are paired up.
    """
    kinds = (("view", views.select("CustomerId", "ProductId", "EventTime").distinct()),
             ("cart", adds.select("CustomerId", "ProductId", "EventTime").distinct()), ("order", lines))
    signals = None
    for kind, rows in kinds:
        part = rows.select("CustomerId", "ProductId", F.lit(INTEREST[kind]).alias("weight"),
                           F.lit(kind == "order").alias("ordered"))
        signals = part if signals is None else signals.unionByName(part)
    category = (views.where("Category is not null").groupBy("ProductId")
                .agg(F.max(F.struct("EventTime", "Category"))["Category"].alias("Category")))
    interest = (signals.where("CustomerId is not null and ProductId is not null").groupBy("CustomerId", "ProductId")
                .agg(F.sum("weight").alias("weight"), F.max("ordered").alias("ordered")).join(category, "ProductId"))
    # Favourites, popularity and past orders all start from here.
    ensure_checkpoint_dir(interest.sparkSession)
    interest = interest.checkpoint()
    favourite = (interest.groupBy("CustomerId", "Category")
                 .agg(F.sum("weight").alias("weight"), F.count_if("ordered").alias("had"))
                 .groupBy("CustomerId").agg(F.max(F.struct("weight", "Category", "had")).alias("best"))
                 .select("CustomerId", "best.Category", F.explode(F.sequence(F.lit(1), F.col("best.had") + n)).alias("place")))
    popular = interest.groupBy("Category", "ProductId").agg(F.sum("weight").alias("Popularity"))
    popular = running_sum(popular.withColumn("one", F.lit(1)), ["Category"], [-F.col("Popularity"), "ProductId"], ["one"])
    popular = popular.select("Category", (F.col("one_before") + 1).alias("place"), "ProductId", "Popularity")
    fresh = favourite.join(popular, ["Category", "place"]).join(
        interest.where("ordered").select("CustomerId", "ProductId"), ["CustomerId", "ProductId"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("CustomerId").orderBy("place")).cast("int")
    return fresh.withColumn("Rank", rank).where(F.col("Rank") <= n).select(
        "CustomerId", "Rank", "ProductId", "Category", "Popularity")
