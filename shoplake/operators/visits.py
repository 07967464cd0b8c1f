"""Visits: a customer's successive events without a long break between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.sources import envelopes as env_mod

VISIT_EVENTS = ("ProductView", "AddToCart", "RemoveFromCart", "OrderCreated")


def visit_facts(env: DataFrame, sales: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: its period, channel, views, cart adds, orders and revenue.

    ``env`` holds the stream's envelopes, of which repeated ones count once, and
    ``sales`` the silver sales made from them. A visit goes on while the next
    event comes within ``gap_minutes``. Source is the channel of its first view.

    Events in one slot of ``gap_minutes`` always belong to one visit, so they are
    added up per slot first. A busy customer then has at most one row per slot
    when the slots are put in order, however many events there are.
    """
    micros = gap_minutes * 60_000_000
    events = (env_mod.of_type(env, *VISIT_EVENTS).where("EventTime is not null")
              .select("EventType", "EventTime", "Data").distinct()
              .withColumn("CustomerId", env_mod.customer_of(env)))
    kind = F.col("EventType")
    source = F.coalesce(F.get_json_object("Data", "$.Source"), F.lit("Direct"))
    signals = events.select(
        "CustomerId", "EventTime", F.when(kind == "ProductView", F.struct("EventTime", source.alias("Source"))).alias("view"),
        (kind == "ProductView").cast("long").alias("Views"), (kind == "AddToCart").cast("long").alias("Adds"))
    sold = sales.select("CustomerId", "EventTime", F.lit(1).cast("long").alias("Orders"),
                        F.col("TotalAmount").cast("decimal(28,2)").alias("Revenue"))

    def added_up(rows: DataFrame, *keys: str | F.Column) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.min("VisitStart").alias("VisitStart"), F.max("VisitEnd").alias("VisitEnd"), F.min("view").alias("view"),
            *[F.sum(name).alias(name) for name in ("Views", "Adds", "Orders")],
            F.sum("Revenue").cast("decimal(28,2)").alias("Revenue"))

    line = (signals.unionByName(sold, allowMissingColumns=True).where("CustomerId is not null and EventTime is not null")
            .withColumns({"VisitStart": F.col("EventTime"), "VisitEnd": F.col("EventTime")}))
    slots = added_up(line, "CustomerId", F.floor(F.unix_micros("EventTime") / micros).alias("slot"))
    in_order = Window.partitionBy("CustomerId").orderBy("slot")
    pause = F.unix_micros("VisitStart") - F.unix_micros(F.lag("VisitEnd").over(in_order))
    visits = (slots.withColumn("opens", (pause > micros).cast("int"))
              .withColumn("visit", F.sum(F.coalesce("opens", F.lit(0))).over(in_order)))
    none = F.lit(0)
    return added_up(visits, "CustomerId", "visit").select(
        "CustomerId", "VisitStart", "VisitEnd", F.col("view.Source").alias("Source"),
        *[F.coalesce(name, none).cast("long").alias(name) for name in ("Views", "Adds", "Orders")],
        F.coalesce("Revenue", none).cast("decimal(28,2)").alias("Revenue"))
