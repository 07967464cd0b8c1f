"""Live reports that are written once, when no late message can change them any more.

The reports are aggregations in append mode: the watermark, which follows the
latest event at a fixed distance, closes sessions and windows. The last ones
of a stream would stay open, so ``close`` moves the clock on once a stream has ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.behaviour import rank_views
from shoplake.sources import envelopes as env_mod
from shoplake.streaming.jobs import StreamPaths, envelope_stream
from shoplake.streaming.sinks import batch_writer, read_batch, read_batches, run_to_end, start_append, start_foreach

LATENESS = "4 days"
# One microsecond more than the longest break, since a window's end is outside it.
SESSION_GAP = "30 minutes 1 microsecond"
ALERT = "CustomerId string, LastActivity timestamp, AlertAt timestamp, ProductIds array<string>"
TREND = "WindowEnd timestamp, Rank int, ProductId string, ProductName string, ViewCount long"
_FAR_FUTURE = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)


def _tick(spark: SparkSession, paths: StreamPaths, at: dt.datetime) -> None:
    spark.createDataFrame([(at,)], "EventTime timestamp").write.mode("append").parquet(paths.table("clock"))


def _with_clock(events: DataFrame, paths: StreamPaths) -> DataFrame:
    """``events`` and the ticks of the clock, whose other columns are null, under one watermark.

    Later steps must not drop ticks by a grouping column: Spark would apply that
    filter before the watermark sees them.
    """
    spark = events.sparkSession
    _tick(spark, paths, dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc))
    ticks = spark.readStream.schema("EventTime timestamp").parquet(paths.table("clock"))
    return events.unionByName(ticks, allowMissingColumns=True).withWatermark("EventTime", LATENESS)


def close(spark: SparkSession, paths: StreamPaths) -> None:
    """Let the next run write all that is still open. Only for a stream that gets no more messages."""
    _tick(spark, paths, _FAR_FUTURE)


def open_products(events: DataFrame) -> DataFrame:
    """Alerts (see ``cart_alerts_stream``) of sessions with their ``events``, an array of (ProductId, At, Step).

    Step is 0 for an addition, 1 for a removal and 2 for an order, the order in
    which events of one instant count. Each step is computed once per session:
    written into the next one, it would run again for every event.
    """
    ordered = F.array_max(F.transform(F.filter("events", lambda e: e["Step"] == 2), lambda e: e["At"]))
    later = F.array_sort(F.filter("events", lambda e: e["ProductId"].isNotNull() & (e["Step"] < 2)
                                  & (F.col("ordered").isNull() | (e["At"] > F.col("ordered")))))
    last_of_product = F.filter("later", lambda e, i: (e["Step"] == 0) & ~F.coalesce(
        F.get("later", i + 1)["ProductId"] == e["ProductId"], F.lit(False)))
    sessions = events
    for name, step in (("ordered", ordered), ("later", later),
                       ("ProductIds", F.transform(last_of_product, lambda e: e["ProductId"]))):
        sessions = env_mod.computed_once(sessions, name, step)
    return (sessions.where("size(ProductIds) > 0")
            .select("CustomerId", F.array_max(F.transform("events", lambda e: e["At"])).alias("LastActivity"), "ProductIds")
            .select("CustomerId", "LastActivity", (F.col("LastActivity") + F.expr("interval 30 minutes")).alias("AlertAt"),
                    "ProductIds"))


def cart_alerts_stream(spark: SparkSession, source_dir: str, paths: StreamPaths, max_files: int | None = None,
                       available_now: bool = True) -> DataFrame:
    """One alert per session that ends with products left in the cart: CustomerId, LastActivity, AlertAt, ProductIds.

    A session is a customer's cart activity and orders with breaks of 30 minutes
    at most. Its state is dropped once the alert is written; redelivered copies
    are kept once.
    """
    steps = F.create_map(*(F.lit(x) for pair in (("AddToCart", 0), ("RemoveFromCart", 1), ("OrderCreated", 2))
                           for x in pair))
    env = env_mod.of_type(envelope_stream(spark, source_dir, max_files), "AddToCart", "RemoveFromCart", "OrderCreated")
    activity = (env.select("EventTime", env_mod.customer_of(env).alias("CustomerId"),
                           F.get_json_object("Data", "$.ProductId").alias("ProductId"), steps[F.col("EventType")].alias("Step"))
                .where("CustomerId is not null and EventTime is not null"))
    sessions = (_with_clock(activity, paths).groupBy(F.session_window("EventTime", SESSION_GAP), "CustomerId")
                .agg(F.collect_set(F.struct("ProductId", F.col("EventTime").alias("At"), "Step")).alias("events")))
    query = start_append(open_products(sessions), paths.table("cart_alerts"), paths.checkpoint("cart_alerts"), available_now)
    if available_now:
        run_to_end(query)
    return read_batches(spark, paths.table("cart_alerts"), ALERT).select("CustomerId", "LastActivity", "AlertAt", "ProductIds")


def trending_lists(known: DataFrame, earlier: DataFrame, most: int) -> DataFrame:
    """The ``most`` viewed products of each hour that ends after all of ``earlier``, up to the last end in ``known``.

    Both hold (WindowEnd, product, ViewCount) for steps of five minutes; ``earlier`` is the part of
    ``known`` whose lists are written.
    """
    end = F.col("WindowStart")
    written = earlier.agg(F.coalesce(F.max("WindowEnd"), F.timestamp_seconds(F.lit(0)))).scalar()
    counts = (known.where("product is not null")
              .select(F.explode(F.expr("sequence(WindowEnd, WindowEnd + interval 55 minutes, interval 5 minutes)"))
                      .alias("WindowStart"), "product.*", "ViewCount")
              .where((end > written) & (end <= known.agg(F.max("WindowEnd")).scalar()))
              .groupBy("WindowStart", "ProductId", "ProductName").agg(F.sum("ViewCount").alias("ViewCount")))
    return rank_views(counts, most).withColumnRenamed("WindowStart", "WindowEnd")


def trending_products_stream(spark: SparkSession, source_dir: str, paths: StreamPaths, most: int = 10,
                             max_files: int | None = None, available_now: bool = True) -> DataFrame:
    """The products viewed most in the past hour, drawn up every five minutes: WindowEnd, Rank, product, ViewCount."""
    views = env_mod.product_views(envelope_stream(spark, source_dir, max_files)).select("EventTime", "ProductId", "ProductName",
                                                                                      F.lit(1).alias("view"))
    hours = _with_clock(views.where("EventTime is not null"), paths).select(
        "*", F.window("EventTime", "1 hour", "5 minutes").alias("hour"))
    # The state counts a view in the first of its twelve lists. Of the others it only
    # keeps, in one row without a product, that they are due.
    first = F.col("hour.end") <= F.col("EventTime") + F.expr("interval 5 minutes")
    counts = (hours.groupBy("hour", F.when(first, F.struct("ProductId", "ProductName")).alias("product"))
              .agg(F.count("view").alias("ViewCount")).where("ViewCount > 0")
              .select(F.col("hour.end").alias("WindowEnd"), "product", "ViewCount"))
    write, keep = batch_writer(paths.table("trending_products")), batch_writer(paths.table("trending_counts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # All counts of a window come in the batch that closes it, so lists are complete.
        earlier = read_batch(batch.sparkSession, paths.table("trending_counts"), batch_id - 1, batch.schema)
        closed = batch.persist()
        known = earlier.unionByName(closed)
        write(trending_lists(known, earlier, most), batch_id)
        keep(known.where(F.col("WindowEnd") > known.agg(F.max("WindowEnd") - F.expr("interval 1 hour")).scalar()), batch_id)
        closed.unpersist()

    query = start_foreach(counts, paths.checkpoint("trending_products"), handle, available_now=available_now)
    if available_now:
        run_to_end(query)
    return read_batches(spark, paths.table("trending_products"), TREND).select(
        "WindowEnd", "Rank", "ProductId", "ProductName", "ViewCount")
