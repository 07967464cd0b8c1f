"""Listings, lookups, incremental refresh overlap, bronze compaction and gold republishing."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from shoplake.operators import listing, silver
from shoplake.plans.lakehouse import refresh_silver_orders


def test_listing_pages_match_a_full_sort(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/order_docs.parquet")
    order = [F.desc("CreatedAt"), F.asc("Id")]
    full = [r.Id for r in orders.orderBy(*order).collect()]
    page = [r.Id for r in listing.list_rows(orders, order, None, 20, 15).orderBy("Position").collect()]
    assert page == full[20:35]
    assert listing.count_rows(orders, F.col("Status") == "Shipped").first()[0] == \
        orders.where(F.col("Status") == "Shipped").count()


def test_lookup_semi_and_anti_partition_the_table(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/order_docs.parquet")
    keys = spark.read.parquet(f"{sf001}/customer_docs.parquet").select(F.col("Id").alias("CustomerId"))
    hit = listing.lookup(keys, orders, ["CustomerId"]).count()
    miss = listing.lookup(keys, orders, ["CustomerId"], exists=False).count()
    assert hit + miss == orders.count()
    flags = listing.exists_flags(keys, orders, ["CustomerId"])
    assert flags.count() == keys.distinct().count()


def test_overlap_recovers_late_rows_without_duplicates(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_events.parquet")
    cutoff = F.lit(dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc))
    strict = tempfile.mkdtemp(prefix="strict-", dir="/tmp") + "/t"
    overlapped = tempfile.mkdtemp(prefix="overlap-", dir="/tmp") + "/t"
    for path, overlap in ((strict, None), (overlapped, dt.timedelta(days=30))):
        refresh_silver_orders(spark, bronze.where(F.col("EventEnqueuedUtcTime") < cutoff), path, True)
        refresh_silver_orders(spark, bronze, path, False, overlap)
    full = silver.silver_orders(bronze)
    got = spark.read.parquet(overlapped)
    assert got.count() == got.select("OrderId", "EventTimestamp").distinct().count()
    assert spark.read.parquet(strict).count() <= got.count() <= full.count()


def test_compaction_keeps_retained_rows_in_fewer_files(spark, sf001):
    import glob

    from shoplake.plans.lakehouse import compact
    from tests.compare import assert_same_rows

    source = tempfile.mkdtemp(prefix="bronze-small-", dir="/tmp") + "/bronze"
    spark.read.parquet(f"{sf001}/bronze_events.parquet").repartition(40).write.parquet(source)
    bronze = spark.read.parquet(source)
    as_of = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    out = compact(bronze, as_of, 90, tempfile.mkdtemp(prefix="compacted-", dir="/tmp") + "/bronze")
    files_in = len(glob.glob(f"{source}/*.parquet"))
    files_out = len(glob.glob(f"{out}/*.parquet"))
    assert files_out < files_in
    kept = bronze.where(F.col("Timestamp") >= F.lit(as_of - dt.timedelta(days=90)))
    assert_same_rows(spark.read.parquet(out).toPandas(), kept.toPandas())


def test_publishing_gold_twice_gives_the_same_tables(spark, sf001):
    from shoplake.plans.lakehouse import publish_gold, rebuild_silver
    from tests.compare import assert_same_rows

    folder = tempfile.mkdtemp(prefix="gold-twice-", dir="/tmp")
    written = rebuild_silver(spark.read.parquet(f"{sf001}/bronze_events.parquet"), f"{folder}/silver")
    first = publish_gold(spark, written, f"{folder}/gold")
    snapshot = {name: spark.read.table(t).toPandas() for name, t in first.items()}
    second = publish_gold(spark, written, f"{folder}/gold")
    assert first == second and len(first) == 8
    for name, table in second.items():
        assert_same_rows(spark.read.table(table).toPandas(), snapshot[name])
