"""Bronze, silver and gold jobs over the bronze landing table.

Each ``run_*`` function takes a session and the folder holding the shop's
Parquet tables. Jobs that must persist results (rebuilding silver, publishing
gold) write into a fresh folder under the session's shared work root and
report on what they wrote.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import api, gold, measures, raw, silver
from shoplake.session import apply_job_settings, run_folder
from shoplake.sources.sinks import publish_tables, replace_table
from shoplake.sources.tables import read_layer, read_table

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
MARCH_START, MARCH_END = dt.date(2026, 3, 1), dt.date(2026, 3, 31)


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, tables_dir, "bronze_events")


def silver_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return silver.build_silver(_bronze(spark, tables_dir))


def gold_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return gold.build_gold(silver_tables(spark, tables_dir))


def run_silver_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_orders(_bronze(spark, tables_dir))


def run_silver_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_payments(_bronze(spark, tables_dir))


def run_silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_products(_bronze(spark, tables_dir))


def run_silver_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_inventory(_bronze(spark, tables_dir))


def run_daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.daily_orders(run_silver_orders(spark, tables_dir))


def run_order_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.order_status_summary(run_silver_orders(spark, tables_dir))


def run_product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.product_performance(run_silver_products(spark, tables_dir))


def run_category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.category_performance(run_silver_products(spark, tables_dir))


def run_payment_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.payment_metrics(run_silver_payments(spark, tables_dir))


def run_daily_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.daily_payments(run_silver_payments(spark, tables_dir))


def run_inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.inventory_summary(run_silver_inventory(spark, tables_dir))


def run_customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.customer_metrics(run_silver_orders(spark, tables_dir))


def rebuild_silver(bronze: DataFrame, base: str) -> dict[str, DataFrame]:
    """Replace the four silver tables under ``base`` and return them read back."""
    return {name: replace_table(df, f"{base}/{name}") for name, df in silver.build_silver(bronze).items()}


def run_bronze_to_silver(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild silver from bronze under ``target`` (by default a new folder); report per-table quality counts."""
    bronze = _bronze(spark, tables_dir)
    written = rebuild_silver(bronze, target or run_folder(spark, "silver"))
    counts = None
    for name, df in written.items():
        part = silver.silver_quality(name, df)
        counts = part if counts is None else counts.unionByName(part)
    names = spark.createDataFrame([(n,) for n in silver.SPECS], "table_name string")
    report = (names.join(silver.bronze_quality(bronze), "table_name", "left")
                   .join(counts, "table_name", "left"))
    return report.select("table_name",
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                           for c in ("bronze_rows", "null_key_rows", "silver_rows", "null_measure_rows")])


def publish_gold(spark: SparkSession, written_silver: dict[str, DataFrame], base: str,
                 database: str | None = None) -> dict[str, str]:
    """Overwrite the eight gold tables from silver as managed tables of a gold database stored at ``base``.

    Without a ``database`` name, one is derived from the folder that holds
    ``base`` (letters, digits and underscores only).
    """
    if database is None:
        database = "gold_" + re.sub(r"[^A-Za-z0-9_]", "_", base.rstrip("/").split("/")[-2])
    return publish_tables(spark, gold.build_gold(written_silver), database, base)


def run_silver_to_gold(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild silver and publish the eight gold tables under ``target`` (by default a new folder); count their rows."""
    folder = target or run_folder(spark, "lakehouse")
    written = rebuild_silver(_bronze(spark, tables_dir), f"{folder}/silver")
    names = publish_gold(spark, written, f"{folder}/gold")
    out = None
    for name, table in names.items():
        part = spark.read.table(table).agg(F.count(F.lit(1)).alias("row_count")) \
                    .select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def run_layer_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and latest event per silver and gold table; empty silver is flagged."""
    folder = run_folder(spark, "lakehouse")
    written = rebuild_silver(_bronze(spark, tables_dir), f"{folder}/silver")
    names = publish_gold(spark, written, f"{folder}/gold")
    parts = []
    for name, df in written.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), F.max("EventTimestamp").alias("latest_event"))
                       .select(F.lit("silver").alias("layer"), F.lit(name).alias("table_name"), "row_count",
                               "latest_event"))
    for name, table in names.items():
        parts.append(spark.read.table(table).agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit("gold").alias("layer"), F.lit(name).alias("table_name"), "row_count",
                                  F.lit(None).cast("timestamp").alias("latest_event")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    alert = F.when((F.col("layer") == "silver") & (F.col("row_count") == 0), F.lit("empty"))
    return out.withColumn("alert", alert)


def run_analytics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_tables(spark, tables_dir)
    return api.analytics_summary(s["orders"], s["payments"], s["products"], s["inventory"])


def run_recent_daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.recent_daily_orders(run_silver_orders(spark, tables_dir), AS_OF, 7)


def run_recent_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.recent_daily_revenue(run_silver_payments(spark, tables_dir), AS_OF, 7)


def run_popular_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.popular_products(run_silver_inventory(spark, tables_dir), 10)


def run_period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.period_summary(run_silver_orders(spark, tables_dir), MARCH_START, MARCH_END)


def run_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return measures.leaderboards(g["product_performance"], g["inventory_summary"], g["customer_metrics"], 20)


def run_latest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.latest_events(_bronze(spark, tables_dir), 10)


def run_query_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = {"OrderId": ("$.OrderId", "string"), "CustomerId": ("$.CustomerId", "string"),
             "TotalAmount": ("$.TotalAmount", "decimal(18,2)")}
    return raw.query_raw_events(_bronze(spark, tables_dir), "OrderEvent", paths)


def run_event_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.event_type_summary(silver_tables(spark, tables_dir))


def run_fact_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_tables(spark, tables_dir)
    return measures.fact_kpis(s["orders"], s["payments"])


def run_revenue_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.revenue_kpis(run_daily_orders(spark, tables_dir))


def run_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.revenue_growth(run_daily_orders(spark, tables_dir), "day")


def run_revenue_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.revenue_to_date(run_daily_orders(spark, tables_dir), "month")


def run_payment_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.payment_kpis(run_payment_metrics(spark, tables_dir))


def run_customer_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.customer_kpis(run_customer_metrics(spark, tables_dir))


def run_top_share_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.top_share_value(run_customer_metrics(spark, tables_dir), 0.1)


def run_top_products_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_tables(spark, tables_dir)
    return measures.top_products_by_name(s["inventory"], s["products"], 10)


def run_orders_vs_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return measures.orders_vs_payments(g["daily_orders"], g["daily_payments"])


def run_products_vs_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = gold_tables(spark, tables_dir)
    return measures.products_vs_inventory(g["product_performance"], g["inventory_summary"])


def run_ltv_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.ltv_histogram(run_customer_metrics(spark, tables_dir), 100.0)


def compact(bronze: DataFrame, as_of: dt.datetime, keep_days: int, path: str) -> str:
    """Write bronze rows within retention to ``path``, range-clustered by type and time.

    Range partitioning without a fixed count lets adaptive execution size
    the output partitions (and so the files) to its advisory size, which
    turns many small input files into a few large sorted ones.
    """
    cutoff = as_of - dt.timedelta(days=keep_days)
    kept = bronze.where(F.col("Timestamp") >= F.lit(cutoff))
    clustered = kept.repartitionByRange("EventType", "Timestamp").sortWithinPartitions("EventType", "Timestamp")
    clustered.write.mode("overwrite").parquet(path)
    return path


def run_compact_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = compact(_bronze(spark, tables_dir), AS_OF, 90, run_folder(spark, "bronze_compacted"))
    return read_layer(spark, path)


FIRST_RUN_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def refresh_silver_orders(spark: SparkSession, bronze: DataFrame, path: str, first_run: bool,
                          overlap: dt.timedelta | None = None) -> None:
    """One incremental run: process bronze rows newer than the table's high-water mark and append.

    The first run (empty table) takes every row. By default the mark is
    strict (``>``), so rows at or before it that land later are not picked
    up. With ``overlap`` the run also re-reads that much before the mark and
    drops keys the table already holds (an anti join on OrderId and event
    time), which recovers late rows without duplicating old ones.
    """
    rows = bronze
    if not first_run:
        existing = read_layer(spark, path)
        mark = existing.agg(F.max("EventTimestamp")).first()[0]
        if mark is not None:
            start = mark - overlap if overlap else mark
            rows = rows.where(F.col("Timestamp") > F.lit(start))
            fresh = silver.silver_orders(rows)
            if overlap:
                fresh = fresh.join(existing.select("OrderId", "EventTimestamp"), ["OrderId", "EventTimestamp"],
                                   "left_anti")
            fresh.write.mode("append").parquet(path)
            return
    silver.silver_orders(rows).write.mode("append").parquet(path)


def run_incremental_silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = _bronze(spark, tables_dir)
    path = run_folder(spark, "silver_orders_incremental")
    refresh_silver_orders(spark, bronze.where(F.col("EventEnqueuedUtcTime") < F.lit(FIRST_RUN_CUTOFF)), path, True)
    refresh_silver_orders(spark, bronze, path, False)
    return read_layer(spark, path)
