"""Jobs over the raw analytics stream (``hub_messages``) read as a table.

The stream carries product views, cart events and sales records inside
message envelopes. These batch jobs unwrap the envelopes once and build the
silver sales table and the behaviour reports from it; the streaming
counterparts live in ``shoplake.streaming``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators import audience, behaviour, measures, sales, visits
from shoplake.operators.api import order_lines
from shoplake.session import apply_job_settings, run_folder
from shoplake.sources import envelopes as env_mod
from shoplake.sources.sinks import append_new, read_evolving, write_table
from shoplake.sources.tables import read_table

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
AS_OF_DATE = dt.date(2026, 7, 1)


def raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return read_table(spark, tables_dir, "hub_messages")


def stream_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed envelopes of every message (unparsable bodies dropped)."""
    return env_mod.envelopes(raw_messages(spark, tables_dir))


def run_unwrap_bus_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unwrap every message; rejected bodies are also written to a quarantine table.

    The quarantine pass only tests whether each body parses, which is cheaper
    than writing the whole unwrapped table and reading it back.
    """
    raw = raw_messages(spark, tables_dir)
    rows = env_mod.unwrap_messages(raw)
    quarantine = (raw.select("PartitionId", "SequenceNumber", "EnqueuedTime", "Body",
                             env_mod.reject_reason(F.col("Body")).alias("RejectReason"))
                     .where(F.col("RejectReason").isNotNull()))
    write_table(quarantine, run_folder(spark, "quarantine"))
    return rows


def silver_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.silver_sales(stream_envelopes(spark, tables_dir))


def run_sales_to_silver(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append orders that the silver sales table at ``target`` lacks and read it back; by default a new table."""
    path = target or run_folder(spark, "silver_sales")
    append_new(silver_sales(spark, tables_dir), path, "OrderId")
    return read_evolving(spark, path)


def run_daily_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_sales_summary(silver_sales(spark, tables_dir))


def run_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.customer_segments(silver_sales(spark, tables_dir), AS_OF_DATE)


def run_sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.sales_kpis(run_daily_sales_summary(spark, tables_dir))


def run_sales_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_by_period(silver_sales(spark, tables_dir))


def run_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.cohort_retention(silver_sales(spark, tables_dir))


def run_new_vs_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.new_vs_returning(silver_sales(spark, tables_dir))


def run_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.rfm_scores(run_customer_segments(spark, tables_dir))


def run_behaviour_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.behaviour_facts(stream_envelopes(spark, tables_dir))


def run_revenue_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.revenue_attribution(silver_sales(spark, tables_dir), run_behaviour_facts(spark, tables_dir))


def run_visit_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of all customers, ended by half an hour without an event."""
    return visits.visit_facts(stream_envelopes(spark, tables_dir), silver_sales(spark, tables_dir))


def run_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.active_customers(stream_envelopes(spark, tables_dir))


def run_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    env = stream_envelopes(spark, tables_dir)
    pid = F.get_json_object("Data", "$.ProductId").alias("ProductId")
    views = env_mod.of_type(env, "ProductView").select(pid)
    adds = env_mod.of_type(env, "AddToCart").select(pid)
    bought = F.array_distinct("Items.ProductId")
    purchases = read_table(spark, tables_dir, "order_docs").select(F.explode(bought).alias("ProductId"))
    return measures.conversion_rate(views, adds, purchases)


def run_abandoned_carts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    env = stream_envelopes(spark, tables_dir)
    adds = env_mod.cart_events(env).where(F.col("EventType") == "AddToCart")
    return behaviour.abandoned_carts(adds, env_mod.sales(env), AS_OF, 30)


def run_sales_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_settings(spark)
    return sales.sales_envelopes(read_table(spark, tables_dir, "order_docs"))


def run_product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products for each customer, from views, cart adds and order lines."""
    # Cart adds have the fields of a view that count here, so one pass reads both from the messages.
    found = env_mod.parse_payload(env_mod.of_type(stream_envelopes(spark, tables_dir), "ProductView", "AddToCart"),
                                  schemas.PRODUCT_VIEW)
    path = write_table(found.select("EventType", "CustomerId", "ProductId", "Category", "EventTime"),
                       run_folder(spark, "product_interest"))
    found = spark.read.parquet(path)
    return behaviour.recommend_products(env_mod.of_type(found, "ProductView"), env_mod.of_type(found, "AddToCart"),
                                        order_lines(read_table(spark, tables_dir, "order_docs")))


def run_active_customer_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly, monthly and trailing active customers, answered from the stored daily summaries alone."""
    path = run_folder(spark, "daily_audience")
    write_table(audience.daily_audience(stream_envelopes(spark, tables_dir)), path, mode="append")
    return audience.audience_trends(spark.read.parquet(path))
