"""Silver to gold: the eight dashboard tables.

Every table is one grouped aggregate (partial aggregation before the shuffle,
so hot keys are pre-combined per task). Averages of money are rounded half-up
to cents; sums of money widen to ``decimal(28,2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import avg_exact, mean_half_up, utc_day_start


def _avg_money(c: str) -> F.Column:
    return mean_half_up(c, 2).cast("decimal(18,2)")


def daily_orders(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(utc_day_start("EventTimestamp").alias("order_date"))
                  .agg(F.count(F.lit(1)).alias("total_orders"),
                       F.sum("TotalAmount").alias("total_revenue"),
                       _avg_money("TotalAmount").alias("avg_order_value"),
                       F.sum("ItemCount").cast("bigint").alias("total_items"),
                       avg_exact("ItemCount", 2).cast("double").alias("avg_items_per_order")))


def order_status_summary(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("Status")
                  .agg(F.count(F.lit(1)).alias("order_count"),
                       F.sum("TotalAmount").alias("total_amount"),
                       _avg_money("TotalAmount").alias("avg_amount")))


def product_performance(products: DataFrame) -> DataFrame:
    return (products.groupBy("ProductId", "ProductName", "Category")
                    .agg(F.count(F.lit(1)).alias("event_count"),
                         _avg_money("Price").alias("avg_price"),
                         F.min("Price").alias("min_price"),
                         F.max("Price").alias("max_price")))


def category_performance(products: DataFrame) -> DataFrame:
    return (products.groupBy("Category")
                    .agg(F.count("ProductId").alias("product_count"),
                         _avg_money("Price").alias("avg_price")))


def payment_metrics(payments: DataFrame) -> DataFrame:
    return (payments.groupBy("Status", "PaymentMethod")
                    .agg(F.count(F.lit(1)).alias("payment_count"),
                         F.sum("Amount").alias("total_amount"),
                         _avg_money("Amount").alias("avg_amount")))


def daily_payments(payments: DataFrame) -> DataFrame:
    return (payments.groupBy(utc_day_start("EventTimestamp").alias("payment_date"), "Status")
                    .agg(F.count(F.lit(1)).alias("payment_count"),
                         F.sum("Amount").alias("total_amount")))


def inventory_summary(inventory: DataFrame) -> DataFrame:
    return (inventory.groupBy("ProductId")
                     .agg(F.count(F.lit(1)).alias("transaction_count"),
                          F.sum("QuantityChange").cast("bigint").alias("total_quantity_change"),
                          avg_exact("QuantityAfter", 2).cast("double").alias("avg_quantity_after"),
                          F.min("QuantityAfter").alias("min_quantity"),
                          F.max("QuantityAfter").alias("max_quantity")))


def customer_metrics(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("CustomerId")
                  .agg(F.count(F.lit(1)).alias("total_orders"),
                       F.sum("TotalAmount").alias("lifetime_value"),
                       _avg_money("TotalAmount").alias("avg_order_value"),
                       F.sum("ItemCount").cast("bigint").alias("total_items_purchased")))


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight gold tables from the four silver tables, keyed by table name."""
    o, p, pr, inv = silver["orders"], silver["payments"], silver["products"], silver["inventory"]
    return {
        "daily_orders": daily_orders(o),
        "order_status_summary": order_status_summary(o),
        "product_performance": product_performance(pr),
        "category_performance": category_performance(pr),
        "payment_metrics": payment_metrics(p),
        "daily_payments": daily_payments(p),
        "inventory_summary": inventory_summary(inv),
        "customer_metrics": customer_metrics(o),
    }
