"""Dashboard measures over the gold tables and facts.

A dashboard measure is evaluated under the filters of a visual; here it takes
an already-filtered DataFrame. All inputs are aggregated tables (one row per
day, customer or product), and each measure is one more aggregate or a join
on the table's key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import div0, mean_half_up, round_half_up, utc_day
from shoplake.operators.common import prefix_counts, top_rows, top_with_ties

DASHBOARD_SUCCESS = "Completed"
API_SUCCESS = "succeeded"


def revenue_kpis(daily: DataFrame) -> DataFrame:
    """Total revenue, total orders and the mean of the daily average order values."""
    return daily.agg(F.sum("total_revenue").cast("decimal(28,2)").alias("TotalRevenue"),
                     F.sum("total_orders").cast("bigint").alias("TotalOrders"),
                     mean_half_up("avg_order_value", 2).cast("decimal(18,2)").alias("AvgOrderValue"))


def revenue_growth(daily: DataFrame, grain: str = "day") -> DataFrame:
    """Growth against the previous calendar day or month, never the previous row.

    With ``grain="month"`` the daily rows are first summed per month. A
    period whose predecessor has no row (or zero or null revenue) gets 0.
    """
    if grain == "month":
        daily = (daily.groupBy(F.date_trunc("MONTH", "order_date").alias("order_date"))
                      .agg(F.sum("total_revenue").alias("total_revenue")))
        shift = F.expr("INTERVAL 1 MONTH")
    else:
        shift = F.expr("INTERVAL 1 DAY")
    cur = daily.select("order_date", F.col("total_revenue").cast("decimal(28,2)").alias("Revenue"))
    prev = daily.select((F.col("order_date") + shift).alias("order_date"),
                        F.col("total_revenue").cast("decimal(28,2)").alias("PreviousRevenue"))
    joined = cur.join(prev, "order_date", "left")
    r, p = F.col("Revenue").cast("double"), F.col("PreviousRevenue").cast("double")
    growth = F.when(p.isNull() | (p == 0) | r.isNull(), F.lit(0.0)).otherwise((r - p) / p)
    return joined.select("order_date", "Revenue", "PreviousRevenue", growth.alias("Growth"))


def revenue_to_date(daily: DataFrame, period: str = "month") -> DataFrame:
    """Running revenue within each calendar month (or year), one row per day."""
    bucket = F.date_trunc(period.upper(), "order_date")
    w = (Window.partitionBy(bucket).orderBy("order_date")
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("order_date", F.col("total_revenue").alias("Revenue"),
                        F.sum("total_revenue").over(w).cast("decimal(28,2)").alias("MonthToDate"))


def order_completion_rate(orders: DataFrame, completed: str = DASHBOARD_SUCCESS) -> DataFrame:
    agg = orders.agg(F.count_if(F.col("Status") == completed).alias("CompletedOrders"),
                     F.count(F.lit(1)).alias("AllOrders"))
    return agg.select("CompletedOrders", "AllOrders",
                      div0(F.col("CompletedOrders").cast("double"), "AllOrders").cast("double")
                       .alias("CompletionRate"))


def payment_kpis(payment_metrics: DataFrame, success: str = DASHBOARD_SUCCESS) -> DataFrame:
    agg = payment_metrics.agg(
        F.coalesce(F.sum(F.when(F.col("Status") == success, F.col("payment_count"))), F.lit(0))
         .cast("bigint").alias("SuccessfulPayments"),
        F.coalesce(F.sum("payment_count"), F.lit(0)).cast("bigint").alias("AllPayments"),
        F.sum("total_amount").cast("decimal(28,2)").alias("TotalVolume"))
    return agg.select("SuccessfulPayments", "AllPayments",
                      div0(F.col("SuccessfulPayments").cast("double"), "AllPayments").cast("double")
                       .alias("SuccessRate"), "TotalVolume")


def customer_kpis(customer_metrics: DataFrame) -> DataFrame:
    return customer_metrics.agg(
        F.count(F.lit(1)).alias("CustomerCount"),
        mean_half_up("lifetime_value", 2).cast("decimal(28,2)").alias("AvgLifetimeValue"))


def top_share_value(customer_metrics: DataFrame, share: float = 0.1) -> DataFrame:
    """Value held by the top ``ceil(n * share)`` customers, ties at the cut included.

    Exact and distributed: distinct values with their counts get a running
    count of larger values (``prefix_counts``); the cut is the value whose
    running range holds position k.
    """
    values = customer_metrics.select("lifetime_value").where(F.col("lifetime_value").isNotNull())
    spark = customer_metrics.sparkSession
    n = values.agg(F.count(F.lit(1))).scalar()
    k = F.ceil(n * F.lit(share))
    ranked = prefix_counts(values, "lifetime_value", descending=True)
    cut = ranked.where((F.col("before") < k) & (F.col("before") + F.col("cnt") >= k)) \
                .agg(F.max("lifetime_value")).scalar()
    top = ranked.where(F.col("lifetime_value") >= cut)
    return spark.range(1).select(
        F.coalesce(top.agg(F.sum("cnt")).scalar(), F.lit(0)).cast("bigint").alias("TopCustomers"),
        top.agg(F.sum("wsum")).scalar().cast("decimal(28,2)").alias("TopValue"),
        values.agg(F.sum("lifetime_value")).scalar().cast("decimal(28,2)").alias("TotalValue"))


def fact_kpis(orders: DataFrame, payments: DataFrame, success: str = API_SUCCESS) -> DataFrame:
    """Order count, successful revenue per order and success rate, plus the all-payments variant."""
    pay = payments.agg(
        F.coalesce(F.sum(F.when(F.col("Status") == success, F.col("Amount"))), F.lit(0)).alias("ok_rev"),
        F.count_if(F.col("Status") == success).alias("ok_n"),
        F.count(F.lit(1)).alias("all_n"),
        F.sum("Amount").alias("all_rev"))
    spark = orders.sparkSession
    base = spark.range(1).select(
        orders.agg(F.count(F.lit(1))).scalar().alias("TotalOrders"),
        pay.select("ok_rev").scalar().alias("ok_rev"), pay.select("ok_n").scalar().alias("ok_n"),
        pay.select("all_n").scalar().alias("all_n"), pay.select("all_rev").scalar().alias("all_rev"))
    return base.select(
        "TotalOrders",
        F.col("ok_rev").cast("decimal(28,2)").alias("SuccessfulRevenue"),
        F.coalesce(round_half_up(F.try_divide("ok_rev", "TotalOrders"), 2), F.lit(0))
         .cast("decimal(28,2)").alias("RevenuePerOrder"),
        div0(F.col("ok_n").cast("double"), "all_n").cast("double").alias("SuccessRate"),
        F.col("all_rev").cast("decimal(28,2)").alias("AllRevenue"),
        round_half_up(F.try_divide("all_rev", "TotalOrders"), 2).cast("decimal(28,2)").alias("AllRevenuePerOrder"))


def sales_kpis(daily_sales: DataFrame) -> DataFrame:
    """Revenue and revenue per order by date, by region and by payment method.

    One grouped aggregate with grouping sets, so the summary is read once.
    """
    day = F.date_format("Date", "yyyy-MM-dd").alias("d")
    g = (daily_sales.select(day, "Region", "PaymentMethod", "TotalRevenue", "OrderCount")
                    .groupingSets([["d"], ["Region"], ["PaymentMethod"]], "d", "Region", "PaymentMethod")
                    .agg(F.sum("TotalRevenue").alias("Revenue"), F.sum("OrderCount").alias("Orders"),
                         F.grouping_id().alias("_gid")))
    dim = (F.when(F.col("_gid") == 3, F.lit("Date")).when(F.col("_gid") == 5, F.lit("Region"))
            .otherwise(F.lit("PaymentMethod")))
    value = (F.when(F.col("_gid") == 3, F.col("d")).when(F.col("_gid") == 5, F.col("Region"))
              .otherwise(F.col("PaymentMethod")))
    return g.select(dim.alias("Dimension"), value.alias("Value"),
                    F.col("Revenue").cast("decimal(28,2)").alias("Revenue"),
                    F.col("Orders").cast("bigint").alias("Orders"),
                    round_half_up(F.try_divide("Revenue", F.nullif("Orders", F.lit(0))), 2)
                     .cast("decimal(28,2)").alias("RevenuePerOrder"))


def top_products_by_name(inventory: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Quantity sold per current product name; ranks within ``n``, ties kept."""
    # Latest event per product; among equal times the smallest name.
    latest = (products.groupBy("ProductId", "EventTimestamp").agg(F.min("ProductName").alias("ProductName"))
                      .groupBy("ProductId")
                      .agg(F.max_by("ProductName", "EventTimestamp").alias("ProductName")))
    sold = (inventory.join(latest, "ProductId")
                     .groupBy("ProductName")
                     .agg((-F.sum("QuantityChange")).cast("bigint").alias("QuantitySold")))
    return top_with_ties(sold, n, "QuantitySold").select("ProductName", "QuantitySold", "Rank")


def conversion_rate(views: DataFrame, adds: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per product: views, adds, purchases and purchases per 100 views.

    Each input holds one ``ProductId`` column per event; the three are
    stacked and counted in one grouped aggregate.
    """
    stacked = (views.select("ProductId", F.lit(1).alias("k"))
               .unionByName(adds.select("ProductId", F.lit(2).alias("k")))
               .unionByName(purchases.select("ProductId", F.lit(3).alias("k"))))
    per = (stacked.where(F.col("ProductId").isNotNull()).groupBy("ProductId")
                  .agg(F.count_if(F.col("k") == 1).alias("Views"), F.count_if(F.col("k") == 2).alias("Adds"),
                       F.count_if(F.col("k") == 3).alias("Purchases")))
    rate = F.when(F.col("Views") == 0, F.lit(0.0)).otherwise(F.col("Purchases") / F.col("Views") * 100)
    return per.select("ProductId", "Views", "Adds", "Purchases", rate.cast("double").alias("ConversionRate"))


def orders_vs_payments(daily_orders: DataFrame, daily_payments: DataFrame) -> DataFrame:
    per_day = (daily_payments.groupBy(F.col("payment_date").alias("order_date"))
                             .agg(F.sum("payment_count").cast("bigint").alias("PaymentCount"),
                                  F.sum("total_amount").cast("decimal(28,2)").alias("PaymentAmount")))
    return (daily_orders.select("order_date", "total_orders", "total_revenue")
                        .join(per_day, "order_date", "left"))


def products_vs_inventory(product_performance: DataFrame, inventory_summary: DataFrame) -> DataFrame:
    inv = inventory_summary.select("ProductId", "transaction_count", "total_quantity_change")
    return (product_performance.select("ProductId", "ProductName", "Category", "event_count", "avg_price")
                               .join(inv, "ProductId", "left"))


def ltv_histogram(customer_metrics: DataFrame, width: float = 100.0) -> DataFrame:
    w = F.lit(width).cast("decimal(18,2)")
    start = (F.floor(F.col("lifetime_value") / w) * w).cast("decimal(28,2)")
    return customer_metrics.groupBy(start.alias("BinStart")).agg(F.count(F.lit(1)).alias("Customers"))


def leaderboards(product_performance: DataFrame, inventory_summary: DataFrame,
                 customer_metrics: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` products by events, stock movers by transactions, customers by value."""
    boards = [
        ("products", product_performance.select(F.col("ProductId").alias("Key"), F.col("ProductName").alias("Label"),
                                                F.col("event_count").alias("Value"))),
        ("stock_movers", inventory_summary.select(F.col("ProductId").alias("Key"),
                                                  F.lit(None).cast("string").alias("Label"),
                                                  F.col("transaction_count").alias("Value"))),
        ("customers", customer_metrics.select(F.col("CustomerId").alias("Key"),
                                              F.lit(None).cast("string").alias("Label"),
                                              F.col("lifetime_value").alias("Value"))),
    ]
    out = None
    for name, df in boards:
        ranked = top_rows(df.withColumn("Value", F.col("Value").cast("decimal(28,2)")), n,
                          [F.desc_nulls_last("Value"), F.asc_nulls_first("Key"), F.asc_nulls_first("Label")])
        ranked = ranked.select(F.lit(name).alias("Board"), "Rank", "Key", "Label", "Value")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def event_type_summary(silver: dict[str, DataFrame]) -> DataFrame:
    """Event count and latest event time per fact type, over the four silver tables."""
    names = {"orders": "OrderEvent", "payments": "PaymentEvent", "products": "ProductEvent",
             "inventory": "InventoryEvent"}
    out = None
    for table, event_type in names.items():
        part = silver[table].select(F.lit(event_type).alias("EventType"), "EventTimestamp")
        out = part if out is None else out.unionByName(part)
    return out.groupBy("EventType").agg(F.count(F.lit(1)).alias("EventCount"),
                                        F.max("EventTimestamp").alias("LatestEvent"))


def daily_order_outcomes(order_docs: DataFrame, completed: str = "Delivered", cancelled: str = "Cancelled",
                         failed: str = "Failed") -> DataFrame:
    g = (order_docs.groupBy(utc_day("CreatedAt").alias("Date"))
                   .agg(F.count(F.lit(1)).alias("TotalOrders"),
                        F.count_if(F.col("Status") == completed).alias("CompletedOrders"),
                        F.count_if(F.col("Status") == cancelled).alias("CancelledOrders"),
                        F.count_if(F.col("Status") == failed).alias("FailedOrders"),
                        F.coalesce(F.sum(F.when(F.col("Status") == completed, F.col("TotalAmount"))), F.lit(0))
                         .cast("decimal(28,2)").alias("TotalRevenue")))
    return g.withColumn("AverageOrderValue",
                        F.coalesce(round_half_up(F.try_divide("TotalRevenue", F.nullif("CompletedOrders", F.lit(0))), 2),
                                   F.lit(0)).cast("decimal(28,2)"))
