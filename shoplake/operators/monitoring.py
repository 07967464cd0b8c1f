"""What needs a look: unusual days, stale or failing table refreshes, and the demand to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import is_blank


def _minutes(start: str, end: str):
    return (F.unix_micros(end) - F.unix_micros(start)) / 60e6


def refresh_alerts(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Alerts on scheduled table refreshes.

    * ``stale``: a gold table went over two hours without a successful run;
    * ``slow``: a run took over half an hour;
    * ``empty``: a silver table was refreshed successfully with no rows;
    * ``failing``: under 95% of a lakehouse's finished runs of a day succeeded.
    """
    table = ["Lakehouse", "TableName"]
    gold = runs.where(F.col("Layer") == "gold")
    points = (gold.groupBy(*table).agg(F.min("StartedAt").alias("first"))
              .select(*table, F.explode(F.array("first", F.lit(as_of))).alias("end"))
              .union(gold.where("Status = 'Succeeded' and FinishedAt is not null").select(*table, "FinishedAt")))
    steps = points.withColumn("start", F.lag("end").over(Window.partitionBy(*table).orderBy("end")))
    stale = (steps.withColumn("Value", _minutes("start", "end")).where("Value > 120")
             .select(F.lit("stale").alias("Alert"), *table, F.expr("start + interval 2 hours").alias("At"), "Value"))
    took = runs.withColumn("Value", _minutes("StartedAt", "FinishedAt"))
    slow = took.where("Value > 30").select(F.lit("slow"), *table, "FinishedAt", "Value")
    empty = (runs.where("Layer = 'silver' and Status = 'Succeeded' and RowsWritten = 0 and FinishedAt is not null")
             .select(F.lit("empty"), *table, "FinishedAt", F.lit(0.0)))
    share = 100 * F.avg((F.col("Status") == "Succeeded").cast("int"))
    failing = (runs.where(F.col("Status").isin("Succeeded", "Failed"))
               .groupBy("Lakehouse", F.date_trunc("day", "StartedAt").alias("day")).agg(share.alias("Value"))
               .where("Value < 95")
               .select(F.lit("failing"), "Lakehouse", F.lit(None).cast("string"), "day", "Value"))
    return stale.union(slow).union(empty).union(failing)


def order_anomalies(order_docs: DataFrame, days: int = 28, spread: float = 3.0) -> DataFrame:
    """Days whose revenue lies over ``spread`` standard deviations from the mean of the ``days`` before.

    Days without orders count as 0; a day is judged once a week of history exists.
    """
    daily = (order_docs.where("CreatedAt is not null").groupBy(F.to_date("CreatedAt").alias("Day"))
             .agg(F.sum("TotalAmount").cast("double").alias("Revenue"), F.count(F.lit(1)).alias("Orders")))
    calendar = daily.agg(F.min("Day").alias("a"), F.max("Day").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("Day"))
    # One row per calendar day, so a single window over them stays small.
    before = Window.orderBy("Day").rowsBetween(-days, -1)
    return (calendar.join(daily, "Day", "left").fillna(0, ["Revenue", "Orders"])
            .withColumns({"Expected": F.avg("Revenue").over(before), "Deviation": F.stddev("Revenue").over(before),
                          "_days": F.count(F.lit(1)).over(before)})
            .where((F.col("_days") >= 7) & (F.abs(F.col("Revenue") - F.col("Expected")) > spread * F.col("Deviation")))
            .select("Day", "Orders", "Revenue", "Expected", "Deviation"))


def demand_forecast(order_docs: DataFrame, as_of: dt.date, weeks: int = 8) -> DataFrame:
    """Units to expect of each product on each of the seven days from ``as_of``.

    The forecast is the mean of the same weekday in the ``weeks`` before, days
    without a sale counting as 0. Cancelled and refunded orders are left out.
    """
    day = F.to_date("CreatedAt")
    sold = (order_docs.where((day < F.lit(as_of)) & (day >= F.lit(as_of - dt.timedelta(weeks=weeks)))
                             & ~F.coalesce(F.col("Status").isin("Cancelled", "Refunded"), F.lit(False)))
            .select(F.weekday("CreatedAt").alias("_weekday"), F.inline("Items")).where(~is_blank("ProductId"))
            .groupBy("ProductId", "_weekday").agg((F.sum("Quantity") / weeks).alias("units")))
    by_day = sold.groupBy("ProductId").agg(F.map_from_entries(F.collect_list(F.struct("_weekday", "units"))).alias("m"))
    dates = F.array(*(F.lit(as_of + dt.timedelta(days=k)) for k in range(7)))
    return (by_day.select("ProductId", "m", F.explode(dates).alias("Day"))
            .select("ProductId", "Day", F.coalesce(F.col("m")[F.weekday("Day")], F.lit(0.0)).alias("Units")))
