"""Active customers of any period, from one stored summary per day.

A summary is a sketch of the day's distinct customers. Sketches merge, so a
customer who is active on several days of a period counts once, and late
messages add a further sketch to their day instead of changing an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import utc_day
from shoplake.sources import envelopes as env_mod

# 2^14 registers: estimates within about one percent, in at most 16 KB a day.
SKETCH_SIZE = 14


def daily_audience(env: DataFrame) -> DataFrame:
    """Rows (Day, customers) with a mergeable sketch of each UTC day's distinct customers."""
    return (env.select(utc_day("EventTime").alias("Day"), env_mod.customer_of(env).alias("CustomerId"))
            .where("Day is not null and CustomerId is not null")
            .groupBy("Day").agg(F.hll_sketch_agg("CustomerId", SKETCH_SIZE).alias("customers")))


def audience_trends(daily: DataFrame, trailing: int = 30) -> DataFrame:
    """Estimated active customers per ISO week, calendar month and the ``trailing`` days up to each active day.

    ``daily`` may hold several sketches of a day.
    """
    daily = daily.groupBy("Day").agg(F.hll_union_agg("customers").alias("customers"))
    week = daily.select(F.lit("week").alias("Grain"), F.date_add(F.date_trunc("week", "Day").cast("date"), 6).alias("PeriodEnd"),
                        "customers")
    month = daily.select(F.lit("month"), F.last_day("Day"), "customers")
    ends = F.explode(F.sequence(F.col("Day"), F.date_add("Day", trailing - 1))).alias("PeriodEnd")
    days = daily.select(F.col("Day").alias("PeriodEnd"))
    running = (daily.select(ends, "customers").join(days, "PeriodEnd", "left_semi")
               .select(F.lit(f"trailing{trailing}"), "PeriodEnd", "customers"))
    return (week.union(month).union(running).groupBy("Grain", "PeriodEnd")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("EstimatedCustomers")))
