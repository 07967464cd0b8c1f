"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.common import running_sum


def bought_together(order_docs: DataFrame) -> DataFrame:
    """For each product, the products that share orders with it, most frequent first.

    An order's basket is its distinct products. OrdersTogether counts the baskets
    with both products, Confidence is their share of the product's baskets, and
    Lift compares that with the other product's share of all baskets. Each pair is
    made and counted once per basket, in one direction, and turned round afterwards.
    """
    products = F.array_sort(F.array_distinct(F.array_compact(F.col("Items.ProductId"))))
    baskets = order_docs.select(products.alias("basket")).where(F.size("basket") > 0)
    single = baskets.select(F.explode("basket").alias("ProductId")).groupBy("ProductId").agg(F.count("*").alias("baskets"))
    pairs = (baskets.where(F.size("basket") > 1).select("basket", F.posexplode("basket").alias("at", "a"))
             .select("a", F.explode(F.expr("slice(basket, at + 2, size(basket))")).alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("OrdersTogether")))
    both = pairs.select("OrdersTogether", F.explode(F.array(
        F.struct(F.col("a").alias("ProductId"), F.col("b").alias("OtherProductId")),
        F.struct(F.col("b").alias("ProductId"), F.col("a").alias("OtherProductId")))).alias("pair"))
    counted = (both.select("pair.*", "OrdersTogether").join(single, "ProductId")
               .join(single.select(F.col("ProductId").alias("OtherProductId"), F.col("baskets").alias("others")),
                     "OtherProductId"))
    ranked = running_sum(counted.withColumn("place", F.lit(1)), ["ProductId"],
                         [-F.col("OrdersTogether"), "OtherProductId"], ["place"])
    together = F.col("OrdersTogether").cast("double")
    everything = baskets.agg(F.count("*").cast("double")).scalar()
    return ranked.select(
        "ProductId", (F.col("place_before") + 1).cast("int").alias("Rank"), "OtherProductId", "OrdersTogether",
        (together / F.col("baskets")).alias("Confidence"),
        (together * everything / (F.col("baskets").cast("double") * F.col("others"))).alias("Lift"))
