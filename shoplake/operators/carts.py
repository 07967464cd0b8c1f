"""Shopping carts rebuilt from cart actions, and their totals.

Instead of replaying every customer's actions one by one, the final cart is
derived with aggregates: a cart is emptied by its last Clear or order, a line
by its last Remove; after that the first valid Add opens the line (and fixes
its price and name), and its quantity is the last valid Update plus the
valid Adds after it (or the sum of the valid Adds when there is no Update).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replay_carts(cart_log: DataFrame, order_docs: DataFrame) -> DataFrame:
    """Every customer's remaining cart lines after all actions and orders.

    Built from grouped aggregates joined back on their keys (no per-key
    windows), so a very active customer is pre-aggregated in every map task
    and its joins are split by adaptive skew handling.
    """
    key = F.struct(F.col("At"), F.lit(0).alias("o"), F.col("Seq"))
    clears = cart_log.where(F.col("Action") == "Clear").groupBy("CustomerId").agg(F.max(key).alias("k"))
    orders = (order_docs.groupBy("CustomerId")
                        .agg(F.max(F.struct(F.col("CreatedAt").alias("At"), F.lit(1).alias("o"),
                                            F.lit(0).cast("long").alias("Seq"))).alias("k")))
    resets = clears.unionByName(orders).groupBy("CustomerId").agg(F.max("k").alias("reset"))
    line = ["CustomerId", "ProductId"]
    acts = (cart_log.where(F.col("Action").isin("Add", "Update", "Remove") & F.col("ProductId").isNotNull())
                    .select(*line, "ProductName", "Price", "Quantity", "Action", key.alias("k"))
                    .join(resets, "CustomerId", "left")
                    .where(F.col("reset").isNull() | (F.col("k") > F.col("reset"))))
    removes = (acts.where(F.col("Action") == "Remove").groupBy(*line)
                   .agg(F.max("k").alias("last_remove")))
    live = (acts.join(removes, line, "left")
                .where(F.col("last_remove").isNull() | (F.col("k") > F.col("last_remove"))))
    valid_add = (F.col("Action") == "Add") & (F.col("Price") > 0) & (F.col("Quantity") > 0)
    valid_update = (F.col("Action") == "Update") & (F.col("Quantity") > 0)
    marks = live.groupBy(*line).agg(
        F.min(F.when(valid_add, F.col("k"))).alias("first_add"),
        F.max(F.when(valid_update, F.col("k"))).alias("last_update"),
        F.min_by(F.struct("Price", "ProductName"), F.when(valid_add, F.col("k"))).alias("first"),
        F.max_by("Quantity", F.when(valid_update, F.col("k"))).alias("update_qty"))
    # An update only counts once the line is open (at or after its first valid add).
    marks = (marks.where(F.col("first_add").isNotNull())
                  .withColumn("last_update", F.when(F.col("last_update") > F.col("first_add"),
                                                    F.col("last_update")))
                  .withColumn("update_qty", F.when(F.col("last_update").isNotNull(), F.col("update_qty"))))
    after = F.coalesce(F.col("last_update"), F.col("first_add"))
    counted = valid_add & ((F.col("k") > after) | (F.col("last_update").isNull() & (F.col("k") == after)))
    added = (live.join(marks.select(*line, "first_add", "last_update"), line)
                 .groupBy(*line).agg(F.sum(F.when(counted, F.col("Quantity"))).alias("added")))
    out = marks.join(added, line)
    qty = (F.coalesce(F.col("update_qty"), F.lit(0)) + F.coalesce(F.col("added"), F.lit(0))).cast("int")
    return out.select(*line, F.col("first.ProductName").alias("ProductName"), F.col("first.Price").alias("Price"),
                      qty.alias("Quantity"))


def cart_totals(lines: DataFrame, tax_rate: float = 0.08) -> DataFrame:
    """Subtotal, units, tax (rounded half-up), free shipping and total per cart."""
    g = lines.groupBy("CustomerId").agg(
        F.sum(F.col("Price") * F.col("Quantity")).cast("decimal(28,2)").alias("Subtotal"),
        F.sum("Quantity").cast("bigint").alias("Units"))
    tax = F.round(F.col("Subtotal") * F.lit(tax_rate).cast("decimal(4,2)"), 2).cast("decimal(28,2)")
    shipping = F.lit(0).cast("decimal(18,2)")
    return g.select("CustomerId", "Subtotal", "Units", tax.alias("Tax"), shipping.alias("Shipping"),
                    (F.col("Subtotal") + tax + shipping).cast("decimal(28,2)").alias("Total"))
