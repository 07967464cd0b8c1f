"""Payment state machine, refunds netting and per-user history.

A payment's command history is short, so it is collected per payment,
sorted by (At, Seq) and folded on the JVM with ``aggregate``: each command is
checked against the state left by the accepted commands before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import is_blank
from shoplake.operators.common import running_sum

STATE_FIELDS = ["exists", "Status", "OrderId", "UserId", "Amount", "Currency", "CompletedAt", "FailureReason",
                "CreatedAt", "Accepted", "Rejected"]


def payment_lifecycle(payment_log: DataFrame) -> DataFrame:
    """Final state of every payment with an accepted Create, plus accepted and rejected counts."""
    hist = (payment_log.groupBy("PaymentId")
                       .agg(F.sort_array(F.collect_list(F.struct(
                           "At", "Seq", "Action", "OrderId", "UserId", "Amount", "Currency", "IntentId",
                           "Reason"))).alias("h")))
    start = F.struct(F.lit(False).alias("exists"), F.lit(None).cast("string").alias("Status"),
                     F.lit(None).cast("string").alias("OrderId"), F.lit(None).cast("string").alias("UserId"),
                     F.lit(None).cast("decimal(18,2)").alias("Amount"), F.lit(None).cast("string").alias("Currency"),
                     F.lit(None).cast("timestamp").alias("CompletedAt"),
                     F.lit(None).cast("string").alias("FailureReason"),
                     F.lit(None).cast("timestamp").alias("CreatedAt"),
                     F.lit(0).cast("bigint").alias("Accepted"), F.lit(0).cast("bigint").alias("Rejected"))

    def step(s, c):
        a, st = c["Action"], s["Status"]
        ok = (F.when(a == "Create", ~s["exists"])
               .when(~s["exists"], F.lit(False))
               .when(a == "Process", (st == "Pending") & ~is_blank(c["IntentId"]))
               .when(a == "Complete", st == "Processing")
               .when(a == "Fail", ~st.isin("Completed", "Refunded") & ~is_blank(c["Reason"]))
               .when(a == "Cancel", st.isin("Pending", "Processing"))
               .when(a == "Refund", (st == "Completed") & ~is_blank(c["Reason"]))
               .otherwise(F.lit(False)))
        create = ok & (a == "Create")
        target = (F.when(a == "Create", F.lit("Pending")).when(a == "Process", F.lit("Processing"))
                   .when(a == "Complete", F.lit("Completed")).when(a == "Fail", F.lit("Failed"))
                   .when(a == "Cancel", F.lit("Cancelled")).when(a == "Refund", F.lit("Refunded")))
        return F.struct(
            (s["exists"] | create).alias("exists"),
            F.when(ok, target).otherwise(st).alias("Status"),
            F.when(create, c["OrderId"]).otherwise(s["OrderId"]).alias("OrderId"),
            F.when(create, c["UserId"]).otherwise(s["UserId"]).alias("UserId"),
            F.when(create, c["Amount"]).otherwise(s["Amount"]).alias("Amount"),
            F.when(create, F.upper(c["Currency"])).otherwise(s["Currency"]).alias("Currency"),
            F.when(ok & (a == "Complete"), c["At"]).otherwise(s["CompletedAt"]).alias("CompletedAt"),
            F.when(ok & (a == "Fail"), c["Reason"]).otherwise(s["FailureReason"]).alias("FailureReason"),
            F.when(create, c["At"]).otherwise(s["CreatedAt"]).alias("CreatedAt"),
            (s["Accepted"] + ok.cast("bigint")).alias("Accepted"),
            (s["Rejected"] + (~ok).cast("bigint")).alias("Rejected"))

    final = hist.select("PaymentId", F.aggregate("h", start, step).alias("f"),
                        F.col("h")[0]["UserId"].alias("FirstUserId"))
    return (final.where(F.col("f.exists"))
                 .select("PaymentId", *[F.col(f"f.{c}").alias(c) for c in STATE_FIELDS if c != "exists"],
                         "FirstUserId"))


def payment_states(lifecycle: DataFrame) -> DataFrame:
    """The public columns of ``payment_lifecycle``."""
    return lifecycle.select("PaymentId", "OrderId", "UserId", "Amount", "Currency", "Status", "CompletedAt",
                            "FailureReason", "Accepted", "Rejected")


def net_payments(lifecycle: DataFrame) -> DataFrame:
    """Charges minus full refunds per currency, in major and minor units."""
    charged = lifecycle.where(F.col("Status").isin("Completed", "Refunded"))
    g = charged.groupBy("Currency").agg(
        F.sum("Amount").cast("decimal(28,2)").alias("Charged"),
        F.coalesce(F.sum(F.when(F.col("Status") == "Refunded", F.col("Amount"))), F.lit(0))
         .cast("decimal(28,2)").alias("Refunded"))
    net = (F.col("Charged") - F.col("Refunded")).cast("decimal(28,2)")
    return g.select("Currency", "Charged", "Refunded", net.alias("Net"),
                    (net * 100).cast("bigint").alias("NetMinor"))


def payment_history(lifecycle: DataFrame) -> DataFrame:
    """Each user's payments, newest first, numbered per user.

    The position is 1 + the number of the user's payments that sort before
    it, from the skew-proof running sum: a very active user's payments are
    spread over several partitions instead of one numbering task.
    """
    rows = lifecycle.select(F.col("FirstUserId").alias("UserId"), "PaymentId", "CreatedAt", "Status",
                            F.lit(1).cast("long").alias("_one"))
    numbered = running_sum(rows, ["UserId"], [-F.unix_micros("CreatedAt"), F.col("PaymentId")], ["_one"])
    return numbered.select("UserId", (F.col("_one_before") + 1).cast("int").alias("Position"), "PaymentId",
                           "CreatedAt", "Status")


def reconcile_payments(orders: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Orders whose status and completed payments disagree, one row per order and issue.

    Payments are summed per order before the join, so an order meets one row.
    """
    paid = (lifecycle.where(F.col("Status") == "Completed").groupBy("OrderId")
            .agg(F.count("*").alias("Payments"), F.sum("Amount").cast("decimal(28,2)").alias("Paid")))
    both = (orders.select(F.col("Id").alias("OrderId"), "Status", "TotalAmount", F.lit(True).alias("_known"))
            .join(paid, "OrderId", "full")
            .withColumns({"Payments": F.coalesce("Payments", F.lit(0)),
                          "Paid": F.coalesce("Paid", F.lit(0)).cast("decimal(28,2)")}))
    status, payments = F.col("Status"), F.col("Payments")
    known = {
        "refund_due": status.isin("Cancelled", "Refunded") & (payments > 0),
        "not_paid": (status.isin("Confirmed", "Processing", "Shipped", "Delivered") & (F.col("TotalAmount") > 0)
                     & (payments == 0)),
        "not_confirmed": (status == "Pending") & (payments > 0),
        "paid_twice": payments > 1,
        "wrong_amount": (payments == 1) & (F.col("Paid") != F.col("TotalAmount")),
    }
    issues = F.when(F.col("_known"), F.array_compact(F.array(*[F.when(holds, F.lit(name))
                                                               for name, holds in known.items()])))
    return both.select("OrderId", F.explode(F.coalesce(issues, F.array(F.lit("unknown_order")))).alias("Issue"),
                       "Status", "TotalAmount", "Payments", "Paid")
