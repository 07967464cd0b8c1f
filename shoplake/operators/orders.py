"""Order rules run in bulk: pricing requests, line merging, status replay,
payment requests, notifications, listings and customer erasure.

Rules that look at one order's own lines use array functions inside the row
(no shuffle). Rules that look up the catalog or other tables are joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import is_blank
from shoplake.operators.common import latest_so_far, top_rows

ORDER_STATUSES = ["Pending", "Confirmed", "Processing", "Shipped", "Delivered", "Cancelled", "Refunded"]


def price_orders(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate and price checkout requests; the first error wins.

    Request-level checks come first, then line by line: blank product,
    quantity <= 0, unknown product, inactive product. Prices come from the
    catalog. Lines are exploded once and joined to the catalog; the first
    failing line per request is a min over (line, error).
    """
    req_error = (F.when(is_blank("CustomerId"), F.lit("blank_customer_id"))
                  .when(is_blank("CustomerEmail"), F.lit("blank_email"))
                  .when(is_blank("CustomerName"), F.lit("blank_name"))
                  .when(F.coalesce(F.size("Items"), F.lit(0)) <= 0, F.lit("no_items")))
    reqs = requests.select("RequestId", "Items", req_error.alias("req_error"),
                           F.coalesce(F.size("Items"), F.lit(0)).cast("int").alias("LineCount"))
    lines = (reqs.where(F.col("req_error").isNull())
                 .select("RequestId", F.posexplode("Items").alias("pos", "l"))
                 .select("RequestId", "pos", "l.ProductId", "l.Quantity"))
    cat = catalog.select("ProductId", "Price", "IsActive", F.lit(True).alias("_known"))
    priced = lines.join(cat, "ProductId", "left")
    line_error = (F.when(is_blank("ProductId"), F.lit("blank_product"))
                   .when(F.col("Quantity").isNull() | (F.col("Quantity") <= 0), F.lit("bad_quantity"))
                   .when(F.col("_known").isNull(), F.lit("unknown_product"))
                   .when(~F.coalesce(F.col("IsActive"), F.lit(False)), F.lit("inactive_product")))
    per_req = (priced.withColumn("err", line_error).groupBy("RequestId")
                     .agg(F.min(F.when(F.col("err").isNotNull(), F.struct("pos", "err"))).alias("first"),
                          F.sum(F.col("Price") * F.col("Quantity")).alias("total")))
    out = reqs.join(per_req, "RequestId", "left")
    error = F.coalesce(F.col("req_error"), F.col("first.err"))
    accepted = error.isNull()
    return out.select("RequestId", accepted.alias("Accepted"), error.alias("Error"),
                      F.when(F.col("req_error").isNull(), F.col("first.pos")).cast("int").alias("ErrorLine"),
                      "LineCount",
                      F.when(accepted, F.col("total")).cast("decimal(28,2)").alias("TotalAmount"))


def order_totals(order_docs: DataFrame) -> DataFrame:
    """Re-derive each order's lines and total from its item list, inside the row.

    Lines with quantity <= 0 are rejected; repeated products merge into the
    first line (its price kept, quantities added).
    """
    valid = F.filter(F.coalesce("Items", F.array()), lambda x: x["Quantity"] > 0)
    products = F.array_distinct(F.transform(valid, lambda x: x["ProductId"]))
    merged = F.transform(products, lambda p: F.struct(
        F.filter(valid, lambda x: x["ProductId"].eqNullSafe(p))[0]["UnitPrice"].alias("price"),
        F.aggregate(F.filter(valid, lambda x: x["ProductId"].eqNullSafe(p)), F.lit(0).cast("bigint"),
                    lambda acc, x: acc + x["Quantity"]).alias("qty")))
    with_lines = order_docs.select(F.col("Id").alias("OrderId"), F.col("TotalAmount").alias("stored"),
                                   merged.alias("m"))
    total = F.aggregate("m", F.lit(0).cast("decimal(28,2)"),
                        lambda acc, x: (acc + x["price"] * x["qty"]).cast("decimal(28,2)"))
    units = F.aggregate("m", F.lit(0).cast("bigint"), lambda acc, x: acc + x["qty"])
    return with_lines.select("OrderId", F.size("m").cast("int").alias("LineCount"), units.alias("Units"),
                             total.alias("TotalAmount"), (total == F.col("stored")).alias("Matches"))


def order_lifecycle(order_docs: DataFrame, updates: DataFrame,
                    payment_failures: DataFrame | None = None) -> DataFrame:
    """Replay status signals per order: each order starts Pending.

    A per-order history is short, so the signals are collected per order,
    sorted by (At, Seq) and folded with ``aggregate`` on the JVM side.

    ``payment_failures`` (OrderId, At, Seq, Reason) is an opt-in extra
    signal: a failed payment cancels a Pending or Confirmed order with its
    reason, as a reservation failure does. By default it is not applied.
    """
    if payment_failures is not None:
        extra = payment_failures.select("OrderId", "At", "Seq", F.lit("PaymentFailed").alias("Kind"),
                                        F.lit(None).cast("string").alias("Status"), "Reason")
        updates = updates.select("OrderId", "At", "Seq", "Kind", "Status", "Reason").unionByName(extra)
    hist = (updates.groupBy("OrderId")
                   .agg(F.sort_array(F.collect_list(F.struct("At", "Seq", "Kind", "Status", "Reason"))).alias("h")))
    start = F.struct(F.lit("Pending").alias("s"), F.lit(None).cast("string").alias("r"), F.lit(0).alias("n"))

    def step(acc, u):
        kind = u["Kind"]
        cancels = kind.isin("ReservationFailed", "PaymentFailed") & acc["s"].isin("Pending", "Confirmed")
        new_s = (F.when((kind == "PaymentProcessed") & (acc["s"] == "Pending"), F.lit("Confirmed"))
                  .when(cancels, F.lit("Cancelled"))
                  .when(kind == "StatusUpdated", u["Status"])
                  .otherwise(acc["s"]))
        new_r = F.when(cancels, u["Reason"]).otherwise(acc["r"])
        changed = ~new_s.eqNullSafe(acc["s"])
        return F.struct(new_s.alias("s"), new_r.alias("r"), (acc["n"] + changed.cast("int")).alias("n"))

    folded = F.aggregate(F.coalesce("h", F.array().cast(hist.schema["h"].dataType)), start, step)
    joined = order_docs.select(F.col("Id").alias("OrderId")).join(hist, "OrderId", "left")
    return joined.select("OrderId", folded["s"].alias("Status"), folded["r"].alias("CancellationReason"),
                         folded["n"].cast("int").alias("Changes"))


def payment_requests(order_docs: DataFrame, currency: str = "USD") -> DataFrame:
    cur = F.upper(F.trim(F.lit(currency)))
    reason = (F.when(is_blank("Id"), F.lit("blank_order_id"))
               .when(is_blank("CustomerId"), F.lit("blank_user_id"))
               .when(F.col("TotalAmount") < 0, F.lit("negative_amount"))
               .when(F.length(cur) != 3, F.lit("bad_currency")))
    return order_docs.select(F.col("Id").alias("OrderId"), F.col("CustomerId").alias("UserId"),
                             F.col("TotalAmount").alias("Amount"), cur.alias("Currency"),
                             F.when(reason.isNull(), F.lit("Pending")).otherwise(F.lit("Rejected")).alias("Status"),
                             reason.alias("Reason"))


NOTIFICATIONS = {
    "order": ("ORDER_CONFIRMATION", "Order Confirmation"),
    "success": ("PAYMENT_SUCCESS", "Payment Successful"),
    "failure": ("PAYMENT_FAILED", "Payment Failed"),
}


def notification_outbox(order_docs: DataFrame, payment_log: DataFrame) -> DataFrame:
    """One pending notification per created order, completed payment and failed payment."""
    def note(df, kind, order_col, recipient_col, time_col):
        typ, subject = NOTIFICATIONS[kind]
        return df.select(F.lit(typ).alias("Type"), F.col(order_col).alias("OrderId"),
                         F.col(recipient_col).alias("Recipient"),
                         F.concat(F.lit(subject + " - Order #"), F.col(order_col)).alias("Subject"),
                         F.lit("PENDING").alias("Status"), F.col(time_col).alias("CreatedAt"))
    return (note(order_docs, "order", "Id", "CustomerId", "CreatedAt")
            .unionByName(note(payment_log.where(F.col("Action") == "Complete"), "success", "OrderId", "UserId", "At"))
            .unionByName(note(payment_log.where(F.col("Action") == "Fail"), "failure", "OrderId", "UserId", "At")))


def orphan_orders(order_docs: DataFrame, customers: DataFrame) -> DataFrame:
    return (order_docs.select("Id", "CustomerId", "CreatedAt")
                      .join(customers.select(F.col("Id").alias("CustomerId")), "CustomerId", "left_anti")
                      .select("Id", "CustomerId", "CreatedAt"))


def erase_customers(order_docs: DataFrame, customers: DataFrame, listed: DataFrame,
                    pii: tuple[str, ...] = ("CustomerEmail", "CustomerName", "Notes")) -> tuple[DataFrame, DataFrame]:
    """Orders with personal fields of listed customers nulled, and the customers without them."""
    ids = listed.select(F.col("Id").alias("CustomerId"), F.lit(True).alias("_erase")).distinct()
    orders = order_docs.join(ids, "CustomerId", "left")
    erased = orders.select(*[F.when(F.col("_erase"), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
                             if c in pii else F.col(c) for c in order_docs.columns])
    kept_customers = customers.join(listed.select("Id"), "Id", "left_anti")
    return erased, kept_customers


def product_sales(lines: DataFrame, grain: str = "month") -> DataFrame:
    """Orders, units, revenue and distinct customers per product and calendar period."""
    period = F.to_date(F.date_trunc(grain.upper(), "CreatedAt"))
    return (lines.groupBy("ProductId", period.alias("PeriodStart"))
                 .agg(F.count_distinct("Id").alias("TotalOrders"),
                      F.sum("Quantity").cast("bigint").alias("TotalQuantitySold"),
                      F.sum("TotalPrice").cast("decimal(28,2)").alias("TotalRevenue"),
                      F.count_distinct("CustomerId").alias("UniqueCustomers")))


def _listing_filter(order_docs: DataFrame, customer, status, start: dt.date | None, end: dt.date | None):
    rows = order_docs
    if customer is not None:
        rows = rows.where(F.col("CustomerId") == customer)
    if status is not None:
        rows = rows.where(F.col("Status") == status)
    if start is not None:
        rows = rows.where(F.col("CreatedAt") >= F.lit(dt.datetime(start.year, start.month, start.day,
                                                                  tzinfo=dt.timezone.utc)))
    if end is not None:
        nxt = end + dt.timedelta(days=1)
        rows = rows.where(F.col("CreatedAt") < F.lit(dt.datetime(nxt.year, nxt.month, nxt.day,
                                                                 tzinfo=dt.timezone.utc)))
    return rows


def check_paging(page: int, size: int, start: dt.date | None = None, end: dt.date | None = None) -> None:
    if page < 1:
        raise ValueError("page must be at least 1")
    if not 1 <= size <= 100:
        raise ValueError("size must be between 1 and 100")
    if start is not None and end is not None and start > end:
        raise ValueError("start must not be after end")


def list_orders(order_docs: DataFrame, customer=None, status=None, start: dt.date | None = None,
                end: dt.date | None = None, page: int = 1, size: int = 10) -> DataFrame:
    """Filtered orders, newest first, one page of them with their positions."""
    check_paging(page, size, start, end)
    rows = _listing_filter(order_docs, customer, status, start, end) \
        .select("Id", "CustomerId", "Status", "TotalAmount", "CreatedAt")
    ranked = top_rows(rows, page * size, [F.desc("CreatedAt"), F.asc("Id")], "Position")
    return ranked.where(F.col("Position") > (page - 1) * size) \
                 .select("Position", "Id", "CustomerId", "Status", "TotalAmount", "CreatedAt")


def page_info(order_docs: DataFrame, customer=None, status=None, start: dt.date | None = None,
              end: dt.date | None = None, page: int = 1, size: int = 10) -> DataFrame:
    check_paging(page, size, start, end)
    rows = _listing_filter(order_docs, customer, status, start, end)
    agg = rows.agg(F.count(F.lit(1)).alias("TotalCount"))
    pages = F.ceil(F.col("TotalCount") / F.lit(size)).cast("bigint")
    return agg.select("TotalCount", pages.alias("TotalPages"), F.lit(page > 1).alias("HasPrevious"),
                      (F.lit(page) < pages).alias("HasNext"))


def compensation_metrics(order_docs: DataFrame, updates: DataFrame, movements: DataFrame) -> DataFrame:
    """How often and how fast failed reservations are compensated.

    An order needs compensation when a ReservationFailed signal arrives for it:
    CompensationRate is the share of such orders. Some of them had items
    reserved already (a stock Reserve): PartialSuccessRate is their share of
    the failed ones. Their stock is restored by a Release at or after the
    failure: RestorationRate is the share of them that have one, and latency is
    the time in seconds from the failure to the first such Release.
    """
    failed = updates.where(F.col("Kind") == "ReservationFailed").groupBy("OrderId").agg(F.min("At").alias("failed_at"))
    failed = order_docs.select(F.col("Id").alias("OrderId")).join(failed, "OrderId", "left")
    stock = (movements.where(F.col("Kind").isin("Reserve", "Release"))
             .select("OrderId", "Kind", F.col("At").alias("moved_at")))
    per_order = (failed.join(stock, "OrderId", "left").groupBy("OrderId", "failed_at")
                 .agg(F.bool_or(F.col("Kind") == "Reserve").alias("reserved"),
                      F.min(F.when((F.col("Kind") == "Release") & (F.col("moved_at") >= F.col("failed_at")),
                                   F.col("moved_at"))).alias("restored_at")))
    needed = F.col("failed_at").isNotNull()
    partial = needed & F.coalesce("reserved", F.lit(False))
    restored = partial & F.col("restored_at").isNotNull()
    latency = F.when(restored, F.unix_micros("restored_at") - F.unix_micros("failed_at")) / 1e6
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(whole, F.lit(0)), F.lit(0.0))
    return per_order.agg(F.count(F.lit(1)).alias("Orders"), F.count_if(needed).alias("CompensatedOrders"),
                         F.avg(latency).alias("MeanLatencySeconds"), F.max(latency).alias("MaxLatencySeconds"),
                         F.count_if(partial).alias("_partial"), F.count_if(restored).alias("_restored")).select(
        "Orders", "CompensatedOrders", share("CompensatedOrders", "Orders").alias("CompensationRate"),
        "MeanLatencySeconds", "MaxLatencySeconds", share("_partial", "CompensatedOrders").alias("PartialSuccessRate"),
        share("_restored", "_partial").alias("RestorationRate"))


def order_line_facts(docs: DataFrame, history: DataFrame) -> DataFrame:
    """Every order line with the product version (a row of ``history``) that held when it was ordered.

    Versions and lines share one time line per product, on which a line takes
    the latest version at or before it, unless that one had ended.
    """
    lines = docs.select(F.col("Id").alias("OrderId"), "CustomerId", F.col("CreatedAt").alias("OrderedAt"),
                        F.posexplode("Items").alias("Line", "item"))
    lines = lines.select("OrderId", "Line", "CustomerId", "OrderedAt", "item.ProductId", "item.Quantity",
                         "item.UnitPrice", "item.TotalPrice")
    versions = history.select("ProductId", F.col("ValidFrom").alias("OrderedAt"),
                              F.struct("ValidFrom", "ValidTo", "Name", "Category", "Price").alias("version"))
    line_up = lines.unionByName(versions, allowMissingColumns=True)
    dated = latest_so_far(line_up, ["ProductId"], ["OrderedAt", F.col("Line").isNotNull()], ["version"], suffix="_then")
    holds = F.col("version_then.ValidTo").isNull() | (F.col("version_then.ValidTo") > F.col("OrderedAt"))
    then = {"VersionFrom": "ValidFrom", "ProductName": "Name", "Category": "Category", "ListPrice": "Price"}
    return dated.where("Line is not null").select(
        *lines.columns, *[F.when(holds, F.col("version_then")[field]).alias(name) for name, field in then.items()])
