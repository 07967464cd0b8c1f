"""Warehouse stock: status lists, reservations, the guarded ledger and allocation.

The ledger's guards (a reservation needs enough available stock, a release
enough reserved stock, ...) make each movement depend on the accepted ones
before it, so it is the one place with a sequential fold. Movements are range
partitioned by product and time, sorted within partitions (external sort, spills
to disk) and folded by a pandas iterator that keeps only the current product's
balances. A busy product takes many partitions, which are folded at the same
time from assumed balances and again where these prove wrong.

All-or-nothing allocation couples products across requests; blocks of requests are
decided at the same time in the same manner (see ``allocate_orders``).
"""

from __future__ import annotations

import datetime as dt
import sys
from functools import partial
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import is_blank
from shoplake.operators.common import running_sum
from shoplake.session import ensure_checkpoint_dir


# The ledger fold and the allocation of a block run as pandas functions inside
# tasks. Shipping this module's functions by value lets executors run them
# without the package installed on every node.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_available(items: DataFrame) -> DataFrame:
    return items.withColumn("AvailableQuantity", F.col("QuantityOnHand") - F.col("QuantityReserved"))


def inventory_status(items: DataFrame) -> DataFrame:
    """Stock list with available quantity and a low-stock flag, sorted by product name."""
    rows = with_available(items)
    return (rows.select("ProductId", "ProductName", "QuantityOnHand", "QuantityReserved", "AvailableQuantity",
                        (F.col("AvailableQuantity") <= F.col("ReorderLevel")).alias("IsLowStock"))
                .orderBy("ProductName", "ProductId"))


def stock_level(available: F.Column, on_hand: F.Column) -> F.Column:
    """'out' when nothing is on hand, 'low' for 1..10 available, 'normal' above 10.

    Fully reserved stock (nothing available, some on hand) is in no bucket.
    """
    return (F.when(on_hand == 0, F.lit("out")).when((available > 0) & (available <= 10), F.lit("low"))
             .when(available > 10, F.lit("normal")))


def reorder_plan(items: DataFrame, forecast: DataFrame) -> DataFrame:
    """Stock items that expected sales bring to their reorder level, with the units to buy.

    ``forecast`` (ProductId, Units) may hold several rows per product, such as one
    per day. Stock is bought in lots of ReorderQuantity, as many as lift the rest
    above the level; without a positive lot the units are null.
    """
    demand = forecast.groupBy("ProductId").agg(F.sum("Units").alias("ForecastUnits"))
    left = F.col("Available") - F.col("ForecastUnits")
    lots = F.floor((F.col("ReorderLevel") - left) / F.when(F.col("ReorderQuantity") > 0, F.col("ReorderQuantity"))) + 1
    return (items.withColumn("Available", F.col("QuantityOnHand") - F.col("QuantityReserved"))
            .join(demand, "ProductId", "left").fillna(0.0, ["ForecastUnits"]).where(left <= F.col("ReorderLevel"))
            .select("Id", "ProductId", "Available", "ForecastUnits",
                    (lots * F.col("ReorderQuantity")).cast("long").alias("OrderUnits")))


def filter_stock(items: DataFrame, text: str = "", level: str | None = None) -> DataFrame:
    rows = with_available(items)
    if text:
        rows = rows.where(F.lower("ProductName").contains(text.lower()))
    if level:
        rows = rows.where(stock_level(F.col("AvailableQuantity"), F.col("QuantityOnHand")) == level)
    return rows.select("ProductId", "ProductName", "QuantityOnHand", "AvailableQuantity")


def overdue_reservations(movements: DataFrame, as_of: dt.datetime, hold_minutes: int = 30) -> DataFrame:
    """Reserve rows with no later Fulfil or Release of the same order and product, past expiry."""
    closes = (movements.where(F.col("Kind").isin("Fulfil", "Release") & F.col("OrderId").isNotNull())
                       .groupBy("OrderId", "ProductId").agg(F.max("At").alias("closed_at")))
    reserves = movements.where(F.col("Kind") == "Reserve")
    j = reserves.join(closes, ["OrderId", "ProductId"], "left")
    expires = F.col("At") + F.expr(f"INTERVAL {hold_minutes} MINUTES")
    open_ = F.col("closed_at").isNull() | (F.col("closed_at") < F.col("At"))
    return (j.where(open_ & (expires < F.lit(as_of)))
             .select("MovementId", "OrderId", "ProductId", "Quantity", expires.alias("ExpiresAt")))


def fulfil_reservations(movements: DataFrame, payment_log: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reservations marked fulfilled by their order's first processed payment, and the updated items."""
    paid = (payment_log.where(F.col("Action") == "Complete").groupBy("OrderId")
                       .agg(F.min(F.struct("At", "Seq")).alias("p")))
    reserves = movements.where(F.col("Kind") == "Reserve").select("MovementId", "OrderId", "ProductId", "Quantity")
    known = items.select("ProductId", F.lit(True).alias("_known")).distinct()
    j = reserves.join(paid, "OrderId", "left").join(known, "ProductId", "left")
    fulfilled = F.col("p").isNotNull()
    out = j.select("MovementId", "OrderId", "ProductId", "Quantity",
                   F.when(fulfilled, F.lit("Fulfilled")).otherwise(F.lit("Reserved")).alias("Status"),
                   F.col("p.At").alias("FulfilledAt"),
                   (fulfilled & F.col("_known").isNull()).alias("Skipped"))
    moved = (out.where((F.col("Status") == "Fulfilled") & ~F.col("Skipped")).groupBy("ProductId")
                .agg(F.sum("Quantity").alias("_q")))
    updated = (items.join(moved, "ProductId", "left")
                    .withColumn("QuantityOnHand", (F.col("QuantityOnHand") - F.coalesce("_q", F.lit(0))).cast("int"))
                    .withColumn("QuantityReserved", (F.col("QuantityReserved") - F.coalesce("_q", F.lit(0)))
                                .cast("int"))
                    .drop("_q"))
    return out, updated


LEDGER_LOG = T.StructType([
    T.StructField("MovementId", T.LongType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("Kind", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("At", T.TimestampType()),
    T.StructField("Accepted", T.BooleanType()),
    T.StructField("RejectReason", T.StringType()),
    T.StructField("OnHandAfter", T.LongType()),
    T.StructField("ReservedAfter", T.LongType()),
])

MAX_REASON_LENGTH = 500


def _check(kind: str, q, on: int, res: int, reason) -> str | None:
    """Why a movement is refused given the current balances, or None when it applies."""
    if q is None or pd.isna(q):
        return "invalid_quantity"
    avail = on - res
    if kind == "Reserve":
        return None if 0 < q <= avail else ("invalid_quantity" if q <= 0 else "insufficient_available")
    if kind in ("Release", "Fulfil"):
        return None if 0 < q <= res else ("invalid_quantity" if q <= 0 else "insufficient_reserved")
    if kind == "Restock":
        return None if q > 0 else "invalid_quantity"
    if kind == "Adjust":
        if q == 0:
            return "invalid_quantity"
        if reason is None or (isinstance(reason, float) and pd.isna(reason)) or not str(reason).strip():
            return "missing_reason"
        if len(reason) > MAX_REASON_LENGTH:
            return "reason_too_long"
        if q < 0 and -q > avail:
            return "insufficient_available"
        return None
    return "unknown_kind"


def _fold_ledger(batches, carried):
    """Outcome of each movement; ``carried`` holds the balances with which a partition's first product goes on."""
    current, on, res, first = None, 0, 0, True
    for pdf in batches:
        accepted, reasons, on_after, res_after = [], [], [], []
        for pid, kind, q, reason, has_item, open_on, open_res, part in zip(
                pdf["ProductId"], pdf["Kind"], pdf["Quantity"], pdf["Reason"], pdf["HasItem"],
                pdf["OpenOnHand"], pdf["OpenReserved"], pdf["Part"]):
            if first or pid != current:
                current = pid
                on, res = (int(open_on), int(open_res)) if has_item else (0, 0)
                if first:
                    on, res = carried.get(part, (on, res))
                first = False
            if not has_item:
                accepted.append(False)
                reasons.append("unknown_product")
                on_after.append(None)
                res_after.append(None)
                continue
            why = _check(kind, q, on, res, reason)
            if why is None:
                q = int(q)
                if kind == "Reserve":
                    res += q
                elif kind == "Release":
                    res -= q
                elif kind == "Fulfil":
                    on, res = on - q, res - q
                else:
                    on += q
            accepted.append(why is None)
            reasons.append(why)
            on_after.append(on)
            res_after.append(res)
        yield pd.DataFrame({
            "MovementId": pdf["MovementId"], "ProductId": pdf["ProductId"], "Kind": pdf["Kind"],
            "Quantity": pdf["Quantity"], "At": pdf["At"], "Accepted": accepted, "RejectReason": reasons,
            "OnHandAfter": pd.array(on_after, dtype="Int64"), "ReservedAfter": pd.array(res_after, dtype="Int64")})


_PART_ENDS = ("Part int, FirstProduct string, LastProduct string, OpenOnHand long, OpenReserved long, "
              "OnHandAfter long, ReservedAfter long")


def _part_ends(batches, carried):
    """One row for a partition: its first and last product, the first one's opening and the last one's closing balances."""
    opening, last = None, None

    def watched():
        nonlocal opening
        for pdf in batches:
            if opening is None and len(pdf):
                row = pdf.iloc[0]
                balances = (row.OpenOnHand, row.OpenReserved) if row.HasItem else (None, None)
                opening = (row.Part, row.ProductId, *carried.get(row.Part, balances))
            yield pdf

    for log in _fold_ledger(watched(), carried):
        if len(log):
            last = log.iloc[-1]
    if last is not None:
        part, product, on, res = opening
        known = not pd.isna(last.OnHandAfter)
        yield pd.DataFrame({
            "Part": [part], "FirstProduct": [product], "LastProduct": [last.ProductId],
            "OpenOnHand": pd.array([on], "Int64"), "OpenReserved": pd.array([res], "Int64"),
            "OnHandAfter": pd.array([last.OnHandAfter if known else None], "Int64"),
            "ReservedAfter": pd.array([last.ReservedAfter if known else None], "Int64")})


def _carried_balances(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """Balances with which partitions go on with the product that the partition before ends with.

    Each partition is folded from assumed balances. What it changed is then added
    up along the partitions, and those that had assumed something else are folded
    again. Where the guards decide as before, the change stays the same, so a well
    stocked product is settled at once; every round settles one more partition at least.
    """
    carried, ends, again = {}, {}, None
    while again is None or again:
        wanted = rows if again is None else rows.where(F.col("Part").isin(again))
        ends |= {end.Part: end for end in wanted.mapInPandas(partial(_part_ends, carried=carried), _PART_ENDS).collect()}
        carried, product, balances = {}, None, None
        for part, end in sorted(ends.items()):
            opening = (end.OpenOnHand, end.OpenReserved)
            if balances is not None and end.FirstProduct == product:
                carried[part] = balances
            product, known = end.LastProduct, end.OnHandAfter is not None
            balances = (end.OnHandAfter, end.ReservedAfter) if known else None
            if known and part in carried and end.FirstProduct == product:
                balances = tuple(now + after - before for now, after, before in zip(carried[part], balances, opening))
        again = [part for part, start in carried.items() if start != (ends[part].OpenOnHand, ends[part].OpenReserved)]
    return carried


def ledger_log(items: DataFrame, movements: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every movement with its outcome and the balances after it, in (At, MovementId) order per product.

    Movements are spread by product and time, so a busy product takes many partitions.
    """
    ensure_checkpoint_dir(items.sparkSession)
    opening = items.groupBy("ProductId").agg(F.sum("QuantityOnHand").alias("OpenOnHand"),
                                             F.sum("QuantityReserved").alias("OpenReserved"))
    order = ["ProductId", "At", "MovementId"]
    joined = (movements.select("MovementId", "ProductId", "Kind", "Quantity", "Reason", "At")
              .join(opening, "ProductId", "left").withColumn("HasItem", F.col("OpenOnHand").isNotNull()))
    spread = joined.repartitionByRange(partitions, *order) if partitions else joined.repartitionByRange(*order)
    rows = spread.sortWithinPartitions(*order).withColumn("Part", F.spark_partition_id()).checkpoint()
    return rows.mapInPandas(partial(_fold_ledger, carried=_carried_balances(rows)), LEDGER_LOG)


def inventory_ledger(items: DataFrame, log: DataFrame) -> DataFrame:
    """Final balances and accepted/rejected counts per inventory item from the movement log."""
    per = log.groupBy("ProductId").agg(
        F.max_by(F.struct("OnHandAfter", "ReservedAfter"), F.struct("At", "MovementId")).alias("last"),
        F.count_if("Accepted").alias("Accepted"), F.count_if(~F.col("Accepted")).alias("Rejected"))
    j = items.select("ProductId", "QuantityOnHand", "QuantityReserved").join(per, "ProductId", "left")
    return j.select("ProductId",
                    F.coalesce(F.col("last.OnHandAfter"), F.col("QuantityOnHand")).cast("int").alias("QuantityOnHand"),
                    F.coalesce(F.col("last.ReservedAfter"), F.col("QuantityReserved")).cast("int")
                     .alias("QuantityReserved"),
                    F.coalesce("Accepted", F.lit(0)).cast("bigint").alias("Accepted"),
                    F.coalesce("Rejected", F.lit(0)).cast("bigint").alias("Rejected"))


def daily_stock_history(items: DataFrame, log: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each item's stock on every UTC day from ``first`` to ``last``, from the ledger's ``log``.

    Balances are those after the day's last movement, or of the day before if it
    had none. Accepted receipts, shipments and corrections are summed per day.
    """
    eve = first - dt.timedelta(days=1)

    def moved(kind: str) -> F.Column:
        return F.sum(F.when(F.col("Accepted") & (F.col("Kind") == kind), F.col("Quantity"))).alias(kind)

    # Everything before the first day counts as of its eve.
    per_day = (log.where(F.to_date("At") <= F.lit(last))
               .groupBy("ProductId", F.greatest(F.to_date("At"), F.lit(eve)).alias("Day"))
               .agg(F.max_by(F.struct("OnHandAfter", "ReservedAfter"), F.struct("At", "MovementId")).alias("closing"),
                    moved("Restock"), moved("Fulfil"), moved("Adjust")))
    days = items.select("ProductId", "QuantityOnHand", "QuantityReserved",
                        F.explode(F.sequence(F.lit(eve), F.lit(last))).alias("Day"))
    latest = F.last("closing", ignorenulls=True).over(Window.partitionBy("ProductId").orderBy("Day"))
    filled = days.join(per_day, ["ProductId", "Day"], "left").withColumn("closing", latest)
    on_hand = F.coalesce("closing.OnHandAfter", "QuantityOnHand")
    reserved = F.coalesce("closing.ReservedAfter", "QuantityReserved")
    return filled.where(F.col("Day") >= F.lit(first)).select(
        "ProductId", "Day", on_hand.cast("int").alias("OnHand"), reserved.cast("int").alias("Reserved"),
        *[F.coalesce(kind, F.lit(0)).cast("bigint").alias(name)
          for kind, name in (("Restock", "Received"), ("Fulfil", "Shipped"), ("Adjust", "Adjusted"))],
        (on_hand <= reserved).alias("SoldOut"))


def inventory_turnover(items: DataFrame, log: DataFrame, balances: DataFrame) -> DataFrame:
    fulfilled = (log.where(F.col("Accepted") & (F.col("Kind") == "Fulfil")).groupBy("ProductId")
                    .agg(F.sum("Quantity").cast("bigint").alias("UnitsFulfilled")))
    j = (items.select("ProductId", F.col("QuantityOnHand").alias("OpeningOnHand"))
              .join(balances.select("ProductId", F.col("QuantityOnHand").alias("ClosingOnHand")), "ProductId")
              .join(fulfilled, "ProductId", "left"))
    mean = (F.col("OpeningOnHand") + F.col("ClosingOnHand")) / 2
    units = F.coalesce("UnitsFulfilled", F.lit(0)).cast("bigint")
    return j.select("ProductId", units.alias("UnitsFulfilled"), "OpeningOnHand", "ClosingOnHand",
                    F.when(mean != 0, units / mean).cast("double").alias("Turnover"))


# Demand rows that one task decides in order, about.
_BLOCK_ROWS = 50_000


def _reserve(block: pd.DataFrame) -> pd.DataFrame:
    """Decides a block's requests one after another; each takes all its stock or none."""
    block = block.sort_values("RequestId")
    left = dict(zip(block["ProductId"], block["opening"]))
    accepted = []
    for _, rows in groupby(zip(block["RequestId"], block["ProductId"], block["demand"]), itemgetter(0)):
        wanted = [(product, units) for _, product, units in rows]
        fits = all(units <= left[product] for product, units in wanted)
        if fits:
            for product, units in wanted:
                left[product] -= units
        accepted += [fits] * len(wanted)
    return block[["block", "RequestId", "ProductId", "demand"]].assign(accepted=accepted)


def _short_requests(demand: DataFrame, blocks: int | None) -> DataFrame:
    """RequestIds of ``demand`` (RequestId, ProductId, demand, opening) that do not find all their stock.

    Requests are cut into blocks by RequestId, which are decided at the same time
    from the stock that each is assumed to find. What the blocks took is then
    added up, and those that had assumed something else are decided again. The
    first of them finds its true stock, so every round settles one more block at
    least; where decisions stay the same, later blocks are settled with it.
    """
    blocks = blocks or demand.count() // _BLOCK_ROWS + 1
    rows = demand.repartitionByRange(blocks, "RequestId").withColumn("block", F.spark_partition_id()).checkpoint()

    def decided(some: DataFrame, stock: DataFrame) -> DataFrame:
        return (some.drop("opening").join(stock.select("block", "ProductId", "opening"), ["block", "ProductId"])
                .groupBy("block").applyInPandas(
                    _reserve, "block int, RequestId long, ProductId string, demand long, accepted boolean"))

    earlier = Window.partitionBy("ProductId").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # More than a block asks for makes no difference to it, nor does a stock below zero.
    finds = F.greatest(F.lit(0), F.least("asked", F.col("total") - F.coalesce(F.sum("used").over(earlier), F.lit(0))))
    stock = (rows.groupBy("block", "ProductId").agg(F.sum("demand").alias("asked"), F.max("opening").alias("total"))
             .select("*", F.col("asked").alias("used"), F.lit(None).cast("long").alias("opening")))
    while True:
        stock = stock.withColumnRenamed("opening", "assumed").withColumn("opening", finds).checkpoint()
        again = [row.block for row in stock.where("not assumed <=> opening").select("block").distinct().collect()]
        if not again:
            return decided(rows, stock).where("not accepted").select("RequestId").distinct()
        taken = (decided(rows.where(F.col("block").isin(again)), stock).groupBy("block", "ProductId")
                 .agg(F.sum(F.when(F.col("accepted"), F.col("demand")).otherwise(0)).alias("taken")))
        stock = (stock.join(taken, ["block", "ProductId"], "left")
                 .select("block", "ProductId", "asked", "total", F.coalesce("taken", "used").alias("used"), "opening"))


def allocate_orders(requests: DataFrame, items: DataFrame, blocks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """All-or-nothing stock reservation for requests in RequestId order.

    Returns (per-request outcome, final available quantity per product).

    Requests couple products, so one running sum per product is not enough:
    a rejected request consumes nothing. They are decided in ``blocks`` of
    consecutive requests (see ``_short_requests``). Products whose stock covers
    all that is asked of them can reject nobody and take no part.
    """
    spark = requests.sparkSession
    ensure_checkpoint_dir(spark)
    opening = items.groupBy("ProductId").agg(
        F.sum(F.col("QuantityOnHand") - F.col("QuantityReserved")).cast("long").alias("opening"))
    no_items = F.coalesce(F.size("Items"), F.lit(0)) <= 0
    reqs = requests.select("RequestId", "Items", no_items.alias("no_items"))
    lines = (reqs.where(~F.col("no_items")).select("RequestId", F.posexplode("Items").alias("pos", "l"))
                 .select("RequestId", "pos", "l.ProductId", "l.Quantity")
                 .join(opening, "ProductId", "left"))
    static = (F.when(is_blank("ProductId") | F.col("Quantity").isNull() | (F.col("Quantity") <= 0),
                     F.lit("invalid_line"))
               .when(F.col("opening").isNull(), F.lit("missing_product")))
    lines = lines.withColumn("static", static).withColumn(
        "cum", F.sum("Quantity").over(Window.partitionBy("RequestId", "ProductId").orderBy("pos")
                                      .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    lines = lines.checkpoint()
    bad = lines.where(F.col("static").isNotNull()).select("RequestId").distinct()
    demand = (lines.where(F.col("opening").isNotNull() & F.col("static").isNull())
                   .groupBy("RequestId", "ProductId")
                   .agg(F.sum("Quantity").cast("long").alias("demand"), F.first("opening").alias("opening")))
    candidates = demand.select("RequestId").distinct().join(bad, "RequestId", "left_anti")
    demand = demand.join(candidates, "RequestId").checkpoint()
    contested = (demand.groupBy("ProductId").agg(F.sum("demand").alias("asked"), F.max("opening").alias("stock"))
                       .where("asked > stock").select("ProductId"))
    short = _short_requests(demand.join(contested, "ProductId", "left_semi"), blocks)
    accepted = candidates.join(short, "RequestId", "left_anti").checkpoint()
    pairs = (lines.where(F.col("opening").isNotNull()).select("RequestId", "ProductId", "opening").distinct()
                  .join(demand.join(accepted, "RequestId").select("RequestId", "ProductId", "demand"),
                        ["RequestId", "ProductId"], "left")
                  .withColumn("acc_d", F.coalesce("demand", F.lit(0))))
    left = running_sum(pairs, ["ProductId"], ["RequestId"], ["acc_d"]) \
        .select("RequestId", "ProductId", (F.col("opening") - F.col("acc_d_before")).alias("left"))
    checked = lines.join(left, ["RequestId", "ProductId"], "left")
    fail = F.coalesce(F.col("static"), F.when(F.col("cum") > F.col("left"), F.lit("insufficient_stock")))
    first = (checked.where(fail.isNotNull())
                    .groupBy("RequestId").agg(F.min(F.struct(F.col("pos"), fail.alias("reason"),
                                                             F.col("ProductId").alias("pid"))).alias("f")))
    out = (reqs.join(accepted.withColumn("_ok", F.lit(True)), "RequestId", "left")
               .join(first, "RequestId", "left"))
    ok = F.coalesce("_ok", F.lit(False))
    result = out.select("RequestId", ok.alias("Accepted"),
                        F.when(ok, F.lit(None)).when(F.col("no_items"), F.lit("no_items"))
                         .otherwise(F.col("f.reason")).alias("Reason"),
                        F.when(ok | F.col("no_items"), F.lit(None)).otherwise(F.col("f.pid")).alias("FailedProductId"))
    used = demand.join(accepted, "RequestId").groupBy("ProductId").agg(F.sum("demand").alias("_used"))
    final_available = (opening.join(used, "ProductId", "left")
                              .select("ProductId", (F.col("opening") - F.coalesce("_used", F.lit(0)))
                                      .alias("AvailableQuantity")))
    return result, final_available


def place_orders(requests: DataFrame, priced: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Checkout requests as orders that hold catalog stock, one after another by RequestId.

    ``priced`` is what ``price_orders`` makes of the ``requests``; those it refuses
    are 'Rejected' and become no order. An order whose stock suffices is 'Pending'
    and holds it; any other is 'Cancelled' and holds nothing. Returns (outcome per
    request, orders with their lines at catalog names and prices, catalog stock left).
    """
    stock = catalog.select("ProductId", F.coalesce("StockQuantity", F.lit(0)).alias("QuantityOnHand"),
                           F.lit(0).alias("QuantityReserved"))
    wanted = requests.join(priced.where("Accepted").select("RequestId"), "RequestId", "left_semi")
    reserved, left = allocate_orders(wanted, stock)
    held = reserved.select("RequestId", F.col("Accepted").alias("_held"), "Reason", "FailedProductId")
    outcome = priced.join(held, "RequestId", "left").select(
        "RequestId",
        F.when(~F.col("Accepted"), "Rejected").when(F.col("_held"), "Pending").otherwise("Cancelled").alias("Status"),
        F.coalesce("Error", "Reason").alias("Reason"), "FailedProductId", "TotalAmount")
    lines = (wanted.select("RequestId", F.posexplode("Items").alias("at", "line"))
             .select("RequestId", "at", "line.ProductId", "line.Quantity")
             .join(catalog.select("ProductId", "Name", "Price"), "ProductId")
             .groupBy("RequestId").agg(F.sort_array(F.collect_list(F.struct(
                 "at", "ProductId", F.col("Name").alias("ProductName"), F.col("Price").alias("UnitPrice"), "Quantity",
                 (F.col("Price") * F.col("Quantity")).cast("decimal(28,2)").alias("TotalPrice")))).alias("Items"))
             .withColumn("Items", F.transform("Items", lambda line: line.dropFields("at"))))
    orders = (wanted.select("RequestId", "CustomerId", "CustomerEmail", "CustomerName", "Notes", "RequestedAt")
              .join(lines, "RequestId").join(outcome, "RequestId"))
    return outcome, orders, left.withColumnRenamed("AvailableQuantity", "StockQuantity")
