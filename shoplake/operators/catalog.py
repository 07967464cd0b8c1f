"""The product catalog: snapshot from the change log, validation, search and repair.

The snapshot is rebuilt from the whole log with aggregates instead of a
replay: after a product's last delete, the first create or update opens it,
and each field's final value is the last write to it from then on. That
needs two grouped aggregates per product and no per-key sequential loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import is_blank
from shoplake.operators.common import keep_first, latest_so_far, top_rows

FIELDS = ["Name", "Description", "Price", "StockQuantity", "Category", "ImageUrl"]
SNAPSHOT_COLUMNS = ["ProductId", *FIELDS, "IsActive", "CreatedAt", "UpdatedAt"]


def _key() -> F.Column:
    return F.struct(F.col("At"), F.col("Seq"))


def product_snapshot(log: DataFrame) -> DataFrame:
    """Current catalog: one row per product present after applying the whole log."""
    ev = log.select("ProductId", "Action", *FIELDS, "IsActive", "At", "Seq", _key().alias("k"))
    anchor = F.col("Action").isin("Created", "Updated")
    last_delete = ev.where(F.col("Action") == "Deleted").groupBy("ProductId").agg(F.max("k").alias("del_k"))
    live = (ev.join(last_delete, "ProductId", "left")
              .where(F.col("del_k").isNull() | (F.col("k") > F.col("del_k"))))
    first_anchor = (live.where(anchor).groupBy("ProductId")
                        .agg(F.min_by(F.struct("k", "Action"), "k").alias("first")))
    applied = live.join(first_anchor, "ProductId").where(F.col("k") >= F.col("first.k"))
    created = F.col("Action") == "Created"
    sets_active = F.col("Action").isin("Created", "Activated", "Deactivated") | (F.col("k") == F.col("first.k"))
    active_value = (F.when(created, F.coalesce("IsActive", F.lit(True)))
                     .when(F.col("Action") == "Activated", F.lit(True))
                     .when(F.col("Action") == "Deactivated", F.lit(False))
                     .otherwise(F.lit(True)))
    sets_stock = F.col("Action").isin("Created", "Updated", "StockUpdated")
    snap = applied.groupBy("ProductId").agg(
        F.max_by(F.struct(*FIELDS), F.when(anchor, F.col("k"))).alias("f"),
        F.max_by("StockQuantity", F.when(sets_stock, F.col("k"))).alias("StockQuantity"),
        F.max_by(active_value, F.when(sets_active, F.col("k"))).alias("IsActive"),
        F.max_by("At", F.when(created | (F.col("k") == F.col("first.k")), F.col("k"))).alias("CreatedAt"),
        F.max_by("At", F.col("k")).alias("UpdatedAt"))
    return snap.select("ProductId", *[F.col(f"f.{c}").alias(c) for c in FIELDS if c != "StockQuantity"],
                       "StockQuantity", "IsActive", "CreatedAt", "UpdatedAt").select(*SNAPSHOT_COLUMNS)


def product_history(log: DataFrame) -> DataFrame:
    """Every version of each product with the period [ValidFrom, ValidTo) in which it held.

    The log is applied as in ``product_snapshot``. Changes at one instant count
    as one, and a change that leaves the attributes as they were starts no
    version. ValidTo is null while a version still holds.
    """
    action = F.col("Action")
    opens = action.isin("Created", "Updated")
    rows = log.select("ProductId", "Action", *FIELDS, "IsActive", "At", "Seq",
                      F.when(opens, True).when(action == "Deleted", False).alias("present"))
    rows = latest_so_far(rows, ["ProductId"], ["At", "Seq"], ["present"])
    # Stock and activity changes of an absent product have no effect.
    rows = rows.where(F.col("present_so_far") | (action == "Deleted")).select(
        "ProductId", "At", "Seq", F.col("present_so_far").alias("exists"),
        F.when(opens, F.struct(*[c for c in FIELDS if c != "StockQuantity"])).alias("fields"),
        F.when(opens | (action == "StockUpdated"), F.struct("StockQuantity")).alias("stock"),
        F.when(action == "Created", F.coalesce("IsActive", F.lit(True)))
         .when(action.isin("Activated", "Deleted"), True).when(action == "Deactivated", False).alias("active"))
    rows = latest_so_far(rows, ["ProductId"], ["At", "Seq"], ["fields", "stock", "active"])
    version = F.struct(*[F.col("stock_so_far" if c == "StockQuantity" else "fields_so_far")[c].alias(c) for c in FIELDS],
                       F.coalesce("active_so_far", F.lit(True)).alias("IsActive"))
    state = F.struct("exists", F.when(F.col("exists"), version).alias("version"))
    instants = rows.groupBy("ProductId", "At").agg(F.max_by(state, "Seq").alias("state"))
    changes = (latest_so_far(instants, ["ProductId"], ["At"], ["state"], strictly_before=True, suffix="_before")
               .where(~F.col("state").eqNullSafe(F.col("state_before"))).select("ProductId", "At", "state"))
    periods = latest_so_far(changes, ["ProductId"], [-F.unix_micros("At")], ["At"], strictly_before=True, suffix="_next")
    return periods.where("state.exists").select(
        "ProductId", F.col("At").alias("ValidFrom"), F.col("At_next").alias("ValidTo"), "state.version.*")


VALIDATION_ERRORS = ["blank_id", "blank_name", "non_positive_price", "negative_stock"]


def validate_products(log: DataFrame) -> DataFrame:
    """Every create and update checked for all errors at once; optional text defaults to ''."""
    rows = log.where(F.col("Action").isin("Created", "Updated"))
    checks = [
        F.when((F.col("Action") == "Updated") & is_blank("ProductId"), F.lit("blank_id")),
        F.when(is_blank("Name"), F.lit("blank_name")),
        F.when(F.col("Price").isNull() | (F.col("Price") <= 0), F.lit("non_positive_price")),
        F.when(F.col("StockQuantity") < 0, F.lit("negative_stock")),
    ]
    errors = F.array_compact(F.array(*checks))
    return rows.select("Seq", "ProductId", (F.size(errors) == 0).alias("Valid"), errors.alias("Errors"),
                       *[F.coalesce(c, F.lit("")).alias(c) for c in ("Description", "Category", "ImageUrl")])


def search_products(catalog: DataFrame, term: str | None = None, category: str | None = None,
                    min_price=None, max_price=None, page: int = 1, size: int = 10) -> DataFrame:
    """Active products matching a case-insensitive regex on name or description, paged by name."""
    rows = catalog.where(F.col("IsActive") == F.lit(True))
    if term is not None and term.strip():
        pattern = "(?i)" + term
        rows = rows.where(F.coalesce(F.col("Name").rlike(pattern), F.lit(False))
                          | F.coalesce(F.col("Description").rlike(pattern), F.lit(False)))
    if category is not None and category.strip():
        rows = rows.where(F.col("Category") == category)
    if min_price is not None:
        rows = rows.where(F.col("Price") >= F.lit(min_price).cast("decimal(18,2)"))
    if max_price is not None:
        rows = rows.where(F.col("Price") <= F.lit(max_price).cast("decimal(18,2)"))
    first = (page - 1) * size
    ranked = top_rows(rows.select("ProductId", "Name", "Category", "Price"), page * size,
                      [F.asc("Name"), F.asc("ProductId")], "Position")
    return ranked.where(F.col("Position") > first).select("Position", "ProductId", "Name", "Category", "Price")


def bulk_lookup(keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exists and active flags for every distinct key in ``keys.ProductId``."""
    k = keys.select("ProductId").where(F.col("ProductId").isNotNull()).distinct()
    c = catalog.select("ProductId", F.lit(True).alias("_e"), F.col("IsActive").alias("Active"))
    return (k.join(c, "ProductId", "left")
             .select("ProductId", F.coalesce("_e", F.lit(False)).alias("Exists"), "Active"))


def resync_catalog(catalog: DataFrame, copies: DataFrame) -> DataFrame:
    """Update events for active products whose downstream copy is missing or stale.

    ``copies`` is silver product facts; the copy of a product is its latest
    fact (ties: earliest enqueued).
    """
    latest = keep_first(copies, ["ProductId"], [-F.unix_micros("EventTimestamp"), F.col("EventEnqueuedUtcTime")],
                        ["ProductName", "Price"])
    latest = latest.select("ProductId", F.col("ProductName").alias("_n"), F.col("Price").alias("_p"),
                           F.lit(True).alias("_has"))
    joined = catalog.where(F.col("IsActive") == F.lit(True)).join(latest, "ProductId", "left")
    same = F.col("_n").eqNullSafe(F.col("Name")) & F.col("_p").eqNullSafe(F.col("Price"))
    reason = F.when(F.col("_has").isNull(), F.lit("missing")).when(~same, F.lit("stale"))
    return (joined.select("ProductId", "Name", "Price", "StockQuantity", reason.alias("Reason"))
                  .where(F.col("Reason").isNotNull()))


def init_inventory(log: DataFrame, existing: DataFrame, reorder_level: int = 10,
                   reorder_quantity: int = 50) -> DataFrame:
    """Inventory rows for created products not yet stocked; the first creation wins."""
    created = keep_first(log.where(F.col("Action") == "Created"), ["ProductId"], ["At", "Seq"],
                         ["Name", "StockQuantity", "At"])
    fresh = created.join(existing.select("ProductId"), "ProductId", "left_anti")
    return fresh.select("ProductId", F.col("Name").alias("ProductName"),
                        F.col("StockQuantity").alias("QuantityOnHand"), F.lit(0).alias("QuantityReserved"),
                        F.lit(reorder_level).alias("ReorderLevel"), F.lit(reorder_quantity).alias("ReorderQuantity"),
                        F.col("At").alias("CreatedAt"))


def restore_stock(cancelled_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units of cancelled orders per product, added back to catalog stock when the product is known."""
    per = (cancelled_lines.where(F.col("ProductId").isNotNull()).groupBy("ProductId")
                          .agg(F.sum("Quantity").cast("bigint").alias("RestoredUnits")))
    c = catalog.select("ProductId", F.col("StockQuantity").alias("StockBefore"), F.lit(True).alias("_k"))
    j = per.join(c, "ProductId", "left")
    known = F.coalesce("_k", F.lit(False))
    return j.select("ProductId", "RestoredUnits", known.alias("Known"),
                    F.when(known, F.col("StockBefore")).alias("StockBefore"),
                    F.when(known, F.col("StockBefore").cast("bigint") + F.col("RestoredUnits")).alias("StockAfter"))
