"""Bronze to silver: typed, filtered and de-duplicated fact tables.

Bronze holds every landed fact event with its transport columns and a JSON
``Data`` payload. Each silver table keeps one event type, parses the payload
with an explicit schema, drops rows without a key and collapses repeated
deliveries of the same (key, event time). Among copies the earliest enqueued
row wins, then the earliest processed, the lowest partition and the smallest
payload, so the choice is the same on every run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import schemas
from shoplake.operators.common import keep_first

TRANSPORT = ["EventProcessedUtcTime", "PartitionId", "EventEnqueuedUtcTime"]
COPY_ORDER = ["EventEnqueuedUtcTime", "EventProcessedUtcTime", "PartitionId", "_data_text"]


@dataclass(frozen=True)
class SilverSpec:
    """How one fact type becomes a silver table."""

    name: str
    event_type: str
    schema: T.StructType
    key: str
    dedup_keys: tuple[str, ...]
    fields: tuple[tuple[str, str], ...]  # (output column, payload field)
    measure: str


ORDERS = SilverSpec("orders", "OrderEvent", schemas.ORDER_EVENT, "OrderId", ("OrderId",),
                    (("OrderId", "OrderId"), ("CustomerId", "CustomerId"), ("TotalAmount", "TotalAmount"),
                     ("Status", "Status"), ("ItemCount", "ItemCount")), "TotalAmount")
PAYMENTS = SilverSpec("payments", "PaymentEvent", schemas.PAYMENT_EVENT, "PaymentId", ("PaymentId",),
                      (("PaymentId", "PaymentId"), ("OrderId", "OrderId"), ("Amount", "Amount"),
                       ("Status", "Status"), ("PaymentMethod", "PaymentMethod")), "Amount")
PRODUCTS = SilverSpec("products", "ProductEvent", schemas.PRODUCT_EVENT, "ProductId", ("ProductId",),
                      (("ProductId", "ProductId"), ("ProductName", "Name"), ("Category", "Category"),
                       ("Price", "Price"), ("ProductEventType", "EventType")), "Price")
INVENTORY = SilverSpec("inventory", "InventoryEvent", schemas.INVENTORY_EVENT, "ProductId", ("ProductId", "OrderId"),
                       (("ProductId", "ProductId"), ("OrderId", "OrderId"), ("QuantityChange", "QuantityChange"),
                        ("QuantityAfter", "QuantityAfter"), ("InventoryEventType", "EventType")), "QuantityAfter")

SPECS = {s.name: s for s in (ORDERS, PAYMENTS, PRODUCTS, INVENTORY)}


def typed_rows(bronze: DataFrame, spec: SilverSpec) -> DataFrame:
    """Bronze rows of one type with the payload parsed (null fields when unparsable).

    ``Data`` may be JSON text or already a struct.
    """
    rows = bronze.where(F.col("EventType") == spec.event_type)
    if isinstance(bronze.schema["Data"].dataType, T.StructType):
        payload, text = F.col("Data"), F.to_json("Data")
    else:
        payload, text = F.from_json(F.col("Data"), spec.schema), F.col("Data")
    return rows.select(
        F.col("Timestamp").alias("EventTimestamp"), *TRANSPORT, text.alias("_data_text"),
        *[payload[src].cast(spec.schema[src].dataType).alias(out) for out, src in spec.fields])


def silver_table(bronze: DataFrame, spec: SilverSpec) -> DataFrame:
    """Typed rows with a key, one per (dedup keys, EventTimestamp)."""
    rows = typed_rows(bronze, spec).where(F.col(spec.key).isNotNull())
    keys = [*spec.dedup_keys, "EventTimestamp"]
    out_fields = [out for out, _ in spec.fields]
    payload = [c for c in [*TRANSPORT, *out_fields] if c not in keys]
    kept = keep_first(rows, keys, COPY_ORDER, payload)
    return kept.select("EventTimestamp", *TRANSPORT, *out_fields)


def silver_orders(bronze: DataFrame) -> DataFrame:
    return silver_table(bronze, ORDERS)


def silver_payments(bronze: DataFrame) -> DataFrame:
    return silver_table(bronze, PAYMENTS)


def silver_products(bronze: DataFrame) -> DataFrame:
    return silver_table(bronze, PRODUCTS)


def silver_inventory(bronze: DataFrame) -> DataFrame:
    return silver_table(bronze, INVENTORY)


def build_silver(bronze: DataFrame) -> dict[str, DataFrame]:
    """All four silver tables, keyed by table name."""
    return {name: silver_table(bronze, spec) for name, spec in SPECS.items()}


def bronze_quality(bronze: DataFrame) -> DataFrame:
    """Per silver table: bronze rows of its type and those whose key is null.

    One scan of bronze and one grouped aggregate; the key is read with a JSON
    path, which is null for unparsable payloads as well.
    """
    by_type = F.col("EventType")
    name = F.lit(None).cast("string")
    key = F.lit(None).cast("string")
    for spec in reversed(list(SPECS.values())):
        name = F.when(by_type == spec.event_type, F.lit(spec.name)).otherwise(name)
        key = F.when(by_type == spec.event_type, F.get_json_object(F.col("Data"), f"$.{spec.key}")).otherwise(key)
    if isinstance(bronze.schema["Data"].dataType, T.StructType):
        bronze = bronze.withColumn("Data", F.to_json("Data"))
    typed = bronze.where(by_type.isin(*[s.event_type for s in SPECS.values()]))
    return (typed.select(name.alias("table_name"), key.alias("_key"))
                 .groupBy("table_name")
                 .agg(F.count(F.lit(1)).alias("bronze_rows"),
                      F.count_if(F.col("_key").isNull()).alias("null_key_rows")))


def silver_quality(name: str, silver: DataFrame) -> DataFrame:
    """Rows of a written silver table and those with a null measure."""
    measure = SPECS[name].measure
    return silver.agg(F.count(F.lit(1)).alias("silver_rows"),
                      F.count_if(F.col(measure).isNull()).alias("null_measure_rows")) \
                 .withColumn("table_name", F.lit(name))
