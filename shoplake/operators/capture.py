"""Analytics capture: operational events to the four fact tables and their envelopes.

Each fact gets an id derived from its source row (a SHA-256 of the fact type
and the source key), so a rerun produces the same ids instead of new ones. ``SourceKey`` is that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators import silver

FACT_COLUMNS = ["FactType", "Id", "EventTimestamp", "OrderId", "CustomerId", "TotalAmount", "Status", "ItemCount",
                "PaymentId", "Amount", "PaymentMethod", "ProductId", "ProductName", "Category", "Price",
                "QuantityChange", "QuantityAfter", "EventType"]
FACT_TYPES = {
    "OrderEvent": ["OrderId", "CustomerId", "TotalAmount", "Status", "ItemCount"],
    "PaymentEvent": ["PaymentId", "OrderId", "Amount", "Status", "PaymentMethod"],
    "ProductEvent": ["ProductId", "ProductName", "Price", "Category", "EventType"],
    "InventoryEvent": ["ProductId", "OrderId", "QuantityChange", "QuantityAfter", "EventType"],
}
_TYPES = {"OrderId": "string", "CustomerId": "string", "TotalAmount": "decimal(18,2)", "Status": "string",
          "ItemCount": "int", "PaymentId": "string", "Amount": "decimal(18,2)", "PaymentMethod": "string",
          "ProductId": "string", "ProductName": "string", "Category": "string", "Price": "decimal(18,2)",
          "QuantityChange": "int", "QuantityAfter": "int", "EventType": "string"}


def _fact_id(fact_type: str, key: F.Column) -> F.Column:
    return F.sha2(F.concat(F.lit(fact_type + ":"), key.cast("string")), 256)


def _shape(df: DataFrame, fact_type: str, key: F.Column, time: str, values: dict[str, F.Column]) -> DataFrame:
    cols = [F.lit(fact_type).alias("FactType"), _fact_id(fact_type, key).alias("Id"),
            key.cast("string").alias("SourceKey"), F.col(time).alias("EventTimestamp")]
    for name in FACT_COLUMNS[3:]:
        cols.append(values.get(name, F.lit(None)).cast(_TYPES[name]).alias(name))
    return df.select(*cols)


def order_facts(order_docs: DataFrame) -> DataFrame:
    return _shape(order_docs, "OrderEvent", F.col("Id"), "CreatedAt", {
        "OrderId": F.col("Id"), "CustomerId": F.col("CustomerId"), "TotalAmount": F.col("TotalAmount"),
        "Status": F.lit("Created"), "ItemCount": F.coalesce(F.size("Items"), F.lit(0))})


def payment_facts(payment_log: DataFrame) -> DataFrame:
    done = payment_log.where(F.col("Action") == "Complete")
    return _shape(done, "PaymentEvent", F.col("Seq"), "At", {
        "PaymentId": F.col("PaymentId"), "OrderId": F.col("OrderId"), "Amount": F.col("Amount"),
        "Status": F.lit("Completed"), "PaymentMethod": F.col("Currency")})


def product_facts(product_log: DataFrame) -> DataFrame:
    created = product_log.where(F.col("Action") == "Created")
    return _shape(created, "ProductEvent", F.col("Seq"), "At", {
        "ProductId": F.col("ProductId"), "ProductName": F.col("Name"), "Price": F.col("Price"),
        "Category": F.lit("Uncategorized"), "EventType": F.lit("Created")})


def inventory_facts(movements: DataFrame) -> DataFrame:
    reserved = movements.where(F.col("Kind") == "Reserve")
    return _shape(reserved, "InventoryEvent", F.col("MovementId"), "At", {
        "ProductId": F.col("ProductId"), "OrderId": F.col("OrderId"), "QuantityChange": -F.col("Quantity"),
        "QuantityAfter": F.lit(0), "EventType": F.lit("Reserved")})


def encode_envelopes(facts: DataFrame) -> DataFrame:
    """Envelope JSON ``{EventType, Timestamp, Data}`` per fact; ``Data`` holds the fact's own fields."""
    out = None
    for fact_type, fields in FACT_TYPES.items():
        rows = facts.where(F.col("FactType") == fact_type)
        data = F.to_json(F.struct(F.col("Id"), *[F.col(c) for c in fields],
                                  F.col("EventTimestamp").alias("Timestamp")),
                         {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
        env = F.to_json(F.struct(F.lit(fact_type).alias("EventType"), F.col("EventTimestamp").alias("Timestamp"),
                                 data.alias("Data")), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
        part = rows.select("FactType", "Id", "SourceKey", "EventTimestamp", env.alias("Envelope"))
        out = part if out is None else out.unionByName(part)
    return out


# The silver table in which each fact's id must turn up.
_ARRIVES_IN = {"OrderEvent": silver.ORDERS, "PaymentEvent": silver.PAYMENTS, "ProductEvent": silver.PRODUCTS}


def lost_facts(facts: DataFrame, bronze: DataFrame) -> DataFrame:
    """The earliest fact of every order, payment and product of which ``bronze`` has none.

    Stock facts have no id of their own and are left out. Returns FactType,
    FactKey, EventTimestamp, Amount and ``Data``, the payload that silver reads.
    """
    out = None
    for fact_type, spec in _ARRIVES_IN.items():
        values = {"ProductName": F.col("ProductName"), "ProductEventType": F.col("EventType")}
        payload = F.struct(*[values.get(column, F.col(column)).alias(field) for column, field in spec.fields])
        order = F.struct(F.col("EventTimestamp").isNull().alias("timeless"), F.col("EventTimestamp").alias("at"),
                         F.col("SourceKey").try_cast("long").alias("seq"), F.col("SourceKey").alias("key"))
        first = (facts.where((F.col("FactType") == fact_type) & F.col(spec.key).isNotNull())
                 .groupBy(F.lit(fact_type).alias("FactType"), F.col(spec.key).alias("FactKey"))
                 .agg(F.min(F.struct(order.alias("order"), F.col(spec.measure).alias("Amount"),
                                     F.to_json(payload).alias("Data"))).alias("first")))
        arrived = silver.typed_rows(bronze, spec).select(F.col(spec.key).alias("FactKey"))
        lost = first.join(arrived, "FactKey", "left_anti").select(
            "FactType", "FactKey", F.col("first.order.at").alias("EventTimestamp"), "first.Amount", "first.Data")
        out = lost if out is None else out.unionByName(lost)
    return out


def as_bronze(lost: DataFrame) -> DataFrame:
    """Rows of the bronze table for ``lost`` facts, which arrive now and came through no partition."""
    return lost.select(F.col("FactType").alias("EventType"), F.col("EventTimestamp").alias("Timestamp"), "Data",
                       F.current_timestamp().alias("EventProcessedUtcTime"), F.lit(None).cast("long").alias("PartitionId"),
                       F.current_timestamp().alias("EventEnqueuedUtcTime"))
