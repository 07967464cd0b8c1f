"""Explicit schemas for JSON payloads and streamed tables (no inference)."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Payloads carried in the bronze ``Data`` column, one per fact type.
ORDER_EVENT = T.StructType([
    T.StructField("OrderId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("TotalAmount", MONEY),
    T.StructField("Status", T.StringType()),
    T.StructField("ItemCount", T.IntegerType()),
])

PAYMENT_EVENT = T.StructType([
    T.StructField("PaymentId", T.StringType()),
    T.StructField("OrderId", T.StringType()),
    T.StructField("Amount", MONEY),
    T.StructField("Status", T.StringType()),
    T.StructField("PaymentMethod", T.StringType()),
])

PRODUCT_EVENT = T.StructType([
    T.StructField("ProductId", T.StringType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("Price", MONEY),
    T.StructField("EventType", T.StringType()),
])

INVENTORY_EVENT = T.StructType([
    T.StructField("ProductId", T.StringType()),
    T.StructField("OrderId", T.StringType()),
    T.StructField("QuantityChange", T.IntegerType()),
    T.StructField("QuantityAfter", T.IntegerType()),
    T.StructField("EventType", T.StringType()),
])

# The analytics stream's envelope; ``Data`` stays JSON text.
ENVELOPE = T.StructType([
    T.StructField("EventType", T.StringType()),
    T.StructField("EventTime", T.StringType()),
    T.StructField("Data", T.StringType()),
    T.StructField("PartitionKey", T.StringType()),
])

# Payloads of the analytics stream's event types. Times stay text and are
# converted with ``try_to_timestamp`` so a bad value becomes null.
SALE = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("Timestamp", T.StringType()),
    T.StructField("OrderId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("TotalAmount", MONEY),
    T.StructField("TaxAmount", MONEY),
    T.StructField("ItemCount", T.IntegerType()),
    T.StructField("PaymentMethod", T.StringType()),
    T.StructField("Region", T.StringType()),
])

PRODUCT_VIEW = T.StructType([
    T.StructField("ProductId", T.StringType()),
    T.StructField("ProductName", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("ViewedAt", T.StringType()),
    T.StructField("SessionId", T.StringType()),
    T.StructField("Source", T.StringType()),
])

CART_EVENT = T.StructType([
    T.StructField("CustomerId", T.StringType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
])

# Raw messages as the stream consumer receives them.
HUB_MESSAGE = T.StructType([
    T.StructField("SequenceNumber", T.LongType()),
    T.StructField("Offset", T.LongType()),
    T.StructField("EnqueuedTime", T.TimestampType()),
    T.StructField("PartitionId", T.IntegerType()),
    T.StructField("PartitionKey", T.StringType()),
    T.StructField("Body", T.BinaryType()),
])

# The bronze landing table of fact events.
BRONZE = T.StructType([
    T.StructField("EventType", T.StringType()),
    T.StructField("Timestamp", T.TimestampType()),
    T.StructField("Data", T.StringType()),
    T.StructField("EventProcessedUtcTime", T.TimestampType()),
    T.StructField("PartitionId", T.LongType()),
    T.StructField("EventEnqueuedUtcTime", T.TimestampType()),
])

ORDER_LINE = T.StructType([
    T.StructField("ProductId", T.StringType()),
    T.StructField("ProductName", T.StringType()),
    T.StructField("UnitPrice", MONEY),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("TotalPrice", MONEY),
])

ORDER_DOC = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("CustomerEmail", T.StringType()),
    T.StructField("CustomerName", T.StringType()),
    T.StructField("Items", T.ArrayType(ORDER_LINE)),
    T.StructField("TotalAmount", MONEY),
    T.StructField("Status", T.StringType()),
    T.StructField("CreatedAt", T.TimestampType()),
    T.StructField("UpdatedAt", T.TimestampType()),
    T.StructField("Notes", T.StringType()),
    T.StructField("CancellationReason", T.StringType()),
])
