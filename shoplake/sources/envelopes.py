"""The analytics stream's message envelope.

A message body is UTF-8 JSON. The message bus may wrap the envelope as
``{"messageId", "messageType", "message": {envelope}}``; otherwise the body is
the envelope itself. Envelopes are ``{EventType, EventTime, Data,
PartitionKey}`` with ``Data`` a JSON string whose fields depend on the type.
Everything here is made of built-in column expressions and works on both batch
and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake import schemas

UNPARSABLE = "unparsable"


def _is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object.

    Parsers stop after the first value, so the text is also read as the only
    element of an array, which anything behind that value breaks.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def computed_once(rows: DataFrame, name: str, column: Column) -> DataFrame:
    """``rows`` with one more column that is computed once per row.

    The optimizer writes the definition of an ordinary column wherever it is
    used, in filters and in every field taken from it, so JSON would be parsed
    many times over. It does not do so with the output of a generator.
    """
    return rows.select("*", F.explode(F.array(column)).alias(name))


def reject_reason(body: Column) -> Column:
    """Why a message body has no envelope; null if it parses."""
    return F.when(~_is_json_object(body.cast("string")), F.lit(UNPARSABLE))


def unwrap_messages(raw: DataFrame, keep: tuple[str, ...] = ("PartitionId", "SequenceNumber")) -> DataFrame:
    """One row per message: wrapper flag, payload fields and, for bodies that do not parse, a reject reason.

    ``keep`` names the transport columns carried through (for example
    ``EnqueuedTime`` and ``Offset`` for landing).
    """
    text = F.col("_text")
    rows = raw.select(*keep, F.col("Body").cast("string").alias("_text"))
    rows = computed_once(rows, "RejectReason", reject_reason(text))
    # A "message" that is text does not fit a struct, even if the text holds JSON.
    rows = computed_once(rows, "Wrapped", F.when(
        F.col("RejectReason").isNull(), F.from_json(text, "message struct<EventType: string>")["message"].isNotNull()))
    payload = F.when(F.col("Wrapped"), F.get_json_object(text, "$.message")).when(F.col("RejectReason").isNull(), text)
    rows = computed_once(rows, "_env", F.from_json(payload, schemas.ENVELOPE))
    return rows.select(*keep, "Wrapped", "_env.EventType", F.try_to_timestamp("_env.EventTime").alias("EventTime"),
                       "_env.Data", "_env.PartitionKey", "RejectReason")


def envelopes(raw: DataFrame, keep: tuple[str, ...] = ("PartitionId", "SequenceNumber")) -> DataFrame:
    """Parsed envelopes only; unparsable bodies are dropped."""
    return unwrap_messages(raw, keep).where(F.col("RejectReason").isNull()).drop("RejectReason")


def of_type(env: DataFrame, *event_types: str) -> DataFrame:
    """Envelopes of the given event types (exact match)."""
    return env.where(F.col("EventType").isin(*event_types))


def parse_payload(env: DataFrame, schema: T.StructType, time_fields: tuple[str, ...] = ()) -> DataFrame:
    """Expand ``Data`` into typed columns; ``time_fields`` become timestamps."""
    rows = computed_once(env, "_payload", F.from_json("Data", schema))
    cols = []
    for field in schema.fields:
        c = F.col("_payload")[field.name]
        if field.name in time_fields:
            c = F.try_to_timestamp(c)
        cols.append(c.alias(field.name))
    return rows.select(*[c for c in env.columns if c != "Data"], *cols)


def sales(env: DataFrame) -> DataFrame:
    """Sales records (``OrderCreated`` envelopes) with typed payload columns."""
    return parse_payload(of_type(env, "OrderCreated"), schemas.SALE, ("Timestamp",))


def product_views(env: DataFrame) -> DataFrame:
    return parse_payload(of_type(env, "ProductView"), schemas.PRODUCT_VIEW, ("ViewedAt",))


def cart_events(env: DataFrame) -> DataFrame:
    return parse_payload(of_type(env, "AddToCart", "RemoveFromCart"), schemas.CART_EVENT)


def customer_of(env: DataFrame) -> Column:
    """The payload's CustomerId, whatever the event type."""
    return F.get_json_object(F.col("Data"), "$.CustomerId")
