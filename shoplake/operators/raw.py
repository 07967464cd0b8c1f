"""Queries over the raw bronze table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.common import top_rows


def latest_events(bronze: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent raw events, numbered from 1 (distributed top-k)."""
    order = [F.desc("Timestamp"), F.desc("EventEnqueuedUtcTime"), F.asc("PartitionId"), F.asc("EventType"),
             F.asc("Data")]
    ranked = top_rows(bronze.select("EventType", "Timestamp", "Data", "EventEnqueuedUtcTime", "PartitionId"),
                      n, order, "Position")
    return ranked.select("Position", "EventType", "Timestamp", "Data", "EventEnqueuedUtcTime", "PartitionId")


def query_raw_events(bronze: DataFrame, event_type: str, paths: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Fields picked by JSON path from raw rows of one type, newest first.

    ``paths`` maps an output column to ``(json path, Spark type)``; a missing
    path, JSON null or unparsable payload gives null.
    """
    cols = [F.get_json_object("Data", path).try_cast(typ).alias(name) if typ != "string"
            else F.get_json_object("Data", path).alias(name)
            for name, (path, typ) in paths.items()]
    return (bronze.where(F.col("EventType") == event_type)
                  .select("Timestamp", *cols)
                  .orderBy(F.desc("Timestamp")))
