"""Operational changes captured as a running stream: fact tables and the envelope feed.

A feed is a function of a batch of envelopes and the delivery's name. It takes
what it can and returns the envelopes that it refused. A delivery that is
repeated after a failure has the same name again and replaces the first one.

Refused envelopes wait in a table of their own, which is read as a stream too:
each run offers them again, and its checkpoint knows which ones were taken up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators import capture
from shoplake.sources.sinks import write_table
from shoplake.streaming.jobs import StreamPaths
from shoplake.streaming.sinks import BATCH_COL, MAX_FILES, batch_writer, run_to_end, start_foreach, stream_source

Feed = Callable[[DataFrame, str], DataFrame]

ENVELOPE = "FactType string, Id string, SourceKey string, EventTimestamp timestamp, Envelope string"

# Each fact type's log, its schema (None: that of the table) and its facts.
SOURCES = {
    "OrderEvent": ("order_docs", schemas.ORDER_DOC, capture.order_facts),
    "PaymentEvent": ("payment_log", None, capture.payment_facts),
    "ProductEvent": ("product_log", None, capture.product_facts),
    "InventoryEvent": ("stock_movements", None, capture.inventory_facts),
}


def folder_feed(path: str) -> Feed:
    """A feed of Parquet files below ``path``, in one folder for each delivery; it refuses nothing."""
    def deliver(envelopes: DataFrame, delivery: str) -> DataFrame:
        write_table(envelopes, f"{path}/{delivery}")
        return envelopes.where(F.lit(False))
    return deliver


def _send(envelopes: DataFrame, name: str, batch_id: int, feed: Feed, paths: StreamPaths) -> None:
    refused = feed(envelopes, f"{name}/{BATCH_COL}={batch_id:012d}")
    batch_writer(paths.table(f"refused/{name}"))(refused, batch_id)


def _capture(spark: SparkSession, tables_dir: str, fact_type: str, feed: Feed, paths: StreamPaths,
             max_files: int | None) -> str:
    table, schema, build = SOURCES[fact_type]
    path = paths.table(f"facts/{fact_type}")
    stream = stream_source(spark, tables_dir, f"{table}*.parquet",
                           schema or spark.read.parquet(f"{tables_dir}/{table}.parquet").schema, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_writer(path)(build(batch), batch_id)
        written = batch.sparkSession.read.parquet(f"{path}/{BATCH_COL}={batch_id:012d}")
        _send(capture.encode_envelopes(written), fact_type, batch_id, feed, paths)

    run_to_end(start_foreach(stream, paths.checkpoint(f"capture_{fact_type}"), handle))
    return path


def _offer_again(spark: SparkSession, feed: Feed, paths: StreamPaths) -> None:
    # A batch that is repeated replaces its refused envelopes, so files listed before may be gone.
    waiting = (spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", MAX_FILES)
               .option("ignoreMissingFiles", True).parquet(paths.table("refused") + "/*/*"))
    run_to_end(start_foreach(waiting, paths.checkpoint("refused"),
                             lambda batch, batch_id: _send(batch, "again", batch_id, feed, paths)))


def capture_stream(spark: SparkSession, tables_dir: str, paths: StreamPaths, feed: Feed | None = None,
                   max_files: int | None = None) -> dict[str, str]:
    """Take what is new in the four operational logs into fact tables and to the ``feed``.

    Returns the folder of each fact table. Every micro-batch writes its facts
    first and then sends the envelopes of exactly those facts, each into places
    of its own, so a repeated batch duplicates neither. At the end of the run
    everything refused so far is offered once more. That comes last because a
    batch left unfinished by an earlier run has been repeated by then, and its
    refused envelopes with it. Run it as often as facts are needed.
    """
    feed = feed or folder_feed(paths.table("envelopes"))
    tables = {fact_type: _capture(spark, tables_dir, fact_type, feed, paths, max_files) for fact_type in SOURCES}
    _offer_again(spark, feed, paths)
    return tables
