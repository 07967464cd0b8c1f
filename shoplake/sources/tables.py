"""Reading the shop's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet``.

    Parquet carries its schema, and Catalyst prunes columns and pushes filters
    into the scan, so callers simply select what they need.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_layer(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Scan a written layer table: a catalog table name or a path in ``fmt``."""
    if fmt == "table":
        return spark.read.table(location)
    return spark.read.format(fmt).load(location)
