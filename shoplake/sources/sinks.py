"""Writing layer tables.

Parquet overwrite is not atomic, so a table that is rebuilt gets a new version
beside the earlier ones instead of being written over while others read it.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` to ``path``; the schema is written with it, even for no rows."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the newest version of the table at ``path`` and return it read back.

    Earlier versions stay, for jobs that still read them and for going back.
    """
    return df.sparkSession.read.parquet(write_table(df, f"{path}/version={time.time_ns()}", mode="errorifexists"))


def newest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest version at ``path`` that was written to its end; None without one."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((int(status.getPath().getParent().getName().split("=")[1]) for status in found or ()), default=None)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table that ``replace_table`` or ``add_to_totals`` wrote."""
    return spark.read.parquet(f"{path}/version={newest_version(spark, path)}")


def add_to_totals(changes: DataFrame, path: str, keys: Sequence[str], batch_id: int) -> None:
    """Store the totals at ``path`` with the ``changes`` of one micro-batch added, one row per key.

    A batch builds on the version of the one before it, so a replayed batch
    gives the same table again and counts nothing twice.
    """
    if batch_id:
        changes = changes.unionByName(changes.sparkSession.read.parquet(f"{path}/version={batch_id - 1}"))
    measures = [name for name in changes.columns if name not in keys]
    kinds = dict(changes.dtypes)
    totals = changes.groupBy(*keys).agg(*[F.sum(name).cast(kinds[name]).alias(name) for name in measures])
    write_table(totals, f"{path}/version={batch_id}")


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], database: str, location: str | None = None,
                   partition_by: Mapping[str, Sequence[str]] | None = None) -> dict[str, str]:
    """Overwrite managed catalog tables in ``database`` and return their qualified names.

    The database is created if needed (at ``location`` when given); every
    table is replaced with its schema, so publishing twice gives the same
    tables.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    names = {}
    for name, df in tables.items():
        qualified = f"`{database}`.`{name}`"
        writer = df.write.format("parquet").mode("overwrite")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.saveAsTable(qualified)
        names[name] = qualified
    return names


def append_new(df: DataFrame, path: str, key: str) -> str:
    """Append the rows whose ``key`` the table at ``path`` lacks; they may bring new columns."""
    try:
        stored = df.sparkSession.read.parquet(path).select(F.col(key).alias("_stored"))
        df = df.join(stored, F.col(key).eqNullSafe(F.col("_stored")), "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return write_table(df, path, mode="append")


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a table whose files may differ in their columns."""
    return spark.read.option("mergeSchema", "true").parquet(path)
