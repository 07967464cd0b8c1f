"""Generic listings and bulk key lookups.

A listing is a filter, an order and a page; its first ``skip + limit`` rows
are a distributed top-k, never a global sort of the table. A lookup answers
get-by-key or exists-by-key for a whole table of keys with one semi or anti
join instead of one query per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.common import running_sum, top_rows


def list_rows(df: DataFrame, order_by: Sequence[Column], where: Column | None = None, skip: int = 0,
              limit: int | None = None, position: str = "Position") -> DataFrame:
    """Rows ``skip+1 .. skip+limit`` of ``df`` (filtered by ``where``) in ``order_by`` order.

    Without a ``limit`` the whole filtered table is returned sorted (a range
    partitioned sort), without positions.
    """
    rows = df.where(where) if where is not None else df
    if limit is None:
        return rows.orderBy(*order_by)
    ranked = top_rows(rows, skip + limit, list(order_by), position)
    return ranked.where(F.col(position) > skip)


def number_pages(df: DataFrame, order_by: Sequence[str], size: int) -> DataFrame:
    """Every row with its ``Position`` (from 1) in the order of ``order_by`` and its ``Page`` of ``size`` rows."""
    placed = running_sum(df.withColumn("_one", F.lit(1)), [], order_by, ["_one"])
    position = (F.col("_one_before") + 1).cast("long")
    return (placed.withColumn("Position", position).drop("_one", "_one_before")
            .withColumn("Page", F.ceil(F.col("Position") / size).cast("long")))


def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    """One-row count of the filtered table."""
    rows = df.where(where) if where is not None else df
    return rows.agg(F.count(F.lit(1)).alias("Count"))


def lookup(keys: DataFrame, table: DataFrame, on: Sequence[str], exists: bool = True) -> DataFrame:
    """Rows of ``table`` whose key is (``exists``) or is not (not ``exists``) among ``keys``."""
    k = keys.select(*on).where(F.coalesce(*[F.col(c).isNotNull() for c in on])).distinct()
    return table.join(k, list(on), "left_semi" if exists else "left_anti")


def exists_flags(keys: DataFrame, table: DataFrame, on: Sequence[str], flag: str = "Exists") -> DataFrame:
    """Every distinct key of ``keys`` with a flag telling whether ``table`` holds it."""
    k = keys.select(*on).distinct()
    present = table.select(*on).distinct().withColumn("_hit", F.lit(True))
    return k.join(present, list(on), "left").select(*on, F.coalesce("_hit", F.lit(False)).alias(flag))
