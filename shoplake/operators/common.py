"""Reusable relational building blocks: keyed de-duplication and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order_by`` (ascending).

    Implemented as ``min(struct(order..., payload...))`` per key, a plain
    aggregate: each map task collapses its own duplicates before the shuffle
    (partial aggregation), so a hot key costs one row per task in the
    exchange instead of all its copies. Null keys form one group.
    """
    columns = list(columns or [c for c in df.columns if c not in keys])
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in columns])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_first"))
              .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns]))


def top_rows(df: DataFrame, n: int, order_by: Sequence[Column], rank_col: str = "Rank") -> DataFrame:
    """The first ``n`` rows by ``order_by`` numbered 1..n.

    ``limit`` after ``orderBy`` plans as a distributed top-k
    (TakeOrderedAndProject): each task keeps its own best ``n`` rows; only
    those meet in the final merge. The numbering window then runs over at
    most ``n`` rows.
    """
    best = df.orderBy(*order_by).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_with_ties(df: DataFrame, n: int, value: str, rank_col: str = "Rank") -> DataFrame:
    """Rows whose ``value`` ranks within the top ``n`` (rank = 1 + #larger), ties kept.

    The cut (the n-th largest value) is a scalar subquery over a distributed
    top-k. At most ``n`` distinct values lie at or above it, so their ranks
    come from a window over at most ``n`` rows, broadcast back to the kept
    rows (a table of at most ``n`` rows, whatever the data size).
    """
    cut = df.where(F.col(value).isNotNull()).orderBy(F.desc(value)).limit(n).agg(F.min(value))
    kept = df.where(F.col(value) >= cut.scalar())
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = per_value.select(value, (F.coalesce(F.sum("_n").over(
        Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int").alias(rank_col))
    return kept.join(F.broadcast(ranks), value)


def _range(df: DataFrame, cols: list, partitions: int | None) -> DataFrame:
    """Range-partition ``df`` on ``cols`` and tag rows with their partition id.

    Without an explicit count, adaptive execution sizes the partitions
    (coalescing adjacent ranges keeps the ids in range order).
    """
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return ranged.withColumn("_pid", F.spark_partition_id())


def _pinned(ranged: DataFrame) -> DataFrame:
    """Materialise a range-partitioned frame once (reliable checkpoint).

    Range boundaries come from sampling the input. The local sums and the
    per-partition totals read the frame twice; if each read re-sampled, a
    row could get a different partition id in each, so the partition ids
    are fixed by writing the frame to the shared checkpoint folder first.
    """
    from shoplake.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(ranged.sparkSession)
    return ranged.checkpoint(eager=True)


def prefix_counts(df: DataFrame, value: str, weight: str | None = None, descending: bool = False,
                  partitions: int | None = None) -> DataFrame:
    """Distributed running total over a global order of ``value``.

    Returns one row per distinct ``value`` with ``cnt`` (rows or summed
    ``weight``), ``wsum`` (sum of value * weight) and ``before`` (the total
    ``cnt`` of all values strictly earlier in the order). Null values are
    left out.

    A global window would pull every row into one task. Instead the
    distinct values are range-partitioned, each partition computes its local
    running total in parallel, and the per-partition totals (one row per
    partition, so a few hundred rows at most) are turned into offsets by a
    small window and broadcast back.
    """
    w = F.col(weight) if weight else F.lit(1)
    vc = (df.where(F.col(value).isNotNull())
            .groupBy(value).agg(F.sum(w).cast("long").alias("cnt"),
                                F.sum(F.col(value) * w).alias("wsum")))
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranged = _pinned(_range(vc, [order], partitions))
    local = ranged.withColumn(
        "_local", F.sum("cnt").over(Window.partitionBy("_pid").orderBy(order)
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("cnt"))
    totals = ranged.groupBy("_pid").agg(F.sum("cnt").alias("_total"))
    offsets = totals.select("_pid", (F.coalesce(F.sum("_total").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
                 .select(value, "cnt", "wsum", (F.col("_local") + F.col("_offset")).alias("before")))


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str],
                partitions: int | None = None, suffix: str = "_before") -> DataFrame:
    """Per ``keys``, the sum of each of ``values`` over strictly earlier rows by ``order``.

    A skew-proof segmented prefix sum. Rows are range-partitioned on
    ``keys + order`` (a hot key spreads over several partitions), every
    partition takes running sums per key locally, and the carry of a key
    into a partition is the sum of its totals in earlier partitions: a
    small table with one row per (partition, key) present there. Adds
    ``<value><suffix>`` columns and keeps all input columns. ``order`` items
    may be column names or expressions (for example a negated time for a
    descending order).
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    df = df.select("*", *[c.alias(f"_ord{i}") for i, c in enumerate(order_cols)])
    order = [f"_ord{i}" for i in range(len(order_cols))]
    ranged = _pinned(_range(df, [*keys, *order], partitions))
    local_w = (Window.partitionBy("_pid", *keys).orderBy(*order)
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged
    for v in values:
        local = local.withColumn(f"_l_{v}", F.sum(v).over(local_w) - F.col(v))
    totals = ranged.groupBy("_pid", *keys).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    carry_w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_pid", *keys, *[F.coalesce(F.sum(f"_t_{v}").over(carry_w), F.lit(0)).alias(f"_c_{v}")
                                          for v in values])
    joined = local.join(carry, ["_pid", *keys])
    out = joined
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.col(f"_l_{v}") + F.col(f"_c_{v}"))
    return out.drop("_pid", *order, *[f"_l_{v}" for v in values], *[f"_c_{v}" for v in values])


def next_at_or_after(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str,
                     partitions: int | None = None, name: str = "next_value") -> DataFrame:
    """Per ``keys``, the smallest ``value`` over this row and all later rows by ``order``.

    A skew-proof suffix minimum (an as-of lookup forward in time): rows are
    range-partitioned on ``keys + order``, each partition takes suffix minima
    per key locally, and the carry of a key is the minimum of its values in
    later partitions, from a small per-(partition, key) table. Rows where
    ``value`` is null take no part in the minimum. Both windows run from the
    last row backwards: a frame that only grows costs one step per row, one that
    reaches to the end is summed up anew for every row.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    df = df.select("*", *[c.alias(f"_ord{i}") for i, c in enumerate(order_cols)])
    order_names = [f"_ord{i}" for i in range(len(order_cols))]
    ranged = _pinned(_range(df, [*keys, *order_names], partitions))
    local_w = (Window.partitionBy("_pid", *keys).orderBy(*[F.desc(c) for c in order_names])
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.min(value).over(local_w))
    mins = ranged.groupBy("_pid", *keys).agg(F.min(value).alias("_m"))
    carry_w = Window.partitionBy(*keys).orderBy(F.desc("_pid")).rowsBetween(Window.unboundedPreceding, -1)
    carry = mins.select("_pid", *keys, F.min("_m").over(carry_w).alias("_carry"))
    out = local.join(carry, ["_pid", *keys]).withColumn(name, F.least("_local", "_carry"))
    return out.drop("_pid", "_local", "_carry", *order_names)


def latest_so_far(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str],
                  strictly_before: bool = False, suffix: str = "_so_far") -> DataFrame:
    """Per ``keys``, the latest non-null of each of ``values`` at or before each row by ``order``.

    Range-partitioned like ``running_sum``, with the last values of earlier
    partitions as carries, so a hot key is spread over many tasks. Adds
    ``<value><suffix>`` columns; ``strictly_before`` leaves out the row itself.
    Rows with null keys form one group and are kept.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    df = df.select("*", *[c.alias(f"_ord{i}") for i, c in enumerate(order_cols)])
    order = [f"_ord{i}" for i in range(len(order_cols))]
    ranged = _pinned(_range(df, [*keys, *order], None))
    local_w = (Window.partitionBy("_pid", *keys).orderBy(*order)
                     .rowsBetween(Window.unboundedPreceding, -1 if strictly_before else Window.currentRow))
    local = ranged.select("*", *[F.last(v, ignorenulls=True).over(local_w).alias(f"_l_{v}") for v in values])
    ends = ranged.groupBy("_pid", *keys).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.struct(*order))).alias(f"_e_{v}") for v in values])
    carry_w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(F.col("_pid").alias("_cpid"), *[F.col(k).alias(f"_k_{k}") for k in keys],
                        *[F.last(f"_e_{v}", ignorenulls=True).over(carry_w).alias(f"_c_{v}") for v in values])
    same = F.col("_pid") == F.col("_cpid")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    kept = [c for c in df.columns if c not in order]
    return local.join(carry, same).select(
        *kept, *[F.coalesce(f"_l_{v}", f"_c_{v}").alias(f"{v}{suffix}") for v in values])
