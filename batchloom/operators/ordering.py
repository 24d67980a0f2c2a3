"""Sorting, top-k and positions, without funnelling rows through one task.

A window ``row_number()`` without ``partitionBy`` moves every row into one
partition, and one with ``partitionBy(group)`` puts a hot group into one
task. Here positions come from a range-partitioned sort instead: each
partition holds a contiguous slice of the order, so a row's position is the
number of rows in earlier partitions plus its index in its own partition.
Only per-partition (and per-partition-and-group) counts travel, and those are
small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchloom.functions._util import as_col
from batchloom.session import checkpoint_dir

_PID, _ROW, _LOCAL, _BASE = "__pid", "__row", "__local", "__base"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _indexed(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition and sort by ``order``; add partition id and local index.

    Range bounds come from a sample whose rows depend on arrival order, so
    the indexed rows are checkpointed once (into the shared checkpoint
    folder) and every later branch reads the same partitions. Rows equal in
    every order key must be interchangeable.
    """
    n = _partitions(df, partitions)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    indexed = ordered.select(
        "*",
        pid.alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias(_LOCAL),
    )
    checkpoint_dir(df.sparkSession)
    return indexed.checkpoint(eager=True)


def _with_global_position(indexed: DataFrame, out: str) -> DataFrame:
    counts = indexed.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(_PID, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(_BASE))
    # One row per shuffle partition: always small.
    return indexed.join(F.broadcast(bases), _PID).withColumn(
        out, F.col(_BASE) + F.col(_LOCAL) + 1
    )


def with_global_position(
    df: DataFrame, order: list, out: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add ``out`` = 1-based place of each row in the global ``order``."""
    order_cols = [as_col(c) for c in order]
    ranked = _with_global_position(_indexed(df, order_cols, partitions), out)
    return ranked.drop(_PID, _LOCAL, _BASE)


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def with_group_position(
    df: DataFrame,
    group: list[str],
    order: list,
    out: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1-based place of each row within its group, by ``order``.

    Groups are ordered with NULL last. A group may span many partitions, so a
    hot group is ranked by many tasks. Its first row's global position is found from a
    small per-partition-and-group table and subtracted.
    """
    order_cols = [F.asc_nulls_last(g) for g in group] + [as_col(c) for c in order]
    ranked = _with_global_position(_indexed(df, order_cols, partitions), "__global")
    firsts = ranked.groupBy(_PID, *group).agg(F.min("__global").alias("__first_here"))
    starts = firsts.groupBy(*group).agg(F.min("__first_here").alias("__group_start"))
    g = firsts.alias("g")
    keyed = g.join(starts.alias("s"), _null_safe_on(g, starts.alias("s"), group)).select(
        F.col(f"g.{_PID}").alias(_PID), *[F.col(f"g.{c}").alias(c) for c in group], "__group_start"
    )
    on = [_PID] + group
    cond = _null_safe_on(ranked, keyed, on)
    joined = ranked.join(keyed, cond).select(
        *[ranked[c] for c in ranked.columns], keyed["__group_start"]
    )
    result = joined.withColumn(out, F.col("__global") - F.col("__group_start") + 1)
    return result.drop(_PID, _LOCAL, _BASE, "__global", "__group_start")


def top_k(df: DataFrame, order: list, k: int, out: str = "position", numbered_by: list | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` (a list of sort columns), numbered.

    Spark plans ``orderBy().limit()`` as ``TakeOrderedAndProject``: each task
    keeps its best ``k`` and only those are merged. Position 1 is the first
    row in ``numbered_by`` (default: ``order``); passing an ascending order
    numbers the kept rows lowest first, as a drained min-heap emits them.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    order_cols = [as_col(c) for c in order]
    number_cols = [as_col(c) for c in (numbered_by or order)]
    best = df.orderBy(*order_cols).limit(k)
    # ``best`` holds at most k rows, so a window without partitions is cheap.
    numbered = best.withColumn(out, F.row_number().over(Window.orderBy(*number_cols)).cast("int"))
    return numbered


def secondary_sort(df: DataFrame, group: list[str], order: list, partitions: int | None = None) -> DataFrame:
    """Keep each group in one partition, sorted by group, then by ``order``."""
    n = _partitions(df, partitions)
    return df.repartition(n, *group).sortWithinPartitions(*group, *[as_col(c) for c in order])


def sort_by_key(df: DataFrame, keys: list) -> DataFrame:
    """Global order by typed keys (binary order for text)."""
    return df.orderBy(*[as_col(c) for c in keys])


def with_running_max(
    df: DataFrame,
    group: list[str],
    order: list,
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = greatest ``value`` over the earlier rows of the same group.

    Rows are ordered by ``order`` within each group; the first row of a
    group gets NULL. The rows are range-partitioned by group and order, so a
    large group spans many tasks: each task takes the running maximum of
    its own slice, and the maximum carried in from earlier slices comes from
    a small table with one row per (partition, group).
    """
    order_cols = [F.col(g) for g in group] + [as_col(c) for c in order]
    indexed = _indexed(df, order_cols, partitions)
    earlier_here = Window.partitionBy(_PID, *group).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, -1)
    local = indexed.withColumn("__here", F.max(value).over(earlier_here))
    slices = indexed.groupBy(_PID, *group).agg(F.max(value).alias("__slice_max"))
    earlier_slices = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(_PID, *group, F.max("__slice_max").over(earlier_slices).alias("__carried"))
    cond = _null_safe_on(local, carried, [_PID] + group)
    joined = local.join(carried, cond).select(*[local[c] for c in local.columns], carried["__carried"])
    result = joined.withColumn(out, F.greatest("__here", "__carried"))
    return result.drop(_PID, _LOCAL, "__here", "__carried")
