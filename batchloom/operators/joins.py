"""Relational joins and one-row-per-left-row lookups on an exact key.

Joins carry no size hints: Spark broadcasts a side whose size in bytes is below
``spark.sql.autoBroadcastJoinThreshold``, known from the files or from a
finished shuffle, and shuffles it otherwise. Right and full outer joins are
assembled from an inner join and two anti joins, so that the large side never
has to be shuffled to meet a small one (Spark cannot broadcast the preserved
side of an outer join).

Lookups first reduce the right side to one row per key, so a repeated key
never multiplies left rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchloom.session import checkpoint_dir

JOIN_KINDS = ("inner", "left", "right", "full")


def _typed_nulls(df: DataFrame, cols: list[str]) -> list:
    types = dict(df.dtypes)
    return [F.lit(None).cast(types[c]).alias(c) for c in cols]


def join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on column ``on`` (NULL never matches); ``how`` is inner, left, right or full.

    Returns ``on`` followed by the other columns of ``left`` and of
    ``right``; ``on`` comes from whichever side is present.
    """
    if how not in JOIN_KINDS:
        raise ValueError(f"unknown join kind {how!r}")
    left_cols = [c for c in left.columns if c != on]
    right_cols = [c for c in right.columns if c != on]
    matched = left.join(right, on, "inner" if how in ("inner", "right", "full") else "left").select(
        on, *left_cols, *right_cols
    )
    if how in ("inner", "left"):
        return matched
    parts = [matched]
    if how == "full":
        right_keys = right.select(on).where(F.col(on).isNotNull()).distinct()
        lonely_left = left.join(right_keys, on, "left_anti")
        parts.append(lonely_left.select(on, *left_cols, *_typed_nulls(right, right_cols)))
    # The distinct left keys come out of a shuffle, so adaptive execution
    # sees their size and broadcasts them when they are small.
    left_keys = left.select(on).where(F.col(on).isNotNull()).distinct()
    lonely_right = right.join(left_keys, on, "left_anti")
    parts.append(lonely_right.select(on, *_typed_nulls(left, left_cols), *right_cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_per_key(
    right: DataFrame, key: str, order_by: str, values: list[str], count_as: str | None = None
) -> DataFrame:
    """One row per ``key``: the values of the row with the greatest ``order_by``.

    The winner's values are taken even when they are NULL. ``order_by`` must
    be unique within a key for the result to be deterministic.
    """
    best = F.max(F.struct(F.col(order_by), *[F.col(v) for v in values])).alias("__best")
    aggs = [best] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    reduced = right.groupBy(key).agg(*aggs)
    cols = [key, F.col(f"__best.{order_by}").alias(order_by)] + [
        F.col(f"__best.{v}").alias(v) for v in values
    ]
    return reduced.select(*cols, *([count_as] if count_as else []))


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: str,
    value: str,
    order_by: str,
    strategy: str = "broadcast",
    salt_buckets: int = 32,
    hot_share: float = 0.01,
) -> DataFrame:
    """Attach ``value`` from ``right`` to every ``left`` row, exactly once.

    The right side is reduced to its latest row per key (greatest
    ``order_by``). A miss or a NULL key gives NULL. Strategies:

    - ``broadcast``: a plain join, in which Spark broadcasts the reduced right
      side if its bytes are within the session's threshold.
    - ``shuffle``: both sides are hash-partitioned on the key.
    - ``merge``: a sort-merge join on the key, so the output is grouped and
      sorted by key within each task.

    In the last two, keys that hold at least ``hot_share`` of the left rows are
    spread over ``salt_buckets`` tasks, and only their entries are copied.
    """
    dim = latest_per_key(right, on, order_by, [value]).select(on, value)
    left_cols = left.columns
    if strategy == "broadcast":
        return left.join(dim, on, "left").select(*left_cols, value)
    if strategy not in ("shuffle", "merge"):
        raise ValueError(f"unknown lookup strategy {strategy!r}")
    hot = F.col(on).isin(hot_keys(left, on, hot_share))
    last = F.when(hot, F.lit(salt_buckets - 1)).otherwise(F.lit(0))
    salted_left = left.withColumn("__salt", F.when(hot, F.pmod(F.xxhash64(*left_cols), F.lit(salt_buckets)).cast("int")).otherwise(F.lit(0)))
    salted_dim = dim.withColumn("__salt", F.explode(F.sequence(F.lit(0), last)))
    hint = "shuffle_hash" if strategy == "shuffle" else "merge"
    return salted_left.join(salted_dim.hint(hint), [on, "__salt"], "left").select(*left_cols, value)


def hot_keys(df: DataFrame, on: str, share: float) -> list:
    """Keys that hold at least ``share`` of the rows: at most ``1 / share`` of them."""
    checkpoint_dir(df.sparkSession)
    counts = df.where(F.col(on).isNotNull()).groupBy(on).count().checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [r[0] for r in counts.where(F.col("count") >= max(2, share * total)).select(on).collect()]
