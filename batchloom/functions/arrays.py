"""Running sums over array columns, computed inside one row.

Spark has no array scan, and a window over exploded elements would shuffle every
element. Here an aggregate carries the total and appends it to the sums so far, which
copies them with every element. Arrays longer than a block are therefore summed
block by block, each from the total of the blocks before it. All of it is built-in
higher-order functions, evaluated in the JVM next to the scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64


def _total(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast("long"), lambda total, x: total + x)


def _sums_before(arr: Column, start: Column) -> Column:
    """For each element, ``start`` plus the elements before it."""
    begin = F.struct(start.cast("long").alias("total"), F.array().cast("array<long>").alias("sums"))

    def step(state: Column, x: Column) -> Column:
        return F.struct((state["total"] + x).alias("total"), F.array_append(state["sums"], state["total"]).alias("sums"))

    return F.aggregate(arr, begin, step, lambda state: state["sums"])


def exclusive_prefix_sums(col: str, block: int = BLOCK) -> Column:
    """``[0, a0, a0 + a1, ...]`` for the array column ``[a0, a1, a2, ...]`` of longs.

    NULL arrays give NULL; empty arrays give empty arrays.
    """
    arr = F.col(col)
    blocks = F.sequence(F.lit(0), F.floor((F.size(arr) - 1) / block).cast("int"))

    def part(number: Column) -> Column:
        return F.slice(arr, number * block + 1, F.lit(block))

    starts = _sums_before(F.transform(blocks, lambda b: _total(part(b))), F.lit(0))
    by_block = F.flatten(F.transform(starts, lambda start, b: _sums_before(part(b), start)))
    return F.when(F.size(arr) <= block, _sums_before(arr, F.lit(0))).otherwise(by_block)
