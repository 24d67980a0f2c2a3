"""Multi-valued fields: one row per tag, tag counts and tag means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_tags(df: DataFrame, tags: str, out: str = "tag", keep: list[str] | None = None) -> DataFrame:
    """One row per element of the array column ``tags`` with its 0-based ``position``."""
    keep = [c for c in (keep if keep is not None else df.columns) if c != tags]
    return df.select(*keep, F.posexplode(tags).alias("position", out))


def tag_count(df: DataFrame, tags: str, out: str = "tag") -> DataFrame:
    """``(tag, count)``: occurrences of each tag; repeats within a row count again."""
    exploded = df.select(F.explode(tags).alias(out))
    return exploded.groupBy(out).agg(F.count(F.lit(1)).alias("count"))


def tag_average(df: DataFrame, tags: str, value: str, out: str = "tag") -> DataFrame:
    """``(tag, entries, mean)``: a row's value counts in full for each of its tags."""
    exploded = df.select(F.explode(tags).alias(out), F.col(value).alias("__v"))
    return exploded.groupBy(out).agg(
        F.count("__v").alias("entries"), F.avg("__v").alias("mean")
    )
