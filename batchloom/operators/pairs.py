"""Counting what occurs together: members of the same list, and neighbours in the same line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchloom.session import checkpoint_dir


def listed_together(members: DataFrame, group: str, member: str, k: int) -> DataFrame:
    """``(member, position, other, lists)``: the ``k`` members that share most groups with each member.

    ``members`` holds one row per group and member; repeated rows count once. Ties go
    to the smaller ``other``. Every task counts its pairs and keeps its best ``k`` per
    member before rows are sent on, so a member found in every group is no bottleneck.
    """
    if k < 1:
        raise ValueError("k must be positive")
    checkpoint_dir(members.sparkSession)
    one = members.select(F.col(group).alias("__group"), F.col(member).alias("member")).distinct().checkpoint()
    other = one.select("__group", F.col("member").alias("other"))
    counts = one.join(other, "__group").where("member <> other").groupBy("member", "other").agg(F.count(F.lit(1)).alias("lists"))
    order = Window.partitionBy("member").orderBy(F.desc("lists"), "other")
    best = counts.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return best.select("member", "position", "other", "lists")


def neighbour_counts(lines: DataFrame, tokens: Column) -> DataFrame:
    """``(word, next_word, count, share)`` of every pair of neighbours in the array ``tokens``.

    ``share`` is the part of all pairs beginning with ``word``. The pairs are counted
    before they meet the totals, and are checkpointed so that Spark can split a word
    with very many successors.
    """
    checkpoint_dir(lines.sparkSession)
    words = lines.select(tokens.alias("__t")).where(F.size("__t") > 1)
    following = F.slice("__t", F.lit(2), F.size("__t") - 1)
    pair = F.explode(F.zip_with(F.slice("__t", F.lit(1), F.size("__t") - 1), following, lambda a, b: F.struct(a.alias("word"), b.alias("next_word"))))
    counts = words.select(pair.alias("__p")).groupBy("__p.word", "__p.next_word").agg(F.count(F.lit(1)).alias("count")).checkpoint()
    totals = counts.groupBy("word").agg(F.sum("count").alias("__all"))
    return counts.join(totals, "word").select("word", "next_word", "count", (F.col("count") / F.col("__all")).alias("share"))
