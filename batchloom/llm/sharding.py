"""Sharding of linked documents by balanced label propagation.

Documents start on shards by hash. In each round the members of a link group are
drawn to the shard that holds most of their group, as far as that shard has
capacity left; a group larger than a shard fills one after another. Shard sizes
are then settled exactly: what exceeds a capacity, and documents without a link,
fill the free places. Shards differ by at most one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchloom.llm.tables import saved
from batchloom.operators.ordering import with_global_position

#: Groups are admitted to a shard by this many hash buckets, whose sizes the driver adds up.
ADMISSION_BUCKETS = 1024


def _of(values: list, index: Column) -> Column:
    """The element of a short list at ``index``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int") + 1)


def _round(state: DataFrame, capacity: list[int], number: int) -> tuple[DataFrame, int]:
    """One round over ``state(row, link, shard)``: the new state and the number of moves."""
    held = {r["shard"]: r["count"] for r in state.groupBy("shard").count().collect()}
    # The last fiftieth is left to the final settling, so that large groups go on to the next shard.
    open_shards = [s for s, most in enumerate(capacity) if held.get(s, 0) < most - most // 50] or [-1]
    order = F.xxhash64("link", "shard")
    size = F.struct(F.col("count").alias("members"), order.alias("tie"), F.col("shard").alias("shard"))
    groups = state.groupBy("link", "shard").count().groupBy("link")
    groups = saved(
        groups.agg(
            F.max(F.when(F.col("shard").isin(open_shards), size)).alias("best"),
            F.collect_list(size).alias("sizes"),  # one element per shard at most
        ),
        "link-groups",
    )
    own = F.element_at(F.filter("sizes", lambda s: s["shard"] == F.col("shard")), 1)
    # Of equal numbers, those in a full shard move: their partners can't come.
    is_full, equal = ~F.col("shard").isin(open_shards), F.col("best.members") == own["members"]
    better = F.when(equal, is_full | (F.col("best.tie") > own["tie"])).otherwise(F.col("best.members") > own["members"])
    wanted = state.join(groups, "link").select(
        "row", "link", "shard", F.when(better, F.col("best.shard")).alias("target"),
        F.pmod(F.xxhash64("link"), F.lit(ADMISSION_BUCKETS)).cast("int").alias("bucket"),
    )
    wanted = saved(wanted, "wanted-moves")

    staying = {r["shard"]: r["count"] for r in wanted.where("target is null").groupBy("shard").count().collect()}
    asking = {(r["target"], r["bucket"]): r["count"] for r in wanted.where("target is not null").groupBy("target", "bucket").count().collect()}
    last, share = [], []
    for shard, most in enumerate(capacity):
        room, bucket = max(0, most - staying.get(shard, 0)), 0
        while bucket < ADMISSION_BUCKETS and asking.get((shard, bucket), 0) <= room:
            room -= asking.get((shard, bucket), 0)
            bucket += 1
        last.append(bucket)
        share.append(room / asking[shard, bucket] if bucket < ADMISSION_BUCKETS else 0.0)
    draw = F.pmod(F.xxhash64("row", F.lit(number)), F.lit(1 << 20)) / (1 << 20)
    limit = _of(last, F.col("target"))
    admitted = (F.col("bucket") < limit) | ((F.col("bucket") == limit) & (draw < _of(share, F.col("target"))))
    moved = saved(
        wanted.select("row", "link", F.when(admitted, F.col("target")).alias("new"), "shard")
        .select("row", "link", F.coalesce("new", "shard").alias("shard"), F.col("new").isNotNull().alias("moved")),
        "shard-labels",
    )
    return moved.drop("moved"), moved.where("moved").count()


def propagate(members: DataFrame, capacity: list[int], rounds: int = 24) -> DataFrame:
    """``row, link, shard`` for ``members(row, link)``, after at most ``rounds`` rounds."""
    start = F.pmod(F.xxhash64("row"), F.lit(len(capacity))).cast("int")
    state = saved(members.select("row", "link", start.alias("shard")), "shard-labels")
    moves = total = sum(capacity)
    while rounds and moves > total // 1000:  # the rest moves when sizes are settled
        state, moves = _round(state, capacity, rounds)
        rounds -= 1
    return state


def settle(labelled: DataFrame, capacity: list[int]) -> DataFrame:
    """Exact places: every row of ``labelled(row, link, shard)`` with ``shard`` and a gapless ``slot``.

    Rows beyond a shard's capacity and rows with a null shard take the free places in order.
    """
    shards = len(capacity)
    placed = with_global_position(labelled.withColumn("label", F.coalesce("shard", F.lit(shards))), ["label", "link", "row"])
    counts = {r["label"]: r["count"] for r in placed.groupBy("label").count().collect()}
    sizes = [counts.get(s, 0) for s in range(shards + 1)]
    most = [*capacity, 0]
    starts = [sum(sizes[:s]) for s in range(shards + 1)]
    over = [max(0, n - c) for n, c in zip(sizes, most, strict=True)]
    free = [max(0, c - n) for n, c in zip(sizes, most, strict=True)]
    label, index = F.col("label"), F.col("position") - 1 - _of(starts, F.col("label"))
    spare = index - _of(most, label) + _of([sum(over[:s]) for s in range(shards + 1)], label)
    free_before = [sum(free[:s]) for s in range(shards)]
    # The last shard whose free places start at or before this one, and that has any.
    to = reduce(lambda found, s: F.when((spare >= free_before[s]) & F.lit(free[s] > 0), F.lit(s)).otherwise(found), range(shards), F.lit(0))
    fits = index < _of(most, label)
    return placed.withColumn("to", to).select(
        *[c for c in labelled.columns if c not in ("shard", "link")],
        F.when(fits, label).otherwise(F.col("to")).cast("int").alias("shard"),
        F.when(fits, index).otherwise(spare - _of(free_before, F.col("to")) + _of([min(n, c) for n, c in zip(sizes[:-1], capacity, strict=True)], F.col("to"))).cast("long").alias("slot"),
    )


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row; equal texts are linked.

    ``size`` is the UTF-8 length plus one. Shard sizes in rows differ by at most
    one. A null text counts as empty; repeated and null ids are rows of their own.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.unhex(F.sha2(data, 256)).alias("link")
    )
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "shard-rows")
    total = rows.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    linked = saved(rows.groupBy("link").count().where("count > 1").select("link"), "shared-links")
    labels = propagate(rows.select("row", "link").join(linked, "link"), capacity)
    return settle(rows.join(labels.select("row", "shard"), "row", "left"), capacity).drop("row")
