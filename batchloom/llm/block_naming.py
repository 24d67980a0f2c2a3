"""Exact deduplication by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes. The distinct blocks
are sorted and numbered, so equal blocks get equal integer names. Adjacent
pairs of names are then named in the same way, which halves the number of
names of a document with each level, until one name is left. Two texts are
equal exactly when they end at the same level with the same name.

Text crosses the network once, as distinct blocks. Occurrences are matched to
their names through a 64-bit key that is verified to tell all distinct blocks
apart; if two blocks ever shared a key, the keys are made anew with another seed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchloom.llm.tables import saved

#: Runs of these characters count as one space when texts are compared.
SPACE_RUN = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def _blocks(data: Column, size: int) -> Column:
    """Slices of ``size`` bytes; an empty text is one empty block."""
    last = F.greatest(F.ceil(F.octet_length(data) / size).cast("int") - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _numbered(distinct: DataFrame, order: list[str]) -> DataFrame:
    """Distinct rows with an integer name that follows their sorted place."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _keyed_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, DataFrame]:
    """The documents with their block keys, and the name of each key."""
    seed = 0
    while True:
        key = partial(F.xxhash64, F.lit(seed))
        block = texts.select(F.explode(_blocks(F.col("data"), block_bytes)).alias("block"))
        distinct = block.groupBy("block").agg(F.first(key(F.col("block"))).alias("key"))
        names = saved(_numbered(distinct, ["block"]).select("key", "name"), "block-names")
        if names.groupBy("key").count().where("count > 1").isEmpty():
            keys = F.transform(_blocks(F.col("data"), block_bytes), lambda block: key(block))
            rows = texts.select(
                F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("data", 256).alias("sha"), keys.alias("keys")
            )
            return saved(rows, "block-keys"), names
        seed += 1


def _name_at(odd: int) -> Column:
    """The name at the even or odd place of a pair; null if there is none."""
    return F.max(F.when(F.col("place") % 2 == odd, F.col("name")))


def document_names(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4096) -> DataFrame:
    """One row per input row: ``row``, ``doc_id``, ``text_sha256`` and its identity ``level``, ``name``.

    Rows have equal ``(level, name)`` exactly when their normalised texts are
    equal. A null text counts as empty; repeated ids and null ids stay rows of
    their own; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).cast("binary").alias("data"))
    rows, names = _keyed_blocks(texts, block_bytes)
    most = rows.agg(F.max(F.size("keys"))).first()[0] or 0

    placed = rows.select("row", F.size("keys").alias("blocks"), F.posexplode("keys").alias("place", "key"))
    current = saved(placed.join(names, "key").select("row", "blocks", "place", "name"), "names")
    finished, level = [current.where("blocks = 1").select("row", F.lit(0).alias("level"), "name")], 0
    while most > 1:
        most, level = (most + 1) // 2, level + 1
        pairs = saved(
            current.where("blocks > 1")
            .groupBy("row", F.expr("place div 2").cast("int").alias("place"))
            .agg(
                F.expr("(max(blocks) + 1) div 2").cast("int").alias("blocks"),
                _name_at(0).alias("left"),
                F.coalesce(_name_at(1), F.lit(-1)).alias("right"),
            ),
            "name-pairs",
        )
        names = saved(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]), "pair-names")
        current = saved(pairs.join(names, ["left", "right"]).select("row", "blocks", "place", "name"), "names")
        finished.append(current.where("blocks = 1").select("row", F.lit(level).alias("level"), "name"))

    identity = finished[0]
    for part in finished[1:]:
        identity = identity.unionAll(part)
    return rows.select("row", "doc_id", F.col("sha").alias("text_sha256")).join(identity, "row")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4096) -> DataFrame:
    """Which of the equal texts stays: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after every run of white space
    became one space. The smallest id of a group stays. Of several rows with
    that same id one is ``kept``; a group without any id keeps one row too.
    """
    named = saved(document_names(docs, id_col, text_col, block_bytes), "document-names")
    # Nulls last, so that a row without an id stays only where no row has one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))
    groups = saved(named.groupBy("level", "name").agg(first.alias("first"), F.count("*").alias("group_size")), "groups")
    return named.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
