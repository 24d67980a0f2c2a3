"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the stage before it kept. Each result is written
as Parquet to the shared checkpoint folder, so a lost executor costs no more than
the stage at hand. A new run starts from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchloom.llm import language_id, queries, toxicity
from batchloom.llm.block_naming import exact_duplicates
from batchloom.llm.simhash import near_duplicates
from batchloom.llm.tables import documents, labels, saved

#: Column that numbers the rows while a stage looks for copies.
ROW = "__row"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language can't be told."""
    found = language_id.identify_languages(docs, language_id.learn_dictionaries(docs))
    return found.where("accepted").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic under a model of the labelled ones."""
    model = toxicity.learn_toxicity(toxicity.with_labels(docs, labels(spark, sf_dir)))
    scored = toxicity.score_toxicity(docs, model)
    return scored.where("predicted = 0").select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row, as ids may be null or repeated."""
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def _first_of_groups(numbered: DataFrame, groups: DataFrame) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group in ``groups(ROW, group)``, rows without an id last.

    The rows that stay grow with the corpus, so they are never broadcast.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)).alias("first")
    kept = numbered.select(ROW, "doc_id").join(groups, ROW).groupBy("group").agg(first).select(f"first.{ROW}")
    return numbered.join(saved(kept, "kept-documents").hint("merge"), ROW, "left_semi").drop(ROW)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of equal texts: that with the smallest id, or any if none has an id."""
    numbered = _numbered(docs)
    return _first_of_groups(numbered, exact_duplicates(numbered, id_col=ROW).select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: that with the smallest id, or any if none has an id."""
    numbered = _numbered(docs)
    found = near_duplicates(numbered, id_col=ROW, shingle_words=4, max_distance=4)
    return _first_of_groups(numbered, found.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return queries.pack(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
