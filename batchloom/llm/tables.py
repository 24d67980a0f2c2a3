"""Input columns, intermediate tables and Arrow batches shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchloom.session import checkpoint_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """The table of document labels stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs no more than the stage at hand, and
    every later reader sees the same rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(column: str, folds: int):
    """``crc32`` of the id written as text, modulo ``folds`` (a null id: fold 0)."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(0))


def most_frequent(df: DataFrame, count: str, limit: int) -> DataFrame:
    """The rows of ``df`` with the highest ``count``, at most ``limit`` of them.

    A histogram of counts, with eight steps to each power of two, gives the
    threshold, so no task has to hold or send its own best ``limit`` rows. Rows of
    one step are taken or left together.
    """
    step = F.floor(8 * F.log2(F.greatest(F.col(count), F.lit(1)))).cast("int")
    least, taken = 1 << 30, 0
    for row in sorted(df.groupBy(step.alias("step")).agg(F.count("*").alias("rows")).collect(), reverse=True):
        taken += row["rows"]
        if taken > limit:
            break
        least = row["step"]
    return df.where(step >= least)


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``; None drops the batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := function(batch)) is not None:
                yield out

    return df.mapInArrow(run, schema)
