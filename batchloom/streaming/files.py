"""Shared pieces of the file-stream jobs."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchloom.sources.lines import raw_split_lines


def text_stream(spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files of ``input_dir`` as lines tagged with file and split."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return raw_split_lines(reader.load(input_dir))


def partial_path(output_dir: str, table_name: str, batch_id: int) -> str:
    return f"{output_dir.rstrip('/')}/{table_name}/batch_id={batch_id}"


def write_partial(df: DataFrame, output_dir: str, table_name: str, batch_id: int) -> None:
    """Write one batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(partial_path(output_dir, table_name, batch_id))


def run_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream with durable progress in ``checkpoint``.

    With ``available_now`` the query takes every file present, in as many
    batches as its limits allow, and stops; otherwise it keeps running.
    """
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _snapshots(spark: SparkSession, output_dir: str, table_name: str) -> list[int]:
    """Batch ids of the finished snapshots of a table, oldest first."""
    from py4j.protocol import Py4JJavaError

    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{output_dir.rstrip('/')}/{table_name}_snapshots")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)
    except Py4JJavaError:
        return []


def read_current(spark: SparkSession, output_dir: str, table_name: str, keys: list[str], sums: list[str]) -> DataFrame:
    """The current totals: the newest snapshot plus every partial written after it."""
    base = f"{output_dir.rstrip('/')}/{table_name}"
    partials = spark.read.parquet(base)
    done = _snapshots(spark, output_dir, table_name)
    if done:
        upto = done[-1]
        snapshot = spark.read.parquet(f"{base}_snapshots/upto={upto}")
        later = partials.where(F.col("batch_id") > upto).select(*keys, *sums)
        partials = snapshot.select(*keys, *sums).unionByName(later)
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def compact(spark: SparkSession, output_dir: str, table_name: str, keys: list[str], sums: list[str]) -> int | None:
    """Fold every partial written so far into a snapshot keyed by the last batch id.

    Readers then scan the snapshot and only the partials after it. Nothing is
    deleted; old partials are skipped by partition pruning. Returns the batch
    id the snapshot covers, or None when there is nothing to fold.
    """
    base = f"{output_dir.rstrip('/')}/{table_name}"
    last = spark.read.parquet(base).agg(F.max("batch_id")).first()[0]
    if last is None or last in _snapshots(spark, output_dir, table_name):
        return last
    # Only batches up to ``last`` are folded, even if more arrive meanwhile.
    bounded = spark.read.parquet(base).where(F.col("batch_id") <= last).select(*keys, *sums)
    done = _snapshots(spark, output_dir, table_name)
    if done:
        snapshot = spark.read.parquet(f"{base}_snapshots/upto={done[-1]}").select(*keys, *sums)
        bounded = snapshot.unionByName(
            spark.read.parquet(base).where((F.col("batch_id") > done[-1]) & (F.col("batch_id") <= last)).select(*keys, *sums)
        )
    folded = bounded.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    folded.write.mode("overwrite").parquet(f"{base}_snapshots/upto={last}")
    return last
