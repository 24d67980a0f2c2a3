"""Whitespace word counts kept up to date while corpus files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from batchloom.operators.text import word_count
from batchloom.streaming.files import compact, read_current, run_stream, text_stream, write_partial

PARTIALS = "partials"


def start(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Count the words of every new file of ``input_dir`` into ``output_dir``.

    With ``compact_every``, every that many batches the partials so far are
    folded into a snapshot (see :func:`compact_counts`).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_partial(word_count(batch), output_dir, PARTIALS, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_counts(spark, output_dir)

    stream = text_stream(spark, input_dir, max_files_per_trigger)
    return run_stream(stream, handle, checkpoint, available_now)


def current_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """``(word, count)`` over every batch written so far."""
    return read_current(spark, output_dir, PARTIALS, ["word"], ["count"])


def compact_counts(spark: SparkSession, output_dir: str) -> int | None:
    """Fold the batches written so far into a snapshot that later reads start from."""
    return compact(spark, output_dir, PARTIALS, ["word"], ["count"])
