"""Per-base weekday trip totals maintained as trip files arrive.

Late rows (dated before rows already seen) always count: totals are plain
sums, with no watermark or cut-off. Rejected lines are quarantined per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from batchloom.plans.trips import trip_totals
from batchloom.sources.lines import lines_with_offsets
from batchloom.sources.records import parse_trips, rejects
from batchloom.streaming.files import compact, read_current, run_stream, text_stream, write_partial

PARTIALS = "partials"
QUARANTINE = "quarantine"


def start(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    compact_every: int | None = None,
    crlf: bool = True,
) -> StreamingQuery:
    """Fold every new trip file of ``input_dir`` into the totals in ``output_dir``.

    With ``compact_every``, every that many batches the partials so far are
    folded into a snapshot (see :func:`compact_totals`). With ``crlf``, lines may end
    with CR LF; otherwise a CR belongs to its line, which is then no valid count.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = lines_with_offsets(batch, crlf).persist()
        try:
            write_partial(trip_totals(lines), output_dir, PARTIALS, batch_id)
            write_partial(rejects(parse_trips(lines), with_reason=True), output_dir, QUARANTINE, batch_id)
        finally:
            lines.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_totals(spark, output_dir)

    stream = text_stream(spark, input_dir, max_files_per_trigger)
    return run_stream(stream, handle, checkpoint, available_now)


def current_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """``(base, weekday, trips, vehicles)`` over every batch written so far."""
    return read_current(spark, output_dir, PARTIALS, ["base", "weekday"], ["trips", "vehicles"])


def compact_totals(spark: SparkSession, output_dir: str) -> int | None:
    """Fold the batches written so far into a snapshot that later reads start from."""
    return compact(spark, output_dir, PARTIALS, ["base", "weekday"], ["trips", "vehicles"])


def quarantined(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir.rstrip('/')}/{QUARANTINE}").drop("batch_id")
