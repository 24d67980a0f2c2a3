"""File-stream jobs: restarts neither lose nor double-count a file."""

import os

from pyspark.sql import functions as F

from batchloom.plans import trips
from batchloom.operators.text import word_count
from batchloom.streaming import trip_totals, word_counts
from tests.conftest import lines_frame, write_files


def test_word_count_stream_survives_restarts(spark, tmp_path):
    incoming = str(tmp_path / "in")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(incoming)
    texts = {f"f{i}.txt": f"a b a\nc {i}\n\n" for i in range(5)}
    first = dict(list(texts.items())[:2])
    write_files(incoming, first)
    word_counts.start(spark, incoming, out, ckpt, max_files_per_trigger=1).awaitTermination()
    # Nothing new: a rerun must not count the first files again.
    word_counts.start(spark, incoming, out, ckpt).awaitTermination()
    # Fold what has arrived so far; later reads start from the snapshot.
    upto = word_counts.compact_counts(spark, out)
    assert upto is not None and word_counts.compact_counts(spark, out) == upto
    write_files(incoming, dict(list(texts.items())[2:]))
    word_counts.start(spark, incoming, out, ckpt, max_files_per_trigger=2).awaitTermination()
    got = {r.word: r["count"] for r in word_counts.current_counts(spark, out).collect()}
    batch = spark.read.text(incoming).withColumnRenamed("value", "line")
    assert got == {r.word: r["count"] for r in word_count(batch).collect()}
    assert got["a"] == 10


def test_trip_stream_counts_late_rows_and_quarantines(spark, tmp_path):
    incoming = str(tmp_path / "in")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(incoming)
    write_files(incoming, {"t1.csv": "base,date,v,t\nB1,1/8/2015,20,200\n"})
    trip_totals.start(spark, incoming, out, ckpt).awaitTermination()
    trip_totals.compact_totals(spark, out)
    write_files(incoming, {"t2.csv": "B1,1/1/2015,10,100\nB1,2/30/2015,1,1\n"})
    trip_totals.start(spark, incoming, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in trip_totals.current_totals(spark, out).collect())
    assert got == [("B1", "THR", 300, 30)]
    bad = sorted((r.file_name, r.line_offset, r.reason) for r in trip_totals.quarantined(spark, out).collect())
    assert bad == [("t1.csv", 0, "date"), ("t2.csv", 19, "date")]
