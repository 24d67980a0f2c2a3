"""Reading files by byte ranges, for formats that Spark's own readers don't split.

Spark lists the files; tasks open them through Arrow's file systems (local folders,
HDFS and object stores) and read the range they are given.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes that one task reads, as Spark's own file splits.
RANGE_BYTES = 128 << 20
#: Bytes that are read at once.
BLOCK_BYTES = 1 << 20


def byte_ranges(spark: SparkSession, path, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``path, size, start``: every file under ``path`` cut into ranges, one range to a task.

    An empty file has one range.
    """
    files = spark.read.format("binaryFile").load(path).select("path", F.col("length").alias("size"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = files.select("path", "size", F.explode(starts).alias("start"))
    return ranges.repartition(max(1, ranges.count()))


def file_system(path: str):
    """The Arrow file system of a path as Spark writes it, and the path within it."""
    from pyarrow import fs

    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if colon else path).lstrip("/")
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest)}")


def lines_of_range(file: BinaryIO, start: int, end: int, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """``(offset, lines)``: neighbouring lines with their endings, of all that begin from ``start`` on and before ``end``.

    A line ends with LF, CR LF or CR, whatever the lines before it end with.
    """
    # The byte before tells whether a line begins at ``start``.
    at = max(0, start - 1)
    file.seek(at)
    rest, skip = b"", start > 0
    while at < end:
        data = file.read(block_bytes)
        lines = (rest + data).splitlines(keepends=True)
        # The last line may go on; so may its ending, if that is a CR.
        rest = lines.pop() if data and lines else b""
        if not lines:
            if not data:
                return
            block_bytes *= 2  # so that a very long line isn't copied with every block
            continue
        if skip:
            at, skip = at + len(lines.pop(0)), False
        own = []
        first = at
        for line in lines:
            if at >= end:
                break
            own.append(line)
            at += len(line)
        if own:
            yield first, own


def read_mixed_lines(spark: SparkSession, path, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(file_name, line_offset, line)`` of text files whose lines end with LF, CR LF or CR.

    The three endings may be mixed within a file. ``line_offset`` is the byte at which
    the line begins. Files are split into ranges, also those without any LF, which
    Spark's text reader can split only without telling where lines begin.
    """

    def read(batches):
        import pyarrow as pa

        for row in (row for batch in batches for row in batch.to_pylist()):
            system, name = file_system(row["path"])
            with system.open_input_file(name) as file:
                for offset, lines in lines_of_range(file, row["start"], min(row["start"] + range_bytes, row["size"])):
                    sizes = pa.array([0, *map(len, lines)], pa.int64())
                    offsets = pa.compute.add(pa.compute.cumulative_sum(sizes), offset)[:-1]
                    texts = pa.array([line.rstrip(b"\r\n") for line in lines], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array([row["path"]] * len(lines)), offsets, texts], names=["path", "line_offset", "line"])

    found = byte_ranges(spark, path, range_bytes).mapInArrow(read, "path string, line_offset long, line binary")
    return found.select(F.substring_index("path", "/", -1).alias("file_name"), "line_offset", F.col("line").cast("string").alias("line"))
