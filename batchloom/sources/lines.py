"""Reading folders of UTF-8 text files line by line.

Spark's text source splits large files and reads each split on its own, so
it knows where a split starts but not where each line starts. Exact line
offsets are rebuilt in two parts: the bytes covered by each split (a small
aggregate, one row per split) and a running sum inside each split, which
follows the reader's own line order.
"""

from __future__ import annotations

from typing import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# File base names come back URL-encoded from the file metadata (a space as
# %20); a literal '+' must survive the decoding.
def decoded_file_name(col: Column) -> Column:
    """Base name of a file as created, from Spark's URL-encoded metadata."""
    return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def without_cr(line) -> Column:
    """The line without one carriage return at its end, as files with CRLF line breaks have."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)).otherwise(line)


def _ended(line: str, crlf: bool) -> Column:
    return (without_cr(line) if crlf else F.col(line)).alias("line")


def _text(spark: SparkSession, path) -> DataFrame:
    # Split at LF only, so that byte offsets can count the CR of a CRLF.
    return spark.read.option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path, crlf: bool = True) -> DataFrame:
    """One row per line of every file under ``path``: ``(file_name, line)``.

    Lines end with LF, or with CR LF too unless ``crlf`` is off; then a CR belongs to
    its line.
    """
    return _text(spark, path).select(
        decoded_file_name(F.col("_metadata.file_name")).alias("file_name"),
        _ended("value", crlf),
    )


_SPLIT_SCHEMA = "file_path string, block_start long, file_name string, local_offset long, line string"


def _split_offsets():
    """The per-partition function of :func:`lines_with_offsets`.

    Built as a closure so that it is shipped to the Python workers by value
    and needs no import of this package there.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def run_starts(paths, starts, n):
        """Row indexes where a new split begins within the batch (vectorized)."""
        if n < 2:
            return np.array([0], dtype=np.int64)
        changed = pc.or_(
            pc.not_equal(paths.slice(1), paths.slice(0, n - 1)),
            pc.not_equal(starts.slice(1), starts.slice(0, n - 1)),
        )
        return np.concatenate([[0], np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1])

    def offsets_within_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Exclusive running byte sums of lines within each split, in read order.

        The lines of one split arrive contiguously and in file order; a split
        may continue over several Arrow batches, so the running total is kept
        per split across batches.
        """
        running: dict[tuple[str, int], int] = {}
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            paths, starts = batch.column("file_path"), batch.column("block_start")
            sizes = batch.column("nbytes").to_numpy(zero_copy_only=False).astype(np.int64) + 1
            ends = np.cumsum(sizes)
            local = ends - sizes
            bounds = list(run_starts(paths, starts, n)) + [n]
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                key = (paths[lo].as_py(), starts[lo].as_py())
                shift = running.get(key, 0) - (int(local[lo]) if lo else 0)
                local[lo:hi] += shift
                running[key] = int(local[hi - 1] + sizes[hi - 1])
            yield pa.RecordBatch.from_arrays(
                [paths, starts, batch.column("file_name"), pa.array(local, type=pa.int64()), batch.column("line")],
                names=["file_path", "block_start", "file_name", "local_offset", "line"],
            )

    return offsets_within_splits


def raw_split_lines(reader) -> DataFrame:
    """Select what :func:`lines_with_offsets` needs from a text reader's frame."""
    return reader.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        decoded_file_name(F.col("_metadata.file_name")).alias("file_name"),
        F.col("value").alias("line"),
    )


def lines_with_offsets(raw: DataFrame, crlf: bool = True) -> DataFrame:
    """``(file_name, line_offset, line)`` from lines tagged with their file and split.

    The table of split starts has one row per input split.
    """
    split_bytes = raw.groupBy("file_path", "block_start").agg(
        F.sum(F.octet_length("line") + 1).alias("split_bytes")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bases = split_bytes.select(
        "file_path",
        "block_start",
        F.coalesce(F.sum("split_bytes").over(earlier), F.lit(0)).cast("long").alias("base"),
    )
    within = raw.withColumn("nbytes", F.octet_length("line")).mapInArrow(
        _split_offsets(), _SPLIT_SCHEMA
    )
    return within.join(bases, ["file_path", "block_start"]).select(
        "file_name",
        (F.col("base") + F.col("local_offset")).alias("line_offset"),
        _ended("line", crlf),
    )


def read_lines_with_offsets(spark: SparkSession, path, crlf: bool = True) -> DataFrame:
    """Lines with the file's base name and the byte offset where each starts.

    Returns ``(file_name, line_offset, line)``. The first line of a file has
    offset 0 and each next one starts after the previous line's UTF-8 bytes
    and its LF or CRLF, whatever the split layout. ``crlf`` is as in :func:`read_lines`.
    """
    return lines_with_offsets(raw_split_lines(_text(spark, path)), crlf)


def read_tagged(
    spark: SparkSession,
    path,
    rules: dict[str, Column],
    default: str | None = None,
    with_offsets: bool = False,
) -> DataFrame:
    """Route the files of one folder to relations by base name.

    ``rules`` maps a relation name to a condition on the ``file_name``
    column, tried in order; files matching none get ``default``, and are
    dropped when ``default`` is None. Returns ``(relation, file_name, line)``,
    with ``line_offset`` too when ``with_offsets`` is set.
    """
    lines = read_lines_with_offsets(spark, path) if with_offsets else read_lines(spark, path)
    relation = None
    for name, cond in rules.items():
        relation = (F.when(cond, F.lit(name)) if relation is None else relation.when(cond, F.lit(name)))
    relation = relation.otherwise(F.lit(default)) if relation is not None else F.lit(default)
    tagged = lines.withColumn("relation", relation)
    return tagged.where(F.col("relation").isNotNull()).select("relation", *lines.columns)
