"""Whitespace-separated numeric lines: matrix cells, adjacency lists, points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchloom.functions import integer_or_null, tokens


def _number(tok, type_name: str, on_bad: str):
    if on_bad == "fail":
        return tok.cast(type_name)
    if type_name in ("bigint", "long", "int"):
        return integer_or_null(tok, type_name)
    return tok.try_cast(type_name)


def read_matrix(lines: DataFrame, line: str = "line", on_bad: str = "fail") -> DataFrame:
    """``row col value`` lines as ``(row_id, col_id, value)`` longs.

    Lines under three tokens are skipped and extra tokens ignored. Other
    columns of ``lines`` (such as ``file_name``) are carried along. A token
    that is not an integer fails the job, or drops the line with
    ``on_bad="drop"``.
    """
    keep = [c for c in lines.columns if c != line]
    t = tokens(line)
    out = lines.where(F.size(t) >= 3).select(
        *keep,
        _number(F.get(t, 0), "bigint", on_bad).alias("row_id"),
        _number(F.get(t, 1), "bigint", on_bad).alias("col_id"),
        _number(F.get(t, 2), "bigint", on_bad).alias("value"),
    )
    if on_bad == "drop":
        out = out.dropna(subset=["row_id", "col_id", "value"])
    return out


def read_adjacency(lines: DataFrame, line: str = "line") -> DataFrame:
    """``src t1 t2 ...`` lines as one ``(src, dst)`` edge per listed target.

    Repeated targets and self-links stay; a blank line or a lone id gives no
    edge.
    """
    t = tokens(line)
    return lines.where(F.size(t) >= 2).select(
        F.get(t, 0).cast("bigint").alias("src"),
        F.explode(F.transform(F.slice(t, 2, F.size(t) - 1), lambda x: x.cast("bigint"))).alias("dst"),
    )


def read_points(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``x y`` lines as ``features`` arrays of two doubles, after the columns ``keep``; shorter lines are skipped."""
    t = tokens(line)
    return lines.where(F.size(t) >= 2).select(
        *keep,
        F.array(F.get(t, 0).cast("double"), F.get(t, 1).cast("double")).alias("features")
    )
