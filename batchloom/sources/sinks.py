"""Writing results as text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from batchloom.functions._util import as_col
from batchloom.functions.render import render


def write_lines(df: DataFrame, path: str, line, mode: str = "overwrite") -> None:
    """Write one text line per row from the string expression ``line``.

    ``mode="overwrite"`` replaces existing output; ``"errorifexists"`` fails
    when the folder already exists, writing nothing.
    """
    df.select(as_col(line).alias("value")).write.mode(mode).text(path)


def write_text(
    df: DataFrame,
    path: str,
    key,
    value=None,
    mode: str = "overwrite",
    sep: str = "\t",
    null_text: str = "",
) -> None:
    """Write ``key TAB value`` lines, or the key alone when ``value`` is None.

    ``key`` and ``value`` are columns or lists of columns; several columns
    are joined with ``,``.
    """
    def part(cols) -> Column:
        cols = cols if isinstance(cols, (list, tuple)) else [cols]
        return render(",", *cols, null_text=null_text)

    line = part(key) if value is None else render(sep, part(key), part(value))
    write_lines(df, path, line, mode)
