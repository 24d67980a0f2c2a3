"""Rendering typed values as output text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchloom.functions._util import as_col


def render(sep: str, *cols, null_text: str = "") -> Column:
    """Join the values into one text record; NULL prints as ``null_text``.

    ``concat_ws`` alone would skip NULL fields and shift the others.
    """
    return F.concat_ws(sep, *[F.coalesce(as_col(c).cast("string"), F.lit(null_text)) for c in cols])


def fixed(col, digits: int = 4) -> Column:
    """Fixed-decimal text rounded half up, without grouping separators."""
    return F.format_string(f"%.{digits}f", as_col(col))
