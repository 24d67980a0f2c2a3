"""Distances between points held as coordinate arrays or columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchloom.functions._util import as_col


def squared_distance(a, b) -> Column:
    """Sum of squared coordinate differences of two equal-length arrays."""
    diffs = F.zip_with(as_col(a), as_col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d)


def distance(a, b) -> Column:
    """Euclidean distance of two equal-length coordinate arrays."""
    return F.sqrt(squared_distance(a, b))
