"""Strict month/day/year dates and the three-letter weekday labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchloom.functions._util import as_col

# One- or two-digit month and day, four-digit year, nothing else.
MDY_PATTERN = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Weekday labels from Sunday to Saturday, as dayofweek() numbers them 1-7.
# Thursday is written THR.
WEEKDAY_LABELS = ("SUN", "MON", "TUE", "WED", "THR", "FRI", "SAT")


def parse_date(col) -> Column:
    """Month/day/year text as a date; NULL for any other shape or an impossible date."""
    c = as_col(col)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def weekday_label(col) -> Column:
    """Upper-case English weekday label of a date, with Thursday as THR."""
    labels = F.array(*[F.lit(label) for label in WEEKDAY_LABELS])
    return F.get(labels, F.dayofweek(as_col(col)) - 1)
