"""Strict text-to-number conversion.

Spark's cast accepts padded digits and other lenient forms, so the text is
checked against an exact pattern first and converted with ``try_cast``; a value
that does not fit the target type also gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchloom.functions._util import as_col

# An optionally signed run of ASCII decimal digits and nothing else.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"

# An optionally signed decimal number with an optional fraction.
DECIMAL_PATTERN = "^[+-]?[0-9]+(\\.[0-9]+)?\\z"


def integer_or_null(col, type_name: str = "bigint") -> Column:
    """The integer written in ``col``, or NULL when it is not exactly one."""
    c = as_col(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_name))


def decimal_or_null(col) -> Column:
    """The decimal number written in ``col`` as a double, or NULL."""
    c = as_col(col)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
