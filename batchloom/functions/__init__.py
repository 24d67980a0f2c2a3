"""Column expressions shared by the scans and operators.

All are compositions of Spark built-ins, so they stay in the JVM and inside
whole-stage code generation.
"""

from batchloom.functions.text import (
    STRIP_CHARS,
    fields,
    java_quote,
    strip,
    tokens,
    utf16_length,
)
from batchloom.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    decimal_or_null,
    integer_or_null,
)
from batchloom.functions.dates import WEEKDAY_LABELS, parse_date, weekday_label
from batchloom.functions.render import fixed, render
from batchloom.functions.arrays import exclusive_prefix_sums
from batchloom.functions.vectors import distance, squared_distance

__all__ = [
    "STRIP_CHARS",
    "fields",
    "java_quote",
    "strip",
    "tokens",
    "utf16_length",
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "decimal_or_null",
    "integer_or_null",
    "WEEKDAY_LABELS",
    "parse_date",
    "weekday_label",
    "fixed",
    "render",
    "exclusive_prefix_sums",
    "distance",
    "squared_distance",
]
