"""Splitting, stripping and measuring text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchloom.functions._util import as_col

# Characters that end a whitespace token: space, tab, LF, CR and form feed.
# Vertical tab and no-break space are not among them and stay inside tokens.
TOKEN_SEPARATOR_CLASS = "[ \\t\\n\\r\\f]+"

# Characters removed from both ends by strip(): every code point U+0000-U+0020.
STRIP_CHARS = "".join(chr(code) for code in range(0x21))

_REGEX_META = set("\\^$.|?*+()[]{}")


def java_quote(sep: str) -> str:
    """Escape a literal separator for use as a Java regular expression."""
    return "".join("\\" + ch if ch in _REGEX_META else ch for ch in sep)


def tokens(col) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed.

    Empty runs are dropped, so an empty or blank line gives an empty array and
    NULL gives NULL.
    """
    return F.array_remove(F.split(as_col(col), TOKEN_SEPARATOR_CLASS, -1), "")


def fields(col, sep: str) -> Column:
    """Split on a literal separator, keeping leading and inner empty pieces.

    Trailing empty pieces are dropped. A text without any separator is one
    field, even when empty (``""`` gives ``[""]``); a text made of separators
    only gives ``[]``.
    """
    c = as_col(col)
    quoted = java_quote(sep)
    empty = F.array().cast("array<string>")
    if len(sep) == 1:
        # One-character separators cannot overlap, so stripping the trailing
        # run first gives the same pieces as splitting from the left.
        body = F.rtrim(c, F.lit(sep))
        return (
            F.when(c == "", F.array(F.lit("")))
            .when(body == "", empty)
            .otherwise(F.split(body, quoted, -1))
        )
    parts = F.split(c, quoted, -1)
    keep = F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    return F.when(c == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, keep))


def strip(col) -> Column:
    """Remove characters U+0000-U+0020 from both ends (Spark's trim keeps tabs)."""
    return F.btrim(as_col(col), F.lit(STRIP_CHARS))


def utf16_length(col) -> Column:
    """Length in UTF-16 code units: a character beyond U+FFFF counts 2."""
    c = as_col(col)
    bytes_of = F.octet_length(c)
    # Encoding is slow, and ASCII text has one unit to each byte.
    units = F.when(bytes_of == F.length(c), bytes_of).otherwise(F.shiftright(F.octet_length(F.encode(c, "UTF-16LE")), 1))
    return units.cast("long")
