"""Typed parsing of the delimited line layouts, with a quarantine.

Each parser takes a line DataFrame ``(file_name, line_offset, line)`` and
returns it with the typed fields and a ``reject`` column: NULL for a valid
line, otherwise the reason it fails. :func:`valid` and :func:`rejects` split
the two. Lines a layout skips silently (too few pieces for the staff layout)
are removed up front and appear in neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchloom.functions import (
    decimal_or_null,
    fields,
    integer_or_null,
    java_quote,
    parse_date,
    strip,
    weekday_label,
)
from batchloom.sources.sinks import write_lines

LINE_KEYS = ["file_name", "line_offset"]
QUARANTINE_COLUMNS = ["file_name", "line_offset", "line"]


def valid(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of a parse that passed, with the given columns."""
    return parsed.where(F.col("reject").isNull()).select(*columns)


def rejects(parsed: DataFrame, with_reason: bool = False) -> DataFrame:
    """The quarantined lines of a parse: ``(file_name, line_offset, line[, reason])``."""
    cols = QUARANTINE_COLUMNS + ([F.col("reject").alias("reason")] if with_reason else [])
    return parsed.where(F.col("reject").isNotNull()).select(*cols)


def write_rejects(parsed: DataFrame, output_dir: str) -> None:
    """Write the quarantined lines to ``<output_dir>_quarantine``: file name, offset and line, tab-separated."""
    write_lines(rejects(parsed), output_dir + "_quarantine", F.concat_ws("\t", *QUARANTINE_COLUMNS), mode="overwrite")


# Staff records: emp_id|dept_id|salary|emp_info. Empty pieces collapse, so
# later fields shift left; lines with fewer than four pieces are skipped.
STAFF_COLUMNS = ["file_name", "line_offset", "emp_id", "dept_id", "salary", "emp_info"]


def parse_staff(lines: DataFrame, min_fields: int = 4) -> DataFrame:
    pieces = F.array_remove(F.split(F.col("line"), "\\|", -1), "")
    staged = lines.withColumn("_pieces", pieces).where(F.size("_pieces") >= min_fields)
    p = F.col("_pieces")
    emp_text, salary_text = strip(F.get(p, 0)), strip(F.get(p, 2))
    out = staged.select(
        *lines.columns,
        integer_or_null(emp_text).alias("emp_id"),
        strip(F.get(p, 1)).alias("dept_id"),
        integer_or_null(salary_text).alias("salary"),
        strip(F.get(p, 3)).alias("emp_info"),
    )
    return out.withColumn(
        "reject",
        F.when(F.col("emp_id").isNull(), F.lit("emp_id")).when(
            F.col("salary").isNull(), F.lit("salary")
        ),
    )


# Trip records: base,date,active_vehicles,trips with strict dates and
# 32-bit counts. Header lines fail on their date.
TRIP_COLUMNS = ["file_name", "line_offset", "base", "trip_date", "active_vehicles", "trips"]


def parse_trips(lines: DataFrame) -> DataFrame:
    staged = lines.withColumn("_f", fields("line", ","))
    f = F.col("_f")
    out = staged.select(
        *lines.columns,
        F.size(f).alias("_n"),
        F.get(f, 0).alias("base"),
        parse_date(F.get(f, 1)).alias("trip_date"),
        integer_or_null(F.get(f, 2), "int").alias("active_vehicles"),
        integer_or_null(F.get(f, 3), "int").alias("trips"),
    )
    reject = (
        F.when(F.col("_n") < 4, F.lit("fields"))
        .when(F.col("trip_date").isNull(), F.lit("date"))
        .when(F.col("active_vehicles").isNull() | F.col("trips").isNull(), F.lit("count"))
    )
    return out.withColumn("reject", reject).drop("_n")


def with_weekday(trips: DataFrame) -> DataFrame:
    """Add the SUN..SAT weekday label (THR for Thursday) of ``trip_date``."""
    return trips.withColumn("weekday", weekday_label("trip_date"))


# Movie records: movie_id::title::genres, genres pipe-separated.
MOVIE_COLUMNS = ["file_name", "line_offset", "movie_id", "title", "genres"]


def parse_movies(lines: DataFrame) -> DataFrame:
    staged = lines.withColumn("_f", fields("line", "::"))
    f = F.col("_f")
    out = staged.select(
        *lines.columns,
        F.size(f).alias("_n"),
        F.get(f, 0).alias("movie_id"),
        F.get(f, 1).alias("title"),
        F.array_remove(F.split(F.get(f, 2), "\\|", -1), "").alias("genres"),
    )
    return out.withColumn("reject", F.when(F.col("_n") < 3, F.lit("fields"))).drop("_n")


# Video records by position: video_id|uploader|age|category|length|views|
# rating|ratings|comments|related_id... Empty fields keep their position.
VIDEO_COLUMNS = ["file_name", "line_offset", "video_id", "category", "tags", "rating", "related"]


def category_tags(category) -> "F.Column":
    """Category split on '&', empty pieces dropped, each piece stripped."""
    return F.transform(F.array_remove(F.split(category, "&", -1), ""), strip)


def parse_videos(lines: DataFrame) -> DataFrame:
    staged = lines.withColumn("_f", fields("line", "|"))
    f = F.col("_f")
    category = F.get(f, 3)
    out = staged.select(
        *lines.columns,
        F.size(f).alias("_n"),
        F.get(f, 0).alias("video_id"),
        category.alias("category"),
        category_tags(category).alias("tags"),
        decimal_or_null(F.get(f, 6)).alias("rating"),
        F.when(F.size(f) > 9, F.slice(f, 10, F.size(f) - 9))
        .otherwise(F.array().cast("array<string>"))
        .alias("related"),
    )
    reject = F.when(F.col("_n") < 7, F.lit("fields")).when(
        F.col("rating").isNull(), F.lit("rating")
    )
    return out.withColumn("reject", reject).drop("_n")


def read_records(
    lines: DataFrame,
    sep: str,
    schema: list[tuple[str, str]],
    collapse: bool = False,
    trim: bool = False,
    on_bad: str = "quarantine",
    line: str = "line",
) -> DataFrame:
    """Typed scan of separated records, picking fields by position.

    ``schema`` lists ``(name, type)`` for the leading fields; types are
    ``string``, ``int``, ``bigint``, ``double`` or ``date`` (month/day/year).
    With ``collapse`` empty pieces are dropped first, so later fields shift
    left; otherwise inner empty fields keep their position and trailing ones
    are dropped. ``trim`` strips U+0000-U+0020 from every field. A line with
    too few fields or a field that does not convert gets a ``reject`` reason
    (``fields`` or the field name); ``on_bad="drop"`` removes such lines and
    ``"fail"`` raises on the first one when the result is computed.
    """
    pieces = F.array_remove(F.split(F.col(line), java_quote(sep), -1), "") if collapse else fields(line, sep)
    staged = lines.withColumn("__f", pieces)
    converted, reasons = [], []
    for i, (name, type_name) in enumerate(schema):
        raw = F.get(F.col("__f"), i)
        raw = strip(raw) if trim else raw
        if type_name == "string":
            value = raw
        elif type_name in ("int", "bigint"):
            value = integer_or_null(raw, type_name)
        elif type_name == "double":
            value = decimal_or_null(raw)
        elif type_name == "date":
            value = parse_date(raw)
        else:
            raise ValueError(f"unsupported field type {type_name!r}")
        converted.append(value.alias(name))
        if type_name != "string":
            reasons.append((name, value))
    out = staged.select(*lines.columns, F.size("__f").alias("__n"), *converted)
    reject = F.when(F.col("__n") < len(schema), F.lit("fields"))
    for name, _ in reasons:
        reject = reject.when(F.col(name).isNull(), F.lit(name))
    out = out.withColumn("reject", reject).drop("__n")
    if on_bad == "drop":
        return out.where(F.col("reject").isNull()).drop("reject")
    if on_bad == "fail":
        # A filter is never pruned away, so the check runs on every line.
        bad = F.raise_error(F.concat(F.lit("bad record: "), F.col(line))).cast("boolean")
        return out.where(F.when(F.col("reject").isNull(), F.lit(True)).otherwise(bad)).drop("reject")
    return out
