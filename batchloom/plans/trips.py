"""Daily trip CSV lines: strict parsing and trip totals per base and weekday.

``base,date,active_vehicles,trips`` lines keep inner empty fields. A date
must be a real month/day/year date and both counts 32-bit integers; every
other line, headers included, goes to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchloom.operators.ordering import with_running_max
from batchloom.operators.relational import weekday_totals
from batchloom.session import checkpoint_dir
from batchloom.sources import read_lines_with_offsets, write_lines
from batchloom.sources.records import TRIP_COLUMNS, parse_trips, rejects, valid, with_weekday, write_rejects
from batchloom.tables import table

# Output order is trips, then vehicles, although the input lists vehicles first.
MEASURES = {"trips": "trips", "vehicles": "active_vehicles"}


def trips(lines: DataFrame) -> DataFrame:
    """Valid typed trip records."""
    return valid(parse_trips(lines), TRIP_COLUMNS)


def trip_totals(lines: DataFrame) -> DataFrame:
    """``(base, weekday, trips, vehicles)`` summed over valid lines."""
    return weekday_totals(trips(lines), "base", "trip_date", MEASURES)


def totals_line():
    """``base,WEEKDAY TAB trips,vehicles`` in plain decimal."""
    return F.concat(
        F.col("base"), F.lit(","), F.col("weekday"), F.lit("\t"),
        F.col("trips").cast("string"), F.lit(","), F.col("vehicles").cast("string"),
    )


def run_weekday_totals(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the totals as text; rejected lines go to ``<output>_quarantine``."""
    lines = read_lines_with_offsets(spark, input_dir)
    write_lines(trip_totals(lines), output_dir, totals_line(), mode="overwrite")
    bad = rejects(parse_trips(lines))
    bad.write.mode("overwrite").parquet(output_dir + "_quarantine")


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "trip_lines")


def weekday_trip_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    return trip_totals(_lines(spark, tables))


def weekday_totals_text(spark: SparkSession, tables: str) -> DataFrame:
    return trip_totals(_lines(spark, tables)).select("base", "weekday", totals_line().alias("line"))


def parse_trip_records(spark: SparkSession, tables: str) -> DataFrame:
    return trips(_lines(spark, tables))


def trip_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return rejects(parse_trips(_lines(spark, tables)), with_reason=True)


def late_rows(lines: DataFrame) -> DataFrame:
    """Valid trip lines dated before an earlier valid line of the same file.

    Returns ``(file_name, line_offset, base, trip_date, latest_before)``, where
    ``latest_before`` is the latest date among the file's earlier valid lines.
    These are the late rows that incremental totals must still count.
    """
    dated = with_running_max(trips(lines), ["file_name"], ["line_offset"], "trip_date", "latest_before")
    return dated.where(F.col("trip_date") < F.col("latest_before")).select(
        "file_name", "line_offset", "base", "trip_date", "latest_before"
    )


def trip_late_rows(spark: SparkSession, tables: str) -> DataFrame:
    return late_rows(_lines(spark, tables))


def trip_weekdays(spark: SparkSession, tables: str) -> DataFrame:
    return with_weekday(trips(_lines(spark, tables))).select(
        "file_name", "line_offset", "base", "trip_date", "weekday"
    )


def rolling_week(records: DataFrame) -> DataFrame:
    """``(base, trip_date, trips, week_trips)``: trips of a day, and of the seven calendar days that end with it.

    Trips are summed per day first, so a base holds no more rows than there are days.
    """
    days = records.groupBy("base", "trip_date").agg(F.sum("trips").alias("trips"))
    week = Window.partitionBy("base").orderBy(F.unix_date("trip_date")).rangeBetween(-6, Window.currentRow)
    return days.withColumn("week_trips", F.sum("trips").over(week))


def run_rolling_week(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write ``base,date TAB trips,week_trips`` lines; rejected lines go to ``<output>_quarantine``."""
    checkpoint_dir(spark)
    parsed = parse_trips(read_lines_with_offsets(spark, input_dir)).checkpoint()
    key, value = F.concat_ws(",", "base", "trip_date"), F.concat_ws(",", "trips", "week_trips")
    write_lines(rolling_week(valid(parsed, TRIP_COLUMNS)), output_dir, F.concat_ws("\t", key, value))
    write_rejects(parsed, output_dir)


def rolling_week_trips_job(spark: SparkSession, tables: str) -> DataFrame:
    return rolling_week(trips(_lines(spark, tables)))
