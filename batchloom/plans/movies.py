"""Movie catalogue lines ``movie_id::title::genres``: genre rows and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchloom.operators.tags import explode_tags, tag_count
from batchloom.sources import read_lines_with_offsets, write_text
from batchloom.sources.records import MOVIE_COLUMNS, parse_movies, rejects, valid, write_rejects
from batchloom.tables import table


def movies(lines: DataFrame) -> DataFrame:
    """Valid movie records; lines with fewer than three fields are quarantined."""
    return valid(parse_movies(lines), MOVIE_COLUMNS)


def genre_counts(lines: DataFrame) -> DataFrame:
    """``(genre, count)``; pieces are untrimmed and repeats count again."""
    return tag_count(movies(lines), "genres", out="genre")


def run_genre_count(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    lines = read_lines_with_offsets(spark, input_dir)
    write_text(genre_counts(lines), output_dir, "genre", "count")
    write_rejects(parse_movies(lines), output_dir)


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "movie_lines")


def genre_count_job(spark: SparkSession, tables: str) -> DataFrame:
    return genre_counts(_lines(spark, tables))


def parse_movie_records(spark: SparkSession, tables: str) -> DataFrame:
    return movies(_lines(spark, tables))


def movie_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Lines with too few fields for a movie record."""
    return rejects(parse_movies(_lines(spark, tables)))


def genre_rows(spark: SparkSession, tables: str) -> DataFrame:
    rows = explode_tags(movies(_lines(spark, tables)), "genres", out="genre")
    return rows.select("file_name", "line_offset", F.col("position").cast("int"), "movie_id", "title", "genre")
