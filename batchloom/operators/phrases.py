"""Finding phrases, word for word, in lines of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchloom.functions import tokens
from batchloom.session import stored


def token_runs(words: Column, length: Column) -> Column:
    """Every run of ``length`` neighbouring words in the array ``words``, joined by single spaces."""
    starts = F.when(length <= F.size(words), F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " "))


def find_phrases(lines: DataFrame, phrases: DataFrame, phrase: str = "phrase") -> DataFrame:
    """``(phrase, file_name, line_offset, position)`` of every place where a phrase occurs in ``lines``.

    Phrases and lines are compared token by token, whatever separates the tokens;
    ``position`` is the 0-based index of the first one in its line. Occurrences may overlap.
    Equal phrases count once, and those without a token occur nowhere. Each line is cut into
    its runs of every length that a phrase has. Spark broadcasts a short list of phrases and
    splits a very frequent phrase of a long one.
    """
    words = phrases.select(tokens(phrase).alias("__t")).where(F.size("__t") > 0)
    wanted = stored(words.select(F.array_join("__t", " ").alias("phrase"), F.size("__t").alias("__length")).distinct(), "phrases")
    lengths = [r[0] for r in wanted.select("__length").distinct().orderBy("__length").collect()]
    each_length = F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>")).alias("__length")
    split = lines.select("file_name", "line_offset", tokens("line").alias("__t"), each_length)
    runs = split.select("file_name", "line_offset", F.posexplode(token_runs(F.col("__t"), F.col("__length"))).alias("position", "phrase"))
    return runs.join(wanted, "phrase").select("phrase", "file_name", "line_offset", "position")
