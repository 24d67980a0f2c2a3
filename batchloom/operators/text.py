"""Tokens, word counts and the positional inverted index.

Lines are ``(file_name, line_offset, line)`` rows. Tokens are split in the
JVM with built-in expressions and exploded next to the scan; counting
aggregates partially in every task before the shuffle, so a very frequent
word costs one partial count per task rather than one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchloom.operators.ordering import with_running_max
from batchloom.functions import fields, strip, tokens, utf16_length, exclusive_prefix_sums

RULES = ("whitespace", "space")


def split_line(line, rule: str = "whitespace"):
    """Tokens of a line: ``whitespace`` runs, or single-``space`` pieces."""
    if rule == "whitespace":
        return tokens(line)
    if rule == "space":
        return fields(line, " ")
    raise ValueError(f"unknown token rule {rule!r}")


def explode_tokens(
    lines: DataFrame,
    line: str = "line",
    rule: str = "whitespace",
    keep: list[str] | None = None,
    out: str = "token",
) -> DataFrame:
    """One row per token with its 0-based ``position`` in the line."""
    keep = [c for c in (keep if keep is not None else lines.columns) if c != line]
    return lines.select(*keep, F.posexplode(split_line(line, rule)).alias("position", out))


def word_count(lines: DataFrame, line: str = "line", rule: str = "whitespace", by: list[str] | None = None) -> DataFrame:
    """``(*by, word, count)``: occurrences of every distinct token."""
    by = by or []
    words = lines.select(*by, F.explode(split_line(line, rule)).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def long_lines(lines: DataFrame, min_fields: int = 4, line: str = "line") -> DataFrame:
    """Lines with at least ``min_fields`` whitespace tokens, with their count."""
    n = F.size(tokens(line))
    return lines.withColumn("tokens", n.cast("int")).where(F.col("tokens") >= min_fields)


def line_token_stats(lines: DataFrame, line: str = "line") -> DataFrame:
    """Per line: token count, total UTF-16 length of the tokens, UTF-8 bytes."""
    t = tokens(line)
    units = F.aggregate(F.transform(t, utf16_length), F.lit(0).cast("long"), lambda a, x: a + x)
    return lines.select(
        "file_name",
        "line_offset",
        F.size(t).cast("int").alias("tokens"),
        units.alias("utf16_units"),
        F.octet_length(line).cast("long").alias("bytes"),
    )


def token_offsets(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every index token with its computed offset: ``(word, file_name, offset)``.

    Tokens are whitespace runs stripped of U+0000-U+0020 at both ends. A
    token's offset is its line's offset plus, over the earlier tokens of the
    line, their UTF-16 lengths plus one each. This drifts from the true
    byte position on non-ASCII text and on leading or repeated whitespace;
    the formula is kept because it is deterministic and the index is defined
    by it. The running sum is taken inside each row, so no shuffle is needed.
    """
    words = lines.select(
        "file_name", "line_offset", F.transform(tokens(line), strip).alias("__words")
    ).where(F.size("__words") > 0)
    steps = words.withColumn("__steps", F.transform("__words", lambda w: utf16_length(w) + 1))
    summed = steps.withColumn("__before", exclusive_prefix_sums("__steps"))
    pairs = summed.select(
        "file_name", "line_offset", F.explode(F.arrays_zip("__words", "__before")).alias("__p")
    )
    return pairs.select(
        F.col("__p.__words").alias("word"),
        "file_name",
        (F.col("line_offset") + F.col("__p.__before")).alias("offset"),
    )


def index_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(word, file_name)`` of every index token, for uses that need no offsets."""
    words = F.transform(tokens(line), strip)
    return lines.select(F.explode(words).alias("word"), "file_name")


def postings_by_file(offsets: DataFrame) -> DataFrame:
    """``(word, file_name, postings, offsets)``: a word's sorted offsets within one file.

    One row per (word, file) pair: its number of postings and their offsets
    in ascending order. A row is bounded by one file's text, so this form of
    the index stays usable for very frequent words.
    """
    return offsets.groupBy("word", "file_name").agg(
        F.count(F.lit(1)).alias("postings"), F.sort_array(F.collect_list("offset")).alias("offsets")
    )


def inverted_index(offsets: DataFrame) -> DataFrame:
    """``(word, postings)``: each word's ``(file_name, offset)`` pairs, sorted.

    Postings are sorted by file name in binary order, then offset. Offsets
    are first collected and sorted per (word, file), which spreads a very
    frequent word over as many tasks as it has files; the final step per
    word only orders those per-file chunks by file name and concatenates
    them. The whole list of a word is still one row, so at a scale where
    one word's postings exceed a row, use the flat :func:`token_offsets`
    table or :func:`document_frequency` instead.
    """
    per_file = offsets.groupBy("word", "file_name").agg(F.sort_array(F.collect_list("offset")).alias("__offsets"))
    per_word = per_file.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("file_name", "__offsets"))).alias("__chunks")
    )

    def postings_of(chunk):
        return F.transform(
            chunk["__offsets"], lambda o: F.struct(chunk["file_name"].alias("file_name"), o.alias("offset"))
        )

    return per_word.select("word", F.flatten(F.transform("__chunks", postings_of)).alias("postings"))


def render_postings(postings) -> "F.Column":
    """Postings as ``file: offset `` items, each followed by one space."""
    item = F.transform(
        postings, lambda p: F.concat(p["file_name"], F.lit(": "), p["offset"].cast("string"), F.lit(" "))
    )
    return F.array_join(item, "")


def document_frequency(words: DataFrame) -> DataFrame:
    """``(word, files, postings)``: distinct files containing a word and its occurrences.

    Counted per (word, file) first, which combines inside each task, then
    per word.
    """
    per_file = words.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("__n"))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("__n").alias("postings")
    )


def posting_gaps(offsets: DataFrame) -> DataFrame:
    """``(word, file_name, postings, first_offset, gaps_by_bits)`` of every word and file.

    ``gaps_by_bits`` counts the differences between neighbouring offsets by their
    number of binary digits (0 for equal offsets), which tells how large a compressed
    posting list would be. Neighbours are found in a sorted order that many tasks
    share, so a very frequent word isn't held by one of them.
    """
    ordered = with_running_max(offsets, ["word", "file_name"], ["offset"], "offset", "__before")
    gap = F.col("offset") - F.col("__before")
    bits = F.when(gap == 0, 0).otherwise(F.length(F.bin(gap))).alias("bits")
    counted = ordered.groupBy("word", "file_name", bits).agg(F.count(F.lit(1)).alias("gaps"), F.min("offset").alias("__first"))
    # The first posting has no gap, and its null is left out of the list.
    entry = F.when(F.col("bits").isNotNull(), F.struct("bits", "gaps"))
    return counted.groupBy("word", "file_name").agg(
        F.sum("gaps").alias("postings"), F.min("__first").alias("first_offset"), F.sort_array(F.collect_list(entry)).alias("gaps_by_bits")
    )


def tf_idf(counts: DataFrame, files: int) -> DataFrame:
    """``(file_name, word, occurrences, files, tfidf)`` from ``counts(file_name, word, count)`` over ``files`` files.

    ``tfidf`` is ``occurrences * ln(files / files with the word)``, so a word in every
    file has 0.
    """
    containing = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("count") * F.log(F.lit(float(files)) / F.col("files"))
    return counts.join(containing, "word").select("file_name", "word", F.col("count").alias("occurrences"), "files", weight.alias("tfidf"))
